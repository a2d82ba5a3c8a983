"""Order-sensitive scans that stay parallel when one key holds much of the data.

Jobs such as the click cap, login-failure alerts and sensor runs need, per
key, the position of a row or its neighbour in a given order.  A plain window
``partitionBy(key).orderBy(...)`` sends every row of a key to one task, so a
hot key (a click farm, a crawler, a frequent word) becomes one long task.

Here a key's rows are cut into *chunks* by ranges of the leading order
column.  A small per-``(key, chunk)`` summary table carries what crosses a
chunk border (a running count, the last or first row), and the fine work runs
in windows partitioned by ``(key, chunk)``.  A chunk holds at most about
``rows_per_chunk`` rows of the whole feed, so no task receives more than that
from any single key.

The order passed to these helpers must start with the chunk column, ascending,
and must be total (end with a unique column such as ``seq``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.epoch import floor_to

DEFAULT_ROWS_PER_CHUNK = 1 << 20

# Above this many chunks, the chunk summary is joined by shuffle instead of broadcast.
MAX_BROADCAST_CHUNKS = 1 << 20

_CHUNK = "_chunk"


@dataclass(frozen=True)
class Chunking:
    """Chunk width on the leading order column, and an upper bound on the number of chunks."""

    width: int
    max_chunks: int


def plan_chunks(df: DataFrame, col: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> Chunking:
    """Pick a chunk width so that a chunk spans about ``rows_per_chunk`` rows of ``df``.

    One pass over a single column gives its count and approximate 1 % and
    99 % quantiles; the width divides that bulk range, so a few outliers
    (a reset clock at time 0) do not stretch every chunk.  Pass the raw feed
    rather than an expensive derived frame where both share the column.
    """
    row = df.agg(
        F.count(col).alias("n"),
        F.percentile_approx(col, [0.01, 0.99], 1000).alias("q"),
        F.min(col).alias("lo"),
        F.max(col).alias("hi"),
    ).first()
    if row is None or row["n"] == 0:
        return Chunking(width=1, max_chunks=1)
    q_lo, q_hi = int(row["q"][0]), int(row["q"][1])
    n_chunks = max(1, math.ceil(int(row["n"]) / max(1, rows_per_chunk)))
    width = max(1, math.ceil((q_hi - q_lo + 1) / n_chunks))
    span = int(row["hi"]) - int(row["lo"]) + 1
    return Chunking(width=width, max_chunks=min(math.ceil(span / width) + 1, int(row["n"])))


def fixed_chunks(width: int, max_chunks: int = MAX_BROADCAST_CHUNKS + 1) -> Chunking:
    """A chunking of known width, for callers that size chunks themselves."""
    return Chunking(width=max(1, int(width)), max_chunks=max_chunks)


def _chunk_of(col: str, chunking: Chunking) -> Column:
    """Chunk start of ``col``, declared non-null.

    A non-null join key keeps the optimizer from adding an inferred
    ``IS NOT NULL`` filter to one side only; both branches that read the
    input then stay identical, and Spark reuses one shuffle of the input for
    the summary and for the detail rows.
    """
    return F.coalesce(floor_to(col, chunking.width), F.lit(0).cast("long"))


def _cols(cs: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def rank_within_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunking: Chunking,
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row within its key under ``order``.

    Equal to ``row_number() over (partition by keys order by order)``; key
    columns must be non-null.
    """
    keys = list(keys)
    chunked = df.withColumn(_CHUNK, _chunk_of(order[0], chunking))
    counts = chunked.groupBy(*keys, _CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select(
        *keys,
        _CHUNK,
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    joined = chunked.join(before, on=keys + [_CHUNK], how="inner")
    w = Window.partitionBy(*keys, _CHUNK).orderBy(*_cols(order))
    return joined.withColumn(rank_col, (F.row_number().over(w) + F.col("_before")).cast("long")).drop(
        _CHUNK, "_before"
    )


def _neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunking: Chunking,
    values: Sequence[str],
    out_col: str,
    forward: bool,
) -> DataFrame:
    keys = list(keys)
    vals = F.struct(*[F.col(v) for v in values])
    order_key = F.struct(*[F.col(o) for o in order])
    chunked = df.withColumn(_CHUNK, _chunk_of(order[0], chunking))
    if forward:
        edge = F.min_by(vals, order_key)
        carry = F.lead("_edge")
        inner = F.lead(vals)
    else:
        edge = F.max_by(vals, order_key)
        carry = F.lag("_edge")
        inner = F.lag(vals)
    edges = chunked.groupBy(*keys, _CHUNK).agg(edge.alias("_edge"))
    carried = edges.select(*keys, _CHUNK, carry.over(Window.partitionBy(*keys).orderBy(_CHUNK)).alias("_carry"))
    joined = chunked.join(carried, on=keys + [_CHUNK], how="inner")
    w = Window.partitionBy(*keys, _CHUNK).orderBy(*_cols(order))
    return joined.withColumn(out_col, F.coalesce(inner.over(w), F.col("_carry"))).drop(_CHUNK, "_carry")


def previous_within_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunking: Chunking,
    values: Sequence[str],
    out_col: str = "prev",
) -> DataFrame:
    """Add struct ``out_col`` with ``values`` of the previous row of the same key; null for the first."""
    return _neighbour(df, keys, order, chunking, values, out_col, forward=False)


def next_within_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunking: Chunking,
    values: Sequence[str],
    out_col: str = "next",
) -> DataFrame:
    """Add struct ``out_col`` with ``values`` of the next row of the same key; null for the last."""
    return _neighbour(df, keys, order, chunking, values, out_col, forward=True)


def latest_within_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunking: Chunking,
    among: Column,
    values: Sequence[str],
    out_col: str = "latest",
) -> DataFrame:
    """Add struct ``out_col`` with ``values`` of the nearest earlier row of the same key for which ``among`` holds.

    Null where there is none.  Rows are never paired: each chunk hands on its
    last such row, and a chunk without one hands on what it received.
    """
    keys = list(keys)
    vals = F.struct(*[F.col(v) for v in values])
    chunked = df.withColumn(_CHUNK, _chunk_of(order[0], chunking))
    edges = chunked.groupBy(*keys, _CHUNK).agg(F.max_by(vals, F.when(among, F.struct(*[F.col(o) for o in order]))).alias("_edge"))
    earlier = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = edges.select(*keys, _CHUNK, F.last("_edge", ignorenulls=True).over(earlier).alias("_carry"))
    joined = chunked.join(carried, on=keys + [_CHUNK], how="inner")
    w = Window.partitionBy(*keys, _CHUNK).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    inner = F.last(F.when(among, vals), ignorenulls=True).over(w)
    return joined.withColumn(out_col, F.coalesce(inner, F.col("_carry"))).drop(_CHUNK, "_carry")


def prior_max(df: DataFrame, order_col: str, value_col: str, chunking: Chunking, out_col: str) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` over all rows with a smaller ``order_col``.

    This is a global running maximum, such as a watermark that every earlier
    arrival of any key moves.  Each chunk contributes one maximum; the
    running maximum over those few rows is broadcast back when its size bound
    (the number of chunks) allows, and finished by a window inside each chunk.
    ``order_col`` must be unique; the first row gets null.
    """
    chunked = df.withColumn(_CHUNK, _chunk_of(order_col, chunking))
    maxima = chunked.groupBy(_CHUNK).agg(F.max(value_col).alias("_cmax"))
    # One row per chunk: a global window over it is bounded by the chunk count.
    carried = maxima.select(
        _CHUNK,
        F.max("_cmax").over(Window.orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    if chunking.max_chunks <= MAX_BROADCAST_CHUNKS:
        carried = F.broadcast(carried)
    joined = chunked.join(carried, on=_CHUNK, how="inner")
    w = Window.partitionBy(_CHUNK).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return joined.withColumn(out_col, F.greatest(F.col("_carry"), F.max(value_col).over(w))).drop(_CHUNK, "_carry")
