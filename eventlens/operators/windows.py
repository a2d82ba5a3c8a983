"""Event-time windows over epoch numbers.

Sliding windows are computed with panes: rows are first counted per key in
tumbling panes ``gcd(size, slide)`` wide.  A pane raises the count at the first
window that contains it and lowers it after the last, so a running sum gives
every window's count and a row is touched once instead of once per window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.epoch import floor_to


def tumbling_start(t: Column | str, size: int) -> Column:
    """Start of the ``size``-wide tumbling window holding epoch value ``t``."""
    return floor_to(t, size)


def _fan_out_partitions(df: DataFrame) -> int:
    """Partition count for a stage that fans rows out.

    An explicit count stops adaptive execution from coalescing the
    rows into a few partitions by their (small) size, which would leave the
    fanned-out work, ``size / slide`` times larger, to a few tasks.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def default_block(size: int, slide: int) -> int:
    """Block width for :func:`sliding_counts`: about 24 windows long, a multiple of ``slide``."""
    return slide * math.ceil(24 * size / slide)


def sliding_counts(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    size: int,
    slide: int,
    count_name: str = "count",
    block: int | None = None,
) -> DataFrame:
    """Rows per key in every sliding window ``[s, s + size)``, ``s`` a multiple of ``slide``.

    Returns ``window_start, window_end, *keys, <count_name>`` with one row for
    each window and key holding at least one row.  ``time_col`` is an epoch
    number (seconds or milliseconds, in the same unit as ``size`` and ``slide``).
    Rows with a null time are ignored.

    Plan: rows are counted per key and pane (partial aggregation folds hot
    keys map-side), and :func:`counts_over_spans` turns the pane counts into
    window counts.
    """
    keys = list(keys)
    pane = math.gcd(size, slide)
    if block is None:
        block = default_block(size, slide)
    if block % slide or block < size:
        raise ValueError("block must be a multiple of slide and at least size")
    panes = (
        df.where(F.col(time_col).isNotNull())
        .select(*keys, tumbling_start(time_col, pane).alias("_pane"))
        .groupBy(*keys, "_pane")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    first = floor_to(F.col("_pane") - F.lit(size), slide) + F.lit(slide)
    last = floor_to(F.col("_pane"), slide)
    counts = counts_over_spans(panes.select(*keys, "_n", first.alias("_first"), last.alias("_last")), keys, slide, block, count_name)
    return counts.select("window_start", (F.col("window_start") + F.lit(size)).alias("window_end"), *keys, count_name)


def counts_over_spans(spans: DataFrame, keys: Sequence[str], slide: int, block: int, count_name: str) -> DataFrame:
    """Per key and multiple of ``slide``, the sum of ``_n`` over the spans from ``_first`` to ``_last`` that hold it.

    Returns ``window_start, *keys, <count_name>`` where the sum is above 0.
    Spans are cut at multiples of ``block`` and hash-partitioned by ``(keys,
    block)``, so a hot key is spread over its blocks.  Within a block only the
    starts at which the sum changes are sorted and added up; the window rows
    between two changes are written out last and are neither shuffled nor
    aggregated.
    """
    blocks = spans.select(
        "*", F.explode(F.sequence(floor_to("_first", block), floor_to("_last", block), F.lit(block).cast("long"))).alias("_blk")
    )
    lo = F.greatest(F.col("_first"), F.col("_blk"))
    hi = F.least(F.col("_last"), F.col("_blk") + F.lit(block - slide))
    step = lambda at, by: F.struct(at.alias("_at"), by.cast("long").alias("_by"))
    steps = blocks.select(*keys, "_blk", F.inline(F.array(step(lo, F.col("_n")), step(hi + F.lit(slide), -F.col("_n")))))
    changes = steps.repartition(_fan_out_partitions(spans), *keys, "_blk").groupBy(*keys, "_blk", "_at").agg(F.sum("_by").alias("_by")).where("_by <> 0")
    in_time = Window.partitionBy(*keys, "_blk").orderBy("_at")
    so_far = F.sum("_by").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    levels = changes.select(*keys, "_at", so_far.alias(count_name), F.lead("_at").over(in_time).alias("_until")).where(F.col(count_name) > 0)
    starts = F.sequence("_at", F.col("_until") - F.lit(slide), F.lit(slide).cast("long"))
    return levels.select(F.explode(starts).alias("window_start"), *keys, count_name)


def tumbling_counts(df: DataFrame, time_col: str, keys: Sequence[str], size: int, count_name: str = "count") -> DataFrame:
    """Rows per key in tumbling windows ``[s, s + size)``; rows with a null time are ignored."""
    keys = list(keys)
    return (
        df.where(F.col(time_col).isNotNull())
        .groupBy(tumbling_start(time_col, size).alias("window_start"), *keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .select("window_start", (F.col("window_start") + F.lit(size)).alias("window_end"), *keys, count_name)
    )
