"""Find every window of a fixed width that occurs more than once in a corpus.

Each window has an anchor: the item inside it with the least hash, which only
its content decides, so equal windows have equal anchors.  Successive windows
with one anchor are a run.  Runs meet by anchor: if all runs of an anchor are
equal, so are all their windows.  Only where runs with one anchor differ, which
is at the ends of repeats, are single windows compared.

Runs travel as packed arrays.  Each task first settles the runs that repeat
within its own rows and passes on one of each, so a text copied millions of
times reaches the others once per task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.hashing import text_slices
from eventlens.llm.tables import written

_RUN = np.dtype([("key", "<u8"), ("same", "<u8"), ("doc", "<i8"), ("start", "<i8"), ("windows", "<i4")])
_SPAN = np.dtype([("doc", "<i8"), ("start", "<i8"), ("end", "<i8")])
_FOUND = "doc_id long, start long, end long, key long, windows int"


@dataclass
class Scan:
    """How a kind of text is read: in words, or in bytes.

    ``runs(data, offsets)`` gives row, anchor hash, content hash, start and
    number of windows of every run.  ``pack(data, starts, counts)`` gives what
    is needed of some runs of one text to compare their windows.
    ``compare(keys, packed)`` takes such runs with their anchors and gives run,
    place in the run and content number of each window; equal windows have equal
    numbers, and windows that cannot repeat may be left out.
    """

    width: int
    runs: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]
    pack: Callable[[np.ndarray, np.ndarray, np.ndarray], list[bytes]]
    compare: Callable[[np.ndarray, list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]]


def repeated_spans(docs: DataFrame, scan: Scan, keep_first: bool) -> DataFrame:
    """``doc_id, spans``: what repeated windows of ``docs(doc_id, text)`` cover, as ``[start, end)`` pairs.

    With ``keep_first`` the first copy of a window, by document and place, is
    left out; rows that share an id are one document then, whose windows are no
    repeats of themselves.  Spans may overlap.
    """
    spark, width = docs.sparkSession, scan.width
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def find(batches):
        held, size = [], 0
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                row, key, same, start, windows = scan.runs(data, offsets)
                runs = np.empty(len(row), dtype=_RUN)
                runs["doc"] = rows.column(0).to_numpy()[row]
                runs["key"], runs["same"], runs["start"], runs["windows"] = key, same, start, windows
                held.append(runs)
                size += len(runs)
                if size > 1_000_000:
                    yield settle(np.concatenate(held))
                    held, size = [], 0
        if size:
            yield settle(np.concatenate(held))

    def settle(runs):
        """Mark the runs that repeat here, and deal out one of each by its anchor."""
        runs, again = _kinds(runs)
        gone = _merged(_spans(again))
        part = (runs["key"] % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        runs, edges = runs[order], np.searchsorted(part[order], np.arange(parts + 1))
        here = np.searchsorted(np.arange(parts) * len(gone) // parts, np.arange(len(gone)), side="right") if len(gone) else np.zeros(0, dtype=int)
        columns = [[_packed(runs[a:b]) for a, b in zip(edges[:-1], edges[1:])], [_packed(gone[here == p + 1]) if len(gone) else b"" for p in range(parts)]]
        return pa.record_batch([pa.array(range(parts), pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], names=["part", "runs", "gone"])

    def meet(batches):
        """Settle the runs that repeat; pass on one of each kind, with its key, where an anchor has several kinds."""
        tables = [b for b in batches]
        runs = np.concatenate([np.zeros(0, dtype=_RUN), *(_unpacked(x, _RUN) for b in tables for x in b.column(1).to_pylist())])
        gone = np.concatenate([np.zeros(0, dtype=_SPAN), *(_unpacked(x, _SPAN) for b in tables for x in b.column(2).to_pylist())])
        runs, again = _kinds(runs)
        yield _found(np.concatenate([gone, _spans(again)]))
        fresh = _changes(runs["key"])
        runs = runs[~(fresh & np.append(fresh[1:], True))]
        yield _found(_spans(runs), runs["key"].view(np.int64), runs["windows"])

    def _kinds(runs):
        """The first run of each kind, and the runs whose windows all repeat."""
        runs = runs[np.lexsort((runs["start"], runs["doc"], runs["same"], runs["key"]))]
        lead = _changes(runs["key"], runs["same"])
        return runs[lead], runs[_again(lead, runs["doc"], runs["start"])]

    def _again(lead, doc, start):
        """Which of some sorted entries are repeats; ``lead`` marks the first of each kind."""
        if not keep_first:
            return ~(lead & np.append(lead[1:], True))
        first = np.flatnonzero(lead)[np.cumsum(lead) - 1]
        return (doc != doc[first]) | (start != start[first])

    def _spans(runs):
        out = np.empty(len(runs), dtype=_SPAN)
        out["doc"], out["start"], out["end"] = runs["doc"], runs["start"], runs["start"] + runs["windows"] + width - 1
        return out

    found = written(docs.mapInArrow(find, "part int, runs binary, gone binary").repartition(parts, "part").mapInArrow(meet, _FOUND), "runs")

    def open_up(batches):
        """What is needed to compare the runs that are still open, dealt out by anchor."""
        reader = zstandard.ZstdDecompressor()
        for batch in batches:
            docs_, keys, starts, windows = [], [], [], []
            for doc, packed, runs in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                runs = runs.values
                start, count = runs.field("start").to_numpy(), runs.field("windows").to_numpy()
                windows += scan.pack(np.frombuffer(reader.decompress(packed), dtype=np.uint8), start, count)
                keys += runs.field("key").to_pylist()
                starts += start.tolist()
                docs_ += [doc] * len(start)
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(docs_, pa.int64()), pa.array(starts, pa.int64()), pa.array(windows, pa.binary())], names=["key", "doc_id", "start", "windows"])

    def compare(batches):
        """Windows that occur twice; reads its rows sorted by anchor and holds a megabyte of runs or one anchor."""
        held, size = [], 0
        for batch in batches:
            for at in range(0, len(batch), 2000):
                held.append(batch.slice(at, 2000))
                size += held[-1].column(3).nbytes
                if size > 1 << 20:
                    table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                    keys = table.column(0).to_numpy()
                    cut = int(np.searchsorted(keys, keys[-1]))
                    if cut:
                        yield twice(table.slice(0, cut))
                    held = [table.slice(cut)]
                    size = held[0].column(3).nbytes
        if held:
            yield twice(pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    def twice(rows):
        run, place, kind = scan.compare(rows.column(0).to_numpy(), rows.column(3).to_pylist())
        doc, start = rows.column(1).to_numpy()[run], rows.column(2).to_numpy()[run] + place
        order = np.lexsort((start, doc, kind))
        again = order[_again(_changes(kind[order]), doc[order], start[order])]
        out = np.empty(len(again), dtype=_SPAN)
        out["doc"], out["start"], out["end"] = doc[again], start[again], start[again] + width
        return _found(_merged(out))

    still_open = found.where("key IS NOT NULL").groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "key")).alias("open"))
    rest = (
        packed_texts(docs)
        .join(still_open.hint("merge"), "doc_id")  # see packed_texts
        .mapInArrow(open_up, "key long, doc_id long, start long, windows binary")
        .repartition(parts, "key")
        .sortWithinPartitions("key")
        .mapInArrow(compare, _FOUND)
    )
    spans = found.where("key IS NULL").select("doc_id", "start", "end").union(rest.select("doc_id", "start", "end"))
    return written(spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "spans")


def packed_texts(docs: DataFrame, passing: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch) -> DataFrame:
    """``doc_id, packed``: each text compressed in UTF-8, to move less through a shuffle; null is empty.

    Columns of ``docs`` after these two go along as they are.
    Each Python step of a task needs a process of its own, which keeps its
    memory.  So ``passing`` may drop rows in this step, and joins that lead to
    another one should shuffle (``hint("merge")``), which ends the task here.
    """

    def pack(batches):
        coder = zstandard.ZstdCompressor(level=1)
        for batch in map(passing, batches):
            packed = pa.array([coder.compress((x.as_py() or "").encode()) for x in batch.column(1)], pa.binary())
            yield pa.record_batch([batch.column(0), packed, *batch.columns[2:]], names=["doc_id", "packed", *batch.schema.names[2:]])

    return docs.mapInArrow(pack, T.StructType([*T.StructType.fromDDL("doc_id long, packed binary"), *docs.schema[2:]]))


def cut_out(docs: DataFrame, spans: DataFrame, result: Callable[[bytes, np.ndarray], dict], schema: str) -> DataFrame:
    """Apply ``result(text, spans)`` to every text with its merged spans; gives ``doc_id`` and the columns of ``schema``.

    Columns of ``docs`` after id and text follow as they are.
    """
    names = [c.strip().split()[0] for c in schema.split(",")]

    def cut(batches):
        reader = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for doc, packed, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                ranges = np.zeros(0, dtype=_SPAN)
                if found.is_valid:
                    ranges = np.zeros(len(found.values), dtype=_SPAN)
                    ranges["start"], ranges["end"] = found.values.field("start").to_numpy(), found.values.field("end").to_numpy()
                merged = _merged(ranges)
                rows.append({"doc_id": doc} | result(reader.decompress(packed), np.stack([merged["start"], merged["end"]], axis=1)))
            table = pa.Table.from_pylist(rows, schema=target)
            for name in others:
                table = table.append_column(name, batch.column(batch.schema.get_field_index(name)))
            yield from table.to_batches()

    target = pa.schema([("doc_id", pa.int64()), *((n, {"long": pa.int64(), "string": pa.string()}[c.split()[1]]) for n, c in zip(names, schema.split(",")))])
    others = docs.columns[2:]
    joined = packed_texts(docs).join(spans.hint("merge"), "doc_id", "left").select("doc_id", "packed", "spans", *others)
    return joined.mapInArrow(cut, T.StructType([*T.StructType.fromDDL(f"doc_id long, {schema}"), *docs.schema[2:]]))


def places(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner and place of every item, for owners that have so many items."""
    return np.repeat(np.arange(len(counts)), counts), np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """True where a sorted row differs from the one before in any of the columns."""
    out = np.ones(len(columns[0]), dtype=bool)
    out[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return out


def _merged(spans: np.ndarray) -> np.ndarray:
    """Unite spans of a document that overlap or touch."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["start"], spans["doc"]))]
    fresh = _changes(spans["doc"])
    # Running maxima of the ends, restarted at each document by adding its number.
    group = np.cumsum(fresh) * (int(spans["end"].max()) + 1)
    reach = np.maximum.accumulate(spans["end"] + group) - group
    fresh[1:] |= spans["start"][1:] > reach[:-1]
    first = np.flatnonzero(fresh)
    out = spans[first]
    out["end"] = np.maximum.reduceat(reach, first)
    return out


def _packed(a: np.ndarray) -> bytes:
    """Column after column, which compresses better than row after row."""
    return b"".join(np.ascontiguousarray(a[n]).tobytes() for n in a.dtype.names)


def _unpacked(data: bytes, kind: np.dtype) -> np.ndarray:
    out, at = np.empty(len(data) // kind.itemsize, dtype=kind), 0
    for n in kind.names:
        out[n] = np.frombuffer(data, dtype=kind[n], count=len(out), offset=at)
        at += len(out) * kind[n].itemsize
    return out


def _found(spans: np.ndarray, keys: np.ndarray | None = None, windows: np.ndarray | None = None) -> pa.RecordBatch:
    none = pa.nulls(len(spans))
    return pa.record_batch(
        [pa.array(spans["doc"]), pa.array(spans["start"]), pa.array(spans["end"]), none.cast(pa.int64()) if keys is None else pa.array(keys), none.cast(pa.int32()) if windows is None else pa.array(windows)],
        names=["doc_id", "start", "end", "key", "windows"],
    )
