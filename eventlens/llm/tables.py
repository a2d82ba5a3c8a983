"""Intermediate tables and fixed-size counters shared by the operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.hashing import mix
from eventlens.session import checkpoint_root


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage at a table that outlives lost executors, and keeps
    a costly step from running once for each of its readers.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hashed_counts(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int = 20) -> np.ndarray:
    """Count hashes over the whole of ``df`` in ``2**bits`` counters.

    ``hashes`` yields unsigned 64-bit hashes of a batch; the top bits choose
    the counter, so a counter is never below the true count of a hash in it.
    The result has a fixed size (4 MB at 20 bits) at any input size: that is
    why it may be sent to every task.
    """
    parts, shift = 64, np.uint64(64 - bits)

    def count(batches):
        total = np.zeros(1 << bits, dtype=np.int64)
        for batch in batches:
            for h in hashes(batch):
                total += np.bincount((h >> shift).astype(np.int64), minlength=1 << bits)
        yield _rows(total.reshape(parts, -1), range(parts))

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = np.frombuffer(data.as_buffer(), dtype=np.uint32).astype(np.int64)
                sums[part] = sums[part] + values if part in sums else values
        if sums:
            yield _rows(np.stack(list(sums.values())), sums)

    def _rows(values, keys):
        values = np.minimum(values, (1 << 32) - 1).astype("<u4")
        return pa.record_batch({"part": pa.array(list(keys), pa.int32()), "counts": pa.array([v.tobytes() for v in values], pa.binary())})

    schema = "part int, counts binary"
    total = np.zeros((parts, (1 << bits) // parts), dtype=np.uint32)
    for row in df.mapInArrow(count, schema).repartition(8, "part").mapInArrow(add, schema).collect():
        total[row["part"]] = np.frombuffer(row["counts"], dtype=np.uint32)
    return total.reshape(-1)


def key_filter(keys: DataFrame) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """A function that drops most rows of a batch whose first column is not in that of ``keys``, to move less through a later join.

    The filter has a fixed size, so it lets some others pass; it never drops a
    row that is wanted.  Both first columns are long.
    """

    def hashes(batch):
        return mix(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64))

    wanted = keys.sparkSession.sparkContext.broadcast(hashed_counts(keys, lambda batch: [hashes(batch)]) > 0)
    return lambda batch: batch.filter(pa.array(wanted.value[(hashes(batch) >> np.uint64(44)).astype(np.int64)]))


def only(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` without most of those that :func:`key_filter` can tell are not in ``keys``."""
    passing = key_filter(keys)
    return rows.mapInArrow(lambda batches: map(passing, batches), rows.schema)


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links(a, b)``: one row ``(node, component)`` per node that has a link.

    The component is its smallest node.  Every pass gives each node the
    smallest label among its neighbours and then follows that label one step,
    so long chains halve; each pass is written, never collected.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component")), "labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
            .join(labels, "node")
            .select("node", F.least("near", "component").alias("near"), F.col("component").alias("was"))
        )
        step = labels.select(F.col("node").alias("near"), F.col("component").alias("next"))
        labels = written(near.join(step, "near").select("node", F.least("near", "next").alias("component"), "was"), "labels")
        if labels.where("component <> was").isEmpty():
            return labels.select("node", "component")
