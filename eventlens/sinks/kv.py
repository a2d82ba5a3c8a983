"""Key-value hash sink: ``HSET <hash> <field> <value>`` from each row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENSOR_HASH = "sensor"


def hash_entries(lines: DataFrame, hash_key: str = SENSOR_HASH) -> DataFrame:
    """Final content of the hash: one ``hash_key, field, value`` per distinct line.

    Field and value are both the line, byte-exact.  Setting a field again to
    the same value changes nothing, so the distinct lines are the whole
    result and replays or reruns leave it unchanged.
    """
    return (
        lines.select(F.col("line").alias("field"))
        .distinct()
        .select(F.lit(hash_key).alias("hash_key"), "field", F.col("field").alias("value"))
    )


def write_hash(entries: DataFrame, client_factory: Callable[[], object], batch_size: int = 1000) -> None:
    """Write ``hash_key, field, value`` rows from the executors.

    ``client_factory`` is called once per partition and must return an object
    with ``hset(name, key, value)``; if it also has ``pipeline()`` the writes
    are sent in batches of ``batch_size``.  Idempotent: a retry rewrites the
    same values.
    """

    def write_partition(rows):
        client = client_factory()
        pipe = client.pipeline() if hasattr(client, "pipeline") else None
        sink = pipe or client
        pending = 0
        for r in rows:
            sink.hset(r["hash_key"], r["field"], r["value"])
            pending += 1
            if pipe is not None and pending >= batch_size:
                pipe.execute()
                pending = 0
        if pipe is not None and pending:
            pipe.execute()

    entries.foreachPartition(write_partition)
