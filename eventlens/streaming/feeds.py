"""Streaming ingest: the sensor topic into a readings table, and live word counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.parsing import split_dropping_trailing
from eventlens.operators.dedup import one_per_seq
from eventlens.operators.sensors import parse_sensor_lines
from eventlens.sinks.tables import batch_folders, read_batches, write_batch
from eventlens.sources.topic import partition_of
from eventlens.streaming.runner import batch_writer


def without_replays(handle: Callable[[DataFrame, int], None], positions: str) -> Callable[[DataFrame, int], None]:
    """Run a foreachBatch handler on messages that no earlier batch held.

    Positions (``seq``) only grow within a partition of the topic, so one row
    per partition, the last position read, tells a replay from a new message,
    however late it was received.  The table ``positions`` keeps those rows
    for each batch; a batch that runs again reads the ones before it.
    """

    def handle_new(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = one_per_seq(batch).withColumn("_partition", partition_of("seq"))
        before = [path for i, path in batch_folders(spark, positions).items() if i < batch_id]
        if before:
            last = spark.read.parquet(before[-1])
            new = new.join(last, "_partition", "left").where("_last IS NULL OR seq > _last").drop("_last")
        handle(new.drop("_partition"), batch_id)
        read = new.groupBy("_partition").agg(F.max("seq").alias("_last"))
        if before:
            read = read.unionByName(last).groupBy("_partition").agg(F.max("_last").alias("_last"))
        write_batch(read, positions, batch_id)

    return handle_new


def sensor_topic_handler(readings_path: str, rejects_path: str, positions_path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler appending the readings and rejected messages of parsed sensor lines to two tables."""
    return without_replays(
        batch_writer(
            {
                "readings": (
                    lambda b: b.where(F.col("reason").isNull()).select("seq", "arrival_ts", "sensor_id", "ts_s", "height"),
                    readings_path,
                ),
                "rejects": (lambda b: b.where(F.col("reason").isNotNull()).select("seq", "line", "reason"), rejects_path),
            }
        ),
        positions_path,
    )


def sensor_messages(stream: DataFrame) -> DataFrame:
    """Parsed sensor messages: ``seq, arrival_ts, line, sensor_id, ts_s, height, reason``."""
    return parse_sensor_lines(stream)


def word_counts_stream(lines: DataFrame) -> DataFrame:
    """Running token counts over a stream of text lines: ``word, count``.

    In update mode a micro-batch gives the new totals of the words in it.
    """
    words = lines.select(F.explode(split_dropping_trailing("line", " ")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def counts_table_handler(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler adding the changed totals of a batch to a table; read it with :func:`latest_counts`."""
    return lambda batch, batch_id: write_batch(batch, path, batch_id)


def latest_counts(spark: SparkSession, path: str) -> DataFrame:
    """The newest total of each word.  Totals only grow, so it is the largest."""
    return read_batches(spark, path).groupBy("word").agg(F.max("count").alias("count"))
