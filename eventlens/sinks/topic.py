"""Message topics: one keyless message per feed row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.dedup import one_per_seq


def topic_messages(lines: DataFrame) -> DataFrame:
    """Payload ``seq, value``: the line exactly as stored, one message per ``seq``.

    Lines are not parsed, trimmed or filtered; an empty line is an empty message.
    """
    return one_per_seq(lines.select("seq", F.col("line").alias("value")))


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send ``value`` (UTF-8) of every row to ``topic`` with no key.

    Needs the Spark Kafka connector on the classpath.  Delivery is at least
    once: a retried task may repeat its messages.
    """
    (
        messages.select(F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
