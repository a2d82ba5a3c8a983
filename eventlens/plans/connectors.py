"""Payload tables of the external sinks fed by ``sensor_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.sinks import hash_entries, search_documents, topic_messages, user_rows
from eventlens.sources.feeds import read_feed


def _lines(spark: SparkSession, in_dir: str) -> DataFrame:
    return read_feed(spark, in_dir, "sensor_lines")


def publish_sensor_topic(spark: SparkSession, in_dir: str) -> DataFrame:
    """One keyless topic message per sensor line."""
    return topic_messages(_lines(spark, in_dir))


def sensor_rows_to_sql_table(spark: SparkSession, in_dir: str) -> DataFrame:
    """One ``user(id, name, age)`` row per sensor line."""
    return user_rows(_lines(spark, in_dir))


def sensor_latest_to_kv(spark: SparkSession, in_dir: str) -> DataFrame:
    """Final content of the ``sensor`` hash: each distinct line as field and value."""
    return hash_entries(_lines(spark, in_dir))


def sensor_docs_to_index(spark: SparkSession, in_dir: str) -> DataFrame:
    """One search document per sensor line."""
    return search_documents(_lines(spark, in_dir))
