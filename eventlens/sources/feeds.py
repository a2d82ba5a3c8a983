"""The seven raw feeds and their fixed schemas.

Every feed is read with an explicit schema: no inference, no evolution.  A
feed row carries ``seq``, its arrival offset in the feed; an at-least-once
replay repeats a row in every column, ``seq`` included.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FEED_SCHEMAS: dict[str, str] = {
    # shop click stream: who did what to which item, epoch seconds
    "user_behavior": "seq BIGINT, user_id BIGINT, item_id BIGINT, category_id BIGINT, "
    "behavior STRING, ts_s BIGINT",
    # raw web-server log lines
    "access_log": "seq BIGINT, line STRING",
    # ad clicks with region, epoch seconds
    "ad_clicks": "seq BIGINT, user_id BIGINT, ad_id BIGINT, province STRING, city STRING, "
    "ts_s BIGINT",
    # sign-in attempts, epoch seconds
    "login_events": "seq BIGINT, user_id BIGINT, ip STRING, event_type STRING, ts_s BIGINT",
    # app promotion funnel, epoch milliseconds
    "marketing_events": "seq BIGINT, user_id BIGINT, behavior STRING, channel STRING, "
    "ts_ms BIGINT",
    # water-level sensor messages as received from the broker
    "sensor_lines": "seq BIGINT, arrival_ts TIMESTAMP, line STRING",
    # free text in corpus order
    "text_lines": "line_id BIGINT, line STRING",
}


def feed_path(in_dir: str, name: str) -> str:
    """Location of feed ``name`` inside an input folder (``<dir>/<name>.parquet``)."""
    return os.path.join(in_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, in_dir: str, name: str) -> DataFrame:
    """Read feed ``name`` from ``in_dir`` with its fixed schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(in_dir, name))


def stream_feed(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder of parquet files of feed ``name`` as an unbounded stream.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each
    micro-batch so a backlog is consumed in arrival order.
    """
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
