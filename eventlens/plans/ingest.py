"""Typed ingest queries of the tabular feeds, and the merged activity stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import ingest, merge
from eventlens.sources.feeds import read_feed


def ingest_behavior(spark: SparkSession, in_dir: str) -> DataFrame:
    """Clean shop clicks, one per offset."""
    return ingest.ingest_behavior(read_feed(spark, in_dir, "user_behavior"))[0]


def ingest_ad_clicks(spark: SparkSession, in_dir: str) -> DataFrame:
    """Clean ad clicks, one per offset."""
    return ingest.ingest_ad_clicks(read_feed(spark, in_dir, "ad_clicks"))[0]


def ingest_logins(spark: SparkSession, in_dir: str) -> DataFrame:
    """Clean sign-in attempts, one per offset."""
    return ingest.ingest_logins(read_feed(spark, in_dir, "login_events"))[0]


def ingest_marketing(spark: SparkSession, in_dir: str) -> DataFrame:
    """Clean marketing events with millisecond times, one per offset."""
    return ingest.ingest_marketing(read_feed(spark, in_dir, "marketing_events"))[0]


def merge_streams(spark: SparkSession, in_dir: str) -> DataFrame:
    """Shop clicks and marketing events as one user activity stream."""
    return merge.merge_activity(read_feed(spark, in_dir, "user_behavior"), read_feed(spark, in_dir, "marketing_events"))
