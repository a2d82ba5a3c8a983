"""Merge two feeds, each mapped its own way, into one activity stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.dedup import one_per_seq


def merge_activity(behavior: DataFrame, marketing: DataFrame) -> DataFrame:
    """Shop clicks and marketing events as ``source, seq, user_id, activity, ts_ms``.

    Each feed is deduplicated on its own ``seq``; rows equal across feeds are
    all kept (a union, not a set union).
    """
    shop = one_per_seq(behavior).select(
        F.lit("shop").alias("source"),
        "seq",
        "user_id",
        F.col("behavior").alias("activity"),
        (F.col("ts_s") * 1000).alias("ts_ms"),
    )
    market = one_per_seq(marketing).select(
        F.lit("marketing").alias("source"), "seq", "user_id", F.col("behavior").alias("activity"), "ts_ms"
    )
    return shop.unionByName(market)
