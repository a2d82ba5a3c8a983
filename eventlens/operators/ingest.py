"""Typed ingest of the tabular feeds, with a quarantine for incomplete rows.

Each feed loads into one row per ``seq`` (replays dropped) with text kept
exactly as stored and the epoch time turned into a UTC timestamp.  A row
missing any required field goes to the quarantine with the first missing
field as its reason, and so does one whose time no timestamp can hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.dedup import one_per_seq


def _missing_reason(required: Sequence[str]) -> Column:
    reason = None
    for c in required:
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit(f"missing_{c}")) if reason is None else reason.when(cond, F.lit(f"missing_{c}"))
    return reason


#: The last second of the year 9999, the latest that a timestamp can be read back from.
_LATEST_S = 253_402_300_799


def _split(feed: DataFrame, required: Sequence[str], columns: Sequence[Column | str]) -> tuple[DataFrame, DataFrame]:
    time = "ts_ms" if "ts_ms" in required else "ts_s"
    latest = _LATEST_S * (1000 if time == "ts_ms" else 1)
    impossible = ~F.coalesce(F.col(time).between(-latest, latest), F.lit(True))
    flagged = feed.withColumn("reason", F.coalesce(_missing_reason(required), F.when(impossible, F.lit(f"impossible_{time}"))))
    clean = one_per_seq(flagged.where(F.col("reason").isNull()).select(*columns))
    rejects = one_per_seq(flagged.where(F.col("reason").isNotNull()).select("seq", "reason"))
    return clean, rejects


def ingest_behavior(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean shop clicks ``seq, user_id, item_id, category_id, behavior, ts`` and the quarantine."""
    return _split(
        feed,
        ["user_id", "item_id", "category_id", "behavior", "ts_s"],
        ["seq", "user_id", "item_id", "category_id", "behavior", F.timestamp_seconds("ts_s").alias("ts")],
    )


def ingest_ad_clicks(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean ad clicks ``seq, user_id, ad_id, province, city, ts`` and the quarantine."""
    return _split(
        feed,
        ["user_id", "ad_id", "province", "city", "ts_s"],
        ["seq", "user_id", "ad_id", "province", "city", F.timestamp_seconds("ts_s").alias("ts")],
    )


def ingest_logins(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean sign-in attempts ``seq, user_id, ip, event_type, ts`` and the quarantine."""
    return _split(
        feed,
        ["user_id", "ip", "event_type", "ts_s"],
        ["seq", "user_id", "ip", "event_type", F.timestamp_seconds("ts_s").alias("ts")],
    )


def ingest_marketing(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean marketing events ``seq, user_id, behavior, channel, ts`` (millisecond times) and the quarantine."""
    return _split(
        feed,
        ["user_id", "behavior", "channel", "ts_ms"],
        ["seq", "user_id", "behavior", "channel", F.timestamp_millis("ts_ms").alias("ts")],
    )
