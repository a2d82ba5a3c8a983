"""From advertising to purchases and installs: who did what after which click."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.dedup import one_per_seq
from eventlens.operators.sequence import Chunking, latest_within_key, plan_chunks

PURCHASE = "buy"
DAY = 86400


def ad_clicks_with_user(ad_clicks: DataFrame) -> DataFrame:
    """Clicks with a user, ad and time, one per ``seq``: ``seq, user_id, ad_id, ts_s``."""
    known = F.col("user_id").isNotNull() & F.col("ad_id").isNotNull() & F.col("ts_s").isNotNull()
    return one_per_seq(ad_clicks.where(known).select("seq", "user_id", "ad_id", "ts_s"))


def credited_purchases(ad_clicks: DataFrame, behavior: DataFrame, lookback_s: int = DAY, chunking: Chunking | None = None) -> DataFrame:
    """Purchases with the buyer's latest ad click in the ``lookback_s`` seconds before.

    Returns ``user_id, seq, ts_s, ad_id, click_seq, click_ts_s``, one row per
    purchase that has such a click.  Clicks and purchases of a user are read in
    one pass by event time, so no purchase is paired with more than one click.
    """
    bought = behavior.where((F.col("behavior") == PURCHASE) & F.col("user_id").isNotNull() & F.col("ts_s").isNotNull())
    clicks = ad_clicks_with_user(ad_clicks).withColumn("bought", F.lit(0))
    both = clicks.unionByName(one_per_seq(bought.select("seq", "user_id", "ts_s")).withColumn("bought", F.lit(1)), allowMissingColumns=True)
    # At equal times the click comes first.
    order = ["ts_s", "bought", "seq"]
    found = latest_within_key(both, ["user_id"], order, chunking or plan_chunks(ad_clicks, "ts_s"), F.col("bought") == 0, ["seq", "ts_s", "ad_id"], "click")
    credited = found.where((F.col("bought") == 1) & (F.col("ts_s") - F.col("click.ts_s") <= lookback_s))
    return credited.select("user_id", "seq", "ts_s", "click.ad_id", F.col("click.seq").alias("click_seq"), F.col("click.ts_s").alias("click_ts_s"))


def _events_and_users(rows: DataFrame, events: str, users: str) -> DataFrame:
    """Rows and distinct users per ad; a user's rows are folded first."""
    return rows.groupBy("ad_id", "user_id").agg(F.count("*").alias("n")).groupBy("ad_id").agg(F.sum("n").alias(events), F.count("*").alias(users))


def ad_conversions(ad_clicks: DataFrame, credited: DataFrame) -> DataFrame:
    """Clicks, clickers, credited purchases and buyers per ad that was clicked.

    ``credited`` is the output of :func:`credited_purchases`.
    """
    report = _events_and_users(ad_clicks_with_user(ad_clicks), "clicks", "clickers").join(_events_and_users(credited, "purchases", "buyers"), "ad_id", "left")
    return report.fillna(0, ["purchases", "buyers"])


def channel_funnel(marketing: DataFrame, stages: tuple[str, str, str] = ("click", "download", "install")) -> DataFrame:
    """Users per channel that reached each of three stages in order: ``channel, clicked, downloaded, installed``.

    A user installed in order if some download lies between the first click and
    the last install, so these two times are all that is kept of the other
    stages; equal times count as in order.
    """
    click, download, install = stages
    rows = marketing.where(F.col("user_id").isNotNull() & F.col("behavior").isNotNull() & F.col("channel").isNotNull() & F.col("ts_ms").isNotNull())
    at = lambda kind: F.when(F.col("behavior") == kind, F.col("ts_ms"))
    users = rows.groupBy("channel", "user_id").agg(F.min(at(click)).alias("clicked"), F.max(at(download)).alias("downloaded"), F.max(at(install)).alias("installed"))
    downloads = rows.where(F.col("behavior") == download).select("channel", "user_id", "ts_ms").distinct()
    between = users.where("clicked <= installed").join(downloads, ["channel", "user_id"]).where("ts_ms BETWEEN clicked AND installed")
    ordered = between.groupBy("channel").agg(F.count_distinct("user_id").alias("installed"))
    reached = users.groupBy("channel").agg(F.count("clicked").alias("clicked"), F.count(F.when(F.col("downloaded") >= F.col("clicked"), 1)).alias("downloaded"))
    return reached.join(ordered, "channel", "left").fillna(0, ["installed"])
