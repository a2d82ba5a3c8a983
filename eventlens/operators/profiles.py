"""One profile per person over the shop, ad, sign-in and marketing feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.epoch import floor_div
from eventlens.operators.dedup import one_per_seq

PAGE_VIEW, PURCHASE, FAIL, INSTALL = "pv", "buy", "fail", "install"


def _shopping(behavior: DataFrame) -> DataFrame:
    """Per user: latest time, views, purchases, latest purchase and most viewed category."""
    events = one_per_seq(behavior.select("seq", "user_id", "category_id", "behavior", "ts_s"))
    did = lambda kind: F.col("behavior") == kind
    by_category = events.groupBy("user_id", "category_id").agg(
        F.max("ts_s").alias("last"), F.count_if(did(PAGE_VIEW)).alias("views"), F.count_if(did(PURCHASE)).alias("purchases"),
        F.max(F.when(did(PURCHASE), F.col("ts_s"))).alias("bought"),
    )
    # Of equally viewed categories the smaller id has the larger complement.
    liked = F.when(F.col("category_id").isNotNull() & (F.col("views") > 0), F.struct("views", F.bitwise_not("category_id").alias("id")))
    return by_category.groupBy("user_id").agg(
        F.max("last").alias("last_active_s"), F.sum("views").alias("views"), F.sum("purchases").alias("purchases"),
        F.max("bought").alias("last_purchase_s"), F.bitwise_not(F.max(liked)["id"]).alias("top_category"),
    )


def _acquisition(marketing: DataFrame) -> DataFrame:
    """Per user: latest time and the channel of the first install that names one."""
    installed = (F.col("behavior") == INSTALL) & F.col("channel").isNotNull() & F.col("ts_ms").isNotNull()
    first = F.min(F.when(installed, F.struct("ts_ms", "seq", "channel")))
    return marketing.groupBy("user_id").agg(floor_div(F.max("ts_ms"), 1000).alias("last_active_s"), first["channel"].alias("channel"))


def user_profiles(behavior: DataFrame, ad_clicks: DataFrame, login_events: DataFrame, marketing: DataFrame) -> DataFrame:
    """One row per user of any feed.

    Returns ``user_id, last_active_s, views, purchases, last_purchase_s,
    top_category, ad_clicks, failed_logins, channel``; what never happened counts
    0 or is null.  Each feed is folded to one row per user before they meet, so
    the feeds are stacked and grouped once instead of joined.
    """
    behavior, ad_clicks, login_events, marketing = (f.where("user_id IS NOT NULL") for f in (behavior, ad_clicks, login_events, marketing))
    clicks = one_per_seq(ad_clicks.select("seq", "user_id", "ts_s")).groupBy("user_id").agg(F.max("ts_s").alias("last_active_s"), F.count("*").alias("ad_clicks"))
    attempts = one_per_seq(login_events.select("seq", "user_id", "event_type", "ts_s"))
    signins = attempts.groupBy("user_id").agg(F.max("ts_s").alias("last_active_s"), F.count_if(F.col("event_type") == FAIL).alias("failed_logins"))
    stacked = _shopping(behavior)
    for part in (clicks, signins, _acquisition(marketing)):
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    counts = {"views", "purchases", "ad_clicks", "failed_logins"}
    columns = ["last_active_s", "views", "purchases", "last_purchase_s", "top_category", "ad_clicks", "failed_logins", "channel"]
    # At most one of a user's rows has a value, but for the latest time.
    return stacked.groupBy("user_id").agg(*(F.coalesce(F.max(c), F.lit(0).cast("long")).alias(c) if c in counts else F.max(c).alias(c) for c in columns))
