"""Ad-click analyses: windowed counts per province and ad, and the daily click cap.

The cap counts clicks per ``(province, ad_id, UTC day)`` in arrival order
(``seq``): clicks below the threshold pass, the click that reaches it raises
one alert, and later clicks that day are blocked.  The key is the province
as stored, so case, spaces and underscores matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.epoch import day_of_epoch_seconds, floor_to
from eventlens.operators.dedup import one_per_seq
from eventlens.operators.sequence import Chunking, plan_chunks, rank_within_key
from eventlens.operators.windows import sliding_counts

CAP_THRESHOLD = 100
HOUR, DAY = 3600, 86400
SLIDE = 5
CAP_KEYS = ["province", "ad_id", "day"]


def countable_clicks(ad_clicks: DataFrame) -> DataFrame:
    """Clicks with a province, ad and time, one per ``seq``, with their UTC ``day``."""
    rows = ad_clicks.where(F.col("province").isNotNull() & F.col("ad_id").isNotNull() & F.col("ts_s").isNotNull())
    rows = one_per_seq(rows.select("seq", "user_id", "province", "ad_id", "ts_s"))
    return rows.withColumn("day", day_of_epoch_seconds("ts_s"))


def ad_clicks_by_province(ad_clicks: DataFrame, size: int = HOUR, slide: int = SLIDE) -> DataFrame:
    """Clicks per province and ad in every sliding window, with no cap."""
    clicks = countable_clicks(ad_clicks)
    return sliding_counts(clicks, "ts_s", ["province", "ad_id"], size, slide, "clicks")


def click_cap(
    ad_clicks: DataFrame, threshold: int = CAP_THRESHOLD, chunking: Chunking | None = None, per_user: bool = False
) -> DataFrame:
    """Number every click within its key and day in arrival order and give it a status.

    With ``per_user`` each user has a cap of their own for every province and
    ad, and clicks without a user are left out.

    Returns ``seq, user_id, province, ad_id, day, click_no, status, ts_s`` with
    status ``pass`` below the threshold, ``alert`` at it and ``blocked`` above.
    The numbering is chunked by ``seq`` so a click farm's key is spread
    over many tasks.
    """
    if chunking is None:
        chunking = plan_chunks(ad_clicks, "seq")
    clicks = countable_clicks(ad_clicks)
    if per_user:
        clicks = clicks.where(F.col("user_id").isNotNull())
    numbered = rank_within_key(clicks, [*CAP_KEYS, *["user_id"] * per_user], ["seq"], chunking, "click_no")
    status = (
        F.when(F.col("click_no") < threshold, F.lit("pass"))
        .when(F.col("click_no") == threshold, F.lit("alert"))
        .otherwise(F.lit("blocked"))
    )
    return numbered.withColumn("status", status).select(
        "seq", "user_id", "province", "ad_id", "day", "click_no", "status", "ts_s"
    )


def click_cap_alerts(statuses: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Alert rows of the cap with the key's total clicks that day.

    ``statuses`` is the output of :func:`click_cap`; ``daily_totals`` has
    ``province, ad_id, day, clicks``.  Both sides of the join are at most one
    row per key and day.
    """
    alerts = statuses.where(F.col("status") == "alert")
    return alerts.join(daily_totals.withColumnRenamed("clicks", "clicks_that_day"), on=CAP_KEYS, how="inner").select(
        "province", "ad_id", "day", "seq", "user_id", "ts_s", "clicks_that_day"
    )


def daily_click_totals(ad_clicks: DataFrame) -> DataFrame:
    """Clicks per province, ad and UTC day."""
    return countable_clicks(ad_clicks).groupBy(*CAP_KEYS).agg(F.count(F.lit(1)).alias("clicks"))


def click_cap_daily_summary(ad_clicks: DataFrame, threshold: int = CAP_THRESHOLD) -> DataFrame:
    """Passed, alerted and blocked clicks per province, ad and day.

    Numbering is a permutation of ``1..clicks``, so the split follows from the
    day's total alone: one mergeable count, with no ordering or ranking.
    """
    totals = daily_click_totals(ad_clicks)
    n = F.col("clicks")
    return totals.select(
        *CAP_KEYS,
        n.alias("clicks"),
        F.least(n, F.lit(threshold - 1)).cast("long").alias("passed"),
        F.when(n >= threshold, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("alerted"),
        F.greatest(n - F.lit(threshold), F.lit(0)).cast("long").alias("blocked"),
    )


def ad_clicks_capped(statuses: DataFrame, size: int = HOUR, slide: int = SLIDE) -> DataFrame:
    """Sliding-window counts per province and ad over the clicks the cap lets pass."""
    passed = statuses.where(F.col("status") == "pass")
    return sliding_counts(passed, "ts_s", ["province", "ad_id"], size, slide, "clicks")


def ad_click_spikes(ad_clicks: DataFrame, least_clicks: int = CAP_THRESHOLD, factor: float = 3) -> DataFrame:
    """Hours in which an ad gets at least ``factor`` times its usual clicks from a province, and ``least_clicks``.

    Returns ``province, ad_id, hour_start, clicks, usual, clickers``.  ``usual``
    is the mean over the 24 hours before, in which hours without clicks count as
    0; a pair's first 24 hours have nothing to be compared with.  Clicks are
    folded per user and hour first, so a click farm leaves a few rows.
    """
    pair = ["province", "ad_id"]
    by_user = countable_clicks(ad_clicks).groupBy(*pair, floor_to("ts_s", HOUR).alias("hour_start"), "user_id").agg(F.count("*").alias("clicks"))
    hours = by_user.groupBy(*pair, "hour_start").agg(F.sum("clicks").alias("clicks"), F.count("user_id").alias("clickers"))
    by_hour = Window.partitionBy(*pair).orderBy("hour_start")
    before = F.coalesce(F.sum("clicks").over(by_hour.rangeBetween(-DAY, -1)), F.lit(0))
    hours = hours.withColumn("before", before).withColumn("first", F.first("hour_start").over(by_hour))
    # Multiplied out, so that no rounded quotient is compared.
    spikes = hours.where((F.col("clicks") >= least_clicks) & (F.col("clicks") * 24 >= F.col("before") * factor) & (F.col("hour_start") - F.col("first") >= DAY))
    return spikes.select(*pair, "hour_start", "clicks", (F.col("before") / 24).alias("usual"), "clickers")
