"""Shop traffic analyses over the click stream (``user_behavior``).

Input columns: ``seq, user_id, item_id, category_id, behavior, ts_s``.
Behaviour values are compared exactly as stored: ``'PV'`` and ``' pv'`` are
not page views.  Times are epoch seconds; a bad device time (such as 0) is
kept and simply lands in its own window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.bitmap import bitmap_slot
from eventlens.functions.epoch import floor_to
from eventlens.operators.dedup import one_per_seq
from eventlens.operators.ranking import top_k
from eventlens.operators.windows import counts_over_spans, default_block, sliding_counts, tumbling_start

PAGE_VIEW = "pv"
HOUR = 3600


def page_view_events(behavior: DataFrame, page_view: str = PAGE_VIEW) -> DataFrame:
    """One row per page-view event with a known item and time."""
    rows = behavior.where(
        (F.col("behavior") == page_view) & F.col("item_id").isNotNull() & F.col("ts_s").isNotNull()
    ).select("seq", "item_id", "ts_s")
    return one_per_seq(rows)


def item_window_counts(behavior: DataFrame, size: int = HOUR, slide: int = 300, page_view: str = PAGE_VIEW) -> DataFrame:
    """Page views per item in every sliding window: ``window_start, window_end, item_id, clicks``."""
    return sliding_counts(page_view_events(behavior, page_view), "ts_s", ["item_id"], size, slide, "clicks")


def hot_items(behavior: DataFrame, k: int = 3, size: int = HOUR, slide: int = 300, page_view: str = PAGE_VIEW) -> DataFrame:
    """The ``k`` most viewed items of every sliding window.

    Ties go to the smaller item id.  Returns ``window_end, rank, item_id, clicks``
    with ``window_end`` the exclusive end in epoch seconds.
    """
    counts = item_window_counts(behavior, size, slide, page_view)
    ranked = top_k(counts, ["window_end"], [F.col("clicks").desc(), F.col("item_id").asc()], k)
    return ranked.select("window_end", "rank", "item_id", "clicks")


def hot_items_by_category(behavior: DataFrame, k: int = 3, size: int = HOUR, slide: int = 300, page_view: str = PAGE_VIEW) -> DataFrame:
    """The ``k`` most viewed items of each category in every sliding window, ties to the smaller item.

    Returns ``window_end, category_id, rank, item_id, clicks``.  An item that is
    stored with several categories is counted in each.
    """
    rows = behavior.where((F.col("behavior") == page_view) & F.col("item_id").isNotNull() & F.col("category_id").isNotNull() & F.col("ts_s").isNotNull())
    views = one_per_seq(rows.select("seq", "category_id", "item_id", "ts_s"))
    counts = sliding_counts(views, "ts_s", ["category_id", "item_id"], size, slide, "clicks")
    ranked = top_k(counts, ["window_end", "category_id"], [F.col("clicks").desc(), F.col("item_id").asc()], k)
    return ranked.select("window_end", "category_id", "rank", "item_id", "clicks")


def _hour_bounds() -> list:
    return [F.col("window_start"), (F.col("window_start") + F.lit(HOUR)).alias("window_end")]


def page_views(behavior: DataFrame, page_view: str = PAGE_VIEW) -> DataFrame:
    """Page-view events per clock hour: ``window_start, window_end, pv``."""
    rows = one_per_seq(
        behavior.where((F.col("behavior") == page_view) & F.col("ts_s").isNotNull()).select("seq", "ts_s")
    )
    return (
        rows.groupBy(tumbling_start("ts_s", HOUR).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("pv"))
        .select(*_hour_bounds(), "pv")
    )


def _visits(behavior: DataFrame) -> DataFrame:
    """Distinct (hour, user) pairs over all behaviours; map-side partial aggregation folds repeats."""
    return (
        behavior.where(F.col("user_id").isNotNull() & F.col("ts_s").isNotNull())
        .select(tumbling_start("ts_s", HOUR).alias("window_start"), "user_id")
        .distinct()
    )


def unique_visitors(behavior: DataFrame) -> DataFrame:
    """Exact distinct users per clock hour over all behaviours: ``window_start, window_end, uv``."""
    return _visits(behavior).groupBy("window_start").agg(F.count(F.lit(1)).alias("uv")).select(*_hour_bounds(), "uv")


def sliding_unique_visitors(behavior: DataFrame, size: int = HOUR, slide: int = 300) -> DataFrame:
    """Exact distinct users in every window ``[s, s + size)``, ``s`` a multiple of ``slide``: ``window_start, window_end, uv``.

    Distinct counts of neighbouring windows do not add up, so nothing is counted
    per window.  An event lies in a run of windows; the runs of a user, taken in
    order and without the windows that an earlier one already covers, say where
    the user enters and leaves.  Summing these steps over time gives every
    window.  A user has at most one run per slide, and the steps that meet at
    the end are as many as there are slides in the feed.
    """
    runs = (
        behavior.where(F.col("user_id").isNotNull() & F.col("ts_s").isNotNull())
        .select("user_id", (floor_to(F.col("ts_s") - F.lit(size), slide) + F.lit(slide)).alias("first"), floor_to("ts_s", slide).alias("last"))
        .distinct()
    )
    covered = F.lag("last").over(Window.partitionBy("user_id").orderBy("first", "last"))
    fresh = runs.select(F.greatest("first", covered + F.lit(slide)).alias("first"), "last").where("first <= last")
    spans = fresh.groupBy(F.col("first").alias("_first"), F.col("last").alias("_last")).agg(F.count("*").alias("_n"))
    windows = counts_over_spans(spans, [], slide, default_block(size, slide), "uv")
    return windows.select("window_start", (F.col("window_start") + F.lit(size)).alias("window_end"), "uv")


def unique_visitors_bitmap(behavior: DataFrame) -> DataFrame:
    """Occupied bitmap slots per clock hour: ``window_start, window_end, uv_slots``.

    The slot hash is computed once per distinct (hour, user), not per event.
    """
    slots = _visits(behavior).select("window_start", bitmap_slot("user_id").alias("slot")).distinct()
    return slots.groupBy("window_start").agg(F.count(F.lit(1)).alias("uv_slots")).select(*_hour_bounds(), "uv_slots")


def new_visitors(behavior: DataFrame) -> DataFrame:
    """Per hour and occupied slot, the earliest-arriving row that occupied it.

    Returns ``window_start, window_end, slot, user_id, first_seq``.  Each user's
    first arrival per hour is found before slots are hashed; all sums in
    between are plain numbers, so they stay in hash tables and heavy users are
    folded before any shuffle.
    """
    rows = behavior.where(F.col("user_id").isNotNull() & F.col("ts_s").isNotNull())
    visits = rows.groupBy(tumbling_start("ts_s", HOUR).alias("window_start"), "user_id").agg(F.min("seq").alias("seq"))
    first = visits.groupBy("window_start", bitmap_slot("user_id").alias("slot")).agg(
        F.min_by("user_id", "seq").alias("user_id"), F.min("seq").alias("first_seq")
    )
    return first.select(*_hour_bounds(), "slot", "user_id", "first_seq")


def unique_visitors_approx(behavior: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct users per clock hour in fixed memory (HyperLogLog++).

    ``relative_sd`` sets the sketch size: 0.01 keeps about 16 K registers per
    hour whatever the number of users.  Returns ``window_start, window_end, uv_estimate``.
    """
    rows = behavior.where(F.col("user_id").isNotNull() & F.col("ts_s").isNotNull())
    return (
        rows.groupBy(tumbling_start("ts_s", HOUR).alias("window_start"))
        .agg(F.approx_count_distinct("user_id", relative_sd).alias("_est"))
        .select(*_hour_bounds(), F.greatest(F.col("_est"), F.lit(1)).cast("long").alias("uv_estimate"))
    )


def hourly_traffic_summary(behavior: DataFrame, page_view: str = PAGE_VIEW) -> DataFrame:
    """Page views, exact visitors and bitmap visitors per clock hour.

    Returns ``window_start, window_end, pv, uv, uv_slots``; each count is 0
    where the hour has no matching rows.  Views and visitors are folded apart
    and only the hourly tables are joined.
    """
    rows = behavior.where(F.col("ts_s").isNotNull()).withColumn("window_start", tumbling_start("ts_s", HOUR))
    visits = rows.select("window_start", "user_id").distinct()
    views = rows.where(F.col("behavior") == page_view).select("window_start", "seq").distinct().groupBy("window_start").agg(F.count("seq").alias("pv"))
    slots = (
        visits.where(F.col("user_id").isNotNull())
        .groupBy("window_start", bitmap_slot("user_id").alias("slot"))
        .agg(F.count("user_id").alias("users"))
        .groupBy("window_start")
        .agg(F.sum("users").alias("uv"), F.count("slot").alias("uv_slots"))
    )
    hours = visits.select("window_start").distinct().join(views, "window_start", "left").join(slots, "window_start", "left")
    return hours.na.fill(0, ["pv", "uv", "uv_slots"]).select(*_hour_bounds(), "pv", "uv", "uv_slots")
