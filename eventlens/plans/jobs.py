"""Stand-alone jobs: read a feed location, run the analysis, write result tables.

Each ``run_*`` function takes the session, the input location (the feed's
parquet table, or a folder of text files for word count) and an output
folder.  Every result table ``<output>/<name>`` is versioned: a run writes
``<output>/<name>/run_id=<run_id>`` and readers take the newest version
(:func:`eventlens.sinks.tables.read_latest`), so a rerun replaces the table
for its readers without deleting anything.  Where a job has several outputs,
the first written table is read back for the others: the expensive part
(parsing, ranking) runs once and the lineage is cut at a table on shared
storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import access, ads, conversions, ingest, item_totals, logins, marketing, profiles, sensors, shoppers, text, traffic
from eventlens.operators.ranking import top_k
from eventlens.operators.sequence import plan_chunks
from eventlens.operators.windows import sliding_counts
from eventlens.sinks.kv import write_hash
from eventlens.sinks.tables import new_run_id, write_version
from eventlens.sources.feeds import FEED_SCHEMAS, read_feed
from eventlens.sources.text import read_lines


def _feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(path)


class _Run:
    """The output folder and version id of one job run."""

    def __init__(self, output: str, run_id: str | None):
        self.output = output
        self.run_id = run_id or new_run_id()

    def write(self, df: DataFrame, name: str, partition_by=None) -> str:
        return write_version(df, os.path.join(self.output, name), self.run_id, partition_by)


def run_hot_items(
    spark: SparkSession, input_path: str, output: str, run_id: str | None = None
) -> None:
    """Top three viewed items per sliding hour -> ``<output>/hot_items``."""
    run = _Run(output, run_id)
    run.write(traffic.hot_items(_feed(spark, input_path, "user_behavior")), "hot_items")


def run_page_views(
    spark: SparkSession, input_path: str, output: str, run_id: str | None = None
) -> None:
    """Page views per clock hour -> ``<output>/page_views``."""
    run = _Run(output, run_id)
    run.write(traffic.page_views(_feed(spark, input_path, "user_behavior")), "page_views")


def run_unique_visitors(
    spark: SparkSession, input_path: str, output: str, kv_client_factory=None, run_id: str | None = None
) -> None:
    """Exact and bitmap visitors per hour -> ``<output>/unique_visitors`` and ``<output>/unique_visitors_bitmap``.

    With ``kv_client_factory``, each hour's slot count is also published to the
    key-value store as field ``<window_start>`` of hash ``uv_slots``.
    """
    run = _Run(output, run_id)
    feed = _feed(spark, input_path, "user_behavior")
    run.write(traffic.unique_visitors(feed), "unique_visitors")
    bitmap_path = run.write(traffic.unique_visitors_bitmap(feed), "unique_visitors_bitmap")
    if kv_client_factory is not None:
        counts = spark.read.parquet(bitmap_path)
        write_hash(
            counts.select(
                F.lit("uv_slots").alias("hash_key"),
                F.col("window_start").cast("string").alias("field"),
                F.col("uv_slots").cast("string").alias("value"),
            ),
            kv_client_factory,
        )


def run_hot_urls(
    spark: SparkSession, input_path: str, output: str, run_id: str | None = None
) -> None:
    """Parsed requests, rejected lines and top three URLs -> ``requests``, ``rejects``, ``hot_urls``."""
    run = _Run(output, run_id)
    lines = _feed(spark, input_path, "access_log")
    requests_path = run.write(access.access_requests(lines), "requests")
    run.write(access.access_log_rejects(lines), "rejects")
    requests = spark.read.parquet(requests_path).select("url", F.unix_seconds("ts").alias("ts_s"))
    counts = sliding_counts(requests, "ts_s", ["url"], 600, 5, "hits")
    ranked = top_k(counts, ["window_end"], [F.col("hits").desc(), F.col("url").asc()], 3)
    run.write(ranked.select("window_end", "rank", "url", "hits"), "hot_urls")


def run_channel_counts(
    spark: SparkSession, input_path: str, output: str, run_id: str | None = None
) -> None:
    """Marketing events per channel and behaviour in sliding minutes -> ``<output>/channel_counts``."""
    run = _Run(output, run_id)
    run.write(marketing.channel_counts(_feed(spark, input_path, "marketing_events")), "channel_counts")


def run_ad_clicks(
    spark: SparkSession, input_path: str, output: str, threshold: int = ads.CAP_THRESHOLD, run_id: str | None = None
) -> None:
    """Click-cap statuses, alerts and capped window counts -> ``statuses``, ``alerts``, ``capped_counts``."""
    run = _Run(output, run_id)
    feed = _feed(spark, input_path, "ad_clicks")
    statuses_path = run.write(ads.click_cap(feed, threshold, plan_chunks(feed, "seq")), "statuses", partition_by=["status"])
    statuses = spark.read.parquet(statuses_path)
    run.write(ads.click_cap_alerts(statuses, ads.daily_click_totals(feed)), "alerts")
    run.write(ads.ad_clicks_capped(statuses), "capped_counts")


def run_ad_clicks_by_province(
    spark: SparkSession, input_path: str, output: str, run_id: str | None = None
) -> None:
    """Ad clicks per province and ad in sliding hours, without a cap -> ``<output>/ad_clicks_by_province``."""
    run = _Run(output, run_id)
    run.write(ads.ad_clicks_by_province(_feed(spark, input_path, "ad_clicks")), "ad_clicks_by_province")


def run_route_by_tags(
    spark: SparkSession, input_path: str, output: str, run_id: str | None = None
) -> None:
    """The readings of each tag in a folder of its own -> ``<output>/routed``, written in one pass."""
    run = _Run(output, run_id)
    readings = sensors.sensor_readings(_feed(spark, input_path, "sensor_lines"))
    run.write(sensors.route_by_tags(readings), "routed", partition_by=["tag"])


def run_login_failures(
    spark: SparkSession, input_path: str, output: str, arrival_order: bool = False, run_id: str | None = None
) -> None:
    """Quick repeated login failures -> ``<output>/login_failures``."""
    run = _Run(output, run_id)
    feed = _feed(spark, input_path, "login_events")
    run.write(logins.login_failures(feed, arrival_order=arrival_order), "login_failures")


def run_rising_alarm(
    spark: SparkSession, input_path: str, output: str, run_id: str | None = None
) -> None:
    """Readings, rejected lines and rising-level alarms -> ``readings``, ``rejects``, ``alarms``."""
    run = _Run(output, run_id)
    lines = _feed(spark, input_path, "sensor_lines")
    readings_path = run.write(sensors.sensor_readings(lines), "readings")
    run.write(sensors.sensor_line_rejects(lines), "rejects")
    readings = spark.read.parquet(readings_path)
    run.write(sensors.rising_alarm(readings), "alarms")


def run_word_count(
    spark: SparkSession, input_path: str, output: str, run_id: str | None = None
) -> None:
    """Token counts over every text file of ``input_path`` -> ``<output>/word_count``."""
    run = _Run(output, run_id)
    run.write(text.word_count(read_lines(spark, input_path)), "word_count")


#: Jobs that turn one feed into one table: the feed and the analysis.
_TABLES = {
    "sliding_unique_visitors": ("user_behavior", traffic.sliding_unique_visitors),
    "hot_items_by_category": ("user_behavior", traffic.hot_items_by_category),
    "user_sessions": ("user_behavior", shoppers.user_sessions),
    "related_items": ("user_behavior", shoppers.related_items),
    "channel_funnel": ("marketing_events", conversions.channel_funnel),
    "account_takeovers": ("login_events", logins.account_takeovers),
    "account_rings": ("login_events", logins.account_rings),
    "abandoned_carts": ("user_behavior", shoppers.abandoned_carts),
    "user_retention": ("user_behavior", shoppers.user_retention),
    "next_pages": ("access_log", access.next_pages),
    "ad_click_spikes": ("ad_clicks", ads.ad_click_spikes),
}


def run_table(spark: SparkSession, name: str, input_path: str, output: str, run_id: str | None = None) -> None:
    """Run the analysis ``name`` over its feed -> ``<output>/<name>``."""
    feed, analyse = _TABLES[name]
    _Run(output, run_id).write(analyse(_feed(spark, input_path, feed)), name)


def run_click_cap_by_user(
    spark: SparkSession, input_path: str, output: str, threshold: int = ads.CAP_THRESHOLD, run_id: str | None = None
) -> None:
    """Click statuses under a cap per user, and the alerts among them -> ``statuses_by_user``, ``alerts_by_user``."""
    run = _Run(output, run_id)
    statuses = run.write(ads.click_cap(_feed(spark, input_path, "ad_clicks"), threshold, per_user=True), "statuses_by_user")
    run.write(spark.read.parquet(statuses).where(F.col("status") == "alert"), "alerts_by_user")


def run_ad_conversions(
    spark: SparkSession, clicks_path: str, behavior_path: str, output: str, run_id: str | None = None
) -> None:
    """Purchases with the click that they are credited to, and the report per ad -> ``credited``, ``ad_conversions``."""
    run = _Run(output, run_id)
    clicks = _feed(spark, clicks_path, "ad_clicks")
    credited = run.write(conversions.credited_purchases(clicks, _feed(spark, behavior_path, "user_behavior")), "credited")
    run.write(conversions.ad_conversions(clicks, spark.read.parquet(credited)), "ad_conversions")


def run_user_profiles(
    spark: SparkSession, feeds_dir: str, output: str, run_id: str | None = None
) -> None:
    """One profile per person, from the feeds ``<feeds_dir>/<feed>.parquet`` -> ``<output>/user_profiles``."""
    feeds = [read_feed(spark, feeds_dir, name) for name in ("user_behavior", "ad_clicks", "login_events", "marketing_events")]
    _Run(output, run_id).write(profiles.user_profiles(*feeds), "user_profiles")


def run_daily_item_totals(spark: SparkSession, input_path: str, output: str) -> None:
    """Add one delivery of the shop click feed to the totals kept in ``<output>/daily_item_totals``."""
    item_totals.load_delivery(_feed(spark, input_path, "user_behavior"), os.path.join(output, "daily_item_totals"))


_INGEST = {
    "user_behavior": ingest.ingest_behavior,
    "ad_clicks": ingest.ingest_ad_clicks,
    "login_events": ingest.ingest_logins,
    "marketing_events": ingest.ingest_marketing,
}


def run_ingest(
    spark: SparkSession, feed_name: str, input_path: str, output: str, run_id: str | None = None
) -> None:
    """Typed clean table and quarantine of one tabular feed -> ``clean`` and ``quarantine``."""
    run = _Run(output, run_id)
    clean, rejects = _INGEST[feed_name](_feed(spark, input_path, feed_name))
    run.write(clean, "clean")
    run.write(rejects, "quarantine")


def run_ingest_sensors(
    spark: SparkSession, input_path: str, output: str, run_id: str | None = None
) -> None:
    """Typed readings and quarantine of the sensor feed -> ``readings`` and ``quarantine``."""
    run = _Run(output, run_id)
    lines = _feed(spark, input_path, "sensor_lines")
    run.write(sensors.sensor_readings(lines), "readings")
    run.write(sensors.sensor_line_rejects(lines), "quarantine")


def run_ingest_access_log(
    spark: SparkSession, input_path: str, output: str, run_id: str | None = None
) -> None:
    """Typed requests and quarantine of the web-server log -> ``requests`` and ``quarantine``."""
    run = _Run(output, run_id)
    lines = _feed(spark, input_path, "access_log")
    run.write(access.access_requests(lines), "requests")
    run.write(access.access_log_rejects(lines), "quarantine")
