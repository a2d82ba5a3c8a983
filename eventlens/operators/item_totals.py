"""A stored table of daily totals per product, kept up to date delivery by delivery.

The table's folder holds two tables of complete batches: the events loaded so
far, and the totals of each day, of which the newest batch counts.  Nothing is
overwritten or deleted.  One update may run at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.epoch import day_of_epoch_seconds
from eventlens.operators.dedup import one_per_seq
from eventlens.sinks.tables import batch_folders, read_batches, write_batch

EVENTS = "seq long, item_id long, user_id long, behavior string, day date"
TOTALS = "item_id long, views long, carts long, favs long, purchases long, users long, day date"
KINDS = {"views": "pv", "carts": "cart", "favs": "fav", "purchases": "buy"}


def item_events(behavior: DataFrame) -> DataFrame:
    """Events with a product and time, one per ``seq``, with their UTC ``day``."""
    rows = behavior.where(F.col("item_id").isNotNull() & F.col("ts_s").isNotNull())
    return one_per_seq(rows.select("seq", "item_id", "user_id", "behavior", day_of_epoch_seconds("ts_s").alias("day")))


def daily_totals(events: DataFrame) -> DataFrame:
    """``day, item_id, views, carts, favs, purchases, users`` of :func:`item_events`; a user's events are folded first."""
    by_user = events.groupBy("day", "item_id", "user_id").agg(*(F.count_if(F.col("behavior") == kind).alias(c) for c, kind in KINDS.items()))
    return by_user.groupBy("day", "item_id").agg(*(F.sum(c).alias(c) for c in KINDS), F.count("user_id").alias("users"))


def load_delivery(behavior: DataFrame, table: str) -> None:
    """Add a delivery of the click feed to the totals stored under ``table``.

    Events that an earlier delivery brought are left out, whatever delivery
    their copies come in.  Then the days of this delivery are totalled anew from
    all their events; other days stay as they are.  After an interruption, load
    the delivery again: what was complete is found, the rest is added, and
    nothing is counted twice.
    """
    spark = behavior.sparkSession
    arrived = item_events(behavior)
    # A list of calendar days, which the scans below use to skip other days' files.
    days = [row["day"] for row in arrived.select("day").distinct().collect()]
    stored = lambda: read_batches(spark, f"{table}/events", EVENTS).where(F.col("day").isin(days))
    _append(arrived.join(stored(), ["day", "seq"], "left_anti"), f"{table}/events")
    _append(daily_totals(stored()), f"{table}/totals")


def _append(rows: DataFrame, table: str) -> None:
    write_batch(rows, table, max(batch_folders(rows.sparkSession, table), default=-1) + 1, ["day"])


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """The totals as they stand: of every day those that were written last."""
    totals = read_batches(spark, f"{table}/totals", TOTALS)
    newest = totals.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return totals.join(newest, ["day", "batch_id"]).select("day", "item_id", *KINDS, "users")
