"""Repeated login failures.

Successes are ignored, so fail, success, fail still compares the two
failures.  Each failure is compared with the user's previous failure; it
alerts when its time minus the previous time is at most ``max_gap_s``.  The
difference is signed: in arrival order an older failure that arrives after
a newer one always alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.dedup import one_per_seq
from eventlens.operators.graph import connected_components
from eventlens.operators.sequence import Chunking, latest_within_key, plan_chunks, previous_within_key, rank_within_key

FAIL, SUCCESS = "fail", "success"
MAX_GAP_S = 2


def failures(login_events: DataFrame, fail: str = FAIL) -> DataFrame:
    """Failed attempts with a user and time, one per ``seq``: ``user_id, seq, ts_s``."""
    rows = login_events.where(
        (F.col("event_type") == fail) & F.col("user_id").isNotNull() & F.col("ts_s").isNotNull()
    )
    return one_per_seq(rows.select("user_id", "seq", "ts_s"))


def login_failures(
    login_events: DataFrame,
    max_gap_s: int = MAX_GAP_S,
    arrival_order: bool = False,
    chunking: Chunking | None = None,
) -> DataFrame:
    """Alerts for quick repeated failures: ``user_id, seq, ts_s, prev_seq, prev_ts_s, gap_s``.

    By default failures are ordered by event time then ``seq``; with
    ``arrival_order`` they are ordered by ``seq`` alone, as a live feed sees them.
    """
    order = ["seq"] if arrival_order else ["ts_s", "seq"]
    if chunking is None:
        chunking = plan_chunks(login_events, order[0])
    fails = failures(login_events)
    paired = previous_within_key(fails, ["user_id"], order, chunking, ["seq", "ts_s"], "prev")
    gap = F.col("ts_s") - F.col("prev.ts_s")
    return paired.where(F.col("prev").isNotNull() & (gap <= max_gap_s)).select(
        "user_id",
        "seq",
        "ts_s",
        F.col("prev.seq").alias("prev_seq"),
        F.col("prev.ts_s").alias("prev_ts_s"),
        gap.alias("gap_s"),
    )


def account_takeovers(login_events: DataFrame, least_failures: int = 2, max_gap_s: int = MAX_GAP_S, chunking: Chunking | None = None) -> DataFrame:
    """Sign-ins that succeed right after at least ``least_failures`` quick failures of the same user.

    Returns ``user_id, seq, ts_s, ip, failures, first_fail_ts_s``.  By event
    time, a burst starts anew after every success and after more than
    ``max_gap_s`` seconds without an attempt.  A success knows its place among
    the user's attempts and where its burst started; the difference is the
    number of failures, however many chunks the burst runs through.
    """
    chunking = chunking or plan_chunks(login_events, "ts_s")
    order = ["ts_s", "seq"]
    known = F.col("event_type").isin(FAIL, SUCCESS) & F.col("user_id").isNotNull() & F.col("ts_s").isNotNull()
    attempts = one_per_seq(login_events.where(known).select("user_id", "seq", "ts_s", "ip", (F.col("event_type") == SUCCESS).alias("success")))
    attempts = previous_within_key(attempts, ["user_id"], order, chunking, ["ts_s", "success"])
    goes_on = ~F.col("prev.success") & (F.col("ts_s") - F.col("prev.ts_s") <= max_gap_s)
    attempts = attempts.withColumn("starts", ~F.coalesce(goes_on, F.lit(False))).drop("prev")
    placed = rank_within_key(attempts, ["user_id"], order, chunking, "place")
    bursts = latest_within_key(placed, ["user_id"], order, chunking, F.col("starts"), ["place", "ts_s"], "first")
    failures = F.col("place") - F.col("first.place")
    return bursts.where(F.col("success") & ~F.col("starts") & (failures >= least_failures)).select(
        "user_id", "seq", "ts_s", "ip", failures.alias("failures"), F.col("first.ts_s").alias("first_fail_ts_s")
    )


def account_rings(login_events: DataFrame) -> DataFrame:
    """Accounts tied together by successful sign-ins from shared addresses, directly or through others.

    Returns ``user_id, ring_id, accounts, addresses``; ``ring_id`` is the ring's
    smallest account.  Each account of an address is linked to the smallest one
    there, so an address shared by many gives one link per account, not all pairs.
    """
    known = (F.col("event_type") == SUCCESS) & F.col("user_id").isNotNull() & F.col("ip").isNotNull()
    used = login_events.where(known).select("user_id", "ip").distinct()
    first = used.groupBy("ip").agg(F.min("user_id").alias("first"))
    links = used.join(first, "ip").where("user_id <> first").select(F.col("user_id").alias("a"), F.col("first").alias("b"))
    members = connected_components(links).select(F.col("node").alias("user_id"), F.col("component").alias("ring_id")).checkpoint()
    # All accounts of an address are in one ring, so the smallest one stands for the address.
    addresses = first.withColumnRenamed("first", "user_id").join(members, "user_id").groupBy("ring_id").agg(F.count("*").alias("addresses"))
    sizes = members.groupBy("ring_id").agg(F.count("*").alias("accounts")).join(addresses, "ring_id")
    return members.join(sizes, "ring_id").select("user_id", "ring_id", "accounts", "addresses")
