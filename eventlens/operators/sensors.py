"""Water-level sensor analyses.

A sensor message is ``sensor_id,ts_s,height``.  It is valid when it splits on
``,`` into exactly three fields, the id is non-empty, and time and height are
an optional ``-`` and ASCII digits that fit BIGINT and INT.  The id is kept as
written (case matters).  Order-sensitive jobs use ``seq``, the broker offset,
as arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.epoch import floor_div, floor_to
from eventlens.functions.parsing import strict_int, strict_long
from eventlens.operators.dedup import one_per_seq
from eventlens.operators.sequence import (
    Chunking,
    next_within_key,
    plan_chunks,
    previous_within_key,
    prior_max,
    rank_within_key,
)

READING = "struct<seq:bigint,ts_s:bigint,height:int>"


def parse_sensor_lines(lines: DataFrame) -> DataFrame:
    """Add ``sensor_id, ts_s, height`` and the first failing ``reason`` (null when valid)."""
    f = F.split(F.col("line"), ",", -1)
    parsed = lines.select(
        "seq",
        "arrival_ts",
        "line",
        F.size(f).alias("_n"),
        F.get(f, 0).alias("sensor_id"),
        F.get(f, 1).alias("_t"),
        F.get(f, 2).alias("_h"),
    ).select("*", strict_long("_t").alias("ts_s"), strict_int("_h").alias("height"))
    reason = (
        F.when(F.col("_n") != 3, F.lit("field_count"))
        .when(F.col("sensor_id") == "", F.lit("empty_id"))
        .when(F.col("ts_s").isNull(), F.lit("bad_time"))
        .when(F.col("height").isNull(), F.lit("bad_height"))
    )
    return parsed.withColumn("reason", reason).drop("_n", "_t", "_h")


def sensor_readings(lines: DataFrame) -> DataFrame:
    """Valid readings, one per ``seq``: ``seq, arrival_ts, sensor_id, ts_s, height``."""
    parsed = parse_sensor_lines(lines).where(F.col("reason").isNull())
    return one_per_seq(parsed.select("seq", "arrival_ts", "sensor_id", "ts_s", "height"))


def sensor_line_rejects(lines: DataFrame) -> DataFrame:
    """Malformed lines, one per ``seq``: ``seq, line, reason``."""
    parsed = parse_sensor_lines(lines).where(F.col("reason").isNotNull())
    return one_per_seq(parsed.select("seq", "line", "reason"))


# --- routing -----------------------------------------------------------------

def route_by_tags(readings: DataFrame) -> DataFrame:
    """Two routing tags per reading from the id's second character.

    ``a`` gives tags a and aa, ``b`` gives b and bb, anything else (an
    upper-case letter, a short id) gives c and cc.  Returns ``seq, sensor_id, tag``;
    select one output with ``where(tag == ...)``.
    """
    second = F.substring("sensor_id", 2, 1)
    tags = (
        F.when(second == "a", F.array(F.lit("a"), F.lit("aa")))
        .when(second == "b", F.array(F.lit("b"), F.lit("bb")))
        .otherwise(F.array(F.lit("c"), F.lit("cc")))
    )
    return readings.select("seq", "sensor_id", F.explode(tags).alias("tag"))


# --- alarms ------------------------------------------------------------------

def rising_alarm(readings: DataFrame, horizon_s: int = 5, chunking: Chunking | None = None) -> DataFrame:
    """Alarms for runs of readings that go ``horizon_s`` seconds without a flat or falling reading.

    Per sensor, readings are ordered by ``(ts_s, seq)``.  A run starts at the
    first reading and at every reading not higher than its predecessor; it
    alarms at ``start + horizon_s`` unless the next run starts no later than
    that.  Returns ``sensor_id, run_start_seq, run_start, alarm_ts``.
    """
    if chunking is None:
        chunking = plan_chunks(readings, "ts_s")
    order = ["ts_s", "seq"]
    with_prev = previous_within_key(readings, ["sensor_id"], order, chunking, ["height"], "prev")
    starts = with_prev.where(F.col("prev").isNull() | (F.col("height") <= F.col("prev.height"))).select(
        "sensor_id", "seq", "ts_s"
    )
    with_next = next_within_key(starts, ["sensor_id"], order, chunking, ["ts_s"], "next")
    deadline = F.col("ts_s") + F.lit(horizon_s)
    return with_next.where(F.col("next").isNull() | (F.col("next.ts_s") > deadline)).select(
        "sensor_id",
        F.col("seq").alias("run_start_seq"),
        F.col("ts_s").alias("run_start"),
        deadline.alias("alarm_ts"),
    )


# --- count windows -------------------------------------------------------------

def _numbered(readings: DataFrame, chunking: Chunking | None) -> DataFrame:
    if chunking is None:
        chunking = plan_chunks(readings, "seq")
    return rank_within_key(readings, ["sensor_id"], ["seq"], chunking, "_rn")


def count_window_tumbling(readings: DataFrame, size: int = 3, chunking: Chunking | None = None) -> DataFrame:
    """Sum of heights of each complete group of ``size`` readings per sensor, in arrival order.

    Returns ``sensor_id, window_no, last_seq, height_sum``; a partial tail gives no row.
    """
    numbered = _numbered(readings, chunking).withColumn("window_no", floor_div(F.col("_rn") - 1, size) + 1)
    groups = numbered.groupBy("sensor_id", "window_no").agg(
        F.count(F.lit(1)).alias("_k"),
        F.max_by("seq", "_rn").alias("last_seq"),
        F.sum("height").cast("long").alias("height_sum"),
    )
    return groups.where(F.col("_k") == size).select("sensor_id", "window_no", "last_seq", "height_sum")


def count_window_sliding(
    readings: DataFrame, size: int = 3, slide: int = 2, chunking: Chunking | None = None
) -> DataFrame:
    """On every ``slide``-th reading per sensor, the sum of the last ``size`` readings or fewer.

    Emission ``j`` happens at reading ``slide*j`` and covers readings
    ``max(1, slide*j - size + 1) .. slide*j``; reading ``r`` therefore feeds
    emissions ``ceil(r/slide) .. floor((r+size-1)/slide)``.  Each reading is
    fanned out to those few emissions and summed, with no per-sensor buffer.
    Returns ``sensor_id, emit_no, last_seq, height_sum``.
    """
    numbered = _numbered(readings, chunking)
    first = floor_div(F.col("_rn") + F.lit(slide - 1), slide)
    last = floor_div(F.col("_rn") + F.lit(size - 1), slide)
    # With a slide above the size, some readings feed no emission.
    fanned = numbered.where(first <= last).select(
        "sensor_id", "seq", "height", "_rn", F.explode(F.sequence(first, last)).alias("emit_no")
    )
    groups = fanned.groupBy("sensor_id", "emit_no").agg(
        F.max("_rn").alias("_top"),
        F.max_by("seq", "_rn").alias("last_seq"),
        F.sum("height").cast("long").alias("height_sum"),
    )
    return groups.where(F.col("_top") == F.col("emit_no") * slide).select(
        "sensor_id", "emit_no", "last_seq", "height_sum"
    )


# --- arrival-time (processing-time) windows --------------------------------------

def _arrival_window(size_s: int):
    us = F.unix_micros("arrival_ts")
    start = floor_to(us, size_s * 1_000_000)
    return F.timestamp_micros(start), F.timestamp_micros(start + F.lit(size_s * 1_000_000))


def arrival_window_sum(readings: DataFrame, size_s: int = 3) -> DataFrame:
    """Readings and height sum per sensor in tumbling windows of arrival time."""
    start, end = _arrival_window(size_s)
    return (
        readings.groupBy("sensor_id", start.alias("window_start"), end.alias("window_end"))
        .agg(F.count(F.lit(1)).alias("readings"), F.sum("height").cast("long").alias("height_sum"))
    )


def _reading_struct():
    return F.struct("seq", "ts_s", "height")


def arrival_window_rows(readings: DataFrame, size_s: int = 10) -> DataFrame:
    """Bounds and the full list of readings (ascending ``seq``) per sensor and arrival-time window."""
    start, end = _arrival_window(size_s)
    return readings.groupBy("sensor_id", start.alias("window_start"), end.alias("window_end")).agg(
        F.sort_array(F.collect_list(_reading_struct())).alias("readings")
    )


# --- event-time windows with watermarks -------------------------------------------

def late_row_labels(
    readings: DataFrame,
    size_s: int = 5,
    delay_ms: int = 3000,
    lateness_ms: int = 2000,
    chunking: Chunking | None = None,
) -> DataFrame:
    """Label every reading ``on_time``, ``late`` or ``dropped`` for tumbling event-time windows.

    The watermark before a reading is the largest event time (ms) of all
    readings with a smaller ``seq``, any sensor, minus ``delay_ms``.  With
    ``last`` the window's final millisecond, a reading is on time while the
    watermark is below ``last``, late for ``lateness_ms`` more, then dropped.
    Returns ``seq, sensor_id, ts_s, height, window_start, window_end, label``.
    """
    if chunking is None:
        chunking = plan_chunks(readings, "seq")
    with_max = prior_max(readings, "seq", "ts_s", chunking, "_m")
    start = floor_to("ts_s", size_s)
    # Any BIGINT is a valid time; in milliseconds it may need more than 64 bits.
    last = (start + F.lit(size_s)).cast("decimal(20,0)") * 1000 - 1
    watermark = F.col("_m").cast("decimal(20,0)") * 1000 - F.lit(delay_ms)
    label = (
        F.when(F.col("_m").isNull() | (watermark < last), F.lit("on_time"))
        .when(watermark < last + F.lit(lateness_ms), F.lit("late"))
        .otherwise(F.lit("dropped"))
    )
    return with_max.select(
        "seq",
        "sensor_id",
        "ts_s",
        "height",
        start.alias("window_start"),
        (start + F.lit(size_s)).alias("window_end"),
        label.alias("label"),
    )


def event_window_rows(
    readings: DataFrame,
    size_s: int = 5,
    delay_ms: int = 3000,
    lateness_ms: int = 0,
    chunking: Chunking | None = None,
) -> DataFrame:
    """Readings of each event-time window per sensor, as finally emitted.

    Dropped readings are left out.  ``emissions`` counts how often the window
    fires: once if it has an on-time reading, plus once per late reading.
    Returns ``sensor_id, window_start, window_end, readings, emissions``.
    """
    labelled = late_row_labels(readings, size_s, delay_ms, lateness_ms, chunking)
    kept = labelled.where(F.col("label") != "dropped")
    return kept.groupBy("sensor_id", "window_start", "window_end").agg(
        F.sort_array(F.collect_list(_reading_struct())).alias("readings"),
        (
            F.max(F.when(F.col("label") == "on_time", 1).otherwise(0))
            + F.count(F.when(F.col("label") == "late", 1))
        ).cast("long").alias("emissions"),
    )


# --- processing-time timers --------------------------------------------------------

def keyed_timer(readings: DataFrame) -> DataFrame:
    """An ``element`` row per reading, plus a ``timer`` row per sensor and arrival millisecond.

    A timer registered for "now" fires at once; timers of one sensor due at
    the same millisecond merge.  Returns ``kind, sensor_id, seq, at``.
    """
    elements = readings.select(
        F.lit("element").alias("kind"), "sensor_id", "seq", F.lit(None).cast("timestamp").alias("at")
    )
    due = F.timestamp_millis(F.unix_millis("arrival_ts"))
    timers = readings.select("sensor_id", due.alias("at")).distinct().select(
        F.lit("timer").alias("kind"), "sensor_id", F.lit(None).cast("bigint").alias("seq"), "at"
    )
    return elements.unionByName(timers)
