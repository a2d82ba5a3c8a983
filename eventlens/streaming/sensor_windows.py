"""Live windows over sensor readings, by event time with late readings and by arrival time.

The streams take parsed readings (``seq, arrival_ts, sensor_id, ts_s, height``).
Spark keeps one row of state per sensor and open window and drops it once the
watermark has passed the window's last chance to change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sinks.tables import read_batches
from eventlens.streaming.stateful import use_rocksdb_state

READING = ("seq", "ts_s", "height")
#: The seconds that a timestamp can hold; readings beyond move no watermark and have windows of their own.
FIRST_S, LAST_S = -62_135_596_800, 253_402_300_799


def event_window_rows_stream(readings: DataFrame, size_s: int = 5, disorder_s: int = 3, lateness_s: int = 2) -> DataFrame:
    """Readings of each event-time window per sensor, emitted again whenever a reading joins it.

    To be run in update mode: every micro-batch emits the windows that it
    changed, with all their readings so far in ascending ``seq``.  A window
    stays open until the newest reading of any sensor is ``disorder_s +
    lateness_s`` past its end; readings after that are left out, and so are
    those whose time no timestamp can hold.  Replays change nothing.
    """
    use_rocksdb_state(readings.sparkSession)
    timed = readings.where(F.col("ts_s").between(FIRST_S, LAST_S)).withColumn("ts", F.timestamp_seconds("ts_s")).withWatermark("ts", f"{disorder_s + lateness_s} seconds")
    windows = timed.groupBy("sensor_id", F.window("ts", f"{size_s} seconds").alias("window")).agg(F.sort_array(F.collect_set(F.struct(*READING))).alias("readings"))
    return windows.select("sensor_id", F.unix_seconds("window.start").alias("window_start"), F.unix_seconds("window.end").alias("window_end"), "readings")


def last_emissions(spark: SparkSession, table: str) -> DataFrame:
    """The newest emission of each window in a table of micro-batches of :func:`event_window_rows_stream`."""
    emitted = read_batches(spark, table).groupBy("sensor_id", "window_start", "window_end")
    return emitted.agg(F.max_by("readings", "batch_id").alias("readings"))


def _arrivals(readings: DataFrame, size_s: int, delay: str):
    use_rocksdb_state(readings.sparkSession)
    timed = readings.withWatermark("arrival_ts", delay).select("arrival_ts", "sensor_id", *READING).dropDuplicates(["seq", "arrival_ts"])
    return timed.groupBy("sensor_id", F.window("arrival_ts", f"{size_s} seconds").alias("window"))


def arrival_window_sum_stream(readings: DataFrame, size_s: int = 3, delay: str = "1 second") -> DataFrame:
    """Readings and height sum per sensor in windows of arrival time, each once it is final.

    The broker's receive time is the clock, so a reading is never late however
    old its own time is.  ``delay`` is how far the partitions of a topic may be
    read apart.
    """
    sums = _arrivals(readings, size_s, delay).agg(F.count("*").alias("readings"), F.sum("height").alias("height_sum"))
    return sums.select("sensor_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "readings", "height_sum")


def arrival_window_rows_stream(readings: DataFrame, size_s: int = 10, delay: str = "1 second") -> DataFrame:
    """The readings per sensor and window of arrival time, in ascending ``seq``, each window once it is final."""
    rows = _arrivals(readings, size_s, delay).agg(F.sort_array(F.collect_list(F.struct(*READING))).alias("readings"))
    return rows.select("sensor_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "readings")
