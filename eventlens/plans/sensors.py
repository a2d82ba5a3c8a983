"""Sensor queries over the ``sensor_lines`` feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import sensors
from eventlens.operators.sequence import plan_chunks
from eventlens.sources.feeds import read_feed


def _lines(spark: SparkSession, in_dir: str) -> DataFrame:
    return read_feed(spark, in_dir, "sensor_lines")


def _readings(spark: SparkSession, in_dir: str) -> DataFrame:
    return sensors.sensor_readings(_lines(spark, in_dir))


def ingest_sensors(spark: SparkSession, in_dir: str) -> DataFrame:
    """Typed readings parsed from the raw sensor lines."""
    return _readings(spark, in_dir)


def sensor_line_rejects(spark: SparkSession, in_dir: str) -> DataFrame:
    """Malformed sensor lines with the first reason they fail."""
    return sensors.sensor_line_rejects(_lines(spark, in_dir))


def route_by_tags(spark: SparkSession, in_dir: str) -> DataFrame:
    """Each reading with its two routing tags."""
    return sensors.route_by_tags(_readings(spark, in_dir))


def rising_alarm(spark: SparkSession, in_dir: str) -> DataFrame:
    """Alarms for runs that go five seconds without a flat or falling reading."""
    return sensors.rising_alarm(_readings(spark, in_dir))


def count_window_tumbling(spark: SparkSession, in_dir: str) -> DataFrame:
    """Height sums of each complete group of three readings per sensor."""
    lines = _lines(spark, in_dir)
    return sensors.count_window_tumbling(sensors.sensor_readings(lines), chunking=plan_chunks(lines, "seq"))


def count_window_sliding(spark: SparkSession, in_dir: str) -> DataFrame:
    """Height sums of the last three readings on every second reading per sensor."""
    lines = _lines(spark, in_dir)
    return sensors.count_window_sliding(sensors.sensor_readings(lines), chunking=plan_chunks(lines, "seq"))


def arrival_window_sum(spark: SparkSession, in_dir: str) -> DataFrame:
    """Readings and height sum per sensor in three-second arrival-time windows."""
    return sensors.arrival_window_sum(_readings(spark, in_dir))


def arrival_window_rows(spark: SparkSession, in_dir: str) -> DataFrame:
    """Readings per sensor in ten-second arrival-time windows."""
    return sensors.arrival_window_rows(_readings(spark, in_dir))


def event_window_rows(spark: SparkSession, in_dir: str) -> DataFrame:
    """Readings per sensor in five-second event-time windows, three seconds of disorder allowed."""
    lines = _lines(spark, in_dir)
    rows = sensors.event_window_rows(sensors.sensor_readings(lines), chunking=plan_chunks(lines, "seq"))
    return rows.drop("emissions")


def event_window_rows_punctuated(spark: SparkSession, in_dir: str) -> DataFrame:
    """As :func:`event_window_rows` with every reading moving the watermark to its own time."""
    lines = _lines(spark, in_dir)
    rows = sensors.event_window_rows(sensors.sensor_readings(lines), delay_ms=0, chunking=plan_chunks(lines, "seq"))
    return rows.drop("emissions")


def event_window_rows_lateness(spark: SparkSession, in_dir: str) -> DataFrame:
    """Event-time windows with two seconds of allowed lateness; late readings re-emit their window."""
    lines = _lines(spark, in_dir)
    return sensors.event_window_rows(
        sensors.sensor_readings(lines), lateness_ms=2000, chunking=plan_chunks(lines, "seq")
    )


def late_row_labels(spark: SparkSession, in_dir: str) -> DataFrame:
    """Every reading labelled on_time, late or dropped."""
    lines = _lines(spark, in_dir)
    labels = sensors.late_row_labels(sensors.sensor_readings(lines), chunking=plan_chunks(lines, "seq"))
    return labels.select("seq", "sensor_id", "ts_s", "window_end", "label")


def keyed_timer(spark: SparkSession, in_dir: str) -> DataFrame:
    """Element rows per reading and merged processing-time timer rows."""
    return sensors.keyed_timer(_readings(spark, in_dir))
