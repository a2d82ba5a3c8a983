"""Streams whose micro-batches are short and out of order give what the batch forms give."""

from __future__ import annotations

import pytest

from eventlens.operators import ads, ingest, sensors
from eventlens.sources.feeds import FEED_SCHEMAS
from eventlens.streaming import jobs, stateful

FAR = 4_102_444_800  # closes every window


def land(spark, feed, folder, batches):
    """One folder per batch, so that each becomes a micro-batch of its own."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, FEED_SCHEMAS[feed]).coalesce(1).write.parquet(f"{folder}/{i:03d}")
    return lambda: spark.readStream.schema(FEED_SCHEMAS[feed]).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def view(seq, ts_s):
    return (seq, seq, 7, 1, "pv", ts_s)  # made-up page view


def click(seq, ts_s):
    return (seq, 5, 9, "north", "town", ts_s)  # made-up ad click


def test_a_wrong_date_does_not_reset_the_click_cap_and_late_clicks_do_not_stop_the_counts(spark, tmp_path):
    day = 1_772_400_000
    batches = [[click(i, day + i) for i in range(60)], [click(60, day + 10 * 86400)], [click(i, day + i - 7200) for i in range(61, 121)], [click(999, FAR)]]
    source = land(spark, "ad_clicks", str(tmp_path / "in"), batches)
    for q in jobs.start_ad_clicks_capped_job(source, str(tmp_path / "out"), str(tmp_path / "ck"), available_now=True):
        q.awaitTermination()
    expected = ads.click_cap(spark.createDataFrame(sum(batches, []), FEED_SCHEMAS["ad_clicks"]))
    got = spark.read.parquet(str(tmp_path / "out" / "statuses")).select("seq", "click_no", "status")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.select(got.columns).collect()))
    assert spark.read.parquet(str(tmp_path / "out" / "alerts")).count() == 1
    assert spark.read.parquet(str(tmp_path / "out" / "clicks")).count() > 0


def test_times_beyond_the_range_of_a_timestamp_are_set_aside(spark):
    clean, rejects = ingest.ingest_behavior(spark.createDataFrame([view(1, 3000), view(2, 3000 * 10**12)], FEED_SCHEMAS["user_behavior"]))
    assert [r["seq"] for r in clean.collect()] == [1]
    assert [tuple(r) for r in rejects.select("seq", "reason").collect()] == [(2, "impossible_ts_s")]


def test_sensor_windows_take_any_time_and_any_slide(spark):
    readings = spark.createDataFrame([(i, "ta-1", 10**18 if i == 3 else 100 + i, 10**i) for i in range(6)], "seq long, sensor_id string, ts_s long, height int")
    assert sensors.late_row_labels(readings).count() == 6
    sums = sensors.count_window_sliding(readings, size=1, slide=3)
    assert sorted(r["height_sum"] for r in sums.collect()) == [100, 100_000]
