"""Streaming jobs equal their batch forms on small feeds landed in several files, across a restart."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import functions as F

from eventlens.operators import logins, sensors
from eventlens.operators import ads as batch_ads
from eventlens.sources.feeds import FEED_SCHEMAS
from eventlens.streaming import feeds, stateful
from eventlens.streaming.runner import start_foreach_batch, start_to_table

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
FAR = 4102444800


def _land(spark, rows, schema, landing, i):
    """Write ``rows`` as one parquet file landing after the earlier ones."""
    staging = os.path.join(landing, "..", f"staging-{i}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    part = glob.glob(os.path.join(staging, "part-*.parquet"))[0]
    dst = os.path.join(landing, f"batch-{i:04d}.parquet")
    os.rename(part, dst)
    stamp = time.time() - 1000 + i
    os.utime(dst, (stamp, stamp))


def _run(spark, build, name, batches, tmp_path, restart_after=1):
    """Land ``batches`` one file each, stopping and resuming the job after ``restart_after`` files."""
    landing = tmp_path / "landing"
    landing.mkdir(parents=True)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        stream = spark.readStream.schema(FEED_SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(str(landing))
        start_to_table(build(stream), out, ckpt, available_now=True).awaitTermination()

    for i, rows in enumerate(batches):
        _land(spark, rows, FEED_SCHEMAS[name], str(landing), i)
        if i + 1 == restart_after:
            run()
    run()
    return spark.read.parquet(out)


def test_login_failures_stream_equals_arrival_order_batch(spark, tmp_path):
    rows = [(1, 7, "ip", "fail", 10), (2, 7, "ip", "success", 11), (3, 7, "ip", "fail", 12), (3, 7, "ip", "fail", 12),
            (4, 8, "ip", "fail", 100), (5, 7, "ip", "fail", 13), (6, 8, "ip", "fail", 50), (7, 8, "ip", "Fail", 51)]
    got = _run(spark, stateful.login_failures_stream, "login_events", [rows[:3], rows[3:6], rows[6:]], tmp_path, 2)
    expected = logins.login_failures(spark.createDataFrame(rows, FEED_SCHEMAS["login_events"]), arrival_order=True)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_click_cap_stream_equals_batch(spark, tmp_path):
    day = 1772409600
    rows = [(i, i, 3, "north", "c", day + (i % 7)) for i in range(1, 106)] + [(200, 1, 3, "north", "c", day + 86400)]
    rows.append((201, 2, 3, "north", "c", day + 30))  # a late click for the first day
    got = _run(spark, stateful.click_cap_stream, "ad_clicks", [rows[:50], rows[50:102], rows[102:]], tmp_path, 2)
    expected = batch_ads.click_cap(spark.createDataFrame(rows, FEED_SCHEMAS["ad_clicks"])).drop("ts_s")
    assert sorted(map(tuple, got.drop("ts").collect())) == sorted(map(tuple, expected.collect()))


class Counters(dict):
    """A map state in memory."""

    getValue, updateValue, removeKey = dict.get, dict.__setitem__, dict.__delitem__

    def iterator(self):
        return iter(self.items())


def test_one_call_numbers_the_clicks_of_many_ads_and_clears_old_days():
    cap = stateful.ClickCapProcessor(retention_days=2)
    today = int(time.time() // 86400)
    cap.counts, cap.newest = Counters({("south", 9, 5): (3, today - 3), ("south", 9, 6): (4, today)}), Counters({("north", 1, 0): (2,)})
    cap.cleared = SimpleNamespace(get=lambda: (today - 1,), update=lambda value: None)
    # Made-up clicks: 2 was counted before, 7 comes twice, 8 belongs to two ads, and the second partition has positions of its own.
    clicks = [(7, "north", 1, 6), (2, "north", 1, 6), (8, "north", 1, 6), (8, "south", 9, 6), (7, "north", 1, 6), (3, "north", 1, 7), ((1 << 48) + 1, "north", 1, 6)]
    rows = pd.DataFrame([(seq, None, *key) for seq, *key in clicks], columns=["seq", "user_id", "province", "ad_id", "day_index"])
    (out,) = cap.handleInputRows((0,), iter([rows[:4], rows[4:]]), None)
    found = sorted(zip(out["seq"], out["province"], out["day_index"], out["click_no"]))
    assert found == [(3, "north", 7, 1), (7, "north", 6, 1), (8, "north", 6, 2), (8, "south", 6, 5), ((1 << 48) + 1, "north", 6, 3)]
    assert cap.counts == {("south", 9, 6): (5, today), ("north", 1, 6): (3, today), ("north", 1, 7): (1, today)}
    assert list(cap.handleInputRows((0,), iter([rows]), None)) == []


def test_click_cap_stream_keeps_clicks_without_a_user_and_leaves_out_those_without_a_key(spark, tmp_path):
    day = 1772409600
    keys = [(1, "north"), (1, "North"), (2, "north"), (None, "north"), (1, None)]  # made-up ads and provinces
    rows = [(i, None if i % 4 == 0 else i, *keys[i % 5], "c", None if i % 11 == 0 else day + i * 3000) for i in range(120)]
    got = _run(spark, stateful.click_cap_stream, "ad_clicks", [rows[:50], rows[40:90], rows[90:] + rows[110:]], tmp_path, 2)
    expected = batch_ads.click_cap(spark.createDataFrame(rows, FEED_SCHEMAS["ad_clicks"])).drop("ts_s")
    assert sorted(map(str, got.drop("ts").collect())) == sorted(map(str, expected.collect()))


def test_rising_alarm_stream_equals_batch_without_late_readings(spark, tmp_path):
    points = [(10, 1), (12, 2), (14, 2), (16, 3), (30, 4), (31, 1), (40, 0), (41, 5)]
    rows = [(i + 1, T0, f"tb-1,{t},{h}") for i, (t, h) in enumerate(points)]
    rows.append((99, T0, f"zz-end,{FAR},0"))  # a far-future reading closes every deadline

    def build(stream):
        readings = sensors.parse_sensor_lines(stream).where(F.col("reason").isNull())
        return stateful.rising_alarm_stream(readings.select("seq", "sensor_id", "ts_s", "height"))

    got = _run(spark, build, "sensor_lines", [rows[:3], rows[3:6], rows[6:8], rows[8:]], tmp_path, 2)
    expected = sensors.rising_alarm(sensors.sensor_readings(spark.createDataFrame(rows[:-1], FEED_SCHEMAS["sensor_lines"])))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_sensor_topic_handler_writes_readings_and_rejects_once(spark, tmp_path):
    rows = [(1, T0, "ta-1,10,5"), (2, T0, "ta-1,11"), (1, T0, "ta-1,10,5"), (3, T0, "tb-2,12,7")]
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, chunk in enumerate([rows[:2], rows[2:]]):
        _land(spark, chunk, FEED_SCHEMAS["sensor_lines"], str(landing), i)
    stream = spark.readStream.schema(FEED_SCHEMAS["sensor_lines"]).option("maxFilesPerTrigger", 1).parquet(str(landing))
    handler = feeds.sensor_topic_handler(str(tmp_path / "readings"), str(tmp_path / "rejects"), str(tmp_path / "positions"))
    start_foreach_batch(feeds.sensor_messages(stream), handler, str(tmp_path / "ckpt"), available_now=True).awaitTermination()
    readings = spark.read.parquet(str(tmp_path / "readings")).drop("batch_id")
    assert sorted((r.seq, r.sensor_id, r.height) for r in readings.collect()) == [(1, "ta-1", 5), (3, "tb-2", 7)]
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    assert [(r.seq, r.reason) for r in rejects.collect()] == [(2, "field_count")]


def test_click_cap_job_writes_statuses_and_alerts(spark, tmp_path):
    from eventlens.streaming.jobs import start_click_cap_job

    day = 1772409600
    rows = [(i, i, 3, "north", "c", day + i) for i in range(1, 103)]
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, chunk in enumerate([rows[:60], rows[60:]]):
        _land(spark, chunk, FEED_SCHEMAS["ad_clicks"], str(landing), i)

    def source():
        return spark.readStream.schema(FEED_SCHEMAS["ad_clicks"]).option("maxFilesPerTrigger", 1).parquet(str(landing))

    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for q in start_click_cap_job(source, out, ckpt, available_now=True):
        q.awaitTermination()
    statuses = spark.read.parquet(os.path.join(out, "statuses"))
    assert statuses.count() == 102
    alerts = spark.read.parquet(os.path.join(out, "alerts")).collect()
    assert [(r.seq, r.click_no) for r in alerts] == [(100, 100)]


def test_rising_alarm_job_writes_three_outputs(spark, tmp_path):
    from eventlens.streaming.jobs import start_rising_alarm_job

    rows = [(1, T0, "tb-1,10,1"), (2, T0, "tb-1,11"), (3, T0, "tb-1,30,0"), (4, T0, f"zz-end,{FAR},0")]
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, chunk in enumerate([rows[:2], rows[2:]]):
        _land(spark, chunk, FEED_SCHEMAS["sensor_lines"], str(landing), i)

    def source():
        return spark.readStream.schema(FEED_SCHEMAS["sensor_lines"]).option("maxFilesPerTrigger", 1).parquet(str(landing))

    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for q in start_rising_alarm_job(source, out, ckpt, available_now=True):
        q.awaitTermination()
    alarms = [(r.sensor_id, r.alarm_ts) for r in spark.read.parquet(os.path.join(out, "alarms")).collect()]
    assert sorted(alarms) == [("tb-1", 15), ("tb-1", 35)]
    assert spark.read.parquet(os.path.join(out, "readings")).count() == 3
    assert [r.reason for r in spark.read.parquet(os.path.join(out, "rejects")).collect()] == ["field_count"]


def test_count_windows_stream_equals_batch_across_batches(spark, tmp_path):
    heights = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11]
    rows = [(i + 1, T0, f"tb-1,{i},{h}") for i, h in enumerate(heights)] + [(50, T0, "tb-2,1,5")]
    batches = [rows[:2], rows[2:7], rows[7:]]
    readings_of = spark.createDataFrame(rows, FEED_SCHEMAS["sensor_lines"])
    batch_readings = sensors.sensor_readings(readings_of)

    def build(size, slide):
        def f(stream):
            parsed = sensors.parse_sensor_lines(stream).where(F.col("reason").isNull())
            return stateful.count_windows_stream(parsed, size, slide)
        return f

    sliding = _run(spark, build(3, 2), "sensor_lines", batches, tmp_path / "a", 2)
    expected = sensors.count_window_sliding(batch_readings)
    assert sorted(map(tuple, sliding.collect())) == sorted(map(tuple, expected.collect()))
    tumbling = _run(spark, build(3, 3), "sensor_lines", batches, tmp_path / "b", 2)
    expected = sensors.count_window_tumbling(batch_readings)
    assert sorted(map(tuple, tumbling.collect())) == sorted(map(tuple, expected.collect()))


def test_running_word_count_stream_equals_batch(spark, tmp_path):
    from eventlens.operators import text

    lines = spark.createDataFrame([(0, "a b a"), (1, "b  a"), (2, "   "), (3, "")], "line_id BIGINT, line STRING")
    landing = tmp_path / "landing"
    landing.mkdir()
    tokens = text.tokens(lines)
    for i in range(4):
        _land(spark, [tuple(r) for r in tokens.where(F.col("line_id") == i).collect()], "line_id BIGINT, pos BIGINT, word STRING", str(landing), i)
    stream = spark.readStream.schema("line_id BIGINT, pos BIGINT, word STRING").option("maxFilesPerTrigger", 1).parquet(str(landing))
    out = str(tmp_path / "out")
    start_to_table(stateful.running_word_count_stream(stream), out, str(tmp_path / "ckpt"), available_now=True).awaitTermination()
    expected = text.running_word_count(lines)
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(map(tuple, expected.collect()))
