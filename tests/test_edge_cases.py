"""Edge cases of the analyses on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventlens.functions import bitmap_slot, parse_log_time, split_dropping_trailing
from eventlens.operators import access, ads, logins, sensors, text, traffic
from eventlens.operators.sequence import fixed_chunks
from eventlens.operators.windows import sliding_counts, tumbling_counts

UB = "seq BIGINT, user_id BIGINT, item_id BIGINT, category_id BIGINT, behavior STRING, ts_s BIGINT"
CLICKS = "seq BIGINT, user_id BIGINT, ad_id BIGINT, province STRING, city STRING, ts_s BIGINT"
LOGINS = "seq BIGINT, user_id BIGINT, ip STRING, event_type STRING, ts_s BIGINT"
SENSOR = "seq BIGINT, arrival_ts TIMESTAMP, line STRING"
T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def sensor_lines(spark, rows):
    """Sensor messages ``(seq, line)`` with arrival one second apart."""
    return spark.createDataFrame([(s, T0 + dt.timedelta(seconds=s), line) for s, line in rows], SENSOR)


def test_a_row_falls_in_one_tumbling_window(spark):
    df = spark.createDataFrame([(105,)], "t BIGINT")
    rows = tumbling_counts(df, "t", [], 5).collect()
    assert [(r.window_start, r.window_end) for r in rows] == [(105, 110)]


def test_sliding_windows_cover_every_start_containing_the_row(spark):
    df = spark.createDataFrame([(1, 7), (1, 7), (1, 13)], "k INT, t BIGINT")
    rows = sliding_counts(df, "t", ["k"], 10, 5, "n", block=10).orderBy("window_start").collect()
    assert [(r.window_start, r.n) for r in rows] == [(0, 2), (5, 3), (10, 1)]


def test_negative_times_floor_correctly(spark):
    df = spark.createDataFrame([(-1,), (0,)], "t BIGINT")
    rows = sliding_counts(df, "t", [], 10, 5, "n").orderBy("window_start").collect()
    assert [(r.window_start, r.n) for r in rows] == [(-10, 1), (-5, 2), (0, 1)]


def test_top_k_ties_go_to_smaller_item(spark):
    rows = [(i, 1, item, 1, "pv", 100) for i, item in enumerate([4, 3, 2, 1])]
    out = traffic.hot_items(spark.createDataFrame(rows, UB)).where("window_end = 3600").orderBy("rank").collect()
    assert [(r.rank, r.item_id) for r in out] == [(1, 1), (2, 2), (3, 3)]


def test_page_views_compare_behavior_exactly_and_drop_replays(spark):
    rows = [(1, 1, 1, 1, "pv", 10), (1, 1, 1, 1, "pv", 10), (2, 1, 1, 1, "PV", 10), (3, 1, None, 1, " pv", 10),
            (4, None, None, None, "pv", 20)]
    out = traffic.page_views(spark.createDataFrame(rows, UB)).collect()
    assert [(r.window_start, r.pv) for r in out] == [(0, 2)]


def test_bitmap_slots_of_known_users(spark):
    df = spark.createDataFrame([(1,), (543462,), (28258661,), (69626593,), (None,)], "u BIGINT")
    assert [r.s for r in df.select(bitmap_slot("u").alias("s")).collect()] == [49, 1850488, 456229046, 456229046, None]


def test_colliding_users_count_once_in_the_bitmap(spark):
    df = spark.createDataFrame([(1, 28258661, 1, 1, "pv", 10), (2, 69626593, 1, 1, "cart", 20)], UB)
    assert traffic.unique_visitors(df).first().uv == 2
    assert traffic.unique_visitors_bitmap(df).first().uv_slots == 1
    first = traffic.new_visitors(df).collect()
    assert [(r.slot, r.user_id, r.first_seq) for r in first] == [(456229046, 28258661, 1)]


def test_login_failure_rules(spark):
    rows = [(1, 7, "ip", "fail", 10), (2, 7, "ip", "success", 11), (3, 7, "ip", "fail", 12), (4, 7, "ip", "fail", 15),
            (5, 8, "ip", "fail", 100), (6, 8, "ip", "fail", 50), (7, 9, "ip", "FAIL", 1), (8, 9, "ip", "fail", 2)]
    df = spark.createDataFrame(rows, LOGINS)
    by_time = logins.login_failures(df, chunking=fixed_chunks(3)).orderBy("seq").collect()
    assert [(r.user_id, r.seq, r.prev_seq, r.gap_s) for r in by_time] == [(7, 3, 1, 2)]
    by_arrival = logins.login_failures(df, arrival_order=True, chunking=fixed_chunks(2)).orderBy("seq").collect()
    assert [(r.user_id, r.seq, r.prev_seq, r.gap_s) for r in by_arrival] == [(7, 3, 1, 2), (8, 6, 5, -50)]


def test_click_cap_numbers_in_arrival_order_and_restarts_each_day(spark):
    day = 1772409600  # 2026-03-02 00:00 UTC
    rows = [(i, i, 5, "inner_caldera", "c", day + 100 + (200 - i)) for i in range(1, 102)]
    rows.append((500, 1, 5, "inner_caldera", "c", day + 86400 + 1))
    rows.append((501, 1, 5, "Inner_caldera", "c", day + 5))
    df = spark.createDataFrame(rows, CLICKS)
    out = ads.click_cap(df, chunking=fixed_chunks(7)).orderBy("seq").collect()
    status = {r.seq: (r.click_no, r.status) for r in out}
    assert status[99] == (99, "pass") and status[100] == (100, "alert") and status[101] == (101, "blocked")
    assert status[500] == (1, "pass") and status[501] == (1, "pass")
    summary = {(r.province, str(r.day)): (r.clicks, r.passed, r.alerted, r.blocked)
               for r in ads.click_cap_daily_summary(df).collect()}
    assert summary[("inner_caldera", "2026-03-02")] == (101, 99, 1, 1)
    assert summary[("inner_caldera", "2026-03-03")] == (1, 1, 0, 0)
    totals = ads.daily_click_totals(df)
    alerts = ads.click_cap_alerts(ads.click_cap(df, chunking=fixed_chunks(7)), totals).collect()
    assert [(r.seq, r.clicks_that_day) for r in alerts] == [(100, 101)]


def _readings(spark, points, sensor="ta-1"):
    rows = [(i + 1, f"{sensor},{t},{h}") for i, (t, h) in enumerate(points)]
    return sensors.sensor_readings(sensor_lines(spark, rows))


def test_rising_alarm_runs(spark):
    r = _readings(spark, [(10, 1), (12, 2), (14, 2), (16, 3), (30, 4)])
    assert [x.alarm_ts for x in sensors.rising_alarm(r, chunking=fixed_chunks(4)).collect()] == [19]
    r = _readings(spark, [(10, 5), (15, 4)])
    assert [x.alarm_ts for x in sensors.rising_alarm(r, chunking=fixed_chunks(3)).collect()] == [20]


def test_count_windows_on_seven_readings(spark):
    r = _readings(spark, [(t, 1) for t in range(7)])
    tumbling = sensors.count_window_tumbling(r, chunking=fixed_chunks(2)).orderBy("window_no").collect()
    assert [x.height_sum for x in tumbling] == [3, 3]
    sliding = sensors.count_window_sliding(r, chunking=fixed_chunks(2)).orderBy("emit_no").collect()
    assert [x.height_sum for x in sliding] == [2, 3, 3]
    assert [x.last_seq for x in sliding] == [2, 4, 6]


def test_lateness_labels(spark):
    r = _readings(spark, [(101, 1), (108, 1), (102, 1), (110, 1), (103, 1)])
    labels = sensors.late_row_labels(r, 5, 3000, 2000, chunking=fixed_chunks(2)).orderBy("seq").collect()
    assert [x.label for x in labels] == ["on_time", "on_time", "late", "on_time", "dropped"]
    windows = sensors.event_window_rows(r, 5, 3000, 2000, chunking=fixed_chunks(2)).where("window_start = 100").first()
    assert [x.seq for x in windows.readings] == [1, 3] and windows.emissions == 2


def test_sensor_line_validation(spark):
    # Made-up sensor messages for the test, most of them deliberately malformed.
    rows = [(1, "ta-1,10,5"), (2, "ta-1,10"), (3, ",10,5"), (4, "ta-1,10.5,5"), (5, "ta-1,10,NaN"), (6, " ta-1 , 10 , 5"),
            (7, "ta-1,10,"), (8, "ta-1,10,99999999999"), (9, "TA-1,-3,-4"), (1, "ta-1,10,5")]
    df = sensor_lines(spark, rows)
    assert sorted((r.seq, r.sensor_id, r.ts_s, r.height) for r in sensors.sensor_readings(df).collect()) == [
        (1, "ta-1", 10, 5), (9, "TA-1", -3, -4)]
    reasons = {r.seq: r.reason for r in sensors.sensor_line_rejects(df).collect()}
    assert reasons == {2: "field_count", 3: "empty_id", 4: "bad_time", 5: "bad_height", 6: "bad_time",
                       7: "bad_height", 8: "bad_height"}
    tags = sorted((r.seq, r.tag) for r in sensors.route_by_tags(sensors.sensor_readings(df)).collect())
    assert tags == [(1, "a"), (1, "aa"), (9, "c"), (9, "cc")]


def test_split_keeps_inner_empty_tokens(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("   ",), ("a\tb ",)], "line STRING")
    out = [r.t for r in df.select(split_dropping_trailing("line").alias("t")).collect()]
    assert out == [["", "a", "", "b"], [""], [], ["a\tb"]]


def test_word_counts_keep_case_and_unicode_forms(spark):
    # "é" composed and decomposed are different words on purpose.
    lines = [(0, "Lo lo é é"), (1, "lo  "), (2, "   "), (3, "")]
    df = spark.createDataFrame(lines, "line_id BIGINT, line STRING")
    counts = {r.word: r["count"] for r in text.word_count(df).collect()}
    assert counts == {"Lo": 1, "lo": 2, "é": 1, "é": 1, "": 1}
    running = text.running_word_count(df, chunking=fixed_chunks(1)).where("word = 'lo'").orderBy("line_id").collect()
    assert [(r.line_id, r.pos, r.running_count) for r in running] == [(0, 1, 1), (1, 0, 2)]


def test_log_times_with_two_and_four_digit_years(spark):
    df = spark.createDataFrame([("17/05/2015:10:05:03",), ("17/05/15:10:05:03",), ("31/02/2026:00:00:00",)], "s STRING")
    out = [r.e for r in df.select(F.unix_seconds(parse_log_time("s")).alias("e")).collect()]
    assert out == [1431857103, 1431857103, None]


def test_access_log_reasons(spark):
    # Made-up log lines for the test, some deliberately malformed.
    good = "10.0.0.1 u1 - 02/03/26:00:00:05 +0000 GET /a?x=1 200 5"
    rows = [(1, good), (2, "10.0.0.1 - - 31/02/2026:00:00:05 +0000 GET /b"), (3, ""),
            (4, "10.0.0.1 -  - 02/03/2026:00:00:05 +0000 GET /c"), (5, "10.0.0.1 - - 02/03/2026:00:00:05 +0000 GET /商  ")]
    df = spark.createDataFrame(rows, "seq BIGINT, line STRING")
    reasons = {r.seq: r.reason for r in access.access_log_rejects(df).collect()}
    assert reasons == {2: "bad_time", 3: "too_few_fields", 4: "bad_time"}
    reqs = {r.seq: (r.user_field, r.method, r.url) for r in access.access_requests(df).collect()}
    assert reqs == {1: ("u1", "GET", "/a?x=1"), 5: ("-", "GET", "/商")}


def test_approximate_visitors_stay_within_five_percent(spark, data_root):
    import os

    from eventlens.sources import read_feed

    feed = read_feed(spark, os.path.join(data_root, "sf0.1"), "user_behavior")
    exact = {r.window_start: r.uv for r in traffic.unique_visitors(feed).collect()}
    approx = {r.window_start: r.uv_estimate for r in traffic.unique_visitors_approx(feed).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[h] - exact[h]) <= 0.05 * exact[h] and approx[h] >= 1 for h in exact)
