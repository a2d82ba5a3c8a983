"""Live sensor windows, message positions, interrupted writes, and the command line of the streaming jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlens.operators import sensors
from eventlens.sinks.tables import read_batches, write_batch
from eventlens.sources.feeds import FEED_SCHEMAS
from eventlens.sources.text import numbered_lines, stream_lines
from eventlens.streaming import feeds, jobs
from eventlens.streaming.runner import start_foreach_batch
from eventlens.streaming.sensor_windows import last_emissions

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def reading(seq, ts_s, height=1, sensor="ta-1", after_s=0):
    return (seq, T0 + dt.timedelta(seconds=after_s or seq), f"{sensor},{ts_s},{height}")  # made-up message


def land(spark, rows, feed, folder, name):
    spark.createDataFrame(rows, FEED_SCHEMAS[feed]).repartition(3).write.parquet(f"{folder}/{name}")


def run(spark, batches, tmp_path, output):
    """Land and process one micro-batch after another, stopping the job in between."""
    source = lambda: spark.readStream.schema(FEED_SCHEMAS["sensor_lines"]).parquet(f"{tmp_path}/in/*")
    for i, rows in enumerate(batches):
        land(spark, rows, "sensor_lines", f"{tmp_path}/in", i)
        for q in jobs.start_sensor_windows_job(source, f"{tmp_path}/out", f"{tmp_path}/ck", outputs=[output], available_now=True):
            q.awaitTermination()
    return f"{tmp_path}/out/{output}"


def test_a_late_reading_joins_its_window_again_until_the_lateness_has_passed(spark, tmp_path):
    batches = [[reading(1, 100), reading(2, 103)], [reading(3, 109)], [reading(4, 101), reading(2, 103)], [reading(5, 111)], [reading(6, 102)]]
    table = run(spark, batches, tmp_path, "event_windows")
    emitted = read_batches(spark, table).where("window_start = 100").select("batch_id", F.size("readings").alias("n")).distinct()
    assert sorted(r["n"] for r in emitted.collect())[0] == 2 and {r["n"] for r in emitted.collect()} == {2, 3}
    last = {r["window_start"]: [x["seq"] for x in r["readings"]] for r in last_emissions(spark, table).collect()}
    assert last == {100: [1, 2, 4], 105: [3], 110: [5]}  # reading 6 came after 100 + 5 + 3 + 2


def test_readings_of_any_age_count_in_their_arrival_window(spark, tmp_path):
    rows = [reading(1, 10**9, 5), reading(2, 7, 6), reading(3, -5, 7), reading(3, -5, 7), (4, T0, "broken")]
    closing = [reading(99, 0, sensor="zz-end", after_s=10**6)]
    got = spark.read.parquet(run(spark, [rows[:2], rows[2:], closing], tmp_path, "arrival_sums")).where("sensor_id = 'ta-1'")
    expected = sensors.arrival_window_sum(sensors.sensor_readings(spark.createDataFrame(rows, FEED_SCHEMAS["sensor_lines"])))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect())) and expected.count() == 2


def test_what_a_stopped_write_left_is_not_read(spark, tmp_path):
    table, rows = str(tmp_path / "t"), spark.range(5)
    write_batch(rows, table, 0)
    rows.write.parquet(f"{table}/batch_id=1/try=0")
    (tmp_path / "t" / "batch_id=1" / "try=0" / "_SUCCESS").unlink()  # as if the job had stopped before its commit
    for _ in range(2):
        write_batch(rows, table, 1)
    assert sorted(map(tuple, read_batches(spark, table).collect())) == sorted((i, b) for i in range(5) for b in (0, 1))


def test_a_batch_writes_only_the_words_that_it_changed(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, text in [("a.txt", "one two two\n"), ("b.txt", "two three\n")]:
        (tmp_path / "in" / name).write_text(text)
        counts = feeds.word_counts_stream(stream_lines(spark, f"{tmp_path}/in"))
        start_foreach_batch(counts, feeds.counts_table_handler(f"{tmp_path}/counts"), f"{tmp_path}/ck", output_mode="update", available_now=True).awaitTermination()
    assert read_batches(spark, f"{tmp_path}/counts").count() == 4
    assert dict(map(tuple, feeds.latest_counts(spark, f"{tmp_path}/counts").collect())) == {"one": 1, "two": 3, "three": 1}


def test_lines_are_numbered_by_file_and_place(spark, tmp_path):
    texts = {"b.txt": [f"b{i}" for i in range(500)], "a.txt": ["a0", "", "a2"], "c.log": ["c0"]}
    for name, lines in texts.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")  # so that a file is read in several blocks
    try:
        got = numbered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r["line"] for r in sorted(got)] == [x for name in sorted(texts) for x in texts[name]] and sorted(r["line_id"] for r in got) == list(range(504))
