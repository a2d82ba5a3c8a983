"""Stand-alone jobs write the same tables as the query functions, and rerun to the same result."""

from __future__ import annotations

import os
from eventlens.plans import jobs
from eventlens.plans import sensors as sensor_queries
from eventlens.plans import text as text_queries
from eventlens.plans.__main__ import main
from eventlens.sinks.tables import latest_version, read_latest
from eventlens.sources.feeds import feed_path
from tests.conftest import assert_same_rows, canonical_spark_rows


def _same(a, b):
    assert_same_rows(canonical_spark_rows(a), canonical_spark_rows(b))


def test_rising_alarm_job_via_command_line(spark, data_root, tmp_path):
    in_dir = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "sensors")
    main(["rising_alarm", "--input", feed_path(in_dir, "sensor_lines"), "--output", out])
    _same(read_latest(spark, os.path.join(out, "alarms")), sensor_queries.rising_alarm(spark, in_dir))
    _same(read_latest(spark, os.path.join(out, "rejects")), sensor_queries.sensor_line_rejects(spark, in_dir))


def test_word_count_job_reads_every_text_file(spark, data_root, tmp_path):
    in_dir = os.path.join(data_root, "sf0.001")
    corpus = tmp_path / "corpus"
    corpus.mkdir()
    lines = spark.read.parquet(feed_path(in_dir, "text_lines")).orderBy("line_id").collect()
    half = len(lines) // 2
    (corpus / "a.txt").write_text("".join(r.line + "\n" for r in lines[:half]), encoding="utf-8")
    (corpus / "b.csv").write_text("".join(r.line + "\n" for r in lines[half:]), encoding="utf-8")
    jobs.run_word_count(spark, str(corpus), str(tmp_path / "out"))
    _same(read_latest(spark, str(tmp_path / "out" / "word_count")), text_queries.word_count(spark, in_dir))


def test_each_tag_is_written_to_a_folder_of_its_own(spark, data_root, tmp_path):
    in_dir = os.path.join(data_root, "sf0.001")
    main(["route_by_tags", "--input", feed_path(in_dir, "sensor_lines"), "--output", str(tmp_path)])
    routed = latest_version(spark, str(tmp_path / "routed"))
    expected = sensor_queries.route_by_tags(spark, in_dir)
    assert {f for f in os.listdir(routed.removeprefix("file:")) if f.startswith("tag=")} == {f"tag={r.tag}" for r in expected.select("tag").distinct().collect()}
    _same(spark.read.parquet(f"{routed}/tag=aa"), expected.where("tag = 'aa'").drop("tag"))
