"""Sink payloads and writers: embedded Derby for JDBC, recording fakes for the other stores."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from eventlens.sinks import hash_entries, search_documents, topic_messages, user_rows, write_documents, write_hash, write_jdbc

SENSOR = "seq BIGINT, arrival_ts TIMESTAMP, line STRING"
T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _lines(spark):
    # Made-up sensor messages for the test, one of them malformed.
    rows = [(1, "ta-1,10,5"), (2, "ta-1,10,5"), (1, "ta-1,10,5"), (3, ""), (4, " Tb-2 , 3 ,x")]
    return spark.createDataFrame([(s, T0, line) for s, line in rows], SENSOR)


def test_topic_messages_keep_lines_as_stored(spark):
    out = sorted(tuple(r) for r in topic_messages(_lines(spark)).collect())
    assert out == [(1, "ta-1,10,5"), (2, "ta-1,10,5"), (3, ""), (4, " Tb-2 , 3 ,x")]


def test_hash_entries_are_distinct_lines(spark):
    out = sorted(tuple(r) for r in hash_entries(_lines(spark)).collect())
    assert out == [("sensor", "", ""), ("sensor", " Tb-2 , 3 ,x", " Tb-2 , 3 ,x"), ("sensor", "ta-1,10,5", "ta-1,10,5")]


def test_search_documents_render_the_record(spark):
    docs = {r.doc_id: (r.index_name, r.doc_type, r.data) for r in search_documents(_lines(spark)).collect()}
    assert docs[1] == ("ws", "readingData", "WaterSensor(ta-1,10,5,1,1)")
    assert docs[3][2] == "WaterSensor(,1,1)" and len(docs) == 4


class _RecordingHash:
    """Stands in for a key-value client; appends each write to a file, as executors run apart from the test."""

    def __init__(self, path):
        self.path = path

    def hset(self, name, key, value):
        with open(self.path, "a", encoding="utf-8") as f:
            f.write(json.dumps([name, key, value]) + "\n")


class _RecordingIndex:
    """Stands in for a search client; appends each bulk action to a file."""

    def __init__(self, path):
        self.path = path

    def bulk(self, actions):
        with open(self.path, "a", encoding="utf-8") as f:
            for a in actions:
                f.write(json.dumps([a["_index"], a["_type"], a["_id"], a["_source"]["data"]]) + "\n")


def _replayed(path):
    with open(path, encoding="utf-8") as f:
        return [tuple(json.loads(line)) for line in f]


def test_hash_and_index_writers_are_idempotent(spark, tmp_path):
    kv_log, index_log = str(tmp_path / "kv.jsonl"), str(tmp_path / "index.jsonl")
    entries = hash_entries(_lines(spark))
    write_hash(entries, lambda: _RecordingHash(kv_log))
    write_hash(entries, lambda: _RecordingHash(kv_log))
    final = {(n, k): v for n, k, v in _replayed(kv_log)}
    assert final == {("sensor", x): x for x in ["ta-1,10,5", "", " Tb-2 , 3 ,x"]}
    docs = search_documents(_lines(spark))
    write_documents(docs, lambda: _RecordingIndex(index_log))
    write_documents(docs, lambda: _RecordingIndex(index_log))
    indexed = {(i, d): data for i, t, d, data in _replayed(index_log)}
    assert len(indexed) == 4 and indexed[("ws", 4)] == "WaterSensor( Tb-2 , 3 ,x,1,1)"


def test_jdbc_rows_append_once_per_offset(spark):
    url = f"jdbc:derby:memory:sinks{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = user_rows(_lines(spark), keep_seq=True)
    first = write_jdbc(rows.where("seq <= 2"), url, "user_rows", props)
    assert first.count() == 2
    loaded = rows.where("seq <= 2").select("seq")
    write_jdbc(rows, url, "user_rows", props, loaded_seqs=loaded)
    table = spark.read.jdbc(url, "user_rows", properties=props)
    assert table.count() == 4
    assert {tuple(r) for r in table.select("id", "age").distinct().collect()} == {(1, 10)}
