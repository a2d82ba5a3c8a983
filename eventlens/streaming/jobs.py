"""Continuous jobs with several outputs, started against a landing folder or topic stream.

Each output is its own streaming query with its own checkpoint under
``checkpoint_root``, reading the same replayable source; a stopped job
resumes every output where it left off.  Outputs that come from one
micro-batch (statuses and alerts, readings and rejects) are written together
by one ``foreachBatch`` handler, idempotently per batch id.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators import ads, traffic
from eventlens.operators.access import hot_urls, parse_access_log
from eventlens.operators.sensors import parse_sensor_lines
from eventlens.sinks.kv import write_hash
from eventlens.sinks.tables import write_batch
from eventlens.streaming import feeds, sensor_windows, stateful, windows
from eventlens.streaming.final_windows import final_windows
from eventlens.streaming.runner import batch_writer, start_foreach_batch, start_to_table

Source = Callable[[], DataFrame]


def _paths(out: str, ckpt: str, name: str) -> tuple[str, str]:
    return os.path.join(out, name), os.path.join(ckpt, name)


def _start_final_windows(rows: DataFrame, result: Callable[[DataFrame], DataFrame], out: str, ckpt: str, name: str, size: int, delay: int = 0, available_now: bool = False) -> StreamingQuery:
    """Append the final windows of ``rows`` to ``<out>/<name>``; see :func:`eventlens.streaming.final_windows.final_windows`."""
    table, check = _paths(out, ckpt, name)
    return start_foreach_batch(rows, final_windows(result, table, f"{check}/windows", size, delay), f"{check}/positions", available_now=available_now)


def start_hot_items_job(source: Source, out: str, ckpt: str, available_now: bool = False) -> list[StreamingQuery]:
    """The top three viewed items of each one-hour window sliding by five minutes to ``hot_items``."""
    rows = source().select("seq", "item_id", "behavior", "ts_s")
    return [_start_final_windows(rows, traffic.hot_items, out, ckpt, "hot_items", 3600, available_now=available_now)]


def start_ad_clicks_by_province_job(source: Source, out: str, ckpt: str, available_now: bool = False) -> list[StreamingQuery]:
    """Clicks per province and ad in one-hour windows sliding by five seconds to ``ad_clicks_by_province``."""
    rows = source().select("seq", "user_id", "province", "ad_id", "ts_s")
    return [_start_final_windows(rows, ads.ad_clicks_by_province, out, ckpt, "ad_clicks_by_province", 3600, available_now=available_now)]


def start_click_cap_job(source: Source, out: str, ckpt: str, threshold: int = 100, available_now: bool = False) -> list[StreamingQuery]:
    """Click-cap statuses to ``<out>/statuses`` and the alert rows to ``<out>/alerts``."""
    statuses, _ = _paths(out, ckpt, "statuses")
    alerts, _ = _paths(out, ckpt, "alerts")
    handler = batch_writer(
        {
            "statuses": (lambda b: b.drop("ts"), statuses),
            "alerts": (lambda b: b.where(F.col("status") == "alert").drop("ts"), alerts),
        }
    )
    stream = stateful.click_cap_stream(source(), threshold)
    return [start_foreach_batch(stream, handler, os.path.join(ckpt, "cap"), available_now=available_now)]


def start_ad_clicks_capped_job(source: Source, out: str, ckpt: str, threshold: int = 100, available_now: bool = False) -> list[StreamingQuery]:
    """Click statuses to ``statuses``, and from that table ``alerts`` and the sliding counts ``clicks`` of passed clicks."""
    statuses, statuses_ckpt = _paths(out, ckpt, "statuses")
    capped = stateful.click_cap_stream(source(), threshold)
    first = start_to_table(capped, statuses, statuses_ckpt, available_now=available_now)
    if available_now:
        first.awaitTermination()
    table = capped.sparkSession.readStream.schema(capped.schema)
    alerts = table.parquet(statuses).where(F.col("status") == "alert").drop("ts")
    clicks = table.parquet(statuses).select("province", "ad_id", "status", F.unix_seconds("ts").alias("ts_s"))
    return [
        first,
        start_to_table(alerts, *_paths(out, ckpt, "alerts"), available_now=available_now),
        _start_final_windows(clicks, ads.ad_clicks_capped, out, ckpt, "clicks", 3600, available_now=available_now),
    ]


def start_rising_alarm_job(source: Source, out: str, ckpt: str, available_now: bool = False) -> list[StreamingQuery]:
    """Readings and rejected lines (``readings``, ``rejects``) and rising-level alarms (``alarms``)."""
    handler = feeds.sensor_topic_handler(os.path.join(out, "readings"), os.path.join(out, "rejects"), os.path.join(ckpt, "positions"))
    ingest = start_foreach_batch(feeds.sensor_messages(source()), handler, os.path.join(ckpt, "ingest"),
                                 available_now=available_now)
    # The alarm branch declares its own watermark on event time and removes replays with it.
    parsed = parse_sensor_lines(source()).where(F.col("reason").isNull())
    alarms = stateful.rising_alarm_stream(parsed.select("seq", "sensor_id", "ts_s", "height"))
    path, check = _paths(out, ckpt, "alarms")
    return [ingest, start_to_table(alarms, path, check, available_now=available_now)]


def start_sensor_windows_job(
    source: Source, out: str, ckpt: str, outputs: Sequence[str] = ("rejects", "event_windows", "arrival_sums", "arrival_rows"), available_now: bool = False
) -> list[StreamingQuery]:
    """Windows of the sensor feed, and the malformed lines that are in none of them.

    ``event_windows`` holds every emission of the event-time windows (see
    :func:`eventlens.streaming.sensor_windows.last_emissions`); ``arrival_sums``
    and ``arrival_rows`` hold each arrival-time window once; ``rejects`` the
    malformed lines.  ``outputs`` chooses among them.
    """
    parsed = feeds.sensor_messages(source())
    readings = parsed.where(F.col("reason").isNull())
    appended = {
        "rejects": lambda: parsed.where(F.col("reason").isNotNull()).select("seq", "line", "reason"),
        "arrival_sums": lambda: sensor_windows.arrival_window_sum_stream(readings),
        "arrival_rows": lambda: sensor_windows.arrival_window_rows_stream(readings),
    }
    started = [start_to_table(appended[name](), *_paths(out, ckpt, name), available_now=available_now) for name in outputs if name in appended]
    if "event_windows" in outputs:
        table, check = _paths(out, ckpt, "event_windows")
        emitted = sensor_windows.event_window_rows_stream(readings)
        started.append(start_foreach_batch(emitted, lambda batch, i: write_batch(batch, table, i), check, output_mode="update", available_now=available_now))
    return started


def start_hot_urls_job(source: Source, out: str, ckpt: str, available_now: bool = False) -> list[StreamingQuery]:
    """Unparseable lines to ``rejects`` and the top three URLs per sliding window to ``hot_urls``."""
    parsed = parse_access_log(source())
    rejects = parsed.where(F.col("reason").isNotNull()).select("seq", "line", "reason")
    requests = parsed.where(F.col("reason").isNull()).select("seq", "line", F.unix_seconds("ts").alias("ts_s"))
    return [
        start_to_table(rejects, *_paths(out, ckpt, "rejects"), available_now=available_now),
        _start_final_windows(requests, hot_urls, out, ckpt, "hot_urls", 600, delay=60, available_now=available_now),
    ]


def start_new_visitors_job(
    source: Source, out: str, ckpt: str, kv_client_factory=None, available_now: bool = False
) -> list[StreamingQuery]:
    """New (hour, slot) pairs to ``new_visitors``; each final hour's slot count to ``slot_counts``.

    With ``kv_client_factory`` the hourly counts are also set in the key-value
    hash ``uv_slots`` (field: hour start), which is idempotent on replay.
    """
    pairs_path, pairs_ckpt = _paths(out, ckpt, "new_visitors")
    counts_path = os.path.join(out, "slot_counts")
    pairs = start_to_table(windows.new_visitors_stream(source()), pairs_path, pairs_ckpt, available_now=available_now)
    counts = windows.hourly_slot_counts_stream(source())

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, counts_path, batch_id)
        # Setting a field again does no harm, and a stop may have come between the two steps.
        if kv_client_factory is not None:
            entries = batch.select(
                F.lit("uv_slots").alias("hash_key"),
                F.col("window_start").cast("string").alias("field"),
                F.col("uv_slots").cast("string").alias("value"),
            )
            write_hash(entries, kv_client_factory)

    return [pairs, start_foreach_batch(counts, publish, os.path.join(ckpt, "slot_counts"), available_now=available_now)]
