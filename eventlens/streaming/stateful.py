"""Order-sensitive streaming jobs with per-key state.

Each job groups the stream by its key, or by groups of keys, and runs a
``StatefulProcessor`` with ``transformWithStateInPandas``.  Within a micro-batch a key's rows are
gathered and sorted (by ``seq``, the arrival offset, or by event time), then
walked once against the state carried from earlier batches.  State lives in
the RocksDB state store under the query checkpoint, so counters and last
values survive a restart.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventlens.functions.epoch import day_of_epoch_seconds, floor_div
from eventlens.sources.topic import PARTITION_BITS

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

CAP_KEYS = ["province", "ad_id"]
CAP_OUTPUT = "seq long, user_id long, province string, ad_id long, click_no long, ts timestamp"
ALERT_OUTPUT = "user_id long, seq long, ts_s long, prev_seq long, prev_ts_s long, gap_s long"
ALARM_OUTPUT = "sensor_id string, run_start_seq long, run_start long, alarm_ts long"



def use_rocksdb_state(spark) -> None:
    """Select the RocksDB state store, which per-key processors need, unless one is configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _concat(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = list(rows)
    return frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)


def _fresh(batch: pd.DataFrame, newest, keys: Sequence[str] = ()) -> pd.DataFrame:
    """New rows in ``seq`` order, replays removed, of one key or of each of ``keys``.

    ``seq`` is a position in the feed; above its lowest 48 bits it names the
    partition, within which it only grows.  A replay carries a position already
    processed.  ``newest``, a map state, holds the last one of each key and partition:
    constant state per key, where a stream-wide dedup would keep every position.
    """
    batch = batch.drop_duplicates([*keys, "seq"]).sort_values("seq", kind="stable", ignore_index=True)
    feeds = batch["seq"].groupby([*(batch[k] for k in keys), batch["seq"].to_numpy() >> PARTITION_BITS], sort=False)
    before = []
    for feed, last in feeds.last().items():
        at = feed if keys else (feed,)
        known = newest.getValue(at)
        before.append(known[0] if known else np.iinfo("int64").min)
        if last > before[-1]:
            newest.updateValue(at, (last,))
    return batch[batch["seq"] > np.array(before, dtype="int64")[feeds.ngroup()]].reset_index(drop=True)


# --- daily click cap ---------------------------------------------------------------

class ClickCapProcessor(StatefulProcessor):
    """Numbers clicks per province, ad and UTC day in arrival order.

    One call takes the clicks of many ads: most have only a few in a
    micro-batch, and a call costs far more than numbering them.

    State: a map from province, ad and epoch day to that day's click count and
    the day on which its last click arrived.  Once a day, counters that have
    received nothing for ``retention_days`` are evicted.  The clock is the
    machine's: a date taken from a click could be wrong and would clear the
    counters of other days.
    """

    def __init__(self, retention_days: int):
        self.retention_days = retention_days

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counts = handle.getMapState("counts", "province string, ad_id long, day long", "n long, arrived long")
        self.newest = handle.getMapState("newest", "province string, ad_id long, partition long", "seq long")
        self.cleared = handle.getValueState("cleared", "day long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _fresh(_concat(rows), self.newest, CAP_KEYS)
        if batch.empty:
            return
        today = int(time.time() // 86400)
        days = batch.groupby([*CAP_KEYS, "day_index"], sort=False)
        before = []
        for day, n in days.size().items():
            known = self.counts.getValue(day)
            before.append(known[0] if known else 0)
            self.counts.updateValue(day, (before[-1] + n, today))
        self._clear(today)
        yield batch.assign(click_no=np.array(before)[days.ngroup()] + days.cumcount() + 1)

    def _clear(self, today: int) -> None:
        if self.cleared.get() == (today,):
            return
        for day in [day for day, (_, arrived) in self.counts.iterator() if arrived < today - self.retention_days]:
            self.counts.removeKey(day)
        self.cleared.update((today,))

    def close(self) -> None:
        pass


def click_cap_stream(
    ad_clicks: DataFrame, threshold: int = 100, retention_days: int = 2, delay: str | None = None, groups: int = 512
) -> DataFrame:
    """Status of every click under the daily cap, emitted as clicks arrive.

    No click is dropped for lateness: the processor does not filter on event
    time, and a late click counts on its own day.  A day's counter is cleared
    once no click for that day has arrived for ``retention_days`` of real time;
    set it above the longest time for which clicks can be held up, since a click
    that comes even later starts its day anew at 1.  With ``delay`` the output
    carries a watermark on ``ts`` so window jobs can be chained on it.

    Ads are dealt to ``groups`` that keep their counters together.  At most so
    many tasks share the work; a checkpoint only fits the number it began with.
    """
    use_rocksdb_state(ad_clicks.sparkSession)
    clicks = ad_clicks.where(F.col("province").isNotNull() & F.col("ad_id").isNotNull() & F.col("ts_s").isNotNull())
    clicks = clicks.select(
        "seq",
        "user_id",
        *CAP_KEYS,
        floor_div("ts_s", 86400).alias("day_index"),
        F.timestamp_seconds("ts_s").alias("ts"),
        F.pmod(F.xxhash64(*CAP_KEYS), F.lit(groups)).alias("group"),
    )
    if delay:
        clicks = clicks.withWatermark("ts", delay)
    numbered = clicks.groupBy("group").transformWithStateInPandas(
        statefulProcessor=ClickCapProcessor(retention_days),
        outputStructType=CAP_OUTPUT,
        outputMode="Append",
        timeMode="None",
        eventTimeColumnName="ts" if delay else "",
    )
    day = day_of_epoch_seconds(F.unix_seconds("ts")).alias("day")
    number = F.col("click_no")
    status = F.when(number < threshold, "pass").when(number == threshold, "alert").otherwise("blocked").alias("status")
    return numbered.select("seq", "user_id", *CAP_KEYS, day, "click_no", status, "ts")


# --- repeated login failures ---------------------------------------------------------

class LoginFailureProcessor(StatefulProcessor):
    """Compares each failure with the user's previous failure in arrival order.

    State: the last failure's ``seq`` and time.
    """

    def __init__(self, max_gap_s: int):
        self.max_gap_s = max_gap_s

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "seq long, ts_s long")
        self.newest = handle.getMapState("newest", "partition long", "seq long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _fresh(_concat(rows), self.newest)
        if batch.empty:
            return
        prev_seq = batch["seq"].shift(1)
        prev_ts = batch["ts_s"].shift(1)
        if self.last.exists():
            s, t = self.last.get()
            prev_seq.iloc[0], prev_ts.iloc[0] = s, t
        self.last.update((int(batch["seq"].iloc[-1]), int(batch["ts_s"].iloc[-1])))
        gap = batch["ts_s"] - prev_ts
        hit = prev_seq.notna() & (gap <= self.max_gap_s)
        if hit.any():
            yield pd.DataFrame(
                {
                    "user_id": batch["user_id"][hit],
                    "seq": batch["seq"][hit],
                    "ts_s": batch["ts_s"][hit],
                    "prev_seq": prev_seq[hit].astype("int64"),
                    "prev_ts_s": prev_ts[hit].astype("int64"),
                    "gap_s": gap[hit].astype("int64"),
                }
            )

    def close(self) -> None:
        pass


def login_failures_stream(login_events: DataFrame, max_gap_s: int = 2, fail: str = "fail") -> DataFrame:
    """Alerts for failures at most ``max_gap_s`` after the user's previous failure, in arrival order."""
    use_rocksdb_state(login_events.sparkSession)
    fails = login_events.where(
        (F.col("event_type") == fail) & F.col("user_id").isNotNull() & F.col("ts_s").isNotNull()
    ).select("user_id", "seq", "ts_s")
    return fails.groupBy("user_id").transformWithStateInPandas(
        statefulProcessor=LoginFailureProcessor(max_gap_s),
        outputStructType=ALERT_OUTPUT,
        outputMode="Append",
        timeMode="None",
    )


# --- rising water level ------------------------------------------------------------------

class RisingAlarmProcessor(StatefulProcessor):
    """Tracks a sensor's current run and raises its alarm when the deadline passes.

    State: the current run's start (``seq``, time), the last height, and
    whether the run has alarmed.  An event-time timer at the run's deadline
    fires once the watermark passes it; a new run starting before the
    deadline cancels the timer.
    """

    def __init__(self, horizon_s: int):
        self.horizon_s = horizon_s

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.run = handle.getValueState("run", "start_seq long, start_ts long, last_height int, alarmed boolean")

    def _alarm(self, sensor, start_seq, start_ts):
        return (sensor, int(start_seq), int(start_ts), int(start_ts) + self.horizon_s)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        sensor = key[0]
        batch = _concat(rows).sort_values(["ts_s", "seq"], kind="stable")
        run = self.run.get() if self.run.exists() else None
        alarms = []
        for seq, ts_s, height in zip(batch["seq"], batch["ts_s"], batch["height"]):
            if run is not None and height > run[2]:
                run = (run[0], run[1], int(height), run[3])
                continue
            if run is not None:
                self.handle.deleteTimer((run[1] + self.horizon_s) * 1000)
                if not run[3] and ts_s > run[1] + self.horizon_s:
                    alarms.append(self._alarm(sensor, run[0], run[1]))
            run = (int(seq), int(ts_s), int(height), False)
            self.handle.registerTimer((run[1] + self.horizon_s) * 1000)
        self.run.update(run)
        if alarms:
            yield pd.DataFrame(alarms, columns=["sensor_id", "run_start_seq", "run_start", "alarm_ts"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if not self.run.exists():
            return
        run = self.run.get()
        if not run[3] and (run[1] + self.horizon_s) * 1000 == expiredTimerInfo.getExpiryTimeInMs():
            self.run.update((run[0], run[1], run[2], True))
            yield pd.DataFrame([self._alarm(key[0], run[0], run[1])],
                               columns=["sensor_id", "run_start_seq", "run_start", "alarm_ts"])

    def close(self) -> None:
        pass


def rising_alarm_stream(readings: DataFrame, horizon_s: int = 5, delay: str = "0 seconds") -> DataFrame:
    """Alarms from a stream of parsed readings (``seq, sensor_id, ts_s, height``).

    Readings behind the watermark (largest time seen minus ``delay``) are
    dropped before they reach the processor; the others are processed in
    ``(ts_s, seq)`` order per sensor.  The watermark stays a millisecond behind
    ``delay``, since a reading exactly at it would be dropped too.
    """
    use_rocksdb_state(readings.sparkSession)
    ev = readings.withColumn("ts", F.timestamp_seconds("ts_s")).withWatermark("ts", f"{delay} 1 millisecond")
    ev = ev.select("seq", "sensor_id", "ts_s", "height", "ts").dropDuplicates(["seq", "ts"])
    return ev.groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=RisingAlarmProcessor(horizon_s),
        outputStructType=ALARM_OUTPUT,
        outputMode="Append",
        timeMode="EventTime",
    )


# --- count windows and running counts ------------------------------------------------------

class CountWindowProcessor(StatefulProcessor):
    """Count windows per key in arrival order: every ``slide``-th row emits the sum of the last ``size``.

    State: the number of rows seen and the values of the last ``size - 1``
    rows, so a window spanning micro-batches is summed exactly.  With
    ``slide == size`` these are tumbling windows that never emit a partial tail.
    """

    def __init__(self, size: int, slide: int, value_col: str):
        self.size = size
        self.slide = slide
        self.value_col = value_col

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "n long")
        self.tail = handle.getListState("tail", "seq long, v long")
        self.newest = handle.getMapState("newest", "partition long", "seq long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _fresh(_concat(rows), self.newest)
        if batch.empty:
            return
        seen = self.seen.get()[0] if self.seen.exists() else 0
        history = [tuple(t) for t in self.tail.get()] if self.tail.exists() else []
        values = history + list(zip(batch["seq"].astype("int64"), batch[self.value_col].astype("int64")))
        offset = seen - len(history)
        out = []
        for i in range(len(history), len(values)):
            number = offset + i + 1
            if number % self.slide == 0:
                first = max(0, i - self.size + 1)
                out.append((key[0], number // self.slide, int(values[i][0]), int(sum(v for _, v in values[first : i + 1]))))
        keep = values[-(self.size - 1):] if self.size > 1 else []
        self.seen.update((int(offset + len(values)),))
        self.tail.clear()
        if keep:
            self.tail.put([(int(s), int(v)) for s, v in keep])
        if out:
            yield pd.DataFrame(out, columns=["sensor_id", "emit_no", "last_seq", "height_sum"])

    def close(self) -> None:
        pass


def count_windows_stream(readings: DataFrame, size: int = 3, slide: int = 2) -> DataFrame:
    """Count-window sums per sensor over a stream of readings (``seq, sensor_id, height``).

    Returns ``sensor_id, emit_no, last_seq, height_sum``; with ``slide == size``
    ``emit_no`` numbers the complete tumbling groups.
    """
    use_rocksdb_state(readings.sparkSession)
    rows = readings.select("seq", "sensor_id", "height")
    return rows.groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=CountWindowProcessor(size, slide, "height"),
        outputStructType="sensor_id string, emit_no long, last_seq long, height_sum long",
        outputMode="Append",
        timeMode="None",
    )


class RunningCountProcessor(StatefulProcessor):
    """Emits, after every row of a key in arrival order, the key's total so far."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState("total", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _concat(rows).sort_values(["line_id", "pos"], kind="stable").reset_index(drop=True)
        before = self.total.get()[0] if self.total.exists() else 0
        running = before + pd.RangeIndex(1, len(batch) + 1).to_numpy()
        self.total.update((int(running[-1]),))
        yield pd.DataFrame({"line_id": batch["line_id"], "pos": batch["pos"], "word": key[0], "running_count": running})

    def close(self) -> None:
        pass


def running_word_count_stream(tokens: DataFrame) -> DataFrame:
    """Running count per word over a stream of tokens (``line_id, pos, word``) arriving in corpus order."""
    use_rocksdb_state(tokens.sparkSession)
    return tokens.groupBy("word").transformWithStateInPandas(
        statefulProcessor=RunningCountProcessor(),
        outputStructType="line_id long, pos long, word string, running_count long",
        outputMode="Append",
        timeMode="None",
    )
