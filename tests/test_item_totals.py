"""The stored daily totals are those of the whole feed, however it was delivered and whatever was interrupted."""

from __future__ import annotations

import random

import pytest

from eventlens.operators import item_totals
from eventlens.operators.item_totals import daily_totals, item_events, load_delivery, read_totals
from eventlens.sources.feeds import FEED_SCHEMAS


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def events():
    """Made-up shop events of four days and a reset clock."""
    rng = random.Random(3)
    kinds = ["pv", "pv", "cart", "fav", "buy", "PV", None]
    return [(i, rng.choice([1, 2, 3, None]), rng.choice([1, 2, None]), 1, rng.choice(kinds), rng.choice([0, None, i * 900 + rng.randint(0, 90000)])) for i in range(300)]


def feed(spark, events):
    return spark.createDataFrame(events, FEED_SCHEMAS["user_behavior"])


def test_copies_in_later_deliveries_count_once(spark, events, tmp_path):
    table = str(tmp_path / "totals")
    for delivery in (events[200:], events[:120] + events[:5], events[100:210], [], events[:120]):
        load_delivery(feed(spark, delivery), table)
    whole = rows(daily_totals(item_events(feed(spark, events))))
    assert rows(read_totals(spark, table)) == whole and len(whole) == 4 * 2  # days and products


def test_other_days_stay_as_they_are(spark, tmp_path):
    table = str(tmp_path / "totals")
    load_delivery(feed(spark, [(0, 1, 1, 1, "pv", 5), (1, 1, 1, 1, "pv", 86400)]), table)
    load_delivery(feed(spark, [(2, 1, 1, 1, "pv", 86401)]), table)
    written = [p.name for p in (tmp_path / "totals" / "totals" / "batch_id=1").glob("*/day=*")]
    assert written == ["day=1970-01-02"] and [r["views"] for r in read_totals(spark, table).orderBy("day").collect()] == [1, 2]


def test_an_interrupted_update_is_finished_by_a_rerun(spark, events, tmp_path, monkeypatch):
    table = str(tmp_path / "totals")
    load_delivery(feed(spark, events[:150]), table)
    with monkeypatch.context() as broken:
        broken.setattr(item_totals, "daily_totals", lambda events: 1 / 0)  # stops after the events were stored
        with pytest.raises(ZeroDivisionError):
            load_delivery(feed(spark, events[150:]), table)
    load_delivery(feed(spark, events[150:]), table)
    assert rows(read_totals(spark, table)) == rows(daily_totals(item_events(feed(spark, events))))
