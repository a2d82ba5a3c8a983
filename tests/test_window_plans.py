"""Sliding window counts and pairs of items: their results, and plans that spread the work."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.operators import ads, shoppers
from eventlens.operators.windows import sliding_counts
from eventlens.sources.feeds import FEED_SCHEMAS

DAY = 1_772_409_600


def click(seq, ts_s):
    return (seq, 5, seq % 3, "north", "town", ts_s)  # made-up ad click


@pytest.mark.parametrize("capped", [False, True])
def test_windows_are_neither_moved_nor_added_up_once_written_out(spark, capped):
    clicks = spark.createDataFrame([click(i, DAY + i) for i in range(30)], FEED_SCHEMAS["ad_clicks"])
    counts = ads.ad_clicks_capped(ads.click_cap(clicks)) if capped else ads.ad_clicks_by_province(clicks)
    after = counts._jdf.queryExecution().executedPlan().toString().split("Generate explode(sequence(")[0]
    assert "Aggregate" not in after and "Exchange" not in after


def test_window_counts_over_gaps_and_blocks(spark):
    times = [3, 3, 9, 61, 62, 200, -7]
    got = sliding_counts(spark.createDataFrame([(t,) for t in times], "t long"), "t", [], 20, 5, "n", block=20)
    expected = {s: sum(s <= t < s + 20 for t in times) for s in range(-40, 220, 5)}
    assert {r["window_start"]: r["n"] for r in got.collect()} == {s: n for s, n in expected.items() if n}


def test_pairs_of_related_items_are_dealt_to_as_many_tasks_as_they_need(spark):
    views = spark.createDataFrame([(i, i % 4, i, 1, "pv", DAY + i) for i in range(80)], FEED_SCHEMAS["user_behavior"])  # made-up views
    found = shoppers.related_items(views, pairs_per_task=20)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 39), REPARTITION_BY_NUM") == 3  # 4 users with 190 pairs each
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, shoppers.related_items(views).collect()))
    assert found.agg(F.max("rank")).first()[0] == 10

