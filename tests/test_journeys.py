"""Analyses over a user's events in order: results do not depend on how the events are cut into chunks or blocks."""

from __future__ import annotations

import random

import pytest

from eventlens.operators import access, ads, conversions, logins, profiles, shoppers, traffic
from eventlens.operators.sequence import fixed_chunks
from eventlens.sources.feeds import FEED_SCHEMAS


def rows(df):
    return sorted(map(tuple, df.collect()))


def shop(spark, events):
    """Made-up shop events ``(user, item, behavior, ts_s)``, numbered as they arrive."""
    return spark.createDataFrame([(i, u, item, 1, b, t) for i, (u, item, b, t) in enumerate(events)], FEED_SCHEMAS["user_behavior"])


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_bursts_run_through_chunks(spark, width):
    said = [(7, "fail", 10), (7, "fail", 12), (7, "success", 14), (7, "success", 15), (7, "fail", 20), (7, "fail", 23), (7, "success", 24)]
    said += [(8, "fail", t) for t in range(30, 60)] + [(8, "success", 60), (9, "success", 1), (9, "FAIL", 1), (None, "fail", 1)]
    table = spark.createDataFrame([(i, u, None, e, t) for i, (u, e, t) in enumerate(said)], FEED_SCHEMAS["login_events"])  # made-up sign-ins
    got = logins.account_takeovers(table.union(table), chunking=fixed_chunks(width))
    assert rows(got.select("user_id", "ts_s", "failures", "first_fail_ts_s")) == [(7, 14, 2, 10), (8, 60, 30, 30)]


@pytest.mark.parametrize("width", [5, 10**6])
def test_a_purchase_is_credited_to_the_latest_click_within_a_day(spark, width):
    clicks = [(1, 5, 100, 1000), (2, 5, 200, 1000), (3, 5, 300, 1001), (4, 6, 100, 50)]  # seq, user, ad, time
    table = spark.createDataFrame([(s, u, a, None, None, t) for s, u, a, t in clicks], FEED_SCHEMAS["ad_clicks"])
    bought = shop(spark, [(5, 1, "buy", 1000), (5, 1, "buy", 1001 + 86400), (5, 1, "buy", 1002 + 86400), (5, 1, "buy", 999), (6, 1, "Buy", 60), (6, 1, "buy", 60)])
    credited = conversions.credited_purchases(table, bought, chunking=fixed_chunks(width))
    assert rows(credited.select("user_id", "ts_s", "ad_id", "click_seq")) == [(5, 1000, 200, 2), (5, 87401, 300, 3), (6, 60, 100, 4)]
    assert rows(conversions.ad_conversions(table, credited)) == [(100, 2, 2, 1, 1), (200, 1, 1, 1, 1), (300, 1, 1, 1, 1)]


def test_a_visit_ends_after_more_than_the_gap(spark):
    events = [(1, 5, "pv", 0), (1, 5, "buy", 1800), (1, 6, "pv", 3600), (1, None, "pv", 5401), (2, 5, None, -10), (1, 7, "PV", 3599)]
    assert rows(shoppers.user_sessions(shop(spark, events))) == [(1, 0, 3600, 4, 2, 1, 3), (1, 5401, 5401, 1, 1, 0, 0), (2, -10, -10, 1, 0, 0, 1)]


@pytest.mark.parametrize("size, slide", [(3600, 300), (10, 5), (10, 10), (7, 3), (2, 5)])
def test_sliding_visitors_equal_plain_sets(spark, size, slide):
    rng = random.Random(size)
    events = [(rng.randint(1, 9), 1, "pv", rng.randint(-60, 200)) for _ in range(80)] + [(1, 1, "pv", 10**6)]
    users: dict[int, set] = {}
    for u, _, _, t in events:
        for s in range((t - size) // slide * slide, t + 1, slide):
            if s <= t < s + size:
                users.setdefault(s, set()).add(u)
    got = traffic.sliding_unique_visitors(shop(spark, events), size, slide)
    assert rows(got) == sorted((s, s + size, len(u)) for s, u in users.items())


def test_blocks_of_a_busy_day_do_not_change_related_items(spark):
    rng = random.Random(4)
    events = [(1, item, "pv", 5) for item in range(60)] + [(rng.randint(2, 9), rng.randint(0, 60), "pv", rng.randint(0, 200_000)) for _ in range(400)]
    whole = rows(shoppers.related_items(shop(spark, events)))
    assert whole == rows(shoppers.related_items(shop(spark, events), block_items=7)) and len(whole) > 400


def test_only_a_purchase_at_that_time_or_later_closes_a_cart(spark):
    events = [(1, 5, "cart", 10), (1, 5, "buy", 10), (1, 5, "cart", 11), (1, 5, "cart", 11), (1, 6, "cart", 9), (1, 7, "buy", 20), (2, 5, "cart", 3), (2, 5, "Buy", 4)]
    table = shop(spark, events)
    assert rows(shoppers.abandoned_carts(table.union(table))) == [(1, 5, 11, 11, 2), (1, 6, 9, 9, 1), (2, 5, 3, 3, 1)]


def test_retention_counts_each_user_once_a_day(spark):
    day = 86400
    events = [(1, 1, "pv", day + 5), (1, 2, None, day + 6), (1, 1, "pv", 3 * day), (2, 1, "pv", 2 * day - 1), (3, 1, "pv", 3 * day), (4, 1, "pv", 0), (None, 1, "pv", day)]
    got = shoppers.user_retention(shop(spark, events)).selectExpr("unix_date(cohort_day)", "day_no", "cohort_size", "active")
    assert rows(got) == [(1, 0, 2, 2), (1, 2, 2, 1), (3, 0, 1, 1)]


def test_rings_equal_plain_components(spark):
    """Random shared addresses, a long chain of accounts, and one address used by many."""
    rng = random.Random(1)
    used = [(rng.randint(1, 60), f"r{rng.randint(1, 50)}") for _ in range(60)]
    chain = rng.sample(range(100, 180), 80)
    used += [(u, f"c{i + d}") for i, u in enumerate(chain) for d in (0, 1)] + [(u, "office") for u in range(200, 260)] + [(300, "own"), (-5, "office")]
    ring = {u: {u} for u, _ in used}
    for address in {ip for _, ip in used}:
        joined = set().union(*(ring[u] for u, ip in used if ip == address))
        ring.update(dict.fromkeys(joined, joined))
    expected = sorted((u, min(r), len(r), len({ip for v, ip in used if v in r})) for u, r in ring.items() if len(r) > 1)
    said = [(i, u, ip, "success", None) for i, (u, ip) in enumerate(used)] + [(999, 300, "office", "fail", 1), (1000, None, "own", "success", 1)]
    table = spark.createDataFrame(said, FEED_SCHEMAS["login_events"])  # made-up sign-ins
    assert rows(logins.account_rings(table)) == expected
    assert logins.account_rings(table.limit(0)).isEmpty()


def test_spikes_need_clicks_a_rise_and_a_day_before(spark):
    hour = 3600
    clicks = [("a", 0, 1), ("a", 24, 4), ("a", 25, 4), ("b", 23, 4), ("c", 0, 8), ("c", 24, 3), ("c", 30, 2)]  # province, hour, clicks
    table = [(i * 100 + k, k % 2 or None, 1, p, None, h * hour + k) for i, (p, h, n) in enumerate(clicks) for k in range(n)]
    spikes = ads.ad_click_spikes(spark.createDataFrame(table, FEED_SCHEMAS["ad_clicks"]), least_clicks=3, factor=9)
    assert rows(spikes) == [("a", 1, 24 * hour, 4, 1 / 24, 1), ("a", 1, 25 * hour, 4, 4 / 24, 1), ("c", 1, 24 * hour, 3, 8 / 24, 1)]


@pytest.mark.parametrize("width", [7, 10**9])
def test_moves_end_after_half_an_hour_of_silence(spark, width):
    asked = [("1.1.1.1", "00:00:00", "/a?x=1"), ("1.1.1.1", "00:30:00", "/b"), ("1.1.1.1", "00:30:00", "/b?y"), ("1.1.1.1", "01:00:01", "/a"), ("2.2.2.2", "00:00:00", "/a"), ("2.2.2.2", "00:00:09", "/b")]
    lines = [(i, f"{ip} - - 02/03/2026:{t} +0000 GET {url}") for i, (ip, t, url) in enumerate(asked)] + [(99, "1.1.1.1 cut short")]
    table = spark.createDataFrame(lines, FEED_SCHEMAS["access_log"])
    assert rows(access.next_pages(table.union(table), chunking=fixed_chunks(width))) == [("/a", "/b", 2, 2), ("/b", "/b", 1, 1)]


def test_a_profile_gathers_what_each_feed_knows(spark):
    seen = [(0, 1, 5, 9, "pv", 10), (1, 1, 5, 8, "pv", 11), (2, 1, 5, None, "pv", 12), (3, 1, 5, None, "pv", None), (4, 1, 5, 7, "buy", 9)]
    made = lambda feed, table: spark.createDataFrame(table, FEED_SCHEMAS[feed])
    installs = [(0, 3, "install", "late", 2000), (1, 3, "install", None, 1), (2, 3, "install", "second", 1500), (3, 3, "install", "third", 1500), (4, 3, "click", "ad", 7999)]
    got = profiles.user_profiles(
        made("user_behavior", seen), made("ad_clicks", [(0, 2, 1, "p", None, None)] * 2), made("login_events", [(0, 1, None, "fail", 50), (1, None, None, "fail", 1)]), made("marketing_events", installs)
    )
    assert {r[0]: r[1:] for r in map(tuple, got.collect())} == {
        1: (50, 4, 1, 9, 8, 0, 1, None), 2: (None, 0, 0, None, None, 1, 0, None), 3: (7, 0, 0, None, None, 0, 0, "second"),
    }
