"""Chunked sequential scans equal their single-task definitions.

Inputs are random, with one hot key holding a third of the rows, and chunk
widths from one row to the whole range, so rows meet chunk borders in every
possible way.
"""

from __future__ import annotations

import random

import pytest

from eventlens.operators.sequence import (
    fixed_chunks,
    next_within_key,
    plan_chunks,
    previous_within_key,
    prior_max,
    rank_within_key,
)


def _rows(seed: int, n: int = 300):
    rng = random.Random(seed)
    rows = []
    for seq in rng.sample(range(0, 10 * n), n):
        key = 0 if rng.random() < 1 / 3 else rng.randrange(1, 12)
        rows.append((key, seq, rng.randrange(0, 50), rng.randrange(-5, 5)))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "k INT, seq BIGINT, t BIGINT, v INT")


def _expected_by_key(rows, order):
    by_key = {}
    for r in sorted(rows, key=order):
        by_key.setdefault(r[0], []).append(r)
    return by_key


@pytest.mark.parametrize("width", [1, 7, 64, 100_000])
def test_rank_within_key(spark, width):
    rows = _rows(width)
    out = rank_within_key(_frame(spark, rows), ["k"], ["t", "seq"], fixed_chunks(width), "rn").collect()
    expected = {}
    for key_rows in _expected_by_key(rows, lambda r: (r[2], r[1])).values():
        for i, r in enumerate(key_rows, start=1):
            expected[r[1]] = i
    assert {r.seq: r.rn for r in out} == expected


@pytest.mark.parametrize("width", [1, 5, 64, 100_000])
def test_previous_and_next_within_key(spark, width):
    rows = _rows(100 + width)
    df = _frame(spark, rows)
    prev = {r.seq: (None if r.p is None else (r.p.seq, r.p.v)) for r in
            previous_within_key(df, ["k"], ["t", "seq"], fixed_chunks(width), ["seq", "v"], "p").collect()}
    nxt = {r.seq: (None if r.n is None else r.n.seq) for r in
           next_within_key(df, ["k"], ["t", "seq"], fixed_chunks(width), ["seq"], "n").collect()}
    exp_prev, exp_next = {}, {}
    for key_rows in _expected_by_key(rows, lambda r: (r[2], r[1])).values():
        for i, r in enumerate(key_rows):
            exp_prev[r[1]] = None if i == 0 else (key_rows[i - 1][1], key_rows[i - 1][3])
            exp_next[r[1]] = None if i + 1 == len(key_rows) else key_rows[i + 1][1]
    assert prev == exp_prev
    assert nxt == exp_next


@pytest.mark.parametrize("width", [1, 13, 100_000])
def test_prior_max_is_a_global_running_maximum(spark, width):
    rows = _rows(200 + width)
    out = {r.seq: r.m for r in prior_max(_frame(spark, rows), "seq", "t", fixed_chunks(width), "m").collect()}
    running, expected = None, {}
    for r in sorted(rows, key=lambda r: r[1]):
        expected[r[1]] = running
        running = r[2] if running is None else max(running, r[2])
    assert out == expected


def test_planned_chunks_cover_the_bulk_range(spark):
    rows = [(0, s, s, 0) for s in range(0, 1000)] + [(0, 10**9, 0, 0)]
    chunking = plan_chunks(_frame(spark, rows), "seq", rows_per_chunk=100)
    assert 1 <= chunking.width <= 200
    assert chunking.max_chunks <= len(rows)
