"""Rare shingles must be told from common ones in a corpus with far more shingles than counters."""

import numpy as np

from eventlens.llm.near_duplicates import Rarity, _counter, near_duplicate_groups, text_shingles
from tests.llm import brute_force

WIDTH = 3


def shingles_of(*texts: str):
    data = [t.encode() for t in texts]
    return text_shingles(np.frombuffer(b"".join(data), dtype=np.uint8), np.cumsum([0, *map(len, data)]), WIDTH)


def test_full_counters_still_tell_rare_shingles_from_common_ones():
    counts = np.full((2, 1 << 20), 1000, dtype=np.uint32)
    common, rare, notice = shingles_of("of the and"), shingles_of("lantern ember quartz"), shingles_of("all rights reserved")
    counts[0, _counter(common[0])] = 50_000_000
    counts[1, _counter(notice[1][:1])] = 90_000
    rarity = Rarity(*counts, WIDTH)
    cost = [int(rarity.costs(*x)[0]) for x in (rare, common, notice)]
    assert cost[0] < cost[1] < cost[2]


def test_shingles_of_a_few_dozen_revisions_cost_more_than_rare_ones():
    counts = np.full((2, 1 << 20), 100, dtype=np.uint32)
    counts[1, ::100] = 5000  # Very common shingles, which raise the mean of all counters.
    revised, rare = shingles_of("amber lantern quartz"), shingles_of("lantern ember quartz")
    counts[1, _counter(revised[1][:1])] = 100 + 30
    counts[1, _counter(rare[1][:1])] = 100 + 1
    rarity = Rarity(*counts, WIDTH)
    assert rarity.costs(*rare)[0] < rarity.costs(*revised)[0]


def test_a_shingle_costs_the_same_in_every_text():
    counts = np.random.default_rng(1).integers(1, 10_000, (2, 1 << 20), dtype=np.uint32)
    rarity = Rarity(*counts, WIDTH)
    texts = shingles_of("one two three", "four", "", "zero one two three four", "four", "five six", "four")
    cost, first = rarity.costs(*texts), texts[2]
    assert cost[first[0]] == cost[first[3] + 1]
    assert cost[first[1]] == cost[first[4]] == cost[first[6]]


def test_texts_of_a_single_shingle_are_linked(spark):
    texts = list(enumerate(["a a a", "a a a a", "a a", "a a b", "A a", "a a a b", "b", "", "b"]))
    got = near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string").repartition(3), shingle_words=WIDTH, similarity_percent=90)
    assert {tuple(r) for r in got.collect()} == brute_force.near_duplicates(texts, WIDTH, 90)
