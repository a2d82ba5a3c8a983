"""Exact copies, vector codes and the conversation tree against plain versions, on small rows with nulls, ties and repeats."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import exact_copies, queries, vector_codes
from eventlens.llm.conversation_trie import prefix_trie

#: Made-up texts: null and empty are equal; case, spaces and Unicode forms differ; one text has many copies.
COPIES = [(i, t) for i, t in enumerate([None, "", " ", "word", "Word", "é", "é", "x" * 100_000, "x" * 100_000, *["hot"] * 200])] + [(None, "word"), (None, "alone")]


@pytest.mark.parametrize("digest", [exact_copies.sha256, lambda text: F.unhex(F.substring(F.sha2(text, 256), 1, 2)), lambda text: F.lit(b"same")])
def test_equal_texts_keep_their_largest_id(spark, digest):
    table = spark.createDataFrame([(i, t, "clash", 0) for i, t in COPIES], "doc_id long, text string, digest string, salt int").repartition(3)
    got = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_copies.exact_copies(table, digest=digest).collect()}
    groups = defaultdict(list)
    for i, t in COPIES:
        groups[t or ""].append(i)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    assert got == {(i, keep[t or ""], len(groups[t or ""]), i == keep[t or ""]) for i, t in COPIES}


def test_exact_duplicates_of_documents_equal_their_sql(spark, data_root):
    folder = f"{data_root}/sf0.001"
    db = duckdb.connect()
    db.sql(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    expected = db.sql((Path(exact_copies.__file__).with_suffix(".sql")).read_text()).fetchall()
    assert sorted(map(tuple, queries.exact_duplicate_documents(spark, folder).collect())) == sorted(expected)


def plain_codes(ids, vectors, parts, entries, rounds):
    steps = np.floor(np.array(vectors)[np.argsort(ids, kind="stable")] * vector_codes.SCALE).astype(int)
    code, error, books = [""] * len(ids), np.zeros(len(ids), dtype=int), []
    for points in np.split(steps, parts, axis=1):
        book = points[:entries].copy()
        for last in [False] * rounds + [True]:
            apart = ((points[:, None] - book) ** 2).sum(axis=2)
            nearest = apart.argmin(axis=1)
            if not last:
                book = np.array([points[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else e for k, e in enumerate(book)])
        code, error = [c + f"{k:02x}" for c, k in zip(code, nearest)], error + apart.min(axis=1)
        books.append(book)
    return {i: (c, e) for i, c, e in zip(sorted(ids), code, error.tolist())}, books


@pytest.mark.parametrize("entries, leaf_rows, block_rows", [(256, 32, 4096), (7, 4, 50), (3, 1, 1000)])
def test_vector_codes_equal_all_distances(spark, entries, leaf_rows, block_rows):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(9, 8))[rng.integers(0, 9, 400)] + rng.normal(size=(400, 8)) * 0.1, 1)  # coarse, so that distances tie
    ids = rng.permutation(400).tolist()
    rows = [(i, v.tolist(), i % 3 or None) for i, v in zip(ids, vectors)]
    odd = [(-1, None, 1), (-2, [1.0, None] * 4, 1), (-3, [float("nan")] * 8, 1), (-4, [float("inf")] * 8, 1), (-5, [], 1), (900, [1.0] * 12, 1)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int").repartition(3)
    fitted = vector_codes.fit_codebooks(table, entries=entries, leaf_rows=leaf_rows, block_rows=block_rows)
    codes, books = plain_codes(ids, vectors, 4, entries, 4)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in vector_codes.encode(fitted).collect()} == codes
    assert all((a == b).all() for a, b in zip(fitted.codebooks, books))


def plain_trie(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for i, said in conversations.items():
        ends[tuple(said)].append(i)
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(i)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(
        (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node], saved[node], digest(ends[node]))
        for node, ids in members.items()
    )


@pytest.mark.parametrize("band", [2, 4, 16])
def test_conversation_tree_equals_all_prefixes(spark, band):
    # Made-up chats: shared openings, a long one with two endings, one without turns, copies, and null fields.
    rng = np.random.default_rng(2)
    chats = {i: [("user", f"é{k}") for k in rng.integers(0, 2, rng.integers(1, 9))] for i in range(-3, 60)}
    chats |= {70: [("user", "on")] * 45, 71: [("user", "on")] * 45 + [("bot", "end")], 72: [("", "")], 73: [("", "")], 74: []}
    rows = [(i, n if n else None, a or None, b or None, "clash") for i, said in chats.items() for n, (a, b) in enumerate(said)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody", "clash")], "conv_id long, turn int, role string, text string, node string").repartition(3)
    got = prefix_trie(turns, spark.createDataFrame([(i,) for i in chats], "id long"), band=band)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2] + r[3:]) == sorted(plain_trie(chats), key=lambda r: r[:2] + r[3:])


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    for result in (exact_copies.exact_copies(docs), vector_codes.encode(vector_codes.fit_codebooks(vectors)), prefix_trie(turns)):
        assert result.count() == 0
