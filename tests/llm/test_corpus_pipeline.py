"""The corpus pipeline keeps clean documents, whatever their ids."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

WORDS = "river stone cloud ember maple quiet lantern harbor violet copper meadow winter signal thread anchor marble".split()


def prose(seed: int, n: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def packed_ids(spark, folder, rows):
    """Ids of the documents that the pipeline packs, one entry for each."""
    table = spark.createDataFrame([(i, t, lang, "made up", len(t)) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return [r["doc_id"] for r in corpus_pipeline.run(spark, str(folder)).where("start = 0").collect()]


def test_a_document_loaded_twice_stays_once(spark, tmp_path):
    got = packed_ids(spark, tmp_path, [(1, prose(1), "en"), (1, prose(1), "en"), (2, prose(2), "en"), (2, prose(3), "en")])
    assert len(got) == len(set(got)) == 3 and {1, 2} < set(got)


def test_documents_without_id_or_language_stay(spark, tmp_path):
    got = packed_ids(spark, tmp_path, [(None, prose(1), None), (None, prose(2), None), (3, prose(3), None), (4, "12 !", None)])
    assert len(got) == len(set(got)) == 3 and 3 in got and None not in got


def test_a_passage_goes_from_all_but_its_first_document(spark):
    shared = prose(9, 60)
    rows = [(1, f"{prose(1)} {shared}", "en", 1), (2, f"{prose(2)} {shared} {prose(3)}", None, 2), (3, shared, "en", 3), (4, None, "en", 4), (5, "", "de", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int")
    got = {r["doc_id"]: tuple(r)[1:] for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    left = f"{prose(2)} {prose(3)}"
    assert got == {1: (rows[0][1], "en", len(rows[0][1])), 2: (left, None, len(left)), 4: ("", "en", 0), 5: ("", "de", 0)}
