"""Corpus operators against plain versions, on small rows with nulls, copies, ties and clashing column names."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import archives, decontamination, language, near_duplicates, packing, quality, repeated_passages, repeated_strings, toxicity, vectors
from tests.llm import brute_force

WORDS = "river stone cloud ember maple quiet lantern harbor violet copper meadow winter signal thread anchor marble".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


BASE = prose(1, 120)
#: Made-up texts: null, empty, blank, one word, copies, near copies, one long run, a text within a text.
TEXTS = [
    None, "", " \t\n", "Word", BASE, BASE, BASE.upper(), BASE.replace("river", "RIVER", 1), BASE + " end", "x " + BASE[:400],
    "same " * 300, "same " * 120, prose(2, 80) + " " + BASE[100:600] + "\n" + prose(3, 90), prose(4, 3000), "é" * 150 + " ß", "é" * 150 + " ß",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", i, 1.0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, n int, score double").repartition(3)


def texts():
    return list(enumerate(TEXTS))


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 50)])
def test_near_duplicate_groups_equal_all_pairs(docs, width, percent):
    got = near_duplicates.near_duplicate_groups(docs, shingle_words=width, similarity_percent=percent)
    assert {tuple(r) for r in got.collect()} == brute_force.near_duplicates(texts(), width, percent)


@pytest.mark.parametrize("width", [35, 6, 1])
def test_repeated_passages_equal_all_windows(docs, width):
    got = repeated_passages.remove_repeated_passages(docs, window_words=width)
    assert {tuple(r)[:4] for r in got.collect()} == brute_force.repeated_words(texts(), width)


def test_first_copy_of_a_passage_can_stay(docs):
    rows = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(docs, keep_first=True).collect()}
    assert rows[4]["kept_text"] == BASE and rows[4]["n_removed"] == 0
    assert rows[5]["n_removed"] == 120 and rows[13]["kept_text"] == TEXTS[13]


def test_repeated_strings_equal_all_strings(docs):
    got = repeated_strings.remove_repeated_strings(docs, width=100)
    assert {tuple(r) for r in got.collect()} == brute_force.repeated_bytes(texts(), 100)


def test_a_row_that_occurs_twice_does_not_repeat_itself(spark):
    once = [(1, prose(2, 50) + " " + BASE[:400]), (2, BASE), (3, prose(5, 60))]
    table = spark.createDataFrame([*once, *once], "doc_id long, text string").repartition(3)
    got = [tuple(r) for r in repeated_strings.remove_repeated_strings(table, width=100).collect()]
    assert len(got) == 6 and set(got) == brute_force.repeated_bytes(once, 100)
    kept = {(r["doc_id"], r["n_removed"]) for r in repeated_passages.remove_repeated_passages(table, keep_first=True).collect()}
    assert {i for i, n in kept if n == 0} == {1, 3} and len(kept) == 3


def test_packing_keeps_every_token_once(docs):
    from tokenizers import Tokenizer

    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_documents(docs, capacity=64).collect()
    for i, text in texts():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert sum(r["length"] for r in own) == len(ids) == own[0]["doc_tokens"]
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) for r in own)
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 64


def test_languages_are_told_apart_and_textless_rows_are_undetermined(spark):
    words = {"xx": "lorna belka murta sirka donel".split(), "yy": "qwizz jaxx vexo kwyj zujaq".split()}  # made-up languages
    rows = [(i, " ".join(np.random.default_rng(i).choice(words[k], 20)), k) for i in range(40) for k in [("xx", "yy")[i % 2]]]
    table = spark.createDataFrame([*rows, (98, "12 !", "xx"), (99, None, None)], "doc_id long, text string, lang string")
    model = language.fit_languages(table.where("doc_id < 20").withColumnRenamed("lang", "class"))
    got = {r["doc_id"]: r["lang_pred"] for r in language.predict_language(table, model).collect()}
    assert got == {i: k for i, _, k in rows} | {98: "und", 99: "und"}


def test_languages_whose_letters_are_no_pieces_are_told_apart(spark):
    # Made-up texts in Hebrew, Armenian and Bengali letters; the last two languages share a script.
    letters = {"aa": "abcdefgh", "he": "אבגדהוזח", "hy": "աբգդեզէը", "bn": "অআইঈকখগঘ", "bx": "চছজঝটঠডঢ"}
    text = lambda i, k: " ".join("".join(np.random.default_rng([i, j]).choice(list(letters[k]), 30 if j == 0 else 5)) for j in range(20))
    rows = [(i, text(i, k), k) for i in range(50) for k in [sorted(letters)[i % 5]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(table.where("doc_id < 25").withColumnRenamed("lang", "class"))
    got = {r["doc_id"]: (r["lang_pred"], r["score"] > 0.9) for r in language.predict_language(table, model).collect()}
    assert got == {i: (k, True) for i, _, k in rows}


def test_a_word_sums_all_its_segmentations():
    model = language.PieceModel(["xx"], ["a", "b", "ab", "ba"])
    codes = np.array([ord(c) for c in "aba"], dtype=np.uint32)
    # a|b|a, ab|a and a|ba, each piece with probability 1/4.
    assert np.exp(model.scores(codes, np.array([0]), np.array([3])))[0, 0] == pytest.approx(1 / 64 + 2 / 16)


def test_lexicon_automaton_finds_misspelled_terms():
    automaton = toxicity.LexiconAutomaton(["scoundrel", "oaf"])
    assert [automaton.match(w) for w in ("scoundrel", "scoundral", "scondrel", "scoundreel", "scandrl", "oaf", "oak")] == [(0, 0), (0, 1), (0, 1), (0, 1), None, (1, 0), None]


@pytest.mark.parametrize("fit, score", [(quality.fit_quality, quality.score_quality), (toxicity.fit_toxicity, toxicity.score_toxicity)])
def test_classifiers_separate_held_out_rows(spark, fit, score):
    rows = [(i, prose(i, 60) + (" scoundrel ### scoundrel ###" * 8 if (i % 2) == (fit is toxicity.fit_toxicity) else ""), i % 2) for i in range(120)]
    table = spark.createDataFrame([*rows, (500, None, None)], "doc_id long, text string, class int")
    scores = {r["doc_id"]: r["score"] for r in score(table, fit(table.where("doc_id < 80"))).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(80, 120)) and 0 <= scores[500] <= 1


def test_benchmark_items_are_found_with_other_values(spark):
    item = "a farmer called Berta sells 12 melons and 30 plums every day for 5 euros so how much does Berta earn"
    inside = lambda t: f"{prose(7, 30)} {t} {prose(8, 30)}"
    changed = item.replace("Berta", "Gustav").replace("12", "44").replace("30", "71").replace("5 ", "9 ")
    table = spark.createDataFrame([(1, inside(item), 0), (2, inside(changed), 0), (3, inside(changed.replace("Gustav earn", "Maria earn")), 0), (4, prose(9, 90), 0), (5, None, 0)], "doc_id long, text string, item_id int")
    got = decontamination.find_leaks(table, spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"], r["reworded"]) for r in got.collect()} == {(1, 7, False), (2, 7, True)}


def leaks(spark, item: str, *versions: str) -> set[int]:
    """Which of some versions of a benchmark item are found inside longer texts."""
    table = spark.createDataFrame([(i, f"{prose(7, 30)}. {t} {prose(8, 30)}") for i, t in enumerate(versions)], "doc_id long, text string")
    return {r["doc_id"] for r in decontamination.find_leaks(table, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}


def test_different_values_of_an_item_may_become_equal(spark):
    item = "a basket holds 3 apples and 5 pears so how many pieces of fruit does the basket hold"
    assert leaks(spark, item, item.replace("3", "4").replace("5", "4")) == {0}


def test_an_item_is_found_with_a_word_more_less_or_changed(spark):
    words = "a baker fills twelve trays each morning and sells half of them before noon how many".split()
    versions = [" ".join(words[:k] + new + words[k + gone :]) for k in range(5, 12) for new, gone in ((["fresh"], 0), ([], 1), (["fresh"], 1))]
    assert leaks(spark, " ".join(words), *versions) == set(range(21))


def test_names_of_several_words_stand_for_one(spark):
    item = "yesterday our neighbour Anna drove from Boston to see what Anna had left there and met nobody"
    assert leaks(spark, item, item.replace("Anna", "Mary Ann").replace("Boston", "New York")) == {0}


def test_names_that_open_sentences_may_change(spark):
    item = "Tom has 5 apples. Anna has 3 more than Tom. Ben has twice as many as Anna. How many do they have together?"
    assert leaks(spark, item, item.replace("Tom", "Jack").replace("Anna", "Lisa").replace("Ben", "Carl")) == {0}


@pytest.mark.parametrize("item", ["Who wrote Hamlet?", "Add 12 km 15 km 18 km 21 km 24 km 27 km"])
def test_items_without_template_windows_are_found_word_for_word(spark, item):
    assert leaks(spark, item, item, item.replace("Hamlet", "Faust").replace("1", "3").replace("2", "4")) == {0}


def test_archives_return_what_was_written(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a b", "x" * 1000), (2, None, "x" * 1000), (3, "u", "é"), (4, "v", "é"), (5, "w", None), (None, "n", "x" * 1000)], "page_id long, url string, html string")
    index = archives.write_archives(archives.plan_records(pages), f"file://{tmp_path}", frame_bytes=1500)
    got = {r["page_id"]: tuple(r)[1:] for r in archives.read_records(index, with_payload=True).collect()}
    sha = lambda b: hashlib.sha1(b).hexdigest()
    assert got[1] == (1000, sha(b"x" * 1000), "revisit", 2, b"") and got[2] == (1000, sha(b"x" * 1000), "response", None, b"x" * 1000)
    assert got[3][:4] == got[4][:4] == (2, sha("é".encode()), "response", None) and got[5] == (0, sha(b""), "response", None, b"")
    assert got[None] == (1000, sha(b"x" * 1000), "revisit", 2, b"")


@pytest.mark.parametrize("block_rows", [1024, 7])
def test_vector_links_equal_all_pairs(spark, block_rows):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * 0.25).tolist(), i % 2) for i in range(150)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0), (204, rows[0][1], None), (205, [1.0, None], 0)]
    v = {i: (np.array(x) / np.linalg.norm(x), k) for i, x, k in rows if i <= 200}
    links = [(a, b) for a in v for b in v if a != b and v[a][1] == v[b][1] and v[a][0] @ v[b][0] >= 0.93]
    group = brute_force.components([r[0] for r in rows], links)
    got = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), cell_rows=20, block_rows=block_rows)
    assert {tuple(r) for r in got.collect()} == {(i, sum(a == i for a, _ in links), group[i]) for i, *_ in rows}


def test_of_two_linked_vectors_one_visits_the_other():
    rng = np.random.default_rng(5)
    v = rng.normal(size=(40, 32))[rng.integers(0, 40, 1500)] + rng.normal(size=(1500, 32)) * rng.choice([0.1, 0.2, 0.4], (1500, 1))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    home, visits = vectors.cells_visited(v, vectors.fit_centres(v, 60), 0.93)
    a, b = np.nonzero(v @ v.T >= 0.93)
    assert (visits[a, home[b]] | visits[b, home[a]]).all() and len(a) > 5000
    assert visits.sum(axis=1).mean() < 15


def test_linked_vectors_on_either_side_of_a_border_meet(spark):
    angles = np.radians([*np.linspace(-1, 1, 20), 14.5, 35.5, *np.linspace(49, 51, 20)])
    v = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    table = spark.createDataFrame([(i, x.tolist(), 0) for i, x in enumerate(v)], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r["n_links"] for r in vectors.near_duplicate_vectors(table, cell_rows=20).collect()}
    assert got == dict(enumerate(((v @ v.T >= 0.93).sum(axis=1) - 1).tolist()))


def test_empty_tables_give_no_rows(spark, docs, tmp_path):
    none, rows = docs.limit(0), docs.select("doc_id", "text", F.lit(None).cast("int").alias("class"))
    assert quality.fit_quality(rows) is None and toxicity.fit_toxicity(rows) is None and language.fit_languages(rows) is None
    for result in (
        near_duplicates.near_duplicate_groups(none), repeated_passages.remove_repeated_passages(none), repeated_strings.remove_repeated_strings(none),
        packing.pack_documents(none), language.predict_language(none, None), quality.score_quality(none, None), toxicity.score_toxicity(none, None),
        decontamination.find_leaks(none, none, item_col="doc_id"), archives.read_records(archives.write_archives(archives.plan_records(none, "doc_id", "node", "text"), f"file://{tmp_path}")),
        vectors.near_duplicate_vectors(none.select(F.col("doc_id").alias("vec_id"), F.array("score").alias("embedding"), F.col("n").alias("label"))),
    ):
        assert result.count() == 0
