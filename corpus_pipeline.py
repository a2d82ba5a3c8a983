"""Turn a folder of documents into packed training sequences, one written stage after another.

``run(spark, folder)`` reads ``documents`` and ``benchmark`` from the folder.
Each stage takes the rows that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm import decontamination, language, near_duplicates, packing, repeated_passages
from eventlens.llm.tables import written


def with_own_ids(docs: DataFrame) -> DataFrame:
    """One row per document, under an id that no other has; the later stages find rows by id.

    A text that occurs again under its id is the same document.  Of different
    texts under one id the first keeps it, and the others get ids made from
    the id and the text.  Texts without an id get one made from the text.
    """
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", F.xxhash64("text")))
    order = Window.partitionBy("doc_id").orderBy("text")
    new_id = F.when(F.row_number().over(order) > 1, F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))
    return docs.dropDuplicates(["doc_id", "text"]).withColumn("doc_id", new_id)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without recognisable language, by a model of the languages that the corpus names, if it names any."""
    model = language.fit_languages(docs.select("doc_id", "text", F.col("lang").alias("class")))
    return with_own_ids(language.keep_known_languages(docs, model))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates (five words, similarity of 0.8 or more)."""
    groups = near_duplicates.near_duplicate_groups(docs, shingle_words=5, similarity_percent=80)
    return docs.join(groups.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 35 words or more that an earlier document holds; drop what is then empty."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = repeated_passages.remove_repeated_passages(docs, window_words=35, keep_first=True, carry=others)
    new = {"doc_id": F.col("doc_id"), "text": F.col("kept_text"), "n_chars": F.length("kept_text")} | {c: F.col("carried")[c] for c in others}
    return cut.where("n_removed = 0 OR n_removed < n_words").select([new[f.name].cast(f.dataType).alias(f.name) for f in docs.schema])


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item, also with other values in it."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``, each written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
