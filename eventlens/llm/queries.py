"""The corpus operators applied to the tables of a folder, one function per query."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (
    archives, decontamination, exact_copies, language, near_duplicates, packing, quality, repeated_passages, repeated_strings, toxicity, vector_codes, vectors,
)
from eventlens.llm.tables import written
from eventlens.session import checkpoint_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int):
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """What may be learned of ``label``: four folds of five."""
    return _table(spark, folder, "labels").select("doc_id", F.col(label).cast("int").alias("class")).where(_fold(5) != 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word shingle sets are at least 90 % alike."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, similarity_percent=90)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur more than once."""
    return repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"), window_words=35).drop("kept_text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as pieces of training sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), capacity=2048, end_id=1)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; learned from two thirds of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(_fold(3) != 1).select("doc_id", "text", F.col("lang").alias("class")))
    return language.predict_language(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, _labels(spark, folder, "toxic")))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "terms")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives under the shared checkpoint folder and read them back."""
    index = archives.write_archives(archives.plan_records(_table(spark, folder, "pages")), f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}")
    return archives.read_records(index)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of at least 0.93; one of each group is kept."""
    found = vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"), least_cosine=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, as is or with other values in it."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    scored = quality.score_quality(docs, quality.fit_quality(docs, _labels(spark, folder, "quality")))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred earlier."""
    return repeated_strings.remove_repeated_strings(_table(spark, folder, "documents"), width=100)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one of equal text that stays."""
    found = exact_copies.exact_copies(_table(spark, folder, "documents"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of four bytes, with its error and that of all vectors with its label."""
    fitted = vector_codes.fit_codebooks(_table(spark, folder, "embeddings"))
    codes = written(vector_codes.encode(fitted), "vector_codes")
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(errors, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(fitted.sha256()).alias("codebooks_sha256"))
