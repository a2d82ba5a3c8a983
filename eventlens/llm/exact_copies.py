"""Exact copies of documents, found by comparing whole texts without gathering a group of copies anywhere.

Copies are combined three times, each time with the text among the grouping
keys: within the task that reads them, then per digest and salt, then over the
salts of a digest.  The last step sees at most one row per salt, however many
copies a text has.  Decisions return to the documents by digest and salt too,
so a text that makes up a third of the table is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.tables import written


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Which row of each group of equal texts stays: the one with the largest id.

    Returns ``doc_id, keep_id, group_size, kept, digest`` for each input row.
    Texts are equal only if identical; a null text counts as empty.  Rows that
    repeat an id together with its text are one document loaded twice and share
    its decision.  A row without an id stays only if no equal text has one.
    Other columns are ignored, whatever their names.  ``salts`` (at most 63)
    is how many parts a group is split into.  Texts that share a ``digest``
    without being equal are told apart.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.select("doc_id", "text", digest(F.col("text")).alias("digest"), F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"))

    salted = rows.groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    merged = (
        salted.repartition("digest")
        .groupBy("digest", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"), F.bit_or(F.expr("shiftleft(1L, salt)")).alias("present"))
        .withColumn("alike", F.count("*").over(Window.partitionBy("digest")))
    )
    groups = merged.select(
        "digest",
        F.explode(F.expr(f"filter(sequence(0, {salts - 1}), s -> getbit(present, s) = 1)")).alias("salt"),
        "keep_id",
        "group_size",
        F.when(F.col("alike") > 1, F.col("text")).alias("only_text"),
    )
    groups = written(groups, "text_groups")

    # Texts move once more only if two different ones share a digest.
    members = rows.drop("text") if groups.where("only_text IS NOT NULL").isEmpty() else rows
    found = members.join(groups, ["digest", "salt"])
    if "text" in members.columns:
        found = found.where("only_text IS NULL OR only_text = text")
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
