"""Relational table sink: one ``user(id, name, age)`` row per sensor line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.dedup import one_per_seq

# Constant id and age written with every row: the target table keeps only the line as name.
USER_ID = 1
USER_AGE = 10


def user_rows(lines: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Rows ``id, name, age`` with ``name`` the line as stored, one per ``seq``.

    ``id`` repeats on purpose: the table is append-only with no key.
    ``keep_seq`` keeps the feed offset for idempotent loading.
    """
    rows = one_per_seq(lines.select("seq", "line")).select(
        "seq",
        F.lit(USER_ID).cast("int").alias("id"),
        F.col("line").alias("name"),
        F.lit(USER_AGE).cast("int").alias("age"),
    )
    return rows if keep_seq else rows.drop("seq")


def write_jdbc(
    rows: DataFrame,
    url: str,
    table: str = "user",
    properties: dict | None = None,
    loaded_seqs: DataFrame | None = None,
) -> DataFrame:
    """Append ``id, name, age`` rows to ``table`` over JDBC and return what was inserted.

    Plain inserts, no upsert.  To make a rerun safe, pass ``rows`` with
    ``seq`` (``user_rows(..., keep_seq=True)``) and ``loaded_seqs``, the offsets
    a previous run already committed; those rows are skipped with an anti
    join so no offset is inserted twice.
    """
    if loaded_seqs is not None:
        rows = rows.join(loaded_seqs.select("seq"), on="seq", how="left_anti")
    payload = rows.select("id", "name", "age")
    payload.write.jdbc(url, table, mode="append", properties=properties or {})
    return payload
