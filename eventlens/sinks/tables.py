"""Result tables.

Writers never delete: a table is written once into a fresh folder, and a
rerun writes a new version beside the old one instead of replacing it in
place.  Readers take the newest version, so rerunning a job on the same input
gives the same table without removing anything the caller owns.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_RUN_DIR = re.compile(r"^run_id=(.+)$")
_BATCH_DIR = re.compile(r"^batch_id=(\d+)$")


def new_run_id() -> str:
    """A sortable id for one run of a job (UTC time to the microsecond)."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as parquet at ``path``; fails rather than overwrite an existing table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def version_path(table: str, run_id: str) -> str:
    """Folder of one version of a versioned table."""
    return f"{table.rstrip('/')}/run_id={run_id}"


def write_version(df: DataFrame, table: str, run_id: str, partition_by: Sequence[str] | None = None) -> str:
    """Write ``df`` as version ``run_id`` of ``table`` and return the version's folder."""
    path = version_path(table, run_id)
    write_table(df, path, partition_by)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed(spark: SparkSession, path: str) -> bool:
    """True if ``path`` holds a completed Spark write (its ``_SUCCESS`` marker exists)."""
    fs, hpath = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(hpath))


def latest_version(spark: SparkSession, table: str) -> str:
    """Folder of the newest completed version of ``table``."""
    fs, hpath = _fs(spark, table)
    versions = []
    for status in fs.listStatus(hpath):
        m = _RUN_DIR.match(status.getPath().getName())
        if m and status.isDirectory() and committed(spark, status.getPath().toString()):
            versions.append((m.group(1), status.getPath().toString()))
    if not versions:
        raise FileNotFoundError(f"no completed version under {table}")
    return max(versions)[1]


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """Read the newest completed version of a versioned table."""
    return spark.read.parquet(latest_version(spark, table))


def _complete_tries(spark: SparkSession, batch: str) -> list[str]:
    fs, hpath = _fs(spark, batch)
    tries = [s.getPath().toString() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return sorted(path for path in tries if committed(spark, path))


def batch_folders(spark: SparkSession, table: str) -> dict[int, str]:
    """The complete folder of each micro-batch of ``table``, by batch id."""
    fs, hpath = _fs(spark, table)
    found = {}
    for status in fs.listStatus(hpath) if fs.exists(hpath) else []:
        m = _BATCH_DIR.match(status.getPath().getName())
        if m and (tries := _complete_tries(spark, status.getPath().toString())):
            found[int(m.group(1))] = tries[0]
    return dict(sorted(found.items()))


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write a micro-batch of ``table`` once, also if an earlier try was cut off.

    Every try has a folder of its own, and :func:`read_batches` takes one
    complete try of each batch, so what a stopped write left is never read.
    A batch that is complete is not written again.
    """
    batch = f"{table.rstrip('/')}/batch_id={batch_id}"
    if not _complete_tries(df.sparkSession, batch):
        df.write.partitionBy(*partition_by).parquet(f"{batch}/try={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """All complete micro-batches of a table written by :func:`write_batch`, with their ``batch_id``.

    With a ``schema``, a table that holds no row or no batch yet is empty
    instead of an error.
    """
    folders = batch_folders(spark, table)
    if not folders and schema is None:
        raise FileNotFoundError(f"no complete batch under {table}")
    if not folders:
        return spark.createDataFrame([], f"{schema}, batch_id int")
    reader = spark.read.option("basePath", table)
    return (reader.schema(f"{schema}, batch_id int, try string") if schema else reader).parquet(*folders.values()).drop("try")
