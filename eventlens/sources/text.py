"""Text inputs: every file of a folder as lines, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a file or folder of text files as one row per line (column ``line``), whatever the files' extensions."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of :func:`read_lines` with ``line_id``, their place in the corpus from 0: by file name, then by place in the file.

    Files are read in blocks.  A count per block, the only thing brought
    together, says how many lines stand before it.
    """
    block = ["_file", "_start"]
    rows = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_row")
    )
    blocks = rows.groupBy(*block).agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    before = F.sum("_lines").over(Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select(*block, (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    return rows.join(blocks, block).select((F.col("_row") + F.col("_shift")).alias("line_id"), "line")


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read new text files landing in a folder as an unbounded stream of lines."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).withColumnRenamed("value", "line")
