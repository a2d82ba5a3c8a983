"""Word-count queries over the ``text_lines`` feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import text
from eventlens.sources.feeds import read_feed


def word_count(spark: SparkSession, in_dir: str) -> DataFrame:
    """Occurrences of every space-separated token."""
    return text.word_count(read_feed(spark, in_dir, "text_lines"))


def running_word_count(spark: SparkSession, in_dir: str) -> DataFrame:
    """After every token in corpus order, that word's total so far."""
    return text.running_word_count(read_feed(spark, in_dir, "text_lines"))
