"""Word counts over lines of free text.

Tokens come from splitting a line on every single U+0020 space after
removing trailing spaces: a line of spaces only has no tokens, the empty line
has one empty token, and leading or doubled spaces give empty tokens that
count as the word ``''``.  No case folding or Unicode normalisation is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.parsing import split_dropping_trailing
from eventlens.operators.sequence import Chunking, plan_chunks, rank_within_key


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token: ``line_id, pos, word`` (``pos`` 0-based within the line)."""
    return lines.select("line_id", F.posexplode(split_dropping_trailing("line", " ")).alias("pos", "word")).select(
        "line_id", F.col("pos").cast("long").alias("pos"), "word"
    )


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct token: ``word, count``."""
    return lines.select(F.explode(split_dropping_trailing("line", " ")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )


def running_word_count(lines: DataFrame, chunking: Chunking | None = None) -> DataFrame:
    """After every token in ``(line_id, pos)`` order, that word's total so far.

    Returns ``line_id, pos, word, running_count``.  Frequent words are split
    into ``line_id`` chunks, so the most common word does not end up in one task.
    """
    if chunking is None:
        chunking = plan_chunks(lines, "line_id")
    ranked = rank_within_key(tokens(lines), ["word"], ["line_id", "pos"], chunking, "running_count")
    return ranked.select("line_id", "pos", "word", "running_count")
