"""Replay removal.

A feed is delivered at least once: a replayed row repeats every column,
``seq`` included.  One row per ``seq`` is therefore the exact event set, and
it equals the distinct rows of any projection that keeps ``seq``.

The dedup is written as a distinct over the projected columns rather than
``dropDuplicates(["seq"])``: with every column a grouping key the
aggregation stays hash-based (no string aggregation buffers, so no fallback
to a sort-based aggregate), replays on the same map task are folded before
the shuffle, and the hash of ``seq``-bearing rows spreads evenly however
skewed the business keys are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_per_seq(df: DataFrame, seq_col: str = "seq") -> DataFrame:
    """One row per ``seq_col`` value of a projection of a feed (replays repeat every column)."""
    if seq_col not in df.columns:
        raise ValueError(f"{seq_col} must be among the projected columns")
    return df.distinct()
