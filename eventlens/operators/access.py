"""Web-server access log: parsing, quarantine and hot-URL analyses.

A line is ``ip user - dd/MM/yyyy:HH:mm:ss +0000 METHOD url [status bytes]``,
split on single spaces with trailing empty fields dropped.  It is valid with
at least 7 fields and a real date-time in field 4.  The URL is kept exactly
as written (case, query string and non-ASCII characters included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.parsing import parse_log_time, split_dropping_trailing
from eventlens.operators.dedup import one_per_seq
from eventlens.operators.ranking import top_k
from eventlens.operators.sequence import Chunking, plan_chunks, previous_within_key
from eventlens.operators.windows import sliding_counts

MIN_FIELDS = 7


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Add the parsed fields and a rejection ``reason`` (null for a valid line) to ``seq, line``."""
    fields = split_dropping_trailing("line", " ")
    parsed = lines.select("seq", "line", fields.alias("_f"))
    ts = parse_log_time(F.get(F.col("_f"), 3))
    parsed = parsed.select(
        "seq",
        "line",
        F.get(F.col("_f"), 0).alias("ip"),
        F.get(F.col("_f"), 1).alias("user_field"),
        F.when(F.size("_f") >= MIN_FIELDS, ts).alias("ts"),
        F.get(F.col("_f"), 5).alias("method"),
        F.get(F.col("_f"), 6).alias("url"),
        F.size("_f").alias("_n"),
    )
    reason = F.when(F.col("_n") < MIN_FIELDS, F.lit("too_few_fields")).when(F.col("ts").isNull(), F.lit("bad_time"))
    return parsed.withColumn("reason", reason).drop("_n")


def access_requests(lines: DataFrame) -> DataFrame:
    """Valid requests, one per ``seq``: ``seq, ip, user_field, ts, method, url``."""
    parsed = parse_access_log(lines).where(F.col("reason").isNull())
    return one_per_seq(parsed.select("seq", "ip", "user_field", "ts", "method", "url"))


def access_log_rejects(lines: DataFrame) -> DataFrame:
    """Invalid lines, one per ``seq``, with the reason: ``seq, line, reason``."""
    parsed = parse_access_log(lines).where(F.col("reason").isNotNull())
    return one_per_seq(parsed.select("seq", "line", "reason"))


def url_window_counts(lines: DataFrame, size: int = 600, slide: int = 5) -> DataFrame:
    """Requests per URL in every sliding window: ``window_start, window_end, url, hits`` (epoch seconds)."""
    requests = access_requests(lines).select("url", F.unix_seconds("ts").alias("ts_s"))
    return sliding_counts(requests, "ts_s", ["url"], size, slide, "hits")


def hot_urls(lines: DataFrame, k: int = 3, size: int = 600, slide: int = 5) -> DataFrame:
    """The ``k`` most requested URLs of every sliding window; ties go to the smaller URL (binary order)."""
    counts = url_window_counts(lines, size, slide)
    ranked = top_k(counts, ["window_end"], [F.col("hits").desc(), F.col("url").asc()], k)
    return ranked.select("window_end", "rank", "url", "hits")


def next_pages(lines: DataFrame, gap_s: int = 1800, chunking: Chunking | None = None) -> DataFrame:
    """Moves from page to page of the same address: ``page, next_page, moves, visitors``.

    A page is a URL without its query string.  A request more than ``gap_s``
    seconds after the address's previous one starts a new visit instead of
    making a move.  Requests are read in chunks of time, so a crawler's are
    spread over many tasks.
    """
    valid = parse_access_log(lines).where(F.col("reason").isNull())
    valid = valid.select("seq", "ip", F.unix_seconds("ts").alias("ts_s"), F.substring_index("url", "?", 1).alias("page"))
    chunking = chunking or plan_chunks(valid, "ts_s")
    followed = previous_within_key(one_per_seq(valid), ["ip"], ["ts_s", "seq"], chunking, ["ts_s", "page"])
    moves = followed.where(F.col("ts_s") - F.col("prev.ts_s") <= gap_s)
    by_visitor = moves.groupBy(F.col("prev.page").alias("page"), F.col("page").alias("next_page"), "ip").agg(F.count("*").alias("moves"))
    return by_visitor.groupBy("page", "next_page").agg(F.sum("moves").alias("moves"), F.count("*").alias("visitors"))
