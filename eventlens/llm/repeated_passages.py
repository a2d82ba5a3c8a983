"""Remove passages of words that a corpus holds more than once, by recompression.

Every text is rewritten in rounds.  A round names runs of one symbol, then
pairs of neighbours of which the first is a left and the second a right symbol.
Names are hashes of what they stand for, so they are global without being
exchanged: wherever a passage occurs, its interior is rewritten to the same
symbols.  Each symbol carries the words that decided it.  The least symbol
decided within a window is the window's anchor, under which equal passages of
different documents meet and are verified.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.hashing import mix, prefix_sums, span_hashes, window_hashes, word_hashes, word_spans
from eventlens.llm.repeats import Scan, cut_out, places, repeated_spans

_PLACE_BITS = np.uint64(28)


def recompress(words: np.ndarray, first: np.ndarray, rounds: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after some rounds, with the first and past-the-last word that decided each.

    ``first`` holds the first word of each text, and the end.  Symbols never
    cross texts; one decided by the edge of a text reaches beyond it, since
    the same words elsewhere may have a neighbour there.
    """
    name, low, high = mix(words), np.arange(len(words)), np.arange(1, len(words) + 1)
    text = np.searchsorted(first[1:], np.arange(len(words)), side="right")
    for turn in range(rounds):
        # Runs: equal neighbours become one symbol, decided also by what stands on either side.
        at = np.flatnonzero(np.append(True, (name[1:] != name[:-1]) | (text[1:] != text[:-1])))
        size = np.diff(np.append(at, len(name)))
        low, _ = _beside(low, high, text, first, at)
        _, high = _beside(np.arange(len(name)), high, text, first, at + size - 1)
        name, text = np.where(size > 1, mix(name[at] + size.astype(np.uint64)), name[at]), text[at]
        # Pairs: a left symbol takes the right symbol after it.  One left alone was decided by its neighbour too.
        left = mix(name + np.uint64(turn + 1)) >> np.uint64(63) == 0
        joins = np.append(left[:-1] & ~left[1:] & (text[1:] == text[:-1]), False)
        before, after = _beside(low, high, text, first, np.arange(len(name)))
        high, low = np.where(left, after, high), np.where(left, low, before)
        name = np.where(joins, mix(name * np.uint64(3) + np.append(name[1:], name[:1])), name)
        keep = np.append(True, ~joins[:-1])
        name, low, high, text = name[keep], low[keep], high[keep], text[keep]
    return name, low, high


def _beside(low, high, text, first, at):
    """Where the symbols before and after ``at`` begin and end, or just outside the text."""
    before, after = np.maximum(at - 1, 0), np.minimum(at + 1, len(text) - 1)
    return (
        np.where((at > 0) & (text[before] == text[at]), low[before], first[text[at]] - 1),
        np.where((at < len(text) - 1) & (text[after] == text[at]), high[after], first[text[at] + 1] + 1),
    )


def _runs(width: int):
    def runs(data, offsets):
        starts, ends, first = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        sums = prefix_sums(words)
        n = len(words) - width + 1
        if n <= 0:
            return (np.zeros(0, dtype=np.int64),) * 5
        window = np.arange(n)
        row = np.searchsorted(first[1:], window, side="right")
        inside = row == np.searchsorted(first[1:], window + width - 1, side="right")
        name, low, high = recompress(words, first)
        begin, end = np.searchsorted(low, window), np.searchsorted(high, window + width, side="right")
        # Least symbol of each range, from minima over powers of two; ties go to the first place.
        levels = [((name >> _PLACE_BITS) << _PLACE_BITS) | np.arange(len(name), dtype=np.uint64)]
        while 2 << (len(levels) - 1) <= max(1, int((end - begin).max())):
            step = 1 << (len(levels) - 1)
            levels.append(np.minimum(levels[-1][:-step], levels[-1][step:]))
        least = np.full(n, np.uint64(2**64 - 1))
        for k, level in enumerate(levels):
            here = np.flatnonzero((end - begin >= 1 << k) & (end - begin < 2 << k))
            least[here] = np.minimum(level[begin[here]], level[end[here] - (1 << k)])
        some = end > begin
        place = np.where(some, (least & np.uint64(2**28 - 1)).astype(np.int64), -1 - window)
        fresh = np.ones(n, dtype=bool)
        fresh[1:] = (place[1:] != place[:-1]) | ~inside[:-1] | (row[1:] != row[:-1])
        fresh |= ~inside
        at = np.flatnonzero(fresh)
        count = np.diff(np.append(at, n))
        at, count = at[inside[at]], count[inside[at]]
        same = span_hashes(sums, at, at + count + width - 1)
        # A window inside one long run holds no whole symbol; it is its own anchor.
        key = np.where(some[at], name[np.maximum(place[at], 0)], span_hashes(sums, at, at + width))
        return row[at], key, same, at - first[row[at]], count

    return runs


def _pack(width: int):
    def pack(data, starts, counts):
        """The hashes of each run's windows; as only those of one anchor are compared, 48 bits tell them apart."""
        a, b, _ = word_spans(data, np.array([0, len(data)]))
        hashes = window_hashes(prefix_sums(word_hashes(data, a, b)), width)
        run, place = places(counts)
        short = hashes[starts[run] + place].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
        edges = np.concatenate([[0], np.cumsum(counts)])
        return [short[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]

    return pack


def _compare(keys, packed):
    run, place = places(np.array([len(x) // 6 for x in packed], dtype=np.int64))
    raw = np.zeros((len(run), 8), dtype=np.uint8)
    raw[:, :6] = np.frombuffer(b"".join(packed), dtype=np.uint8).reshape(-1, 6)
    return run, place, mix(raw.reshape(-1).view("<u8")) ^ mix(keys.view(np.uint64))[run]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = 35, keep_first: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also starts elsewhere.

    Returns ``doc_id, n_words, n_removed, kept_sha256, kept_text``: the digest
    is of the kept words joined by single spaces, and ``kept_text`` is the
    original text without the removed words.  With ``keep_first`` the first
    copy of each window, by id and place, stays.  Words are split at ASCII white
    space and compared as they are.  Null texts count as empty; repeated rows
    are copies of each other, but one document with ``keep_first``.  Columns
    named in ``carry`` come back in a struct ``carried``, which saves a join;
    others are ignored.
    """
    texts = [F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")]
    whole = docs.select(*texts, *([F.struct(*carry).alias("carried")] if carry else []))
    spans = repeated_spans(docs.select(*texts), Scan(window_words, _runs(window_words), _pack(window_words), _compare), keep_first)

    def result(text, found):
        data = np.frombuffer(text, dtype=np.uint8)
        starts, ends, _ = word_spans(data, np.array([0, len(data)]))
        kept, pieces, at = [], [], 0
        for a, b in [*found.tolist(), (len(starts), len(starts))]:
            kept += [text[x:y] for x, y in zip(starts[at:a].tolist(), ends[at:a].tolist())]
            pieces.append(text[starts[at] if at and at < len(starts) else 0 if not at else len(text) : starts[a] if a < len(starts) else len(text)])
            at = b
        return {"n_words": len(starts), "n_removed": int((found[:, 1] - found[:, 0]).sum()), "kept_sha256": hashlib.sha256(b" ".join(kept)).hexdigest(), "kept_text": b"".join(pieces).decode()}

    return cut_out(whole, spans, result, "n_words long, n_removed long, kept_sha256 string, kept_text string")
