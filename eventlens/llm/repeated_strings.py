"""Remove strings of bytes that already occurred earlier in a corpus, by sorting suffixes.

Stretches of text that may hold a repeat meet by their anchors (see
``repeats``).  There their suffixes are sorted by linear grouping, and equal
strings are neighbours in that order.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.hashing import byte_values, prefix_sums, sliding_min, span_hashes, window_hashes
from eventlens.llm.repeats import Scan, cut_out, places, repeated_spans
from eventlens.llm.suffix_order import sort_suffixes

_PLACE_BITS = np.uint64(28)


def _runs(width: int, gram: int):
    def runs(data, offsets):
        n = len(data) - width + 1
        if n <= 0:
            return (np.zeros(0, dtype=np.int64),) * 5
        sums = prefix_sums(byte_values(data))
        grams = window_hashes(sums, gram)
        least = sliding_min(((grams >> _PLACE_BITS) << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64), width - gram + 1)
        fresh = np.ones(n, dtype=bool)
        fresh[1:] = least[1:] != least[:-1]
        # Windows must lie within one text.
        last = np.maximum(offsets[1:] - width, offsets[:-1] - 1)
        inside = np.zeros(n + 1, dtype=np.int64)
        np.add.at(inside, np.minimum(offsets[:-1], n), 1)
        np.add.at(inside, np.minimum(last + 1, n), -1)
        inside = np.cumsum(inside[:n]) > 0
        fresh |= ~inside
        fresh[np.minimum(offsets[:-1], n - 1)] = True
        at = np.flatnonzero(fresh)
        count = np.diff(np.append(at, n))
        at, count = at[inside[at]], count[inside[at]]
        row = np.searchsorted(offsets, at, side="right") - 1
        key = grams[(least[at] & np.uint64(2**28 - 1)).astype(np.int64)]
        return row, key, span_hashes(sums, at, at + count + width - 1), at - offsets[row], count

    return runs


def _pack(width: int):
    return lambda data, starts, counts: [data[a : a + n + width - 1].tobytes() for a, n in zip(starts.tolist(), counts.tolist())]


def _compare(width: int):
    def compare(keys, packed):
        """Number the strings of ``width`` bytes that may repeat, by the order of their suffixes."""
        counts = np.array([len(x) - width + 1 for x in packed], dtype=np.int64)
        run, place = places(counts)
        begin = np.concatenate([[0], np.cumsum(counts + width - 1)])[run] + place
        data = b"".join(packed)
        # A string can only repeat if both its halves do.
        half = (width + 1) // 2
        hashes = window_hashes(prefix_sums(byte_values(np.frombuffer(data, dtype=np.uint8))), half)
        hopeful = np.flatnonzero(_repeats(hashes[begin]) & _repeats(hashes[begin + width - half]))
        run, place, begin = run[hopeful], place[hopeful], begin[hopeful]
        if not len(run):
            return run, place, begin
        # Stretches of such strings; of equal stretches only one is sorted.
        first = np.flatnonzero(np.append(True, (begin[1:] != begin[:-1] + 1) | (run[1:] != run[:-1])))
        size = np.diff(np.append(first, len(run)))
        at: dict[bytes, int] = {}
        end, stretch_at = 0, []
        for a, n in zip(begin[first].tolist(), size.tolist()):
            stretch = data[a : a + n + width - 1]
            if stretch not in at:
                at[stretch] = end
                end += len(stretch) + 1
            stretch_at.append(at[stretch])
        text = np.frombuffer(b"\0".join(at) + b"\0", dtype=np.uint8).astype(np.int64) + 2
        text[np.array([x + len(s) for s, x in at.items()])] = 1
        text[-1] = 0
        stretch, step = places(size)
        where = np.array(stretch_at)[stretch] + step
        starts = np.zeros(len(text), dtype=bool)
        starts[where] = True
        order = np.array(sort_suffixes(text.tolist()))
        order = order[starts[order]]
        number = np.zeros(len(text), dtype=np.int64)
        number[order] = np.cumsum(np.append(True, _differ(text, order, width)))
        return run, place, number[where]

    return compare


def _repeats(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    _, which, count = np.unique(values, return_inverse=True, return_counts=True)
    return count[which] > 1


def _differ(text: np.ndarray, order: np.ndarray, width: int, rows: int = 1 << 16) -> np.ndarray:
    """Whether each suffix in ``order`` differs from the one before it within ``width`` symbols."""
    strings = np.lib.stride_tricks.sliding_window_view(text.astype(np.int16), width)
    return np.concatenate([np.zeros(0, dtype=bool), *((strings[order[a : a + rows][: len(order) - 1 - a]] != strings[order[a + 1 : a + 1 + rows]]).any(axis=1) for a in range(0, len(order) - 1, rows))])


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 100, gram: int = 24) -> DataFrame:
    """Remove every byte covered by a string of ``width`` bytes that also starts earlier.

    Earlier is a smaller id, or the same document and an earlier start.
    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.  Texts are
    their UTF-8 bytes, null is empty, and strings never cross documents;
    repeated ids are read as copies of one document; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    spans = repeated_spans(texts, Scan(width, _runs(width, gram), _pack(width), _compare(width)), keep_first=True)

    def result(text, found):
        digest, at = hashlib.sha256(), 0
        for a, b in found.tolist():
            digest.update(text[at:a])
            at = b
        digest.update(text[at:])
        return {"n_bytes": len(text), "n_removed": int((found[:, 1] - found[:, 0]).sum()), "n_spans": len(found), "kept_sha256": digest.hexdigest()}

    return cut_out(texts, spans, result, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
