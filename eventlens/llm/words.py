"""Runs of letters in many texts at once, and a memory of what was computed for each distinct word."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np

from eventlens.llm.hashing import mix, prefix_sums, span_hashes

_letters: list[np.ndarray] = []


def is_letter() -> np.ndarray:
    """Whether each code point is a letter; built once per process."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), dtype=bool, count=sys.maxunicode + 1))
    return _letters[0]


def letter_words(texts: list[str], longest: int = 24) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words of ``texts``: code points, start, end and text number of each word.

    A word is a run of letters; longer runs than ``longest`` are cut.
    """
    joined = "\n".join(texts).lower()
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.array([len(t) if t.isascii() else len(t.lower()) for t in texts], dtype=np.int64) + 1
    letter = np.concatenate([[False], is_letter()[codes], [False]])
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    starts, ends = edges[::2], edges[1::2]
    parts = -(-(ends - starts) // longest)
    if len(parts) and parts.max() > 1:
        at = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, stops = np.repeat(starts, parts) + at * longest, np.repeat(ends, parts)
        ends = np.minimum(starts + longest, stops)
    return codes, starts, ends, np.searchsorted(np.cumsum(lengths), starts, side="right")


class WordMemory:
    """Values of distinct words, found by hash; forgets all when it holds ``limit`` words."""

    def __init__(self, width: int, limit: int = 1_000_000, dtype=np.float32):
        self.limit, self.width, self.dtype = limit, width, dtype
        self.forget()

    def forget(self) -> None:
        self.hashes, self.values = np.zeros(0, dtype=np.uint64), np.zeros((0, self.width), dtype=self.dtype)

    def values_of(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, compute: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """One row of values per word; ``compute(starts, ends)`` is asked only for words not met before."""
        if not len(starts):
            return np.zeros((0, self.width), dtype=self.dtype)
        words = span_hashes(prefix_sums(mix(codes.astype(np.uint64) + np.uint64(1))), starts, ends)
        distinct, first, back = np.unique(words, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        known = self.hashes[np.minimum(at, len(self.hashes) - 1)] == distinct if len(self.hashes) else np.zeros(len(distinct), dtype=bool)
        values = np.zeros((len(distinct), self.width), dtype=self.dtype)
        values[known] = self.values[at[known]]
        new = ~known
        if new.any():
            values[new] = compute(starts[first[new]], ends[first[new]])
            if len(self.hashes) + new.sum() > self.limit:
                self.forget()
                at = np.zeros(len(distinct), dtype=np.int64)
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            self.values = np.insert(self.values, at[new], values[new], axis=0)
        return values[back]
