"""Vectorised hashing of text inside tasks: words, spans of words and spans of bytes.

A span is hashed from prefix sums of ``value[i] * BASE**i`` modulo 2**64, so
the hash of any span costs one subtraction and one multiplication by the
inverse power.  Equal spans have equal hashes wherever they stand, which lets
tasks on different machines name text consistently without exchanging it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def mix(a: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values; a bijection."""
    a = (a ^ (a >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    a = (a ^ (a >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return a ^ (a >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` reads the hash of any span of ``values``."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=out[1:])
    return out


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span ``[start, end)``."""
    return mix((sums[end] - sums[start]) * _power(_INVERSE, len(sums))[start] + (end - start).astype(np.uint64))


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Hash of every window of ``width`` values, by start."""
    n = len(sums) - width
    return mix((sums[width:] - sums[:n]) * _power(_INVERSE, len(sums))[:n] + np.uint64(width)) if n > 0 else sums[:0]


def gapped_hashes(sums: np.ndarray, width: int, gap: int) -> np.ndarray:
    """Hash of every window of ``width + 1`` values without the one at ``gap``, as if that did not stand there."""
    n = max(0, len(sums) - width - 1)
    rest = (sums[width + 1 :] - sums[gap + 1 : gap + 1 + n]) * np.uint64(_INVERSE)
    return mix((sums[gap : gap + n] - sums[:n] + rest) * _power(_INVERSE, len(sums))[:n] + np.uint64(width))


def sliding_min(a: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    m, s = a, 1
    while s * 2 <= width:
        m = np.minimum(m[:-s], m[s:])
        s *= 2
    return np.minimum(m[: len(m) - (width - s)], m[width - s :]) if width > s else m


def text_slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into slices of at most ``limit`` bytes of text, or one row.

    Yields the rows, their UTF-8 bytes as one array, and the offsets of each
    row in it.  Null texts read as empty.  Memory follows the slice, not the
    batch, so long documents do not add up.
    """
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8) if texts.buffers()[2] else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word (a run without ASCII white space), and each row's first word."""
    if not len(data):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(len(offsets), dtype=np.int64)
    word = ~_SPACE[data]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens[inner] = word[inner]
    closes[inner - 1] = word[inner - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of every word; ``lower`` reads A-Z as a-z."""
    return span_hashes(prefix_sums((_LOWER_VALUES if lower else _BYTE_VALUES)[data]), starts, ends)


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]
