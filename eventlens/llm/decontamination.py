"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Texts are read as templates: numbers, units and names become typed
placeholders.  Windows of template words are joined by hash, also with one word
left out, since a copy may have a word more, less or changed.  Windows at
nearby alignments count together as a leak if the same value of the question
always meets the same value in the document.  Different values may become equal
when they are drawn anew.

A capital that opens a sentence may be a name or not, so texts are read twice:
with such words as they are, and as names.  Items that are too short for a
window, or hold too few literal words, are looked up word by word as they are.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.hashing import gapped_hashes, mix, prefix_sums, text_slices, window_hashes, word_spans
from eventlens.llm.tables import hashed_counts, written
from eventlens.llm.words import WordMemory

#: Units of measure and currency that a question may be restated in.
UNITS = frozenset("mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ml l litre litres liter liters s sec second seconds min minute minutes h hour hours day days week weeks month months year years mph kmh percent % $ € £ dollar dollars euro euros cent cents pound pounds".split())
_NUMBER, _UNIT, _CAPITAL, _STOPS, _EMPTY, _MARKED = 1, 2, 4, 8, 16, 32
_PLACEHOLDERS = mix(np.array([101, 102, 103], dtype=np.uint64))
_LITERAL, _FILTER_BITS = 2, 22
_READINGS = mix(np.arange(201, 204, dtype=np.uint64))


def _describe(word: str) -> tuple[int, int]:
    """Hash of the word without case and outer punctuation, and what kind of word it is."""
    core = word.strip(".,;:!?\"'()[]{}*_“”„«»")
    stops = _STOPS if word[-1:] in ".!?:" else 0
    if not core:
        return 0, _EMPTY | stops
    low = core.lower()
    kind = _NUMBER if any(map(str.isdigit, low)) and not any(map(str.isalpha, low)) else _UNIT if low in UNITS else _CAPITAL if core[0].isupper() and not core.isupper() else 0
    stops |= 0 if word.endswith(core) else _MARKED
    # Python's own string hash differs between processes.
    return int.from_bytes(low.encode("utf-8", "surrogatepass"), "little") % 0xFFFFFFFFFFFFFFC5, kind | stops


def template_windows(docs: DataFrame, width: int, keep: np.ndarray | None = None, literal: list[int] | None = None) -> DataFrame:
    """``id, reading, size, place, word, window, slots`` for windows of ``width`` template words of ``docs(id, text)``.

    Windows stand there as they are, and with one more literal word that is left
    out.  At least half of a window's words must be literal.  ``reading`` is 1
    where capitals that open a sentence are names, else 0.  Texts without such a
    window give windows of literal words (reading 2) of ``size`` ``width`` or the
    whole text; with ``literal``, all texts give those of these sizes.  ``place`` counts
    template words and ``word`` words of the text; ``slots`` holds the values
    behind the placeholders in order.  ``keep`` is a fixed-size filter made by
    ``_filter``: windows that are not in it are left out.
    """
    wanted, longest = docs.sparkSession.sparkContext.broadcast(keep), width

    def cut(batches):
        memory = WordMemory(2, dtype=np.uint64)
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                starts, ends, first = word_spans(data, offsets)
                raw = data.tobytes()
                described = memory.values_of(data, starts, ends, lambda a, b: np.array([_describe(raw[x:y].decode()) for x, y in zip(a.tolist(), b.tolist())], dtype=np.uint64))
                owner = np.repeat(np.arange(len(rows)), np.diff(first))
                kind = described[:, 1]
                opens = np.ones(len(kind), dtype=bool)
                opens[1:] = (kind[:-1] & _STOPS > 0) | (owner[1:] != owner[:-1])
                real = np.flatnonzero(kind & _EMPTY == 0)
                if not len(real):
                    continue
                lines = np.cumsum(data == 10)
                # Whether a mark, a line or a text ends between a word and the one before.
                apart = np.ones(len(real), dtype=bool)
                apart[1:] = (kind[real[:-1]] & _MARKED > 0) | (np.diff(real) > 1) | (owner[real[1:]] != owner[real[:-1]]) | (np.diff(lines[starts[real]]) > 0)
                capital = kind & _CAPITAL > 0
                missing = np.ones(len(rows), dtype=bool)
                for reading, names in enumerate((capital & ~opens, capital)):
                    slot = np.select([kind & _NUMBER > 0, kind & _UNIT > 0, names], [1, 2, 3], 0)[real]
                    for owners, windows in windows_of(rows, raw, starts[real], ends[real], owner[real], described[real, 0], slot, apart, reading, width):
                        missing[owners] &= reading == 0
                        yield windows
                own = np.minimum(np.bincount(owner[real], minlength=len(rows)), width)
                for size in np.unique(own[missing & (own > 0)]).tolist() if literal is None else literal:
                    here = missing & (own == size) if literal is None else np.ones(len(rows), dtype=bool)
                    for _, windows in windows_of(rows, raw, starts[real], ends[real], owner[real], described[real, 0], np.zeros(len(real), dtype=int), apart, _LITERAL, size, here):
                        yield windows

    def windows_of(rows, raw, starts, ends, owner, words, slot, apart, reading, width, here=None):
        """Numbers of the rows that have windows of one reading, and the windows."""
        # Names that follow each other are one name.
        head = np.flatnonzero(np.append(True, (slot[1:] != 3) | (slot[:-1] != 3) | apart[1:]))
        word = head - np.searchsorted(owner, owner[head])
        starts, ends = starts[head], ends[np.append(head[1:], len(slot)) - 1]
        slot, owner = slot[head], owner[head]
        sums = prefix_sums(np.where(slot > 0, _PLACEHOLDERS[slot - 1], mix(words[head])))
        filled = np.concatenate([[0], np.cumsum(slot > 0)])
        begins = np.searchsorted(owner, np.arange(len(rows)))
        for gap in range(width if reading != _LITERAL else 1):
            span = width + (gap > 0)
            windows = (gapped_hashes(sums, width, gap) if gap else window_hashes(sums, width)) ^ _READINGS[reading]
            n = len(windows)
            if not n:
                continue
            good = (owner[:n] == owner[span - 1 :]) & (2 * (filled[span:] - filled[:n]) <= width)
            if gap:
                good &= slot[gap : gap + n] == 0
            if here is not None:
                good &= here[owner[:n]]
            at = np.flatnonzero(good)
            if wanted.value is not None:
                for part in _parts(windows):
                    at = at[wanted.value[(part[at] >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)]]
            if reading == _LITERAL and wanted.value is not None and width < longest:
                # The window is a whole item: once in a text is enough.
                at = at[np.sort(np.unique(np.stack([owner[at].astype(np.uint64), windows[at]]), axis=1, return_index=True)[1])]
            if not len(at):
                continue
            slots = [[" ".join(raw[starts[i] : ends[i]].decode().strip(".,;:!?\"'()").lower().split()) for i in range(a, a + span) if slot[i]] if filled[a + span] > filled[a] else [] for a in at.tolist()]
            yield owner[at], pa.record_batch(
                {
                    "id": rows.column(0).take(pa.array(owner[at])),
                    "reading": pa.array(np.full(len(at), reading, dtype=np.int32)),
                    "size": pa.array(np.full(len(at), width, dtype=np.int32)),
                    "place": pa.array((at - begins[owner[at]]).astype(np.int32)),
                    "word": pa.array(word[at].astype(np.int32)),
                    "window": pa.array(windows[at].view(np.int64)),
                    "slots": pa.array(slots, pa.list_(pa.string())),
                }
            )

    return docs.mapInArrow(cut, "id long, reading int, size int, place int, word int, window long, slots array<string>")


def _parts(windows: np.ndarray) -> list[np.ndarray]:
    """Three parts of each hash, moved to its top; a window is in the filter if all three are."""
    return [windows, windows << np.uint64(21), windows << np.uint64(42)]


def _filter(items: DataFrame) -> np.ndarray:
    return hashed_counts(items.select("window"), lambda b: _parts(b.column(0).to_numpy().view(np.uint64)), _FILTER_BITS) > 0


def _layouts(parts: list[dict], reach: int):
    """For each alignment with those near it: item windows found, whether all values are the item's, and minus the first word.

    Each of ``parts`` has a ``shift``, the ``places`` of the windows found there
    and the ``pairs`` of values.  One whose values contradict those before it
    does not count.
    """
    parts = sorted(parts, key=lambda p: p["shift"])
    shifts = [p["shift"] for p in parts]
    for main in parts:
        near = parts[bisect_left(shifts, main["shift"] - reach) : bisect_right(shifts, main["shift"] + reach)]
        places, values = set(), {}
        for part in sorted(near, key=lambda p: (p is not main, -len(p["places"]), abs(p["shift"] - main["shift"]))):
            own = {p["b"]: p["d"] for p in part["pairs"]}
            if not places.issuperset(part["places"]) and all(values.get(b, d) == d for b, d in own.items()):
                places.update(part["places"])
                values |= own
        yield len(places), all(b == d for b, d in values.items()), -main["start"]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", width: int = 8, coverage: float = 0.5) -> DataFrame:
    """Documents that contain a benchmark item, as is or with other values in it.

    Returns ``doc_id, item_id, coverage, reworded, place`` for each pair in
    which alignments at most half an item apart cover at least ``coverage`` of
    the item's windows: whether any placeholder holds another value, and the
    word at which the item would start.  Items of fewer than ``width`` words
    or with mostly placeholders must stand there word for word.  Null or empty
    texts on either side match nothing; repeated rows count once.
    """
    items = written(template_windows(benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).cast("string").alias("text")), width), "items")
    literal = sorted(r["size"] for r in items.where(F.col("reading") == _LITERAL).select("size").distinct().collect())
    found = template_windows(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")), width, _filter(items), literal)
    sizes = items.groupBy(F.col("id").alias("item_id"), "reading").agg(F.countDistinct("place").alias("windows"), ((F.max("place") + width) / 2).cast("int").alias("reach"))
    alignments = (
        found.alias("d")
        .join(items.alias("b"), F.expr("d.window = b.window AND size(d.slots) = size(b.slots)"))
        .select(F.col("d.id").alias("doc_id"), F.col("b.id").alias("item_id"), "b.reading", F.expr("d.place - b.place AS shift"), F.expr("d.word - b.word AS start"), F.col("b.place").alias("place"), F.arrays_zip(F.col("b.slots").alias("b"), F.col("d.slots").alias("d")).alias("pairs"))
        .groupBy("doc_id", "item_id", "reading", "shift")
        .agg(F.collect_set("place").alias("places"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"), F.min("start").alias("start"))
        .where(F.size(F.array_distinct("pairs.b")) == F.size("pairs"))
    )
    pairs = (
        alignments.groupBy("doc_id", "item_id", "reading")
        .agg(F.collect_list(F.struct("shift", "places", "pairs", "start")).alias("parts"))
        .join(sizes, ["item_id", "reading"])
        .where(F.size(F.array_distinct(F.flatten("parts.places"))) >= coverage * F.col("windows"))
        .select("doc_id", "item_id", "windows", "reach", "parts")
    )

    def add_up(batches):
        for batch in batches:
            rows = []
            for doc, item, windows, reach, parts in zip(*(c.to_pylist() for c in batch.columns)):
                n, same, start = max(_layouts(parts, reach))
                if n >= coverage * windows:
                    rows.append((doc, item, n / windows, not same, -start))
            yield pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.bool_(), pa.int32()))], names=["doc_id", "item_id", "coverage", "reworded", "place"])

    readings = pairs.mapInArrow(add_up, "doc_id long, item_id long, coverage double, reworded boolean, place int")
    best = F.max(F.struct("coverage", (~F.col("reworded")).alias("same"), (-F.col("place")).alias("before"))).alias("best")
    return readings.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.coverage", (~F.col("best.same")).alias("reworded"), (-F.col("best.before")).alias("place"))
