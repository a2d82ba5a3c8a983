"""Near-duplicate documents: a Jaccard join over word shingles, filtered under two token orders.

Sets that overlap enough must share a token among the first few of each, under
any order of all tokens.  The first order puts rare shingles first and yields
the candidates; the second is independent, and a pair stays a candidate only
if its prefixes meet under that one too.  A few bits per member then show that
most of the remaining pairs differ too much, and survivors are verified on whole
sets.

Large groups of near copies never expand into all their pairs.  Identical sets
are one node.  Each shared token first links its members to the most ordinary
of them; only members that this leaves in another component are compared with
the rest.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.hashing import mix, prefix_sums, span_hashes, text_slices, window_hashes, word_hashes, word_spans
from eventlens.llm.repeats import packed_texts
from eventlens.llm.tables import components, hashed_counts, key_filter, only, written

_SIGNED = np.int64
_COUNTER_BITS = 20
_SIGNS = [pa.int32(), pa.int64(), pa.float32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]


def text_shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """The hash of every word and of the shingle that starts there, and each row's first word and number of shingles.

    A row with fewer words than ``width`` is one shingle.
    """
    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(data, starts, ends, lower=True)
    sums = prefix_sums(words)
    full = window_hashes(sums, width)
    shingles = np.concatenate([full, np.zeros(len(words) - len(full), dtype=np.uint64)])
    first, last = first[:-1], first[1:]
    short = (last > first) & (last - first < width)
    shingles[first[short]] = span_hashes(sums, first[short], last[short])
    return words, shingles, first, np.where(short, 1, np.maximum(last - first - width + 1, 0))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int):
    """The distinct shingle hashes of each row, sorted."""
    _, shingles, first, count = text_shingles(data, offsets, width)
    for a, n in zip(first.tolist(), count.tolist()):
        found = np.sort(shingles[a : a + n])
        yield found[_fresh(found)]


class Rarity:
    """How common a shingle must be taken to be, from counts of hashed words and shingles.

    A corpus has far more shingles than counters, so most shingle counters hold
    about the same total of many rare ones and only tell which shingles are
    more common than that.  The rest are told apart by their words: the
    cost is the count to be expected if words stood in any order.  All costs are
    whole numbers, so a shingle costs the same in every text.

    What a few dozen revisions of one text share must cost more than what each
    has alone: then revisions that differ too much have no prefix in common.
    So a counter need only stand out from the usual total by its chance
    variation; a rare shingle that is taken for a common one does little harm.
    The usual total is the median, as a few very common shingles raise the mean.
    """

    _UNIT = 64

    def __init__(self, words: np.ndarray, shingles: np.ndarray, width: int):
        self.width = width
        usual = np.median(shingles)
        excess = np.maximum(shingles - usual - np.sqrt(usual), 1)
        # The expected count is a product of word counts over a power of all words; that power is added here instead.
        scale = (width - 1) * np.log2(words.sum(dtype=np.float64) + 1)
        self.words = (self._UNIT * np.log2(words + 1.0)).astype(np.uint16)
        self.shingles = np.where(excess > 1, np.minimum(self._UNIT * (np.log2(excess) + scale), 65535), 0).astype(np.uint16)

    def costs(self, words: np.ndarray, shingles: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The cost, below 2**16, of every shingle of :func:`text_shingles`."""
        sums = np.zeros(len(words) + 1, dtype=np.int64)
        np.cumsum(self.words[_counter(words)], out=sums[1:])
        expected = np.zeros(len(words), dtype=np.int64)
        expected[: max(0, len(words) - self.width + 1)] = sums[self.width :] - sums[: -self.width]
        short = (count == 1) & (np.append(first[1:], len(words)) - first < self.width)
        expected[first[short]] = 0  # The words that follow belong to other rows.
        return np.minimum(np.maximum(expected, self.shingles[_counter(shingles)]), 65535).astype(np.uint64)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, similarity_percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least ``similarity_percent``.

    Returns ``doc_id, n_shingles, component_id`` for each input row: the size
    of its set and the smallest id reachable by links, its own included.  A-Z
    are compared as a-z and words split at ASCII white space.  Null, empty and
    blank texts have an empty set and link with nothing; repeated rows are
    copies of each other.  Other columns are ignored, whatever their names.
    """
    t = similarity_percent
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def words_and_shingles(batch):
        """Words fall on the lower half of the counters and shingles on the upper one."""
        for _, data, offsets in text_slices(batch, "text"):
            words, shingles, first, count = text_shingles(data, offsets, shingle_words)
            own = [shingles[a : a + n] for a, n in zip(first.tolist(), count.tolist())]
            yield np.concatenate([words >> np.uint64(1), np.concatenate(own) >> np.uint64(1) | np.uint64(1 << 63)])

    spark = docs.sparkSession
    counts = hashed_counts(texts.select("text"), words_and_shingles, bits=_COUNTER_BITS + 1)
    rarity = spark.sparkContext.broadcast(Rarity(*np.split(counts, 2), shingle_words))

    def sign(batches):
        """Each set's size, name and prefixes; of the copies that one task meets, only the first carries prefixes."""
        met = set()
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text", 1 << 18):
                words, shingles, first, count = found = text_shingles(data, offsets, shingle_words)
                cost = rarity.value.costs(*found)
                # Rare shingles come first; in the second order, coarsely rare ones by an unrelated hash.
                order = cost << np.uint64(48) | shingles >> np.uint64(16)
                second = cost >> np.uint64(6) << np.uint64(48) | mix(shingles) >> np.uint64(16)
                signs = []
                for a, n in zip(first.tolist(), count.tolist()):
                    at = a + np.argsort(shingles[a : a + n])
                    at = at[_fresh(shingles[at])]
                    s, size = shingles[at], len(at)
                    name = _node(s)
                    if not size or name in met:
                        signs.append((size, name, None, None, None, None))
                        continue
                    met.add(name)
                    prefix = size - (-(-t * size // 100)) + 1
                    rare, other = _least(order[at], prefix).view(_SIGNED), _least(second[at], prefix).astype(np.uint32).view(np.int32)
                    signs.append((size, name, float(cost[at].mean()), rare, other, _parity(s)))
                yield pa.record_batch([rows.column(0), *map(pa.array, zip(*signs), _SIGNS)], names=["doc_id", "n", "node", "usual", "rare", "other", "parity"])

    signed = written(texts.mapInArrow(sign, "doc_id long, n int, node long, usual float, rare array<long>, other array<int>, parity binary"), "signatures")
    index = signed.where("rare IS NOT NULL").select("node", "n", "usual", F.posexplode("rare").alias("place", "token"))
    shared = index.groupBy("token").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo <> hi").select("token")
    members = written(index.join(shared, "token").distinct(), "members")
    nodes = signed.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))

    def candidates(left: DataFrame, right: DataFrame, differ: str) -> DataFrame:
        need = f"ceil({t} * (l.n + r.n) / {100 + t})"
        return (
            left.alias("l")
            .join(right.alias("r"), F.expr(f"l.token = r.token AND {differ} AND least(l.n - l.place, r.n - r.place) >= {need} AND 100 * least(l.n, r.n) >= {t} * greatest(l.n, r.n)"))
            .select(F.expr("least(l.node, r.node) AS a"), F.expr("greatest(l.node, r.node) AS b"))
            .distinct()
        )

    def both(pairs: DataFrame, known: DataFrame) -> DataFrame:
        """``pairs(a, b)`` with what is known of either node as ``x`` and ``y``."""
        about = known.select("node", F.struct([c for c in known.columns if c != "node"]).alias("about"))
        return pairs.join(about.toDF("a", "x").hint("merge"), "a").join(about.toDF("b", "y").hint("merge"), "b")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs that share a prefix token under the second order too and whose sets overlap enough."""
        profiles = only(signed.where("rare IS NOT NULL").select("node", "n", "other", "parity"), _ends(pairs)).dropDuplicates(["node"])
        close = both(pairs, profiles).where(F.arrays_overlap("x.other", "y.other")).select("a", "b", (F.col("x.n") + F.col("y.n")).alias("total"), "x.parity", F.col("y.parity").alias("parity_y"))
        close = written(close.mapInArrow(not_too_different, "a long, b long"), "close")
        wanted = written(_ends(close).join(nodes, "node"), "wanted")
        packed = packed_texts(texts, key_filter(wanted.select("doc_id"))).join(wanted, "doc_id").select("node", "packed")
        return both(close, packed).select("a", "b", "x.packed", F.col("y.packed").alias("packed_y")).mapInArrow(alike, "a long, b long").distinct()

    def not_too_different(batches):
        for batch in batches:
            keep = [(100 + t) * _least_difference(x, y) <= (100 - t) * total for total, x, y in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def alike(batches):
        """Compare whole sets, made anew from the texts; a text under a repeated id that has another set is passed over."""
        reader = zstandard.ZstdDecompressor()

        @lru_cache(maxsize=32)
        def set_of(packed):
            data = np.frombuffer(reader.decompress(packed), dtype=np.uint8)
            found = next(shingle_sets(data, np.array([0, len(data)]), shingle_words))
            return _node(found), found

        for batch in batches:
            keep = []
            for a, b, x, y in zip(*(c for c in batch.columns)):
                (node_x, x), (node_y, y) = set_of(x.as_py()), set_of(y.as_py())
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append((node_x, node_y) == (a.as_py(), b.as_py()) and 100 * shared >= t * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    leaders = members.groupBy("token").agg(F.max(F.struct("usual", "node", "n", "place")).alias("m")).select("token", "m.node", "m.n", "m.place")
    links = written(verified(written(candidates(leaders, members, "l.node <> r.node"), "pairs")), "links")
    found = components(links)

    placed = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = written(placed, "placed")
    main = leaders.join(placed.select("token", "node", F.col("component").alias("main")), ["token", "node"]).select("token", "main")
    apart = placed.join(main, "token").where("component <> main")
    rest = written(candidates(apart, placed, "l.component <> r.component"), "pairs")
    if not rest.isEmpty():
        more = written(verified(rest), "links")
        if not more.isEmpty():
            found = components(links.union(more))

    grouped = signed.select("doc_id", "n", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "component", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")
    )


def _node(s: np.ndarray) -> int:
    """Name of a set, the same for equal sets."""
    return int((np.bitwise_xor.reduce(s) ^ np.uint64(len(s))).astype(_SIGNED)) if len(s) else 0


def _fresh(s: np.ndarray) -> np.ndarray:
    """True where a sorted value differs from the one before."""
    out = np.ones(len(s), dtype=bool)
    np.not_equal(s[1:], s[:-1], out=out[1:])
    return out


def _least(a: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` least values, sorted."""
    return np.sort(np.partition(a, n - 1)[:n])


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()


def _parity(s: np.ndarray) -> bytes:
    """For each of at least twice as many bits as the set has members: does an odd number of members fall on it?"""
    bits = 1 << max(6, int(2 * len(s) - 1).bit_length())
    return np.packbits(np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def _least_difference(x: bytes, y: bytes) -> int:
    """How many members at least are in only one of two sets: common ones cancel out in the parities."""
    a, b, bits = int.from_bytes(x, "little"), int.from_bytes(y, "little"), 8 * min(len(x), len(y))
    while (a | b) >> bits:
        a, b = (v >> bits ^ v & (1 << bits) - 1 for v in (a, b))
    return (a ^ b).bit_count()
