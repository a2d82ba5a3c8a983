"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by Lloyd's rounds over two trees.  Every block of vectors
holds a tree over each of its parts, built and written once; a small tree over
the entries of a codebook is made anew each round.  Bounds on the distances
between two nodes rule out whole sets of entries for whole sets of parts.  A
node with one entry left is assigned at once through its stored sum; leaves
with several left compare integers.  Tasks return one row per entry.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import written

#: Components are counted in steps of 1 / SCALE.
SCALE = 1024
#: Vectors with a component of this size or more are left out, so that squared distances fit 64 bits.
TOO_LARGE = 1 << 17
BLOCKS = "vec_id array<long>, label array<string>, trees binary"


@dataclass
class Tree:
    """A balanced tree over integer points: node ``i`` is the range ``start[i]:end[i]`` of ``points[order]``."""

    order: np.ndarray
    points: np.ndarray
    start: np.ndarray
    end: np.ndarray
    child: np.ndarray  # the first of two neighbouring children, or -1 for a leaf
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray, leaf: int) -> Tree:
        """Split at the median of the widest side until a node has at most ``leaf`` points, or only equal ones."""
        order = np.arange(len(points))
        ranges, child, low, high, total = [(0, len(points))], [], [], [], []
        for a, b in ranges:
            inside = points[order[a:b]]
            low.append(inside.min(axis=0))
            high.append(inside.max(axis=0))
            total.append(inside.sum(axis=0))
            side = high[-1] - low[-1]
            if b - a <= leaf or not side.any():
                child.append(-1)
                continue
            middle = (b - a) // 2
            order[a:b] = order[a:b][np.argpartition(inside[:, side.argmax()], middle)]
            child.append(len(ranges))
            ranges += [(a, a + middle), (a + middle, b)]
        start, end = np.array(ranges).T
        return cls(order, points[order], start, end, np.array(child), np.array(low), np.array(high), np.array(total))


def settle(parts: Tree, entries: Tree) -> Iterator[tuple[int, np.ndarray]]:
    """Walk both trees at once; yields each settled node of ``parts`` with the leaves of ``entries`` that may be nearest to it."""
    p, e = np.array([0]), np.array([0])
    while len(p):
        apart = np.maximum(0, np.maximum(entries.low[e] - parts.high[p], parts.low[p] - entries.high[e]))
        across = np.maximum(entries.high[e] - parts.low[p], parts.high[p] - entries.low[e])
        surely = np.full(len(parts.start), np.iinfo(np.int64).max)
        np.minimum.at(surely, p, (across**2).sum(axis=1))
        near = (apart**2).sum(axis=1) <= surely[p]
        p, e = p[near], e[near]
        inner = entries.child[e] >= 0
        open_pairs = np.bincount(p, weights=inner, minlength=len(parts.start))[p]
        pairs = np.bincount(p, minlength=len(parts.start))[p]
        done = (open_pairs == 0) & ((pairs == 1) | (parts.child[p] < 0))
        by_node = np.argsort(p[done], kind="stable")
        nodes, first = np.unique(p[done][by_node], return_index=True)
        yield from zip(nodes.tolist(), np.split(e[done][by_node], first[1:]))
        p, e = p[~done], e[~done]
        split = [(i, j, (parts.child[p] >= 0) | (i == 0), (entries.child[e] >= 0) | (j == 0)) for i in (0, 1) for j in (0, 1)]
        p, e = (
            np.concatenate([np.where(parts.child[p] >= 0, parts.child[p] + i, p)[a & b] for i, _, a, b in split]),
            np.concatenate([np.where(entries.child[e] >= 0, entries.child[e] + j, e)[a & b] for _, j, a, b in split]),
        )


class Codebook:
    """The entries for one part position, with their tree; equal entries stand in one leaf, named by the lowest."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.norms = (entries**2).sum(axis=1)
        self.tree = Tree.over(entries, 1)
        self.lowest = np.array([self.tree.order[a:b].min() for a, b in zip(self.tree.start, self.tree.end)])

    def assign(self, parts: Tree) -> Iterator[tuple[int, int | np.ndarray]]:
        """Each settled node with the entry nearest to all of it, or to each of its points; ties go to the lower entry."""
        for node, leaves in settle(parts, self.tree):
            left = np.sort(self.lowest[leaves])
            if len(left) == 1:
                yield node, int(left[0])
            else:
                points = parts.points[parts.start[node] : parts.end[node]]
                # Squared distances without the points' own squares, which do not decide.
                yield node, left[(self.norms[left] - 2 * (points @ self.entries[left].T)).argmin(axis=1)]


@dataclass
class Compression:
    """Codebooks and the blocks of vectors that they were fitted to."""

    blocks: DataFrame
    codebooks: list[np.ndarray]

    def sha256(self) -> str:
        """Digest of all entries: decimal components by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(str(x) for book in self.codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def _pack(trees: list[Tree]) -> bytes:
    file = io.BytesIO()
    np.savez(file, **{f"{i}.{name}": array for i, tree in enumerate(trees) for name, array in vars(tree).items()})
    return file.getvalue()


def _unpack(data: bytes) -> list[Tree]:
    arrays = np.load(io.BytesIO(data))
    names = Tree.__dataclass_fields__
    return [Tree(*(arrays[f"{i}.{name}"] for name in names)) for i in range(len(arrays.files) // len(names))]


def fit_codebooks(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = 4, entries: int = 256, rounds: int = 4, block_rows: int = 4096, leaf_rows: int = 128,
) -> Compression:
    """Fit ``entries`` (at most 256) codebook entries for each of ``parts`` consecutive parts of the vectors.

    A codebook starts as the parts of the vectors with the smallest ids; an
    entry that no part is nearest to stays as it is.  Left out are vectors
    that are null or empty, hold null or non-finite components or any of size
    ``TOO_LARGE``, and those whose length differs from that of the smallest id.
    With fewer vectors than ``entries`` all of them are entries; without any
    there are no codebooks and no codes.
    """
    spark = rows.sparkSession
    table = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    usable = table.where(F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < TOO_LARGE)) & (F.size("v") >= parts))
    first = [r["v"] for r in usable.orderBy("vec_id", "v").limit(entries).collect()]
    if not first:
        return Compression(spark.createDataFrame([], BLOCKS), [])
    length = len(first[0])
    cuts = [length * i // parts for i in range(1, parts)]

    def whole(vectors) -> list[np.ndarray]:
        return np.split(np.floor(np.asarray(vectors, dtype=np.float64) * SCALE).astype(np.int64), cuts, axis=1)

    def plant(batches):
        for batch in batches:
            for i in range(0, len(batch), block_rows):
                block = batch.slice(i, block_rows)
                trees = [Tree.over(points, leaf_rows) for points in whole(block.column(2).flatten().to_numpy().reshape(len(block), length))]
                yield pa.record_batch({"vec_id": [block.column(0).to_pylist()], "label": pa.array([block.column(1).to_pylist()], pa.list_(pa.string())), "trees": [_pack(trees)]})

    blocks = written(usable.where(F.size("v") == length).mapInArrow(plant, BLOCKS), "vector_trees")
    codebooks = whole([v for v in first if len(v) == length])
    for _ in range(rounds):
        books = spark.sparkContext.broadcast([Codebook(book) for book in codebooks])

        def add_up(batches):
            totals = [np.zeros_like(book.entries) for book in books.value]
            counts = [np.zeros(len(book.entries), dtype=np.int64) for book in books.value]
            for batch in batches:
                for data in batch.column(0):
                    for tree, book, total, count in zip(_unpack(data.as_py()), books.value, totals, counts):
                        for node, entry in book.assign(tree):
                            a, b = tree.start[node], tree.end[node]
                            np.add.at(total, entry, tree.total[node] if isinstance(entry, int) else tree.points[a:b])
                            np.add.at(count, entry, b - a if isinstance(entry, int) else 1)
            for part, (total, count) in enumerate(zip(totals, counts)):
                used = np.flatnonzero(count)
                yield pa.record_batch({"part": pa.array(np.full(len(used), part), pa.int32()), "entry": pa.array(used, pa.int32()), "n": count[used], "total": pa.array(list(total[used]), pa.list_(pa.int64()))})

        sums = blocks.select("trees").mapInArrow(add_up, "part int, entry int, n long, total array<long>").groupBy("part", "entry")
        width = max(book.shape[1] for book in codebooks)
        codebooks = [book.copy() for book in codebooks]
        for part, entry, n, *total in sums.agg(F.sum("n"), *(F.sum(F.get("total", F.lit(i))) for i in range(width))).collect():
            codebooks[part][entry] = [x // n for x in total if x is not None]
    return Compression(blocks, codebooks)


def encode(fitted: Compression) -> DataFrame:
    """Code of each vector: ``vec_id, label, code, error``.

    ``code`` has two hexadecimal digits per part, the number of the nearest
    entry; ``error`` is the sum of squared distances to them, in steps.
    """
    schema = "vec_id long, label string, code string, error long"
    books = fitted.blocks.sparkSession.sparkContext.broadcast([Codebook(book) for book in fitted.codebooks])
    digits = np.array([f"{i:02x}" for i in range(256)], dtype=object)

    def look_up(batches):
        for batch in batches:
            for ids, labels, data in zip(*batch.columns):
                code, error = np.full(len(ids), "", dtype=object), np.zeros(len(ids), dtype=np.int64)
                for tree, book in zip(_unpack(data.as_py()), books.value):
                    nearest = np.empty(len(ids), dtype=np.int64)
                    for node, entry in book.assign(tree):
                        nearest[tree.start[node] : tree.end[node]] = entry
                    code[tree.order] += digits[nearest]
                    error[tree.order] += ((tree.points - book.entries[nearest]) ** 2).sum(axis=1)
                yield pa.record_batch({"vec_id": ids.values, "label": labels.values, "code": pa.array(code, pa.string()), "error": error})

    return fitted.blocks.mapInArrow(look_up, schema)
