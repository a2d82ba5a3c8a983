"""Near-duplicate embeddings: spherical k-means cells, and blocked cosine products within them.

A vector is compared in its nearest cell and visits every other cell whose
border is near enough, so neighbours that a border separates still meet.
Visitors are compared with the vectors at home in a cell, not with each other.
Cells larger than a block are compared block by block, each pair of blocks in
a task of its own.  Tasks return counts and a few tree links, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import components, written


def fit_centres(vectors: np.ndarray, cells: int, passes: int = 10) -> np.ndarray:
    """Unit centres of at most ``cells`` cells by spherical k-means, from evenly spaced starting vectors."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(cells, len(vectors))).astype(int)]
    for _ in range(passes):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 1e-12, sums / np.maximum(lengths, 1e-12), centres)
    return centres


def cells_visited(vectors: np.ndarray, centres: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest cell of each unit vector, and for every cell whether the vector visits it.

    Two linked vectors are at most ``sqrt(2 - 2 * least_cosine)`` apart, so if a
    border lies between them, one of them is within half of that from it.  A
    vector visits every cell whose border with its own is as near as that:
    then of each linked pair, one visits the cell of the other.
    """
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    reach = (2 - 2 * least_cosine) ** 0.5 / 2
    return home, near.max(axis=1, keepdims=True) - near <= reach * apart[home] + 1e-7


def near_duplicate_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least_cosine: float = 0.93,
    cell_rows: int = 2000, sample_rows: int = 50_000, block_rows: int = 1024,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least_cosine``.

    Returns ``vec_id, n_links, component_id`` per row: how many other vectors
    are linked directly, and the smallest id reachable.  Vectors that are null,
    empty, zero or hold null or non-finite components, and rows without a
    label, link with nothing; only vectors of equal dimension are compared.
    Equal vectors are one node with a count, so copies cost nothing.  The cells
    are fitted on at most ``sample_rows`` vectors; every vector is compared with
    all that it may be linked with, so no link is lost.
    """
    spark = rows.sparkSession
    table = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    usable = F.col("label").isNotNull() & F.coalesce(F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0), F.lit(False))
    table = table.withColumn("copy", F.when(usable, F.sha2(F.concat_ws(",", "label", F.transform("v", lambda x: (x + 0.0).cast("string"))), 256)))
    nodes = written(table.where("copy IS NOT NULL").groupBy("copy").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("v").alias("v")), "vectors")
    sizes = {r["size"]: r["most"] for r in nodes.groupBy("label", F.size("v").alias("size")).count().groupBy("size").agg(F.max("count").alias("most")).collect()}
    centres = {}
    for size, most in sizes.items():
        sample = nodes.where(F.size("v") == size).orderBy(F.xxhash64("node")).limit(sample_rows).select("v").toPandas()["v"]
        centres[size] = fit_centres(_unit(np.stack(sample)), max(1, min(most // cell_rows, sample_rows // 16)))
    shared = spark.sparkContext.broadcast(centres)

    def assign(batches):
        for batch in batches:
            for size in {len(v) for v in batch.column(3).to_pylist()}:
                part = batch.filter(pa.array([len(v) == size for v in batch.column(3).to_pylist()]))
                _, visits = cells_visited(_unit(np.stack(part.column(3).to_numpy(zero_copy_only=False))), shared.value[size], least_cosine)
                row, cell = np.nonzero(visits)
                took = part.take(pa.array(row))
                yield pa.record_batch([took.column(0), took.column(1), took.column(2), took.column(3), pa.array([f"{size}/{c}" for c in cell])], names=["node", "copies", "label", "v", "cell"])

    placed = written(nodes.select("node", "copies", "label", "v").mapInArrow(assign, "node long, copies long, label string, v array<double>, cell string"), "cells")
    blocks = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    pairs = (
        placed.join(blocks, ["label", "cell"])
        .withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) AS int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("label", "cell", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "node", "copies", "v")
    )

    def compare(key, table):
        """Links of each node to nodes of the pair of blocks, counted in the first cell where one is at home and the other too or visiting."""
        _, cell, one, two = (k.as_py() for k in key)
        size, cell = map(int, cell.split("/"))
        v = _unit(np.stack(table["v"].to_numpy()))
        node, copies, block = (table[c].to_numpy() for c in ("node", "copies", "block"))
        home, visits = cells_visited(v, shared.value[size], least_cosine)
        left, right = np.flatnonzero(block == one), np.flatnonzero(block == two)
        found = []
        for some, others in ((left[home[left] == cell], right), (left[home[left] != cell], right[home[right] == cell])):
            a, b = np.nonzero(v[some] @ v[others].T >= least_cosine)
            found.append((some[a], others[b]))
        a, b = map(np.concatenate, zip(*found))
        meets = lambda x, y: np.where(visits[x, home[y]], home[y], len(visits[0]))
        fresh = (node[a] != node[b]) & (np.minimum(meets(a, b), meets(b, a)) == cell)
        a, b = a[fresh], b[fresh]
        links = np.bincount(a, weights=copies[b], minlength=len(node))
        if one != two:
            links += np.bincount(b, weights=copies[a], minlength=len(node))
        # A spanning forest keeps who is connected with at most one link per node.
        root = np.arange(len(node))
        while len(a):
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            while (root != root[root]).any():
                root = root[root]
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
        some = np.flatnonzero(links)
        return pa.table({"a": node[some], "b": node[root[some]], "links": links[some].astype(np.int64)})

    found = written(pairs.groupBy("label", "cell", "one", "two").applyInArrow(compare, "a long, b long, links long"), "vector_links")
    groups = components(found.select("a", "b"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    return (
        table.select("vec_id", "copy")
        .join(nodes.select("copy", "node", "copies"), "copy", "left")
        .join(counts, "node", "left")
        .join(groups, "node", "left")
        .select("vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "node", "vec_id").alias("component_id"))
    )


def _unit(v: np.ndarray) -> np.ndarray:
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)
