"""Bounded labelled samples and a small logistic regression, for fitting text models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, per_class: int, labels: DataFrame | None = None) -> tuple[list[tuple[str, object]], dict[object, int]]:
    """At most ``per_class`` texts of each class, chosen by a hash of the id, and how many texts each class has.

    ``rows`` has ``doc_id, text`` and either a ``class`` or a table ``labels``
    with ``doc_id, class`` beside it.  Ids are chosen before any text moves, and
    the chosen ones then go to the texts.  Rows without a class or text are left
    out.  The same rows give the same sample.
    """
    texts = rows.where("text IS NOT NULL")
    known = texts if labels is None else texts.select("doc_id").join(labels, "doc_id")
    known = known.where("class IS NOT NULL").select("doc_id", "class")
    order = Window.partitionBy("class").orderBy(F.xxhash64("doc_id"), "doc_id")
    # The least hashes lie in a share of the range that shrinks as a class grows, so only a bounded number of ids is ranked.
    sizes = known.groupBy("class").agg(F.count("*").alias("n"))
    low = known.join(F.broadcast(sizes), "class").where((F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("n") <= 4 * per_class)
    chosen = low.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_class).select("doc_id", "class").distinct()
    picked = texts.join(F.broadcast(chosen), ["doc_id", "class"] if labels is None else "doc_id").select("text", "class", "doc_id").collect()
    return [(r["text"], r["class"]) for r in sorted(picked, key=lambda r: (r["doc_id"], r["text"]))], {r["class"]: r["n"] for r in sizes.collect()}


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights and, last, the intercept of a ridge logistic regression, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) / len(y) + ridge * w
        curve = (x.T * (p * (1 - p))) @ x / len(y) + ridge * np.eye(x.shape[1])
        step = np.linalg.solve(curve, gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))
