"""Text quality by compression: which labelled kind of text helps to compress a document more?

Two Zstandard dictionaries are built, from good and from bad labelled text.
Each document is compressed with either, in blocks, so that all of a long text
is compared and not only the beginning, where a dictionary matters most.  The
difference of the two sizes over their sum, next to how far the text
compresses at all, becomes a probability by logistic regression.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.fitting import fit_logistic, labelled_sample, logistic

BLOCK = 2048


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    weights: np.ndarray

    def features(self, texts: Iterable[str]) -> np.ndarray:
        """Per text: the normalised size difference, mean and extremes over blocks, and how far blocks compress."""
        rows = []
        coders = [zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False) for d in (self.good, self.bad)]
        for text in texts:
            data = text.encode("utf-8", "surrogatepass")
            count = max(1, round(len(data) / BLOCK))
            size = -(-len(data) // count) or 1
            blocks = [data[s : s + size] for s in range(0, len(data), size)] or [b""]
            good, bad = (np.array([len(c.compress(b)) for b in blocks], dtype=float) for c in coders)
            lean, share = (bad - good) / (bad + good), np.minimum(good, bad) / max(size, 16)
            rows.append([10 * (bad.sum() - good.sum()) / (bad.sum() + good.sum()), 10 * lean.min(), 10 * lean.max(), 10 * min(share.min(), 0.3), share.mean(), np.log1p(len(data)) / 10])
        return np.array(rows, dtype=float).reshape(-1, 6)


def build_dictionary(texts: list[str], size: int = 64 << 10) -> bytes:
    """A dictionary of at most ``size`` bytes; too few texts for training give their own beginning."""
    blocks = [b for t in texts for d in [t.encode("utf-8", "surrogatepass")] for s in range(0, len(d), BLOCK) if (b := d[s : s + BLOCK])]
    try:
        return zstandard.train_dictionary(size, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(b[: size // max(1, len(blocks))] for b in blocks)


def fit_quality(rows: DataFrame, labels: DataFrame | None = None, per_class: int = 2000) -> QualityModel | None:
    """Fit to ``rows(doc_id, text, class)``, class 1 good and 0 bad, on at most ``per_class`` texts of each.

    The classes may stand in a table ``labels(doc_id, class)`` of their own.
    One half of the sample builds the dictionaries, the other the scale of the
    score, weighted by how often each class occurs in ``rows``.  Without texts
    of both classes there is no model.
    """
    sample, counts = labelled_sample(rows, per_class, labels)
    by_class = {c: [t for t, k in sample if k == c] for c in (0, 1)}
    if min(map(len, by_class.values())) < 2:
        return None
    model = QualityModel(build_dictionary(by_class[1][::2]), build_dictionary(by_class[0][::2]), np.zeros(7))
    held = [(t, c) for c in (0, 1) for t in by_class[c][1::2]]
    y = np.array([c for _, c in held], dtype=float)
    model.weights = fit_logistic(model.features([t for t, _ in held]), y)
    # The sample holds the classes evenly; the corpus does not.
    model.weights[-1] += np.log(counts[1] / counts[0]) - np.log(y.sum() / (len(y) - y.sum()))
    return model


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` of every whole text: the probability that it is good.

    Null texts score as empty ones; without a model every score is 0.5.
    Other columns are ignored; repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        m = shared.value
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column(1))
            scores = np.full(len(batch), 0.5) if m is None else logistic(m.features(texts), m.weights)
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(scores)})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(score, "doc_id long, score double")
