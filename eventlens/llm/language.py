"""Language identification by unigram models over text pieces, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability.
A word's probability is the sum over all ways to cut it into pieces, which a
forward pass computes in one sweep over its bytes; the same sweep run both
ways gives the expected piece counts from which the probabilities are fitted.
The sweeps run over many distinct words at once.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.fitting import labelled_sample
from eventlens.llm.hashing import byte_values, text_slices
from eventlens.llm.packing import BYTE_LETTERS
from eventlens.llm.words import WordMemory, letter_words

_BASE = np.uint64(0x9E3779B97F4A7C15)


def vocabulary_pieces(tokenizer_file: str) -> list[str]:
    """The pieces of a byte-level vocabulary file that lower-case words can hold, one character per byte."""
    byte_of = {c: b for b, c in BYTE_LETTERS.items()}
    with open(tokenizer_file, encoding="utf-8") as f:
        entries = json.load(f)["model"]["vocab"]
    pieces = {bytes(byte_of.get(c, 0) for c in e.removesuffix("</w>")) for e in entries}
    return sorted(p.decode("latin-1") for p in pieces if p and all(b >= 128 or 97 <= b <= 122 for b in p))


class PieceModel:
    """Piece probabilities of several languages, as one row per piece.

    Words are read as UTF-8 bytes, and single bytes are pieces too, so words of
    every script have probabilities.  These are kept in extended precision:
    that of a long word can be below the range of a double.
    """

    UNSEEN = 1e-7  # probability of a byte that is no piece

    def __init__(self, languages: list[str], pieces: list[str]):
        self.languages = languages
        self.longest = max(map(len, pieces), default=1)
        keys = [sum(int(v) * pow(int(_BASE), k, 1 << 64) for k, v in enumerate(byte_values(np.frombuffer(p.encode("latin-1")[::-1], dtype=np.uint8)))) % (1 << 64) for p in pieces]
        self.keys = np.sort(np.array(keys, dtype=np.uint64))
        # The last row stands for a single unknown byte.
        self.rows = np.full((len(pieces) + 1, len(languages)), 1 / max(1, len(pieces)))
        self.rows[-1] = self.UNSEEN

    def lay_out(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, most: int = 10_000):
        """Words of similar length together: their numbers, sizes in bytes, and the pieces that end at every byte.

        The pieces are listed by the byte after them, as length, words and rows.
        """
        order = np.argsort(ends - starts, kind="stable")
        for which in (order[a : a + most] for a in range(0, len(order), most)):
            counts = ends[which] - starts[which]
            edges = np.concatenate([[0], np.cumsum(counts)])
            letters = codes[np.repeat(starts[which] - edges[:-1], counts) + np.arange(edges[-1])].astype("<u4")
            data = np.frombuffer(letters.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass"), dtype=np.uint8)
            width = 1 + (letters >= 0x80).astype(np.int64) + (letters >= 0x800) + (letters >= 0x10000)
            first = np.concatenate([[0], np.cumsum(width)])[edges]
            sizes = np.diff(first)
            word = np.repeat(np.arange(len(which)), sizes)
            values = np.zeros((int(sizes.max()), len(which)), dtype=np.uint64)
            values[np.arange(len(data)) - first[word], word] = byte_values(data)
            inside = np.arange(len(values))[:, None] < sizes
            found: list[list] = [[] for _ in range(len(values) + 1)]
            key, power = np.zeros_like(values), 1
            for length in range(1, min(self.longest, len(values)) + 1):
                key[length - 1 :] += values[: len(values) - length + 1] * np.uint64(power)
                power = power * int(_BASE) % (1 << 64)
                end, word = np.nonzero(inside[length - 1 :])
                wanted = key[length - 1 :][end, word]
                at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
                hit = self.keys[at] == wanted
                if length == 1:
                    at, hit = np.where(hit, at, len(self.keys)), np.ones(len(at), dtype=bool)
                end, word, at = end[hit] + length, word[hit], at[hit]
                cuts = np.searchsorted(end, np.arange(len(values) + 2))
                for i in np.unique(end).tolist():
                    found[i].append((length, word[cuts[i] : cuts[i + 1]], at[cuts[i] : cuts[i + 1]]))
            yield which, sizes, found

    def forward(self, found: list[list], words: int, rows: np.ndarray) -> np.ndarray:
        """``f[i]``: probability of the first ``i`` bytes of each word, over all their segmentations."""
        f = np.zeros((len(found), words, rows.shape[1]), dtype=np.longdouble)
        f[0] = 1
        for i, pieces in enumerate(found):
            for length, word, row in pieces:
                f[i, word] += f[i - length, word] * rows[row]
        return f

    def scores(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log probability of every word in every language."""
        out = np.zeros((len(starts), len(self.languages)))
        for which, sizes, found in self.lay_out(codes, starts, ends):
            out[which] = np.log(self.forward(found, len(sizes), self.rows)[sizes, np.arange(len(sizes))])
        return out

    def fit(self, samples: dict[str, list[str]], passes: int = 4, smooth: float = 0.1) -> None:
        """Fit the probabilities by expectation and maximisation to the distinct words of each language."""
        for k, language in enumerate(self.languages):
            codes, starts, ends, _ = letter_words(samples[language])
            if not len(starts):
                continue
            memory = WordMemory(1, dtype=np.float64)
            numbers = memory.values_of(codes, starts, ends, lambda a, b: np.arange(len(a))[:, None])[:, 0].astype(np.int64)
            _, first, counts = np.unique(numbers, return_index=True, return_counts=True)
            groups = list(self.lay_out(codes, starts[first], ends[first]))
            for _ in range(passes):
                p = self.rows[:, k]
                expected = np.full(len(p), smooth)
                for which, sizes, found in groups:
                    words = np.arange(len(sizes))
                    f = self.forward(found, len(sizes), p[:, None])[:, :, 0]
                    b = np.zeros_like(f)
                    b[sizes, words] = 1
                    share = counts[which] / f[sizes, words]
                    for i in range(len(f) - 1, 0, -1):
                        for length, word, row in found[i]:
                            step = p[row] * b[i, word]
                            np.add.at(expected, row, (f[i - length, word] * step * share[word]).astype(np.float64))
                            b[i - length, word] += step
                self.rows[:-1, k] = expected[:-1] / expected[:-1].sum()


def fit_languages(rows: DataFrame, tokenizer_file: str | None = None, per_language: int = 400) -> PieceModel | None:
    """Fit a model to ``rows(doc_id, text, class)`` on at most ``per_language`` texts of each language.

    The class is the language; rows without one are left out.  Without any
    labelled row there is no model.  ``tokenizer_file`` defaults to
    ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``.
    """
    samples: dict[str, list[str]] = {}
    for text, language in labelled_sample(rows, per_language)[0]:
        samples.setdefault(language, []).append(text)
    if not samples:
        return None
    model = PieceModel(sorted(samples), vocabulary_pieces(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    model.fit(samples)
    return model


def predict_language(docs: DataFrame, model: PieceModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text.

    ``score`` is the posterior probability of the predicted language.  Null
    texts, texts without a letter, and all texts when there is no model are
    ``und`` with score 0.  Other columns are ignored; repeated rows are scored
    each; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        classify = classifier(shared.value)
        for batch in batches:
            for rows in text_groups(batch):
                names, scores = classify([t or "" for t in rows.column(1).to_pylist()])
                yield pa.record_batch({"doc_id": rows.column(0), "lang_pred": pa.array(names.tolist(), pa.string()), "score": pa.array(scores)})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, model: PieceModel | None, least_score: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language is recognised with at least ``least_score``, with all their columns.

    Without a model no language can be told, and every text with a letter stays.
    """
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def keep(batches):
        classify = classifier(shared.value)
        for batch in batches:
            for rows in text_groups(batch, at):
                texts = [t or "" for t in rows.column(at).to_pylist()]
                if shared.value is None:
                    yield rows.filter(pa.array([any(map(str.isalpha, t)) for t in texts], pa.bool_()))
                    continue
                names, scores = classify(texts)
                yield rows.filter(pa.array((names != "und") & (scores >= least_score)))

    return docs.mapInArrow(keep, docs.schema)


def classifier(model: PieceModel | None):
    """A function giving language and score of each of some texts; it remembers the words it has met."""
    memory = WordMemory(len(model.languages)) if model else None

    def classify(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        names, scores = np.full(len(texts), "und", dtype=object), np.zeros(len(texts))
        if model:
            codes, starts, ends, owner = letter_words(texts)
            values = memory.values_of(codes, starts, ends, lambda a, b: model.scores(codes, a, b))
            total = np.stack([np.bincount(owner, weights=v, minlength=len(texts)) for v in values.T], axis=1)
            some = np.bincount(owner, minlength=len(texts)) > 0
            names[some] = np.array(model.languages, dtype=object)[total.argmax(axis=1)][some]
            scores[some] = (1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1))[some]
        return names, scores

    return classify


def text_groups(batch: pa.RecordBatch, column: int = 1, limit: int = 1 << 21):
    """Cut a batch into rows whose texts have at most ``limit`` bytes together, or one row."""
    for rows, _, _ in text_slices(batch, batch.schema.names[column], limit):
        yield rows
