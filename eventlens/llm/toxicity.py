"""Toxicity scores from a learned lexicon whose terms are also caught when misspelled.

The lexicon's trie is intersected with Levenshtein automata: a state is a set
of (trie node, edits so far), and reading a letter gives the next set.  States
are built when first met and kept, so a word costs one table step per letter.
Each term found is then weighed by the words around it and by quotation marks,
which separates reporting an insult from making one.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.fitting import fit_logistic, labelled_sample, logistic
from eventlens.llm.language import text_groups
from eventlens.llm.words import WordMemory, letter_words

_QUOTES = set("\"“”„«»‘‹›")


def allowed_edits(term: str) -> int:
    """Short terms must match exactly; a false match is one letter away."""
    return 0 if len(term) < 5 else 1 if len(term) < 12 else 2


class LexiconAutomaton:
    """Finds the term within its allowed edits of a word: ``match(word)`` is ``(term number, edits)`` or None."""

    def __init__(self, terms: list[str], limit: int = 50_000):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.reach = [0]  # most edits that any term below a node allows
        for number, term in enumerate(terms):
            node = 0
            for letter in term:
                self.reach[node] = max(self.reach[node], allowed_edits(term))
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.reach.append(0)
                node = self.children[node][letter]
            self.reach[node] = max(self.reach[node], allowed_edits(term))
            self.ends[node] = number
        self.terms, self.limit = terms, limit
        self.reset()

    def reset(self) -> None:
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.start = self.state({0: 0})

    def state(self, nodes: dict[int, int]) -> int:
        """Number of the state with these nodes and fewest edits; letters missing from a word are edits too."""
        queue = list(nodes)
        for node in queue:
            if nodes[node] < self.reach[node]:
                for child in self.children[node].values():
                    if nodes[node] + 1 < nodes.get(child, 9) and nodes[node] + 1 <= self.reach[child]:
                        nodes[child] = nodes[node] + 1
                        queue.append(child)
        key = frozenset(nodes.items())
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.steps.append({})
        return self.states[key]

    def step(self, state: int, letter: str) -> int:
        nodes: dict[int, int] = {}
        for node, edits in self.sets[state]:
            moves = [(child, edits + (other != letter)) for other, child in self.children[node].items()]
            for to, cost in [*moves, (node, edits + 1)]:
                if cost <= self.reach[to] and cost < nodes.get(to, 9):
                    nodes[to] = cost
        after = self.steps[state][letter] = self.state(nodes) if nodes else -1
        return after

    def match(self, word: str) -> tuple[int, int] | None:
        if len(self.sets) > self.limit:
            self.reset()
        state = self.start
        for letter in word:
            after = self.steps[state].get(letter)
            state = self.step(state, letter) if after is None else after
            if state < 0:
                return None
        found = [(edits, self.ends[node]) for node, edits in self.sets[state] if node in self.ends and edits <= allowed_edits(self.terms[self.ends[node]])]
        return min(found)[::-1] if found else None


class ToxicityModel:
    """A lexicon with weights, weights of the words around its terms, and the scale of the score."""

    def __init__(self, terms: dict[str, float], window: int = 6):
        self.terms, self.strength, self.window = list(terms), np.array(list(terms.values())), window
        self.context: dict[str, float] = {}
        self.weights = np.zeros(7)

    def matcher(self):
        """A function giving the features of some texts, with its own automaton and memory of words."""
        automaton, memory = LexiconAutomaton(self.terms), WordMemory(2)

        def hits(texts: list[str]) -> list[list[tuple[int, int, list[str], bool]]]:
            """Per text: term, edits, words around it, and whether it stands between quotation marks."""
            codes, starts, ends, owner = letter_words(texts)
            letters = codes.tobytes()

            def word(i: int) -> str:
                return letters[4 * starts[i] : 4 * ends[i]].decode("utf-32-le")

            def look_up(a, b):
                found = [automaton.match(letters[4 * x : 4 * y].decode("utf-32-le")) for x, y in zip(a.tolist(), b.tolist())]
                return np.array([(f[0] + 1, f[1]) if f else (0, 0) for f in found])

            values, out = memory.values_of(codes, starts, ends, look_up), [[] for _ in texts]
            for i in np.flatnonzero(values[:, 0]):
                near = [j for j in range(max(0, i - self.window), min(len(starts), i + self.window + 1)) if owner[j] == owner[i] and j != i]
                first, last = min([i, *near]), max([i, *near])
                before = letters[4 * starts[first] : 4 * starts[i]].decode("utf-32-le")
                after = letters[4 * ends[i] : 4 * (ends[last] + 1)].decode("utf-32-le")
                out[owner[i]].append((int(values[i, 0]) - 1, int(values[i, 1]), [word(j) for j in near], bool(_QUOTES & set(before)) and bool(_QUOTES & set(after))))
            return out

        return hits

    def features(self, found: list[list[tuple[int, int, list[str], bool]]]) -> np.ndarray:
        rows = np.zeros((len(found), 6))
        for row, hits in zip(rows, found):
            for term, edits, near, quoted in hits:
                row[min(edits, 1)] += self.strength[term]
                row[2] += sum(self.context.get(w, 0.0) for w in near) / max(1, len(near))
                row[3] += quoted
            row[4], row[5] = bool(hits), len(hits) > 1
        rows[:, :4] = np.sign(rows[:, :4]) * np.log1p(np.abs(rows[:, :4]))
        return rows


def learn_terms(texts: list[tuple[str, int]], most: int = 2000, least: int = 5) -> dict[str, float]:
    """Words far more frequent, by document, in class 1 than in class 0, with their log ratio."""
    seen, size = {0: Counter(), 1: Counter()}, Counter(c for _, c in texts)
    for text, c in texts:
        codes, starts, ends, _ = letter_words([text])
        letters = codes.tobytes()
        seen[c].update({letters[4 * a : 4 * b].decode("utf-32-le") for a, b in zip(starts.tolist(), ends.tolist())})
    terms = {}
    for word, a in seen[1].items():
        if a >= least and len(word) > 2:
            b = seen[0][word]
            p, q, r = a / size[1], b / size[0], (a + b) / (size[0] + size[1])
            if p - q > 4 * np.sqrt(r * (1 - r) * (1 / size[0] + 1 / size[1])) and p > 5 * q:
                terms[word] = float(np.log((a + 0.5) / (size[1] + 1)) - np.log((b + 0.5) / (size[0] + 1)))
    return dict(sorted(terms.items(), key=lambda x: (-x[1], x[0]))[:most])


def fit_toxicity(rows: DataFrame, labels: DataFrame | None = None, per_class: int = 2500) -> ToxicityModel | None:
    """Fit to ``rows(doc_id, text, class)``, class 1 toxic, on at most ``per_class`` texts of each class.

    The classes may stand in a table ``labels(doc_id, class)`` of their own.
    Without texts of both classes there is no model.
    """
    sample, counts = labelled_sample(rows, per_class, labels)
    sample = [(t, c) for t, c in sample if c in (0, 1)]
    y = np.array([c for _, c in sample], dtype=float)
    if not 0 < y.sum() < len(y):
        return None
    model = ToxicityModel(learn_terms(sample))
    hits = model.matcher()
    found = [h for text, _ in sample for h in hits([text])]
    around = {0: Counter(), 1: Counter()}
    for hits, c in zip(found, y):
        around[int(c)].update(w for _, _, near, _ in hits for w in near)
    total = {c: sum(n.values()) + 1 for c, n in around.items()}
    if around[0]:
        model.context = {w: float(np.log((around[1][w] + 1) / total[1]) - np.log((around[0][w] + 1) / total[0])) for w in around[0] | around[1] if around[0][w] + around[1][w] >= 5}
    model.weights = fit_logistic(model.features(found), y)
    model.weights[-1] += np.log(counts[1] / counts[0]) - np.log(y.sum() / (len(y) - y.sum()))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, terms`` of every whole text: the probability that it is toxic, and the lexicon terms met.

    Null texts score as empty ones; without a model every score is 0.  Other
    columns are ignored; repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        m = shared.value
        hits = m.matcher() if m else None
        for batch in batches:
            for rows in text_groups(batch):
                found = hits([t or "" for t in rows.column(1).to_pylist()]) if m else [[] for _ in range(len(rows))]
                yield pa.record_batch(
                    {
                        "doc_id": rows.column(0),
                        "score": pa.array(logistic(m.features(found), m.weights) if m else np.zeros(len(rows))),
                        "terms": pa.array([sorted({m.terms[h[0]] for h in x}) for x in found], pa.list_(pa.string())),
                    }
                )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(score, "doc_id long, score double, terms array<string>")
