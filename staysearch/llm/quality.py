"""Text quality by an additive model whose every part is a readable lookup table.

Each feature of a text falls into a bin.  The model holds one table of scores
per feature and one per chosen pair of features; a text's score is the sum of
its entries.  The tables are learned by boosting: shallow trees are fitted to
one feature after the other, in many small rounds.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

FEATURES = ("length", "word_length", "upper_share", "symbol_share", "digit_share", "bar_share",
            "repeat_share", "distinct_share", "line_length", "wide_share")
#: Labelled texts used for training, at most.  They are chosen by a hash of their id.
TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, LEARNING_RATE = 200, 60, 0.1
#: Cuts of a shallow tree, and the weight that a leaf needs.
CUTS, LEAF_WEIGHT, RIDGE = 2, 3.0, 1.0
REJECT_BELOW = 0.3

_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,'\"-")
_ASCII = bytes(range(128))


def text_features(text: bytes | None) -> tuple[float, ...]:
    """Values of FEATURES for a UTF-8 text; all zero for one without words."""
    words = text.split() if text else []
    if not words:
        return (0.0,) * len(FEATURES)
    n, size = len(words), len(text)
    share = lambda some: (size - len(text.translate(None, some))) / size
    return (
        np.log1p(size), (size - n) / n, share(_UPPER), share(_SYMBOLS), share(_DIGITS), words.count(b"|") / n,
        sum(map(eq, words, words[1:])) / n, len(set(words)) / n**0.8, np.log1p(size / (1 + text.count(b"\n"))),
        1 - share(_ASCII),
    )


def _features(texts: pa.Array) -> np.ndarray:
    return np.array([text_features(t.as_py()) for t in texts], float).reshape(-1, len(FEATURES))


@dataclass
class QualityModel:
    """Bin edges and score tables.  ``pairs`` maps two features to their joint table of coarser bins."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Probability that a text is good, for each row of features."""
        total = np.full(len(features), self.start)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], features[:, j], side="right")]
        coarse = [np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(self.pair_edges)]
        for (i, j), table in self.pairs.items():
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))

    def score(self, text: Column) -> Column:
        """Scores from 0 to 1 for whole texts; a null text counts as empty."""

        @F.arrow_udf("double")
        def of(texts: pa.Array) -> pa.Array:
            return pa.array(self.predict(_features(texts)), pa.float64())

        return of(text.cast("binary"))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from at most ``rows`` labelled documents.

    Reads ``doc_id, text`` and ``doc_id, quality`` (1 good, 0 bad); labels
    that are null or neither are left out, and a document labelled twice
    counts twice.  Without any labels every text scores one half.
    """
    known = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_features(texts)), pa.list_(pa.float64()))

    sample = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
              .select("doc_id", "quality", features(F.col("text").cast("binary")).alias("x"))
              .orderBy("doc_id", "quality", "x").limit(rows).toPandas())
    x = np.array(sample["x"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(x, sample["quality"].to_numpy(float))


def fit(x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Boost one table per feature in turn, then tables of the pairs that explain most of what is left."""
    edges = [_edges(column, BINS) for column in x.T]
    pair_edges = [_edges(column, PAIR_BINS) for column in x.T]
    bins = [np.searchsorted(e, column, side="right") for e, column in zip(edges, x.T)]
    coarse = [np.searchsorted(e, column, side="right") for e, column in zip(pair_edges, x.T)]
    share = (y.sum() + 1) / (len(y) + 2)
    model = QualityModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], pair_edges, {})
    total = np.full(len(y), model.start)
    if not len(y):
        return model
    for _ in range(ROUNDS):
        for j, own in enumerate(bins):
            step = LEARNING_RATE * _tree(*_sums(own, len(edges[j]) + 1, total, y))
            model.tables[j] += step
            total += step[own]
    joint = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in combinations(range(x.shape[1]), 2)}
    gain = {pair: _quadrants(*_sums(own, PAIR_BINS**2, total, y))[1] for pair, own in joint.items()}
    for pair in sorted(gain, key=gain.get, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros((PAIR_BINS, PAIR_BINS))
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.pairs.items():
            step = LEARNING_RATE * _quadrants(*_sums(joint[pair], PAIR_BINS**2, total, y))[0]
            table += step
            total += step.ravel()[joint[pair]]
    return model


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.arange(1, bins) / bins)) if len(column) else np.empty(0)


def _sums(own: np.ndarray, bins: int, total: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per bin: what is left to explain, and its weight."""
    p = 1 / (1 + np.exp(-total))
    return np.bincount(own, y - p, bins), np.bincount(own, p * (1 - p) + 1e-3, bins)


def _tree(left_over: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of CUTS cuts over ordered bins, as its value in every bin."""
    g, h = np.cumsum(left_over), np.cumsum(weight)
    ends = [0, len(g)]
    between = lambda c, a, b: c[b - 1] - (c[a - 1] if a else 0)
    worth = lambda a, b: between(g, a, b) ** 2 / (between(h, a, b) + RIDGE)
    for _ in range(CUTS):
        options = []
        for a, b in zip(ends, ends[1:]):
            if b - a > 1:
                base_g, base_h = (c[a - 1] if a else 0 for c in (g, h))
                gl, hl = g[a : b - 1] - base_g, h[a : b - 1] - base_h
                gr, hr = g[b - 1] - base_g - gl, h[b - 1] - base_h - hl
                gain = gl**2 / (hl + RIDGE) + gr**2 / (hr + RIDGE) - worth(a, b)
                gain[(hl < LEAF_WEIGHT * 1e-2) | (hr < LEAF_WEIGHT * 1e-2)] = 0
                options.append((gain.max(), a + 1 + int(gain.argmax())))
        if not options or max(options)[0] <= 0:
            break
        ends = sorted([*ends, max(options)[1]])
    out = np.empty(len(g))
    for a, b in zip(ends, ends[1:]):
        out[a:b] = between(g, a, b) / (between(h, a, b) + RIDGE)
    return out


def _quadrants(left_over: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best cut of both features at once: the value of each of its four parts, and its gain."""
    g, h = (np.pad(v.reshape(PAIR_BINS, PAIR_BINS), ((1, 0), (1, 0))).cumsum(0).cumsum(1) for v in (left_over, weight))
    corners = lambda c: np.stack([c, c[:, -1:] - c, c[-1:] - c, c[-1, -1] - c[:, -1:] - c[-1:] + c])
    parts_g, parts_h = corners(g), corners(h)
    gain = (parts_g**2 / (parts_h + RIDGE)).sum(axis=0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    a, b, c, d = parts_g[:, i, j] / (parts_h[:, i, j] + RIDGE)
    table = np.empty((PAIR_BINS, PAIR_BINS))
    table[:i, :j], table[i:, :j], table[:i, j:], table[i:, j:] = a, c, b, d
    return table, float(gain.max() - g[-1, -1] ** 2 / (h[-1, -1] + RIDGE))
