"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a few shape features. Learning cuts each feature into bins
and goes round the features in turn, each time fitting a shallow tree over one
feature's bins to what is left to explain; the trees of a feature add up to one
lookup table. Pairs of features that still explain something get tables of their
own in the same way. A score is the sum of table entries, so whole batches are
scored by indexing and adding.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrolink.llm.sampling import per_class_sample
from ferrolink.llm.text import words

#: Byte classes whose share of a text is a feature.
CLASSES = {
    "upper": range(0x41, 0x5B),
    "digits": range(0x30, 0x3A),
    "sentence_marks": b".,;:",
    "loud_marks": b"!?",
    "markup": b"|<>{}[]\\/=_",
    "symbols": b"#*$%&@^~+",
    "beyond_ascii": range(0x80, 0x100),
}
FEATURES = ["words", "word_length", "distinct_words", "distinct_lines", "words_per_line", *CLASSES]
BINS = 32
ROUNDS = 150
PAIRS = 8
PAIR_ROUNDS = 40
LEARNING_RATE = 0.15
#: Rows that a leaf needs at least.
MIN_LEAF = 20
#: Labelled texts of each class that learning uses.
TRAIN_ROWS = 15_000


def features(text: str | None) -> list[float]:
    """Shape of a text, in the order of ``FEATURES``; all zero without words."""
    tokens = words(text)
    if not tokens:
        return [0.0] * len(FEATURES)
    lines = [line for line in text.split("\n") if line.strip()] or [text]
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.bincount(raw, minlength=256)
    letters = sum(map(len, tokens))
    shares = [counts[list(c)].sum() / letters for c in CLASSES.values()]
    n = len(tokens)
    return [np.log1p(n), letters / n, len(set(tokens)) / n, len(set(lines)) / len(lines), n / len(lines), *map(float, shares)]


@dataclass
class QualityModel:
    """Bin edges per feature and the learned tables; ``pairs`` are keyed by two features."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: np.ndarray = field(default_factory=lambda: np.zeros((0, BINS)))
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, f], side="right") for f, e in enumerate(self.edges)], axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of features."""
        bins = self.bins(rows)
        total = self.base + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        for (a, b), table in self.pairs.items():
            total = total + table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def _gain(residual: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return residual**2 / (weight + 1.0)


def _split(residual: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> int | None:
    """Best place to cut a run of bins in two, if both sides have enough rows."""
    left_rows = np.cumsum(rows)[:-1]
    allowed = (left_rows >= MIN_LEAF) & (rows.sum() - left_rows >= MIN_LEAF)
    if not allowed.any():
        return None
    r, w = np.cumsum(residual), np.cumsum(weight)
    gain = _gain(r[:-1], w[:-1]) + _gain(r[-1] - r[:-1], w[-1] - w[:-1])
    return int(np.where(allowed, gain, -np.inf).argmax()) + 1


def _tree(residual: np.ndarray, weight: np.ndarray, rows: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values per bin of a tree of ``depth`` cuts over neighbouring bins."""
    cut = _split(residual, weight, rows) if depth else None
    if cut is None:
        return np.full(residual.size, residual.sum() / (weight.sum() + 1.0))
    parts = [_tree(x[0], x[1], x[2], depth - 1) for x in (np.stack([residual, weight, rows])[:, :cut], np.stack([residual, weight, rows])[:, cut:])]
    return np.concatenate(parts)


def _pair_tree(residual: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, float]:
    """Values per cell of a tree that cuts one feature, then each side by the other; its gain."""
    best, best_gain = np.zeros_like(residual), 0.0
    for turn in (False, True):
        r, w, n = (x.T if turn else x for x in (residual, weight, rows))
        cut = _split(r.sum(axis=1), w.sum(axis=1), n.sum(axis=1))
        if cut is None:
            continue
        values, gain = np.empty_like(r), 0.0
        for side in (slice(None, cut), slice(cut, None)):
            sr, sw, sn = r[side].sum(axis=0), w[side].sum(axis=0), n[side].sum(axis=0)
            leaf = _tree(sr, sw, sn, depth=1)
            values[side] = leaf
            gain += float((leaf * sr).sum())
        if gain > best_gain:
            best, best_gain = (values.T if turn else values), gain
    return best, best_gain


def fit(rows: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Learns from feature rows and labels 0 or 1; both classes weigh the same."""
    inner = np.linspace(0, 1, BINS + 1)[1:-1]
    model = QualityModel([np.unique(np.quantile(rows[:, f], inner)) if len(rows) else np.zeros(0) for f in range(len(FEATURES))])
    model.tables = np.zeros((len(FEATURES), BINS))
    if len(set(labels.tolist())) < 2:
        model.base = 0.0 if not len(labels) else (4.0 if labels[0] else -4.0)
        return model
    share = np.where(labels == 1, 0.5 / (labels == 1).mean(), 0.5 / (labels == 0).mean())
    bins, total = model.bins(rows), np.zeros(len(rows))

    def left() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return share * (labels - p), share * p * (1 - p)

    for _ in range(ROUNDS):
        for f in range(len(FEATURES)):
            sums = [np.bincount(bins[:, f], weights=x, minlength=BINS) for x in (*left(), np.ones(len(rows)))]
            step = LEARNING_RATE * _tree(*sums)
            model.tables[f] += step
            total += step[bins[:, f]]

    def cells(a: int, b: int) -> list[np.ndarray]:
        flat = bins[:, a] * BINS + bins[:, b]
        return [np.bincount(flat, weights=x, minlength=BINS * BINS).reshape(BINS, BINS) for x in (*left(), np.ones(len(rows)))]

    gains = {pair: _pair_tree(*cells(*pair))[1] for pair in combinations(range(len(FEATURES)), 2)}
    for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros((BINS, BINS))
    for _ in range(PAIR_ROUNDS):
        for (a, b), table in model.pairs.items():
            step = LEARNING_RATE * _pair_tree(*cells(a, b))[0]
            table += step
            total += step[bins[:, a], bins[:, b]]
    return model


def describe(text: Column) -> Column:
    """The features of a text column as an array."""

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts], dtype=object)

    return described(text)


def train(labelled: DataFrame, features_col: str, label_col: str, key_col: str, rows: int = TRAIN_ROWS) -> QualityModel:
    """Fits a model on about ``rows`` labelled rows of each class.

    Rows without a label, key or features teach nothing. Without any row every
    score is 0.5.
    """
    known = labelled.select(F.col(key_col).alias("key"), F.col(label_col).cast("int").alias("label"), F.col(features_col).alias("x")).dropna()
    found = sorted((str(r["key"]), r["label"], r["x"]) for r in per_class_sample(known, "label", "key", rows).collect())
    x = np.array([r[2] for r in found], dtype=np.float64).reshape(-1, len(FEATURES))
    return fit(x, np.array([r[1] for r in found], dtype=np.int64))


def quality(features_col: Column, model: QualityModel) -> Column:
    """Probability of good quality from a column of features."""

    @F.pandas_udf("double")
    def scored(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows.to_list()))) if len(rows) else pd.Series([], dtype="float64")

    return scored(features_col)
