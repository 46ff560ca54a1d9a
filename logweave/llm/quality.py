"""Quality classifier: gradient-boosted trees over document statistics.

Each text is reduced to a few numbers: which characters it consists of and how
often words and lines repeat. Trees are grown on histograms of those numbers
(logistic loss, one split per node and level) from a bounded sample of labelled
documents. The model is a handful of small arrays; a batch of documents walks
down all trees at once, one numpy step per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.session import ship_package

STATISTICS = (
    "lower upper digit blank newline non_ascii stop bar other_sign log_chars "
    "word_size distinct_words repeated_words distinct_lines words_per_line"
).split()

GOOD = 0.7  # score from which a text counts as good


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros((256, 9))
    for b in range(256):
        c = chr(b)
        k = (5 if b > 127 else 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 4 if c == "\n"
             else 3 if c.isspace() else 6 if c in ".,;:!?" else 7 if c == "|" else 8)
        kinds[b, k] = 1
    return kinds


_KINDS = _byte_kinds()


def statistics(text: str | None) -> list[float]:
    """The numbers named in STATISTICS for one text; null counts as empty."""
    text = text or ""
    shares = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256) @ _KINDS
    size = shares.sum()
    words, lines = text.split(), text.split("\n")
    count = max(1, len(words))
    repeated = sum(map(str.__eq__, words, words[1:]))
    return [
        *(shares / max(1.0, size)),
        np.log1p(size),
        size / count,
        len(set(words)) / count,
        repeated / count,
        len(set(lines)) / len(lines),
        count / len(lines),
    ]


@dataclass
class Trees:
    """Complete binary trees of one depth, level by level. A node sends a row to
    the right if ``feature`` exceeds ``limit``; ``value`` belongs to the leaves."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    base: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of statistics."""
        total = np.full(len(rows), self.base)
        if len(self.feature):
            trees = np.arange(len(self.feature))
            node = np.zeros((len(rows), len(trees)), int)
            inner = self.feature.shape[1]
            while node[0, 0] < inner if len(rows) else False:
                right = np.take_along_axis(rows, self.feature[trees, node], 1) > self.limit[trees, node]
                node = 2 * node + 1 + right
            total += self.value[trees, node - inner].sum(1)
        return 1 / (1 + np.exp(-total))


def grow(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, ridge: float = 1.0) -> Trees:
    """Boosted trees for labels 0 and 1. Without both labels the model is a
    constant: that label's score, or 1 when there are no labels at all."""
    good = labels.mean() if len(labels) else 1.0
    base = float(np.log((good + 1e-3) / (1 - good + 1e-3)))
    inner = 2**depth - 1
    if good in (0, 1):
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T)], 1)
    cell = np.arange(rows.shape[1]) * bins + binned
    total = np.full(len(rows), base)
    features, limits, values = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        feature, limit, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(rows), int)
        for level in range(depth):
            first, width = 2**level - 1, rows.shape[1] * bins
            at = ((node - first)[:, None] * width + cell).ravel()
            sums = [
                np.bincount(at, np.repeat(x, rows.shape[1]), 2**level * width).reshape(2**level, -1, bins).cumsum(2)
                for x in (slope, bend)
            ]
            (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
            gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            flat = gain[:, :, :-1].reshape(2**level, -1)
            best = flat.argmax(1)
            for k in np.flatnonzero(flat.max(1) > 1e-6):
                f, b = divmod(int(best[k]), bins - 1)
                if b < len(edges[f]):
                    feature[first + k], limit[first + k] = f, edges[f][b]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > limit[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        total += value[leaf]
        features.append(feature), limits.append(limit), values.append(value)
    return Trees(np.array(features), np.array(limits), np.array(values), base)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that a model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _statistics(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([statistics(t) for t in texts], dtype=object)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_rows: int = 20_000) -> Trees:
    """Learn from the labelled documents that aren't held out, at most ``max_rows``
    of them, drawn by a hash of their id. Null and other labels than 0 and 1 are
    ignored."""
    ship_package(docs.sparkSession)
    sample = (
        labels.where(F.col(label_col).isin(0, 1) & ~held_out(F.col(id_col)))
        .select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(sample), "id").select("id", "label", _statistics("text").alias("x"))
    # Repeated ids in the documents must not lift the bound.
    known = rows.orderBy(F.xxhash64("id"), "id", "x").limit(max_rows).collect()
    x = np.array([r.x for r in known]).reshape(-1, len(STATISTICS))
    return grow(x, np.array([r.label for r in known], float))


def quality_score(docs: DataFrame, model: Trees, text_col: str = "text") -> Column:
    """Column with the score (0 to 1) of every whole text. Null and empty texts
    are scored too."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few hundred KB at most

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = np.array([statistics(t) for t in texts]).reshape(-1, len(STATISTICS))
            yield pd.Series(shared.value.scores(rows), dtype=float)

    return score(F.col(text_col))
