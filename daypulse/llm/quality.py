"""Document quality by a generalised additive model with pairwise interactions.

Surface features of a text are cut into bins. Training goes round the features
again and again; each turn fits a shallow tree on one feature's bins and adds a
small step of it to that feature's table. The pairs of features with the largest
remaining gain then get two-way tables in the same way. A score is the sum of
one table entry per feature and pair, so it can be read off bin by bin.

The model is fitted on a bounded sample of labelled rows; scoring covers every row.
Results: null and empty texts have all features 0 and get the score of that bin;
repeated rows get equal scores.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS, PAIR_BINS = 32, 8


def text_features(text: Column) -> dict[str, Column]:
    """Surface features of a text; none depends on its language's words."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.split(F.trim(text), r"\s+")
    n_words = F.size(words)
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / chars
    return {
        "log_words": F.log1p(n_words.cast("double")),
        "word_length": F.length(text) / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "capitals": share(r"\p{Lu}"),
        "signs": share(r"[^\p{L}\p{M}\p{N}\s.,]"),
        "digits": share(r"\p{N}"),
        "stops": share(r"[.!?]"),
        "lines": share(r"\n"),
    }


FEATURES = ("log_words", "word_length", "distinct_words", "capitals", "signs", "digits", "stops", "lines")


@dataclass
class AdditiveModel:
    """Bin edges and score tables; ``pairs`` maps two feature numbers to a two-way table."""
    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, values: np.ndarray) -> np.ndarray:
        total = np.full(len(values), self.start)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], values[:, k])]
        for (a, b), table in self.pairs.items():
            total += table[np.searchsorted(self.pair_edges[a], values[:, a]), np.searchsorted(self.pair_edges[b], values[:, b])]
        return 1 / (1 + np.exp(-total))


def tree_steps(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Newton steps by bin of a tree with few leaves, grown at the cut that gains most."""
    def best_cut(a: int, b: int) -> tuple[float, int]:
        g, w = np.cumsum(gradient[a:b]), np.cumsum(weight[a:b])
        gain = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1) - g[-1] ** 2 / (w[-1] + 1)
        at = int(np.argmax(gain)) if len(gain) else -1
        return (float(gain[at]), a + at + 1) if at >= 0 else (0.0, a)

    parts = [(0, len(gradient))]
    while len(parts) < leaves:
        (gain, cut), (a, b) = max((best_cut(*part), part) for part in parts)
        if gain <= 1e-9:
            break
        parts.remove((a, b))
        parts += [(a, cut), (cut, b)]
    steps = np.zeros(len(gradient))
    for a, b in parts:
        steps[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1)
    return steps


def fit(values: np.ndarray, labels: np.ndarray, rounds: int = 200, pairs: int = 4, rate: float = 0.1) -> AdditiveModel:
    """Boost one table per feature in turn, then tables for the ``pairs`` most useful pairs."""
    if not len(labels):
        return AdditiveModel(0.0, [np.empty(0)] * values.shape[1], [np.zeros(1)] * values.shape[1], [], {})
    cuts = lambda column, n: np.unique(np.quantile(column, np.linspace(0, 1, n + 1)[1:-1]))
    edges = [cuts(column, BINS) for column in values.T]
    coarse = [cuts(column, PAIR_BINS) for column in values.T]
    bins = [np.searchsorted(e, column) for e, column in zip(edges, values.T)]
    coarse_bins = [np.searchsorted(e, column) for e, column in zip(coarse, values.T)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(mean / (1 - mean)))
    total = np.full(len(labels), start)

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(at, labels - chance, size), np.bincount(at, chance * (1 - chance), size)

    for _ in range(rounds):
        for k, table in enumerate(tables):
            step = rate * tree_steps(*sums(bins[k], len(table)))
            table += step
            total += step[bins[k]]
    grids = {}
    for a, b in itertools.combinations(range(len(tables)), 2):
        width = len(coarse[b]) + 1
        at = coarse_bins[a] * width + coarse_bins[b]
        gradient, weight = sums(at, (len(coarse[a]) + 1) * width)
        grids[a, b] = (float((gradient ** 2 / (weight + 1)).sum()), at, width)
    chosen = sorted(grids, key=lambda pair: -grids[pair][0])[:pairs]
    two_way = {pair: np.zeros((len(coarse[pair[0]]) + 1, len(coarse[pair[1]]) + 1)) for pair in chosen}
    for _ in range(rounds // 4):
        for pair, table in two_way.items():
            _, at, width = grids[pair]
            gradient, weight = (x.reshape(table.shape) for x in sums(at, table.size))
            # A cut along the first feature, and on either side of it a tree along the second.
            side = tree_steps(gradient.sum(1), weight.sum(1), leaves=2)
            step = np.empty_like(table)
            for value in np.unique(side):
                rows = side == value
                step[rows] = rate * tree_steps(gradient[rows].sum(0), weight[rows].sum(0))
            table += step
            total += step.ravel()[at]
    return AdditiveModel(start, edges, tables, coarse, two_way)


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> AdditiveModel:
    """Fit on ``labels`` (``doc_id``, ``label`` 0 or 1) joined to the texts of ``docs``.

    At most ``most_rows`` labelled documents are used, those with the lowest hash of
    their id; that bound is also what makes them small enough to send to every executor.
    """
    sample = (labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = text_features(F.col("text"))
    data = rows.select(F.col("label").cast("double").alias("label"), *(found[f].cast("double").alias(f) for f in FEATURES))
    # Ordered by value: the fit is then the same however the rows arrive.
    frame = data.toPandas().sort_values(["label", *FEATURES])
    return fit(frame[list(FEATURES)].to_numpy(float), frame["label"].to_numpy(float))


def with_score(docs: DataFrame, model: AdditiveModel, column: str = "score") -> DataFrame:
    """``docs`` with the probability that a document is of good quality."""
    @F.pandas_udf("double")
    def score(*features: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.column_stack([f.to_numpy(float) for f in features])))

    found = text_features(F.col("text"))
    return docs.withColumn(column, score(*(found[f].cast("double") for f in FEATURES)))
