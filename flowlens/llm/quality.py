"""Quality scores from an additive model with pairwise interactions.

The score of a text is the logistic function of a sum of table look-ups: one table for each feature and a
few for pairs of features.  Boosting visits the features in turn and adds a small
regression tree over the feature's bins to its table, so each table can be read on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.common import fold_of, start, table
from flowlens.llm.words import mix, text_groups, word_hashes

FEATURES = ["words", "word_length", "upper", "symbols", "digits", "distinct", "stutter", "repeats", "line_length",
            "other_letters"]

_kind = np.zeros(256, dtype=np.int64)  # 0 symbol, 1 lower case, 2 upper case, 3 digit, 4 space, 5 beyond ASCII, 6 line break
_kind[ord("a") : ord("z") + 1] = 1
_kind[ord("A") : ord("Z") + 1] = 2
_kind[ord("0") : ord("9") + 1] = 3
_kind[list(b" \t\v\f\r.,")] = 4
_kind[128:] = 5
_kind[ord("\n")] = 6


def _distinct(owner: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """How many different values each owner has."""
    both = np.unique(mix(value + mix(owner.astype(np.uint64))), return_index=True)[1]
    return np.bincount(owner[both], minlength=n)


def text_features(texts: list[str | None]) -> np.ndarray:
    """One row of ``FEATURES`` for each text; a null text counts as empty."""
    rows = []
    for low, high in text_groups(texts):
        group, n = texts[low:high], high - low
        data = [np.frombuffer((t or "").encode("utf-8", "surrogatepass"), dtype=np.uint8) for t in group]
        length = np.array([len(d) for d in data])
        kinds = _kind[np.concatenate(data)] + 7 * np.repeat(np.arange(n), length)
        kinds = np.bincount(kinds, minlength=7 * n).reshape(n, 7)
        symbol, lower, upper, digit, _, other, lines = kinds.T
        size = np.maximum(length, 1)
        words, counts = word_hashes(group)
        owner = np.repeat(np.arange(n), counts)
        many = np.maximum(counts, 1)
        same = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        pair = (owner[1:] == owner[:-1])
        pairs = _distinct(owner[1:][pair], mix(words[:-1][pair]) + words[1:][pair], n)
        rows.append(np.stack([
            np.log1p(counts), length / many, upper / np.maximum(lower + upper, 1), symbol / size, digit / size,
            _distinct(owner, words, n) / many, np.bincount(owner[1:][same], minlength=n) / many,
            pairs / many, np.log1p(length / (lines + 1)), other / size,
        ], axis=1))
    return np.concatenate(rows) if rows else np.zeros((0, len(FEATURES)))


@dataclass
class AdditiveModel:
    """Bin edges of each feature, a table for each feature, and tables for pairs."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        bins = self.bins(x)
        total = self.start + sum(t[bins[:, k]] for k, t in enumerate(self.tables))
        for (a, b), grid in self.pairs.items():
            total = total + grid[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values of a regression tree over ordered bins, from sums for each bin."""
    value = np.full(len(gradient), gradient.sum() / (weight.sum() + 1.0))
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient), np.cumsum(weight)
        gain = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
        cut = int(np.argmax(gain)) + 1
        value[:cut] = _tree(gradient[:cut], weight[:cut], depth - 1)
        value[cut:] = _tree(gradient[cut:], weight[cut:], depth - 1)
    return value


def _grid_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree that cuts a grid of bins once along each axis, and its gain."""
    g, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    best, value = -1.0, np.zeros_like(gradient)
    for cut in range(1, gradient.shape[0]):
        up_g, up_w = g[cut, 1:-1], w[cut, 1:-1]
        down_g, down_w = g[-1, 1:-1] - up_g, w[-1, 1:-1] - up_w
        parts = [(up_g, up_w), (g[cut, -1] - up_g, w[cut, -1] - up_w), (down_g, down_w),
                 (g[-1, -1] - g[cut, -1] - down_g, w[-1, -1] - w[cut, -1] - down_w)]
        gain = sum(a**2 / (b + 1) for a, b in parts)
        other = int(np.argmax(gain))
        if gain[other] > best:
            best = float(gain[other])
            leaf = [float(a[other] / (b[other] + 1)) for a, b in parts]
            value[:cut, : other + 1], value[:cut, other + 1 :] = leaf[0], leaf[1]
            value[cut:, : other + 1], value[cut:, other + 1 :] = leaf[2], leaf[3]
    return value, best


def fit_additive(x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 150, rate: float = 0.1,
                 pairs: int = 4) -> AdditiveModel:
    """Fit tables for all features, then for the pairs that explain most of what is left."""
    positive = float(y.sum())
    model = AdditiveModel(float(np.log((positive + 1) / (len(y) - positive + 1))), [], [], {})
    for k in range(x.shape[1]):
        cuts = np.unique(np.quantile(x[:, k], np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0)
        model.edges.append(cuts)
        model.tables.append(np.zeros(len(cuts) + 1))
    if not len(x):
        return model
    at, total = model.bins(x), np.full(len(y), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for k, own in enumerate(model.tables):
            gradient, weight = (np.bincount(at[:, k], s, len(own)) for s in slopes())
            step = rate * _tree(gradient, weight, 2)
            own += step
            total += step[at[:, k]]

    def grid(a: int, b: int) -> tuple[np.ndarray, float]:
        shape = len(model.tables[a]), len(model.tables[b])
        sums = [np.bincount(at[:, a] * shape[1] + at[:, b], s, shape[0] * shape[1]).reshape(shape) for s in slopes()]
        return _grid_tree(*sums)

    every = [(a, b) for a in range(x.shape[1]) for b in range(a) if min(len(model.tables[a]), len(model.tables[b])) > 1]
    for a, b in sorted(every, key=lambda p: -grid(*p)[1])[:pairs]:
        model.pairs[a, b] = np.zeros((len(model.tables[a]), len(model.tables[b])))
    for _ in range(rounds // 5):
        for (a, b), own in model.pairs.items():
            step = rate * grid(a, b)[0]
            own += step
            total += step[at[:, a], at[:, b]]
    return model


def train_quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality", most: int = 20_000) -> AdditiveModel:
    """Fit the model on at most ``most`` labelled documents, drawn by a hash of their ids.

    ``learn`` may restrict the labels; labels other than 0 and 1 are ignored.  Only the
    features of that sample reach the driver.  Without labels every text scores 0.5."""
    start(docs.sparkSession)
    known = labels.where(F.col(label_col).isin(0, 1))
    known = known.where(learn) if learn is not None else known
    known = known.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("y"))
    known = known.orderBy(F.xxhash64("id"), "y").limit(most)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), "id")

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = text_features(frame["text"].tolist())
            yield pd.DataFrame({"id": frame["id"], "y": frame["y"], "x": list(found)})

    found = rows.select("id", "y", "text").mapInPandas(measure, "id long, y double, x array<double>").toPandas()
    found = found.sort_values(["id", "y"])
    x = np.stack(found["x"].tolist()) if len(found) else np.zeros((0, len(FEATURES)))
    return fit_additive(x, found["y"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that a document is of good quality.  Empty and null texts get the
    score of a text without words; all other columns, repeated rows included, stay."""
    start(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(text_features(texts.tolist())))

    return docs.withColumn(score_col, score(F.col(text_col)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents; a third of the labels is held out from training."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    fold = fold_of(F.col("doc_id"), 3)
    model = train_quality(docs, labels, fold != 1)
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
