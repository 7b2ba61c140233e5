"""Document quality by pairwise preference (Bradley-Terry).

Labels say which documents are good and which are not. Every pair of a good
and a bad document is a preference, and the model learns one weight per text
feature so that the good document of a pair scores higher: logistic loss on
the difference of the two feature vectors. A quantile of the training scores
then becomes the cut between kept and rejected documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.llm.storage import read_table, unused_name

#: Labelled documents read for fitting, at most. Rows are taken in hash order.
SAMPLE_ROWS = 12_000
#: Preference pairs drawn from them.
PAIRS = 40_000
#: The score at the cut: documents that reach it are kept.
CUT = 0.7

WINDOW = 200
PUNCTUATION = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", dtype=np.uint8)
UPPER, LOWER, DIGIT, MARK, SPACE, OTHER = range(6)
KIND = np.full(256, OTHER, dtype=np.uint8)
KIND[65:91], KIND[97:123], KIND[48:58], KIND[PUNCTUATION] = UPPER, LOWER, DIGIT, MARK
KIND[[9, 10, 11, 12, 13, 32]] = SPACE
N_FEATURES = len(PUNCTUATION) + 6 + 6 + 5


def text_features(text: str | None) -> np.ndarray:
    """Features of one whole text: how often each punctuation mark and kind of
    character occurs, the densest window of each kind, and how words and lines
    repeat. A null text is an empty one, whose features are all 0."""
    out = np.zeros(N_FEATURES)
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return out
    raw = np.frombuffer(data, dtype=np.uint8)
    n, marks = len(raw), len(PUNCTUATION)
    counts = np.bincount(raw, minlength=256)
    out[:marks] = np.sqrt(counts[PUNCTUATION] / n)
    out[marks : marks + 6] = np.sqrt(np.bincount(KIND, weights=counts, minlength=6) / n)
    windows = -(-n // WINDOW)
    cell = np.repeat(np.arange(windows) * 6, WINDOW)[:n] + KIND[raw]
    dense = np.bincount(cell, minlength=windows * 6).reshape(windows, 6) / min(n, WINDOW)
    out[marks + 6 : marks + 12] = dense.max(axis=0)
    words, lines = data.split(), data.split(b"\n")
    out[marks + 12] = len(set(words)) / max(1, len(words)) ** 0.8
    out[marks + 13] = 1 - len(set(lines)) / len(lines)
    out[marks + 14] = np.log1p(n / max(1, len(words)))
    out[marks + 15] = np.log1p(len(words)) / 10
    out[marks + 16] = np.log1p(n / len(lines)) / 10
    return out


def feature_matrix(texts) -> np.ndarray:
    return np.array([text_features(t) for t in texts]).reshape(-1, N_FEATURES)


@dataclass(frozen=True)
class PreferenceModel:
    """Feature weights, and the raw score at which a document is kept."""

    weights: np.ndarray
    threshold: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance that a document beats one at the cut, moved so that the
        cut itself scores ``CUT``; between 0 and 1."""
        margin = features @ self.weights - self.threshold + np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_preferences(features: np.ndarray, good: np.ndarray, pairs: int = PAIRS, penalty: float = 1e-3) -> PreferenceModel:
    """Fit weights on random (good, bad) pairs, then choose the cut.

    The cut is the quantile of all training scores that separates the labels
    with the fewest errors. Without both labels there is no preference to
    learn: all weights are 0 and every document scores ``CUT``.
    """
    good = good.astype(bool)
    if good.all() or not good.any():
        return PreferenceModel(np.zeros(features.shape[1]), 0.0)
    rng = np.random.default_rng(7)
    better, worse = rng.choice(np.flatnonzero(good), pairs), rng.choice(np.flatnonzero(~good), pairs)
    difference = features[better] - features[worse]
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        miss = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        slope = difference.T @ miss / pairs - penalty * weights
        curve = (difference * (miss * (1 - miss))[:, None]).T @ difference / pairs
        step = np.linalg.solve(curve + penalty * np.eye(len(weights)), slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    raw = features @ weights
    cuts = np.unique(np.quantile(raw, np.linspace(0, 1, 1001)))
    kept_bad = len(raw[~good]) - np.searchsorted(np.sort(raw[~good]), cuts)
    lost_good = np.searchsorted(np.sort(raw[good]), cuts)
    errors = kept_bad + lost_good
    best = np.flatnonzero(errors == errors.min())
    return PreferenceModel(weights, float(cuts[best[len(best) // 2]]))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a fixed quarter of ids."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> PreferenceModel:
    """Fit on at most ``sample_rows`` labelled documents outside the held-out
    quarter. Labels other than 0 and 1 are left out."""
    chosen = (
        labels.select("doc_id", F.col("quality").alias("_good"))
        .where(F.col("_good").isin(0, 1) & ~held_out(F.col("doc_id")))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "_good")
        .limit(sample_rows)
    )

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = feature_matrix(batch["text"]).astype("<f4")
            yield pd.DataFrame({"good": batch["_good"], "features": [x.tobytes() for x in matrix]})

    found = (
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("text", "_good").mapInPandas(rows, "good int, features binary").toPandas()
    )
    order = found.sort_values(["features", "good"])  # the fit doesn't depend on the order of tasks
    matrix = np.frombuffer(b"".join(order["features"]), dtype="<f4").reshape(-1, N_FEATURES).astype(float)
    return fit_preferences(matrix, order["good"].to_numpy())


def with_score(documents: DataFrame, model: PreferenceModel, column: str = "score") -> DataFrame:
    """Add each whole text's score. Null texts score as empty ones."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(feature_matrix(texts)))

    return documents.withColumn(column, score("text"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that reach the cut, with their own columns only."""
    name = unused_name(documents, "score")
    scored = with_score(documents, train(documents, labels), name)
    return scored.where(F.col(name) >= CUT).drop(name)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    scored = with_score(documents, train(documents, read_table(spark, root, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted")
    )
