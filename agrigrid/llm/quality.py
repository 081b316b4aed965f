"""Document quality as a regularised quadratic discriminant.

Each text becomes a few transformed statistics. Both quality classes get a
mean and a covariance, which is shrunk towards its own diagonal. The score
compares the two Gaussian log-densities. Their Mahalanobis distances come from
the inverted Cholesky factors, which are computed once when the model is
fitted and then stand as constants in the scoring expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from agrigrid.llm import shared

STATISTICS = (
    "length", "word_length", "letters", "capitals", "digits", "stops", "symbols", "lines", "variety", "repeats",
)


@dataclass(frozen=True)
class Discriminant:
    """Per class (0 and 1): mean, inverted Cholesky factor of the covariance, and log prior less half the log determinant."""

    means: tuple[np.ndarray, np.ndarray]
    factors: tuple[np.ndarray, np.ndarray]
    offsets: tuple[float, float]

    def score(self, statistics: Column) -> Column:
        """Probability of class 1 for an array of statistics, as a plain SQL expression."""
        density = []
        for mean, factor, offset in zip(self.means, self.factors, self.offsets, strict=True):
            centred = [statistics[i] - F.lit(float(m)) for i, m in enumerate(mean)]
            whitened = [
                reduce(Column.__add__, (centred[j] * F.lit(float(factor[i, j])) for j in range(i + 1)))
                for i in range(len(mean))
            ]
            density.append(F.lit(float(offset)) - reduce(Column.__add__, (z * z for z in whitened)) / 2)
        # The exponential of a large difference would be infinite, and the score 0 or 1 all the same.
        return 1 / (1 + F.exp(F.greatest(F.lit(-500.0), F.least(F.lit(500.0), density[0] - density[1]))))


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """Class of every UTF-16 code unit: 0 space, 1 small letter, 2 capital, 3 digit, 4 stop, 5 symbol, 6 line end."""
    classes = np.full(1 << 16, 5, np.uint8)
    for code in range(1 << 16):
        char = chr(code)
        if char == "\n":
            classes[code] = 6
        elif char.isspace():
            classes[code] = 0
        elif char.isalpha() or 0xD800 <= code < 0xE000:
            classes[code] = 2 if char.isupper() else 1
        elif char.isdigit():
            classes[code] = 3
        elif char in ".,;:'\"?()-":
            classes[code] = 4
    return classes


def text_statistics(texts: list[str]) -> np.ndarray:
    """One row of ``STATISTICS`` for each text, all finite, also for an empty one.

    Shares are smoothed by a few typical characters, so that one capital in a
    two-word text does not look like shouting, and enter as square roots.
    """
    units, bounds = shared.code_units(texts)
    kinds = _character_classes()[units]
    count = {kind: shared.per_text(kinds == kind, bounds) for kind in range(7)}
    letters = count[1] + count[2]
    solid = letters + count[3] + count[4] + count[5]
    words = [text.lower().split() for text in texts]
    n_words = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    after = np.array([len(set(zip(w, w[1:], strict=False))) for w in words])
    share = lambda part, whole, usual: np.sqrt((part + 60 * usual) / (whole + 60))
    return np.column_stack([
        np.log1p(solid),
        np.log((solid + 25) / (n_words + 5)),
        share(letters, solid, 0.97),
        share(count[2], letters, 0.03),
        share(count[3], solid, 0.0),
        share(count[4], solid, 0.03),
        share(count[5], solid, 0.0),
        share(count[6], n_words, 0.02),
        (np.log(distinct + 5) / np.log(n_words + 6)),
        share(after, np.maximum(n_words - 1, 0), 1.0),
    ])


@F.pandas_udf(ArrayType(DoubleType()))
def statistics_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([row for chunk in shared.chunks(texts) for row in text_statistics(chunk)], dtype=object)


def fit(labelled: DataFrame, shrinkage: float = 0.05) -> Discriminant:
    """Fit on ``labelled`` (statistics, label); rows with another label than 0 or 1 are left out.

    Counts, sums and products are aggregated by Spark over all rows. Only one
    row for each class reaches the driver. A class without rows gets the
    pooled mean and covariance, so that its score rests on the prior alone.
    """
    size = len(STATISTICS)
    x = F.col("statistics")
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    rows = (
        labelled.where(F.col("label").isin(0, 1))
        .groupBy("label")
        .agg(
            F.count("*").alias("n"),
            F.array(*(F.sum(x[i]) for i in range(size))).alias("sums"),
            F.array(*(F.sum(x[i] * x[j]) for i, j in pairs)).alias("products"),
        )
        .collect()
    )
    found = {row.label: row for row in rows}

    def moments(rows: list) -> tuple[float, np.ndarray, np.ndarray]:
        n = sum(row.n for row in rows)
        if not n:
            return 0, np.zeros(size), np.eye(size)
        mean = np.sum([row.sums for row in rows], axis=0) / n
        second = np.zeros((size, size))
        for (i, j), value in zip(pairs, np.sum([row.products for row in rows], axis=0) / n, strict=True):
            second[i, j] = second[j, i] = value
        return n, mean, second - np.outer(mean, mean)

    n_all, mean_all, covariance_all = moments(rows)
    means, factors, offsets = [], [], []
    for label in (0, 1):
        n, mean, covariance = moments([found[label]]) if label in found else (0, mean_all, covariance_all)
        # Few rows say little about covariances: they lean on those of all rows.
        trust = n / (n + 5 * size)
        covariance = trust * covariance + (1 - trust) * covariance_all
        diagonal = np.diag(np.diag(covariance))
        covariance = (1 - shrinkage) * covariance + shrinkage * diagonal + 1e-5 * np.eye(size)
        factor = np.linalg.cholesky(covariance)
        means.append(mean)
        factors.append(np.linalg.inv(factor))
        offsets.append(float(np.log((n + 1) / (n_all + 2)) - np.log(np.diag(factor)).sum()))
    return Discriminant(tuple(means), tuple(factors), tuple(offsets))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every document, computed once."""
    return shared.checkpointed(docs.select("doc_id", statistics_of("text").alias("statistics")))


def fit_on_labels(statistics: DataFrame, labels: DataFrame, label: str = "quality") -> Discriminant:
    """Fit on the documents that ``labels`` (doc_id and the label) covers."""
    known = labels.select("doc_id", F.col(label).alias("label")).where("label is not null").distinct()
    return fit(statistics.join(known, "doc_id").select("statistics", "label"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1, higher is better) and predicted (1 from a score of 0.5).

    A third of the labels, those with fold 1 of 3, is held out and never
    learnt from. Null texts count as empty. Repeated rows are scored one by
    one. A null doc_id keeps its row; it is never learnt from.
    """
    statistics = measured(docs)
    held_out = shared.fold(F.col("doc_id"), 3) == 1
    model = fit_on_labels(statistics, labels.where(~held_out))
    return statistics.select("doc_id", held_out.alias("held_out"), model.score(F.col("statistics")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, that are scored 0.5 or higher."""
    model = fit_on_labels(measured(docs), labels)
    whole = docs.select(F.struct("*").alias("row"), statistics_of("text").alias("statistics"))
    return whole.where(model.score(F.col("statistics")) >= 0.5).select("row.*")


def run_score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the label table."""
    return score_quality(shared.table(spark, tables_dir, "documents"), shared.table(spark, tables_dir, "labels"))
