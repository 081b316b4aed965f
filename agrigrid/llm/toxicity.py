"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after another. Each logistic model also sees
what the earlier ones predicted. For training these predictions are made out
of fold, by models that did not see the document, so a later model learns to
trust them no more than they deserve.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from agrigrid.llm import shared

#: How many words and word beginnings the models see, and how long the beginnings are.
TERMS = 300
STEMS = (4, 5, 6, 7)
#: The chain is fitted on about this many labelled documents at most.
TRAINING_ROWS = 20_000
FOLDS = 3
_WORD = re.compile(r"[^\W\d_]+")


def typical_terms(labelled: DataFrame, category: str, count: int = TERMS) -> list[str]:
    """Words and word beginnings that are more frequent in documents of a category than in others, the clearest ones first.

    Beginnings catch the many endings of one stem. ``labelled`` has text and the category as 0, 1 or null.
    """
    found, other = F.sum(category), F.sum(1 - F.col(category))
    size = labelled.agg(found.alias("bad"), other.alias("good")).first()
    if not size.bad or not size.good:
        return []
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    stems = F.flatten(F.transform(words, lambda word: F.array(word, *(F.left(word, F.lit(n)) for n in STEMS))))
    seen = (
        labelled.where(F.col(category).isNotNull())
        .select(category, F.explode(F.array_distinct(stems)).alias("term"))
        .groupBy("term")
        .agg(found.alias("bad"), other.alias("good"))
        .where("bad >= 3")
    )
    # How many standard errors lie between the two shares of documents with the term.
    both = (F.col("bad") + F.col("good")) / (size.bad + size.good)
    score = (F.col("bad") / size.bad - F.col("good") / size.good) / F.sqrt(both * (1 - both) + 1e-9)
    top = seen.select("term", score.alias("score")).where("score > 0").orderBy(F.desc("score"), "term").limit(count)
    return [row.term for row in top.collect()]


def term_flags(terms: Sequence[str]) -> Column:
    """For a text column: which of ``terms`` it holds, as zeros and ones."""
    place = {term: at for at, term in enumerate(terms)}

    @F.pandas_udf(ArrayType(DoubleType()))
    def flags(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = []
            for text in texts:
                row = [0.0] * len(place)
                words = set(_WORD.findall((text or "").lower()))
                for term in place.keys() & words.union(*({word[:n] for word in words} for n in STEMS)):
                    row[place[term]] = 1.0
                rows.append(row)
            yield pd.Series(rows, dtype=object)

    return flags("text")


def _predicted(rows: DataFrame, model: LogisticRegressionModel | None, name: str) -> DataFrame:
    """Adds the probability ``name`` and takes away what the model needed for it."""
    if model is None:
        return rows.withColumn(name, F.lit(0.0))
    done = model.transform(VectorAssembler(inputCols=model.inputs, outputCol="features").transform(rows))
    return done.withColumn(name, vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def _fit(rows: DataFrame, inputs: list[str], category: str) -> LogisticRegressionModel | None:
    """A model for one category; None if its label never varies. The rarer label counts more, by the square root of the imbalance."""
    label = F.col(f"is_{category}")
    rows = rows.where(label.isNotNull())
    size, found = rows.agg(F.count(label), F.sum(label)).first()
    if not found or found == size:
        return None
    weighted = rows.withColumn("weight", F.when(label == 1, ((size - found) / found) ** 0.5).otherwise(1.0))
    learner = LogisticRegression(
        featuresCol="features", labelCol=f"is_{category}", weightCol="weight", regParam=0.001, maxIter=30, standardization=False
    )
    model = learner.fit(VectorAssembler(inputCols=inputs, outputCol="features").transform(weighted))
    model.inputs = inputs
    return model


def fit_chain(rows: DataFrame, categories: Sequence[str]) -> list[LogisticRegressionModel | None]:
    """One model for each category, from ``rows`` with terms (vector), fold and an ``is_`` label for each category."""
    models, inputs = [], ["terms"]
    for category in categories:
        models.append(_fit(rows, inputs, category))
        if category != categories[-1]:
            folds = [
                _predicted(rows.where(F.col("fold") == n), _fit(rows.where(F.col("fold") != n), inputs, category), f"p_{category}")
                for n in range(FOLDS)
            ]
            rows = folds[0]
            for more in folds[1:]:
                rows = rows.unionByName(more)
            rows = shared.checkpointed(rows)
            inputs = [*inputs, f"p_{category}"]
    return models


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = ("toxic",)) -> DataFrame:
    """Toxicity of every document: doc_id, for each category a score from 0 to 1 (``toxic_score``), and whether it applies (``toxic``).

    ``labels`` has doc_id and a column of 0 and 1 for each category, null where
    unknown. Each category also learns from what was predicted for those before
    it. One without labels of both kinds applies to nothing. Null and empty
    texts hold no toxic word. Repeated rows keep their rows.
    """
    marks = [F.max(F.when(F.col(c).isin(0, 1), F.col(c))).alias(c) for c in categories]
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(*marks).where(F.coalesce(*categories).isNotNull())
    part = TRAINING_ROWS / max(known.count(), TRAINING_ROWS)
    chosen = known.where(shared.fold(F.col("doc_id"), 1 << 20) < part * (1 << 20))
    # Copies of a text count once, so that a frequent one does not lend its own words to a category.
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").groupBy("text")
    labelled = shared.checkpointed(texts.agg(F.min("doc_id").alias("doc_id"), *(F.max(c).alias(c) for c in categories)))
    terms = list(dict.fromkeys(term for category in categories for term in typical_terms(labelled, category)))
    if not terms:
        return docs.select("doc_id", *(F.lit(0.0).alias(f"{c}_score") for c in categories), *(F.lit(False).alias(c) for c in categories))
    flags = array_to_vector(term_flags(terms)).alias("terms")
    truth = [F.col(c).cast("double").alias(f"is_{c}") for c in categories]
    rows = shared.checkpointed(labelled.select(shared.fold(F.col("doc_id"), FOLDS).alias("fold"), flags, *truth))
    scored = docs.select("doc_id", flags)
    for category, model in zip(categories, fit_chain(rows, categories), strict=True):
        scored = _predicted(scored, model, f"p_{category}")
    return scored.select(
        "doc_id",
        *(F.col(f"p_{c}").alias(f"{c}_score") for c in categories),
        *((F.col(f"p_{c}") >= 0.5).alias(c) for c in categories),
    )


def run_score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the label table."""
    return score_toxicity(shared.table(spark, tables_dir, "documents"), shared.table(spark, tables_dir, "labels"))
