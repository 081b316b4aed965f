"""Languages of a document as a mixture, fitted by expectation-maximisation.

Every language has a distribution over letter trigrams, counted in labelled
documents. A document's trigrams are a mixture of these. Its proportions are
estimated by expectation-maximisation. A further language joins the set only
if it raises the log-likelihood by more than a penalty that grows with the
length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrigrid.llm import shared

#: Trigrams are hashed to so many classes.
CLASSES = 1 << 14
STEPS = 12
#: Neighbouring trigrams overlap, so a text says less than their number suggests.
PENALTY = 3.0
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Every UTF-16 code unit in lower case, 0 if it is no letter."""
    table = np.zeros(1 << 16, np.uint32)
    for code in range(1 << 16):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
        elif 0xD800 <= code < 0xE000:
            table[code] = code
    return table


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all letter trigrams, word limits included, and the bounds of each text.

    Each text begins and ends with a word limit, whatever stands beside it.
    """
    units, bounds = shared.code_units(texts)
    letters = _letters()[units]
    # A word's first letter is preceded by a limit, and the last one followed by one.
    solid = letters > 0
    keep = solid.copy()
    keep[1:] |= solid[:-1]
    begins = bounds[:-1][bounds[:-1] < bounds[1:]]
    keep[begins] = solid[begins]
    source = np.flatnonzero(keep)
    limits = np.searchsorted(source, bounds)
    begins, ends = limits[:-1][limits[:-1] < limits[1:]], limits[1:][limits[:-1] < limits[1:]]
    chars = letters[source].astype(np.uint32)
    before, after = np.roll(chars, 1), np.roll(chars, -1)
    before[begins] = after[ends - 1] = 0
    value = (before * np.uint32(0x9E3779B1) ^ chars) * np.uint32(0x85EBCA77) ^ after
    value = (value * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - CLASSES.bit_length() + 1)
    return value, limits


@dataclass(frozen=True)
class Languages:
    """Names, and the probability of each trigram class (rows) in each language (columns)."""

    names: list[str]
    chances: np.ndarray

    def mixture(self, classes: np.ndarray) -> tuple[np.ndarray, float]:
        """Proportions of all languages in a text, and how sure the leading one is against the others."""
        counts = np.bincount(classes, minlength=CLASSES)
        found = np.flatnonzero(counts)
        counts, chances = counts[found].astype(np.float64), self.chances[found]
        alone = counts @ np.log(chances)
        best = int(np.argmax(alone))
        shares = np.zeros(len(self.names))
        shares[best] = 1.0
        sure = 1 / np.exp((alone - alone[best]) / PENALTY).sum()
        likelihood, price = alone[best], PENALTY * np.log(counts.sum() + 1)
        # Languages join in the order in which a small share of them helps most.
        while (shares == 0).any():
            mixed = chances @ shares
            gain = counts @ (chances / mixed[:, None]) / counts.sum()
            gain[shares > 0] = 0
            if gain.max() <= 1:
                break
            trial = np.where(np.arange(len(shares)) == np.argmax(gain), 0.1, 0.9 * shares)
            members = np.flatnonzero(trial)
            part, own = trial[members], chances[:, members]
            for _ in range(STEPS):
                part = part * (counts / (own @ part) @ own) / counts.sum()
            now = float(counts @ np.log(own @ part))
            if now - likelihood <= price:
                break
            likelihood = now
            shares = np.zeros(len(shares))
            shares[members] = part
        return shares, sure if shares.max() == 1 else 1.0


def fit(labelled: DataFrame) -> Languages | None:
    """Trigram distributions of each ``lang`` in ``labelled`` (text, lang), counted over all its rows; None without any."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = seen.setdefault(lang, np.zeros(CLASSES, np.int64))
                for chunk in shared.chunks(texts):
                    total += np.bincount(trigrams(chunk)[0], minlength=CLASSES)
        for lang, total in seen.items():
            found = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "class": found, "n": total[found]})

    known = labelled.where("lang is not null and text is not null").select("lang", "text")
    counts = known.mapInPandas(count, "lang string, class int, n long").groupBy("lang", "class").agg(F.sum("n").alias("n"))
    # At most CLASSES rows for each language, however large the corpus.
    table = counts.toPandas()
    if table.empty:
        return None
    names = sorted(table["lang"].unique())
    seen = np.zeros((CLASSES, len(names)))
    seen[table["class"], np.searchsorted(names, table["lang"])] = table["n"]
    seen += 0.5
    return Languages(names, seen / seen.sum(axis=0))


def identify(docs: DataFrame, languages: Languages | None) -> DataFrame:
    """doc_id, lang_pred, score, and the selected languages with their shares, for every row of ``docs`` (doc_id, text).

    The prediction is the language with the largest share. A text without a
    letter, or null, is ``und`` with score 0 and no languages.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def judge(texts: Iterator[str | None]) -> Iterator[tuple]:
        for chunk in shared.chunks(texts):
            values, bounds = trigrams(chunk)
            for text, (begin, end) in zip(chunk, zip(bounds, bounds[1:], strict=False), strict=True):
                if languages is None or begin == end or not any(map(str.isalpha, text)):
                    yield UNDETERMINED, 0.0, [], []
                    continue
                shares, sure = languages.mixture(values[begin:end])
                order = [i for i in np.argsort(-shares, kind="stable") if shares[i] > 0]
                yield (
                    languages.names[order[0]], float(min(shares[order[0]] * sure, 1.0)),
                    [languages.names[i] for i in order], shares[order].tolist(),
                )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame(judge(batch["text"]), columns=["lang_pred", "score", "languages", "shares"])
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield found

    schema = f"doc_id {kind}, lang_pred string, score double, languages array<string>, shares array<double>"
    return docs.select("doc_id", "text").mapInPandas(run, schema)


def identify_languages(docs: DataFrame) -> DataFrame:
    """Languages of all documents, learnt from the ``lang`` of three quarters of them.

    Documents with fold 2 of 4 are held out and never learnt from, as are
    those without a doc_id or ``lang``. Repeated rows keep their rows.
    """
    part = shared.fold(F.col("doc_id"), 4)
    languages = fit(docs.where(~part.isin(2, -1)))
    found = identify(docs, languages)
    return found.select("doc_id", (shared.fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score", "languages", "shares")


def run_identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted languages of all documents."""
    return identify_languages(shared.table(spark, tables_dir, "documents"))
