"""Controlled vocabularies and severity orders for status words."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from agrigrid.functions.text import fold_lower


@dataclass(frozen=True)
class Vocabulary:
    """Map free text onto a small set of words; anything else is ``default``."""

    allowed: tuple[str, ...]
    default: str

    def normalise(self, col: Column) -> Column:
        folded = fold_lower(col)
        return F.when(folded.isin(*self.allowed), folded).otherwise(F.lit(self.default))


@dataclass(frozen=True)
class Severity:
    """An order of status words from best to worst.

    ``rank`` turns a word into its 1-based position so that ``max`` over a
    group picks the worst word with an ordinary, partially aggregable
    aggregate; ``word`` turns the rank back.
    """

    order: tuple[str, ...]

    def rank(self, col: Column) -> Column:
        return F.array_position(F.array(*[F.lit(w) for w in self.order]), col).cast("int")

    def word(self, rank: Column) -> Column:
        words = F.array(*[F.lit(w) for w in self.order])
        return F.when(rank > F.lit(0), F.element_at(words, rank))
