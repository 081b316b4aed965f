"""Numeric coercion and range rules.

A measure arrives as text.  ``to_number`` reads it with ``try_cast`` so damaged
text gives null whatever the ANSI setting.  A ``RangeRule`` then decides
validity: the value must be non-null, finite and inside its bounds; an invalid
value is replaced by null and reported in a boolean flag, so rows are kept and
nothing impossible reaches an average.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")
#: Text that a cast would read as a number though it is a program literal: a type suffix (5d, 1.5F) or hexadecimal.
_LITERAL = r"(?i)^\s*[+-]?(0x|[0-9.]+(e[+-]?[0-9]+)?[df]\s*$)"


def to_number(col: Column) -> Column:
    """Text to double; surrounding blanks allowed, non-numbers give null.

    ``NaN`` and infinities are kept as such; range rules reject them.
    """
    return F.when(~col.rlike(_LITERAL), col.try_cast("double"))


def is_finite(col: Column) -> Column:
    return ~F.isnan(col) & (F.abs(col) < F.lit(_INF))


@dataclass(frozen=True)
class RangeRule:
    """Validity bounds for one measure; ``None`` leaves a side open-ended."""

    low: float | None = None
    high: float | None = None
    low_inclusive: bool = True
    high_inclusive: bool = True

    def valid(self, value: Column) -> Column:
        """Never null: null, NaN, infinities and out-of-range values are False."""
        cond = value.isNotNull() & is_finite(value)
        if self.low is not None:
            cond = cond & (value >= F.lit(self.low) if self.low_inclusive else value > F.lit(self.low))
        if self.high is not None:
            cond = cond & (value <= F.lit(self.high) if self.high_inclusive else value < F.lit(self.high))
        return F.coalesce(cond, F.lit(False))

    def clean(self, value: Column) -> Column:
        """The value where valid, else null."""
        return F.when(self.valid(value), value)

    def invalid(self, value: Column) -> Column:
        return ~self.valid(value)
