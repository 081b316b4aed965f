"""Date repair and calendar helpers.

Raw day text is read by its *shape*: each shape is an anchored regular
expression over the untrimmed text plus the Spark datetime pattern that reads
it.  Shapes are declared, never guessed, so a day-first slash date can never
be read month-first by accident.  ``try_to_date`` gives null for impossible
days in both ANSI and non-ANSI mode.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateShape:
    """A named text shape of a date and the pattern that parses it."""

    name: str
    regex: str
    pattern: str

    def matches(self, col: Column) -> Column:
        return F.coalesce(col.rlike(self.regex), F.lit(False))

    def parse(self, col: Column) -> Column:
        return F.try_to_date(col, self.pattern)


# Reading-day shapes: ISO year-month-day, day-first slash dates and
# day-month-abbreviation-year.  ``\z`` anchors at the true end of the text
# (Java's ``$`` would also accept a trailing newline).
ISO_DATE = DateShape("iso", r"^\d{4}-\d{2}-\d{2}\z", "yyyy-MM-dd")
SLASH_DAY_FIRST = DateShape("slash", r"^\d{1,2}/\d{1,2}/\d{4}\z", "d/M/yyyy")
MONTH_NAME = DateShape("month_name", r"^\d{1,2}-[A-Za-z]{3}-\d{4}\z", "d-MMM-yyyy")

READING_DATE_SHAPES: tuple[DateShape, ...] = (ISO_DATE, SLASH_DAY_FIRST, MONTH_NAME)
OTHER_SHAPE = "other"


def parse_by_shape(col: Column, shapes: tuple[DateShape, ...] = READING_DATE_SHAPES) -> Column:
    """Parse text with the pattern of the first shape it matches; else null."""
    expr = None
    for shape in shapes:
        cond = shape.matches(col)
        expr = F.when(cond, shape.parse(col)) if expr is None else expr.when(cond, shape.parse(col))
    return expr


def shape_name(col: Column, shapes: tuple[DateShape, ...] = READING_DATE_SHAPES) -> Column:
    """Name of the first matching shape, ``other`` for anything else (null included)."""
    expr = None
    for shape in shapes:
        cond = shape.matches(col)
        expr = F.when(cond, F.lit(shape.name)) if expr is None else expr.when(cond, F.lit(shape.name))
    return expr.otherwise(F.lit(OTHER_SHAPE))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def week_start(day: Column) -> Column:
    """The Monday on or before ``day`` (``dayofweek``: Sunday 1 .. Saturday 7)."""
    return F.date_sub(day, ((F.dayofweek(day) + F.lit(5)) % F.lit(7)).cast("int"))


def month_start(day: Column) -> Column:
    """First day of the month of ``day``."""
    return F.trunc(day, "month")


def day_offset(day: Column, anchor: Column) -> Column:
    """Whole days from ``anchor`` to ``day``; the anchor day itself is 0."""
    return F.datediff(day, anchor)
