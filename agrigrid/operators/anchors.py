"""Compare a measure in day windows around each entity's anchor date.

A window is a closed range of day offsets from the anchor (offset 0 is the
anchor day).  ``compare_windows`` pools observations: the mean per window is
over all rows that fall in it, not a mean of entity means.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DayWindow:
    name: str
    first: int
    last: int

    def contains(self, offset: Column) -> Column:
        return offset.between(self.first, self.last)


# The analysis windows around sowing: 30 days before, and 31 days from the
# sowing day on (offsets 0 to 30).
BEFORE = DayWindow("before", -30, -1)
AFTER = DayWindow("after", 0, 30)
SOWING_WINDOWS: tuple[DayWindow, ...] = (BEFORE, AFTER)


def window_label(offset: Column, windows: Sequence[DayWindow] = SOWING_WINDOWS) -> Column:
    """Name of the window holding ``offset``, null when none does."""
    expr = None
    for w in windows:
        expr = F.when(w.contains(offset), F.lit(w.name)) if expr is None else expr.when(w.contains(offset), F.lit(w.name))
    return expr


def compare_windows(
    df: DataFrame,
    by: Sequence[str],
    entity: str,
    value: str,
    window_col: str = "window",
    windows: Sequence[DayWindow] = SOWING_WINDOWS,
    count_as: str = "n_parcels",
) -> DataFrame:
    """Per group: ``mean_<value>_<window>`` for each window and the number of
    distinct entities with a row in any window (0 when none).

    Groups with rows but none inside a window still appear, with null means.
    """
    aggs = [
        F.avg(F.when(F.col(window_col) == F.lit(w.name), F.col(value))).alias(f"mean_{value}_{w.name}")
        for w in windows
    ]
    aggs.append(
        F.count_distinct(F.when(F.col(window_col).isNotNull(), F.col(entity))).cast("int").alias(count_as)
    )
    return df.groupBy(*by).agg(*aggs)
