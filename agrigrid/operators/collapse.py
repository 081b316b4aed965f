"""Collapse repeated keys to one row per key.

Measures are averaged over their non-null values, a status column keeps its
worst word, flags are OR-ed and the number of merged rows is recorded.  All
aggregates are algebraic (sum/count, max, bool_or), so Spark combines them
map-side: a hot key that holds a third of the input leaves each map task as
one partial row per key instead of being shuffled row by row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrigrid.functions.status import Severity


def collapse(
    df: DataFrame,
    keys: Sequence[str],
    means: Sequence[str] = (),
    worst: Mapping[str, Severity] | None = None,
    any_flags: Mapping[str, str] | None = None,
    count_as: str = "source_rows",
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` (nulls form groups of their own).

    ``means``: columns averaged over non-null values (null when none).
    ``worst``: status columns reduced to their worst word.
    ``any_flags``: output name -> boolean input column, true if any row is.
    ``counts``: output name -> condition, the number of rows that meet it.
    Output order: keys, means, count, flags, worst-status columns, counts.
    """
    worst = dict(worst or {})
    any_flags = dict(any_flags or {})
    aggs = [F.avg(c).alias(c) for c in means]
    aggs.append(F.count(F.lit(1)).alias(count_as))
    aggs += [F.coalesce(F.bool_or(src), F.lit(False)).alias(out) for out, src in any_flags.items()]
    aggs += [F.max(sev.rank(F.col(c))).alias(f"__rank_{c}") for c, sev in worst.items()]
    aggs += [F.count_if(test).alias(name) for name, test in (counts or {}).items()]
    grouped = df.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys] + [F.col(c) for c in means] + [F.col(count_as)]
    out += [F.col(o) for o in any_flags]
    out += [sev.word(F.col(f"__rank_{c}")).alias(c) for c, sev in worst.items()]
    return grouped.select(*out, *(counts or {}))
