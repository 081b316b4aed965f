"""Mergeable daily aggregates.

A day's merged row (means, worst status, any-flags, row count) can be kept as
partial state: sums and non-null counts of each measure, the maximum status
rank, OR-ed flags and the row count.  Partial states of the same key merge by
adding sums and counts, taking maxima and OR-ing flags, in any order and any
grouping, so readings that arrive late only add a state row; finalising
divides sums by counts.  This is what lets batches and streams update a day
without rereading everything that came before.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrigrid.functions.status import Severity


def partial_state(
    df: DataFrame,
    keys: Sequence[str],
    means: Sequence[str],
    worst: Mapping[str, Severity],
    any_flags: Mapping[str, str],
    count_as: str = "source_rows",
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Partial state per key of ``df``'s rows; ``counts`` adds the number of rows that meet a condition."""
    aggs = [F.count(F.lit(1)).alias(count_as)]
    for c in means:
        aggs += [F.sum(c).alias(f"{c}__sum"), F.count(c).alias(f"{c}__n")]
    aggs += [F.max(sev.rank(F.col(c))).alias(f"{c}__rank") for c, sev in worst.items()]
    aggs += [F.bool_or(src).alias(out) for out, src in any_flags.items()]
    aggs += [F.count_if(test).alias(name) for name, test in (counts or {}).items()]
    return df.groupBy(*keys).agg(*aggs)


def merge_state(
    state: DataFrame,
    keys: Sequence[str],
    means: Sequence[str],
    worst: Mapping[str, Severity],
    any_flags: Mapping[str, str],
    count_as: str = "source_rows",
    counts: Iterable[str] = (),
) -> DataFrame:
    """Merge partial-state rows that share a key."""
    aggs = [F.sum(count_as).alias(count_as)]
    for c in means:
        aggs += [F.sum(f"{c}__sum").alias(f"{c}__sum"), F.sum(f"{c}__n").alias(f"{c}__n")]
    aggs += [F.max(f"{c}__rank").alias(f"{c}__rank") for c in worst]
    aggs += [F.bool_or(out).alias(out) for out in any_flags]
    aggs += [F.sum(name).alias(name) for name in counts]
    return state.groupBy(*keys).agg(*aggs)


def finalise_state(
    state: DataFrame,
    keys: Sequence[str],
    means: Sequence[str],
    worst: Mapping[str, Severity],
    any_flags: Mapping[str, str],
    count_as: str = "source_rows",
) -> DataFrame:
    """Merged rows from fully merged state: keys, means, count, flags, worst."""
    cols = [F.col(k) for k in keys]
    cols += [F.when(F.col(f"{c}__n") > 0, F.col(f"{c}__sum") / F.col(f"{c}__n")).alias(c) for c in means]
    cols.append(F.col(count_as).cast("long").alias(count_as))
    cols += [F.coalesce(F.col(o), F.lit(False)).alias(o) for o in any_flags]
    cols += [sev.word(F.col(f"{c}__rank")).alias(c) for c, sev in worst.items()]
    return state.select(*cols)
