"""Dense entity-by-day panels.

``densify`` turns sparse daily rows into a complete grid: every entity of a
dimension on every day of a calendar, with the daily rows attached where they
exist and gap rows elsewhere.  Nothing is imputed.

The calendar is one scalar subquery (earliest and latest day), not a
collected list. An entity's dimension row comes before its daily rows, and each
row fills the days up to the next one. So a single shuffle by entity brings
only rows that exist together, and the gaps are made where they end up.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrigrid.operators.scalars import scalar_fields

MATCH_FLAG = "__matched"


def calendar_bounds(df: DataFrame, day: str) -> tuple[Column, Column]:
    """Earliest and latest non-null ``day`` of ``df`` as lazy scalar columns."""
    extent = scalar_fields(df.agg(F.min(day).alias("lo"), F.max(day).alias("hi")))
    return extent["lo"], extent["hi"]


def densify(
    daily: DataFrame,
    dim: DataFrame,
    entity: str,
    day: str,
    fills: Mapping[str, Column] | None = None,
    bounds: tuple[Column, Column] | None = None,
    partitions: int | None = None,
    matched_as: str = MATCH_FLAG,
    days: Column | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Every ``dim`` row on every calendar day, with the ``daily`` row where there is one.

    ``daily`` must be unique on (entity, day).  ``bounds`` defaults to the
    extent of ``daily`` (all rows, including entities absent from ``dim``).
    ``days``, an array column, replaces the calendar with just those days
    (used to rebuild a few days of a stored panel).
    ``fills`` gives the value of a daily column on gap days.  A boolean column
    ``matched_as`` tells which rows found a daily row.  ``ordered`` lays the
    rows out by entity, then day, through all partitions, ready to be written
    as sorted files; it does not apply to ``days``.
    """
    values = [c for c in daily.columns if c not in (entity, day)]
    fill = lambda c, found: F.when(found, F.col(c)).otherwise((fills or {}).get(c, F.lit(None))).alias(c)
    if days is not None:
        n = partitions or int(dim.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        grid = dim.repartition(n, entity).select(*dim.columns, F.explode(days).alias(day))
        joined = grid.join(daily.withColumn(matched_as, F.lit(True)), [entity, day], "left")
        found = F.col(matched_as).isNotNull()
        return joined.select(entity, day, *dim.drop(entity).columns, *(fill(c, found) for c in values), found.alias(matched_as))

    lo, hi = bounds if bounds is not None else calendar_bounds(daily, day)
    # Entities may repeat in the dimension; each of their rows gets all days.
    own = dim.groupBy(entity).agg(F.collect_list(F.struct(*dim.drop(entity).columns)).alias("__dim"))
    inside = daily.where(F.col(entity).isNotNull() & F.col(day).between(lo, hi))
    rows = own.unionByName(inside, allowMissingColumns=True)
    if ordered:
        rows = rows.repartitionByRange(*[partitions] if partitions else [], entity)
    elif partitions:
        rows = rows.repartition(partitions, entity)
    # The dimension row has no day and sorts first.
    in_order = Window.partitionBy(entity).orderBy(F.col(day).asc_nulls_first())
    rows = rows.withColumns({"__dim": F.first("__dim").over(in_order), "__next": F.lead(day).over(in_order)})
    first = F.coalesce(F.col(day), lo)
    length = F.datediff(F.coalesce(F.date_sub("__next", 1), hi), first)
    spans = rows.where(F.col("__dim").isNotNull() & (length >= 0)).withColumn("__after", F.explode(F.sequence(F.lit(0), length)))
    found = F.col(day).isNotNull() & (F.col("__after") == 0)
    filled = spans.select(
        entity, F.date_add(first, F.col("__after")).alias(day), "__dim", *(fill(c, found) for c in values), found.alias(matched_as)
    )
    return filled.select(entity, day, F.inline("__dim"), *values, matched_as)
