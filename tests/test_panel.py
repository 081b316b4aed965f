"""The complete panel: repeated keys, days outside the calendar, order, and how often its rows are moved."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from agrigrid.operators.panel import densify

# Made up for the test: B repeats in the dimension, C has no daily row, Z is unknown to it.
DAILY = [("A", date(2026, 1, 2), 1), ("B", date(2026, 1, 1), 2), ("B", date(2026, 1, 4), 3), ("Z", date(2026, 1, 5), 4), (None, date(2026, 1, 1), 5)]
DIM = [("C", "c"), ("B", "b1"), ("A", "a"), ("B", "b2"), (None, "none")]


def tables(spark):
    return spark.createDataFrame(DAILY, "k string, day date, v int"), spark.createDataFrame(DIM, "k string, name string")


def expected(days):
    values = {(k, day.day): v for k, day, v in DAILY if k is not None}
    rows = [(k, date(2026, 1, d), name, values.get((k, d), 0), (k, d) in values) for k, name in DIM for d in days]
    return sorted(rows, key=str)


def test_every_dimension_row_has_every_day(spark):
    daily, dim = tables(spark)
    for ordered in (False, True):
        got = densify(daily, dim, "k", "day", fills={"v": F.lit(0)}, matched_as="seen", ordered=ordered)
        assert sorted(map(tuple, got.collect()), key=str) == expected(range(1, 6))
    bounds = (F.lit(date(2026, 1, 2)), F.lit(date(2026, 1, 3)))
    got = densify(daily, dim, "k", "day", fills={"v": F.lit(0)}, bounds=bounds, matched_as="seen")
    assert sorted(map(tuple, got.collect()), key=str) == expected((2, 3))
    days = F.array(F.lit(date(2026, 1, 1)), F.lit(date(2026, 1, 4)))
    got = densify(daily, dim, "k", "day", fills={"v": F.lit(0)}, days=days, matched_as="seen")
    assert sorted(map(tuple, got.collect()), key=str) == expected((1, 4))


def test_ordered_rows_need_no_further_sorting(spark):
    daily = spark.range(3000).select(F.concat(F.lit("P"), F.col("id") % 300).alias("k"), F.date_add(F.lit(date(2026, 1, 1)), (F.col("id") / 300).cast("int")).alias("day"))
    rows = densify(daily, daily.select("k").distinct(), "k", "day", partitions=4, ordered=True)
    keys = [(row.k, row.day) for row in rows.collect()]
    assert len(keys) == 3000 and keys == sorted(keys)
    assert rows.rdd.getNumPartitions() > 1


def test_gaps_are_made_after_the_shuffle(spark):
    daily, dim = tables(spark)
    plan = densify(daily, dim, "k", "day")._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
