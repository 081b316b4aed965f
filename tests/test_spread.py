"""The join that deals hot keys over several tasks."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from agrigrid.operators.spread import hot_keys, spread_join


@contextmanager
def settings(spark, **values):
    names = {name.replace("__", "."): value for name, value in values.items()}
    before = {name: spark.conf.get(name, None) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture(scope="module")
def rows(spark):
    """Half of the rows have one key, a quarter have none."""
    key = F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") % 4 == 1, F.concat(F.lit("k"), F.col("id") % 50))
    return spark.range(20_000).select(F.col("id"), key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_gives_what_a_plain_join_gives(spark, rows, how):
    table = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), ("k9", 4), ("other", 5), (None, 6)], "key string, n int")
    got = spread_join(rows, table, ["key"], how)
    plain = rows.join(table, "key", how).select(*got.columns)
    assert got.count() == plain.count() and got.exceptAll(plain).isEmpty()


def test_a_condition_decides_within_a_key(spark, rows):
    table = spark.createDataFrame([("hot", 100), ("k1", 0)], "key string, most int")
    got = spread_join(rows, table, ["key"], "left", F.col("id") < F.col("most"))
    assert got.count() == rows.count() and got.where("most IS NOT NULL").count() == 50


def test_no_task_gets_far_more_rows_than_the_others(spark, rows):
    table = rows.select("key").distinct()
    plan = {"spark__sql__autoBroadcastJoinThreshold": "-1", "spark__sql__adaptive__enabled": "false", "spark__sql__shuffle__partitions": "16"}
    with settings(spark, **plan):
        sizes = [r[1] for r in spread_join(rows, table, ["key"]).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 16 and max(sizes) < 3 * sorted(sizes)[8]


def test_empty_tables(spark, rows):
    none = rows.limit(0)
    assert hot_keys(none, ["key"]).isEmpty() and spread_join(none, rows.select("key"), ["key"]).isEmpty()
    assert spread_join(rows, none.select("key"), ["key"]).count() == rows.count()
