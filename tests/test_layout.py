"""Tables are dealt out for writing without working out or moving their rows twice."""

from __future__ import annotations

import glob
import tempfile
from datetime import date

from pyspark.sql import functions as F

from agrigrid.operators import spread
from agrigrid.plans.incremental import ARRIVAL, arrival_state, daily_state
from agrigrid.plans.parcels import clean_readings
from tests.compare import spark_rows


def counted(spark, rows):
    """``rows`` with a column that counts how often it is worked out."""
    seen = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def count(value):
        seen.add(1)
        return 1

    return rows.withColumn("n", count(rows.columns[0])), seen


def test_arrival_states_need_one_shuffle(spark):
    raw = spark.createDataFrame(
        [(f"P{i % 7}", f"2026-01-0{1 + i % 3}", "0.5", "20", "0", "ok", f"2026-01-0{4 + i % 2} 10:00:00") for i in range(60)],
        "parcel_id string, date string, ndvi_value string, temperature_c string, rainfall_mm string, sensor_status string, received_at string",
    )
    clean = clean_readings(raw.withColumn("received_at", F.to_timestamp("received_at")))
    for arrival in (F.to_date("received_at"), F.lit(date(2026, 1, 4))):
        batches = clean.withColumn(ARRIVAL, arrival)
        state = arrival_state(batches, large=F.col(ARRIVAL) == F.lit(date(2026, 1, 4)))
        assert state._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
        assert spark_rows(state) == spark_rows(daily_state(batches, (ARRIVAL,)))


def test_a_large_batch_is_merged_in_equal_shares_by_more_tasks_the_more_it_holds(spark, monkeypatch):
    raw = spark.range(4000).select(
        F.concat(F.lit("P"), F.col("id") % 2000).alias("parcel_id"), F.lit("2026-01-01").alias("date"), F.lit("0.5").alias("ndvi_value"),
        F.lit("20").alias("temperature_c"), F.lit("0").alias("rainfall_mm"), F.lit("ok").alias("sensor_status"),
    )
    batch = clean_readings(raw).withColumn(ARRIVAL, F.lit(date(2026, 1, 2)))
    for task_rows, tasks in ((1000, 8), (200, 20)):
        monkeypatch.setattr(spread, "TASK_ROWS", task_rows)
        rows = arrival_state(batch, large=F.lit(True)).groupBy(F.spark_partition_id()).count().collect()
        assert len(rows) == tasks and sum(row["count"] for row in rows) == 2000
        assert max(row["count"] for row in rows) < 1.5 * 2000 / tasks
