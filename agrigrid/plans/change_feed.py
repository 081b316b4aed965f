"""What a run of the panel job changed, for users who keep a copy of the panel."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrigrid.operators.scalars import scalar_fields
from agrigrid.plans.parcels import (
    PANEL_COLUMNS,
    ParcelTables,
    clean_metadata,
    clean_readings,
    daily_readings,
    observed_days,
    panel_from,
    panel_sql,
    require_unique_keys,
)
from agrigrid.sources.sinks import write_parquet
from agrigrid.sources.workspace import job_dir

#: Two weekly runs; each takes the readings received before it.
LAST_RUN, THIS_RUN = datetime(2026, 1, 5, tzinfo=timezone.utc), datetime(2026, 1, 12, tzinfo=timezone.utc)


def panel_changes(clean: DataFrame, register: DataFrame, last_run: datetime, this_run: datetime) -> DataFrame:
    """Panel rows of ``this_run`` that ``last_run`` lacked (``added``) or that got more readings since (``changed``).

    Put in place by parcel and date, they turn the old panel into the new one.
    Only days new to the calendar are laid out for all parcels; on older days
    just the parcels with new readings are looked at.
    """
    before = F.col("received_at") < F.lit(last_run)
    now = clean.where(F.col("received_at") < F.lit(this_run))
    old_day = F.when(before, F.col("date"))
    ends = now.agg(F.min("date").alias("first"), F.max("date").alias("last"), F.min(old_day).alias("old_first"), F.max(old_day).alias("old_last"))
    calendar = F.when(F.col("first").isNotNull(), F.sequence("first", "last"))

    def within(day: Column, first: Column, last: Column) -> Column:
        return F.coalesce(day.between(first, last), F.lit(False))

    new_days = F.filter(calendar, lambda day: ~within(day, F.col("old_first"), F.col("old_last")))
    span = scalar_fields(ends.select("old_first", "old_last", new_days.alias("new_days")))

    daily = daily_readings(now, {"old_rows": before})
    in_old = within(F.col("date"), span["old_first"], span["old_last"])
    added = panel_from(daily.where(~in_old), register, days=span["new_days"])
    changed = observed_days(daily.where(in_old & (F.col("source_rows") != F.col("old_rows"))), register)
    return added.select(F.lit("added").alias("change"), *PANEL_COLUMNS).union(changed.select(F.lit("changed"), *PANEL_COLUMNS))


def run_panel_change_feed(spark: SparkSession, tables_dir: str, last_run: datetime = LAST_RUN, this_run: datetime = THIS_RUN) -> DataFrame:
    """Write what changed between two runs and return it. Fails before writing if register keys are null, empty or repeated."""
    tables = ParcelTables(spark, tables_dir)
    require_unique_keys(tables.metadata())
    path = f"{job_dir(spark, 'panel_changes', tables_dir)}/{this_run:%Y-%m-%d}"
    write_parquet(panel_changes(clean_readings(tables.readings()), clean_metadata(tables.metadata()), last_run, this_run), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- reference SQL


def _panel_before(day: str) -> str:
    return panel_sql(f"(SELECT * FROM parcel_readings WHERE received_at < TIMESTAMPTZ '{day} 00:00:00+00')")


PANEL_CHANGES_SQL = f"""
SELECT CASE WHEN o.parcel_id IS NULL THEN 'added' ELSE 'changed' END AS change, n.*
FROM ({_panel_before("2026-01-12")}) n LEFT JOIN ({_panel_before("2026-01-05")}) o ON n.parcel_id = o.parcel_id AND n.date = o.date
WHERE o.parcel_id IS NULL OR n.source_rows <> o.source_rows
"""
