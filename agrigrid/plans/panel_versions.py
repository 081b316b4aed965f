"""The daily panel as a table of row versions, kept current by arrival day.

Each arrival day appends its own version of the panel rows it changes: the
parcel-days its readings touch, and all parcels on the days by which it widens
the calendar. Nothing that it does not change is written again. The current
panel has the newest version of every row.

Below one folder lie ``states`` (mergeable daily sums of each arrival day's
readings), ``register`` and ``versions``. States and versions are partitioned
by arrival day, and offering a day again replaces just its partitions.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrigrid.functions.dates import utc_day
from agrigrid.operators.mergeable import finalise_state
from agrigrid.plans.incremental import ARRIVAL, FLAGS, KEYS, MEANS, WORST, arrival_state
from agrigrid.plans.jobs import DEFAULT_CUTOFF
from agrigrid.plans.parcels import (
    GAP_STATUS,
    PANEL_COLUMNS,
    REGISTER_ATTRIBUTES,
    clean_metadata,
    ParcelTables,
    clean_readings,
    require_unique_keys,
)
from agrigrid.sources.sinks import by_partition, write_parquet
from agrigrid.sources.workspace import job_dir

#: The arrival day that stands for everything received before the first increment.
BASE = date(1970, 1, 1)
PANEL_ROW = (
    "parcel_id string, date date, mill_id string, crop_type string, sowing_date date, area_hectares double, "
    "ndvi_value double, temperature_c double, rainfall_mm double, sensor_status string, is_bad_sensor boolean, "
    "missing_reading boolean, source_rows int, was_duplicate_key boolean, had_bad_sensor boolean, had_invalid_ndvi boolean, "
    "had_invalid_temperature boolean, had_invalid_rainfall boolean, area_invalid boolean"
)
VERSIONS = f"{PANEL_ROW}, {ARRIVAL} date"


def running_daily(states: DataFrame) -> DataFrame:
    """Each touched parcel-day as it stands after each arrival day that touched it."""
    so_far = Window.partitionBy(*KEYS).orderBy(ARRIVAL).rowsBetween(Window.unboundedPreceding, 0)
    sums = ["source_rows", *(f"{c}__{part}" for c in MEANS for part in ("sum", "n"))]
    merged = states.select(
        ARRIVAL,
        *KEYS,
        *(F.sum(c).over(so_far).alias(c) for c in sums),
        *(F.max(f"{c}__rank").over(so_far).alias(f"{c}__rank") for c in WORST),
        *(F.bool_or(c).over(so_far).alias(c) for c in FLAGS),
    )
    return finalise_state(merged, (ARRIVAL, *KEYS), MEANS, WORST, FLAGS)


def _new_days(states: DataFrame) -> list[tuple[date, date]]:
    """(arrival day, calendar day) for every day by which an arrival widens the calendar."""
    extents = states.groupBy(ARRIVAL).agg(F.min("date").alias("lo"), F.max("date").alias("hi")).orderBy(ARRIVAL).collect()
    days, known = [], None
    for row in extents:
        lo, hi = (min(row.lo, known[0]), max(row.hi, known[1])) if known else (row.lo, row.hi)
        for at in range((hi - lo).days + 1):
            day = lo + timedelta(days=at)
            if known is None or not known[0] <= day <= known[1]:
                days.append((row[ARRIVAL], day))
        known = lo, hi
    return days


def apply_arrivals(spark: SparkSession, store_dir: str, clean: DataFrame, anew: bool = False) -> None:
    """Upsert clean readings tagged with their ``arrival_day``, all days in one go.

    ``anew`` drops all that was stored before.

    Days already stored that arrived later than the earliest of these are
    brought up to date too, as they build on it.
    """
    state = arrival_state(clean, large=F.col(ARRIVAL) == F.lit(BASE))
    write_parquet(state, f"{store_dir}/states", partition_by=(ARRIVAL,), dynamic=not anew)
    first = clean.agg(F.min(ARRIVAL)).first()[0]
    if first is None:
        # Without a reading nothing changes, but the table is there for its readers.
        write_parquet(spark.createDataFrame([], VERSIONS), f"{store_dir}/versions", partition_by=(ARRIVAL,), dynamic=not anew)
        return
    states = spark.read.schema(state.schema).parquet(f"{store_dir}/states")
    register = spark.read.parquet(f"{store_dir}/register").select("parcel_id", *REGISTER_ATTRIBUTES)
    since = F.col(ARRIVAL) >= F.lit(first)
    added = [row for row in _new_days(states) if row[0] >= first]
    if not anew:
        states = states.join(states.where(since).select(*KEYS).distinct(), list(KEYS), "left_semi")
    readings = running_daily(states).where(since)
    # At most one entry for each calendar day.
    days = F.broadcast(spark.createDataFrame(added, f"{ARRIVAL} date, date date"))
    grid = register.select("parcel_id").crossJoin(days).select(ARRIVAL, *KEYS)
    gaps = grid.join(states.select(ARRIVAL, *KEYS), [ARRIVAL, *KEYS], "left_anti")
    rows = readings.unionByName(gaps, allowMissingColumns=True).join(register, "parcel_id")
    seen = F.col("source_rows").isNotNull()
    flag = lambda test: F.coalesce(test, F.lit(False))
    rows = rows.withColumns({
        "missing_reading": ~seen,
        "is_bad_sensor": flag(F.col("sensor_status") != "ok"),
        "was_duplicate_key": flag(F.col("source_rows") > 1),
        "source_rows": F.coalesce("source_rows", F.lit(0)).cast("int"),
        "sensor_status": F.coalesce("sensor_status", F.lit(GAP_STATUS)),
        **{name: flag(F.col(name)) for name in FLAGS},
    })
    write_parquet(by_partition(rows.select(ARRIVAL, *PANEL_COLUMNS), ARRIVAL), f"{store_dir}/versions", partition_by=(ARRIVAL,), dynamic=not anew)


def current_panel(spark: SparkSession, store_dir: str) -> DataFrame:
    """The newest version of every panel row."""
    versions = spark.read.schema(VERSIONS).parquet(f"{store_dir}/versions")
    newest = Window.partitionBy(*KEYS).orderBy(F.desc(ARRIVAL))
    return versions.withColumn("age", F.row_number().over(newest)).where("age = 1").select(*PANEL_COLUMNS)


def incremental_panel_upsert(
    spark: SparkSession, raw_readings: DataFrame, raw_register: DataFrame, store_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Build the panel from readings received before ``cutoff``, then upsert each later arrival day.

    Fails before writing when a register key is null, empty or repeated.
    """
    require_unique_keys(raw_register)
    write_parquet(clean_metadata(raw_register), f"{store_dir}/register")
    arrival = F.when(F.col("received_at") < F.lit(cutoff), F.lit(BASE)).otherwise(utc_day(F.col("received_at")))
    apply_arrivals(spark, store_dir, clean_readings(raw_readings).withColumn(ARRIVAL, arrival), anew=True)
    return current_panel(spark, store_dir)


def run_incremental_panel_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incrementally kept panel over the raw tables in ``tables_dir``."""
    tables = ParcelTables(spark, tables_dir)
    return incremental_panel_upsert(spark, tables.readings(), tables.metadata(), job_dir(spark, "panel_versions", tables_dir))
