"""The crop summary as it stood after every arrival day, kept current by what each day changes.

A delivery changes few parcel-days. Each one's change in trusted days and in
NDVI is added up by crop, so no summary is computed anew. A parcel counts from
the arrival day that gives it its first trusted day around sowing until one
that takes its last away; these steps add up exactly, as distinct counts would
not. NDVI is summed as decimals, so the order of deliveries leaves no trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrigrid.functions.dates import day_offset, utc_day
from agrigrid.operators.anchors import SOWING_WINDOWS, window_label
from agrigrid.plans.incremental import ARRIVAL, KEYS, daily_state
from agrigrid.plans.panel_versions import running_daily
from agrigrid.plans.parcels import ParcelTables, clean_metadata, clean_readings, require_unique_keys
from agrigrid.sources.sinks import write_parquet
from agrigrid.sources.workspace import job_dir

_NAMES = tuple(window.name for window in SOWING_WINDOWS)
_EXACT = "decimal(28,18)"


def summary_log(clean: DataFrame, register: DataFrame) -> DataFrame:
    """One row per arrival day and crop that it touched: the crop's summary after that day.

    ``clean`` has an ``arrival_day``. A crop without any trusted day by then
    has no row, as in the crop summary.
    """
    daily = running_daily(daily_state(clean, (ARRIVAL,)))
    known = daily.join(register.select("parcel_id", "crop_type", "sowing_date"), "parcel_id")
    trusted = (F.col("sensor_status") == "ok") & F.col("ndvi_value").isNotNull()
    window = window_label(day_offset(F.col("date"), F.col("sowing_date")))
    states = known.select(
        ARRIVAL, *KEYS, "crop_type", F.when(trusted, 1).otherwise(0).alias("trusted"),
        *(F.when(trusted & (window == name), 1).otherwise(0).alias(f"{name}_n") for name in _NAMES),
        *(F.when(trusted & (window == name), F.col("ndvi_value")).otherwise(0).cast(_EXACT).alias(f"{name}_sum") for name in _NAMES),
    )
    parts = ("trusted", *(f"{name}_{part}" for name in _NAMES for part in ("n", "sum")))
    earlier = Window.partitionBy(*KEYS).orderBy(ARRIVAL)
    changes = states.select(ARRIVAL, "parcel_id", "crop_type", *((F.col(c) - F.coalesce(F.lag(c).over(earlier), F.lit(0))).alias(c) for c in parts))
    by_parcel = changes.groupBy("parcel_id", "crop_type", ARRIVAL).agg(*(F.sum(c).alias(c) for c in parts))

    until_now = Window.partitionBy("parcel_id").orderBy(ARRIVAL)
    change = sum((F.col(f"{name}_n") for name in _NAMES), F.lit(0))
    counts = F.sum(change).over(until_now)
    by_parcel = by_parcel.withColumn("counts", (counts > 0).cast("int")).withColumn(
        "parcels", F.col("counts") - F.coalesce(F.lag("counts").over(until_now), F.lit(0))
    )
    parts = (*parts, "parcels")
    by_crop = by_parcel.groupBy("crop_type", ARRIVAL).agg(*(F.sum(c).alias(c) for c in parts))
    # One row for each crop and arrival day.
    so_far = Window.partitionBy("crop_type").orderBy(ARRIVAL)
    sums = by_crop.select(ARRIVAL, "crop_type", *(F.sum(c).over(so_far).alias(c) for c in parts)).where("trusted > 0")
    means = (F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_sum").cast("double") / F.col(f"{name}_n")).alias(f"mean_ndvi_{name}") for name in _NAMES)
    return sums.select(F.col(ARRIVAL).alias("received_day"), "crop_type", *means, F.col("parcels").cast("int").alias("n_parcels"))


def keep_summary_log(spark: SparkSession, tables: ParcelTables, out_dir: str) -> DataFrame:
    """Store the log and, from its last rows, the current summary; return the log.

    A repeated run writes the same rows. Fails before writing when a register
    key is null, empty or repeated.
    """
    require_unique_keys(tables.metadata())
    clean = clean_readings(tables.readings()).withColumn(ARRIVAL, utc_day(F.col("received_at")))
    write_parquet(summary_log(clean, clean_metadata(tables.metadata())), f"{out_dir}/log")
    log = spark.read.parquet(f"{out_dir}/log")
    newest = log.groupBy("crop_type").agg(F.max_by(F.struct(*log.columns), "received_day").alias("row"))
    write_parquet(newest.select("row.*").coalesce(1), f"{out_dir}/summary")
    return log


def run_crop_summary_by_arrival_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keep_summary_log(spark, ParcelTables(spark, tables_dir), job_dir(spark, "summary_log", tables_dir))
