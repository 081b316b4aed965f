"""Jobs that decide what a delivery does to the panel and its summary.

``gated_publish`` lets an arrival day into the stored panel only if its
readings pass the quality limits. ``month_first_repair`` rebuilds the panel
with the dates of loggers that write the month first read as they mean them.
``crop_summary_backfill`` gives the crop summary as each past monthly run
would have published it.

All three work on daily states (sums, counts and flags for each parcel and
day), so a parcel with very many readings costs one row for each of its days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrigrid.functions.dates import SLASH_DAY_FIRST, day_offset, month_start, utc_day
from agrigrid.operators.anchors import compare_windows, window_label
from agrigrid.operators.profile import with_known_flag
from agrigrid.plans.arrival_store import ArrivalStore
from agrigrid.plans.incremental import ARRIVAL, KEYS, daily_from_state, daily_state
from agrigrid.plans.panel_versions import BASE, running_daily
from agrigrid.plans.parcels import READING_COLUMNS, ParcelTables, clean_metadata, clean_readings, panel_from, require_unique_keys
from agrigrid.plans.quality import READING_ISSUES, reading_issue_counts
from agrigrid.plans.reading_reports import slash_date_ambiguity
from agrigrid.plans.register import clean_updates
from agrigrid.sources.sinks import write_parquet
from agrigrid.sources.workspace import job_dir

#: Readings dated outside these days would widen the panel's calendar, so a delivery with one is held back.
SEASON = (date(2026, 1, 1), date(2026, 12, 31))
OUTSIDE = "outside_season"
HELD_READINGS = f"{', '.join(f'{c} string' for c in READING_COLUMNS)}, received_at timestamp, {ARRIVAL} date"


# ---------------------------------------------------------------- publishing behind a gate


def gate_report(clean: DataFrame, register: DataFrame, thresholds: DataFrame, season: tuple[date, date] = SEASON) -> DataFrame:
    """Per ``arrival_day`` and check: percent, limit and outcome (``pass``, ``warn`` or ``hold``).

    A check without a limit passes. No reading may be dated outside ``season``.
    """
    counts = reading_issue_counts(clean, register, (ARRIVAL,), {OUTSIDE: ~F.col("date").between(*map(F.lit, season))})
    checks = (*READING_ISSUES, OUTSIDE)
    stack = ", ".join(f"'{check}', 100D * {check} / reading_rows" for check in checks)
    found = counts.selectExpr(ARRIVAL, f"stack({len(checks)}, {stack}) AS (check_name, percent)")
    own = clean.sparkSession.createDataFrame([(OUTSIDE, 0.0, "fail")], "check_name string, max_percent double, severity string")
    limits = thresholds.where(F.col("check_name") != OUTSIDE).select("check_name", F.col("max_percent").cast("double"), "severity").union(own)
    breached = F.col("percent") > F.col("max_percent")
    outcome = F.when(breached & (F.col("severity") == "fail"), "hold").when(breached, "warn").otherwise("pass")
    return found.join(limits, "check_name", "left").select(ARRIVAL, "check_name", "percent", "max_percent", outcome.alias("outcome"))


def gated_publish(
    spark: SparkSession, raw_readings: DataFrame, raw_register: DataFrame, thresholds: DataFrame, store_dir: str,
    season: tuple[date, date] = SEASON, anew: bool = False,
) -> DataFrame:
    """Publish the arrival days that pass every blocking check in the stored panel and return that panel.

    ``gate`` below ``store_dir`` keeps the report of every arrival day, and
    ``quarantine`` the raw readings of those held back (see ``held_readings``).
    Both are written before the panel and replaced by arrival day, as are the
    panel's states, so offering a day again changes nothing. A day that was
    published and no longer passes leaves the panel. Days that are not on
    offer stay as they are, unless the store is to begin ``anew``. Fails before
    writing when a register key is null, empty or repeated.
    """
    require_unique_keys(raw_register)
    register = clean_metadata(raw_register)
    arrival = utc_day(F.col("received_at"))
    clean = clean_readings(raw_readings).withColumn(ARRIVAL, arrival)

    report = gate_report(clean, register, thresholds, season)
    write_parquet(report.repartitionByRange(ARRIVAL), f"{store_dir}/gate", partition_by=(ARRIVAL,), dynamic=not anew)
    offered = clean.select(ARRIVAL).distinct()
    decided = spark.read.schema(report.schema).parquet(f"{store_dir}/gate").join(offered, ARRIVAL, "left_semi")
    # At most one entry for each arrival day.
    held = [row[0] for row in decided.where("outcome = 'hold'").select(ARRIVAL).distinct().collect()]
    is_held = F.col(ARRIVAL).isin(held)

    kept_back = raw_readings.withColumn(ARRIVAL, arrival).where(is_held)
    write_parquet(kept_back.repartitionByRange(ARRIVAL, "received_at"), f"{store_dir}/quarantine", partition_by=(ARRIVAL,), dynamic=not anew)

    store = ArrivalStore(spark, f"{store_dir}/panel")
    if anew or not store.exists():
        store.start(raw_register, clean.where(~is_held))
    else:
        write_parquet(register, f"{store.path}/register")
        store.withdraw(held)
        store.deliver(clean.where(~is_held))
    return store.panel()


def held_readings(spark: SparkSession, store_dir: str) -> DataFrame:
    """The raw readings of the days that ``gated_publish`` holds back now."""
    held = spark.read.parquet(f"{store_dir}/gate").where("outcome = 'hold'").select(ARRIVAL).distinct()
    return spark.read.schema(HELD_READINGS).parquet(f"{store_dir}/quarantine").join(held, ARRIVAL, "left_semi")


def run_gated_arrival_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel of all arrival days that pass the quality limits."""
    tables = ParcelTables(spark, tables_dir)
    store = job_dir(spark, "gated_panel", tables_dir)
    return gated_publish(spark, tables.readings(), tables.metadata(), tables.thresholds(), store, anew=True)


# ---------------------------------------------------------------- loggers that write the month first


def month_first_parcels(clean: DataFrame) -> DataFrame:
    """Parcels with slash dates that are valid only month first and none that are valid only day first."""
    return slash_date_ambiguity(clean).where(
        "parcel_id IS NOT NULL AND day_first_invalid_rows > 0 AND month_first_invalid_rows = 0"
    )


def repaired_daily(clean: DataFrame, month_first: DataFrame) -> DataFrame:
    """Daily rows, with all slash dates of the ``month_first`` parcels read month first.

    Readings are merged for each pair of possible days before the parcels are
    looked up.
    """
    swapped = F.when(SLASH_DAY_FIRST.matches(F.col("date_raw")), F.try_to_date("date_raw", "M/d/yyyy")).otherwise(F.col("date"))
    state = daily_state(clean.withColumn("swapped", swapped), ("swapped",), keep_undated=True)
    marked = with_known_flag(state, month_first.select("parcel_id"), "parcel_id", "month_first")
    return daily_from_state(marked.withColumn("date", F.when(F.col("month_first"), F.col("swapped")).otherwise(F.col("date"))))


def month_first_repair(spark: SparkSession, raw_readings: DataFrame, raw_register: DataFrame, out_dir: str) -> DataFrame:
    """Write the list of parcels read month first and the panel that follows from it; return the panel.

    Fails before writing when a register key is null, empty or repeated.
    """
    require_unique_keys(raw_register)
    clean = clean_readings(raw_readings)
    write_parquet(month_first_parcels(clean), f"{out_dir}/month_first_parcels")
    month_first = spark.read.parquet(f"{out_dir}/month_first_parcels")
    write_parquet(repaired_daily(clean, month_first), f"{out_dir}/daily")
    write_parquet(panel_from(spark.read.parquet(f"{out_dir}/daily"), clean_metadata(raw_register)), f"{out_dir}/panel")
    return spark.read.parquet(f"{out_dir}/panel")


def run_month_first_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel with month-first slash dates repaired."""
    tables = ParcelTables(spark, tables_dir)
    return month_first_repair(spark, tables.readings(), tables.metadata(), job_dir(spark, "month_first_repair", tables_dir))


# ---------------------------------------------------------------- past monthly summaries


def _first_run(at: str) -> Column:
    """Day of the first monthly run after ``at``. Runs start at midnight UTC on the first of a month."""
    return F.add_months(month_start(utc_day(F.col(at))), 1)


def _until(versions: DataFrame, keys: tuple[str, ...], end: Column) -> DataFrame:
    """Adds ``until``: the run from which the next version of the same keys holds, or ``end``."""
    following = F.lead("since").over(Window.partitionBy(*keys).orderBy("since"))
    return versions.withColumn("until", following).withColumn("until", F.coalesce("until", end))


def crop_summary_backfill(clean: DataFrame, register: DataFrame, updates: DataFrame) -> DataFrame:
    """The crop summary of every monthly run, from the readings and register changes that came before it.

    Each parcel-day and each register record holds for a span of runs. Only
    overlapping spans are joined, and only then are they laid out by run.
    """
    end = F.add_months(clean.agg(F.max(_first_run("received_at"))).scalar(), 1)
    daily = running_daily(daily_state(clean.withColumn(ARRIVAL, _first_run("received_at")), (ARRIVAL,)))
    days = _until(daily.withColumnRenamed(ARRIVAL, "since"), KEYS, end).where("sensor_status = 'ok' AND ndvi_value IS NOT NULL")

    newest = F.max(F.struct("updated_at", "update_id", "crop_type", "sowing_date")).alias("new")
    changes = updates.groupBy("parcel_id", _first_run("updated_at").alias("since")).agg(newest)
    first = register.select("parcel_id", F.lit(BASE).alias("since"), "crop_type", "sowing_date")
    records = _until(first.union(changes.select("parcel_id", "since", "new.crop_type", "new.sowing_date")), ("parcel_id",), end)

    day, record = days.alias("day"), records.alias("record")
    overlap = (F.col("day.since") < F.col("record.until")) & (F.col("record.since") < F.col("day.until"))
    runs = F.sequence(
        F.greatest("day.since", "record.since"), F.add_months(F.least("day.until", "record.until"), -1), F.expr("INTERVAL 1 MONTH")
    )
    trusted = day.join(record, (F.col("day.parcel_id") == F.col("record.parcel_id")) & overlap).select(
        F.explode(runs).alias("run_date"),
        "day.parcel_id",
        "crop_type",
        "ndvi_value",
        window_label(day_offset(F.col("date"), F.col("sowing_date"))).alias("window"),
    )
    summary = compare_windows(trusted, by=("run_date", "crop_type"), entity="parcel_id", value="ndvi_value")
    return summary.withColumnsRenamed({f"mean_ndvi_value_{name}": f"mean_ndvi_{name}" for name in ("before", "after")})


def run_crop_summary_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crop summaries as published month by month; refuses a register with null, empty or repeated keys."""
    tables = ParcelTables(spark, tables_dir)
    require_unique_keys(tables.metadata())
    return crop_summary_backfill(clean_readings(tables.readings()), clean_metadata(tables.metadata()), clean_updates(tables.updates()))
