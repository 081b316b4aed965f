"""Reports on how readings are delivered: date formats over time, the raw
readings behind each panel row, and orphan keys that a repair would place."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrigrid.functions.dates import OTHER_SHAPE, parse_by_shape, shape_name, utc_day
from agrigrid.functions.text import strip_spaces
from agrigrid.operators.spread import hot_keys
from agrigrid.plans.parcels import ParcelTables, clean_metadata, clean_readings, require_unique_keys
from agrigrid.plans.reading_reports import orphan_readings


def date_format_drift(clean: DataFrame) -> DataFrame:
    """Per arrival day and date shape: readings, parsed and future ones, and slash dates that fit better month first.

    Text without a known shape is shown as a pattern (2026/01/05 as 9/9/9), so
    a new format appears under its own name on its first day, marked ``is_new``.
    """
    text, day, arrived = F.col("date_raw"), F.col("date"), F.col("received_day")
    pattern = F.regexp_replace(F.regexp_replace(text, "[A-Za-z]+", "A"), "[0-9]+", "9")
    known = shape_name(text)
    month_first = F.when(known == "slash", F.try_to_date(text, "M/d/yyyy"))
    better = (month_first <= arrived) & (day.isNull() | (day > arrived) | (day < month_first))
    per_day = (
        clean.withColumn("received_day", utc_day(F.col("received_at")))
        .withColumn("shape", F.when(known == OTHER_SHAPE, pattern).otherwise(known))
        .groupBy("received_day", "shape")
        .agg(
            F.count("*").alias("rows"),
            F.count("date").alias("parsed_rows"),
            F.count_if(day > arrived).alias("future_rows"),
            F.count_if(better).alias("month_first_rows"),
        )
    )
    first = F.min("received_day").over(Window.partitionBy("shape"))
    return per_day.withColumn("is_new", arrived == first)


def panel_lineage(raw_readings: DataFrame, register: DataFrame) -> DataFrame:
    """Each raw reading that a panel row was merged from, as delivered, with the row's key and number of readings."""
    measures = ("parcel_id", "date", "ndvi_value", "temperature_c", "rainfall_mm", "sensor_status")
    rows = raw_readings.select(
        strip_spaces(F.col("parcel_id")).alias("parcel_id"),
        parse_by_shape(F.col("date")).alias("date"),
        "received_at",
        *(F.col(c).alias(f"raw_{c}") for c in measures),
    )
    dated = rows.where("parcel_id is not null and date is not null")
    known = register.select("parcel_id")
    columns = ("parcel_id", "date", "source_rows", "received_at", *(f"raw_{c}" for c in measures))
    # A parcel may send any share of the readings. Those that send very many are few: their days are counted first and looked up,
    # so that their readings stay where they are. The others' are counted where they meet the register.
    busy = F.broadcast(hot_keys(rows, ["parcel_id"]).select("parcel_id"))
    days = dated.join(busy, "parcel_id", "left_semi").groupBy("parcel_id", "date").agg(F.count("*").cast("int").alias("source_rows"))
    of_busy = dated.join(F.broadcast(days.join(known, "parcel_id", "left_semi")), ["parcel_id", "date"])
    counted = F.count("*").over(Window.partitionBy("parcel_id", "date")).cast("int")
    others = dated.join(busy, "parcel_id", "left_anti").repartition("parcel_id").withColumn("source_rows", counted)
    return of_busy.select(*columns).union(others.join(known, "parcel_id", "left_semi").select(*columns))


def _bare(key: Column) -> Column:
    """A key without white space and letter case; null if nothing is left."""
    solid = F.regexp_replace(key, "[ \\t\\n\\r\\u00a0]", "")
    return F.nullif(F.translate(solid, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def orphan_key_repairs(clean: DataFrame, register: DataFrame) -> DataFrame:
    """Orphan keys that equal a registered key but for case or white space, and the days that a repair would fill."""
    orphans = orphan_readings(clean, register).select(F.col("parcel_id").alias("orphan_id"), "rows")
    known = register.select("parcel_id").distinct()
    pairs = orphans.withColumn("bare", _bare(F.col("orphan_id"))).join(known.withColumn("bare", _bare(F.col("parcel_id"))), "bare")
    pairs = pairs.withColumn("candidates", F.count("*").over(Window.partitionBy("orphan_id")))
    days = clean.where("date is not null and parcel_id is not null").select("parcel_id", "date").distinct()
    filled = (
        pairs.join(days.select(F.col("parcel_id").alias("orphan_id"), "date"), "orphan_id")
        .join(days, ["parcel_id", "date"], "left_anti")
        .groupBy("orphan_id", "parcel_id")
        .agg(F.count("*").alias("filled_days"))
    )
    return pairs.join(filled, ["orphan_id", "parcel_id"], "left").select(
        "orphan_id", "parcel_id", "candidates", "rows", F.coalesce("filled_days", F.lit(0)).alias("filled_days")
    )


def run_date_format_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_format_drift(clean_readings(ParcelTables(spark, tables_dir).readings()))


def run_parcel_lineage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = ParcelTables(spark, tables_dir)
    require_unique_keys(tables.metadata())
    return panel_lineage(tables.readings(), clean_metadata(tables.metadata()))


def run_orphan_key_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = ParcelTables(spark, tables_dir)
    return orphan_key_repairs(clean_readings(tables.readings()), clean_metadata(tables.metadata()))
