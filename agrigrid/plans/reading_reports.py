"""Reports over individual readings: date coverage, status spellings,
violations, repeats, orphans, lateness and daily monitors.

Reports that need the register only need its set of usable keys, so they
aggregate the readings first (by parcel, or by parcel and day) and join that
smaller result to the key set.  A hot parcel therefore never reaches a join
row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrigrid.functions.dates import SLASH_DAY_FIRST, shape_name, utc_day
from agrigrid.operators.panel import calendar_bounds
from agrigrid.operators.profile import copy_profile, known_keys, repeat_profile, with_known_flag
from agrigrid.operators.ranking import global_top_k
from agrigrid.operators.spread import spread_join
from agrigrid.plans.parcels import (
    CLEAN_METADATA_SQL,
    CLEAN_READINGS_SQL,
    PANEL_SQL,
    ParcelTables,
    clean_metadata,
    clean_readings,
    daily_readings,
    panel_from,
    require_unique_keys,
)

# ---------------------------------------------------------------- reports


def date_parse_coverage(clean: DataFrame) -> DataFrame:
    """Per raw date shape: readings with it and how many gave a valid date."""
    return (
        clean.select(shape_name(F.col("date_raw")).alias("shape"), "date")
        .groupBy("shape")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("date").alias("parsed_rows"))
    )


def status_census(clean: DataFrame) -> DataFrame:
    """Readings per exact raw status text and the clean status it maps to."""
    return clean.groupBy("sensor_status_raw", "sensor_status").agg(F.count(F.lit(1)).alias("rows"))


def violations_by_status(clean: DataFrame) -> DataFrame:
    """Range violations of each measure per clean sensor status."""
    return clean.groupBy("sensor_status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("ndvi_invalid").alias("invalid_ndvi_rows"),
        F.count_if("temperature_invalid").alias("invalid_temperature_rows"),
        F.count_if("rainfall_invalid").alias("invalid_rainfall_rows"),
    )


def duplicate_profile(clean: DataFrame) -> DataFrame:
    """Parcel-days held by more than one dated, keyed reading."""
    keyed = clean.filter(F.col("parcel_id").isNotNull() & F.col("date").isNotNull())
    return repeat_profile(keyed, ("parcel_id", "date"))


def exact_repeat_profile(raw: DataFrame) -> DataFrame:
    """Raw readings that are exact copies of another row."""
    return copy_profile(raw)


def per_parcel_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("parcel_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("date").alias("dated_rows")
    )


def orphan_readings(clean: DataFrame, register: DataFrame) -> DataFrame:
    """Reading keys (null and empty included) absent from the register."""
    counts = with_known_flag(per_parcel_counts(clean), known_keys(register, "parcel_id"), "parcel_id")
    return counts.filter(~F.col("known")).select("parcel_id", "rows", "dated_rows")


def silent_parcels(clean: DataFrame, register: DataFrame) -> DataFrame:
    """Register keys that no reading carries, whatever its date."""
    reported = clean.select("parcel_id").filter(F.col("parcel_id").isNotNull()).distinct()
    listed = register.select("parcel_id").filter(F.col("parcel_id").isNotNull()).distinct()
    return listed.join(reported, "parcel_id", "left_anti")


def unplaced_readings(clean: DataFrame, register: DataFrame) -> DataFrame:
    """Readings that reach no panel row, each with its reason.

    Only those with a date are looked up in the register, and a parcel may
    hold any share of them.
    """
    rows = clean.select("parcel_id", "date_raw", "date", "sensor_status_raw", "received_at")
    unknown = spread_join(rows.where("date IS NOT NULL"), known_keys(register, "parcel_id"), ["parcel_id"], "left_anti")
    return rows.where("date IS NULL").withColumn("reason", F.lit("no_date")).union(unknown.withColumn("reason", F.lit("unknown_parcel")))


def reading_reconciliation(clean: DataFrame, register: DataFrame, panel: DataFrame) -> DataFrame:
    """Raw reading count split into placed, undated and orphaned dated rows."""
    counts = with_known_flag(per_parcel_counts(clean), known_keys(register, "parcel_id"), "parcel_id")
    placed = panel.agg(F.coalesce(F.sum("source_rows"), F.lit(0)).cast("long")).scalar()
    return counts.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("reading_rows"),
        F.coalesce(F.sum(F.col("rows") - F.col("dated_rows")), F.lit(0)).cast("long").alias("undated_rows"),
        F.coalesce(F.sum(F.when(~F.col("known"), F.col("dated_rows"))), F.lit(0)).cast("long").alias("orphan_dated_rows"),
    ).select("reading_rows", placed.alias("placed_rows"), "undated_rows", "orphan_dated_rows")


def slash_parts(raw_date: str = "date_raw") -> dict[str, F.Column]:
    """Day-first and month-first validity of slash-shaped date text a/b/y.

    Every test is false for text of any other shape.  The shape match guards
    the tests in a ``CASE WHEN`` rather than an ``AND``: Spark hoists
    repeated subexpressions of an ``AND`` and evaluates them on every row,
    but evaluates a ``CASE`` branch only for the rows that reach it.
    """
    text = F.col(raw_date)
    a = F.substring_index(text, "/", 1).try_cast("int")
    b = F.substring_index(F.substring_index(text, "/", 2), "/", -1).try_cast("int")

    def on_slash_dates(test: F.Column) -> F.Column:
        return F.when(SLASH_DAY_FIRST.matches(text), F.coalesce(test, F.lit(False))).otherwise(F.lit(False))

    return {
        "ambiguous": on_slash_dates((a != b) & a.between(1, 12) & b.between(1, 12)),
        "day_first": on_slash_dates(F.try_to_date(text, "d/M/yyyy").isNotNull()),
        "month_first": on_slash_dates(F.try_to_date(text, "M/d/yyyy").isNotNull()),
    }


def slash_date_ambiguity(clean: DataFrame) -> DataFrame:
    """Per parcel: slash dates, ambiguous ones, and those valid only one way."""
    slash = clean.filter(SLASH_DAY_FIRST.matches(F.col("date_raw")))
    p = slash_parts()
    return slash.groupBy("parcel_id").agg(
        F.count(F.lit(1)).alias("slash_rows"),
        F.count_if(p["ambiguous"]).alias("ambiguous_rows"),
        F.count_if(~p["day_first"] & p["month_first"]).alias("day_first_invalid_rows"),
        F.count_if(p["day_first"] & ~p["month_first"]).alias("month_first_invalid_rows"),
    )


def late_arrival_profile(clean: DataFrame) -> DataFrame:
    """Readings per whole days between their day and their UTC arrival day."""
    lateness = F.datediff(utc_day(F.col("received_at")), F.col("date")).cast("int")
    return (
        clean.filter(F.col("date").isNotNull())
        .select(lateness.alias("lateness_days"), "parcel_id")
        .groupBy("lateness_days")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("parcel_id").alias("parcels"))
    )


def daily_quality_monitor(clean: DataFrame, register: DataFrame) -> DataFrame:
    """Per reading day (null day included): volume and defect counts."""
    per_key = clean.groupBy("date", "parcel_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_bad_sensor").alias("bad"),
        F.count_if("ndvi_invalid").alias("invalid_ndvi"),
    )
    flagged = with_known_flag(per_key, known_keys(register, "parcel_id"), "parcel_id")
    shared = F.col("parcel_id").isNotNull() & F.col("date").isNotNull() & (F.col("n") > 1)
    return flagged.groupBy("date").agg(
        F.sum("n").alias("rows"),
        F.count("parcel_id").alias("parcels"),
        F.sum("bad").alias("bad_sensor_rows"),
        F.sum("invalid_ndvi").alias("invalid_ndvi_rows"),
        F.coalesce(F.sum(F.when(~F.col("known"), F.col("n"))), F.lit(0)).alias("orphan_rows"),
        F.coalesce(F.sum(F.when(shared, F.col("n"))), F.lit(0)).alias("duplicate_key_rows"),
    )


def arrival_volume_by_day(clean: DataFrame) -> DataFrame:
    """Per UTC arrival day: volume, undated rows, parcels, oldest day covered."""
    received = utc_day(F.col("received_at"))
    return (
        clean.select(received.alias("received_day"), "date", "parcel_id")
        .groupBy("received_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("date").isNull()).alias("undated_rows"),
            F.count_distinct("parcel_id").alias("parcels"),
            F.max(F.datediff(F.col("received_day"), F.col("date"))).cast("int").alias("max_lateness_days"),
        )
    )


def readings_per_parcel_topk(clean: DataFrame, k: int = 20) -> DataFrame:
    """The k parcels with the most readings and their share of all readings."""
    total = clean.agg(F.count(F.lit(1))).scalar()
    counts = clean.filter(F.col("parcel_id").isNotNull()).groupBy("parcel_id").agg(F.count(F.lit(1)).alias("rows"))
    top = global_top_k(counts, [F.col("rows").desc(), F.col("parcel_id").asc()], k)
    return top.select("rank", "parcel_id", "rows", (F.col("rows") / total).alias("share"))


def approx_parcels_per_day(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting parcels per reading day (HyperLogLog++)."""
    keyed = clean.filter(F.col("date").isNotNull() & F.col("parcel_id").isNotNull())
    return keyed.groupBy("date").agg(F.approx_count_distinct("parcel_id", rsd).cast("long").alias("approx_parcels"))


# ---------------------------------------------------------------- queries over raw tables


def _clean(spark: SparkSession, tables_dir: str) -> tuple[ParcelTables, DataFrame]:
    tables = ParcelTables(spark, tables_dir)
    return tables, clean_readings(tables.readings())


def run_date_parse_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_parse_coverage(_clean(spark, tables_dir)[1])


def run_status_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_census(_clean(spark, tables_dir)[1])


def run_violations_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return violations_by_status(_clean(spark, tables_dir)[1])


def run_duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_profile(_clean(spark, tables_dir)[1])


def run_exact_repeat_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_repeat_profile(ParcelTables(spark, tables_dir).readings())


def run_orphan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, clean = _clean(spark, tables_dir)
    return orphan_readings(clean, clean_metadata(tables.metadata()))


def run_silent_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, clean = _clean(spark, tables_dir)
    return silent_parcels(clean, clean_metadata(tables.metadata()))


def run_slash_date_ambiguity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slash_date_ambiguity(_clean(spark, tables_dir)[1])


def run_late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrival_profile(_clean(spark, tables_dir)[1])


def run_daily_quality_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, clean = _clean(spark, tables_dir)
    return daily_quality_monitor(clean, clean_metadata(tables.metadata()))


def run_arrival_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrival_volume_by_day(_clean(spark, tables_dir)[1])


def run_readings_per_parcel_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings_per_parcel_topk(_clean(spark, tables_dir)[1])


def run_approx_parcels_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_parcels_per_day(_clean(spark, tables_dir)[1])



def run_reading_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, clean = _clean(spark, tables_dir)
    require_unique_keys(tables.metadata())
    register = clean_metadata(tables.metadata())
    return reading_reconciliation(clean, register, panel_from(daily_readings(clean), register, bounds=calendar_bounds(clean, "date")))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same reports over the raw tables; the tests
# compare each report with its statement.

_CLEAN = f"WITH clean AS ({CLEAN_READINGS_SQL}), meta AS ({CLEAN_METADATA_SQL}),\n" \
    "known AS (SELECT DISTINCT parcel_id FROM meta WHERE parcel_id IS NOT NULL AND parcel_id <> '')\n"

DATE_PARSE_COVERAGE_SQL = _CLEAN + r"""
SELECT shape, count(*) AS rows, count(date) AS parsed_rows FROM (
  SELECT date, CASE
    WHEN regexp_full_match(date_raw, '\d{4}-\d{2}-\d{2}') THEN 'iso'
    WHEN regexp_full_match(date_raw, '\d{1,2}/\d{1,2}/\d{4}') THEN 'slash'
    WHEN regexp_full_match(date_raw, '\d{1,2}-[A-Za-z]{3}-\d{4}') THEN 'month_name'
    ELSE 'other' END AS shape
  FROM clean) GROUP BY shape
"""

STATUS_CENSUS_SQL = _CLEAN + """
SELECT sensor_status_raw, sensor_status, count(*) AS rows FROM clean GROUP BY ALL
"""

VIOLATIONS_BY_STATUS_SQL = _CLEAN + """
SELECT sensor_status, count(*) AS rows,
  count(*) FILTER (WHERE ndvi_invalid) AS invalid_ndvi_rows,
  count(*) FILTER (WHERE temperature_invalid) AS invalid_temperature_rows,
  count(*) FILTER (WHERE rainfall_invalid) AS invalid_rainfall_rows
FROM clean GROUP BY sensor_status
"""

DUPLICATE_PROFILE_SQL = _CLEAN + """
SELECT count(*) AS duplicate_groups, coalesce(sum(n), 0)::BIGINT AS rows_in_groups,
  (coalesce(sum(n), 0) - count(*))::BIGINT AS extra_rows
FROM (SELECT parcel_id, date, count(*) AS n FROM clean
      WHERE parcel_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
"""

EXACT_REPEAT_PROFILE_SQL = """
SELECT coalesce(sum(n), 0)::BIGINT AS input_rows, count(*) AS distinct_rows,
  count(*) FILTER (WHERE n > 1) AS repeated_groups, (coalesce(sum(n), 0) - count(*))::BIGINT AS extra_rows
FROM (SELECT count(*) AS n FROM parcel_readings
      GROUP BY parcel_id, date, ndvi_value, temperature_c, rainfall_mm, sensor_status, received_at)
"""

ORPHAN_READINGS_SQL = _CLEAN + """
SELECT parcel_id, count(*) AS rows, count(date) AS dated_rows FROM clean
WHERE parcel_id IS NULL OR parcel_id NOT IN (SELECT parcel_id FROM known)
GROUP BY parcel_id
"""

SILENT_PARCELS_SQL = _CLEAN + """
SELECT DISTINCT parcel_id FROM meta
WHERE parcel_id IS NOT NULL AND parcel_id NOT IN (SELECT parcel_id FROM clean WHERE parcel_id IS NOT NULL)
"""

UNPLACED_READINGS_SQL = _CLEAN + """
SELECT parcel_id, date_raw, date, sensor_status_raw, received_at,
  CASE WHEN date IS NULL THEN 'no_date' ELSE 'unknown_parcel' END AS reason
FROM clean
WHERE date IS NULL OR parcel_id IS NULL OR parcel_id NOT IN (SELECT parcel_id FROM known)
"""

RECONCILIATION_SQL = _CLEAN + f"""
SELECT count(*) AS reading_rows,
  (SELECT coalesce(sum(source_rows), 0)::BIGINT FROM ({PANEL_SQL})) AS placed_rows,
  count(*) FILTER (WHERE date IS NULL) AS undated_rows,
  count(*) FILTER (WHERE date IS NOT NULL AND (parcel_id IS NULL OR parcel_id NOT IN (SELECT parcel_id FROM known)))
    AS orphan_dated_rows
FROM clean
"""

SLASH_DATE_AMBIGUITY_SQL = _CLEAN + r"""
SELECT parcel_id, count(*) AS slash_rows,
  count(*) FILTER (WHERE a <> b AND a BETWEEN 1 AND 12 AND b BETWEEN 1 AND 12) AS ambiguous_rows,
  count(*) FILTER (WHERE try_strptime(date_raw, '%d/%m/%Y') IS NULL AND try_strptime(date_raw, '%m/%d/%Y') IS NOT NULL)
    AS day_first_invalid_rows,
  count(*) FILTER (WHERE try_strptime(date_raw, '%d/%m/%Y') IS NOT NULL AND try_strptime(date_raw, '%m/%d/%Y') IS NULL)
    AS month_first_invalid_rows
FROM (SELECT *, CAST(split_part(date_raw, '/', 1) AS INT) AS a, CAST(split_part(date_raw, '/', 2) AS INT) AS b
      FROM clean WHERE regexp_full_match(date_raw, '\d{1,2}/\d{1,2}/\d{4}'))
GROUP BY parcel_id
"""

LATE_ARRIVAL_PROFILE_SQL = _CLEAN + """
SELECT CAST(CAST(received_at AS DATE) - date AS INTEGER) AS lateness_days, count(*) AS rows,
  count(DISTINCT parcel_id) AS parcels
FROM clean WHERE date IS NOT NULL GROUP BY 1
"""

DAILY_QUALITY_MONITOR_SQL = _CLEAN + """
, per_key AS (
  SELECT date, parcel_id, count(*) AS n, count(*) FILTER (WHERE is_bad_sensor) AS bad,
    count(*) FILTER (WHERE ndvi_invalid) AS inv,
    parcel_id IS NOT NULL AND parcel_id IN (SELECT parcel_id FROM known) AS is_known
  FROM clean GROUP BY date, parcel_id)
SELECT date, sum(n)::BIGINT AS rows, count(parcel_id) AS parcels, sum(bad)::BIGINT AS bad_sensor_rows,
  sum(inv)::BIGINT AS invalid_ndvi_rows,
  coalesce(sum(n) FILTER (WHERE NOT is_known), 0)::BIGINT AS orphan_rows,
  coalesce(sum(n) FILTER (WHERE parcel_id IS NOT NULL AND date IS NOT NULL AND n > 1), 0)::BIGINT AS duplicate_key_rows
FROM per_key GROUP BY date
"""

ARRIVAL_VOLUME_BY_DAY_SQL = _CLEAN + """
SELECT CAST(received_at AS DATE) AS received_day, count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS undated_rows,
  count(DISTINCT parcel_id) AS parcels, CAST(max(CAST(received_at AS DATE) - date) AS INTEGER) AS max_lateness_days
FROM clean GROUP BY 1
"""

READINGS_PER_PARCEL_TOPK_SQL = _CLEAN + """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, parcel_id) AS INTEGER) AS rank, parcel_id, rows,
  rows / (SELECT count(*) FROM clean) AS share
FROM (SELECT parcel_id, count(*) AS rows FROM clean WHERE parcel_id IS NOT NULL GROUP BY parcel_id)
QUALIFY rank <= 20
"""
