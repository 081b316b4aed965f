"""The parcel preset: column names, thresholds and the core plans.

This is the only module that knows the parcel tables' column names and
quality thresholds.  Everything here is lazy and returns DataFrames:

- ``clean_readings`` / ``clean_metadata``: type, normalise and flag raw rows,
  keeping every row.
- ``daily_readings``: one row per (parcel, day) with merged measures.
- ``build_panel``: the complete parcel-by-day panel with gaps marked.
- ``trusted_days``: panel days fit for analysis, with their sowing offset.
- ``crop_summary``: before/after-sowing NDVI per crop.
- ``audit_counts``: one row of data-quality counts.

Order of operations matters and is fixed here: invalid values are nulled
before duplicates are averaged, gaps are filled after the join, and trusted
days are filtered only after the collapse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrigrid.functions.dates import ISO_DATE, READING_DATE_SHAPES, day_offset, parse_by_shape, shape_name
from agrigrid.functions.measures import RangeRule, to_number
from agrigrid.functions.status import Severity, Vocabulary
from agrigrid.functions.text import blank_or_null, fold_lower, fold_upper, strip_spaces
from agrigrid.operators.anchors import SOWING_WINDOWS, compare_windows, window_label
from agrigrid.operators.collapse import collapse
from agrigrid.operators.panel import calendar_bounds, densify
from agrigrid.operators.scalars import scalar_fields
from agrigrid.sources.tables import bind_columns, read_table, table_path

READINGS = "parcel_readings"
METADATA = "parcel_metadata"
UPDATES = "parcel_updates"
THRESHOLDS = "quality_thresholds"
DEPLOYMENTS = "logger_deployments"
LIMITS = "calendar_limits"

READING_COLUMNS = ("parcel_id", "date", "ndvi_value", "temperature_c", "rainfall_mm", "sensor_status")
READING_OPTIONAL = {"received_at": "timestamp"}
METADATA_COLUMNS = ("parcel_id", "mill_id", "crop_type", "sowing_date", "area_hectares")
METADATA_OPTIONAL = {"notes": "string"}
UPDATE_COLUMNS = ("update_id", "parcel_id", "mill_id", "crop_type", "sowing_date", "area_hectares", "updated_at")
THRESHOLD_COLUMNS = ("check_name", "max_percent", "severity")
DEPLOYMENT_COLUMNS = ("deployment_id", "logger_id", "parcel_id", "installed_on", "removed_on")
LIMIT_COLUMNS = ("limit_name", "first_day", "last_day", "severity")

# Physical plausibility ranges of the measures (closed bounds).
NDVI_RANGE = RangeRule(low=0.0, high=1.0)
TEMPERATURE_RANGE = RangeRule(low=-10.0, high=50.0)
RAINFALL_RANGE = RangeRule(low=0.0)
# A parcel area must be strictly positive: zero is invalid.
AREA_RANGE = RangeRule(low=0.0, low_inclusive=False)

# Logger status words: ok and error are kept, anything else (null included)
# becomes unknown.  Severity runs from best to worst.
STATUS_VOCABULARY = Vocabulary(allowed=("ok", "error"), default="unknown")
STATUS_SEVERITY = Severity(order=("ok", "unknown", "error"))
GAP_STATUS = "missing"

CLEAN_READING_COLUMNS = (
    "parcel_id", "date_raw", "date", "ndvi_value", "ndvi_value_raw", "temperature_c", "rainfall_mm",
    "sensor_status_raw", "sensor_status", "is_bad_sensor", "ndvi_invalid", "temperature_invalid",
    "rainfall_invalid", "received_at",
)
DAILY_COLUMNS = (
    "parcel_id", "date", "ndvi_value", "temperature_c", "rainfall_mm", "source_rows", "had_bad_sensor",
    "had_invalid_ndvi", "had_invalid_temperature", "had_invalid_rainfall", "sensor_status", "is_bad_sensor",
    "was_duplicate_key",
)
PANEL_COLUMNS = (
    "parcel_id", "date", "mill_id", "crop_type", "sowing_date", "area_hectares", "ndvi_value",
    "temperature_c", "rainfall_mm", "sensor_status", "is_bad_sensor", "missing_reading", "source_rows",
    "was_duplicate_key", "had_bad_sensor", "had_invalid_ndvi", "had_invalid_temperature",
    "had_invalid_rainfall", "area_invalid",
)
AUDIT_COLUMNS = (
    "reading_rows", "iso_date_rows", "slash_date_rows", "month_name_date_rows", "invalid_ndvi_rows", "invalid_temperature_rows",
    "invalid_rainfall_rows", "unknown_sensor_rows", "metadata_rows", "output_rows", "missing_reading_rows",
)
REGISTER_ATTRIBUTES = ("mill_id", "crop_type", "sowing_date", "area_hectares", "area_invalid")


# ---------------------------------------------------------------- inputs


@dataclass(frozen=True)
class ParcelTables:
    """The raw tables of one dataset, read lazily and bound by column name."""

    spark: SparkSession
    tables_dir: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.tables_dir, name))

    def readings(self) -> DataFrame:
        return bind_columns(self._read(READINGS), READING_COLUMNS, READING_OPTIONAL, READINGS)

    def metadata(self) -> DataFrame:
        return bind_columns(self._read(METADATA), METADATA_COLUMNS, METADATA_OPTIONAL, METADATA)

    def updates(self) -> DataFrame:
        return bind_columns(self._read(UPDATES), UPDATE_COLUMNS, None, UPDATES)

    def thresholds(self) -> DataFrame:
        return bind_columns(self._read(THRESHOLDS), THRESHOLD_COLUMNS, None, THRESHOLDS)

    def deployments(self) -> DataFrame:
        return bind_columns(self._read(DEPLOYMENTS), DEPLOYMENT_COLUMNS, None, DEPLOYMENTS)

    def limits(self) -> DataFrame:
        return bind_columns(self._read(LIMITS), LIMIT_COLUMNS, None, LIMITS)


# ---------------------------------------------------------------- cleaning


def clean_readings(raw: DataFrame) -> DataFrame:
    """Type, normalise and flag raw readings; one output row per input row."""
    ndvi = to_number(F.col("ndvi_value"))
    temperature = to_number(F.col("temperature_c"))
    rainfall = to_number(F.col("rainfall_mm"))
    status = STATUS_VOCABULARY.normalise(F.col("sensor_status"))
    received = F.col("received_at") if "received_at" in raw.columns else F.lit(None).cast("timestamp")
    return raw.select(
        strip_spaces("parcel_id").alias("parcel_id"),
        F.col("date").alias("date_raw"),
        parse_by_shape(F.col("date"), READING_DATE_SHAPES).alias("date"),
        NDVI_RANGE.clean(ndvi).alias("ndvi_value"),
        ndvi.alias("ndvi_value_raw"),
        TEMPERATURE_RANGE.clean(temperature).alias("temperature_c"),
        RAINFALL_RANGE.clean(rainfall).alias("rainfall_mm"),
        F.col("sensor_status").alias("sensor_status_raw"),
        status.alias("sensor_status"),
        (status != F.lit("ok")).alias("is_bad_sensor"),
        NDVI_RANGE.invalid(ndvi).alias("ndvi_invalid"),
        TEMPERATURE_RANGE.invalid(temperature).alias("temperature_invalid"),
        RAINFALL_RANGE.invalid(rainfall).alias("rainfall_invalid"),
        received.cast("timestamp").alias("received_at"),
    )


def clean_register(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean register-shaped rows (the register itself or its change log).

    ``extra`` columns are passed through unchanged after the cleaned ones.
    """
    area = to_number(F.col("area_hectares"))
    sowing = F.when(ISO_DATE.matches(F.col("sowing_date")), ISO_DATE.parse(F.col("sowing_date")))
    return raw.select(
        strip_spaces("parcel_id").alias("parcel_id"),
        fold_upper("mill_id").alias("mill_id"),
        fold_lower("crop_type").alias("crop_type"),
        sowing.alias("sowing_date"),
        AREA_RANGE.clean(area).alias("area_hectares"),
        AREA_RANGE.invalid(area).alias("area_invalid"),
        *[F.col(c) for c in extra],
    )


def clean_metadata(raw: DataFrame) -> DataFrame:
    """Clean the parcel register; one output row per register row, notes kept."""
    if "notes" not in raw.columns:
        raw = raw.withColumn("notes", F.lit(None).cast("string"))
    return clean_register(raw, extra=("notes",))


# ---------------------------------------------------------------- register keys


class RegisterKeyError(ValueError):
    """The register has null, empty or repeated parcel keys."""


def register_key_check(raw_register: DataFrame) -> DataFrame:
    """Trimmed register keys that are null, empty or held by several rows."""
    keys = raw_register.select(strip_spaces("parcel_id").alias("parcel_id"))
    counts = keys.groupBy("parcel_id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(blank_or_null("parcel_id") | (F.col("rows") > 1))


def require_unique_keys(raw_register: DataFrame) -> None:
    """Raise ``RegisterKeyError`` when the register's keys are unusable."""
    bad = register_key_check(raw_register)
    if not bad.isEmpty():
        sample = [tuple(r) for r in bad.limit(5).collect()]
        raise RegisterKeyError(f"register keys are null, empty or repeated, e.g. {sample}")


# ---------------------------------------------------------------- daily rows


def daily_readings(clean: DataFrame, counts: dict[str, Column] | None = None) -> DataFrame:
    """One row per (parcel_id, date); null keys are groups of their own.

    ``counts`` adds, by name, how many of a day's readings meet a condition.

    Values from bad sensors are averaged too (invalid ones are already null);
    the day's status is the worst reported one.
    """
    merged = collapse(
        clean,
        keys=("parcel_id", "date"),
        means=("ndvi_value", "temperature_c", "rainfall_mm"),
        worst={"sensor_status": STATUS_SEVERITY},
        any_flags={
            "had_bad_sensor": "is_bad_sensor",
            "had_invalid_ndvi": "ndvi_invalid",
            "had_invalid_temperature": "temperature_invalid",
            "had_invalid_rainfall": "rainfall_invalid",
        },
        counts=counts,
    )
    return merged.select(
        *DAILY_COLUMNS[:-2],
        (F.col("sensor_status") != F.lit("ok")).alias("is_bad_sensor"),
        (F.col("source_rows") > F.lit(1)).alias("was_duplicate_key"),
        *(counts or {}),
    )


# ---------------------------------------------------------------- panel


def panel_from(daily: DataFrame, register: DataFrame, bounds: tuple[Column, Column] | None = None,
               partitions: int | None = None, days: Column | None = None, ordered: bool = False) -> DataFrame:
    """Complete panel: every register row on every calendar day.

    The calendar spans the earliest to the latest non-null reading date of
    ``daily`` (unknown parcels included) unless ``bounds`` is given; ``days``
    (an array column) restricts the panel to those days only. ``ordered``
    sorts the rows by parcel and day through all partitions.
    """
    dim = register.select("parcel_id", *REGISTER_ATTRIBUTES)
    false = F.lit(False)
    dense = densify(
        daily.filter(F.col("parcel_id").isNotNull() & F.col("date").isNotNull()),
        dim,
        entity="parcel_id",
        day="date",
        bounds=bounds if bounds is not None or days is not None else _daily_bounds(daily),
        partitions=partitions,
        days=days,
        ordered=ordered,
        fills={
            "source_rows": F.lit(0).cast("long"),
            "sensor_status": F.lit(GAP_STATUS),
            "is_bad_sensor": false,
            "was_duplicate_key": false,
            "had_bad_sensor": false,
            "had_invalid_ndvi": false,
            "had_invalid_temperature": false,
            "had_invalid_rainfall": false,
        },
    )
    return dense.select(
        "parcel_id", "date", "mill_id", "crop_type", "sowing_date", "area_hectares", "ndvi_value",
        "temperature_c", "rainfall_mm", "sensor_status", "is_bad_sensor",
        (~F.col("__matched")).alias("missing_reading"),
        F.col("source_rows").cast("int").alias("source_rows"),
        "was_duplicate_key", "had_bad_sensor", "had_invalid_ndvi", "had_invalid_temperature",
        "had_invalid_rainfall", "area_invalid",
    )


def _daily_bounds(daily: DataFrame) -> tuple[Column, Column]:
    return calendar_bounds(daily, "date")


def observed_days(daily: DataFrame, register: DataFrame) -> DataFrame:
    """The panel's rows that have a reading, without building the grid of all days.

    Analyses of trusted or faulty days need no others: a gap is neither.
    """
    known = daily.filter(F.col("parcel_id").isNotNull() & F.col("date").isNotNull())
    return known.join(register.select("parcel_id", *REGISTER_ATTRIBUTES), "parcel_id").select(
        *(
            F.lit(False).alias(c) if c == "missing_reading" else F.col(c).cast("int").alias(c) if c == "source_rows" else F.col(c)
            for c in PANEL_COLUMNS
        )
    )


def build_observed_days(tables: ParcelTables) -> DataFrame:
    """``observed_days`` of the raw tables; refuses the same registers as ``build_panel``."""
    raw_register = tables.metadata()
    require_unique_keys(raw_register)
    return observed_days(daily_readings(clean_readings(tables.readings())), clean_metadata(raw_register))


def build_panel(tables: ParcelTables, ordered: bool = False) -> DataFrame:
    """The panel of the batch job, built lazily from the raw tables.

    Like the job, it refuses a register whose keys are null, empty or
    repeated (``RegisterKeyError``): such a register has no panel.
    """
    raw_register = tables.metadata()
    require_unique_keys(raw_register)
    clean = clean_readings(tables.readings())
    # The readings have the same first and last day as their daily rows, and need no grouping to tell.
    return panel_from(daily_readings(clean), clean_metadata(raw_register), bounds=_daily_bounds(clean), ordered=ordered)


# ---------------------------------------------------------------- analysis


def run_clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw reading, typed, normalised and flagged."""
    return clean_readings(ParcelTables(spark, tables_dir).readings())


def run_clean_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every register row, typed and normalised."""
    return clean_metadata(ParcelTables(spark, tables_dir).metadata())


def run_collapse_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One merged row per parcel and reading day."""
    return daily_readings(clean_readings(ParcelTables(spark, tables_dir).readings()))


def run_crop_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean NDVI per crop before and from sowing, with contributing parcels
    (the summary alone, nothing written)."""
    return crop_summary(build_observed_days(ParcelTables(spark, tables_dir)))


def trusted_days(panel: DataFrame) -> DataFrame:
    """Panel days with status ok and a valid NDVI, with their sowing offset and
    analysis window (before: -30..-1, after: 0..30, else null)."""
    offset = day_offset(F.col("date"), F.col("sowing_date"))
    return panel.filter((F.col("sensor_status") == F.lit("ok")) & F.col("ndvi_value").isNotNull()).select(
        "parcel_id", "date", "crop_type", "mill_id", "ndvi_value",
        offset.cast("int").alias("days_from_sowing"),
        window_label(offset, SOWING_WINDOWS).alias("window"),
    )


def window_summary(trusted: DataFrame, by: str) -> DataFrame:
    """Pooled before/after mean NDVI and contributing parcels per ``by`` value."""
    summary = compare_windows(trusted, by=(by,), entity="parcel_id", value="ndvi_value")
    return summary.select(
        by,
        F.col("mean_ndvi_value_before").alias("mean_ndvi_before"),
        F.col("mean_ndvi_value_after").alias("mean_ndvi_after"),
        "n_parcels",
    )


def crop_summary(panel: DataFrame) -> DataFrame:
    return window_summary(trusted_days(panel), "crop_type")


# ---------------------------------------------------------------- audit


def audit_tests() -> dict[str, Column]:
    """What the audit counts in clean readings, besides all of them."""
    shape = shape_name(F.col("date_raw"))
    return {
        "iso_date_rows": shape == F.lit("iso"),
        "slash_date_rows": shape == F.lit("slash"),
        "month_name_date_rows": shape == F.lit("month_name"),
        "invalid_ndvi_rows": F.col("ndvi_invalid"),
        "invalid_temperature_rows": F.col("temperature_invalid"),
        "invalid_rainfall_rows": F.col("rainfall_invalid"),
        "unknown_sensor_rows": F.col("sensor_status") == F.lit("unknown"),
    }


def daily_audit(daily: DataFrame) -> DataFrame:
    """One row of reading counts, from daily rows that carry the counts of ``audit_tests``."""
    sums = {"reading_rows": "source_rows"} | {name: name for name in audit_tests()}
    return daily.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for name, c in sums.items()))


def audit_counts(readings: DataFrame, register: DataFrame, panel: DataFrame) -> DataFrame:
    """The one-row audit: the reading counts of ``daily_audit``, register rows, panel rows and gaps.

    The register and panel counts are scalar subqueries attached to the
    reading counts, so the three global aggregates run without a join.
    """
    register_rows = scalar_fields(register.agg(F.count(F.lit(1)).alias("rows")))["rows"]
    pan = scalar_fields(panel.agg(F.count(F.lit(1)).alias("rows"), F.count_if("missing_reading").alias("gaps")))
    return readings.select(
        "*",
        register_rows.alias("metadata_rows"),
        pan["rows"].alias("output_rows"),
        pan["gaps"].alias("missing_reading_rows"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating the same results directly over the raw tables (each
# registered as a view under its table name).  The tests compare the Spark
# plans above with these statements.

def clean_readings_sql(source: str = "parcel_readings") -> str:
    """Clean readings over ``source`` (a table name or a parenthesised query)."""
    return r"""
SELECT
  trim(parcel_id, ' ') AS parcel_id,
  date AS date_raw,
  CAST(CASE
    WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(date, '%Y-%m-%d')
    WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y')
    WHEN regexp_full_match(date, '\d{1,2}-[A-Za-z]{3}-\d{4}') THEN try_strptime(date, '%d-%b-%Y')
  END AS DATE) AS date,
  CASE WHEN isfinite(n) AND n BETWEEN 0 AND 1 THEN n END AS ndvi_value,
  n AS ndvi_value_raw,
  CASE WHEN isfinite(t) AND t BETWEEN -10 AND 50 THEN t END AS temperature_c,
  CASE WHEN isfinite(r) AND r >= 0 THEN r END AS rainfall_mm,
  sensor_status AS sensor_status_raw,
  CASE WHEN lower(trim(sensor_status, ' ')) IN ('ok', 'error') THEN lower(trim(sensor_status, ' ')) ELSE 'unknown' END AS sensor_status,
  coalesce(lower(trim(sensor_status, ' ')) <> 'ok', true) AS is_bad_sensor,
  NOT coalesce(isfinite(n) AND n BETWEEN 0 AND 1, false) AS ndvi_invalid,
  NOT coalesce(isfinite(t) AND t BETWEEN -10 AND 50, false) AS temperature_invalid,
  NOT coalesce(isfinite(r) AND r >= 0, false) AS rainfall_invalid,
  received_at
FROM (
  SELECT *, try_cast(ndvi_value AS DOUBLE) AS n, try_cast(temperature_c AS DOUBLE) AS t,
         try_cast(rainfall_mm AS DOUBLE) AS r
  FROM """ + source + """
)
"""


CLEAN_READINGS_SQL = clean_readings_sql()

CLEAN_METADATA_SQL = r"""
SELECT
  trim(parcel_id, ' ') AS parcel_id,
  upper(trim(mill_id, ' ')) AS mill_id,
  lower(trim(crop_type, ' ')) AS crop_type,
  CASE WHEN regexp_full_match(sowing_date, '\d{4}-\d{2}-\d{2}')
       THEN CAST(try_strptime(sowing_date, '%Y-%m-%d') AS DATE) END AS sowing_date,
  CASE WHEN isfinite(a) AND a > 0 THEN a END AS area_hectares,
  NOT coalesce(isfinite(a) AND a > 0, false) AS area_invalid,
  notes
FROM (SELECT *, try_cast(area_hectares AS DOUBLE) AS a FROM parcel_metadata)
"""


def daily_readings_sql(source: str = "parcel_readings") -> str:
    return f"""
SELECT parcel_id, date,
  avg(ndvi_value) AS ndvi_value, avg(temperature_c) AS temperature_c, avg(rainfall_mm) AS rainfall_mm,
  count(*) AS source_rows,
  bool_or(is_bad_sensor) AS had_bad_sensor, bool_or(ndvi_invalid) AS had_invalid_ndvi,
  bool_or(temperature_invalid) AS had_invalid_temperature, bool_or(rainfall_invalid) AS had_invalid_rainfall,
  CASE max(CASE sensor_status WHEN 'error' THEN 3 WHEN 'unknown' THEN 2 ELSE 1 END)
    WHEN 3 THEN 'error' WHEN 2 THEN 'unknown' ELSE 'ok' END AS sensor_status,
  max(CASE sensor_status WHEN 'ok' THEN 0 ELSE 1 END) = 1 AS is_bad_sensor,
  count(*) > 1 AS was_duplicate_key
FROM ({clean_readings_sql(source)}) AS clean
GROUP BY parcel_id, date
"""


DAILY_READINGS_SQL = daily_readings_sql()


def panel_sql(source: str = "parcel_readings", register_sql: str = CLEAN_METADATA_SQL) -> str:
    return f"""
WITH daily AS ({daily_readings_sql(source)}),
meta AS ({register_sql}),
bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM daily),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds WHERE lo IS NOT NULL)
SELECT m.parcel_id, c.date, m.mill_id, m.crop_type, m.sowing_date, m.area_hectares,
  d.ndvi_value, d.temperature_c, d.rainfall_mm,
  coalesce(d.sensor_status, 'missing') AS sensor_status,
  coalesce(d.is_bad_sensor, false) AS is_bad_sensor,
  d.source_rows IS NULL AS missing_reading,
  CAST(coalesce(d.source_rows, 0) AS INTEGER) AS source_rows,
  coalesce(d.was_duplicate_key, false) AS was_duplicate_key,
  coalesce(d.had_bad_sensor, false) AS had_bad_sensor,
  coalesce(d.had_invalid_ndvi, false) AS had_invalid_ndvi,
  coalesce(d.had_invalid_temperature, false) AS had_invalid_temperature,
  coalesce(d.had_invalid_rainfall, false) AS had_invalid_rainfall,
  m.area_invalid
FROM meta m CROSS JOIN cal c
LEFT JOIN daily d ON d.parcel_id = m.parcel_id AND d.date = c.date
"""


PANEL_SQL = panel_sql()


def trusted_days_sql(panel: str = "") -> str:
    return f"""
SELECT parcel_id, date, crop_type, mill_id, ndvi_value,
  CAST(date - sowing_date AS INTEGER) AS days_from_sowing,
  CASE WHEN date - sowing_date BETWEEN -30 AND -1 THEN 'before'
       WHEN date - sowing_date BETWEEN 0 AND 30 THEN 'after' END AS "window"
FROM ({panel or PANEL_SQL}) AS panel
WHERE sensor_status = 'ok' AND ndvi_value IS NOT NULL
"""


TRUSTED_DAYS_SQL = trusted_days_sql()


def crop_summary_sql(panel: str = "") -> str:
    return f"""
SELECT crop_type,
  avg(CASE WHEN "window" = 'before' THEN ndvi_value END) AS mean_ndvi_before,
  avg(CASE WHEN "window" = 'after' THEN ndvi_value END) AS mean_ndvi_after,
  CAST(count(DISTINCT CASE WHEN "window" IS NOT NULL THEN parcel_id END) AS INTEGER) AS n_parcels
FROM ({trusted_days_sql(panel)}) AS trusted
GROUP BY crop_type
"""


CROP_SUMMARY_SQL = crop_summary_sql()

AUDIT_SQL = f"""
SELECT
  (SELECT count(*) FROM parcel_readings) AS reading_rows,
  (SELECT count(*) FROM parcel_readings WHERE regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')) AS iso_date_rows,
  (SELECT count(*) FROM parcel_readings WHERE regexp_full_match(date, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}')) AS slash_date_rows,
  (SELECT count(*) FROM parcel_readings WHERE regexp_full_match(date, '\\d{{1,2}}-[A-Za-z]{{3}}-\\d{{4}}')) AS month_name_date_rows,
  (SELECT count(*) FROM ({CLEAN_READINGS_SQL}) WHERE ndvi_invalid) AS invalid_ndvi_rows,
  (SELECT count(*) FROM ({CLEAN_READINGS_SQL}) WHERE temperature_invalid) AS invalid_temperature_rows,
  (SELECT count(*) FROM ({CLEAN_READINGS_SQL}) WHERE rainfall_invalid) AS invalid_rainfall_rows,
  (SELECT count(*) FROM ({CLEAN_READINGS_SQL}) WHERE sensor_status = 'unknown') AS unknown_sensor_rows,
  (SELECT count(*) FROM parcel_metadata) AS metadata_rows,
  (SELECT count(*) FROM ({PANEL_SQL})) AS output_rows,
  (SELECT count(*) FROM ({PANEL_SQL}) WHERE missing_reading) AS missing_reading_rows
"""
