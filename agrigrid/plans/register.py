"""The parcel register and its change log.

The change log is merged by picking, per parcel, the update with the largest
``(updated_at, update_id)``: a ``max`` over a struct, which Spark aggregates
partially, so a parcel with many changes costs one partial row per task.  The
merge is a full outer join of two tables that hold one row per parcel, so it
is idempotent: applying the same log again gives the same register.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrigrid.functions.text import blank_or_null
from agrigrid.operators.spread import spread_join
from agrigrid.plans.parcels import (
    CLEAN_METADATA_SQL,
    CLEAN_READINGS_SQL,
    REGISTER_ATTRIBUTES,
    ParcelTables,
    clean_metadata,
    clean_readings,
    clean_register,
    panel_sql,
    require_unique_keys,
)

VERSIONED = ("mill_id", "crop_type", "sowing_date", "area_hectares")
APPLIED_COLUMNS = ("parcel_id", *REGISTER_ATTRIBUTES, "last_updated_at")
#: The register versions that the drift report compares unless told otherwise.
DRIFT_FROM, DRIFT_TO = datetime(2026, 3, 1, tzinfo=timezone.utc), datetime(2026, 12, 1, tzinfo=timezone.utc)


def clean_updates(raw_updates: DataFrame) -> DataFrame:
    """Clean change-log rows like register rows; blank keys are dropped."""
    cleaned = clean_register(raw_updates, extra=("update_id", "updated_at"))
    return cleaned.filter(~blank_or_null("parcel_id"))


def latest_updates(updates: DataFrame) -> DataFrame:
    """The newest update per parcel (latest ``updated_at``, then ``update_id``)."""
    newest = F.max(F.struct("updated_at", "update_id", *REGISTER_ATTRIBUTES)).alias("u")
    return updates.groupBy("parcel_id").agg(newest).select(
        "parcel_id", *[F.col(f"u.{c}").alias(c) for c in REGISTER_ATTRIBUTES], F.col("u.updated_at").alias("updated_at")
    )


def apply_updates(register: DataFrame, updates: DataFrame) -> DataFrame:
    """Register after the change log: the newest update replaces a parcel's
    whole record (nulls included); unknown parcels are inserted."""
    r = register.select("parcel_id", *REGISTER_ATTRIBUTES).alias("r")
    u = latest_updates(updates).alias("u")
    joined = r.join(u, F.col("r.parcel_id") == F.col("u.parcel_id"), "full")
    has_update = F.col("u.parcel_id").isNotNull()
    return joined.select(
        F.coalesce(F.col("u.parcel_id"), F.col("r.parcel_id")).alias("parcel_id"),
        *[F.when(has_update, F.col(f"u.{c}")).otherwise(F.col(f"r.{c}")).alias(c) for c in REGISTER_ATTRIBUTES],
        F.col("u.updated_at").alias("last_updated_at"),
    )


def _differs(a: str, b: str) -> Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def register_history(register: DataFrame, updates: DataFrame) -> DataFrame:
    """Versions of each parcel's record with validity intervals.

    The register record (valid from null) comes first, then every update in
    ``(updated_at, update_id)`` order that changes a versioned field.  An
    update equal to its predecessor starts no version; since such an update
    equals the version before, comparing with the immediately preceding row
    is the same as comparing with the last kept version.
    """
    base = register.select("parcel_id", *VERSIONED, F.lit(None).cast("timestamp").alias("valid_from"),
                           F.lit(None).cast("long").alias("update_id"))
    changes = updates.select("parcel_id", *VERSIONED, F.col("updated_at").alias("valid_from"), "update_id")
    rows = base.unionByName(changes)
    order = Window.partitionBy("parcel_id").orderBy(F.col("valid_from").asc_nulls_first(), F.col("update_id").asc_nulls_first())
    prev = rows.select("*", *[F.lag(c).over(order).alias(f"_prev_{c}") for c in VERSIONED],
                       F.row_number().over(order).alias("_pos"))
    changed = F.lit(False)
    for c in VERSIONED:
        changed = changed | _differs(c, f"_prev_{c}")
    kept = prev.filter((F.col("_pos") == 1) | changed)
    order_kept = Window.partitionBy("parcel_id").orderBy(F.col("valid_from").asc_nulls_first(), F.col("update_id").asc_nulls_first())
    nxt = F.lead("valid_from").over(order_kept)
    return kept.select("parcel_id", *VERSIONED, "valid_from", nxt.alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def readings_with_record(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Every reading with the register record that was in force when it arrived, and ``in_register``: whether there was one.

    Readings of parcels that were never registered, or only later, have nulls.
    A parcel may hold any share of the readings.
    """
    readings = clean.select("parcel_id", "date", "ndvi_value", "sensor_status", "received_at")
    records = history.select("parcel_id", F.lit(True).alias("found"), *VERSIONED, "valid_from", "valid_to")
    arrived = F.col("received_at")
    in_force = (F.col("valid_from").isNull() | (F.col("valid_from") <= arrived)) & (F.col("valid_to").isNull() | (F.col("valid_to") > arrived))
    return spread_join(readings, records, ["parcel_id"], "left", in_force).select(
        *readings.columns, F.col("found").isNotNull().alias("in_register"), *VERSIONED, "valid_from"
    )


def register_drift(history: DataFrame, old: datetime, new: datetime) -> DataFrame:
    """One row per parcel whose record at ``old`` differs from that at ``new``: added, vanished or changed."""

    def version(at: datetime, name: str) -> DataFrame:
        started = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(at))
        lasts = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))
        return history.where(started & lasts).select(
            "parcel_id", F.lit(True).alias(f"in_{name}"), *(F.col(c).alias(f"{name}_{c}") for c in VERSIONED)
        )

    both = version(old, "old").join(version(new, "new"), "parcel_id", "full")
    fields = F.concat_ws(",", *(F.when(_differs(f"old_{c}", f"new_{c}"), F.lit(c)) for c in VERSIONED))
    change = F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "vanished").when(fields != "", "changed")
    return both.withColumn("change", change).where("change is not null").select(
        "parcel_id",
        "change",
        F.when(F.col("change") == "changed", fields).alias("changed_fields"),
        *(f"{name}_{c}" for c in VERSIONED for name in ("old", "new")),
    )


def update_effects(register: DataFrame, applied: DataFrame) -> DataFrame:
    """Parcels whose field changed, per field, and parcels inserted."""
    r = register.select("parcel_id", *VERSIONED).alias("r")
    a = applied.select("parcel_id", *VERSIONED).alias("a")
    joined = a.join(r, F.col("a.parcel_id") == F.col("r.parcel_id"), "left")
    in_both = F.col("r.parcel_id").isNotNull()
    counts = joined.agg(
        *[F.count_if(in_both & ~F.col(f"a.{c}").eqNullSafe(F.col(f"r.{c}"))).alias(c) for c in VERSIONED],
        F.count_if(~in_both).alias("inserted"),
    )
    fields = (*VERSIONED, "inserted")
    stack = ", ".join(f"'{f}', {f}" for f in fields)
    return counts.selectExpr(f"stack({len(fields)}, {stack}) AS (field, parcels_changed)")


# ---------------------------------------------------------------- queries over raw tables


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[ParcelTables, DataFrame, DataFrame]:
    tables = ParcelTables(spark, tables_dir)
    raw_register = tables.metadata()
    require_unique_keys(raw_register)
    return tables, clean_metadata(raw_register), clean_updates(tables.updates())


def run_register_update_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, register, updates = _inputs(spark, tables_dir)
    return update_effects(register, apply_updates(register, updates))


def run_register_drift_between_versions(
    spark: SparkSession, tables_dir: str, old: datetime = DRIFT_FROM, new: datetime = DRIFT_TO
) -> DataFrame:
    """What differs between the register as it stood at two times."""
    _, register, updates = _inputs(spark, tables_dir)
    return register_drift(register_history(register, updates), old, new)


def run_readings_with_register_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings beside the register of their time; refuses a register with null, empty or repeated keys."""
    tables, register, updates = _inputs(spark, tables_dir)
    return readings_with_record(clean_readings(tables.readings()), register_history(register, updates))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the register merge, its history and its effects.

CLEAN_UPDATES_SQL = r"""
SELECT trim(parcel_id, ' ') AS parcel_id, upper(trim(mill_id, ' ')) AS mill_id, lower(trim(crop_type, ' ')) AS crop_type,
  CASE WHEN regexp_full_match(sowing_date, '\d{4}-\d{2}-\d{2}')
       THEN CAST(try_strptime(sowing_date, '%Y-%m-%d') AS DATE) END AS sowing_date,
  CASE WHEN isfinite(a) AND a > 0 THEN a END AS area_hectares,
  NOT coalesce(isfinite(a) AND a > 0, false) AS area_invalid,
  update_id, updated_at
FROM (SELECT *, try_cast(area_hectares AS DOUBLE) AS a FROM parcel_updates)
WHERE trim(parcel_id, ' ') IS NOT NULL AND trim(parcel_id, ' ') <> ''
"""

REGISTER_APPLY_UPDATES_SQL = f"""
WITH meta AS ({CLEAN_METADATA_SQL}),
latest AS (SELECT * FROM ({CLEAN_UPDATES_SQL})
           QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY updated_at DESC, update_id DESC) = 1)
SELECT coalesce(l.parcel_id, m.parcel_id) AS parcel_id,
  CASE WHEN l.parcel_id IS NOT NULL THEN l.mill_id ELSE m.mill_id END AS mill_id,
  CASE WHEN l.parcel_id IS NOT NULL THEN l.crop_type ELSE m.crop_type END AS crop_type,
  CASE WHEN l.parcel_id IS NOT NULL THEN l.sowing_date ELSE m.sowing_date END AS sowing_date,
  CASE WHEN l.parcel_id IS NOT NULL THEN l.area_hectares ELSE m.area_hectares END AS area_hectares,
  CASE WHEN l.parcel_id IS NOT NULL THEN l.area_invalid ELSE m.area_invalid END AS area_invalid,
  l.updated_at AS last_updated_at
FROM meta m FULL JOIN latest l ON m.parcel_id = l.parcel_id
"""

REGISTER_HISTORY_SQL = f"""
WITH rows AS (
  SELECT parcel_id, mill_id, crop_type, sowing_date, area_hectares, CAST(NULL AS TIMESTAMPTZ) AS valid_from,
    CAST(NULL AS BIGINT) AS update_id FROM ({CLEAN_METADATA_SQL})
  UNION ALL
  SELECT parcel_id, mill_id, crop_type, sowing_date, area_hectares, updated_at, update_id FROM ({CLEAN_UPDATES_SQL})),
marked AS (
  SELECT *, row_number() OVER w AS pos,
    (mill_id IS DISTINCT FROM lag(mill_id) OVER w) OR (crop_type IS DISTINCT FROM lag(crop_type) OVER w)
    OR (sowing_date IS DISTINCT FROM lag(sowing_date) OVER w)
    OR (area_hectares IS DISTINCT FROM lag(area_hectares) OVER w) AS changed
  FROM rows WINDOW w AS (PARTITION BY parcel_id ORDER BY valid_from NULLS FIRST, update_id NULLS FIRST)),
kept AS (SELECT * FROM marked WHERE pos = 1 OR changed)
SELECT parcel_id, mill_id, crop_type, sowing_date, area_hectares, valid_from,
  lead(valid_from) OVER (PARTITION BY parcel_id ORDER BY valid_from NULLS FIRST, update_id NULLS FIRST) AS valid_to,
  lead(valid_from) OVER (PARTITION BY parcel_id ORDER BY valid_from NULLS FIRST, update_id NULLS FIRST) IS NULL AS is_current
FROM kept
"""

READINGS_WITH_RECORD_SQL = f"""
SELECT c.parcel_id, c.date, c.ndvi_value, c.sensor_status, c.received_at, h.parcel_id IS NOT NULL AS in_register,
  h.mill_id, h.crop_type, h.sowing_date, h.area_hectares, h.valid_from
FROM ({CLEAN_READINGS_SQL}) c LEFT JOIN ({REGISTER_HISTORY_SQL}) h
  ON c.parcel_id = h.parcel_id AND coalesce(h.valid_from <= c.received_at, true) AND coalesce(h.valid_to > c.received_at, true)
"""

REGISTER_DRIFT_SQL = f"""
WITH history AS ({REGISTER_HISTORY_SQL}),
o AS (SELECT * FROM history WHERE coalesce(valid_from <= TIMESTAMPTZ '2026-03-01 00:00:00+00', true)
        AND coalesce(valid_to > TIMESTAMPTZ '2026-03-01 00:00:00+00', true)),
n AS (SELECT * FROM history WHERE coalesce(valid_from <= TIMESTAMPTZ '2026-12-01 00:00:00+00', true)
        AND coalesce(valid_to > TIMESTAMPTZ '2026-12-01 00:00:00+00', true)),
j AS (SELECT coalesce(o.parcel_id, n.parcel_id) AS parcel_id,
        CASE WHEN o.parcel_id IS NULL THEN 'added' WHEN n.parcel_id IS NULL THEN 'vanished' ELSE 'changed' END AS change,
        concat_ws(',', CASE WHEN o.mill_id IS DISTINCT FROM n.mill_id THEN 'mill_id' END,
          CASE WHEN o.crop_type IS DISTINCT FROM n.crop_type THEN 'crop_type' END,
          CASE WHEN o.sowing_date IS DISTINCT FROM n.sowing_date THEN 'sowing_date' END,
          CASE WHEN o.area_hectares IS DISTINCT FROM n.area_hectares THEN 'area_hectares' END) AS fields,
        o.mill_id AS old_mill_id, n.mill_id AS new_mill_id, o.crop_type AS old_crop_type, n.crop_type AS new_crop_type,
        o.sowing_date AS old_sowing_date, n.sowing_date AS new_sowing_date,
        o.area_hectares AS old_area_hectares, n.area_hectares AS new_area_hectares
      FROM o FULL JOIN n ON o.parcel_id = n.parcel_id)
SELECT parcel_id, change, CASE WHEN change = 'changed' THEN fields END AS changed_fields, * EXCLUDE (parcel_id, change, fields)
FROM j WHERE change <> 'changed' OR fields <> ''
"""

REGISTER_UPDATE_EFFECTS_SQL = f"""
WITH m AS ({CLEAN_METADATA_SQL}), a AS ({REGISTER_APPLY_UPDATES_SQL}),
j AS (SELECT a.*, m.parcel_id AS old_id, m.mill_id AS old_mill, m.crop_type AS old_crop,
        m.sowing_date AS old_sowing, m.area_hectares AS old_area
      FROM a LEFT JOIN m ON a.parcel_id = m.parcel_id)
SELECT 'mill_id' AS field, count(*) FILTER (WHERE old_id IS NOT NULL AND mill_id IS DISTINCT FROM old_mill) AS parcels_changed FROM j
UNION ALL SELECT 'crop_type', count(*) FILTER (WHERE old_id IS NOT NULL AND crop_type IS DISTINCT FROM old_crop) FROM j
UNION ALL SELECT 'sowing_date', count(*) FILTER (WHERE old_id IS NOT NULL AND sowing_date IS DISTINCT FROM old_sowing) FROM j
UNION ALL SELECT 'area_hectares', count(*) FILTER (WHERE old_id IS NOT NULL AND area_hectares IS DISTINCT FROM old_area) FROM j
UNION ALL SELECT 'inserted', count(*) FILTER (WHERE old_id IS NULL) FROM j
"""

PANEL_REFRESH_SQL = panel_sql(register_sql=REGISTER_APPLY_UPDATES_SQL)
