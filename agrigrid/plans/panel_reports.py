"""Analyses of the daily panel: before/after sowing comparisons, seasonal
curves, coverage, runs of gaps and faults, trends, anomalies and quantiles.

The panel holds exactly one row per parcel and calendar day, so windows
partitioned by parcel never exceed the calendar length.  Grouped statistics
over hot groups (a crop, a crop-day) are computed with partial aggregates and
joined back only as small per-group tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrigrid.functions.dates import day_offset, month_start, week_start
from agrigrid.operators.anchors import SOWING_WINDOWS, compare_windows, window_label
from agrigrid.operators.ranking import top_k
from agrigrid.operators.runs import day_runs
from agrigrid.plans.parcels import (
    CLEAN_METADATA_SQL,
    PANEL_SQL,
    TRUSTED_DAYS_SQL,
    ParcelTables,
    build_observed_days,
    build_panel,
    clean_metadata,
    trusted_days,
    window_summary,
)
from agrigrid.sources.sinks import write_parquet
from agrigrid.sources.workspace import job_dir

BAD_STATUSES = ("error", "unknown")


def _trusted(panel: DataFrame) -> Column:
    """Rows fit for analysis: status ok and a valid NDVI."""
    return (F.col("sensor_status") == F.lit("ok")) & F.col("ndvi_value").isNotNull()


# ---------------------------------------------------------------- before / after sowing


def before_after_by_parcel(panel: DataFrame) -> DataFrame:
    """Per parcel: mean NDVI and trusted days before and from sowing, and the change."""
    days = trusted_days(panel).filter(F.col("window").isNotNull())
    before = F.col("window") == F.lit("before")
    after = F.col("window") == F.lit("after")
    per_parcel = days.groupBy("parcel_id").agg(
        F.min("crop_type").alias("crop_type"),
        F.min("mill_id").alias("mill_id"),
        F.avg(F.when(before, F.col("ndvi_value"))).alias("mean_ndvi_before"),
        F.count_if(before).alias("days_before"),
        F.avg(F.when(after, F.col("ndvi_value"))).alias("mean_ndvi_after"),
        F.count_if(after).alias("days_after"),
    )
    return per_parcel.withColumn("ndvi_change", F.col("mean_ndvi_after") - F.col("mean_ndvi_before"))


def before_after_by_mill(panel: DataFrame) -> DataFrame:
    return window_summary(trusted_days(panel), "mill_id")


def area_weighted_before_after(panel: DataFrame) -> DataFrame:
    """Crop-level before/after NDVI where each parcel weighs by its area."""
    parcels = before_after_by_parcel(panel)
    areas = panel.groupBy("parcel_id").agg(F.min("area_hectares").alias("area_hectares"))
    joined = parcels.join(areas, "parcel_id", "left")

    def weighted(mean: str) -> tuple[Column, Column]:
        usable = F.col(mean).isNotNull() & F.col("area_hectares").isNotNull()
        area = F.coalesce(F.sum(F.when(usable, F.col("area_hectares"))), F.lit(0.0))
        total = F.sum(F.when(usable, F.col("area_hectares") * F.col(mean)))
        return area, total

    area_b, total_b = weighted("mean_ndvi_before")
    area_a, total_a = weighted("mean_ndvi_after")
    agg = joined.groupBy("crop_type").agg(
        area_b.alias("area_before"), total_b.alias("_tb"), area_a.alias("area_after"), total_a.alias("_ta")
    )
    return agg.select(
        "crop_type",
        F.when(F.col("area_before") > 0, F.col("_tb") / F.col("area_before")).alias("mean_ndvi_before"),
        "area_before",
        F.when(F.col("area_after") > 0, F.col("_ta") / F.col("area_after")).alias("mean_ndvi_after"),
        "area_after",
    )


def top_uplift_parcels(panel: DataFrame, k: int = 10) -> DataFrame:
    """Per crop, the k parcels with the largest NDVI change around sowing."""
    changes = before_after_by_parcel(panel).filter(F.col("ndvi_change").isNotNull())
    ranked = top_k(changes, ("crop_type",), [F.col("ndvi_change").desc(), F.col("parcel_id").asc()], k)
    return ranked.select("crop_type", "rank", "parcel_id", "ndvi_change")


def crop_uplift_confidence(panel: DataFrame) -> DataFrame:
    """Per crop: mean NDVI change after sowing over its parcels, its spread, standard error and t value.

    Each parcel counts once. One parcel has no spread, and equal changes no t value.
    """
    changes = before_after_by_parcel(panel).where("ndvi_change IS NOT NULL")
    crops = changes.groupBy("crop_type").agg(
        F.count("*").alias("parcels"), F.avg("ndvi_change").alias("mean_change"),
        F.when(F.count("*") > 1, F.stddev_samp("ndvi_change")).alias("stddev_change"),
    )
    error = F.col("stddev_change") / F.sqrt("parcels")
    return crops.withColumn("standard_error", error).withColumn(
        "t_value", F.when(F.col("stddev_change") > 0, F.col("mean_change") / F.col("standard_error"))
    )


def ndvi_peak_day(panel: DataFrame) -> DataFrame:
    """Per parcel: highest trusted NDVI on or after sowing, its earliest day
    and its distance from sowing."""
    after = trusted_days(panel).filter(F.col("days_from_sowing") >= 0)
    best = F.min(F.struct((-F.col("ndvi_value")).alias("neg"), F.col("date").alias("date"),
                          F.col("days_from_sowing").alias("offset")))
    per_parcel = after.groupBy("parcel_id").agg(F.min("crop_type").alias("crop_type"), best.alias("best"))
    return per_parcel.select(
        "parcel_id",
        "crop_type",
        (-F.col("best.neg")).alias("peak_ndvi"),
        F.col("best.date").alias("peak_date"),
        F.col("best.offset").cast("int").alias("days_after_sowing"),
    )


def ndvi_trend_after_sowing(panel: DataFrame) -> DataFrame:
    """Least-squares NDVI trend over the 31 days from sowing, per parcel."""
    days = trusted_days(panel).filter(F.col("days_from_sowing").between(0, 30))
    x = F.col("days_from_sowing").cast("double")
    y = F.col("ndvi_value")
    fit = days.groupBy("parcel_id").agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.count(F.lit(1)).alias("points"),
        F.min("days_from_sowing").alias("_lo"),
        F.max("days_from_sowing").alias("_hi"),
    )
    return fit.filter(F.col("_lo") < F.col("_hi")).select("parcel_id", "slope", "intercept", "points")


def crop_summary_by_sowing_cohort(panel: DataFrame) -> DataFrame:
    """Before/after sowing mean NDVI and contributing parcels per crop and
    sowing week (the Monday on or before the sowing date), so early and late
    plantings of a crop are compared on the same windows."""
    offset = day_offset(F.col("date"), F.col("sowing_date"))
    days = panel.filter(_trusted(panel)).select(
        "parcel_id", "crop_type", "ndvi_value",
        week_start(F.col("sowing_date")).alias("sowing_week"),
        window_label(offset, SOWING_WINDOWS).alias("window"),
    )
    summary = compare_windows(days, by=("crop_type", "sowing_week"), entity="parcel_id", value="ndvi_value")
    return summary.select(
        "crop_type", "sowing_week",
        F.col("mean_ndvi_value_before").alias("mean_ndvi_before"),
        F.col("mean_ndvi_value_after").alias("mean_ndvi_after"),
        "n_parcels",
    )


# Daily temperature (degrees C) at or above which a trusted day counts as a heat-stress day.
HEAT_THRESHOLD_C = 35.0


def heat_stress_days(panel: DataFrame, threshold_c: float = HEAT_THRESHOLD_C) -> DataFrame:
    """Per parcel and sowing window: days with status ok and a valid
    temperature, how many of them reached ``threshold_c``, their share and the
    hottest such reading.  Days outside both windows are left out."""
    offset = day_offset(F.col("date"), F.col("sowing_date"))
    days = (
        panel.filter((F.col("sensor_status") == F.lit("ok")) & F.col("temperature_c").isNotNull())
        .select("parcel_id", "crop_type", "mill_id", "temperature_c",
                window_label(offset, SOWING_WINDOWS).alias("window"))
        .filter(F.col("window").isNotNull())
    )
    hot = F.col("temperature_c") >= F.lit(threshold_c)
    per_window = days.groupBy("parcel_id", "window").agg(
        F.min("crop_type").alias("crop_type"),
        F.min("mill_id").alias("mill_id"),
        F.count(F.lit(1)).alias("temperature_days"),
        F.count_if(hot).alias("heat_days"),
        F.max("temperature_c").alias("max_temperature_c"),
    )
    return per_window.select(
        "parcel_id", "crop_type", "mill_id", "window", "temperature_days", "heat_days",
        (F.col("heat_days") / F.col("temperature_days")).alias("heat_share"),
        "max_temperature_c",
    )


# ---------------------------------------------------------------- seasonal curves


def weekly_crop_ndvi(panel: DataFrame) -> DataFrame:
    trusted = panel.filter(_trusted(panel))
    return trusted.groupBy("crop_type", week_start(F.col("date")).alias("week_start")).agg(
        F.avg("ndvi_value").alias("mean_ndvi"),
        F.count(F.lit(1)).alias("trusted_days"),
        F.count_distinct("parcel_id").alias("parcels"),
    )


def crop_month_pivot(panel: DataFrame) -> DataFrame:
    """Crop-by-calendar-month mean trusted NDVI, months as columns m01..m12."""
    trusted = panel.filter(_trusted(panel)).select("crop_type", F.month("date").alias("m"), "ndvi_value")
    pivot = trusted.groupBy("crop_type").pivot("m", list(range(1, 13))).agg(F.avg("ndvi_value"))
    return pivot.select("crop_type", *[F.col(str(m)).cast("double").alias(f"m{m:02d}") for m in range(1, 13)])


def monthly_mill_summary(panel: DataFrame) -> DataFrame:
    return panel.groupBy("mill_id", month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("parcel_days"),
        F.count_if(~F.col("missing_reading")).alias("observed_days"),
        F.avg(F.when(F.col("sensor_status") == F.lit("ok"), F.col("ndvi_value"))).alias("mean_ndvi"),
        F.avg("temperature_c").alias("mean_temperature_c"),
        F.avg("rainfall_mm").alias("mean_rainfall_mm"),
    )


def rainfall_monthly_totals(panel: DataFrame) -> DataFrame:
    return panel.groupBy("parcel_id", month_start(F.col("date")).alias("month")).agg(
        F.count("rainfall_mm").alias("rain_observed_days"),
        F.sum("rainfall_mm").alias("total_rainfall_mm"),
        F.count_if(F.col("rainfall_mm") > 0).alias("wet_days"),
    )


def sowings_per_week(register: DataFrame) -> DataFrame:
    sown = register.filter(F.col("sowing_date").isNotNull())
    return sown.groupBy("crop_type", week_start(F.col("sowing_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("parcels")
    )


def rolling_ndvi_7d(panel: DataFrame) -> DataFrame:
    """Trailing seven-day mean of trusted NDVI per parcel; gaps stay gaps."""
    frame = Window.partitionBy("parcel_id").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    value = F.when(_trusted(panel), F.col("ndvi_value"))
    return panel.select(
        "parcel_id",
        "date",
        F.avg(value).over(frame).alias("ndvi_7d_mean"),
        F.count(value).over(frame).cast("int").alias("trusted_days_7d"),
    )


# ---------------------------------------------------------------- coverage and runs


def missing_rate_by_parcel(panel: DataFrame) -> DataFrame:
    observed = ~F.col("missing_reading")
    agg = panel.groupBy("parcel_id").agg(
        F.count(F.lit(1)).alias("calendar_days"),
        F.count_if(observed).alias("observed_days"),
        F.count_if(_trusted(panel)).alias("trusted_days"),
        F.min(F.when(observed, F.col("date"))).alias("first_reading_date"),
        F.max(F.when(observed, F.col("date"))).alias("last_reading_date"),
    )
    pct = F.lit(100.0) * (F.col("calendar_days") - F.col("observed_days")) / F.col("calendar_days")
    return agg.select(
        "parcel_id", "calendar_days", "observed_days", "trusted_days", pct.alias("missing_percent"),
        "first_reading_date", "last_reading_date",
    )


def missing_rate_by_mill(panel: DataFrame) -> DataFrame:
    agg = panel.groupBy("mill_id").agg(
        F.count_distinct("parcel_id").alias("parcels"),
        F.count(F.lit(1)).alias("parcel_days"),
        F.count_if("missing_reading").alias("gap_days"),
    )
    return agg.withColumn("missing_percent", F.lit(100.0) * F.col("gap_days") / F.col("parcel_days"))


def quality_rollup_by_mill_crop(panel: DataFrame) -> DataFrame:
    """Quality counts per (mill, crop), per mill and for the whole panel."""
    rolled = panel.rollup("mill_id", "crop_type").agg(
        F.grouping_id().alias("_level"),
        F.count(F.lit(1)).alias("parcel_days"),
        F.count_if(~F.col("missing_reading")).alias("observed_days"),
        F.count_if(_trusted(panel)).alias("trusted_days"),
        F.count_if("is_bad_sensor").alias("bad_sensor_days"),
    )
    level = (
        F.when(F.col("_level") == 0, F.lit("mill_crop")).when(F.col("_level") == 1, F.lit("mill")).otherwise(F.lit("all"))
    )
    return rolled.select(
        level.alias("level"), "mill_id", "crop_type", "parcel_days", "observed_days", "trusted_days", "bad_sensor_days"
    )


def gap_runs(panel: DataFrame) -> DataFrame:
    return day_runs(
        panel, "parcel_id", "date", F.col("missing_reading"),
        start_as="gap_start", end_as="gap_end", length_as="gap_days",
    )


def sensor_downtime_runs(panel: DataFrame) -> DataFrame:
    return day_runs(
        panel, "parcel_id", "date", F.col("sensor_status").isin(*BAD_STATUSES),
        counts={"error_days": F.col("sensor_status") == F.lit("error")},
    )


def status_transitions(panel: DataFrame) -> DataFrame:
    """Day-to-day status changes per parcel over consecutive calendar days."""
    order = Window.partitionBy("parcel_id").orderBy("date")
    prev = F.lag("sensor_status").over(order)
    prev_day = F.lag("date").over(order)
    pairs = panel.select(
        "parcel_id",
        F.col("sensor_status").alias("cur"),
        prev.alias("prev"),
        (F.datediff(F.col("date"), prev_day) == F.lit(1)).alias("consecutive"),
    )
    pair = F.coalesce(F.col("consecutive"), F.lit(False))
    bad_now = F.col("cur").isin(*BAD_STATUSES)
    bad_before = F.col("prev").isin(*BAD_STATUSES)
    return pairs.groupBy("parcel_id").agg(
        F.count_if(pair & (F.col("prev") != F.col("cur"))).alias("status_changes"),
        F.count_if(pair & (F.col("prev") == F.lit("ok")) & bad_now).alias("ok_to_bad"),
        F.count_if(pair & bad_before & (F.col("cur") == F.lit("ok"))).alias("bad_to_ok"),
    )


def panel_contract(panel: DataFrame) -> DataFrame:
    """Shape check: rows, columns, repeated keys and grid completeness.

    Parcels and days are counted over distinct keys, not once more over every row.
    """
    keys = panel.groupBy("parcel_id", "date").agg(F.count(F.lit(1)).alias("rows"))
    agg = keys.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("output_rows"),
        F.count(F.lit(1)).alias("_keys"),
        F.count_distinct("parcel_id").alias("parcels"),
        F.count_distinct("date").alias("days"),
    )
    return agg.select(
        "output_rows",
        F.lit(len(panel.columns)).cast("int").alias("output_columns"),
        (F.col("output_rows") - F.col("_keys")).alias("duplicate_keys"),
        "parcels",
        "days",
        (F.col("output_rows") == F.col("parcels") * F.col("days")).alias("grid_complete"),
    )


# ---------------------------------------------------------------- peers and distributions


def ndvi_anomaly_scores(panel: DataFrame, min_group: int = 3) -> DataFrame:
    """z-score of each trusted day within its (crop, day) peer group.

    Group statistics are a partial aggregate, joined back on a null-safe key;
    the statistics table has one row per crop and day, so it stays small.
    """
    trusted = panel.filter(_trusted(panel)).select("parcel_id", "date", "crop_type", "ndvi_value")
    stats = trusted.groupBy("crop_type", "date").agg(
        F.count(F.lit(1)).alias("group_days"),
        F.avg("ndvi_value").alias("crop_day_mean"),
        F.stddev_pop("ndvi_value").alias("crop_day_stddev"),
    )
    s = stats.alias("s")
    t = trusted.alias("t")
    joined = t.join(s, F.col("t.crop_type").eqNullSafe(F.col("s.crop_type")) & (F.col("t.date") == F.col("s.date")))
    usable = (F.col("s.group_days") >= min_group) & (F.col("s.crop_day_stddev") != 0)
    return joined.select(
        F.col("t.parcel_id").alias("parcel_id"),
        F.col("t.date").alias("date"),
        F.col("t.crop_type").alias("crop_type"),
        F.col("t.ndvi_value").alias("ndvi_value"),
        F.col("s.group_days").alias("group_days"),
        F.col("s.crop_day_mean").alias("crop_day_mean"),
        F.col("s.crop_day_stddev").alias("crop_day_stddev"),
        F.when(usable, (F.col("t.ndvi_value") - F.col("s.crop_day_mean")) / F.col("s.crop_day_stddev")).alias("z_score"),
    )


def approx_ndvi_quantiles_by_crop(panel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of trusted NDVI per crop.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot crop is
    summarised map-side; its rank error is at most n / accuracy.
    """
    trusted = panel.filter(_trusted(panel))
    q = F.percentile_approx("ndvi_value", [0.1, 0.5, 0.9], accuracy)
    agg = trusted.groupBy("crop_type").agg(F.count(F.lit(1)).alias("trusted_days"), q.alias("q"))
    return agg.select("crop_type", "trusted_days", *[F.col("q")[i].alias(n) for i, n in enumerate(("p10", "p50", "p90"))])


# ---------------------------------------------------------------- queries over raw tables


def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_panel(ParcelTables(spark, tables_dir))


def _observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_observed_days(ParcelTables(spark, tables_dir))


def run_trusted_window_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trusted_days(_observed(spark, tables_dir))


def run_before_after_by_parcel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return before_after_by_parcel(_observed(spark, tables_dir))


def run_before_after_by_mill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return before_after_by_mill(_observed(spark, tables_dir))


def run_area_weighted_before_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_weighted_before_after(_observed(spark, tables_dir))


def run_crop_uplift_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crop_uplift_confidence(_observed(spark, tables_dir))


def run_top_uplift_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_uplift_parcels(_observed(spark, tables_dir))


def run_ndvi_peak_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ndvi_peak_day(_observed(spark, tables_dir))


def run_ndvi_trend_after_sowing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ndvi_trend_after_sowing(_observed(spark, tables_dir))


def run_crop_summary_by_sowing_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crop_summary_by_sowing_cohort(_observed(spark, tables_dir))

def run_heat_stress_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heat_stress_days(_observed(spark, tables_dir))


def run_weekly_crop_ndvi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_crop_ndvi(_observed(spark, tables_dir))


def run_crop_month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crop_month_pivot(_observed(spark, tables_dir))


def run_monthly_mill_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_mill_summary(_panel(spark, tables_dir))


def run_rainfall_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rainfall_monthly_totals(_panel(spark, tables_dir))


def run_sowings_per_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sowings_per_week(clean_metadata(ParcelTables(spark, tables_dir).metadata()))


def run_rolling_ndvi_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_ndvi_7d(_panel(spark, tables_dir))


def run_missing_rate_by_parcel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_rate_by_parcel(_panel(spark, tables_dir))


def run_missing_rate_by_mill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_rate_by_mill(_panel(spark, tables_dir))


def run_quality_rollup_by_mill_crop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_rollup_by_mill_crop(_panel(spark, tables_dir))


def run_gap_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gap_runs(_panel(spark, tables_dir))


def run_sensor_downtime_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_downtime_runs(_observed(spark, tables_dir))


def run_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_transitions(_panel(spark, tables_dir))


def run_panel_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the panel and check what was written."""
    path = f"{job_dir(spark, 'panel_contract', tables_dir)}/panel"
    write_parquet(_panel(spark, tables_dir), path)
    return panel_contract(spark.read.parquet(path))


def run_ndvi_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ndvi_anomaly_scores(_observed(spark, tables_dir))


def run_approx_ndvi_quantiles_by_crop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_ndvi_quantiles_by_crop(_observed(spark, tables_dir))



# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same analyses over the raw tables; the tests
# compare each analysis with its statement.

_PANEL = f"WITH panel AS ({PANEL_SQL}), trusted AS ({TRUSTED_DAYS_SQL})\n"

BEFORE_AFTER_BY_PARCEL_SQL = _PANEL + """
SELECT parcel_id, min(crop_type) AS crop_type, min(mill_id) AS mill_id,
  avg(ndvi_value) FILTER (WHERE "window" = 'before') AS mean_ndvi_before,
  count(*) FILTER (WHERE "window" = 'before') AS days_before,
  avg(ndvi_value) FILTER (WHERE "window" = 'after') AS mean_ndvi_after,
  count(*) FILTER (WHERE "window" = 'after') AS days_after,
  avg(ndvi_value) FILTER (WHERE "window" = 'after') - avg(ndvi_value) FILTER (WHERE "window" = 'before') AS ndvi_change
FROM trusted WHERE "window" IS NOT NULL GROUP BY parcel_id
"""

BEFORE_AFTER_BY_MILL_SQL = _PANEL + """
SELECT mill_id,
  avg(ndvi_value) FILTER (WHERE "window" = 'before') AS mean_ndvi_before,
  avg(ndvi_value) FILTER (WHERE "window" = 'after') AS mean_ndvi_after,
  CAST(count(DISTINCT parcel_id) FILTER (WHERE "window" IS NOT NULL) AS INTEGER) AS n_parcels
FROM trusted GROUP BY mill_id
"""

AREA_WEIGHTED_SQL = f"""
WITH p AS ({BEFORE_AFTER_BY_PARCEL_SQL}),
areas AS (SELECT parcel_id, min(area_hectares) AS area FROM ({PANEL_SQL}) GROUP BY parcel_id),
j AS (SELECT p.*, areas.area FROM p LEFT JOIN areas USING (parcel_id))
SELECT crop_type,
  CASE WHEN coalesce(sum(area) FILTER (WHERE mean_ndvi_before IS NOT NULL AND area IS NOT NULL), 0) > 0
       THEN sum(area * mean_ndvi_before) FILTER (WHERE mean_ndvi_before IS NOT NULL AND area IS NOT NULL)
            / sum(area) FILTER (WHERE mean_ndvi_before IS NOT NULL AND area IS NOT NULL) END AS mean_ndvi_before,
  coalesce(sum(area) FILTER (WHERE mean_ndvi_before IS NOT NULL AND area IS NOT NULL), 0.0) AS area_before,
  CASE WHEN coalesce(sum(area) FILTER (WHERE mean_ndvi_after IS NOT NULL AND area IS NOT NULL), 0) > 0
       THEN sum(area * mean_ndvi_after) FILTER (WHERE mean_ndvi_after IS NOT NULL AND area IS NOT NULL)
            / sum(area) FILTER (WHERE mean_ndvi_after IS NOT NULL AND area IS NOT NULL) END AS mean_ndvi_after,
  coalesce(sum(area) FILTER (WHERE mean_ndvi_after IS NOT NULL AND area IS NOT NULL), 0.0) AS area_after
FROM j GROUP BY crop_type
"""

TOP_UPLIFT_PARCELS_SQL = f"""
SELECT crop_type, CAST(row_number() OVER (PARTITION BY crop_type ORDER BY ndvi_change DESC, parcel_id) AS INTEGER) AS rank,
  parcel_id, ndvi_change
FROM ({BEFORE_AFTER_BY_PARCEL_SQL}) WHERE ndvi_change IS NOT NULL
QUALIFY rank <= 10
"""

NDVI_PEAK_DAY_SQL = _PANEL + """
SELECT parcel_id, min(crop_type) AS crop_type, max(ndvi_value) AS peak_ndvi,
  arg_min(date, (-ndvi_value, date)) AS peak_date,
  CAST(arg_min(days_from_sowing, (-ndvi_value, date)) AS INTEGER) AS days_after_sowing
FROM trusted WHERE days_from_sowing >= 0 GROUP BY parcel_id
"""

NDVI_TREND_SQL = _PANEL + """
SELECT parcel_id, regr_slope(ndvi_value, days_from_sowing) AS slope,
  regr_intercept(ndvi_value, days_from_sowing) AS intercept, count(*) AS points
FROM trusted WHERE days_from_sowing BETWEEN 0 AND 30
GROUP BY parcel_id HAVING min(days_from_sowing) < max(days_from_sowing)
"""

SOWING_COHORT_SUMMARY_SQL = f"""
WITH panel AS ({PANEL_SQL})
SELECT crop_type, CAST(date_trunc('week', sowing_date) AS DATE) AS sowing_week,
  avg(ndvi_value) FILTER (WHERE date - sowing_date BETWEEN -30 AND -1) AS mean_ndvi_before,
  avg(ndvi_value) FILTER (WHERE date - sowing_date BETWEEN 0 AND 30) AS mean_ndvi_after,
  CAST(count(DISTINCT parcel_id) FILTER (WHERE date - sowing_date BETWEEN -30 AND 30) AS INTEGER) AS n_parcels
FROM panel WHERE sensor_status = 'ok' AND ndvi_value IS NOT NULL
GROUP BY crop_type, sowing_week
"""

HEAT_STRESS_DAYS_SQL = f"""
WITH panel AS ({PANEL_SQL}),
days AS (
  SELECT parcel_id, crop_type, mill_id, temperature_c,
    CASE WHEN date - sowing_date BETWEEN -30 AND -1 THEN 'before'
         WHEN date - sowing_date BETWEEN 0 AND 30 THEN 'after' END AS "window"
  FROM panel WHERE sensor_status = 'ok' AND temperature_c IS NOT NULL
)
SELECT parcel_id, min(crop_type) AS crop_type, min(mill_id) AS mill_id, "window",
  count(*) AS temperature_days,
  count(*) FILTER (WHERE temperature_c >= {HEAT_THRESHOLD_C}) AS heat_days,
  count(*) FILTER (WHERE temperature_c >= {HEAT_THRESHOLD_C}) / count(*) AS heat_share,
  max(temperature_c) AS max_temperature_c
FROM days WHERE "window" IS NOT NULL GROUP BY parcel_id, "window"
"""

WEEKLY_CROP_NDVI_SQL = _PANEL + """
SELECT crop_type, CAST(date_trunc('week', date) AS DATE) AS week_start, avg(ndvi_value) AS mean_ndvi,
  count(*) AS trusted_days, count(DISTINCT parcel_id) AS parcels
FROM panel WHERE sensor_status = 'ok' AND ndvi_value IS NOT NULL GROUP BY ALL
"""

CROP_MONTH_PIVOT_SQL = _PANEL + "SELECT crop_type, " + ", ".join(
    f"avg(ndvi_value) FILTER (WHERE month(date) = {m}) AS m{m:02d}" for m in range(1, 13)
) + """
FROM panel WHERE sensor_status = 'ok' AND ndvi_value IS NOT NULL GROUP BY crop_type
"""

MONTHLY_MILL_SUMMARY_SQL = _PANEL + """
SELECT mill_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS parcel_days,
  count(*) FILTER (WHERE NOT missing_reading) AS observed_days,
  avg(ndvi_value) FILTER (WHERE sensor_status = 'ok') AS mean_ndvi,
  avg(temperature_c) AS mean_temperature_c, avg(rainfall_mm) AS mean_rainfall_mm
FROM panel GROUP BY ALL
"""

RAINFALL_MONTHLY_TOTALS_SQL = _PANEL + """
SELECT parcel_id, CAST(date_trunc('month', date) AS DATE) AS month, count(rainfall_mm) AS rain_observed_days,
  sum(rainfall_mm) AS total_rainfall_mm, count(*) FILTER (WHERE rainfall_mm > 0) AS wet_days
FROM panel GROUP BY ALL
"""

SOWINGS_PER_WEEK_SQL = f"""
SELECT crop_type, CAST(date_trunc('week', sowing_date) AS DATE) AS week_start, count(*) AS parcels
FROM ({CLEAN_METADATA_SQL}) WHERE sowing_date IS NOT NULL GROUP BY ALL
"""

ROLLING_NDVI_7D_SQL = _PANEL + """
SELECT parcel_id, date,
  avg(CASE WHEN sensor_status = 'ok' THEN ndvi_value END) OVER w AS ndvi_7d_mean,
  CAST(count(CASE WHEN sensor_status = 'ok' THEN ndvi_value END) OVER w AS INTEGER) AS trusted_days_7d
FROM panel
WINDOW w AS (PARTITION BY parcel_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

MISSING_RATE_BY_PARCEL_SQL = _PANEL + """
SELECT parcel_id, count(*) AS calendar_days, count(*) FILTER (WHERE NOT missing_reading) AS observed_days,
  count(*) FILTER (WHERE sensor_status = 'ok' AND ndvi_value IS NOT NULL) AS trusted_days,
  100.0 * (count(*) - count(*) FILTER (WHERE NOT missing_reading)) / count(*) AS missing_percent,
  min(date) FILTER (WHERE NOT missing_reading) AS first_reading_date,
  max(date) FILTER (WHERE NOT missing_reading) AS last_reading_date
FROM panel GROUP BY parcel_id
"""

MISSING_RATE_BY_MILL_SQL = _PANEL + """
SELECT mill_id, count(DISTINCT parcel_id) AS parcels, count(*) AS parcel_days,
  count(*) FILTER (WHERE missing_reading) AS gap_days,
  100.0 * count(*) FILTER (WHERE missing_reading) / count(*) AS missing_percent
FROM panel GROUP BY mill_id
"""

QUALITY_ROLLUP_SQL = _PANEL + """
SELECT CASE grouping(mill_id, crop_type) WHEN 0 THEN 'mill_crop' WHEN 1 THEN 'mill' ELSE 'all' END AS level,
  mill_id, crop_type, count(*) AS parcel_days, count(*) FILTER (WHERE NOT missing_reading) AS observed_days,
  count(*) FILTER (WHERE sensor_status = 'ok' AND ndvi_value IS NOT NULL) AS trusted_days,
  count(*) FILTER (WHERE is_bad_sensor) AS bad_sensor_days
FROM panel GROUP BY ROLLUP (mill_id, crop_type)
"""

GAP_RUNS_SQL = _PANEL + """
SELECT parcel_id, min(date) AS gap_start, max(date) AS gap_end, CAST(max(date) - min(date) + 1 AS INTEGER) AS gap_days
FROM (SELECT parcel_id, date, date - CAST(row_number() OVER (PARTITION BY parcel_id ORDER BY date) AS INTEGER) AS grp
      FROM panel WHERE missing_reading)
GROUP BY parcel_id, grp
"""

SENSOR_DOWNTIME_RUNS_SQL = _PANEL + """
SELECT parcel_id, min(date) AS run_start, max(date) AS run_end, CAST(max(date) - min(date) + 1 AS INTEGER) AS run_days,
  CAST(count(*) FILTER (WHERE sensor_status = 'error') AS INTEGER) AS error_days
FROM (SELECT parcel_id, date, sensor_status,
        date - CAST(row_number() OVER (PARTITION BY parcel_id ORDER BY date) AS INTEGER) AS grp
      FROM panel WHERE sensor_status IN ('error', 'unknown'))
GROUP BY parcel_id, grp
"""

STATUS_TRANSITIONS_SQL = _PANEL + """
SELECT parcel_id,
  count(*) FILTER (WHERE cons AND prev <> cur) AS status_changes,
  count(*) FILTER (WHERE cons AND prev = 'ok' AND cur IN ('error', 'unknown')) AS ok_to_bad,
  count(*) FILTER (WHERE cons AND prev IN ('error', 'unknown') AND cur = 'ok') AS bad_to_ok
FROM (SELECT parcel_id, sensor_status AS cur, lag(sensor_status) OVER w AS prev,
        coalesce(date - lag(date) OVER w = 1, false) AS cons
      FROM panel WINDOW w AS (PARTITION BY parcel_id ORDER BY date))
GROUP BY parcel_id
"""

PANEL_CONTRACT_SQL = _PANEL + """
SELECT count(*) AS output_rows, 19 AS output_columns,
  count(*) - count(DISTINCT (parcel_id, date)) AS duplicate_keys,
  count(DISTINCT parcel_id) AS parcels, count(DISTINCT date) AS days,
  count(*) = count(DISTINCT parcel_id) * count(DISTINCT date) AS grid_complete
FROM panel
"""

NDVI_ANOMALY_SCORES_SQL = _PANEL + """
SELECT parcel_id, date, crop_type, ndvi_value, count(*) OVER g AS group_days,
  avg(ndvi_value) OVER g AS crop_day_mean, stddev_pop(ndvi_value) OVER g AS crop_day_stddev,
  CASE WHEN count(*) OVER g >= 3 AND stddev_pop(ndvi_value) OVER g <> 0
       THEN (ndvi_value - avg(ndvi_value) OVER g) / stddev_pop(ndvi_value) OVER g END AS z_score
FROM panel WHERE sensor_status = 'ok' AND ndvi_value IS NOT NULL
WINDOW g AS (PARTITION BY crop_type, date)
"""

CROP_UPLIFT_CONFIDENCE_SQL = f"""
SELECT *, stddev_change / sqrt(parcels) AS standard_error,
  CASE WHEN stddev_change > 0 THEN mean_change / (stddev_change / sqrt(parcels)) END AS t_value
FROM (
  SELECT crop_type, count(*) AS parcels, avg(ndvi_change) AS mean_change, stddev_samp(ndvi_change) AS stddev_change
  FROM ({BEFORE_AFTER_BY_PARCEL_SQL}) WHERE ndvi_change IS NOT NULL GROUP BY crop_type)
"""
