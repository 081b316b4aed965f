"""Gated publishing, month-first repair and past summaries, against hand-built results and plain rebuilds."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from agrigrid.functions.dates import utc_day
from agrigrid.plans import delivery_jobs as D
from agrigrid.plans.parcels import (
    ParcelTables,
    RegisterKeyError,
    build_panel,
    clean_metadata,
    clean_readings,
    crop_summary,
    daily_readings,
    observed_days,
    panel_from,
)
from agrigrid.plans.register import apply_updates, clean_updates
from tests.compare import spark_rows

READINGS = (
    "parcel_id string, date string, ndvi_value string, temperature_c string, rainfall_mm string, "
    "sensor_status string, received_at timestamp"
)
REGISTER = "parcel_id string, mill_id string, crop_type string, sowing_date string, area_hectares string"


def readings(spark, rows):
    """Rows of parcel, date text, NDVI, status and the month, day and hour of arrival."""
    return spark.createDataFrame(
        [(key, day, ndvi, "20", "0", status, datetime(2026, *at, tzinfo=timezone.utc)) for key, day, ndvi, status, at in rows], READINGS
    )


def register(spark, *keys):
    return spark.createDataFrame([(key, "M1", "cane", "2026-03-01", "1") for key in keys], REGISTER)


def test_only_days_that_pass_reach_the_panel(spark):
    raw = readings(spark, [
        ("P1", "2026-03-01", "0.1", "ok", (3, 1, 9)),
        ("P1", "2026-03-02", "7", "ok", (3, 2, 9)),  # invalid NDVI: held
        ("P1", "2026-03-03", "0.3", "ok", (3, 3, 9)),
        ("P1", "2025-03-03", "0.3", "ok", (3, 4, 9)),  # would widen the calendar: held
        ("P1", "2026-03-04", "0.5", "error", (3, 5, 9)),  # a warning only
        ("P1", "?", "0.5", "ok", (3, 6, 9)),
    ])
    limits = spark.createDataFrame(
        [("invalid_ndvi", 50.0, "fail"), ("error_status", 1.0, "warn"), ("unparsed_date", 100.0, "fail"), ("missing_reading", 0.0, "fail")],
        "check_name string, max_percent double, severity string",
    )
    store = tempfile.mkdtemp(prefix="gate-")
    run = lambda: spark_rows(D.gated_publish(spark, raw, register(spark, "P1", "P2"), limits, store))
    passed = raw.where(~F.dayofmonth("received_at").isin(2, 4))
    expected = spark_rows(panel_from(daily_readings(clean_readings(passed)), clean_metadata(register(spark, "P1", "P2"))))
    assert len(expected) == 8 and run() == expected == run()
    gate = spark.read.parquet(f"{store}/gate").where("outcome != 'pass'")
    assert {(r.arrival_day.day, r.check_name, r.percent, r.outcome) for r in gate.collect()} == {
        (2, "invalid_ndvi", 100.0, "hold"), (4, "outside_season", 100.0, "hold"), (5, "error_status", 100.0, "warn")
    }
    assert sorted(r.date for r in spark.read.parquet(f"{store}/quarantine").collect()) == ["2025-03-03", "2026-03-02"]


def test_stricter_limits_take_a_published_day_back(spark):
    raw = readings(spark, [("P1", f"2026-03-0{day}", ndvi, "ok", (3, day, 9)) for day, ndvi in ((1, "0.1"), (2, "7"))])
    limit = lambda percent: spark.createDataFrame([("invalid_ndvi", percent, "fail")], "check_name string, max_percent double, severity string")
    store = tempfile.mkdtemp(prefix="gate-")
    publish = lambda percent: D.gated_publish(spark, raw, register(spark, "P1"), limit(percent), store).count()
    assert (publish(100.0), D.held_readings(spark, store).count()) == (2, 0)
    assert (publish(50.0), D.held_readings(spark, store).count()) == (1, 1)
    assert (publish(100.0), D.held_readings(spark, store).count()) == (2, 0)


def test_nothing_is_published_when_every_day_is_held(spark):
    limits = spark.createDataFrame([("invalid_ndvi", 0.0, "fail")], "check_name string, max_percent double, severity string")
    raw = readings(spark, [("P1", "2026-03-02", "7", "ok", (3, 2, 9))])
    for given in (raw, raw.limit(0)):
        assert D.gated_publish(spark, given, register(spark, "P1"), limits, tempfile.mkdtemp(prefix="gate-")).count() == 0


def test_gated_panel_equals_a_rebuild_from_the_published_days(spark, sf001):
    tables = ParcelTables(spark, sf001)
    store = tempfile.mkdtemp(prefix="gate-")
    got = spark_rows(D.gated_publish(spark, tables.readings(), tables.metadata(), tables.thresholds(), store))
    held = {r[0] for r in spark.read.parquet(f"{store}/gate").where("outcome = 'hold'").select("arrival_day").collect()}
    passed = tables.readings().where(~utc_day(F.col("received_at")).isin(list(held)))
    assert got == spark_rows(panel_from(daily_readings(clean_readings(passed)), clean_metadata(tables.metadata())))


def test_month_first_dates_return_to_their_day(spark):
    raw = readings(spark, [
        ("P1", "03/25/2026", "0.2", "ok", (3, 25, 9)),
        ("P1", "03/04/2026", "0.4", "ok", (3, 4, 9)),
        ("P1", "2026-03-04", "0.6", "ok", (3, 4, 9)),
        ("P2", "04/03/2026", "0.8", "ok", (3, 4, 9)),
        (None, "03/25/2026", "0.8", "ok", (3, 4, 9)),
    ])
    out = tempfile.mkdtemp(prefix="repair-")
    panel = D.month_first_repair(spark, raw, register(spark, "P1", "P2"), out)
    seen = {(r.parcel_id, r.date.isoformat(), r.ndvi_value, r.source_rows) for r in panel.where("not missing_reading").collect()}
    assert seen == {("P1", "2026-03-25", 0.2, 1), ("P1", "2026-03-04", 0.5, 2), ("P2", "2026-03-04", 0.8, 1)}
    assert panel.count() == 2 * 22
    assert [(r.parcel_id, r.slash_rows) for r in spark.read.parquet(f"{out}/month_first_parcels").collect()] == [("P1", 2)]


def test_repair_changes_nothing_without_month_first_parcels(spark, sf001):
    tables = ParcelTables(spark, sf001)
    plain = tables.readings().where("date NOT LIKE '%/%' OR date IS NULL")
    got = D.month_first_repair(spark, plain, tables.metadata(), tempfile.mkdtemp(prefix="repair-"))
    assert spark_rows(got) == spark_rows(panel_from(daily_readings(clean_readings(plain)), clean_metadata(tables.metadata())))
    assert D.run_month_first_repair_job(spark, sf001).count() == build_panel(tables).count()


def test_past_summaries_equal_the_summary_of_what_was_known(spark, sf001):
    tables = ParcelTables(spark, sf001)
    clean, base, updates = clean_readings(tables.readings()), clean_metadata(tables.metadata()), clean_updates(tables.updates())
    got = D.run_crop_summary_backfill(spark, sf001).collect()
    runs = sorted({r.run_date for r in got})
    newest = clean.agg(F.max("received_at")).first()[0]
    assert runs[-1].year * 12 + runs[-1].month == newest.year * 12 + newest.month + 1
    for run in (runs[0], runs[len(runs) // 2], runs[-1]):
        at = F.lit(datetime(run.year, run.month, 1, tzinfo=timezone.utc))
        known = apply_updates(base, updates.where(F.col("updated_at") < at))
        want = crop_summary(observed_days(daily_readings(clean.where(F.col("received_at") < at)), known)).collect()
        mine = {r.crop_type: (r.mean_ndvi_before, r.mean_ndvi_after, r.n_parcels) for r in got if r.run_date == run}
        assert mine == {r.crop_type: (pytest.approx(r.mean_ndvi_before), pytest.approx(r.mean_ndvi_after), r.n_parcels) for r in want}


def test_a_reading_at_midnight_counts_from_the_next_run_on(spark):
    raw = readings(spark, [("P1", "2026-03-02", "0.2", "ok", (3, 31, 23)), ("P1", "2026-03-03", "0.4", "ok", (4, 1, 0)), ("P1", "?", "1", "ok", (6, 2, 0))])
    changes = spark.createDataFrame(
        [(1, "P1", "M1", "Beet", "2026-03-01", "1", datetime(2026, 5, 1, tzinfo=timezone.utc))],
        "update_id long, parcel_id string, mill_id string, crop_type string, sowing_date string, area_hectares string, updated_at timestamp",
    )
    got = D.crop_summary_backfill(clean_readings(raw), clean_metadata(register(spark, "P1")), clean_updates(changes)).collect()
    assert {(r.run_date.month, r.crop_type, round(r.mean_ndvi_after, 9), r.n_parcels) for r in got} == {
        (4, "cane", 0.2, 1), (5, "cane", 0.3, 1), (6, "beet", 0.3, 1), (7, "beet", 0.3, 1)
    }


def test_unusable_register_keys_stop_each_job_before_it_writes(spark):
    raw, bad = readings(spark, [("P1", "2026-03-02", "0.2", "ok", (3, 2, 9))]), register(spark, "P1", " P1")
    limits = spark.createDataFrame([], "check_name string, max_percent double, severity string")
    out = tempfile.mkdtemp(prefix="none-") + "/out"
    with pytest.raises(RegisterKeyError):
        D.gated_publish(spark, raw, bad, limits, out)
    with pytest.raises(RegisterKeyError):
        D.month_first_repair(spark, raw, bad, out)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(out)
