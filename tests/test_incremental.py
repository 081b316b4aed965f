"""The incremental panel equals a full rebuild, and repeating an arrival day
changes nothing."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from agrigrid.functions.dates import utc_day
from agrigrid.plans import incremental as I
from agrigrid.plans import panel_versions as V
from agrigrid.plans.parcels import (
    PANEL_COLUMNS,
    ParcelTables,
    build_panel,
    clean_metadata,
    clean_readings,
    daily_readings,
    panel_from,
)
from tests.compare import spark_rows

READING_SCHEMA = (
    "parcel_id string, date string, ndvi_value string, temperature_c string, rainfall_mm string, "
    "sensor_status string, received_at timestamp"
)
REGISTER_SCHEMA = "parcel_id string, mill_id string, crop_type string, sowing_date string, area_hectares string"


def _ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _store_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))


@pytest.fixture(scope="module")
def small(spark):
    """Readings whose late arrivals widen the calendar at both ends, repeat a
    day, change a status and include undated and unregistered rows."""
    readings = spark.createDataFrame(
        [
            ("P1", "2026-03-02", "0.30", "20", "1", "ok", _ts("2026-03-02T08:00:00")),
            ("P1", "2026-03-03", "0.40", "21", "0", "ok", _ts("2026-03-03T08:00:00")),
            ("P2", "2026-03-03", "0.50", "19", "2", "ok", _ts("2026-03-03T09:00:00")),
            # late: same day again for P1 (average), a fault on P2, and days
            # before and after the first calendar
            ("P1", "2026-03-03", "0.60", "22", "0", "OK", _ts("2026-07-02T10:00:00")),
            ("P2", "03/03/2026", "0.10", "18", "0", "Error", _ts("2026-07-02T11:00:00")),
            ("P2", "2026-02-27", "0.20", "15", "0", "ok", _ts("2026-07-03T00:00:00")),
            ("P1", "8-Mar-2026", "0.70", "25", "0", "ok", _ts("2026-07-05T23:59:59")),
            ("P9", "2026-03-10", "0.90", "25", "0", "ok", _ts("2026-07-06T01:00:00")),
            ("P1", "not a date", "0.70", "25", "0", "ok", _ts("2026-07-06T02:00:00")),
            ("P2", "2026-03-04", None, "abc", "-1", None, _ts("2026-07-07T02:00:00")),
        ],
        READING_SCHEMA,
    )
    register = spark.createDataFrame(
        [
            ("P1", "M1", "Cane", "2026-03-03", "2.5"),
            ("P2", "M2", " maize ", "05/03/2026", "-1"),
            ("P3", "M1", "cane", None, "1"),
        ],
        REGISTER_SCHEMA,
    )
    return readings, register


def _full(readings, register):
    return panel_from(daily_readings(clean_readings(readings)), clean_metadata(register)).select(*PANEL_COLUMNS)


def test_small_replay_equals_rebuild(spark, small):
    readings, register = small
    got = V.incremental_panel_upsert(spark, readings, register, _store_dir())
    assert got.columns == list(PANEL_COLUMNS)
    assert spark_rows(got) == spark_rows(_full(readings, register))
    # the calendar runs from the earliest to the latest late day, for all three parcels
    days = got.agg(F.min("date"), F.max("date"), F.count("*")).first()
    assert (days[0], days[1], days[2]) == (date(2026, 2, 27), date(2026, 3, 10), 3 * 12)


def test_rerun_of_a_day_leaves_same_table(spark, small):
    readings, register = small
    store = I.PanelStore(spark, _store_dir())
    clean = clean_readings(readings)
    cutoff = F.lit(_ts("2026-07-01T00:00:00"))
    bounds = I.initial_build(store, clean.filter(F.col("received_at") < cutoff), clean_metadata(register))
    late = clean.filter(F.col("received_at") >= cutoff).withColumn(I.ARRIVAL, utc_day(F.col("received_at")))
    batches = list(I.stage_arrivals(store, late).items())
    snapshots = []
    for i, (day, touched) in enumerate(batches):
        bounds = I.apply_arrival(store, day, touched, bounds)
        if i == 1:
            snapshots.append(spark_rows(store.panel()))
            # a stop after this day: it is applied again before going on
            I.apply_arrival(store, day, touched, bounds)
            snapshots.append(spark_rows(store.panel()))
    assert snapshots[0] == snapshots[1]
    assert spark_rows(store.panel()) == spark_rows(_full(readings, register))


def test_untouched_days_are_not_rewritten(spark, small):
    readings, register = small
    store = I.PanelStore(spark, _store_dir())
    clean = clean_readings(readings)
    cutoff = F.lit(_ts("2026-07-01T00:00:00"))
    bounds = I.initial_build(store, clean.filter(F.col("received_at") < cutoff), clean_metadata(register))
    for day, touched in I.stage_arrivals(
        store, clean.filter(F.col("received_at") >= cutoff).withColumn(I.ARRIVAL, utc_day(F.col("received_at")))
    ).items():
        bounds = I.apply_arrival(store, day, touched, bounds)
    files = {}
    for root, _, names in os.walk(store.panel_path):
        for n in names:
            if n.endswith(".parquet"):
                files[os.path.join(root, n)] = os.stat(os.path.join(root, n)).st_mtime_ns
    # a late batch touching only 2026-03-05
    extra = spark.createDataFrame(
        [("P3", "2026-03-05", "0.5", "20", "0", "ok", _ts("2026-07-09T00:00:00"))], READING_SCHEMA
    )
    late = clean_readings(extra).withColumn(I.ARRIVAL, utc_day(F.col("received_at")))
    bounds = (date(2026, 2, 27), date(2026, 3, 10))
    for day, touched in I.stage_arrivals(store, late).items():
        I.apply_arrival(store, day, touched, bounds)
    changed = {p for p, t in files.items() if not os.path.exists(p)}
    assert changed and all("date=2026-03-05" in p for p in changed)
    row = store.panel().filter((F.col("parcel_id") == "P3") & (F.col("date") == date(2026, 3, 5))).first()
    assert row.ndvi_value == 0.5 and not row.missing_reading


def test_replay_on_tables_equals_rebuild(spark, sf001):
    tables = ParcelTables(spark, sf001)
    got = V.incremental_panel_upsert(spark, tables.readings(), tables.metadata(), _store_dir(),
                                     cutoff=_ts("2027-01-15T00:00:00"))
    want = build_panel(tables).select(*PANEL_COLUMNS)
    assert got.count() == want.count()
    rounded = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in want.dtypes]
    assert got.select(*rounded).exceptAll(want.select(*rounded)).isEmpty()


def test_versions_leave_untouched_parcels_alone_and_repeat_safely(spark, small):
    readings, register = small
    root = _store_dir()
    V.incremental_panel_upsert(spark, readings, register, root)
    before = spark_rows(V.current_panel(spark, root))
    extra = spark.createDataFrame(
        [("P3", "2026-03-05", "0.5", "20", "0", "ok", _ts("2026-07-09T00:00:00"))], READING_SCHEMA
    )
    late = clean_readings(extra).withColumn(I.ARRIVAL, utc_day(F.col("received_at")))
    V.apply_arrivals(spark, root, late)
    added = spark.read.parquet(f"{root}/versions").where("arrival_day = date'2026-07-09'")
    assert [(r.parcel_id, r.date) for r in added.collect()] == [("P3", date(2026, 3, 5))]
    after = spark_rows(V.current_panel(spark, root))
    assert len(after) == len(before) and len(set(map(str, after)) - set(map(str, before))) == 1
    V.apply_arrivals(spark, root, late)
    assert spark_rows(V.current_panel(spark, root)) == after
    assert after == spark_rows(_full(readings.union(extra), register))
