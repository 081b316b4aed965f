"""The stored register and panel take a second change log without writing old rows again."""

from __future__ import annotations

import glob
import tempfile
from datetime import datetime, timezone

from agrigrid.plans.parcels import clean_metadata, clean_readings, daily_readings, panel_from
from agrigrid.plans.register import apply_updates, register_drift, register_history
from agrigrid.plans.register_store import CHANGE, PanelByRecord, RegisterStore
from tests.compare import spark_rows


def _at(month: int) -> datetime:
    return datetime(2026, month, 1, tzinfo=timezone.utc)


REGISTER = [("P1", "M1", "cane", None, 1.0, False), ("P2", "M1", "rice", None, 2.0, False)]
FIRST = [("P1", "M2", "cane", None, 1.0, False, 1, _at(3)), ("P3", "M3", "soy", None, 3.0, False, 2, _at(4))]
#: The last one is late: it is older than a change that is stored already.
SECOND = [("P3", "M3", "soy", None, 4.0, False, 3, _at(6)), ("P1", "M9", "rice", None, 1.0, False, 4, _at(2))]
READINGS = [(p, f"2026-03-0{d}", "0.5", "20", "0", "ok", _at(3)) for p in ("P1", "P2", "P3") for d in (1, 3)]


def _store(spark) -> RegisterStore:
    store = RegisterStore(spark, tempfile.mkdtemp(prefix="register-"))
    store.start(spark.createDataFrame(REGISTER, store.base().schema))
    return store


def test_second_log_equals_rebuild_and_leaves_files_alone(spark):
    store = _store(spark)
    changes = lambda rows: spark.createDataFrame(rows, CHANGE)
    store.add_log(changes(FIRST))
    before = set(glob.glob(f"{store.root}/*/**/*.parquet", recursive=True))
    store.add_log(changes(FIRST + SECOND))
    store.add_log(changes(FIRST + SECOND))
    after = set(glob.glob(f"{store.root}/*/**/*.parquet", recursive=True))
    assert before < after
    assert store.changes().count() == 4
    assert spark_rows(store.current()) == spark_rows(apply_updates(store.base(), changes(FIRST + SECOND)))
    assert spark_rows(store.history()) == spark_rows(register_history(store.base(), changes(FIRST + SECOND)))
    p1 = [(row.mill_id, row.valid_to is None) for row in store.history().where("parcel_id = 'P1'").orderBy("valid_from").collect()]
    assert p1 == [("M1", False), ("M9", False), ("M2", True)]


def test_refresh_writes_changed_parcels_only(spark):
    store = _store(spark)
    readings = spark.createDataFrame(
        READINGS,
        "parcel_id string, date string, ndvi_value string, temperature_c string, rainfall_mm string, "
        "sensor_status string, received_at timestamp",
    )
    panel = PanelByRecord(spark, f"{store.root}/panel")
    panel.refresh(readings, store.base())
    store.add_log(spark.createDataFrame(FIRST, CHANGE))
    panel.refresh(readings, store.current())
    panel.refresh(readings, store.current())
    rows = spark.read.parquet(f"{panel.root}/rows").groupBy("refresh", "parcel_id").count().collect()
    assert sorted(map(tuple, rows)) == [(0, "P1", 3), (0, "P2", 3), (1, "P1", 3), (1, "P3", 3)]
    want = panel_from(daily_readings(clean_readings(readings)), store.current())
    assert spark_rows(panel.panel()) == spark_rows(want)


def test_refresh_takes_in_further_readings(spark):
    store = _store(spark)
    schema = (
        "parcel_id string, date string, ndvi_value string, temperature_c string, rainfall_mm string, "
        "sensor_status string, received_at timestamp"
    )
    panel = PanelByRecord(spark, f"{store.root}/panel")
    panel.refresh(spark.createDataFrame(READINGS, schema), store.base())
    store.add_log(spark.createDataFrame(FIRST, CHANGE))
    # A repeated day, a gap that fills late, days before and after the calendar, and one of an unknown parcel.
    further = [("P2", "2026-03-01", "0.7"), ("P2", "2026-03-02", "0.3"), ("P2", "2026-02-27", "0.2"), ("P1", "2026-03-05", "0.4"), ("P9", "2026-03-06", "0.1")]
    readings = spark.createDataFrame(READINGS + [(*r, "21", "1", "ok", _at(2)) for r in further], schema)
    panel.refresh(readings, store.current())
    want = spark_rows(panel_from(daily_readings(clean_readings(readings)), store.current()))
    assert spark_rows(panel.panel()) == want and len(want) == 3 * 8
    written = spark.read.parquet(f"{panel.root}/rows").where("refresh = 1 and parcel_id = 'P2'")
    assert written.count() == 2 + 5
    panel.refresh(readings, store.current())
    assert spark.read.parquet(f"{panel.root}/rows").where("refresh = 2").isEmpty()
    assert spark_rows(panel.panel()) == want


def test_drift_names_changed_fields(spark):
    store = _store(spark)
    store.add_log(spark.createDataFrame(FIRST + SECOND, CHANGE))
    rows = register_drift(store.history(), _at(1), _at(12)).collect()
    assert sorted((row.parcel_id, row.change, row.changed_fields) for row in rows) == [("P1", "changed", "mill_id"), ("P3", "added", None)]
    back = register_drift(store.history(), _at(12), _at(1)).collect()
    assert sorted((row.parcel_id, row.change, row.new_mill_id) for row in back) == [("P1", "changed", "M1"), ("P3", "vanished", None)]


def test_another_first_register_starts_anew(spark):
    store = RegisterStore(spark, tempfile.mkdtemp(prefix="register-") + "/store")
    fields = "parcel_id string, mill_id string, crop_type string, sowing_date string, area_hectares string"
    given = lambda *rows: clean_metadata(spark.createDataFrame([(key, "M1", crop, "2026-03-01", "1") for key, crop in rows], fields))
    change = given(("P1", "beet")).drop("notes").selectExpr("*", "1L AS update_id", "TIMESTAMP '2026-05-01' AS updated_at")
    current = lambda: {(r.parcel_id, r.crop_type) for r in store.current().collect()}
    for _ in range(2):  # the same register again keeps its changes
        store.start(given(("P1", "cane"), ("P2", "cane")))
        store.add_log(change)
        assert current() == {("P1", "beet"), ("P2", "cane")}
    store.start(given(("P1", "cane")))
    assert current() == {("P1", "cane")}
