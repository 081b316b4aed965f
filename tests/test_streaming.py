"""Streaming jobs over several arriving files equal their batch versions, and
a stop and restart between files neither loses nor repeats rows."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from agrigrid.plans.parcels import (
    PANEL_COLUMNS,
    clean_metadata,
    clean_readings,
    daily_readings,
    panel_from,
)
from agrigrid.plans.register import apply_updates, clean_updates
from agrigrid.plans.register_store import RegisterStore
from agrigrid.streaming import jobs as S
from agrigrid.streaming.sources import parquet_stream
from tests.compare import spark_rows

READING_FIELDS = ("parcel_id", "date", "ndvi_value", "temperature_c", "rainfall_mm", "sensor_status", "received_at")


def _ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))


def _write_rows(folder: str, name: str, fields: tuple[str, ...], rows: list[tuple]) -> None:
    def arrow_type(field: str) -> pa.DataType:
        if field.endswith("_at"):
            return pa.timestamp("us", tz="UTC")
        return pa.int64() if field == "update_id" else pa.string()

    table = pa.table({f: pa.array([r[i] for r in rows], type=arrow_type(f)) for i, f in enumerate(fields)})
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    # Streams take files by modification time; files written in one go could share it.
    at = os.stat(folder).st_ctime + len(os.listdir(folder))
    os.utime(path, (at, at))


# Arrival files in received_at order; later files repeat days, fix a status,
# reach back before the first calendar and carry undated and unregistered rows.
READING_FILES = [
    [
        ("P1", "2026-03-02", "0.30", "20", "1", "ok", _ts("2026-03-02T08:00:00")),
        ("P1", "2026-03-03", "0.40", "21", "0", "ok", _ts("2026-03-03T08:00:00")),
        ("P2", "2026-03-03", "0.50", "19", "2", "ok", _ts("2026-03-03T09:00:00")),
    ],
    [
        ("P1", "2026-03-03", "0.60", "22", "0", "OK", _ts("2026-03-04T10:00:00")),
        ("P2", "03/03/2026", "0.10", "18", "0", "Error", _ts("2026-03-04T11:00:00")),
        ("P1", "not a date", "0.70", "25", "0", "ok", _ts("2026-03-04T12:00:00")),
    ],
    [
        ("P2", "2026-02-27", "0.20", "15", "0", "ok", _ts("2026-03-05T00:00:00")),
        ("P9", "2026-03-06", "0.90", "25", "0", "ok", _ts("2026-03-06T01:00:00")),
        ("P2", "2026-03-04", None, "abc", "-1", None, _ts("2026-03-06T02:00:00")),
        ("P2", "2026-03-04", "0.4", "12", "1", " ok", _ts("2026-03-06T02:00:00")),
    ],
]
REGISTER = [("P1", "M1", "Cane", "2026-03-03", "2.5"), ("P2", "M2", " maize ", "05/03/2026", "-1")]
REGISTER_SCHEMA = "parcel_id string, mill_id string, crop_type string, sowing_date string, area_hectares string"


@pytest.fixture()
def arrivals(spark):
    """A folder the first two reading files have arrived in, a function that
    delivers the rest, and all readings as one table."""
    folder = _scratch()
    for i, rows in enumerate(READING_FILES[:2]):
        _write_rows(folder, f"part-{i}.parquet", READING_FIELDS, rows)

    def deliver_rest() -> None:
        for i, rows in enumerate(READING_FILES[2:], start=2):
            _write_rows(folder, f"part-{i}.parquet", READING_FIELDS, rows)

    everything = spark.createDataFrame(
        [r for rows in READING_FILES for r in rows],
        "parcel_id string, date string, ndvi_value string, temperature_c string, rainfall_mm string, "
        "sensor_status string, received_at timestamp",
    )
    return folder, deliver_rest, everything


def _stream(spark, folder, schema):
    return parquet_stream(spark, folder, schema, max_files_per_trigger=1)


def _run_twice(spark, arrivals, start):
    """Run a stream over the first files, stop, deliver the rest, resume."""
    folder, deliver_rest, everything = arrivals
    start(_stream(spark, folder, everything.schema)).awaitTermination()
    deliver_rest()
    start(_stream(spark, folder, everything.schema)).awaitTermination()
    return everything


def test_clean_readings_stream(spark, arrivals):
    out = _scratch()
    everything = _run_twice(spark, arrivals, lambda s: S.clean_readings_stream(s, f"{out}/t", f"{out}/c"))
    got = spark.read.parquet(f"{out}/t")
    assert spark_rows(got) == spark_rows(clean_readings(everything))


def test_daily_collapse_stream(spark, arrivals):
    out = _scratch()
    everything = _run_twice(spark, arrivals, lambda s: S.daily_collapse_stream(s, out, f"{out}/c"))
    got = spark.read.parquet(f"{out}/daily").select(*daily_readings(clean_readings(everything)).columns)
    assert spark_rows(got) == spark_rows(daily_readings(clean_readings(everything)))


def test_panel_upsert_stream(spark, arrivals):
    out = _scratch()
    register = clean_metadata(spark.createDataFrame(REGISTER, REGISTER_SCHEMA))
    everything = _run_twice(spark, arrivals,
                            lambda s: S.panel_upsert_stream(s, register, f"{out}/store", f"{out}/c"))
    got = spark.read.parquet(f"{out}/store/panel").select(*PANEL_COLUMNS)
    want = panel_from(daily_readings(clean_readings(everything)), register).select(*PANEL_COLUMNS)
    assert spark_rows(got) == spark_rows(want)
    assert got.agg(F.min("date")).first()[0] == date(2026, 2, 27)


def test_quality_counts_stream(spark, arrivals):
    out = _scratch()
    everything = _run_twice(spark, arrivals, lambda s: S.quality_counts_stream(s, f"{out}/t", f"{out}/c"))
    got = spark.read.parquet(f"{out}/t").select(*S.QUALITY_COUNT_COLUMNS)
    clean = clean_readings(everything)
    want = clean.groupBy(F.to_date("received_at").alias("received_day")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("date").isNull()).alias("undated_rows"),
        F.count_if(F.col("sensor_status") == "unknown").alias("unknown_status_rows"),
        F.count_if(F.col("sensor_status") == "error").alias("error_status_rows"),
        F.count_if("ndvi_invalid").alias("invalid_ndvi_rows"),
    )
    assert spark_rows(got) == spark_rows(want)


def test_register_merge_ignores_older_change_arriving_late(spark):
    folder, out = _scratch(), _scratch()
    fields = ("update_id", "parcel_id", "mill_id", "crop_type", "sowing_date", "area_hectares", "updated_at")
    files = [
        [(1, "P1", "M9", "soy", "2026-03-10", "3", _ts("2026-05-02T00:00:00")),
         (2, "P3", "M3", "cane", "2026-04-01", "1", _ts("2026-05-01T00:00:00"))],
        # older than the change already applied to P1: must not win
        [(3, "P1", "M8", "rice", None, "4", _ts("2026-05-01T00:00:00")),
         (4, " ", "M3", "cane", None, "1", _ts("2026-05-03T00:00:00"))],
        [(5, "P2", None, None, None, None, _ts("2026-05-04T00:00:00"))],
    ]
    rows = [r for f in files for r in f]
    updates = spark.createDataFrame(
        rows, "update_id bigint, parcel_id string, mill_id string, crop_type string, sowing_date string, "
              "area_hectares string, updated_at timestamp")
    register = clean_metadata(spark.createDataFrame(REGISTER, REGISTER_SCHEMA))
    for i, f in enumerate(files):
        _write_rows(folder, f"part-{i}.parquet", fields, f)
    stream = parquet_stream(spark, folder, updates.schema, max_files_per_trigger=1)
    store = RegisterStore(spark, f"{out}/r")
    S.register_merge_stream(stream, register, store, f"{out}/c").awaitTermination()
    got = store.current()
    assert spark_rows(got) == spark_rows(apply_updates(register, clean_updates(updates)))
    p1 = got.filter("parcel_id = 'P1'").first()
    assert p1.mill_id == "M9" and p1.crop_type == "soy"


def test_windowed_volume_drops_readings_after_their_day_closed(spark):
    folder, out = _scratch(), _scratch()
    t = _ts("2026-04-01T00:00:00")
    files = [
        [("P1", f"2026-03-{d:02d}", "0.5", "20", "0", "ok", t) for d in range(1, 11)],
        [("P1", "2026-03-20", "0.5", "20", "0", "ok", t)],
        # March 2 closed once March 20 was seen (3 days allowed): dropped
        [("P2", "2026-03-02", "0.5", "20", "0", "ok", t), ("P2", "2026-03-18", "0.5", "20", "0", "ok", t)],
        [("P1", "2026-03-30", "0.5", "20", "0", "ok", t)],
    ]
    for i, f in enumerate(files):
        _write_rows(folder, f"part-{i}.parquet", READING_FIELDS, f)
    schema = spark.read.parquet(os.path.join(folder, "part-0.parquet")).schema
    stream = parquet_stream(spark, folder, schema, max_files_per_trigger=1)
    S.windowed_volume_stream(stream, f"{out}/v", f"{out}/c", lateness_days=3).awaitTermination()
    got = dict(spark.read.parquet(f"{out}/v").select("reading_day", "readings").collect())
    assert got[date(2026, 3, 2)] == 1
    assert got[date(2026, 3, 18)] == 1 and got[date(2026, 3, 20)] == 1
    assert date(2026, 3, 30) not in got
