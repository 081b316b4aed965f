"""Logger reports, the calendar gate, the change feed and silence alerts on hand-built readings."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from agrigrid.plans.change_feed import panel_changes
from agrigrid.plans.panel_reports import crop_uplift_confidence
from agrigrid.plans.parcels import clean_metadata, clean_readings, daily_readings, panel_from
from agrigrid.streaming.jobs import silence_alerts, silence_alerts_stream
from agrigrid.streaming.sources import parquet_stream

SCHEMA = (
    "parcel_id string, date string, ndvi_value string, temperature_c string, rainfall_mm string, "
    "sensor_status string, received_at timestamp"
)
REGISTER = "parcel_id string, mill_id string, crop_type string, sowing_date string, area_hectares string"
JAN = [date(2026, 1, d) for d in range(1, 32)]


def at(day, hour=9):
    return datetime(2026, 1, day, hour, tzinfo=timezone.utc)


def readings(spark, rows):
    return spark.createDataFrame([(key, day, "0.5", temp, "0", status, when) for key, day, temp, status, when in rows], SCHEMA)


def register(spark, *keys):
    return spark.createDataFrame([(key, "M1", "cane", "2026-01-10", "1") for key in keys], REGISTER)


def test_changes_turn_the_old_panel_into_the_new_one(spark):
    rows = [
        ("P1", "2026-01-03", "20", "ok", at(4)), ("P2", "2026-01-05", "20", "ok", at(5)),
        ("P1", "2026-01-03", "20", "ok", at(9)), ("P2", "2026-01-04", "21", "ok", at(9)), ("P9", "2026-01-01", "20", "ok", at(9)),
        ("P2", "2026-01-05", "20", "ok", at(20)),
    ]
    clean, parcels = clean_readings(readings(spark, rows)), clean_metadata(register(spark, "P1", "P2"))

    def panel(until):
        days = panel_from(daily_readings(clean.where(F.col("received_at") < F.lit(until))), parcels).collect()
        return {(r.parcel_id, r.date): tuple(r) for r in days}

    feed = panel_changes(clean, parcels, at(8), at(15)).collect()
    assert sorted((r.change, r.parcel_id, r.date.day) for r in feed) == [
        ("added", "P1", 1), ("added", "P1", 2), ("added", "P2", 1), ("added", "P2", 2), ("changed", "P1", 3), ("changed", "P2", 4),
    ]
    assert panel(at(8)) | {(r.parcel_id, r.date): tuple(r)[1:] for r in feed} == panel(at(15))
    assert {r.change for r in panel_changes(clean, parcels, at(1), at(15)).collect()} == {"added"}
    assert panel_changes(clean, parcels, at(1), at(2)).isEmpty()


def test_silence_is_reported_while_it_lasts(spark):
    week = timedelta(days=7)
    batches = [
        [("P1", at(1)), (" P2", at(1)), ("P3", at(2))],
        [("P2", at(1) + week), (None, at(1) + week)],  # exactly a week is not too long
        [("", at(10))],
        [("P1", at(20)), ("P1", at(31)), ("P2", at(31))],
    ]
    folder, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    none, seen = None, []
    for number, batch in enumerate(batches):
        # Each batch is one file, streamed before the next one arrives.
        readings(spark, [(key, "?", "", "", when) for key, when in batch]).coalesce(1).write.parquet(f"{folder}/{number}")
        schema = spark.read.parquet(f"{folder}/0").schema
        silence_alerts_stream(parquet_stream(spark, f"{folder}/*", schema), out, os.path.join(out, "checkpoint")).awaitTermination()
        seen.append({(r.parcel_id, r.silent_since.day, r.resumed_at and r.resumed_at.day) for r in silence_alerts(spark, out).collect()})
    assert seen == [
        set(), set(), {("P1", 1, none), ("P3", 2, none)},
        {("P1", 1, 20), ("P1", 20, 31), ("P2", 8, 31), ("P3", 2, none)},
    ]


def test_confidence_needs_several_parcels(spark):
    def days(key, crop, after):
        return [(key, JAN[8], crop, 0.2), (key, JAN[9], crop, after)]

    rows = [*days("P1", "cane", 0.3), *days("P2", "cane", 0.5), *days("P3", "corn", 0.5), *days("P4", None, 0.25), *days("P5", None, 0.25)]
    panel = spark.createDataFrame(rows, "parcel_id string, date date, crop_type string, ndvi_value double").select(
        "*", F.lit("ok").alias("sensor_status"), F.lit("M").alias("mill_id"), F.lit(JAN[9]).alias("sowing_date")
    )
    got = {r.crop_type: [v if v is None else round(v, 6) for v in tuple(r)[1:]] for r in crop_uplift_confidence(panel).collect()}
    assert got == {"cane": [2, 0.2, 0.141421, 0.1, 2.0], "corn": [1, 0.3, None, None, None], None: [2, 0.05, 0.0, 0.0, None]}
