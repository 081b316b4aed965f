"""Delivery reports on hand-built readings with known results."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from agrigrid.plans import delivery_reports as D
from agrigrid.plans.parcels import ParcelTables, clean_metadata, clean_readings
from agrigrid.plans.reading_reports import run_reading_reconciliation
from tests.test_spread import settings

SCHEMA = (
    "parcel_id string, date string, ndvi_value string, temperature_c string, rainfall_mm string, "
    "sensor_status string, received_at timestamp"
)


def readings(spark, rows):
    return spark.createDataFrame(
        [(key, day, "0.5", "20", "0", "ok", datetime(2026, *at, 9, tzinfo=timezone.utc)) for key, day, at in rows], SCHEMA
    )


def register(spark, keys):
    rows = [(key, "M1", "cane", "2026-03-01", "1") for key in keys]
    return clean_metadata(
        spark.createDataFrame(rows, "parcel_id string, mill_id string, crop_type string, sowing_date string, area_hectares string")
    )


def test_a_flip_to_month_first_shows_on_its_first_day(spark):
    rows = [("P1", "04/03/2026", (3, 4)), ("P1", "03/05/2026", (3, 5)), ("P2", "3/25/2026", (3, 25)), ("P2", "2026/03/05", (3, 5)), ("P2", None, (3, 5))]
    got = {(r.received_day, r.shape): tuple(r)[2:] for r in D.date_format_drift(clean_readings(readings(spark, rows))).collect()}
    assert got == {
        (date(2026, 3, 4), "slash"): (1, 1, 0, 0, True),
        (date(2026, 3, 5), "slash"): (1, 1, 1, 1, False),
        (date(2026, 3, 25), "slash"): (1, 0, 0, 1, False),
        (date(2026, 3, 5), "9/9/9"): (1, 0, 0, 0, True),
        (date(2026, 3, 5), None): (1, 0, 0, 0, True),
    }


def test_lineage_keeps_every_placed_reading_as_delivered(spark, sf001):
    rows = [(" P1", "2026-03-04", (3, 4)), ("P1", "4/3/2026", (3, 9)), ("P9", "2026-03-04", (3, 4)), ("P1", "?", (3, 4))]
    got = D.panel_lineage(readings(spark, rows), register(spark, ["P1"])).collect()
    assert {(r.parcel_id, r.date, r.source_rows, r.raw_parcel_id, r.raw_date) for r in got} == {
        ("P1", date(2026, 3, 4), 2, " P1", "2026-03-04"),
        ("P1", date(2026, 3, 4), 2, "P1", "4/3/2026"),
    }
    assert D.run_parcel_lineage_report(spark, sf001).count() == run_reading_reconciliation(spark, sf001).first().placed_rows


def test_lineage_leaves_the_readings_of_busy_parcels_in_place(spark):
    """Half of the readings come from one parcel, the others from very many."""
    n, here = F.col("id"), F.spark_partition_id().cast("string")
    key = F.when(n % 2 == 0, "busy").otherwise(F.concat(F.lit("P"), F.floor(n / 4)))
    day = F.date_add(F.lit(date(2026, 3, 1)), (n % 20).cast("int")).cast("string")
    values = {"parcel_id": key, "date": day, "ndvi_value": F.lit("0.5"), "temperature_c": F.lit("20"), "rainfall_mm": here, "sensor_status": F.lit("ok")}
    given = spark.range(0, 20_000, 1, 4).select(*(c.alias(name) for name, c in values.items()), F.current_timestamp().alias("received_at"))
    known = given.select("parcel_id").distinct()
    with settings(spark, spark__sql__autoBroadcastJoinThreshold="-1"):
        got = D.panel_lineage(given, known).select("*", F.spark_partition_id().cast("string").alias("at")).cache()
        assert got.count() == 20_000
        assert {tuple(r) for r in got.select(F.col("parcel_id") == "busy", "source_rows").distinct().collect()} == {(True, 1000), (False, 1)}
        assert got.where("parcel_id = 'busy' AND at <> raw_rainfall_mm").isEmpty()
        got.unpersist()


def test_repairs_of_orphan_keys(spark):
    rows = [("px1", "2026-03-04", (3, 4)), ("px1", "2026-03-05", (3, 5)), ("PX1", "2026-03-04", (3, 4)), ("P X2", "?", (3, 4)), ("", "2026-03-04", (3, 4)), ("QQ", "2026-03-04", (3, 4))]
    got = D.orphan_key_repairs(clean_readings(readings(spark, rows)), register(spark, ["PX1", "PX2", "P X2"])).collect()
    assert {tuple(r) for r in got} == {("px1", "PX1", 1, 2, 1), ("P X2", "PX2", 2, 1, 0), ("P X2", "P X2", 2, 1, 0)}


def test_tables_without_readings(spark, sf001):
    none = clean_readings(ParcelTables(spark, sf001).readings().limit(0))
    assert D.date_format_drift(none).count() == D.orphan_key_repairs(none, register(spark, ["P1"])).count() == 0
