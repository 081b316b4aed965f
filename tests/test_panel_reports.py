"""Panel analyses on small panels built in the test, including rows that must
be left out: null or failed readings, days outside both sowing windows and a
parcel without a sowing date."""

from __future__ import annotations

import datetime as dt

from agrigrid.plans.panel_reports import heat_stress_days

PANEL_SCHEMA = (
    "parcel_id string, date date, sowing_date date, crop_type string, mill_id string, "
    "temperature_c double, sensor_status string"
)


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_heat_stress_days_counts_only_trusted_days_in_the_windows(spark):
    sown = _day("2024-03-10")
    rows = [
        ("p1", _day("2024-03-05"), sown, "maize", "m1", 35.0, "ok"),      # before, at the threshold
        ("p1", _day("2024-03-06"), sown, "maize", "m1", 34.9, "ok"),      # before, just below
        ("p1", _day("2024-03-07"), sown, "maize", "m1", None, "ok"),      # no valid temperature
        ("p1", _day("2024-03-08"), sown, "maize", "m1", 40.0, "error"),   # failed sensor
        ("p1", _day("2024-03-10"), sown, "maize", "m1", 36.0, "ok"),      # sowing day: after
        ("p1", _day("2024-04-09"), sown, "maize", "m1", 20.0, "ok"),      # last after day
        ("p1", _day("2024-04-10"), sown, "maize", "m1", 41.0, "ok"),      # past the after window
        ("p1", _day("2024-01-01"), sown, "maize", "m1", 45.0, "ok"),      # before the before window
        ("p2", _day("2024-03-05"), None, "rice", "m2", 39.0, "ok"),       # no sowing date
    ]
    panel = spark.createDataFrame(rows, PANEL_SCHEMA)
    got = sorted(tuple(r) for r in heat_stress_days(panel).collect())
    assert got == [
        ("p1", "maize", "m1", "after", 2, 1, 0.5, 36.0),
        ("p1", "maize", "m1", "before", 2, 1, 0.5, 35.0),
    ]


def test_heat_stress_threshold_is_a_parameter(spark):
    sown = _day("2024-03-10")
    rows = [("p1", _day("2024-03-11"), sown, "maize", "m1", 30.0, "ok")]
    panel = spark.createDataFrame(rows, PANEL_SCHEMA)
    (row,) = heat_stress_days(panel, threshold_c=30.0).collect()
    assert (row.heat_days, row.heat_share) == (1, 1.0)


COHORT_SCHEMA = "parcel_id string, date date, sowing_date date, crop_type string, ndvi_value double, sensor_status string"


def test_sowing_cohorts_split_a_crop_by_sowing_week(spark):
    from agrigrid.plans.panel_reports import crop_summary_by_sowing_cohort

    sunday, monday = _day("2024-03-10"), _day("2024-03-11")
    rows = [
        ("p1", _day("2024-03-09"), sunday, "maize", 0.2, "ok"),     # before
        ("p1", _day("2024-03-10"), sunday, "maize", 0.4, "ok"),     # after
        ("p2", _day("2024-03-10"), monday, "maize", 0.3, "ok"),     # before
        ("p2", _day("2024-03-12"), monday, "maize", 0.5, "ok"),     # after
        ("p2", _day("2024-03-13"), monday, "maize", 0.9, "error"),  # failed sensor
        ("p2", _day("2024-03-14"), monday, "maize", None, "ok"),    # no valid NDVI
    ]
    panel = spark.createDataFrame(rows, COHORT_SCHEMA)
    got = sorted(tuple(r) for r in crop_summary_by_sowing_cohort(panel).collect())
    assert got == [
        ("maize", _day("2024-03-04"), 0.2, 0.4, 1),
        ("maize", _day("2024-03-11"), 0.3, 0.5, 1),
    ]
