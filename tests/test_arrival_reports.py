"""Reports by arrival day: changes of the date order against a plain search, summaries against recomputed ones."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from agrigrid.functions.dates import utc_day
from agrigrid.plans import summary_log as S
from agrigrid.plans.date_order import date_order_switches
from agrigrid.plans.parcels import ParcelTables, clean_metadata, clean_readings, crop_summary, daily_readings, observed_days


def _date(day, month, year):
    try:
        return date(year, month, day)
    except ValueError:
        return None


def plain_switch(readings):
    """Try every day and both orders; ``readings`` are pairs of arrival day and date text."""
    votes = []
    for received, text in readings:
        a, b, year = map(int, text.split("/"))
        day_first, month_first = (d if d and d <= received else None for d in (_date(a, b, year), _date(b, a, year)))
        if day_first != month_first:
            votes.append((received, "day_first" if not month_first or (day_first and day_first > month_first) else "month_first"))
    days = sorted({day for day, _ in votes})
    orders = ("day_first", "month_first")
    unswitched = min((sum(vote != order for _, vote in votes) for order in orders), default=0)
    switches = [
        (sum((vote == after) if day < start else (vote != after) for day, vote in votes), start, after) for start in days[1:] for after in orders
    ]
    best = min(switches, default=None)
    return (best[1], best[2], best[0], unswitched, len(votes)) if best and best[0] < unswitched else None


def test_switches_equal_a_plain_search(spark):
    pick = random.Random(4)
    rows, expected = [], {}
    for parcel in range(60):
        start, own = pick.randint(0, 40), []
        for _ in range(pick.randint(0, 30)):
            offset = pick.randint(0, 40)
            received = date(2026, 5, 20) + timedelta(days=offset)
            true = received - timedelta(days=pick.choice((0, 0, 1, 3, 30)))
            swap = (offset >= start) != (pick.random() < 0.1)
            own.append((received, f"{true.month}/{true.day}/2026" if swap else f"{true.day}/{true.month}/2026"))
        if found := plain_switch(own):
            expected[f"P{parcel}"] = found
        rows += [(f"P{parcel}", text, datetime(day.year, day.month, day.day, 12, tzinfo=timezone.utc)) for day, text in own]
    at = datetime(2026, 5, 20, tzinfo=timezone.utc)
    rows += [("", "3/4/2026", at), (None, "3/4/2026", at), ("Q", "2026-04-03", at), ("Q", None, at), ("Q", "99/99/2026", at)]
    clean = spark.createDataFrame(rows, "parcel_id string, date_raw string, received_at timestamp")
    got = {r.parcel_id: tuple(r)[1:] for r in date_order_switches(clean).collect()}
    assert len(expected) > 20 and got == expected


def test_log_equals_the_summary_of_each_day(spark, sf001):
    tables = ParcelTables(spark, sf001)
    day = utc_day(F.col("received_at"))
    clean, register = clean_readings(tables.readings()), clean_metadata(tables.metadata())
    log = S.run_crop_summary_by_arrival_day(spark, sf001).collect()
    days = sorted({r.received_day for r in log})
    for at in (days[0], days[len(days) // 4], days[len(days) // 2], days[-1]):
        summary = {r.crop_type: r for r in crop_summary(observed_days(daily_readings(clean.where(day <= F.lit(at))), register)).collect()}
        touched = clean.where(day == F.lit(at)).where("date IS NOT NULL").join(register, "parcel_id").select("crop_type").distinct()
        expected = {r.crop_type: tuple(summary[r.crop_type])[1:] for r in touched.collect() if r.crop_type in summary}
        assert {r.crop_type: tuple(r)[2:] for r in log if r.received_day == at} == {
            crop: tuple(pytest.approx(value) if value is not None else None for value in row) for crop, row in expected.items()
        }
    newest = {r.crop_type: r.received_day for r in sorted(log, key=lambda r: r.received_day)}
    last = {r.crop_type: r.n_parcels for r in log if r.received_day == newest[r.crop_type]}
    assert last == {r.crop_type: r.n_parcels for r in crop_summary(observed_days(daily_readings(clean), register)).collect()}
