"""The store of deliveries against panels rebuilt from the readings that should count."""

from __future__ import annotations

import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from agrigrid.functions.dates import utc_day
from agrigrid.plans import arrival_store as A
from agrigrid.plans.incremental import arrival_state
from agrigrid.plans.parcels import (
    ParcelTables, RegisterKeyError, audit_counts, audit_tests, clean_metadata, clean_readings, daily_audit, daily_readings, panel_from,
)
from tests.compare import spark_rows
from tests.test_delivery_jobs import readings, register


def arrival():
    return utc_day(F.col("received_at"))


def arrived(raw):
    return clean_readings(raw).withColumn(A.ARRIVAL, arrival())


def rebuilt(raw, raw_register):
    return spark_rows(panel_from(daily_readings(clean_readings(raw)), clean_metadata(raw_register)))


@pytest.fixture
def store(spark):
    return A.ArrivalStore(spark, tempfile.mkdtemp(prefix="arrivals-") + "/store")


@pytest.fixture(scope="module")
def raw(spark):
    return readings(spark, [
        ("P1", "2026-03-01", "0.1", "ok", (3, 1, 9)),
        ("P1", "2026-03-01", "0.3", "error", (3, 2, 9)),
        ("P2", "2026-03-05", "0.3", "ok", (3, 2, 9)),  # widens the calendar at its end
        ("P2", "2026-02-27", "0.5", "ok", (3, 4, 9)),  # and at its beginning
        ("P1", "?", "0.5", "ok", (3, 5, 9)),
        ("gone", "2026-03-07", "0.5", "ok", (3, 6, 9)),  # a parcel that is not registered
        (None, "2026-03-02", "5", "", (3, 6, 9)),
        ("P1", "2026-03-01", "0.2", "ok", (3, 7, 9)),
    ])


def march(*days):
    return [date(2026, 3, day) for day in days]


def test_states_are_merged_by_as_many_tasks_as_set(spark, raw):
    """Small shuffled partitions are not put together, as merging takes much more memory than they do."""
    assert arrival_state(arrived(raw)).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_withdrawn_deliveries_leave_no_trace_and_can_return(spark, store, raw):
    parcels = register(spark, "P1", "P2")
    store.start(parcels, arrived(raw))
    whole = rebuilt(raw, parcels)
    assert spark_rows(store.panel()) == whole
    for _ in range(2):  # the second time, and a day that never came, change nothing
        store.withdraw(march(2, 6, 20))
        assert spark_rows(store.panel()) == rebuilt(raw.where(~F.dayofmonth("received_at").isin(2, 6)), parcels)
    store.deliver(arrived(raw.where(arrival() == march(2)[0])))
    assert spark_rows(store.panel()) == rebuilt(raw.where(F.dayofmonth("received_at") != 6), parcels)
    store.deliver(arrived(raw.where(arrival() == march(6)[0])))
    assert spark_rows(store.panel()) == whole
    store.withdraw(march(1, 2, 4, 6, 7))  # only an undated reading remains
    assert store.panel().count() == 0


def test_a_new_start_follows_its_input(spark, store, raw):
    store.start(register(spark, "P1", "P2"), arrived(raw))
    store.withdraw(march(1))
    fewer = raw.where(F.dayofmonth("received_at") < 3)
    store.start(register(spark, "P1"), arrived(fewer))
    assert spark_rows(store.panel()) == rebuilt(fewer, register(spark, "P1"))
    store.start(register(spark, "P1"), arrived(raw.limit(0)))
    assert store.panel().count() == 0 == store.audit_trail().count()
    with pytest.raises(RegisterKeyError):
        store.start(register(spark, "P1", " P1"), arrived(raw))


def test_compaction_changes_no_readable_state(spark, store, raw):
    parcels = register(spark, "P1", "P2")
    store.start(parcels, arrived(raw))
    store.withdraw(march(1, 5))
    kept = raw.where(~F.dayofmonth("received_at").isin(1, 5))
    states = {day: rebuilt(kept.where(arrival() <= F.lit(day)), parcels) for day in march(3, 4, 5, 6, 7)}
    trail = spark_rows(store.audit_trail().where("received_day > '2026-03-03'"))
    for _ in range(2):
        store.compact(date(2026, 3, 3))
        for day, expected in states.items():
            assert spark_rows(store.panel(day)) == expected
        assert spark_rows(store.audit_trail().where("received_day > '2026-03-03'")) == trail
    store.release()
    assert spark_rows(store.panel()) == states[date(2026, 3, 7)]
    store.deliver(arrived(raw.where(F.dayofmonth("received_at") == 5)))
    for refused in (lambda: store.panel(date(2026, 3, 2)), lambda: store.withdraw(march(2)), lambda: store.deliver(arrived(raw))):
        with pytest.raises(A.MergedDeliveryError):
            refused()


def test_a_compaction_stopped_before_its_end_changes_nothing(spark, store, raw, monkeypatch):
    parcels = register(spark, "P1", "P2")
    store.start(parcels, arrived(raw))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(A.ArrivalStore, "_switch", stop)
        with pytest.raises(KeyboardInterrupt):
            store.compact(date(2026, 3, 4))
    assert spark_rows(store.panel(date(2026, 3, 1))) == rebuilt(raw.where(arrival() <= "2026-03-01"), parcels)
    store.compact(date(2026, 3, 4))
    assert spark_rows(store.panel()) == rebuilt(raw, parcels)


def test_trail_equals_the_audit_of_each_day(spark, sf001):
    tables = ParcelTables(spark, sf001)
    trail = {row.received_day: row for row in A.run_audit_trail_job(spark, sf001).collect()}
    days = sorted(trail)
    assert len(days) == tables.readings().select(arrival()).distinct().count()
    for day in (days[0], days[len(days) // 3], days[-1]):
        clean, parcels = clean_readings(tables.readings().where(arrival() <= F.lit(day))), clean_metadata(tables.metadata())
        expected = audit_counts(daily_audit(daily_readings(clean, audit_tests())), parcels, panel_from(daily_readings(clean), parcels)).first().asDict()
        assert {name: value for name, value in trail[day].asDict().items() if name != "received_day"} == expected


def test_trail_grows_by_the_days_it_lacks(spark, store, raw):
    parcels = register(spark, "P1", "P2")
    store.start(parcels, arrived(raw.where(F.dayofmonth("received_at") < 4)))
    before = spark_rows(store.extend_trail())
    assert len(before) == 2 and spark_rows(store.extend_trail()) == before
    store.deliver(arrived(raw.where(F.dayofmonth("received_at") >= 4)))
    after = spark_rows(store.extend_trail())
    assert after[:2] == before and len(after) == 6 and after == spark_rows(store.audit_trail())


def test_jobs_equal_rebuilds(spark, sf001):
    tables = ParcelTables(spark, sf001)
    faulty = arrival().between("2026-03-09", "2026-03-15") | (arrival() >= "2026-12-28")
    assert spark_rows(A.run_delivery_withdrawal_job(spark, sf001)) == rebuilt(tables.readings().where(~faulty), tables.metadata())
    assert spark_rows(A.run_panel_store_compaction(spark, sf001)) == rebuilt(tables.readings().where(arrival() <= "2026-10-15"), tables.metadata())
