"""The core plans agree with their DuckDB statements on the sf0.01 tables."""

from __future__ import annotations

import pytest

from agrigrid.plans import parcels as P
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def tables(spark, sf01):
    return P.ParcelTables(spark, sf01)


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


def test_clean_readings(tables, con):
    assert_same(P.clean_readings(tables.readings()), con, P.CLEAN_READINGS_SQL)


def test_clean_metadata(tables, con):
    assert_same(P.clean_metadata(tables.metadata()), con, P.CLEAN_METADATA_SQL)


def test_daily_readings(tables, con):
    assert_same(P.daily_readings(P.clean_readings(tables.readings())), con, P.DAILY_READINGS_SQL)


def test_panel(tables, con):
    assert_same(P.build_panel(tables), con, P.PANEL_SQL)


def test_trusted_days(tables, con):
    assert_same(P.trusted_days(P.build_panel(tables)), con, P.TRUSTED_DAYS_SQL)


def test_crop_summary(tables, con):
    assert_same(P.crop_summary(P.build_panel(tables)), con, P.CROP_SUMMARY_SQL)


def test_audit(tables, con):
    clean = P.clean_readings(tables.readings())
    register = P.clean_metadata(tables.metadata())
    panel = P.panel_from(P.daily_readings(clean), register)
    assert_same(P.audit_counts(P.daily_audit(P.daily_readings(clean, P.audit_tests())), register, panel), con, P.AUDIT_SQL)
