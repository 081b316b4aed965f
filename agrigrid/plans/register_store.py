"""The parcel register and the panel built on it as stored tables that only grow.

A change log is applied by appending its records, never by writing stored ones
again. The current register and the validity intervals of its history follow
from the records when they are read, so a late record finds its place too.

The stored panel works the same way: a refresh appends the rows of parcels
whose record is new or differs from the one their rows were built with, and the
rows of parcel-days and calendar days that further readings change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrigrid.operators.panel import calendar_bounds
from agrigrid.plans.incremental import KEYS, days_to_rewrite
from agrigrid.plans.panel_versions import PANEL_ROW
from agrigrid.plans.parcels import (
    PANEL_COLUMNS,
    REGISTER_ATTRIBUTES,
    ParcelTables,
    clean_metadata,
    clean_readings,
    daily_readings,
    observed_days,
    panel_from,
    require_unique_keys,
)
from agrigrid.plans.register import apply_updates, clean_updates, register_history
from agrigrid.sources.sinks import write_parquet
from agrigrid.sources.tables import stored_table, table_exists
from agrigrid.sources.workspace import job_dir

RECORD = "parcel_id string, mill_id string, crop_type string, sowing_date date, area_hectares double, area_invalid boolean"
RECORD_COLUMNS = ("parcel_id", *REGISTER_ATTRIBUTES)
CHANGE = f"{RECORD}, update_id long, updated_at timestamp"
READINGS = "parcel_id string, date date, n long, digest long"
CHANGE_COLUMNS = (*RECORD_COLUMNS, "update_id", "updated_at")


@dataclass(frozen=True)
class RegisterStore:
    """``base``, the register as first delivered, and ``changes``, partitioned by the load that brought them."""

    spark: SparkSession
    root: str

    def start(self, register: DataFrame) -> None:
        """Store the first register. One that is stored already stays, with its changes, unless another one is given.

        The marker, a digest of the register, comes last, for a stop in between.
        """
        rows = register.select(*RECORD_COLUMNS)
        digest = rows.agg(F.count("*").alias("rows"), F.coalesce(F.bit_xor(F.xxhash64(*RECORD_COLUMNS)), F.lit(0)).alias("digest")).first()
        if stored_table(self.spark, f"{self.root}/ready", "rows long, digest long").first() != digest:
            write_parquet(rows, f"{self.root}/base")
            write_parquet(self.spark.createDataFrame([], f"{CHANGE}, load long"), f"{self.root}/changes", partition_by=("load",), dynamic=False)
            write_parquet(self.spark.createDataFrame([digest]), f"{self.root}/ready")

    def base(self) -> DataFrame:
        return stored_table(self.spark, f"{self.root}/base", RECORD)

    def changes(self) -> DataFrame:
        return stored_table(self.spark, f"{self.root}/changes", f"{CHANGE}, load long")

    def add_load(self, changes: DataFrame, load: int) -> None:
        """Store clean ``changes`` as load number ``load``. Repeating a load replaces it and nothing else."""
        rows = changes.select(*CHANGE_COLUMNS).distinct().withColumn("load", F.lit(load).cast("long"))
        write_parquet(rows, f"{self.root}/changes", partition_by=("load",))

    def add_log(self, changes: DataFrame) -> None:
        """Store those of ``changes`` that no earlier load brought."""
        stored = self.changes()
        last = stored.agg(F.max("load")).first()[0]
        self.add_load(changes.select(*CHANGE_COLUMNS).subtract(stored.select(*CHANGE_COLUMNS)), 0 if last is None else last + 1)

    def current(self) -> DataFrame:
        return apply_updates(self.base(), self.changes())

    def history(self) -> DataFrame:
        return register_history(self.base(), self.changes())


@dataclass(frozen=True)
class PanelByRecord:
    """Panel ``rows``, and the ``records`` and ``readings`` they were built with, in one folder for each refresh.

    ``readings`` holds the number and a digest of each parcel-day's readings.
    ``done`` names the refreshes that are complete; it is written last, and
    what a stopped refresh left is neither read nor kept.
    """

    spark: SparkSession
    root: str

    def last(self) -> int:
        """The last complete refresh, or -1."""
        last = stored_table(self.spark, f"{self.root}/done", "id long, refresh long").agg(F.max("refresh")).first()[0]
        return -1 if last is None else last

    def _newest(self, name: str, schema: str, *keys: str) -> DataFrame:
        """The newest row of each key in table ``name``."""
        stored = stored_table(self.spark, f"{self.root}/{name}", f"{schema}, refresh long").where(F.col("refresh") <= self.last())
        newest = Window.partitionBy(*keys).orderBy(F.desc("refresh"))
        return stored.withColumn("age", F.row_number().over(newest)).where("age = 1").drop("age")

    def records(self) -> DataFrame:
        """The record behind each parcel's valid rows, and the refresh that stored it."""
        return self._newest("records", RECORD, "parcel_id")

    def refresh(self, raw_readings: DataFrame, register: DataFrame) -> None:
        """Write the rows that a changed record, further readings or a longer calendar change.

        Readings may be added between refreshes, however late; none may vanish.
        """
        number = self.last() + 1
        write = lambda rows, name: write_parquet(rows, f"{self.root}/{name}/refresh={number}")
        clean = clean_readings(raw_readings)
        changed = register.select(*RECORD_COLUMNS).subtract(self.records().select(*RECORD_COLUMNS))
        known = self._newest("readings", READINGS, *KEYS).drop("refresh")
        dated = clean.where(F.col("date").isNotNull())
        now = dated.groupBy(*KEYS).agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*clean.columns)).alias("digest"))
        write(now.subtract(known), "readings")
        touched = self.spark.read.parquet(f"{self.root}/readings/refresh={number}").select(*KEYS)
        theirs = clean.join(changed.select("parcel_id"), "parcel_id", "left_semi")
        rows = panel_from(daily_readings(theirs), changed, bounds=calendar_bounds(clean, "date")).select(*PANEL_COLUMNS)
        old, new = (tuple(days.agg(F.min("date"), F.max("date")).first()) for days in (known, touched))
        if old[0] is not None and new[0] is not None:
            same = register.join(changed.select("parcel_id"), "parcel_id", "left_anti")
            within = F.col("date").between(*old)
            again = daily_readings(dated.where(within).join(touched, list(KEYS), "left_semi"))
            rows = rows.unionByName(observed_days(again, same).select(*PANEL_COLUMNS))
            added = days_to_rewrite([], old, new)
            if added:
                days = F.array(*[F.lit(day) for day in added])
                rows = rows.unionByName(panel_from(daily_readings(dated.where(~within)), same, days=days).select(*PANEL_COLUMNS))
        write(rows, "rows")
        write(changed, "records")
        write(self.spark.range(1), "done")

    def panel(self) -> DataFrame:
        return self._newest("rows", PANEL_ROW, *KEYS).select(*PANEL_COLUMNS)


# ---------------------------------------------------------------- queries over raw tables


def _store(spark: SparkSession, tables: ParcelTables, job: str) -> RegisterStore:
    """The job's register, set up from the raw one. Refuses null, empty and repeated keys before writing."""
    raw_register = tables.metadata()
    require_unique_keys(raw_register)
    store = RegisterStore(spark, f"{job_dir(spark, job, tables.tables_dir)}/register")
    store.start(clean_metadata(raw_register))
    return store


def run_register_apply_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the change log into the stored register and return the register."""
    tables = ParcelTables(spark, tables_dir)
    store = _store(spark, tables, "register")
    store.add_log(clean_updates(tables.updates()))
    return store.current()


def run_register_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the change log to the stored history and return all versions with their validity."""
    tables = ParcelTables(spark, tables_dir)
    store = _store(spark, tables, "register_history")
    store.add_log(clean_updates(tables.updates()))
    return store.history()


def run_panel_refresh_after_register_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the panel of the first register once, then refresh the parcels that the change log touches."""
    tables = ParcelTables(spark, tables_dir)
    store = _store(spark, tables, "panel_refresh")
    panel = PanelByRecord(spark, f"{job_dir(spark, 'panel_refresh', tables_dir)}/panel")
    if not table_exists(spark, f"{panel.root}/records"):
        panel.refresh(tables.readings(), store.base())
    store.add_log(clean_updates(tables.updates()))
    panel.refresh(tables.readings(), store.current())
    return panel.panel()
