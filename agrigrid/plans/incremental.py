"""Incremental maintenance of the daily panel as readings arrive.

A stored panel is kept current without rebuilding it: each arrival batch
(one UTC day of received readings) rewrites only the panel days its readings
touch, plus every day by which the calendar widens.

Storage layout below one folder:

- ``register``: the clean register the panel is built against.
- ``state/base``: partial daily state (see ``operators.mergeable``) of the
  readings the panel was first built from.
- ``state/arrivals``: partial daily state of each later batch, partitioned by
  ``arrival_day`` and sorted by ``date`` inside each partition, so a read for
  a few days skips the other row groups.  Writing a batch replaces exactly its
  own partition, so offering a batch again after a stop rewrites the same rows
  instead of adding them.
- ``panel``: the daily panel, partitioned by ``date``.

Daily means cannot be updated in place, but their sums and non-null counts
can: a day's merged row is recomputed from the partial states of all batches
received so far, which is the same row a full rebuild gives.  Each panel day
that a batch touches is rebuilt from those states for every registered parcel
and its ``date`` partition replaced (dynamic partition overwrite); untouched
days are never rewritten.  Every step writes the same rows when repeated, so
a batch rerun after a stop leaves the same table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrigrid.functions.dates import utc_day
from agrigrid.operators.mergeable import finalise_state, merge_state, partial_state
from agrigrid.operators.spread import grouping_tasks
from agrigrid.plans.jobs import DEFAULT_CUTOFF, read_panel_table
from agrigrid.plans.parcels import (
    PANEL_COLUMNS,
    STATUS_SEVERITY,
    ParcelTables,
    clean_metadata,
    clean_readings,
    panel_from,
)
from agrigrid.plans.parcels import require_unique_keys
from agrigrid.sources.sinks import by_partition, write_parquet
from agrigrid.sources.workspace import job_dir

KEYS = ("parcel_id", "date")
MEANS = ("ndvi_value", "temperature_c", "rainfall_mm")
WORST = {"sensor_status": STATUS_SEVERITY}
FLAGS = {
    "had_bad_sensor": "is_bad_sensor",
    "had_invalid_ndvi": "ndvi_invalid",
    "had_invalid_temperature": "temperature_invalid",
    "had_invalid_rainfall": "rainfall_invalid",
}
ARRIVAL = "arrival_day"


def daily_state(
    clean: DataFrame, extra_keys: Iterable[str] = (), keep_undated: bool = False, counts: Mapping[str, Column] | None = None
) -> DataFrame:
    """Partial daily state of clean readings.  Undated readings are left out
    unless ``keep_undated``: they never reach the panel or its calendar."""
    rows = clean if keep_undated else clean.filter(F.col("date").isNotNull())
    return partial_state(rows, (*extra_keys, *KEYS), MEANS, WORST, FLAGS, counts=counts)


def arrival_state(clean: DataFrame, key: str = ARRIVAL, large: Column | None = None, **options) -> DataFrame:
    """``daily_state`` of each batch ``key``, dealt out to be written by batch.

    The readings are shuffled once, by batch and a share of its parcel-days.
    They are merged where they are written, so no task has to keep the days of
    all that it read, and a batch has few files. Batches that are ``large``,
    such as all readings before the first increment, go to all tasks in equal
    shares. The number of tasks grows with the readings, and small partitions
    are not put together, as merging takes many times the memory of the
    compact rows by which Spark would do so.
    """
    few = max(1, int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 8)
    parcel_day = F.hash(*KEYS)
    share = F.pmod(parcel_day, F.lit(few))
    if large is not None:
        share = F.when(large, parcel_day).otherwise(share)
    dealt = clean.withColumn("__share", F.hash(key, share)).repartition(grouping_tasks(clean), "__share")
    return daily_state(dealt, (key, "__share"), **options).drop("__share")


def daily_from_state(state: DataFrame, partitions: int | None = None) -> DataFrame:
    """Merged daily rows, as ``daily_readings`` gives them, from partial state.

    A parcel has no more states than days and batches, however many readings
    it sends, so they are brought together by parcel, as the panel needs them.
    Spark chooses the number of ``partitions`` unless it is given.
    """
    by_parcel = state.repartition(*[partitions] if partitions else [], "parcel_id")
    merged = finalise_state(merge_state(by_parcel, KEYS, MEANS, WORST, FLAGS), KEYS, MEANS, WORST, FLAGS)
    return merged.select(
        *KEYS, *MEANS, "source_rows", *FLAGS, "sensor_status",
        (F.col("sensor_status") != F.lit(STATUS_SEVERITY.order[0])).alias("is_bad_sensor"),
        (F.col("source_rows") > F.lit(1)).alias("was_duplicate_key"),
    )


def _days_between(lo: date, hi: date) -> list[date]:
    return [lo + timedelta(days=i) for i in range((hi - lo).days + 1)]


def in_days(days: list[date | None]) -> Column:
    """``date`` is one of ``days`` (a None entry matches undated rows)."""
    known = [d for d in days if d is not None]
    test = F.col("date").isin(*[F.lit(d) for d in known]) if known else F.lit(False)
    return test | F.col("date").isNull() if None in days else test


class PanelStore:
    """The stored register, partial states and panel of one incremental pipeline."""

    def __init__(self, spark: SparkSession, root: str, batch_col: str = ARRIVAL):
        self.spark = spark
        self.root = root.rstrip("/")
        self.batch_col = batch_col
        self.register_path = f"{self.root}/register"
        self.base_path = f"{self.root}/state/base"
        self.arrivals_path = f"{self.root}/state/arrivals"
        self.panel_path = f"{self.root}/panel"
        self._tables: dict[str, DataFrame] = {}

    def _table(self, path: str) -> DataFrame:
        """The table at ``path``, listed once and reused until it is rewritten
        (listing a partitioned table is itself a distributed job)."""
        if path not in self._tables:
            self._tables[path] = self.spark.read.parquet(path)
        return self._tables[path]

    def _written(self, path: str) -> None:
        self._tables.pop(path, None)

    def register(self) -> DataFrame:
        return self._table(self.register_path)

    def panel(self) -> DataFrame:
        return read_panel_table(self.spark, self.panel_path)

    def state_until(self, arrival_day: date | None, days: list[date] | None) -> DataFrame:
        """Partial states of ``days`` (all days when None) from the base and
        from every batch that arrived on or before ``arrival_day``."""
        base = self._table(self.base_path)
        if days is not None:
            base = base.filter(in_days(days))
        if arrival_day is None:
            return base
        arrivals = self._table(self.arrivals_path).filter(F.col(self.batch_col) <= F.lit(arrival_day))
        if days is not None:
            arrivals = arrivals.filter(in_days(days))
        return base.unionByName(arrivals.drop(self.batch_col))

    def bounds_before(self, batch) -> tuple[date | None, date | None]:
        """Calendar bounds from the base and the batches before ``batch``."""
        earlier = self._table(self.arrivals_path).filter(F.col(self.batch_col) < F.lit(batch)).select("date")
        both = self._table(self.base_path).select("date").unionByName(earlier)
        lo, hi = both.agg(F.min("date"), F.max("date")).first()
        return lo, hi

    def _write_panel(self, rows: DataFrame, dynamic: bool) -> None:
        """Write panel rows as date partitions; a day with many parcels gets several tasks and files."""
        write_parquet(by_partition(rows.select(*PANEL_COLUMNS), "date", "parcel_id"), self.panel_path, partition_by=("date",), dynamic=dynamic)

    def write_whole_panel(self, bounds: tuple[date | None, date | None]) -> None:
        """Replace the whole panel with the one the base state gives over
        ``bounds`` (empty when they are null)."""
        lo, hi = (F.lit(b).cast("date") for b in bounds)
        daily = daily_from_state(self.state_until(None, None))
        self._write_panel(panel_from(daily, self.register(), bounds=(lo, hi)), dynamic=False)

    def write_panel_days(self, days: list[date], arrival_day: date) -> None:
        """Rebuild the panel rows of ``days`` for every registered parcel from
        the states received by ``arrival_day`` and replace only those date
        partitions."""
        if not days:
            return
        first, last = min(days), max(days)
        if len(days) == (last - first).days + 1:
            span = {"bounds": (F.lit(first), F.lit(last))}
        else:
            span = {"days": F.array(*[F.lit(d) for d in days])}
        self._write_panel(panel_from(daily_from_state(self.state_until(arrival_day, days)), self.register(), **span), dynamic=True)


def initial_build(store: PanelStore, clean: DataFrame, register: DataFrame) -> tuple[date | None, date | None]:
    """Store the register and the state of ``clean``, clear any staged
    batches, then write the whole panel; return the calendar bounds."""
    write_parquet(register, store.register_path)
    store._written(store.register_path)
    base = daily_state(clean)
    write_parquet(base.sortWithinPartitions("date"), store.base_path)
    store._written(store.base_path)
    stage_arrivals(store, clean.limit(0).withColumn(store.batch_col, F.lit(None).cast("date")), replace_all=True)
    lo, hi = store._table(store.base_path).agg(F.min("date"), F.max("date")).first()
    store.write_whole_panel((lo, hi))
    return lo, hi


def stage_arrivals(store: PanelStore, clean_with_arrival: DataFrame,
                   replace_all: bool = False) -> dict[date, list[date]]:
    """Store the partial state of each arrival batch and return, per arrival
    day, the reading days it touches.  Only the batches present are replaced,
    unless ``replace_all``.  The returned map has at most one entry per
    (arrival day, calendar day), however many readings there are."""
    key = store.batch_col
    state = arrival_state(clean_with_arrival, key, large=F.lit(True))
    write_parquet(state.sortWithinPartitions(key, "date"), store.arrivals_path, partition_by=(key,), dynamic=not replace_all)
    store._written(store.arrivals_path)
    staged = store.spark.read.schema(state.schema).parquet(store.arrivals_path)
    batches = clean_with_arrival.select(key).distinct()
    pairs = staged.join(batches, key, "left_semi").select(key, "date").distinct()
    touched: dict = {}
    for batch, day in pairs.collect():
        touched.setdefault(batch, []).append(day)
    return {a: sorted(ds) for a, ds in sorted(touched.items())}


def days_to_rewrite(touched: list[date], old: tuple[date | None, date | None],
                    new: tuple[date, date]) -> list[date]:
    """Touched days plus every day by which the calendar widened."""
    (old_lo, old_hi), (lo, hi) = old, new
    days = set(touched)
    if old_lo is None:
        days |= set(_days_between(lo, hi))
    else:
        if lo < old_lo:
            days |= set(_days_between(lo, old_lo - timedelta(days=1)))
        if hi > old_hi:
            days |= set(_days_between(old_hi + timedelta(days=1), hi))
    return sorted(days)


def apply_arrival(store: PanelStore, arrival_day: date, touched: list[date],
                  bounds: tuple[date | None, date | None]) -> tuple[date | None, date | None]:
    """Upsert the panel days touched by one staged arrival batch; return the
    calendar bounds after it."""
    if not touched:
        return bounds
    lo, hi = bounds
    new = (min(touched + ([lo] if lo else [])), max(touched + ([hi] if hi else [])))
    store.write_panel_days(days_to_rewrite(touched, bounds, new), arrival_day)
    return new
