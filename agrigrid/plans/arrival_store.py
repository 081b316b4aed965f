"""The panel as daily states of its deliveries, which can be added, taken back and merged.

A delivery is all readings of one UTC arrival day. The store keeps, for each
delivery, one mergeable row per parcel and day, with the audit's counts. The
panel at the end of any arrival day is merged from the states up to that day,
so taking a delivery back needs no more than a note that it no longer counts.

Below one folder lie ``register``, ``notes`` (which deliveries were taken back
or given again), ``trail`` (the audit of each day), ``heads`` and two generations of states, ``states-0`` and
``states-1``. The newest head says which generation is in force. A job that
replaces states writes the other generation first and its head last, so
readers find a whole store at every moment, and a job that was stopped can be
run again.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrigrid.functions.dates import utc_day
from agrigrid.operators.mergeable import merge_state
from agrigrid.operators.panel import calendar_bounds
from agrigrid.operators.profile import known_keys
from agrigrid.plans.incremental import ARRIVAL, FLAGS, KEYS, MEANS, WORST, arrival_state, daily_from_state
from agrigrid.plans.parcels import (
    AUDIT_COLUMNS,
    ParcelTables,
    audit_tests,
    clean_metadata,
    clean_readings,
    panel_from,
    require_unique_keys,
)
from agrigrid.sources.sinks import write_parquet
from agrigrid.sources.tables import stored_table
from agrigrid.sources.workspace import job_dir

#: Arrival days of a store that has not been merged yet can all be read.
ALL_DAYS = date(1900, 1, 1)
HEADS = "version long, generation int, readable_from date"
NOTES = f"change long, {ARRIVAL} date, in_force boolean"


TRAIL = f"received_day date, {', '.join(f'{name} long' for name in AUDIT_COLUMNS)}"
STATES = ", ".join([
    "parcel_id string, date date, source_rows long", *(f"{c}__sum double, {c}__n long" for c in MEANS), *(f"{c}__rank int" for c in WORST),
    *(f"{c} boolean" for c in FLAGS), *(f"{c} long" for c in AUDIT_COLUMNS[1:-3]), f"{ARRIVAL} date",
])


class MergedDeliveryError(ValueError):
    """A delivery was merged with others and can no longer be changed or told apart."""


@dataclass(frozen=True)
class ArrivalStore:
    """The store at ``path``."""

    spark: SparkSession
    path: str

    # ------------------------------------------------------------ what is in force

    def _head(self) -> tuple[int, int, date]:
        head = stored_table(self.spark, f"{self.path}/heads", HEADS).orderBy(F.desc("version")).first()
        return tuple(head) if head else (0, 1, ALL_DAYS)

    def exists(self) -> bool:
        return self._head()[0] > 0

    def _switch(self, generation: int, readable_from: date) -> None:
        version = self._head()[0] + 1
        head = self.spark.createDataFrame([(version, generation, readable_from)], HEADS).coalesce(1)
        head.write.mode("append").parquet(f"{self.path}/heads")

    def _all_states(self, generation: int) -> DataFrame:
        return self.spark.read.schema(STATES).parquet(f"{self.path}/states-{generation}")

    def withdrawn(self) -> DataFrame:
        """The arrival days that were taken back and not given again."""
        newest = F.max_by("in_force", "change").alias("in_force")
        return stored_table(self.spark, f"{self.path}/notes", NOTES).groupBy(ARRIVAL).agg(newest).where("not in_force").select(ARRIVAL)

    def states(self, as_of: date | None = None) -> DataFrame:
        """States of the deliveries in force, up to and including ``as_of``."""
        _, generation, readable_from = self._head()
        if as_of is not None and as_of < readable_from:
            raise MergedDeliveryError(f"states before {readable_from} were merged; {as_of} can no longer be read")
        # One row for each arrival day at most. Merged states keep the last of their days, which none can take back.
        back = F.broadcast(self.withdrawn().where(F.col(ARRIVAL) > F.lit(readable_from)))
        states = self._all_states(generation).join(back, ARRIVAL, "left_anti")
        return states if as_of is None else states.where(F.col(ARRIVAL) <= F.lit(as_of))

    def register(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/register")

    def panel(self, as_of: date | None = None) -> DataFrame:
        """The panel from all readings received up to and including ``as_of``; without a day, from all."""
        states = self.states(as_of)
        return panel_from(daily_from_state(states.where("date IS NOT NULL")), self.register(), bounds=calendar_bounds(states, "date"))

    # ------------------------------------------------------------ changes

    def start(self, raw_register: DataFrame, clean: DataFrame) -> None:
        """Begin anew with these readings and this register, whatever was stored before.

        ``clean`` has an ``arrival_day``. Fails before writing when a register
        key is null, empty or repeated.
        """
        require_unique_keys(raw_register)
        _, generation, _ = self._head()
        self._write(clean, 1 - generation, dynamic=False)
        write_parquet(clean_metadata(raw_register), f"{self.path}/register")
        for name, schema in (("notes", NOTES), ("trail", TRAIL)):
            write_parquet(self.spark.createDataFrame([], schema), f"{self.path}/{name}")
        self._switch(1 - generation, ALL_DAYS)

    def _write(self, clean: DataFrame, generation: int, dynamic: bool) -> None:
        state = arrival_state(clean, keep_undated=True, counts=audit_tests())
        write_parquet(state, f"{self.path}/states-{generation}", partition_by=(ARRIVAL,), dynamic=dynamic)

    def deliver(self, clean: DataFrame) -> None:
        """Add whole deliveries. One that is stored already is replaced, one that was taken back counts again."""
        days = [row[0] for row in clean.select(ARRIVAL).distinct().collect()]
        self._note(days, in_force=True)
        self._write(clean, self._head()[1], dynamic=True)

    def withdraw(self, days: Iterable[date]) -> None:
        """Take the deliveries of ``days`` back. Days that never came or were taken back before change nothing."""
        self._note(list(days), in_force=False)

    def _note(self, days: list[date], in_force: bool) -> None:
        if not days:
            return
        merged = [day for day in days if day <= self._head()[2]]
        if merged:
            raise MergedDeliveryError(f"the deliveries of {merged[:5]} were merged with others and can't be changed")
        change = stored_table(self.spark, f"{self.path}/notes", NOTES).agg(F.coalesce(F.max("change"), F.lit(0))).first()[0] + 1
        notes = self.spark.createDataFrame([(change, day, in_force) for day in days], NOTES).coalesce(1)
        notes.write.mode("append").parquet(f"{self.path}/notes")

    def compact(self, readable_from: date) -> None:
        """Merge all deliveries up to ``readable_from`` into one; the ends of that day and of later ones stay readable.

        Deliveries that were taken back by then are dropped for good, later
        ones can still be given again. An earlier day than last time changes
        nothing.
        """
        _, generation, before = self._head()
        if readable_from <= before:
            return
        day = F.col(ARRIVAL)
        old = self.states(readable_from)
        merged = merge_state(old, KEYS, MEANS, WORST, FLAGS, counts=audit_tests()).withColumn(ARRIVAL, F.lit(readable_from))
        recent = self._all_states(generation).where(day > F.lit(readable_from))
        # The merged states are one partition and the recent ones stay as they are, so neither has to be dealt out again.
        write_parquet(merged, f"{self.path}/states-{1 - generation}", partition_by=(ARRIVAL,), dynamic=False)
        write_parquet(recent, f"{self.path}/states-{1 - generation}", partition_by=(ARRIVAL,))
        self._switch(1 - generation, readable_from)

    def release(self) -> None:
        """Empty the generation that is out of force; call it once no reader from before the last change is at work."""
        _, generation, _ = self._head()
        nothing = self._all_states(generation).limit(0)
        write_parquet(nothing, f"{self.path}/states-{1 - generation}", partition_by=(ARRIVAL,), dynamic=False)

    # ------------------------------------------------------------ the audit, day by day

    def audit_trail(self) -> DataFrame:
        """The audit as it stood at the end of every arrival day, from the states alone."""
        states, register = self.states(), self.register()
        counts = {"reading_rows": "source_rows"} | {name: name for name in audit_tests()}
        per_day = states.groupBy(ARRIVAL).agg(*(F.sum(c).alias(name) for name, c in counts.items()), F.min("date").alias("lo"), F.max("date").alias("hi"))
        # A panel row is a gap until the first delivery that has a reading for it.
        filled = states.where("date IS NOT NULL").groupBy(*KEYS).agg(F.min(ARRIVAL).alias(ARRIVAL)).join(known_keys(register, "parcel_id"), "parcel_id")
        per_day = per_day.join(filled.groupBy(ARRIVAL).agg(F.count("*").alias("filled")), ARRIVAL, "left")
        # One row for each arrival day.
        so_far = Window.orderBy(ARRIVAL).rowsBetween(Window.unboundedPreceding, 0)
        total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long")
        days = F.coalesce(F.datediff(F.max("hi").over(so_far), F.min("lo").over(so_far)) + 1, F.lit(0))
        parcels = register.agg(F.count("*")).scalar()
        return per_day.select(
            F.col(ARRIVAL).alias("received_day"), *(total(name).alias(name) for name in counts), parcels.alias("metadata_rows"),
            (parcels * days).alias("output_rows"), (parcels * days - total("filled")).alias("missing_reading_rows"),
        )

    def extend_trail(self) -> DataFrame:
        """Add the audit of each arrival day that the stored trail lacks, and return the trail."""
        path = f"{self.path}/trail"
        missing = self.audit_trail().join(self.spark.read.schema(TRAIL).parquet(path), "received_day", "left_anti")
        missing.coalesce(1).write.mode("append").parquet(path)
        return self.spark.read.schema(TRAIL).parquet(path)


# ---------------------------------------------------------------- jobs


def filled_store(spark: SparkSession, tables_dir: str, job: str) -> ArrivalStore:
    """A store of its own for ``job``, begun anew with all readings."""
    tables = ParcelTables(spark, tables_dir)
    store = ArrivalStore(spark, job_dir(spark, job, tables_dir))
    store.start(tables.metadata(), clean_readings(tables.readings()).withColumn(ARRIVAL, utc_day(F.col("received_at"))))
    return store


#: A week of faulty deliveries, and the last ones of the year, that were found to be faulty later.
FAULTY_DELIVERIES = ((date(2026, 3, 9), date(2026, 3, 15)), (date(2026, 12, 28), date(9999, 12, 31)))


def run_delivery_withdrawal_job(
    spark: SparkSession, tables_dir: str, faulty: tuple[tuple[date, date], ...] = FAULTY_DELIVERIES
) -> DataFrame:
    """The stored panel after the deliveries within the ``faulty`` spans were taken back."""
    store = filled_store(spark, tables_dir, "withdrawals")
    days = [row[0] for row in store.states().select(ARRIVAL).distinct().collect()]
    store.withdraw(day for day in days if any(first <= day <= last for first, last in faulty))
    return store.panel()


def run_panel_store_compaction(
    spark: SparkSession, tables_dir: str, readable_from: date = date(2026, 10, 1), as_of: date = date(2026, 10, 15)
) -> DataFrame:
    """The panel at the end of ``as_of``, read after the states up to ``readable_from`` were merged."""
    store = filled_store(spark, tables_dir, "compaction")
    store.compact(readable_from)
    store.release()
    return store.panel(as_of)


def run_audit_trail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of every arrival day, kept as a table that a repeated run leaves as it is."""
    return filled_store(spark, tables_dir, "audit_trail").extend_trail()
