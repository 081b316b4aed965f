"""Streaming jobs: the cleaning, collapse, panel, register and monitoring
steps kept current as files arrive.

Every query checkpoints its progress (which source files each micro-batch
took) in a folder of its own, and every sink is safe to repeat: the file sink
commits each batch once, and each ``foreachBatch`` sink replaces exactly the
partitions the batch touches with rows computed from everything stored so
far, so a batch replayed after a stop writes the same rows again instead of
adding them.  Stateless cleaning runs inside each micro-batch as ordinary
Catalyst expressions; running totals live either in Spark's state store
(counts per arrival day, bounded by the number of days) or as mergeable
partial state in Parquet (parcel-days, which grow with the data).

Each ``run_streaming_*`` function streams a raw table file until everything
present has been processed (``availableNow``), then returns the stored table.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agrigrid.functions.dates import utc_day
from agrigrid.functions.text import strip_spaces
from agrigrid.operators.spread import grouping_tasks
from agrigrid.plans.incremental import (
    PanelStore,
    apply_arrival,
    arrival_state,
    daily_from_state,
    in_days,
    initial_build,
    stage_arrivals,
)
from agrigrid.plans.parcels import (
    CLEAN_READING_COLUMNS,
    CLEAN_READINGS_SQL,
    DAILY_COLUMNS,
    READING_COLUMNS,
    READING_OPTIONAL,
    READINGS,
    UPDATE_COLUMNS,
    UPDATES,
    ParcelTables,
    clean_metadata,
    clean_readings,
)
from agrigrid.plans.parcels import require_unique_keys
from agrigrid.plans.register import clean_updates
from agrigrid.plans.register_store import RegisterStore
from agrigrid.sources.sinks import by_partition, write_parquet
from agrigrid.sources.tables import bind_columns, stored_table, table_exists, table_path
from agrigrid.sources.workspace import job_dir
from agrigrid.streaming.sources import table_stream

UNTIL_DONE: Mapping[str, object] = {"availableNow": True}
BATCH = "batch_id"


def _raw_readings(stream: DataFrame) -> DataFrame:
    return bind_columns(stream, READING_COLUMNS, READING_OPTIONAL, READINGS)


# ---------------------------------------------------------------- clean readings


def clean_readings_stream(raw: DataFrame, out_path: str, checkpoint: str,
                          trigger: Mapping[str, object] = UNTIL_DONE) -> StreamingQuery:
    """Append every arriving reading, cleaned, to the Parquet table at
    ``out_path``.  The file sink records each committed batch, so readers
    of ``out_path`` never see a batch twice or half of one."""
    clean = clean_readings(_raw_readings(raw)).select(*CLEAN_READING_COLUMNS)
    return (
        clean.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).trigger(**trigger).start(out_path)
    )


def run_streaming_clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "streaming_clean_readings", tables_dir)
    source = table_stream(spark, table_path(tables_dir, READINGS))
    clean_readings_stream(source, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/table").select(*CLEAN_READING_COLUMNS)


# ---------------------------------------------------------------- counts per arrival day

QUALITY_COUNT_COLUMNS = (
    "received_day", "rows", "undated_rows", "unknown_status_rows", "error_status_rows", "invalid_ndvi_rows",
)


def quality_counts_stream(raw: DataFrame, out_path: str, checkpoint: str,
                          trigger: Mapping[str, object] = UNTIL_DONE) -> StreamingQuery:
    """Running reading and defect counts per UTC arrival day.

    The counts are a streaming aggregation (state: one row per arrival day);
    each batch emits the days it changed, and those days' partitions of the
    stored table are replaced with the new running totals.
    """
    clean = clean_readings(_raw_readings(raw))
    counts = clean.groupBy(utc_day(F.col("received_at")).alias("received_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date").isNull()).alias("undated_rows"),
        F.count_if(F.col("sensor_status") == F.lit("unknown")).alias("unknown_status_rows"),
        F.count_if(F.col("sensor_status") == F.lit("error")).alias("error_status_rows"),
        F.count_if(F.col("ndvi_invalid")).alias("invalid_ndvi_rows"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch.repartition("received_day"), out_path, partition_by=("received_day",))

    return (
        counts.writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def run_streaming_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "streaming_quality_counts", tables_dir)
    source = table_stream(spark, table_path(tables_dir, READINGS))
    quality_counts_stream(source, f"{out}/counts", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/counts").select(*QUALITY_COUNT_COLUMNS)


# ---------------------------------------------------------------- one row per parcel-day


def daily_collapse_stream(raw: DataFrame, out_dir: str, checkpoint: str,
                          trigger: Mapping[str, object] = UNTIL_DONE) -> StreamingQuery:
    """Keep ``out_dir/daily`` (partitioned by ``date``) equal to the daily
    merge of every reading received so far, however late a reading is.

    Each batch stores its partial daily state under its batch id (a replay
    replaces its own partition), then rebuilds the days it touched from the
    partial state of all batches up to it and replaces those partitions.
    """
    state_path, daily_path = f"{out_dir}/state", f"{out_dir}/daily"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = arrival_state(clean_readings(batch).withColumn(BATCH, F.lit(batch_id)), BATCH, large=F.lit(True), keep_undated=True)
        write_parquet(state, state_path, partition_by=(BATCH,))
        staged = spark.read.parquet(state_path)
        days = [r[0] for r in staged.filter(F.col(BATCH) == batch_id).select("date").distinct().collect()]
        if not days:
            return
        states = staged.filter((F.col(BATCH) <= batch_id) & in_days(days)).drop(BATCH)
        merged = daily_from_state(states, grouping_tasks(states))
        write_parquet(by_partition(merged, "date"), daily_path, partition_by=("date",))

    return (
        _raw_readings(raw).writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def run_streaming_daily_collapse(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "streaming_daily_collapse", tables_dir)
    source = table_stream(spark, table_path(tables_dir, READINGS))
    daily_collapse_stream(source, out, f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/daily").select(*DAILY_COLUMNS)


# ---------------------------------------------------------------- the daily panel


def panel_upsert_stream(raw: DataFrame, register: DataFrame, store_dir: str, checkpoint: str,
                        trigger: Mapping[str, object] = UNTIL_DONE) -> StreamingQuery:
    """Keep the panel in ``store_dir`` current as readings stream in.

    The store is first set up, empty, against ``register``. A marker table is
    written last, so a restart after a stop in between sets it up again.  Each
    batch stores its partial state under its batch id, then rebuilds the panel
    days it touched and every day the calendar gained.
    """
    spark = raw.sparkSession
    store = PanelStore(spark, store_dir, batch_col=BATCH)
    ready = f"{store.root}/ready"
    if not table_exists(spark, ready):
        empty = clean_readings(_raw_readings(spark.createDataFrame([], raw.schema)))
        initial_build(store, empty, register)
        write_parquet(spark.range(1), ready)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        touched = stage_arrivals(store, clean_readings(batch).withColumn(BATCH, F.lit(batch_id))).get(batch_id, [])
        apply_arrival(store, batch_id, touched, store.bounds_before(batch_id))

    return (
        _raw_readings(raw).writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def run_streaming_panel_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = ParcelTables(spark, tables_dir)
    raw_register = tables.metadata()
    require_unique_keys(raw_register)
    out = job_dir(spark, "streaming_panel_upsert", tables_dir)
    source = table_stream(spark, table_path(tables_dir, READINGS))
    panel_upsert_stream(source, clean_metadata(raw_register), f"{out}/store", f"{out}/checkpoint").awaitTermination()
    return PanelStore(spark, f"{out}/store").panel()


# ---------------------------------------------------------------- the register


def register_merge_stream(raw_updates: DataFrame, register: DataFrame, store: RegisterStore, checkpoint: str,
                          trigger: Mapping[str, object] = UNTIL_DONE) -> StreamingQuery:
    """Apply the change log to the stored register as it arrives.

    Each batch only adds its own changes, under its batch id, so a stop can
    neither lose nor double any. Readers take each parcel's newest change by
    ``(updated_at, update_id)``: one that arrives late never overrides it.
    """
    store.start(register)
    changes = clean_updates(bind_columns(raw_updates, UPDATE_COLUMNS, None, UPDATES))
    return (
        changes.writeStream.foreachBatch(store.add_load)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def run_streaming_register_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = ParcelTables(spark, tables_dir)
    raw_register = tables.metadata()
    require_unique_keys(raw_register)
    out = job_dir(spark, "streaming_register_merge", tables_dir)
    source = table_stream(spark, table_path(tables_dir, UPDATES))
    store = RegisterStore(spark, f"{out}/register")
    register_merge_stream(source, clean_metadata(raw_register), store, f"{out}/checkpoint").awaitTermination()
    return store.current()


# ---------------------------------------------------------------- volume per reading day


def windowed_volume_stream(raw: DataFrame, out_path: str, checkpoint: str, lateness_days: int = 7,
                           trigger: Mapping[str, object] = UNTIL_DONE) -> StreamingQuery:
    """Readings per reading day, each day written once it is closed.

    A day closes when the newest reading day seen is more than
    ``lateness_days`` past it (the watermark); readings for a closed day are
    dropped, and days still open when the input ends stay unwritten.  State
    holds only the open days.
    """
    clean = clean_readings(_raw_readings(raw)).filter(F.col("date").isNotNull())
    counts = (
        clean.select(F.col("date").cast("timestamp").alias("reading_ts"))
        .withWatermark("reading_ts", f"{lateness_days} days")
        .groupBy("reading_ts").agg(F.count(F.lit(1)).alias("readings"))
        .select(F.to_date("reading_ts").alias("reading_day"), "readings")
    )
    return (
        counts.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).trigger(**trigger).start(out_path)
    )


def run_streaming_windowed_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "streaming_windowed_volume", tables_dir)
    source = table_stream(spark, table_path(tables_dir, READINGS))
    windowed_volume_stream(source, f"{out}/volume", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/volume").select("reading_day", "readings")


# ---------------------------------------------------------------- silent loggers

SILENCE = timedelta(days=7)
LAST_SEEN = "parcel_id string, seen timestamp"
ALERTS = "parcel_id string, silent_since timestamp, resumed_at timestamp"


def silence_alerts_stream(raw: DataFrame, out_dir: str, checkpoint: str, trigger: Mapping[str, object] = UNTIL_DONE) -> StreamingQuery:
    """Raise an alert once a parcel has been silent for over a week, by the newest arrival of all, and close it at its next reading.

    ``out_dir/alerts`` gets a row when an alert is raised and another one when
    it is closed; ``silence_alerts`` puts them together. Readings arrive in
    order of ``received_at``. The last sign of life of every parcel is kept in
    two tables, written in turn: a batch reads one and replaces the other, so
    it can be repeated after a stop.
    """
    key = F.nullif(strip_spaces("parcel_id"), F.lit(""))
    arrivals = _raw_readings(raw).select(key.alias("parcel_id"), "received_at")

    def follow(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = [f"{out_dir}/seen-{(batch_id + turn) % 2}" for turn in (0, 1)]
        before = stored_table(spark, seen[1], LAST_SEEN) if batch_id else spark.createDataFrame([], LAST_SEEN)
        # No silence of a week fits into a day, so a day's first and last readings tell all.
        days = batch.groupBy("parcel_id", utc_day(F.col("received_at"))).agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
        signs = days.select("parcel_id", "first", "last").union(before.select("parcel_id", "seen", "seen"))
        write_parquet(signs.groupBy("parcel_id").agg(F.max("last").alias("seen")), seen[0])

        latest = spark.read.schema(LAST_SEEN).parquet(seen[0])
        clock = latest.agg(F.max("seen")).scalar()
        raised = latest.where(F.col("parcel_id").isNotNull() & (F.col("seen") + F.lit(SILENCE) < clock))
        # Those raised by an earlier batch have not been seen since, and were as late then.
        clock_before = before.agg(F.max("seen")).scalar()
        new = raised.where(F.coalesce(F.col("seen") + F.lit(SILENCE) >= clock_before, F.lit(True)))
        previous = F.lag("last").over(Window.partitionBy("parcel_id").orderBy("first", "last"))
        known = signs.where("parcel_id IS NOT NULL").withColumn("previous", previous)
        closed = known.where(F.col("previous") + F.lit(SILENCE) < F.col("first")).select("parcel_id", "previous", "first")
        events = new.select("parcel_id", F.col("seen").alias("silent_since"), F.lit(None).cast("timestamp").alias("resumed_at")).union(closed)
        write_parquet(events, f"{out_dir}/alerts/{BATCH}={batch_id}")

    return arrivals.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def silence_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per alert so far: parcel_id, silent_since and resumed_at, null while the silence lasts."""
    return stored_table(spark, f"{out_dir}/alerts", ALERTS).groupBy("parcel_id", "silent_since").agg(F.max("resumed_at").alias("resumed_at"))


def run_streaming_silence_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "streaming_silence_alerts", tables_dir)
    source = table_stream(spark, table_path(tables_dir, READINGS))
    silence_alerts_stream(source, out, f"{out}/checkpoint").awaitTermination()
    return silence_alerts(spark, out)


# ---------------------------------------------------------------- reference SQL
# DuckDB statement of the arrival-day counts over the raw readings table.

QUALITY_COUNTS_SQL = f"""
SELECT CAST(received_at AS DATE) AS received_day, count(*) AS rows,
  count(*) FILTER (WHERE date IS NULL) AS undated_rows,
  count(*) FILTER (WHERE sensor_status = 'unknown') AS unknown_status_rows,
  count(*) FILTER (WHERE sensor_status = 'error') AS error_status_rows,
  count(*) FILTER (WHERE ndvi_invalid) AS invalid_ndvi_rows
FROM ({CLEAN_READINGS_SQL}) AS clean
GROUP BY 1
"""

SILENCE_ALERTS_SQL = """
WITH seen AS (SELECT trim(parcel_id, ' ') AS parcel_id, received_at FROM parcel_readings),
steps AS (
  SELECT parcel_id, received_at AS silent_since, lead(received_at) OVER (PARTITION BY parcel_id ORDER BY received_at) AS resumed_at
  FROM seen WHERE parcel_id <> '')
SELECT * FROM steps
WHERE coalesce(resumed_at, (SELECT max(received_at) FROM seen)) > silent_since + INTERVAL 168 HOURS
"""
