"""Streaming sources over folders of arriving files.

Readings and change-log rows arrive as Parquet files in a folder; the file
source picks up new files in each micro-batch and records in its checkpoint
which files it has taken, so a restarted query neither skips nor repeats a
file.  A single table file can be streamed too, through a glob that matches
only that file (the file source needs a folder or a glob, not a file path).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def single_file_glob(path: str) -> str:
    """A glob pattern that matches exactly the file ``path``."""
    return f"{path[:-1]}[{path[-1]}]"


def parquet_stream(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """New rows of the Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream(spark: SparkSession, table_file: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one Parquet table file, with the schema it was written with."""
    schema = spark.read.parquet(table_file).schema
    return parquet_stream(spark, single_file_glob(table_file), schema, max_files_per_trigger)
