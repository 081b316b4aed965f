"""Table readers that bind columns by name.

Raw inputs are read without a schema, so a file's column order never matters;
the reader selects the required columns by name and fails early, naming the
missing ones, when a required column is absent.  Optional columns are filled
with typed nulls so downstream plans have one stable schema.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

#: CSV text that comes back as it was written; null is an empty field, empty text a quoted one.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: What the parser hands over for a quoted empty field, which would otherwise read as null.
_EMPTY = "\x00"


class MissingColumnsError(ValueError):
    """A required input column is absent."""


def bind_columns(
    df: DataFrame,
    required: Sequence[str],
    optional: Mapping[str, str] | None = None,
    table: str = "input",
) -> DataFrame:
    """Select ``required`` (and ``optional``) columns by name, in that order.

    ``optional`` maps a column name to the Spark type used for a null fill
    when the column is absent.  Extra columns are dropped.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{table}: missing required column(s) {missing}; found {sorted(present)}")
    cols = [F.col(c) for c in required]
    for name, dtype in (optional or {}).items():
        cols.append(F.col(name) if name in present else F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV with a header row, as text unless ``schema`` says otherwise.

    Quoted line breaks are part of the text, so each file is read by one
    task. Large deliveries come as a folder of files.
    """
    return csv_text(spark, path, schema)


def csv_text(spark: SparkSession, path: str | list[str], schema: StructType | None = None, **options: object) -> DataFrame:
    """CSV files with a header row, in which quoted empty text is told from null."""
    reader = spark.read.options(**{**CSV_OPTIONS, "multiLine": True, "emptyValue": _EMPTY, **options})
    rows = (reader.schema(schema) if schema else reader).csv(path)
    text = [field.name for field in rows.schema if isinstance(field.dataType, StringType)]
    return rows.withColumns({c: F.when(rows[c] == _EMPTY, "").otherwise(rows[c]) for c in text})


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, or CSV if the path ends so."""
    return read_csv(spark, path) if path.lower().endswith(".csv") else spark.read.parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds Parquet files, on any storage that Spark reaches."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def stored_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one while nothing has been written."""
    return spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)
