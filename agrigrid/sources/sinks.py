"""Writers.

Every writer replaces its target (``overwrite``) through Spark's commit
protocol, so a rerun after a stop leaves exactly one complete output.  Small
CSV reports are one ordered file, large ones a row of files whose names are in
the order of their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrigrid.sources.tables import CSV_OPTIONS


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), dynamic: bool = True) -> None:
    """Replace ``path`` with ``df``; with ``partition_by`` and ``dynamic`` only
    the partitions present in ``df`` are replaced (dynamic partition
    overwrite), otherwise the whole table is."""
    writer = df.write.mode("overwrite")
    if partition_by:
        mode = "dynamic" if dynamic else "static"
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", mode)
    writer.parquet(path)


def by_partition(df: DataFrame, column: str, *order_by: str) -> DataFrame:
    """Rows dealt out for a table partitioned by ``column``: few sorted files for each value, several if it has many rows.

    Spark cuts large values by measured size, so ``df`` is worked out once; ranges would need a first pass to find them.
    """
    return df.hint("rebalance", F.col(column)).sortWithinPartitions(column, *order_by)


def write_csv(df: DataFrame, path: str, order_by: Sequence[Column | str]) -> None:
    """Write ``df`` as one CSV part file with a header, ordered by ``order_by``.

    Values round-trip: quotes are escaped by doubling, padding is kept.  The
    single task sorts with spilling, so its memory does not bound the size.
    """
    df.repartition(1).sortWithinPartitions(*order_by).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_ordered_csv(df: DataFrame, path: str, order_by: Sequence[Column | str] = ()) -> None:
    """Write ``df`` as CSV files that together are sorted: by row in each, and from file to file by name.

    Spark deals out ranges of rows, as many as the size asks for, and numbers
    the files by range. ``order_by`` should tell rows apart, so that no range
    grows large. Without it, ``df`` is written in the order it has.
    """
    rows = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by) if order_by else df
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_delivery(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV files, one for each task."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
