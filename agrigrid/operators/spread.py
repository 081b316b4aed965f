"""Dealing rows out to tasks: how many tasks a grouping needs, and joins with a table of keys of which a few may hold most rows.

A plain shuffle sends all rows of a key to one task. Here a count shows which
keys are hot. Their rows are dealt over several pieces, and their entries in
the other table are copied to each piece.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: No piece of a key has much more than this part of all rows.
PIECES = 1000
#: Rows that one task groups in some hundred MB of memory.
TASK_ROWS = 1_000_000


def grouping_tasks(rows: DataFrame) -> int:
    """How many tasks should group ``rows``: as many as the session sets, or more so that each gets about ``TASK_ROWS`` at most.

    ``rows`` are counted, so they should be cheap to read.
    """
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // TASK_ROWS))


def hot_keys(rows: DataFrame, keys: Sequence[str], pieces: int = PIECES) -> DataFrame:
    """Keys with over 1 / ``pieces`` of all rows and the ``__pieces`` each is cut into; there are fewer than ``pieces``."""
    total = rows.agg(F.count("*")).scalar()
    counts = rows.groupBy(*keys).agg(F.count("*").alias("__rows")).where(F.col("__rows") * pieces > total)
    return counts.select(*keys, F.ceil(F.col("__rows") * pieces / total).cast("int").alias("__pieces"))


def spread_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left", condition: Column | None = None, pieces: int = PIECES
) -> DataFrame:
    """Join ``rows`` with ``table`` on equal ``keys`` and an optional ``condition``, whatever share of the rows a key has.

    ``how`` is a join that gives each row of ``table`` only beside one of
    ``rows``: inner, left, left_semi or left_anti. The tables share no other
    columns than the keys. Null keys match nothing and are spread as well.
    """
    # Fewer than ``pieces`` keys.
    hot = F.broadcast(hot_keys(rows, keys, pieces))
    no_key = reduce(or_, (F.col(k).isNull() for k in keys))
    dealt = F.when(no_key, pieces).otherwise(F.coalesce("__pieces", F.lit(1)))
    left = rows.join(hot, list(keys), "left").select(*rows.columns, F.floor(F.rand(0) * dealt).cast("int").alias("__piece"))
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("__pieces", F.lit(1)) - 1)).alias("__copy")
    right = table.join(hot, list(keys), "left").select(*table.columns, copies).withColumnsRenamed({k: f"__{k}" for k in keys})
    same = [F.col(k) == F.col(f"__{k}") for k in keys] + [F.col("__piece") == F.col("__copy")]
    joined = left.join(right, reduce(and_, same if condition is None else [*same, condition]), how)
    return joined.drop("__piece", "__copy", *(f"__{k}" for k in keys))
