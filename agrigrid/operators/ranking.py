"""Top-k per group.

``row_number() <= k`` over a window lets Spark insert a partial per-group
limit before the shuffle (window group limit), so each map task forwards at
most k rows per group however large the group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank_as: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``by`` group in ``order``, ranked 1..k."""
    window = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    ranked = df.withColumn(rank_as, F.row_number().over(window))
    return ranked.filter(F.col(rank_as) <= k).withColumn(rank_as, F.col(rank_as).cast("int"))


def global_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_as: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole input.  The limit runs first (a
    per-partition top-k merged on one task), so the ranking window only ever
    sees k rows."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_as, F.row_number().over(Window.orderBy(*order)).cast("int"))
