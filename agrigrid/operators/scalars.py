"""One-row aggregates attached to other plans as scalar subqueries.

A one-row aggregate is wrapped in a single struct-valued scalar subquery and
its fields are read from that struct.  Every field then refers to the same
subquery, which Spark plans and runs once, instead of one subquery (and one
scan of the input) per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar_fields(one_row: DataFrame) -> dict[str, Column]:
    """The columns of a one-row DataFrame as lazy scalar columns, by name."""
    packed = one_row.select(F.struct(*one_row.columns).alias("row")).scalar()
    return {name: packed.getField(name) for name in one_row.columns}
