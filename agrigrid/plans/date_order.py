"""Loggers that begin to write slash dates in the other order.

``03/04/2026`` can be a day in April or in March. A reading arrives soon after
its day, so of the two dates the later one that is not in the future is the
likely one, and votes for its order. A switch of a logger's order is the day
that leaves the fewest votes against the order in force before and after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrigrid.functions.dates import SLASH_DAY_FIRST, utc_day
from agrigrid.functions.text import blank_or_null


def order_votes(clean: DataFrame) -> DataFrame:
    """Votes per parcel and UTC arrival day: ``day_first`` and ``month_first``; days without a vote are left out."""
    received = utc_day(F.col("received_at"))

    def possible(pattern):
        day = F.try_to_date("date_raw", pattern)
        return F.when(day <= F.col("received_day"), day)

    slashed = clean.where(SLASH_DAY_FIRST.matches(F.col("date_raw")) & ~blank_or_null("parcel_id")).select(
        "parcel_id", received.alias("received_day"), "date_raw"
    )
    dates = slashed.select("parcel_id", "received_day", possible("d/M/yyyy").alias("day_first"), possible("M/d/yyyy").alias("month_first"))
    wins = lambda one, other: F.count_if(F.col(one).isNotNull() & (F.col(other).isNull() | (F.col(one) > F.col(other)))).alias(one)
    votes = dates.groupBy("parcel_id", "received_day").agg(wins("day_first", "month_first"), wins("month_first", "day_first"))
    return votes.where("day_first + month_first > 0")


def date_order_switches(clean: DataFrame) -> DataFrame:
    """Parcels whose slash dates are explained better by a switch of order than by either order throughout.

    Returns parcel_id, switch_day (the first day of the new order; the
    earliest of equally good ones), order_after, switch_misfits,
    unswitched_misfits and votes. Each parcel has at most one row for each
    arrival day here, however many readings it sends.
    """
    whole = Window.partitionBy("parcel_id")
    before = whole.orderBy("received_day").rowsBetween(Window.unboundedPreceding, -1)
    counted = order_votes(clean).select(
        "parcel_id", "received_day",
        *(F.sum(order).over(before).alias(f"{order}_before") for order in ("day_first", "month_first")),
        *(F.sum(order).over(whole).alias(order) for order in ("day_first", "month_first")),
    )

    def misfits(old, new):
        """Votes for ``new`` before the day and for ``old`` from then on."""
        return F.col(f"{new}_before") + F.col(old) - F.col(f"{old}_before")

    to_month, to_day = misfits("day_first", "month_first"), misfits("month_first", "day_first")
    switches = counted.where("day_first_before IS NOT NULL").select(
        "parcel_id", F.least(to_month, to_day).alias("switch_misfits"), "received_day",
        F.when(to_month < to_day, "month_first").otherwise("day_first").alias("order_after"),
        F.least("day_first", "month_first").alias("unswitched_misfits"), (F.col("day_first") + F.col("month_first")).alias("votes"),
    )
    best = switches.groupBy("parcel_id", "unswitched_misfits", "votes").agg(
        F.min(F.struct("switch_misfits", "received_day", "order_after")).alias("best")
    )
    return best.where("best.switch_misfits < unswitched_misfits").select(
        "parcel_id", F.col("best.received_day").alias("switch_day"), "best.order_after", "best.switch_misfits", "unswitched_misfits", "votes"
    )
