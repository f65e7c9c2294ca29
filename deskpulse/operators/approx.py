"""Approximate statistics whose error bounds are fixed up front."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions import periods as P
from deskpulse.operators.tickets import solved_in_order

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Registers of the distinct-count sketch, as a power of two: 0.8% standard deviation.
DISTINCT_LG_REGISTERS = 14


def handling_time_quantiles(tickets: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of handling hours per month of solving.

    Each month's quantiles come from a mergeable sketch, so the month is
    never gathered into one task; its rank error is at most 0.01% of n.
    """
    per_month = (
        solved_in_order(tickets)
        .groupBy(P.month_start(F.to_date("solved_at")).alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.percentile_approx("hours", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
        )
    )
    return per_month.select(
        "month_start",
        "tickets",
        F.col("q")[0].alias("p50_hours"),
        F.col("q")[1].alias("p90_hours"),
        F.col("q")[2].alias("p99_hours"),
    )


def distinct_requesters_approx(tickets: DataFrame, users: DataFrame) -> DataFrame:
    """Per month of last change and last updater: tickets, and an estimate of
    how many different accounts filed them (HyperLogLog, 0.8% deviation).

    Most accounts change few tickets in a month. Their sketches hold just the
    values seen, and only those of busy accounts grow to all registers.
    """
    per_user = (
        tickets.where(F.col("modified_at").isNotNull())
        .groupBy(
            P.month_start(F.to_date("modified_at")).alias("month_start"),
            F.col("last_updater_id").alias("user_id"),
        )
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.hll_sketch_estimate(F.hll_sketch_agg("creator_id", DISTINCT_LG_REGISTERS)).alias("requesters"),
        )
    )
    return per_user.join(users.select("user_id"), "user_id").select("month_start", "user_id", "tickets", "requesters")


def busiest_updaters(tickets: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Last-updater ids (dangling ids and 0 included) holding at least
    ``min_share`` of all tickets that have one.

    Counting is a partial aggregate, so every map task sends one row per
    id it saw; the total is a scalar subquery over the counted ids.
    """
    counted = (
        tickets.where(F.col("last_updater_id").isNotNull())
        .groupBy("last_updater_id")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    total = counted.agg(F.sum("tickets")).scalar()
    return (
        counted.withColumn("share", F.col("tickets") / total)
        .where(F.col("share") >= min_share)
        .select("last_updater_id", "tickets", "share")
    )
