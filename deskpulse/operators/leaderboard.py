"""Scoring and ranking roster technicians per period.

The plan aggregates tickets per period and last updater first, joins the
small result to the roster accounts, collapses it per stored address and
only then ranks. No step after the first aggregation handles ticket rows,
and the ranking window is partitioned by period, one row per ranked
address.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions import periods as P
from deskpulse.functions.labels import COUNTERS, DEFAULT_WEIGHTS, badge, score, tier
from deskpulse.operators.activity import (
    PERIOD_KEYS,
    period_summary,
    tickets_by_period,
    tickets_in_period,
)

LEADERBOARD_COLUMNS = (
    "position",
    "email",
    "first_name",
    "full_name",
    *COUNTERS,
    "score",
    "tier",
    "badge",
)


def check_weights(weights: dict[str, float]) -> dict[str, float]:
    """Return the five weights as floats; raise on a missing or negative one."""
    missing = [c for c in COUNTERS if c not in weights]
    if missing:
        raise ValueError(f"missing weight(s): {', '.join(missing)}")
    out = {c: float(weights[c]) for c in COUNTERS}
    negative = [c for c, w in out.items() if w < 0]
    if negative:
        raise ValueError(f"negative weight(s): {', '.join(negative)}")
    return out


def rank_summary(summary: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Score each address and number them 1..n per period.

    Order: score descending, then the address's slot, then the address by
    code point. Equal scores get different positions. Positions 1-3 get the
    gold, silver and bronze tier and badge.
    """
    w = check_weights(weights) if weights is not None else DEFAULT_WEIGHTS
    scored = summary.withColumn("score", score(w))
    order = Window.partitionBy("period", "period_start").orderBy(
        F.col("score").desc(), F.col("slot").asc(), F.col("email").asc()
    )
    ranked = scored.withColumn("position", F.row_number().over(order).cast("int"))
    return ranked.withColumn("tier", tier(F.col("position"))).withColumn("badge", badge(F.col("position")))


def leaderboard(
    tickets: DataFrame,
    users: DataFrame,
    user_emails: DataFrame,
    roster: DataFrame,
    period: P.Period,
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """The ranking of one period, in the leaderboard columns."""
    summary = period_summary(tickets_in_period(tickets, period), users, user_emails, roster)
    return rank_summary(summary, weights).select(*LEADERBOARD_COLUMNS)


def leaderboard_for(
    kind: str,
    as_of: dt.date | str,
    tickets: DataFrame,
    users: DataFrame,
    user_emails: DataFrame,
    roster: DataFrame,
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """The ranking of the ``kind`` period containing ``as_of``."""
    return leaderboard(tickets, users, user_emails, roster, P.resolve_period(kind, as_of), weights)


def leaderboard_history(
    tickets: DataFrame,
    users: DataFrame,
    user_emails: DataFrame,
    roster: DataFrame,
    kinds: tuple[str, ...] = P.PERIOD_KINDS,
) -> DataFrame:
    """Every week, month and year ranking of the whole history in one table.

    Each ticket is assigned to the periods holding its last change, then
    the same aggregate-first plan runs once for all periods; the ranking
    window is partitioned by period, so periods rank in parallel.
    """
    summary = period_summary(tickets_by_period(tickets, kinds), users, user_emails, roster)
    return rank_summary(summary).select(*PERIOD_KEYS, *LEADERBOARD_COLUMNS)


def team_closed_total(board: DataFrame) -> DataFrame:
    """Sum of closed counts over a ranking, each address once; 0 when empty."""
    return board.agg(F.coalesce(F.sum("closed_count"), F.lit(0)).cast("long").alias("closed_total"))


def weekly_score_trend(history: DataFrame) -> DataFrame:
    """Each address's weekly score and position next to its previous ranked week.

    Weeks in which the address has no row are skipped. The window holds one
    address's weekly rows, a few hundred at most.
    """
    weeks = history.where(F.col("period") == "week").select(
        F.col("period_start").alias("week_start"), "email", "position", "score"
    )
    by_email = Window.partitionBy("email").orderBy("week_start")
    trend = weeks.select(
        "week_start",
        "email",
        "position",
        "score",
        F.lag("week_start").over(by_email).alias("prev_week_start"),
        F.lag("position").over(by_email).alias("prev_position"),
        F.lag("score").over(by_email).alias("prev_score"),
    )
    return trend.withColumn("score_change", F.col("score") - F.col("prev_score"))
