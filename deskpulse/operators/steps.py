"""The ranking taken apart: each step of the period ranking on its own.

``leaderboard`` fuses these steps into one aggregate-first plan. Here each
is a separate DataFrame transformation, so a step's result can be looked
at, tested and reused: the period bounds a ticket falls in, the joins that
credit a ticket to its last updater and name its creator, the filters
that keep roster addresses, the five counters per account, and the score,
order, position and badge of every ranked address.

The joins keep every ticket row (left joins); the filters then drop rows
of unknown updaters, updaters without an address and addresses off the
roster. A user with ``k`` matching address rows yields ``k`` rows per
ticket, as the detail relation does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions import periods as P
from deskpulse.functions.labels import COUNTERS, score
from deskpulse.operators.activity import PERIOD_KEYS, roster_accounts, roster_keys, updater_counters

# ---------------------------------------------------------------------------
# Periods of a date column
# ---------------------------------------------------------------------------


def period_bounds(tickets: DataFrame, kind: str) -> DataFrame:
    """Each ticket with the bounds of the ``kind`` period of its last change's day.

    A ticket without ``modified_at`` gets null bounds. Week bounds run
    Monday 00:00:00 to Friday 23:59:59, so a weekend change lies after
    its week's end.
    """
    day = F.to_date("modified_at")
    return tickets.select(
        "ticket_id",
        "modified_at",
        P.start_of(kind, day).alias("period_start"),
        P.end_of(kind, day).alias("period_end"),
    )


def period_captions(tickets: DataFrame) -> DataFrame:
    """One row per ticket and period kind with the kind's label and the
    period's caption (``15.01.2024 bis 19.01.2024``, ``01.2024``, ``2024``).

    Label and caption are null for a ticket without ``modified_at``.
    """
    day = F.to_date("modified_at")
    entries = [
        F.struct(
            F.lit(kind).alias("period"),
            F.when(day.isNotNull(), F.lit(P.PERIOD_LABELS[kind])).alias("label"),
            P.caption_of(kind, day).alias("caption"),
        )
        for kind in P.PERIOD_KINDS
    ]
    return tickets.select("ticket_id", F.inline(F.array(*entries)))


# ---------------------------------------------------------------------------
# Joins
# ---------------------------------------------------------------------------


def _role(users: DataFrame, key: str, prefix: str) -> DataFrame:
    return users.select(
        F.col("user_id").alias(key),
        F.col("first_name").alias(f"{prefix}first_name"),
        F.col("last_name").alias(f"{prefix}last_name"),
    )


def join_technician(tickets: DataFrame, users: DataFrame) -> DataFrame:
    """Credit each ticket to its last updater: adds ``user_id``,
    ``first_name`` and ``last_name``, null when the account is unknown."""
    account = users.select(F.col("user_id").alias("account_id"), "first_name", "last_name")
    joined = tickets.join(account, tickets["last_updater_id"] == account["account_id"], "left")
    return joined.select(*tickets.columns, F.col("account_id").alias("user_id"), "first_name", "last_name")


def join_technician_email(rows: DataFrame, user_emails: DataFrame) -> DataFrame:
    """Add every stored address of the credited account, one row per
    address row; rows without a matching address keep a null ``email``."""
    addresses = user_emails.select(F.col("user_id").alias("address_user_id"), "email")
    joined = rows.join(addresses, rows["user_id"] == addresses["address_user_id"], "left")
    return joined.drop("address_user_id")


def join_creator(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Add the creator's names; a ticket with an unknown creator stays."""
    return rows.join(_role(users, "creator_id", "creator_"), "creator_id", "left").select(
        *rows.columns, "creator_first_name", "creator_last_name"
    )


def join_last_updater(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Add the last updater's names under their own prefix."""
    return rows.join(_role(users, "last_updater_id", "updater_"), "last_updater_id", "left").select(
        *rows.columns, "updater_first_name", "updater_last_name"
    )


# ---------------------------------------------------------------------------
# Filters
# ---------------------------------------------------------------------------


def filter_has_email(rows: DataFrame) -> DataFrame:
    """Drop rows whose updater is unknown or has no stored address."""
    return rows.where(F.col("email").isNotNull())


def filter_roster(rows: DataFrame, roster: DataFrame) -> DataFrame:
    """Keep rows whose address equals a roster address ignoring case.

    A semi-join: a roster address listed twice never doubles a row.
    """
    keys = roster_keys(roster, distinct=False)
    return rows.join(keys, F.lower(F.col("email")) == F.col("roster_key"), "left_semi")


# ---------------------------------------------------------------------------
# Counters per account
# ---------------------------------------------------------------------------


def account_counters(period_tickets: DataFrame, users: DataFrame, user_emails: DataFrame, roster: DataFrame) -> DataFrame:
    """The five counters of every roster account per period.

    Each counter is the account's ticket count times its matching address
    rows, as a count over all its detail rows gives. The counts are taken
    per account before the join, so a busy account is combined map-side.
    """
    copies = roster_accounts(users, user_emails, roster).groupBy("user_id").agg(F.max("copies").alias("copies"))
    return updater_counters(period_tickets).join(copies, "user_id").select(
        *PERIOD_KEYS, "user_id", *[(F.col(c) * F.col("copies")).alias(c) for c in COUNTERS]
    )


# ---------------------------------------------------------------------------
# Score, order, position and badge
# ---------------------------------------------------------------------------


def technician_scores(summary: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Each address summary with its weighted score."""
    return summary.withColumn("score", score(weights))


def sort_by_score(scored: DataFrame) -> DataFrame:
    """Scored addresses in ranking order: score descending, then the
    address's slot, then the address; equal scores keep slot order."""
    return scored.orderBy(F.col("score").desc(), F.col("slot").asc(), F.col("email").asc())
