"""Ticket activity of roster technicians in a period.

A ticket counts for the period in which it was last changed and is credited
to its last updater. The updater must have an account and at least one
stored address that equals a roster address ignoring case only. Every such
address row is a copy: a technician with ``k`` matching rows has every
counter multiplied by ``k``, and appears once per stored spelling.

Five counters per technician and period:

* created: created on or after the period start (no upper bound) by the
  technician themself;
* processed: every ticket;
* waiting: status 4;
* solved: status 5;
* closed: status 6 with a solve time inside the period.

A null value never satisfies a condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions import periods as P
from deskpulse.functions.clock import key_ticket_id, order_key
from deskpulse.functions.labels import COUNTERS, full_name
from deskpulse.operators.ordering import number_rows

PERIOD_KEYS = ("period", "period_start", "period_end")


# ---------------------------------------------------------------------------
# Period assignment
# ---------------------------------------------------------------------------


def filter_period(tickets: DataFrame, period: P.Period) -> DataFrame:
    """Tickets last changed inside ``period`` (both bounds inclusive)."""
    return tickets.where(
        F.col("modified_at").between(F.lit(period.start).cast("timestamp_ntz"), F.lit(period.end).cast("timestamp_ntz"))
    )


def tickets_in_period(tickets: DataFrame, period: P.Period) -> DataFrame:
    """``filter_period`` plus the period's kind and bounds as columns."""
    return filter_period(tickets, period).withColumns(
        {
            "period": F.lit(period.kind),
            "period_start": F.lit(period.start).cast("timestamp_ntz"),
            "period_end": F.lit(period.end).cast("timestamp_ntz"),
        }
    )


def tickets_by_period(tickets: DataFrame, kinds: tuple[str, ...] = P.PERIOD_KINDS) -> DataFrame:
    """Every ticket once per period kind whose period holds its ``modified_at``.

    A ticket changed on a Saturday or Sunday lies after its week's Friday
    end and so falls in no week, but still in its month and year.
    """
    day = F.to_date("modified_at")
    entries = [
        F.struct(
            F.lit(kind).alias("period"),
            P.start_of(kind, day).alias("period_start"),
            P.end_of(kind, day).alias("period_end"),
        )
        for kind in kinds
    ]
    return (
        tickets.where(F.col("modified_at").isNotNull())
        .select("*", F.inline(F.array(*entries)))
        .where(F.col("modified_at") <= F.col("period_end"))
    )


# ---------------------------------------------------------------------------
# Roster matching
# ---------------------------------------------------------------------------


def roster_keys(roster: DataFrame, distinct: bool = True) -> DataFrame:
    """Lower-cased roster addresses: the set an address must be in.

    A semi-join needs no ``distinct``; other joins do.
    """
    keys = roster.where(F.col("email").isNotNull()).select(F.lower("email").alias("roster_key"))
    return keys.distinct() if distinct else keys


def roster_address_rows(users: DataFrame, user_emails: DataFrame, roster: DataFrame) -> DataFrame:
    """Stored address rows that reach the roster, with the account's names.

    Columns ``user_id, email, first_name, last_name``; a repeated address row
    stays repeated. Rows of ids without an account are dropped.
    """
    keys = roster_keys(roster, distinct=False)
    matched = user_emails.where(F.col("email").isNotNull()).join(
        keys, F.lower(F.col("email")) == F.col("roster_key"), "left_semi"
    )
    return matched.select("user_id", "email").join(users.select("user_id", "first_name", "last_name"), "user_id")


def roster_accounts(users: DataFrame, user_emails: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per account and stored roster address.

    ``rows`` counts the identical address rows, ``copies`` all matching rows
    of the account, which multiplies each of its counters.
    """
    per_address = roster_address_rows(users, user_emails, roster).groupBy(
        "user_id", "email", "first_name", "last_name"
    ).agg(F.count(F.lit(1)).alias("rows"))
    return per_address.withColumn("copies", F.sum("rows").over(Window.partitionBy("user_id")))


# ---------------------------------------------------------------------------
# Counters
# ---------------------------------------------------------------------------


def counter_columns(start: Column, end: Column, user: Column) -> list[Column]:
    """The five counters as aggregate expressions over a group's tickets."""
    return [
        F.count_if((F.col("created_at") >= start) & (F.col("creator_id") == user)).alias("created_count"),
        F.count(F.lit(1)).alias("processed_count"),
        F.count_if(F.col("status") == 4).alias("waiting_count"),
        F.count_if(F.col("status") == 5).alias("solved_count"),
        F.count_if((F.col("status") == 6) & F.col("solved_at").between(start, end)).alias("closed_count"),
    ]


def updater_counters(period_tickets: DataFrame) -> DataFrame:
    """Counters per period and last updater, plus its oldest and newest ticket.

    ``oldest`` and ``newest`` are the least and greatest ``order_key`` of
    the account's tickets: ``(created_at, ticket_id)`` with a null
    ``created_at`` least. Aggregating here, before any join, lets Spark
    combine each map task's rows in a hash table first, so a very busy
    account costs one row per task in the shuffle.
    """
    key = order_key(F.col("created_at"), F.col("ticket_id"))
    return period_tickets.groupBy(*PERIOD_KEYS, F.col("last_updater_id").alias("user_id")).agg(
        *counter_columns(F.col("period_start"), F.col("period_end"), F.col("last_updater_id")),
        F.min(key).alias("oldest"),
        F.max(key).alias("newest"),
    )


def weighted_counters(counters: DataFrame, accounts: DataFrame) -> DataFrame:
    """Counters of roster accounts multiplied by their copies, per stored address."""
    joined = counters.join(accounts, "user_id")
    return joined.select(
        *PERIOD_KEYS,
        "user_id",
        "email",
        "rows",
        "copies",
        "first_name",
        "last_name",
        *[(F.col(c) * F.col("copies")).alias(c) for c in COUNTERS],
        "oldest",
        "newest",
    )


# ---------------------------------------------------------------------------
# Summary per address
# ---------------------------------------------------------------------------


def address_summary(weighted: DataFrame) -> DataFrame:
    """One row per period and stored address.

    The address's detail rows are ordered by closed count descending, then
    creation time ascending with null first, then ticket id. The first row
    holds the address's slot; the last row's account supplies names and
    counters. Accounts sharing an address are never added together. Per
    account only its oldest and newest ticket matter, so the order is
    resolved with ``min``/``max_by`` on small structs instead of a sort.
    """
    neg_closed = -F.col("closed_count")
    keyed = weighted.select(
        *PERIOD_KEYS,
        "email",
        F.struct(neg_closed.alias("neg_closed"), F.col("oldest").alias("ticket")).alias("slot"),
        F.struct(neg_closed.alias("neg_closed"), F.col("newest").alias("ticket")).alias("last_key"),
        F.struct(
            "first_name",
            full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
            *COUNTERS,
            key_ticket_id(F.col("newest")).alias("value_ticket_id"),
        ).alias("values"),
    )
    grouped = keyed.groupBy(*PERIOD_KEYS, "email").agg(
        F.min("slot").alias("slot"), F.max_by("values", "last_key").alias("values")
    )
    return grouped.select(
        *PERIOD_KEYS,
        "email",
        "values.first_name",
        "values.full_name",
        *[F.col(f"values.{c}").alias(c) for c in COUNTERS],
        key_ticket_id(F.col("slot.ticket")).alias("slot_ticket_id"),
        F.col("values.value_ticket_id").alias("value_ticket_id"),
        "slot",
    )


def period_summary(
    period_tickets: DataFrame, users: DataFrame, user_emails: DataFrame, roster: DataFrame
) -> DataFrame:
    """Address summaries for every period present in ``period_tickets``."""
    accounts = roster_accounts(users, user_emails, roster)
    return address_summary(weighted_counters(updater_counters(period_tickets), accounts))


# ---------------------------------------------------------------------------
# Detail relation
# ---------------------------------------------------------------------------

ACTIVITY_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "ticket_id",
    "title",
    "created_at",
    "modified_at",
    "solved_at",
    "status",
    "creator_first_name",
    "creator_last_name",
    "updater_first_name",
    "updater_last_name",
    *COUNTERS,
)


def ticket_activity(
    tickets: DataFrame, users: DataFrame, user_emails: DataFrame, roster: DataFrame, period: P.Period, slices: int = 32
) -> DataFrame:
    """One row per ticket changed in the period and per roster address row of
    its last updater, with the creator's names and the updater's counters.

    The counters come from a per-account aggregate rather than from a window
    over each account's rows. Joined to the account's address rows first, they
    reach the tickets in a single join. That small side is repeated ``slices``
    times, so the tickets of one very busy account spread over as many tasks.
    """
    in_period = tickets_in_period(tickets, period)
    accounts = roster_accounts(users, user_emails, roster)
    every_row = F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int")))
    technicians = weighted_counters(updater_counters(in_period), accounts).select("*", every_row.alias("_row")).select(
        "user_id", "email", "first_name", "last_name", *COUNTERS, F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice")
    )
    creators = users.select(
        F.col("user_id").alias("creator_id"),
        F.col("first_name").alias("creator_first_name"),
        F.col("last_name").alias("creator_last_name"),
    )
    credited = in_period.withColumns({"user_id": F.col("last_updater_id"), "slice": F.pmod(F.hash("ticket_id"), F.lit(slices))})
    detail = credited.join(technicians, ["user_id", "slice"]).join(creators, "creator_id", "left")
    return detail.select(
        *[
            F.col(c)
            for c in ("first_name", "last_name", "email", "ticket_id", "title", "created_at", "modified_at",
                      "solved_at", "status", "creator_first_name", "creator_last_name")
        ],
        F.col("first_name").alias("updater_first_name"),
        F.col("last_name").alias("updater_last_name"),
        *COUNTERS,
    )


def activity_order() -> list[Column]:
    """Order of the detail rows: closed desc, created asc null first, ticket, email."""
    return [
        F.col("closed_count").desc(),
        F.col("created_at").asc_nulls_first(),
        F.col("ticket_id").asc(),
        F.col("email").asc(),
    ]


def sort_activity(activity: DataFrame) -> DataFrame:
    """Number the detail rows 1..n in the order that fixes slots and values."""
    numbered = number_rows(activity.select("email", "ticket_id", "created_at", "closed_count"), activity_order())
    return numbered.select(F.col("seq").cast("int").alias("seq"), "email", "ticket_id", "created_at", "closed_count")


def row_weighted_totals(weighted: DataFrame) -> DataFrame:
    """Sums of created and closed counts over the detail rows, in one row.

    An account with ``r`` detail rows per address adds ``r`` times its
    counts there; ``r`` is its ticket count times the address's identical
    rows, read off the per-account counters instead of the detail rows.
    """
    tickets = (F.col("processed_count") / F.col("copies")).cast("long")
    detail_rows = tickets * F.col("rows")
    return weighted.agg(
        F.coalesce(F.sum(detail_rows * F.col("created_count")), F.lit(0)).cast("long").alias("created_total"),
        F.coalesce(F.sum(detail_rows * F.col("closed_count")), F.lit(0)).cast("long").alias("closed_total"),
    )
