"""Per-ticket labels and helpdesk-wide workload figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions import labels as L
from deskpulse.functions.clock import seconds_between
from deskpulse.functions import periods as P
from deskpulse.operators.ordering import lower_median, top_k_per_group

OPEN_STATUSES = (1, 2, 3, 4)
DONE_STATUSES = (5, 6)


def _hours(start: str, end: str):
    return seconds_between(F.col(start), F.col(end)) / F.lit(3600.0)


def solved_in_order(tickets: DataFrame) -> DataFrame:
    """Solved or closed tickets with both times set and the solve not before the opening."""
    return tickets.where(
        F.col("status").isin(*DONE_STATUSES)
        & F.col("created_at").isNotNull()
        & F.col("solved_at").isNotNull()
        & (F.col("solved_at") >= F.col("created_at"))
    ).withColumn("hours", _hours("created_at", "solved_at"))


# ---------------------------------------------------------------------------
# Labels
# ---------------------------------------------------------------------------


def handling_times(tickets: DataFrame) -> DataFrame:
    """Each ticket's handling time in words, from opening to solving."""
    return tickets.select("ticket_id", L.handling_time(F.col("created_at"), F.col("solved_at")).alias("handling_time"))


def status_labels(tickets: DataFrame) -> DataFrame:
    """Each ticket's status code with its readable name."""
    return tickets.select("ticket_id", "status", L.status_label(F.col("status")).alias("status_label"))


def technician_names(users: DataFrame) -> DataFrame:
    """Display name of every account: first name, a blank, the login."""
    return users.select("user_id", L.full_name(F.col("first_name"), F.col("last_name")).alias("full_name"))


def ticket_details(tickets: DataFrame, users: DataFrame) -> DataFrame:
    """Every ticket with status name, handling time and the names of its
    creator and last updater (null when the id has no account)."""
    names = technician_names(users)
    creators = names.select(F.col("user_id").alias("creator_id"), F.col("full_name").alias("creator_name"))
    updaters = names.select(F.col("user_id").alias("last_updater_id"), F.col("full_name").alias("updater_name"))
    return (
        tickets.join(creators, "creator_id", "left")
        .join(updaters, "last_updater_id", "left")
        .select(
            "ticket_id",
            "title",
            "status",
            L.status_label(F.col("status")).alias("status_label"),
            L.handling_time(F.col("created_at"), F.col("solved_at")).alias("handling_time"),
            "creator_name",
            "updater_name",
        )
    )


def ticket_periods(tickets: DataFrame) -> DataFrame:
    """Every ticket's reporting week, month and year by its last change."""
    day = F.to_date("modified_at")
    present = F.col("modified_at").isNotNull()

    def keep(c):
        return F.when(present, c)

    return tickets.select(
        "ticket_id",
        keep(P.week_start(day)).alias("week_start"),
        keep(P.week_end(day)).alias("week_end"),
        keep(F.col("modified_at") <= P.week_end(day)).alias("in_week"),
        keep(P.week_caption(day)).alias("week_caption"),
        keep(P.month_start(day)).alias("month_start"),
        keep(P.month_end(day)).alias("month_end"),
        keep(P.month_caption(day)).alias("month_caption"),
        keep(P.year_start(day)).alias("year_start"),
        keep(P.year_end(day)).alias("year_end"),
        keep(P.year_caption(day)).alias("year_caption"),
    )


# ---------------------------------------------------------------------------
# Workload figures
# ---------------------------------------------------------------------------


def status_counts_by_month(tickets: DataFrame) -> DataFrame:
    """Tickets per month of last change and status name; unknown codes pooled."""
    return (
        tickets.where(F.col("modified_at").isNotNull())
        .groupBy(
            P.month_start(F.to_date("modified_at")).alias("month_start"),
            L.status_label(F.col("status")).alias("status_label"),
        )
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def reopened_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets with a solve time whose status is open again (1 to 4)."""
    return tickets.where(F.col("solved_at").isNotNull() & F.col("status").isin(*OPEN_STATUSES)).select(
        "ticket_id", "status", "solved_at", "modified_at"
    )


def stale_tickets(tickets: DataFrame, users: DataFrame, as_of: dt.date, min_days: int = 30) -> DataFrame:
    """Open tickets unchanged for at least ``min_days`` whole days before ``as_of``."""
    cutoff = F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz")
    idle = F.floor(seconds_between(F.col("modified_at"), cutoff) / F.lit(86400)).cast("long")
    stale = (
        tickets.where(F.col("status").isin(*OPEN_STATUSES) & F.col("modified_at").isNotNull())
        .withColumn("idle_days", idle)
        .where(F.col("idle_days") >= min_days)
    )
    updaters = users.select(
        F.col("user_id").alias("last_updater_id"),
        F.col("first_name").alias("updater_first_name"),
        F.col("last_name").alias("updater_last_name"),
    )
    return stale.join(updaters, "last_updater_id", "left").select(
        "ticket_id", "status", "modified_at", "idle_days", "last_updater_id", "updater_first_name", "updater_last_name"
    )


def weekend_changes(tickets: DataFrame) -> DataFrame:
    """Per week, tickets last changed on its Saturday or Sunday."""
    day = F.to_date("modified_at")
    return (
        tickets.where(F.weekday(day) >= 5)
        .groupBy(P.week_start(day).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def weekly_throughput(tickets: DataFrame) -> DataFrame:
    """Tickets opened and solved per Monday-to-Sunday week, and the difference."""
    flows = tickets.select(
        F.inline(
            F.array(
                F.struct(P.week_start(F.to_date("created_at")).alias("week_start"), F.lit(1).alias("o"), F.lit(0).alias("s")),
                F.struct(P.week_start(F.to_date("solved_at")).alias("week_start"), F.lit(0).alias("o"), F.lit(1).alias("s")),
            )
        )
    ).where(F.col("week_start").isNotNull())
    weeks = flows.groupBy("week_start").agg(
        F.sum("o").cast("long").alias("opened"), F.sum("s").cast("long").alias("solved")
    )
    return weeks.withColumn("net", F.col("opened") - F.col("solved"))


def created_heatmap(tickets: DataFrame) -> DataFrame:
    """Tickets by weekday (1 Monday .. 7 Sunday) and hour of opening, with shares.

    The share's denominator is a scalar subquery over the at most 168 cells.
    """
    cells = (
        tickets.where(F.col("created_at").isNotNull())
        .groupBy(
            (F.weekday(F.to_date("created_at")) + 1).cast("int").alias("weekday"),
            F.hour("created_at").cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    return cells.withColumn("share", F.col("tickets") / cells.agg(F.sum("tickets")).scalar())


def open_backlog_by_day(tickets: DataFrame) -> DataFrame:
    """Open tickets at the end of every day, with the day's openings and solves.

    A ticket is open at the end of day D when it was created by then and is
    not solved by then. Each ticket adds +1 on its creation day and -1 on
    the later of its creation and solve days; a running sum over the day
    calendar (one row per day of history) gives the backlog.
    """
    dated = tickets.where(F.col("created_at").isNotNull()).select(
        F.to_date("created_at").alias("c"),
        F.to_date("modified_at").alias("m"),
        F.to_date("solved_at").alias("s"),
    )
    bounds = dated.agg(F.min("c").alias("lo"), F.greatest(F.max("c"), F.max("m"), F.max("s")).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    moves = dated.select(
        F.inline(
            F.array(
                F.struct(F.col("c").alias("day"), F.lit(1).alias("delta"), F.lit(1).alias("opened"), F.lit(0).alias("solved")),
                F.struct(
                    F.when(F.col("s").isNotNull(), F.greatest("c", "s")).alias("day"),
                    F.lit(-1).alias("delta"),
                    F.lit(0).alias("opened"),
                    F.lit(0).alias("solved"),
                ),
                F.struct(F.col("s").alias("day"), F.lit(0).alias("delta"), F.lit(0).alias("opened"), F.lit(1).alias("solved")),
            )
        )
    ).where(F.col("day").isNotNull())
    per_day = moves.groupBy("day").agg(
        F.sum("delta").alias("delta"), F.sum("opened").alias("opened"), F.sum("solved").alias("solved")
    )
    calendar = days.join(per_day, "day", "left").na.fill(0, ["delta", "opened", "solved"])
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.select(
        "day",
        F.sum("delta").over(running).cast("long").alias("open"),
        F.col("opened").cast("long").alias("opened"),
        F.col("solved").cast("long").alias("solved"),
    )


def requester_summary(tickets: DataFrame, users: DataFrame) -> DataFrame:
    """Per account that filed tickets: count, still open, solved, mean solve hours, latest filing."""
    in_order = (
        F.col("status").isin(*DONE_STATUSES)
        & F.col("created_at").isNotNull()
        & F.col("solved_at").isNotNull()
        & (F.col("solved_at") >= F.col("created_at"))
    )
    per_creator = tickets.where(F.col("creator_id").isNotNull()).groupBy("creator_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("status").isin(*OPEN_STATUSES)).alias("open"),
        F.count_if(F.col("status").isin(*DONE_STATUSES)).alias("solved"),
        F.avg(F.when(in_order, _hours("created_at", "solved_at"))).alias("avg_solve_hours"),
        F.max("created_at").alias("last_created_at"),
    )
    names = users.select(F.col("user_id").alias("creator_id"), "first_name", "last_name")
    return per_creator.join(names, "creator_id").select(
        "creator_id", "first_name", "last_name", "tickets", "open", "solved", "avg_solve_hours", "last_created_at"
    )


def top_requesters_month(tickets: DataFrame, users: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` accounts by tickets filed per month of opening; ties by smaller id."""
    per_month = (
        tickets.where(F.col("created_at").isNotNull() & F.col("creator_id").isNotNull())
        .groupBy(P.month_start(F.to_date("created_at")).alias("month_start"), "creator_id")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    names = users.select(F.col("user_id").alias("creator_id"), "first_name", "last_name")
    known = per_month.join(names, "creator_id")
    ranked = top_k_per_group(known, ["month_start"], [F.col("tickets").desc(), F.col("creator_id").asc()], top)
    return ranked.select("month_start", "rank", "creator_id", "first_name", "last_name", "tickets")


def handling_time_by_technician(tickets: DataFrame, users: DataFrame) -> DataFrame:
    """Per last updater and month of solving: count, mean, lower median and
    longest handling hours of its solved tickets.

    The median is exact and found on whole seconds by ``lower_median``, so
    a technician with a large share of all tickets is never gathered into
    one task; dividing by 3600 afterwards gives the same value as the
    ticket's own hours.
    """
    keys = ["month_start", "user_id"]
    solved = (
        solved_in_order(tickets)
        .where(F.col("last_updater_id").isNotNull())
        .select(
            P.month_start(F.to_date("solved_at")).alias("month_start"),
            F.col("last_updater_id").alias("user_id"),
            "hours",
            seconds_between(F.col("created_at"), F.col("solved_at")).alias("seconds"),
        )
    )
    per_user = solved.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.avg("hours").alias("avg_hours"),
        F.max("hours").alias("max_hours"),
    )
    medians = lower_median(solved, keys, "seconds").select(*keys, (F.col("median") / F.lit(3600.0)).alias("median_hours"))
    return (
        per_user.join(medians, keys)
        .join(users.select("user_id"), "user_id")
        .select("month_start", "user_id", "tickets", "avg_hours", "median_hours", "max_hours")
    )


def still_open_curve(tickets: DataFrame) -> DataFrame:
    """Share of each opening month's tickets still unsolved after so many full days.

    Tickets not solved yet count as open up to the latest change in the table
    (the Kaplan-Meier estimate), where plain handling times leave them out.
    One row per month and day on which any were solved: ``at_risk`` counts
    tickets open that long, ``open_share`` never rises. The running figures
    see one row per month and day, however many tickets there are.
    """
    end = tickets.agg(F.max("modified_at")).scalar()
    solved = F.col("status").isin(*DONE_STATUSES) & (F.col("solved_at") >= F.col("created_at"))
    still_open = F.col("status").isin(*OPEN_STATUSES) & (F.col("created_at") <= F.col("end"))
    until = F.when(solved, F.col("solved_at")).when(still_open, F.col("end"))
    ages = tickets.withColumn("end", end).select(
        P.month_start(F.to_date("created_at")).alias("month_start"),
        F.floor(seconds_between(F.col("created_at"), until) / 86_400).cast("int").alias("day"),
        F.when(solved, 1).otherwise(0).alias("solved"),
    )
    counts = ages.where("day is not null").groupBy("month_start", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("solved").alias("solved"))
    month = Window.partitionBy("month_start")
    curve = counts.withColumn("at_risk", F.sum("n").over(month.orderBy(F.desc("day"))))
    left = F.product(1 - F.col("solved") / F.col("at_risk")).over(month.orderBy("day"))
    return curve.withColumn("open_share", left).where("solved > 0").select("month_start", "day", "at_risk", "solved", "open_share")
