"""Ready-to-run jobs: each takes a Spark session and the folder holding the
helpdesk tables (``<folder>/<table>.parquet``) and returns a DataFrame. In
place of the folder, a :class:`~deskpulse.sources.readers.Database` reads the
live helpdesk.

Jobs that write (reports, quarantines, cleaned tables) write under the
session's shared folder (see ``deskpulse.plans.storage``) and return what
they wrote, read back. Reports go to one lasting table for each source.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions import labels as L
from deskpulse.functions import periods as P
from deskpulse.operators import activity as A
from deskpulse.operators import addresses as AD
from deskpulse.operators import approx as AP
from deskpulse.operators import counters as C
from deskpulse.operators import duplicates as D
from deskpulse.operators import leaderboard as LB
from deskpulse.operators import quality as Q
from deskpulse.operators import steps as S
from deskpulse.operators import tickets as T
from deskpulse.plans import report as R
from deskpulse.plans import runs
from deskpulse.plans.storage import lasting_folder, run_folder
from deskpulse.sources import readers

DEFAULT_AS_OF = dt.date(2024, 1, 17)


class Tables:
    """Readers for the tables of one folder or database, each with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str | readers.Database):
        self.spark = spark
        self.database = folder if isinstance(folder, readers.Database) else None
        self.folder = folder.folder if isinstance(folder, readers.Database) else folder

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def tickets(self, period: P.Period | None = None) -> DataFrame:
        between = None if period is None else (period.start, period.end)
        if self.database:
            return readers.read_tickets_jdbc(self.spark, self.database, between)
        return readers.read_tickets(self.spark, self.path("tickets"), modified_between=between)

    def users(self) -> DataFrame:
        if self.database:
            return readers.read_users_jdbc(self.spark, self.database)
        return readers.read_users(self.spark, self.path("users"))

    def user_emails(self) -> DataFrame:
        if self.database:
            return readers.read_user_emails_jdbc(self.spark, self.database)
        return readers.read_user_emails(self.spark, self.path("user_emails"))

    def roster(self) -> DataFrame:
        return readers.read_roster(self.spark, self.path("roster"))

    def report_requests(self) -> DataFrame:
        return readers.read_report_requests(self.spark, self.path("report_requests"))

    def lasting_path(self, name: str) -> str:
        """Where the table ``name`` made from this source is kept from run to run."""
        return lasting_folder(self.spark, name, self.database.url if self.database else self.folder)

    def ranking_inputs(self, period: P.Period | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """Tickets (narrowed to ``period`` at the scan), users, addresses and
        the roster reduced to distinct addresses."""
        return self.tickets(period), self.users(), self.user_emails(), readers.load_roster(self.roster())


# ---------------------------------------------------------------------------
# Scans
# ---------------------------------------------------------------------------


def scan_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """The ticket export with its declared schema."""
    return Tables(spark, folder).tickets()


def scan_users(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts: id, given name and login."""
    return Tables(spark, folder).users()


def scan_user_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored address row, repeats included."""
    return Tables(spark, folder).user_emails()


def load_roster(spark: SparkSession, folder: str) -> DataFrame:
    """The roster as the set of distinct stored addresses."""
    return readers.load_roster(Tables(spark, folder).roster())


def tickets_by_week(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Lay out the ticket export by week of last change and return that table.

    Put it in the place of ``tickets.parquet``, and every job for one period
    reads the weeks of that period only.
    """
    target = path or os.path.join(run_folder(spark, "tickets_by_week"), "tickets.parquet")
    readers.write_tickets_by_week(Tables(spark, folder).tickets(), target)
    return readers.read_tickets(spark, target)


# ---------------------------------------------------------------------------
# Rankings
# ---------------------------------------------------------------------------


def _leaderboard(spark, folder, kind, as_of, weights=None):
    period = P.resolve_period(kind, as_of)
    return LB.leaderboard(*Tables(spark, folder).ranking_inputs(period), period, weights)


def leaderboard_week(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Roster technicians ranked for the working week containing ``as_of``."""
    return _leaderboard(spark, folder, "week", as_of)


def leaderboard_month(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Roster technicians ranked for the calendar month containing ``as_of``."""
    return _leaderboard(spark, folder, "month", as_of)


def leaderboard_year(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Roster technicians ranked for the calendar year containing ``as_of``."""
    return _leaderboard(spark, folder, "year", as_of)


CUSTOM_WEIGHTS = {
    "created_count": 0.0,
    "processed_count": 1.0,
    "waiting_count": 0.0,
    "solved_count": 0.0,
    "closed_count": 10.0,
}


def leaderboard_custom_weights(
    spark: SparkSession,
    folder: str,
    as_of: dt.date = DEFAULT_AS_OF,
    weights: dict[str, float] | None = None,
    roster: DataFrame | None = None,
) -> DataFrame:
    """The weekly ranking with caller-supplied weights and roster."""
    period = P.resolve_period("week", as_of)
    tables = Tables(spark, folder)
    tickets, users, emails, default_roster = tables.ranking_inputs(period)
    chosen = default_roster if roster is None else readers.load_roster(roster)
    board = LB.leaderboard(tickets, users, emails, chosen, period, weights or CUSTOM_WEIGHTS)
    return board.select(
        "position", "email", "first_name", *L.COUNTERS, "score", "tier", "badge"
    )


def leaderboard_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every weekly, monthly and yearly ranking of the whole history."""
    return LB.leaderboard_history(*Tables(spark, folder).ranking_inputs())


def weekly_score_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each address's weekly score next to its previous ranked week."""
    return LB.weekly_score_trend(LB.leaderboard_history(*Tables(spark, folder).ranking_inputs(), kinds=("week",)))


# ---------------------------------------------------------------------------
# Weekly detail and summaries
# ---------------------------------------------------------------------------


def ticket_activity(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each ticket changed in the week with each roster address of its last updater."""
    period = P.resolve_period("week", as_of)
    return A.ticket_activity(*Tables(spark, folder).ranking_inputs(period), period)


def sort_activity(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The weekly detail rows numbered in slot-and-value order."""
    return A.sort_activity(ticket_activity(spark, folder, as_of))


def _weekly_weighted(spark, folder, as_of):
    period = P.resolve_period("week", as_of)
    tickets, users, emails, roster = Tables(spark, folder).ranking_inputs(period)
    accounts = A.roster_accounts(users, emails, roster)
    return A.weighted_counters(A.updater_counters(A.tickets_in_period(tickets, period)), accounts)


def technician_summary(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The weekly detail collapsed to one row per address, with slot and value tickets."""
    summary = A.address_summary(_weekly_weighted(spark, folder, as_of))
    return summary.select(
        "email", "first_name", "full_name", *L.COUNTERS, "slot_ticket_id", "value_ticket_id"
    )


def team_closed_total(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Closed tickets of the weekly ranking, each address once."""
    return LB.team_closed_total(leaderboard_week(spark, folder, as_of))


def row_weighted_totals(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Created and closed counts summed over the weekly detail rows."""
    return A.row_weighted_totals(_weekly_weighted(spark, folder, as_of))


# ---------------------------------------------------------------------------
# Ranking steps, one at a time (week containing ``as_of``)
# ---------------------------------------------------------------------------


def period_week(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticket with the working week of its last change."""
    return S.period_bounds(Tables(spark, folder).tickets(), "week")


def period_month(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticket with the calendar month of its last change."""
    return S.period_bounds(Tables(spark, folder).tickets(), "month")


def period_year(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticket with the calendar year of its last change."""
    return S.period_bounds(Tables(spark, folder).tickets(), "year")


def period_caption(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticket's week, month and year label and caption."""
    return S.period_captions(Tables(spark, folder).tickets())


def _week_tickets(spark, folder, as_of):
    period = P.resolve_period("week", as_of)
    tables = Tables(spark, folder)
    return tables, period, A.filter_period(tables.tickets(period), period)


def filter_period(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Tickets last changed in the week, both bounds inclusive."""
    return _week_tickets(spark, folder, as_of)[2]


def join_technician(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The week's tickets credited to their last updater's account."""
    tables, _, tickets = _week_tickets(spark, folder, as_of)
    return S.join_technician(tickets, tables.users())


def join_technician_email(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The credited tickets with every stored address of the account."""
    tables, _, tickets = _week_tickets(spark, folder, as_of)
    return S.join_technician_email(S.join_technician(tickets, tables.users()), tables.user_emails())


def join_creator(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The week's tickets with their creator's names."""
    tables, _, tickets = _week_tickets(spark, folder, as_of)
    return S.join_creator(tickets, tables.users())


def join_last_updater(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The week's tickets with their last updater's names."""
    tables, _, tickets = _week_tickets(spark, folder, as_of)
    return S.join_last_updater(tickets, tables.users())


def filter_has_email(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Credited ticket rows whose updater has a stored address."""
    return S.filter_has_email(join_technician_email(spark, folder, as_of))


def filter_roster(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Credited ticket rows whose address is on the roster."""
    rows = filter_has_email(spark, folder, as_of)
    return S.filter_roster(rows, Tables(spark, folder).roster())


def _account_counter(spark, folder, as_of, name):
    tables, period, tickets = _week_tickets(spark, folder, as_of)
    counters = S.account_counters(
        A.tickets_in_period(tickets, period), tables.users(), tables.user_emails(), readers.load_roster(tables.roster())
    )
    return counters.select("user_id", name)


def count_created(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per roster account: tickets it created on or after the week's start."""
    return _account_counter(spark, folder, as_of, "created_count")


def count_processed(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per roster account: tickets it last changed in the week."""
    return _account_counter(spark, folder, as_of, "processed_count")


def count_waiting(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per roster account: waiting tickets it last changed in the week."""
    return _account_counter(spark, folder, as_of, "waiting_count")


def count_solved(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per roster account: solved tickets it last changed in the week."""
    return _account_counter(spark, folder, as_of, "solved_count")


def count_closed(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per roster account: closed tickets whose solve time lies in the week."""
    return _account_counter(spark, folder, as_of, "closed_count")


def _weekly_summary(spark, folder, as_of):
    return A.address_summary(_weekly_weighted(spark, folder, as_of))


def technician_score(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each roster address's counters and weighted score for the week."""
    scored = S.technician_scores(_weekly_summary(spark, folder, as_of))
    return scored.select("email", "first_name", *L.COUNTERS, "score")


def sort_by_score(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The week's scored addresses in ranking order."""
    ordered = S.sort_by_score(S.technician_scores(_weekly_summary(spark, folder, as_of)))
    return ordered.select("email", "score", "slot_ticket_id")


def rank_technicians(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Positions 1..n of the week's scored addresses; ties get distinct positions."""
    return LB.rank_summary(_weekly_summary(spark, folder, as_of)).select("position", "email", "score")


def podium_badges(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The week's positions with tier and medal; every position is kept."""
    return LB.rank_summary(_weekly_summary(spark, folder, as_of)).select("position", "email", "tier", "badge")


def report_document(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The week's report: subject and HTML body, not yet written."""
    period = P.resolve_period("week", as_of)
    return R.build_report("week", as_of, *Tables(spark, folder).ranking_inputs(period))


def write_report(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, path: str | None = None) -> DataFrame:
    """Write the week's report to the report table; return it as written."""
    return report_week(spark, folder, as_of, path)


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------


def report_rows(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The weekly ranking as HTML table rows."""
    return R.report_rows(leaderboard_week(spark, folder, as_of))


def _report(spark, folder, kind, as_of, path):
    period, tables = P.resolve_period(kind, as_of), Tables(spark, folder)
    return R.run_report(kind, as_of, *tables.ranking_inputs(period), path or tables.lasting_path("reports"))


def report_week(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, path: str | None = None) -> DataFrame:
    """Rank the week containing ``as_of`` and write its report."""
    return _report(spark, folder, "week", as_of, path)


def report_month(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, path: str | None = None) -> DataFrame:
    """Rank the month containing ``as_of`` and write its report."""
    return _report(spark, folder, "month", as_of, path)


def report_year(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, path: str | None = None) -> DataFrame:
    """Rank the year containing ``as_of`` and write its report."""
    return _report(spark, folder, "year", as_of, path)


def request_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Each requested run resolved to its period, or marked invalid."""
    return runs.request_periods(Tables(spark, folder).report_requests())


def report_requests_run(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Run every requested report; quarantine requests that cannot run."""
    tables = Tables(spark, folder)
    base = path or tables.lasting_path("requests")
    return runs.run_requests(
        tables.report_requests(),
        *tables.ranking_inputs(),
        os.path.join(base, "report"),
        os.path.join(base, "quarantine"),
    )


def report_backfill(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the report of every period in the history; resumable."""
    tables = Tables(spark, folder)
    return runs.backfill_reports(*tables.ranking_inputs(), path or tables.lasting_path("backfill"))


# ---------------------------------------------------------------------------
# Ticket labels and workload
# ---------------------------------------------------------------------------


def handling_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticket's handling time in words."""
    return T.handling_times(Tables(spark, folder).tickets())


def status_label(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticket's status with its German name."""
    return T.status_labels(Tables(spark, folder).tickets())


def technician_name(spark: SparkSession, folder: str) -> DataFrame:
    """Display name of every account."""
    return T.technician_names(Tables(spark, folder).users())


def ticket_details(spark: SparkSession, folder: str) -> DataFrame:
    """Readable ticket list with status name, handling time and names."""
    t = Tables(spark, folder)
    return T.ticket_details(t.tickets(), t.users())


def ticket_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticket's reporting week, month and year."""
    return T.ticket_periods(Tables(spark, folder).tickets())


def status_counts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets per month of last change and status name."""
    return T.status_counts_by_month(Tables(spark, folder).tickets())


def reopened_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets with a solve time that are open again."""
    return T.reopened_tickets(Tables(spark, folder).tickets())


def stale_tickets(
    spark: SparkSession, folder: str, as_of: dt.date = dt.date(2025, 6, 30), min_days: int = 30
) -> DataFrame:
    """Open tickets untouched for ``min_days`` before ``as_of``."""
    t = Tables(spark, folder)
    return T.stale_tickets(t.tickets(), t.users(), as_of, min_days)


def weekend_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per week, tickets last changed on the weekend."""
    return T.weekend_changes(Tables(spark, folder).tickets())


def weekly_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets opened and solved per calendar week."""
    return T.weekly_throughput(Tables(spark, folder).tickets())


def created_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets by weekday and hour of opening."""
    return T.created_heatmap(Tables(spark, folder).tickets())


def open_backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Open tickets at the end of every day of the history."""
    return T.open_backlog_by_day(Tables(spark, folder).tickets())


def requester_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per filing account: tickets, open, solved, mean solve hours, latest filing."""
    t = Tables(spark, folder)
    return T.requester_summary(t.tickets(), t.users())


def top_requesters_month(spark: SparkSession, folder: str) -> DataFrame:
    """The ten accounts filing the most tickets per month."""
    t = Tables(spark, folder)
    return T.top_requesters_month(t.tickets(), t.users())


def still_open_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's tickets still unsolved after each number of days."""
    return T.still_open_curve(Tables(spark, folder).tickets())


def handling_time_by_technician(spark: SparkSession, folder: str) -> DataFrame:
    """Handling hours of each technician's solved tickets per month."""
    t = Tables(spark, folder)
    return T.handling_time_by_technician(t.tickets(), t.users())


# ---------------------------------------------------------------------------
# Counters
# ---------------------------------------------------------------------------


def technician_week_counters(spark: SparkSession, folder: str) -> DataFrame:
    """The five counters per account and working week."""
    t = Tables(spark, folder)
    return C.technician_week_counters(t.tickets(), t.users())


def technician_month_counters(spark: SparkSession, folder: str) -> DataFrame:
    """The five counters per account and calendar month."""
    t = Tables(spark, folder)
    return C.technician_month_counters(t.tickets(), t.users())


def rolling_four_week_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's counters over its week and the three before."""
    return C.rolling_four_week_counters(technician_week_counters(spark, folder))


# ---------------------------------------------------------------------------
# Roster and address checks
# ---------------------------------------------------------------------------


def roster_check(spark: SparkSession, folder: str) -> DataFrame:
    """Which accounts each roster address reaches."""
    t = Tables(spark, folder)
    return AD.roster_check(t.roster(), t.user_emails(), t.users())


def shared_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses stored for more than one account."""
    t = Tables(spark, folder)
    return AD.shared_addresses(t.user_emails(), t.roster())


def unrostered_technicians(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Accounts credited with weekly work that no roster address reaches."""
    period = P.resolve_period("week", as_of)
    return AD.unrostered_technicians(*Tables(spark, folder).ranking_inputs(period), period)


def inactive_roster_members(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Roster addresses with no row in the weekly ranking."""
    period = P.resolve_period("week", as_of)
    t = Tables(spark, folder)
    return AD.inactive_roster_members(t.tickets(period), t.users(), t.user_emails(), t.roster(), period)


def account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that belong together through shared addresses."""
    t = Tables(spark, folder)
    return AD.account_groups(t.user_emails(), t.users())


def address_cleanup(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the trimmed, lower-cased address table and return it."""
    t = Tables(spark, folder)
    target = path or os.path.join(run_folder(spark, "addresses"), "clean")
    AD.address_cleanup(t.user_emails(), t.users()).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def ticket_quality_check(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write tickets failing a validation rule, with the rule, and return them."""
    t = Tables(spark, folder)
    target = path or os.path.join(run_folder(spark, "quality"), "quarantine")
    Q.ticket_quality_check(t.tickets(), t.users()).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------------------
# Approximate statistics, duplicates and terms
# ---------------------------------------------------------------------------


def handling_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of handling hours per month."""
    return AP.handling_time_quantiles(Tables(spark, folder).tickets())


def distinct_requesters_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct requesters per technician and month."""
    t = Tables(spark, folder)
    return AP.distinct_requesters_approx(t.tickets(), t.users())


def busiest_updaters_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Last updaters holding at least 1% of all tickets."""
    return AP.busiest_updaters(Tables(spark, folder).tickets())


def duplicate_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets filed twice within an hour by the same creator."""
    return D.duplicate_tickets(Tables(spark, folder).tickets())


def similar_ticket_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate subjects from the same creator within a week."""
    return D.similar_ticket_titles(Tables(spark, folder).tickets())


def title_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent subject terms per month."""
    return D.title_term_counts(Tables(spark, folder).tickets())


# ---------------------------------------------------------------------------
# Models
# ---------------------------------------------------------------------------


def solve_time_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Predicted solve hours of tickets opened in 2025, learned from earlier
    tickets; the fitted model is saved under the shared folder."""
    from deskpulse.plans.models import solve_time_model as fit_and_predict

    target = model_path or os.path.join(run_folder(spark, "models"), "solve_time")
    return fit_and_predict(Tables(spark, folder).tickets(), model_path=target)


def technician_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Technicians grouped into work profiles by the mix of their weekly work."""
    from deskpulse.plans.models import technician_profiles

    return technician_profiles(technician_week_counters(spark, folder))


def backlog_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The open backlog forecast for the next eight weeks."""
    from deskpulse.plans.models import backlog_forecast as forecast

    return forecast(T.open_backlog_by_day(Tables(spark, folder).tickets()))
