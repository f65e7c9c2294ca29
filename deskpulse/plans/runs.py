"""Report runs driven by a request table, and the backfill of all periods.

Both compute every period they need in one pass over the tickets: each
ticket is assigned to its week, month and year, the assignments are
narrowed to the wanted periods with a semi-join, and the usual
aggregate-first ranking runs partitioned by period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions import periods as P
from deskpulse.operators.activity import period_summary, tickets_by_period
from deskpulse.operators.leaderboard import rank_summary
from deskpulse.plans.report import (
    periods_of,
    read_reports,
    report_documents,
    write_reports,
    written_periods,
)

QUARANTINE_SCHEMA = "request_id bigint, reason string"


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Every request with its period bounds, label and caption.

    A request is valid when ``period`` is exactly week, month or year and
    ``as_of`` is set; otherwise ``valid`` is false and the period columns
    are null. ``reason`` says why a request is invalid.
    """
    known = F.col("period").isin(*P.PERIOD_KINDS)
    valid = F.coalesce(known & F.col("as_of").isNotNull(), F.lit(False))
    cols = P.period_columns(F.col("period"), F.col("as_of"))
    reason = F.when(~F.coalesce(known, F.lit(False)), F.lit("unknown_period")).when(
        F.col("as_of").isNull(), F.lit("missing_as_of")
    )
    return requests.select(
        "request_id",
        "period",
        valid.alias("valid"),
        *[F.when(valid, c).alias(name) for name, c in cols.items()],
        reason.alias("reason"),
    )


def request_periods(requests: DataFrame) -> DataFrame:
    """Each request resolved to its period bounds, label and caption."""
    return resolve_requests(requests).select(
        "request_id", "valid", "period_start", "period_end", "label", "caption"
    )


def run_requests(
    requests: DataFrame,
    tickets: DataFrame,
    users: DataFrame,
    user_emails: DataFrame,
    roster: DataFrame,
    report_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Run every valid request and quarantine the others.

    Invalid requests are written to ``quarantine_path`` with their reason
    (partitioned by reason); a rerun replaces them as a whole, so a request
    that was corrected leaves the quarantine.
    One report per distinct requested period is written to ``report_path``,
    replacing only those partitions, so a restarted run ends with the same
    table. Returns one row per valid request, read from the report table.
    """
    resolved = resolve_requests(requests)
    (
        resolved.where(~F.col("valid"))
        .select("request_id", "reason")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("reason")
        .parquet(quarantine_path)
    )
    valid = resolved.where(F.col("valid"))
    wanted = valid.select("period", "period_start", "period_end", "label", "caption").distinct()
    # every ticket is copied for each kind of period, so first drop those outside all of them
    asked = valid.agg(F.min("period_start").alias("start"), F.max("period_end").alias("end")).first()
    if asked.start is not None:
        tickets = tickets.where(F.col("modified_at").between(*(F.lit(t).cast("timestamp_ntz") for t in asked)))
    assigned = tickets_by_period(tickets).join(wanted.select("period", "period_start"), ["period", "period_start"], "left_semi")
    ranked = rank_summary(period_summary(assigned, users, user_emails, roster))
    write_reports(report_documents(ranked, wanted), report_path)
    table = read_reports(tickets.sparkSession, report_path)
    return valid.select("request_id", "period", "period_start").join(table, ["period", "period_start"]).select(
        "request_id", "period", "period_start", "subject", "body_html"
    )


def backfill_reports(
    tickets: DataFrame, users: DataFrame, user_emails: DataFrame, roster: DataFrame, report_path: str
) -> DataFrame:
    """Write the report of every week, month and year holding a ticket's last
    change; periods already in the table are skipped, so a stopped run picks
    up where it ended and no period is written twice. Returns the table."""
    spark = tickets.sparkSession
    assigned = tickets_by_period(tickets)
    periods = periods_of(assigned)
    done = written_periods(spark, report_path)
    if done is not None:
        # Cut the plan off the table it is about to write into.
        done = done.checkpoint()
        periods = periods.join(done, ["period", "period_start"], "left_anti")
        assigned = assigned.join(periods.select("period", "period_start"), ["period", "period_start"], "left_semi")
    ranked = rank_summary(period_summary(assigned, users, user_emails, roster))
    write_reports(report_documents(ranked, periods), report_path)
    return read_reports(spark, report_path)
