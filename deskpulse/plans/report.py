"""The ranking report: HTML rows, the document per period, and its table.

A report is one row per period: ``period, period_start, subject,
body_html``. The report table is partitioned by ``period`` and
``period_start`` and written with dynamic partition overwrite, so a rerun
replaces exactly the partitions of the periods it ran and leaves every
other period alone. Rendering is made of column expressions; the rows of
one document are gathered per period, which holds one row per ranked
roster address.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from deskpulse.functions import labels as L
from deskpulse.functions import periods as P
from deskpulse.operators.activity import PERIOD_KEYS, period_summary, tickets_by_period, tickets_in_period
from deskpulse.operators.leaderboard import rank_summary
from deskpulse.plans.storage import read_if_exists

REPORT_SCHEMA = StructType(
    [
        StructField("period", StringType()),
        StructField("period_start", TimestampNTZType()),
        StructField("subject", StringType()),
        StructField("body_html", StringType()),
    ]
)
REPORT_COLUMNS = tuple(f.name for f in REPORT_SCHEMA.fields)

# What the counters are called in the report, in counter order.
COUNTER_HEADINGS = ("Neu angelegt", "Betreut", "In Wartestellung", "Gelöst", "Abgeschlossen")


def _weight_text(w: float) -> str:
    return f"{w:g}"


def score_formula(weights: dict[str, float] | None = None) -> str:
    """How the counters make up the score, as printed in the report."""
    w = L.DEFAULT_WEIGHTS if weights is None else weights
    return "Punkte = " + " + ".join(f"{_weight_text(w[c])} × {name}" for name, c in zip(COUNTER_HEADINGS, L.COUNTERS))


@dataclass(frozen=True)
class ReportTemplate:
    """Static text around the ranking rows.

    ``head`` may use ``{label}`` and ``{caption}``; the ranking rows follow
    it, then ``tail``. ``subject`` may use the same two fields.
    """

    head: str
    tail: str
    subject: str = "{label} Ticket-Zusammenfassung für {caption} - Mitarbeiter Überblick"


def default_template(weights: dict[str, float] | None = None) -> ReportTemplate:
    columns = "".join(f"<th scope='col'>{h}</th>" for h in ("Platz", "Name", *COUNTER_HEADINGS, "Punkte"))
    head = (
        "<!DOCTYPE html><html lang='de'><head><meta charset='utf-8'><style>"
        "table{border-spacing:0;font:15px/1.4 system-ui}"
        "th{border-bottom:2px solid #345}"
        "td,th{padding:.3em .9em}"
        ".gold td{background:#fdf3c4}.silver td{background:#eceff1}.bronze td{background:#f6e3d3}"
        "</style></head><body>"
        "<h1>Helpdesk: {label} {caption}</h1>"
        f"<table><thead><tr>{columns}</tr></thead><tbody>"
    )
    tail = f"</tbody></table><p>{score_formula(weights)}</p></body></html>"
    return ReportTemplate(head=head, tail=tail)


def _fill(text: str, label: Column, caption: Column) -> Column:
    """``text`` with ``{label}`` and ``{caption}`` replaced by column values."""
    parts: list[Column] = []
    rest = text
    while rest:
        cut = min(
            (i for i in (rest.find("{label}"), rest.find("{caption}")) if i >= 0),
            default=-1,
        )
        if cut < 0:
            parts.append(F.lit(rest))
            break
        if cut:
            parts.append(F.lit(rest[:cut]))
        if rest.startswith("{label}", cut):
            parts.append(label)
            rest = rest[cut + len("{label}"):]
        else:
            parts.append(caption)
            rest = rest[cut + len("{caption}"):]
    return F.concat(*parts) if parts else F.lit("")


def _cell(c: Column) -> Column:
    return F.concat(F.lit("<td>"), c, F.lit("</td>"))


def row_html() -> Column:
    """One ranking row: tier class, position, escaped first name and badge,
    the five counters and the score without a trailing '.0'."""
    cell = _cell
    return F.concat(
        F.lit("<tr class='"),
        F.col("tier"),
        F.lit("'><td>"),
        F.col("position").cast("string"),
        F.lit(". Position</td>"),
        cell(F.concat(L.html_escape(F.coalesce(F.col("first_name"), F.lit(""))), F.lit(" "), F.col("badge"))),
        *[cell(F.col(c).cast("string")) for c in L.COUNTERS],
        cell(L.score_text(F.col("score"))),
        F.lit("</tr>"),
    )


def report_rows(board: DataFrame) -> DataFrame:
    """Each ranked address with its HTML table row; keeps any period keys."""
    keys = [c for c in PERIOD_KEYS if c in board.columns]
    return board.select(*keys, "position", "email", row_html().alias("row_html"))


def report_documents(
    ranked: DataFrame, periods: DataFrame, template: ReportTemplate | None = None
) -> DataFrame:
    """One report per row of ``periods`` (period, period_start, label, caption),
    with the ranking rows of ``ranked`` in position order. A period with no
    ranked address still gets its report, with an empty table."""
    template = template or default_template()
    rows = report_rows(ranked).groupBy("period", "period_start").agg(_joined_rows().alias("rows_html"))
    return _documents(periods.join(rows, ["period", "period_start"], "left"), template)


def _joined_rows() -> Column:
    """Aggregate: the group's ``row_html`` values joined in position order."""
    return F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "row_html"))), lambda r: r["row_html"]), ""
    )


def _documents(df: DataFrame, template: ReportTemplate) -> DataFrame:
    label, caption = F.col("label"), F.col("caption")
    return df.select(
        "period",
        "period_start",
        _fill(template.subject, label, caption).alias("subject"),
        F.concat(
            _fill(template.head, label, caption), F.coalesce("rows_html", F.lit("")), _fill(template.tail, label, caption)
        ).alias("body_html"),
    )


def period_report(ranked: DataFrame, period: P.Period, template: ReportTemplate | None = None) -> DataFrame:
    """The one-row report of ``period`` from its ranking.

    A global aggregate returns exactly one row even for an empty ranking,
    so the period's description is attached as literals without a join.
    """
    rows = report_rows(ranked).agg(_joined_rows().alias("rows_html"))
    described = rows.select(
        F.lit(period.kind).alias("period"),
        F.lit(period.start).cast("timestamp_ntz").alias("period_start"),
        F.lit(period.label).alias("label"),
        F.lit(period.caption).alias("caption"),
        "rows_html",
    )
    return _documents(described, template or default_template())


def periods_of(period_tickets: DataFrame) -> DataFrame:
    """The distinct periods of ``period_tickets``, with label and caption."""
    keys = period_tickets.select(*PERIOD_KEYS).distinct()
    cols = P.period_columns(F.col("period"), F.to_date("period_start"))
    return keys.select(*PERIOD_KEYS, cols["label"].alias("label"), cols["caption"].alias("caption"))


def build_report(
    kind: str,
    as_of: dt.date | str,
    tickets: DataFrame,
    users: DataFrame,
    user_emails: DataFrame,
    roster: DataFrame,
    template: ReportTemplate | None = None,
) -> DataFrame:
    """The one-row report of the ``kind`` period containing ``as_of``."""
    period = P.resolve_period(kind, as_of)
    in_period = tickets_in_period(tickets, period)
    ranked = rank_summary(period_summary(in_period, users, user_emails, roster))
    return period_report(ranked, period, template)


def history_reports(
    tickets: DataFrame,
    users: DataFrame,
    user_emails: DataFrame,
    roster: DataFrame,
    only: DataFrame | None = None,
    template: ReportTemplate | None = None,
) -> DataFrame:
    """Reports for every period that holds a ticket's last change.

    ``only`` (period, period_start) restricts the work to those periods.
    """
    by_period = tickets_by_period(tickets)
    if only is not None:
        by_period = by_period.join(only.select("period", "period_start").distinct(), ["period", "period_start"], "left_semi")
    ranked = rank_summary(period_summary(by_period, users, user_emails, roster))
    return report_documents(ranked, periods_of(by_period), template)


def write_reports(reports: DataFrame, path: str) -> None:
    """Write reports partitioned by period and period_start, replacing only
    the partitions present in ``reports``."""
    (
        reports.select(*REPORT_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period", "period_start")
        .parquet(path)
    )


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """The report table at ``path``, in the report columns."""
    return spark.read.schema(REPORT_SCHEMA).parquet(path).select(*REPORT_COLUMNS)


def written_periods(spark: SparkSession, path: str) -> DataFrame | None:
    """(period, period_start) already in the report table, or None if there is none."""
    table = read_if_exists(spark, path, REPORT_SCHEMA)
    return None if table is None else table.select("period", "period_start").distinct()


def run_report(
    kind: str,
    as_of: dt.date | str,
    tickets: DataFrame,
    users: DataFrame,
    user_emails: DataFrame,
    roster: DataFrame,
    path: str,
) -> DataFrame:
    """Rank, render and write one period's report; return it as written.

    An unknown period kind raises ``ValueError`` before any work is done.
    """
    period = P.resolve_period(kind, as_of)
    write_reports(build_report(kind, as_of, tickets, users, user_emails, roster), path)
    return read_reports(tickets.sparkSession, path).where(
        (F.col("period") == period.kind) & (F.col("period_start") == F.lit(period.start).cast("timestamp_ntz"))
    )
