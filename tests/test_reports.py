"""Report rows, documents, the partitioned report table and request runs."""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid

import edge_case as E
import pytest
from pyspark.sql import functions as F

from deskpulse.functions import periods as P
from deskpulse.operators import leaderboard as LB
from deskpulse.plans import report as R
from deskpulse.plans import runs
from deskpulse.plans.storage import shared_root
from deskpulse.sources import schemas


def _folder(spark, name):
    return os.path.join(shared_root(spark), "tests", name, uuid.uuid4().hex)


def _inputs(edge):
    return edge["tickets"], edge["users"], edge["user_emails"], edge["roster"]


def test_report_rows_render_cells(edge):
    board = LB.leaderboard_for("week", E.AS_OF, *_inputs(edge))
    rows = {r.email: r.row_html for r in R.report_rows(board).collect()}
    assert rows["ben@example.org"].startswith("<tr class='gold'><td>1. Position</td><td>Ben 🥇</td>")
    assert "<td>Cem </td>" in rows["cem.b@example.org"]
    assert "<td>10.5</td></tr>" in rows["ben@example.org"]
    assert "<td>7</td></tr>" in rows["cem.a@example.org"]
    assert "<td> </td>" in rows["dorn@example.org"]


def test_names_are_escaped(spark, edge):
    # A made-up account whose first name carries HTML special characters.
    users = edge["users"].union(spark.createDataFrame([(20, "<Jo & 'Al'>", "x")], schemas.USERS))
    emails = edge["user_emails"].union(spark.createDataFrame([(20, "jo@example.org")], schemas.USER_EMAILS))
    roster = edge["roster"].union(spark.createDataFrame([("jo@example.org", None)], schemas.ROSTER))
    tickets = edge["tickets"].union(
        spark.createDataFrame(
            [(30, "x", dt.datetime(2024, 1, 16, 8), dt.datetime(2024, 1, 16, 9), None, 1, 1, 20)], schemas.TICKETS
        )
    )
    board = LB.leaderboard_for("week", E.AS_OF, tickets, users, emails, roster)
    html = [r.row_html for r in R.report_rows(board).collect() if r.email == "jo@example.org"][0]
    assert "&lt;Jo &amp; &#39;Al&#39;&gt;" in html
    assert "<Jo" not in html


def test_document_holds_rows_in_order_and_subject(spark, edge):
    doc = R.build_report("month", E.AS_OF, *_inputs(edge)).collect()
    assert len(doc) == 1
    d = doc[0]
    assert d.subject == "Monat Ticket-Zusammenfassung für 01.2024 - Mitarbeiter Überblick"
    assert d.period == "month" and d.period_start == dt.datetime(2024, 1, 1)
    positions = [int(m) for m in re.findall(r"<td>(\d+)\. Position", d.body_html)]
    assert positions == [1, 2, 3, 4, 5, 6]
    assert "Monat 01.2024" in d.body_html
    assert "Punkte = 1.5 × Neu angelegt + 2.5 × Betreut" in d.body_html


def test_empty_ranking_still_reports(spark, edge):
    empty = spark.createDataFrame([], schemas.ROSTER)
    doc = R.build_report("week", dt.date(2030, 1, 2), edge["tickets"], edge["users"], edge["user_emails"], empty).collect()
    assert len(doc) == 1
    assert "Position</td>" not in doc[0].body_html
    assert doc[0].subject.startswith("Woche Ticket-Zusammenfassung für 31.12.2029 bis 04.01.2030")


def test_rerun_replaces_only_its_own_partition(spark, edge):
    path = _folder(spark, "reports")
    R.run_report("week", E.AS_OF, *_inputs(edge), path)
    R.run_report("month", E.AS_OF, *_inputs(edge), path)
    again = R.run_report("week", E.AS_OF, *_inputs(edge), path).collect()
    assert len(again) == 1
    table = R.read_reports(spark, path).collect()
    assert sorted((r.period, r.period_start) for r in table) == [
        ("month", dt.datetime(2024, 1, 1)),
        ("week", dt.datetime(2024, 1, 15)),
    ]


def test_unknown_period_fails_before_any_work(spark, edge, tmp_path):
    with pytest.raises(ValueError):
        R.run_report("quarter", E.AS_OF, *_inputs(edge), str(tmp_path / "never"))
    assert not (tmp_path / "never").exists()


def test_requests_quarantine_and_share_reports(spark, edge):
    requests = spark.createDataFrame(
        [
            (1, "week", dt.date(2024, 1, 17), dt.datetime(2024, 1, 17, 6)),
            (2, "week", dt.date(2024, 1, 18), dt.datetime(2024, 1, 18, 6)),
            (3, "Week", dt.date(2024, 1, 18), dt.datetime(2024, 1, 18, 6)),
            (4, " month", dt.date(2024, 1, 18), dt.datetime(2024, 1, 18, 6)),
            (5, "year", None, dt.datetime(2024, 1, 18, 6)),
            (6, None, dt.date(2024, 1, 18), dt.datetime(2024, 1, 18, 6)),
            (7, "year", dt.date(2024, 5, 1), dt.datetime(2024, 5, 1, 6)),
        ],
        schemas.REPORT_REQUESTS,
    )
    base = _folder(spark, "requests")
    out = runs.run_requests(
        requests, *_inputs(edge), os.path.join(base, "report"), os.path.join(base, "quarantine")
    ).collect()
    assert sorted(r.request_id for r in out) == [1, 2, 7]
    by_id = {r.request_id: r for r in out}
    assert by_id[1].body_html == by_id[2].body_html
    assert by_id[7].subject == "Jahr Ticket-Zusammenfassung für 2024 - Mitarbeiter Überblick"
    quarantine = {r.request_id: r.reason for r in spark.read.parquet(os.path.join(base, "quarantine")).collect()}
    assert quarantine == {3: "unknown_period", 4: "unknown_period", 5: "missing_as_of", 6: "unknown_period"}
    table = R.read_reports(spark, os.path.join(base, "report"))
    assert table.count() == 2
    resolved = {r.request_id: r for r in runs.request_periods(requests).collect()}
    assert resolved[3].valid is False and resolved[3].period_start is None
    assert resolved[1].caption == "15.01.2024 bis 19.01.2024"


def test_backfill_resumes_without_doubling(spark, edge):
    path = _folder(spark, "backfill")
    # A first run that only got as far as the January 2024 month report.
    R.write_reports(R.build_report("month", E.AS_OF, *_inputs(edge)), path)
    table = runs.backfill_reports(*_inputs(edge), path).collect()
    keys = [(r.period, r.period_start) for r in table]
    assert len(keys) == len(set(keys))
    assert sorted(keys) == [
        ("month", dt.datetime(2023, 12, 1)),
        ("month", dt.datetime(2024, 1, 1)),
        ("month", dt.datetime(2024, 2, 1)),
        ("week", dt.datetime(2024, 1, 15)),
        ("week", dt.datetime(2024, 2, 26)),
        ("year", dt.datetime(2023, 1, 1)),
        ("year", dt.datetime(2024, 1, 1)),
    ]
    again = runs.backfill_reports(*_inputs(edge), path).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, table))
    fresh = {(r.period, r.period_start): r.body_html for r in runs.backfill_reports(*_inputs(edge), _folder(spark, "b2")).collect()}
    assert fresh == {(r.period, r.period_start): r.body_html for r in table}
