"""What one period costs, files that lack a column, the live database, and lasting reports."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from deskpulse import jobs
from deskpulse.functions import periods as P
from deskpulse.operators import activity as A
from deskpulse.sources import readers, schemas

WEEK = P.resolve_period("week", dt.date(2024, 1, 17))


def scanned_rows(df) -> int:
    """Rows that the scans of ``df`` returned, after running it."""
    df.collect()
    plan, rows = df._jdf.queryExecution().executedPlan(), 0
    todo = [plan]
    while todo:
        node = todo.pop()
        name = node.nodeName()
        if name.startswith("AdaptiveSparkPlan"):
            todo.append(node.executedPlan())
        elif "QueryStage" in name:
            todo.append(node.plan())
        elif name.startswith("Scan parquet"):
            rows += node.metrics().apply("numOutputRows").value()
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return rows


@pytest.fixture(scope="module")
def by_week(spark, data_root, tmp_path_factory):
    """The sample tables with tickets laid out by week."""
    source, folder = data_root / "sf0.01", tmp_path_factory.mktemp("by_week")
    jobs.tickets_by_week(spark, str(source), f"{folder}/tickets.parquet")
    for name in ("users", "user_emails", "roster"):
        os.symlink(source / f"{name}.parquet", folder / f"{name}.parquet")
    return str(folder)


def test_layout_by_week_keeps_every_ticket(spark, data_root, by_week):
    same = lambda folder: Counter(map(tuple, jobs.scan_tickets(spark, str(folder)).collect()))
    assert same(by_week) == same(data_root / "sf0.01")


def test_one_week_reads_its_own_tickets(spark, by_week):
    tickets = jobs.scan_tickets(spark, by_week)
    wanted = tickets.where(F.trunc(F.to_date("modified_at"), "week") == F.lit(WEEK.start.date())).count()
    assert 0 < wanted < tickets.count() / 50
    assert scanned_rows(jobs.filter_period(spark, by_week)) == wanted


@pytest.mark.parametrize("job", [jobs.leaderboard_week, jobs.leaderboard_month, jobs.leaderboard_year, jobs.ticket_activity])
def test_jobs_agree_on_both_layouts(spark, data_root, by_week, job):
    rows = lambda folder: Counter(map(tuple, job(spark, str(folder)).collect()))
    assert rows(by_week) == rows(data_root / "sf0.01")


@pytest.mark.parametrize("lacking", range(4))
def test_one_file_without_a_column_raises(spark, tmp_path, lacking):
    """Accounts made up for the test, in four files of which one has no given names."""
    for i in range(4):
        rows = spark.createDataFrame([(i, "Ann", f"a{i}")], schemas.USERS).coalesce(1)
        rows = rows.drop("first_name") if i == lacking else rows
        rows.write.mode("append").parquet(str(tmp_path / "users.parquet"))
    with pytest.raises(ValueError, match="missing column.* first_name"):
        jobs.scan_users(spark, str(tmp_path))


def test_only_the_weeks_of_a_period_are_checked(spark, tmp_path):
    path = str(tmp_path / "tickets.parquet")
    row = lambda i, day: (i, "t", day, day, None, 1, 1, 1)
    tickets = spark.createDataFrame([row(1, WEEK.start), row(2, dt.datetime(2020, 5, 5)), row(3, None)], schemas.TICKETS)
    readers.write_tickets_by_week(tickets, path)
    spark.createDataFrame([(9,)], "ticket_id long").write.mode("append").parquet(f"{path}/{readers.WEEK}=2020-05-04")
    assert [r.ticket_id for r in readers.read_tickets(spark, path, (WEEK.start, WEEK.end)).collect()] == [1]
    with pytest.raises(ValueError, match="missing column"):
        readers.read_tickets(spark, path)


def test_period_stands_in_the_database_query():
    query = readers.source_query("glpi_tickets", readers.TICKET_SOURCE_COLUMNS, (WEEK.start, WEEK.end))
    assert query.endswith("FROM glpi_tickets WHERE date_mod >= TIMESTAMP '2024-01-15 00:00:00' AND date_mod < TIMESTAMP '2024-01-20 00:00:00'")
    assert "date_mod AS modified_at" in query and "users_id_lastupdater AS last_updater_id" in query
    assert "WHERE" not in readers.source_query("glpi_users", readers.USER_SOURCE_COLUMNS)


def test_jobs_can_read_the_database(spark, data_root, monkeypatch):
    """Without a database: what the job asks it for, and the ranking from its answers."""
    folder, asked = str(data_root / "sf0.001"), []

    def answer(source, session, query, schema, id_column):
        asked.append(query)
        name = {"ticket_id": "tickets", "user_id": "users"}[id_column] if schema != schemas.USER_EMAILS else "user_emails"
        return readers.read_table(session, f"{folder}/{name}.parquet", schema)

    monkeypatch.setattr(readers, "_read_jdbc", answer)
    live = readers.Database("jdbc:mysql://helpdesk.example/glpi", folder)
    found = jobs.leaderboard_week(spark, live).collect()
    assert found == jobs.leaderboard_week(spark, folder).collect()
    assert "date_mod >= TIMESTAMP '2024-01-15 00:00:00'" in next(q for q in asked if "glpi_tickets" in q)


def test_busy_account_is_spread_and_keeps_its_rows(spark):
    """Tickets made up for the test: one account, with three address rows, changed most of them."""
    tickets = spark.range(3000).select(
        F.col("id").alias("ticket_id"),
        F.lit("t").alias("title"),
        F.lit(WEEK.start).cast("timestamp_ntz").alias("created_at"),
        F.lit(WEEK.start).cast("timestamp_ntz").alias("modified_at"),
        F.lit(None).cast("timestamp_ntz").alias("solved_at"),
        F.lit(4).alias("status"),
        F.lit(7).cast("long").alias("creator_id"),
        F.when(F.col("id") % 10 == 0, 8).otherwise(7).cast("long").alias("last_updater_id"),
    )
    users = spark.createDataFrame([(7, "Busy", "b"), (8, "Calm", "c")], schemas.USERS)
    emails = spark.createDataFrame([(7, "b@x.org"), (7, "b@x.org"), (7, "B@x.org"), (8, "c@x.org"), (8, None)], schemas.USER_EMAILS)
    roster = spark.createDataFrame([("b@x.org", None), ("c@x.org", None)], schemas.ROSTER)
    found = A.ticket_activity(tickets, users, emails, roster, WEEK)
    rows = found.groupBy("email", "processed_count", "created_count", "creator_first_name").count().collect()
    assert {tuple(r) for r in rows} == {("b@x.org", 8100, 8100, "Busy", 5400), ("B@x.org", 8100, 8100, "Busy", 2700), ("c@x.org", 300, 0, "Busy", 300)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Join Inner" in line and "slice" in line for line in plan.splitlines()) == 1


def test_default_report_runs_share_one_table(spark, data_root):
    folder = str(data_root / "sf0.001")
    for _ in range(2):
        assert jobs.report_week(spark, folder).count() == 1
    assert jobs.report_month(spark, folder).count() == 1
    table = spark.read.parquet(jobs.Tables(spark, folder).lasting_path("reports"))
    assert sorted(r.period for r in table.collect()) == ["month", "week"]
    other = jobs.Tables(spark, str(data_root / "sf0.01")).lasting_path("reports")
    assert other != jobs.Tables(spark, folder).lasting_path("reports")
    assert jobs.report_backfill(spark, folder).count() == jobs.report_backfill(spark, folder).count() > 100
