"""Streams of ticket versions, in any order and across restarts."""

from __future__ import annotations

import datetime as dt


from deskpulse.sources import schemas
from deskpulse.streaming import change_stream, ticket_table, week_counters
from deskpulse.streaming.ticket_table import TicketTable

FIRST, LATER = dt.datetime(2024, 1, 16, 9), dt.datetime(2024, 3, 6, 9)


def version(ticket: int, changed: dt.datetime | None, status: int, user: int = 7) -> tuple:
    """A made-up ticket of user 7."""
    return (ticket, "t", FIRST, changed, changed if status == 6 else None, status, 7, user)


#: Ticket 1 is closed weeks later, 2 goes to somebody else, 3 arrives again, 4 arrives in the wrong order.
WAVES = [
    [version(1, FIRST, 4), version(2, FIRST, 4), version(3, FIRST, 5), version(4, LATER, 6)],
    [version(1, LATER, 6), version(2, FIRST + dt.timedelta(hours=1), 5, user=8), version(3, FIRST, 5), version(4, FIRST, 4), version(5, None, 1)],
]


def test_changed_tickets_move_to_their_new_week_and_account(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / name) for name in ("source", "table", "checkpoint"))
    users = spark.createDataFrame([(7, "A", "a"), (8, "B", "b")], schemas.USERS)
    counters = lambda: {(r.week_start.date().isoformat(), r.user_id): tuple(r)[2:] for r in week_counters.read_week_counters(spark, table).collect()}
    for wave in WAVES:
        spark.createDataFrame(wave, schemas.TICKETS).coalesce(2).write.mode("append").parquet(source)
        stream = week_counters.read_ticket_files(spark, source, files_per_batch=1)
        week_counters.start_week_counters(stream, users, table, checkpoint).awaitTermination()
        if wave is WAVES[0]:
            assert counters() == {("2024-01-15", 7): (3, 3, 2, 1, 0), ("2024-03-04", 7): (0, 1, 0, 0, 1)}
    assert counters() == {("2024-01-15", 7): (1, 1, 0, 1, 0), ("2024-01-15", 8): (0, 1, 0, 1, 0), ("2024-03-04", 7): (0, 2, 0, 0, 2)}


def test_counters_keep_no_titles(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / name) for name in ("source", "table", "checkpoint"))
    users = spark.createDataFrame([(7, "A", "a")], schemas.USERS)
    spark.createDataFrame(WAVES[0], schemas.TICKETS).write.parquet(source)
    week_counters.start_week_counters(week_counters.read_ticket_files(spark, source), users, table, checkpoint).awaitTermination()
    kept = spark.read.parquet(*map(str, (tmp_path / "table" / "tickets" / "data").glob("*")))
    assert kept.count() == 4 and set(kept.columns) == set(schemas.TICKETS.names) - {"title"} | {"bucket"}


def test_latest_version_stays_whatever_the_order(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / name) for name in ("source", "table", "checkpoint"))
    for wave in WAVES:
        spark.createDataFrame(wave, schemas.TICKETS).coalesce(1).write.mode("append").parquet(source)
        change_stream.start_upserts(change_stream.read_versions(spark, source), table, checkpoint).awaitTermination()
    found = {r.ticket_id: (r.modified_at, r.status) for r in change_stream.current_tickets(spark, table).collect()}
    assert found == {1: (LATER, 6), 2: (FIRST + dt.timedelta(hours=1), 5), 3: (FIRST, 5), 4: (LATER, 6), 5: (None, 1)}


def test_batches_write_only_their_buckets_and_count_once(spark, tmp_path):
    table = TicketTable(spark, str(tmp_path), buckets=8)
    assert table.current().count() == 0
    table.upsert(spark.createDataFrame([version(i, FIRST, 1) for i in range(50)], schemas.TICKETS), 0)
    table.upsert(spark.createDataFrame([version(3, LATER, 5)], schemas.TICKETS), 1)
    assert len(list((tmp_path / "data").glob("1-*/bucket=*"))) == 1
    table.upsert(spark.createDataFrame([version(4, LATER, 5)], schemas.TICKETS), 1)  # a batch that comes again
    again = TicketTable(spark, str(tmp_path)).current()
    assert again.count() == 50 and [r.ticket_id for r in again.where("status = 5").collect()] == [3]


def test_batches_write_their_own_versions_and_full_buckets_anew(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ticket_table, "MOST_FOLDERS", 2)
    table = TicketTable(spark, str(tmp_path), buckets=1)
    rows = lambda batch: spark.read.parquet(*map(str, (tmp_path / "data").glob(f"{batch}-*"))).count()
    table.upsert(spark.createDataFrame([version(i, FIRST, 1) for i in range(50)], schemas.TICKETS), 0)
    for batch in range(1, 4):
        table.upsert(spark.createDataFrame([version(batch, LATER, 5)], schemas.TICKETS), batch)
    assert [rows(batch) for batch in range(4)] == [50, 1, 50, 1]
    assert table.current().count() == 50 and {r.ticket_id for r in table.current().where("status = 5").collect()} == {1, 2, 3}


def test_versions_are_sorted_once_after_they_meet(spark):
    rows = [version(1, FIRST, 4), version(1, LATER, 6), version(1, LATER, 6), version(2, None, 1), version(2, FIRST, 5), version(3, None, 1), version(None, FIRST, 4), version(None, LATER, 6)]
    latest = ticket_table.latest_versions(spark.createDataFrame(rows, schemas.TICKETS).repartition(3))
    assert {r.ticket_id: (r.modified_at, r.status) for r in latest.collect()} == {1: (LATER, 6), 2: (FIRST, 5), 3: (None, 1), None: (LATER, 6)} and latest.count() == 4
    assert ticket_table.latest_versions(spark.createDataFrame([], schemas.TICKETS)).count() == 0
    plan = ticket_table.latest_versions(spark.createDataFrame(rows, schemas.TICKETS))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and plan.index("Sort [") < plan.index("Exchange hashpartitioning(ticket_id")


def test_a_batch_of_counters_looks_up_the_table_once(spark, tmp_path, monkeypatch):
    source, table, checkpoint = (str(tmp_path / name) for name in ("source", "table", "checkpoint"))
    read, listed = TicketTable._commits, []
    monkeypatch.setattr(TicketTable, "_commits", lambda self: listed.append(1) or read(self))
    users = spark.createDataFrame([(7, "A", "a")], schemas.USERS)
    for wave, tickets in enumerate([WAVES[0], WAVES[1]], 1):
        spark.createDataFrame(tickets, schemas.TICKETS).coalesce(1).write.mode("append").parquet(source)
        week_counters.start_week_counters(week_counters.read_ticket_files(spark, source), users, table, checkpoint).awaitTermination()
        assert len(listed) == 2 * wave  # whether the batch is new, and where its tickets lie
