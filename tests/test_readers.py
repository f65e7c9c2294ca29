"""Declared-schema readers: failures, fractions of seconds, pushdown."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from deskpulse.functions import periods as P
from deskpulse.plans.storage import shared_root
from deskpulse.sources import readers, schemas


def _scratch(spark, name):
    return os.path.join(shared_root(spark), "tests", name, uuid.uuid4().hex)


def _write(spark, rows, ddl, name):
    path = _scratch(spark, name)
    spark.createDataFrame(rows, ddl).write.parquet(path)
    return path


def test_missing_column_fails(spark):
    path = _write(spark, [(1, "x")], "ticket_id long, title string", "missing")
    with pytest.raises(ValueError, match="missing column"):
        readers.read_tickets(spark, path)


def test_wrong_type_fails(spark):
    path = _write(spark, [("a", "b", "c")], "user_id string, first_name string, last_name string", "wrongtype")
    with pytest.raises(ValueError, match="user_id"):
        readers.read_users(spark, path)


def test_narrower_integers_widen(spark):
    path = _write(spark, [(1, None, "x", 5)], "user_id int, first_name string, last_name string, extra int", "widen")
    df = readers.read_users(spark, path)
    assert df.schema == schemas.USERS
    assert df.collect()[0].user_id == 1


def test_fractions_are_cut_and_text_kept(spark):
    # Made-up ticket rows with a fraction of a second and untrimmed text.
    rows = [
        (1, "  Drucker\t<kaputt> 😀 ", dt.datetime(2024, 1, 15, 8, 0, 0, 999999), dt.datetime(2024, 1, 19, 23, 59, 59, 500000),
         None, 1, 2, 3),
        (2, None, None, None, None, None, None, None),
    ]
    path = _write(spark, rows, schemas.TICKETS, "fractions")
    got = {r.ticket_id: r for r in readers.read_tickets(spark, path).collect()}
    assert got[1].created_at == dt.datetime(2024, 1, 15, 8, 0, 0)
    assert got[1].modified_at == dt.datetime(2024, 1, 19, 23, 59, 59)
    assert got[1].title == "  Drucker\t<kaputt> 😀 "
    assert got[2].title is None and got[2].status is None
    week = P.resolve_period("week", dt.date(2024, 1, 17))
    narrowed = readers.read_tickets(spark, path, modified_between=(week.start, week.end)).collect()
    assert [r.ticket_id for r in narrowed] == [1]


def test_period_filter_reaches_the_scan(spark):
    path = _write(
        spark,
        [(1, "t", dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 16), None, 1, 1, 1)],
        schemas.TICKETS,
        "pushdown",
    )
    week = P.resolve_period("week", dt.date(2024, 1, 17))
    df = readers.read_tickets(spark, path, modified_between=(week.start, week.end)).select("ticket_id", "status")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(modified_at), GreaterThanOrEqual(modified_at" in plan
    assert "ReadSchema: struct<ticket_id:bigint,modified_at:timestamp_ntz,status:int>" in plan


def test_roster_reduced_to_stored_addresses(spark):
    roster = spark.createDataFrame(
        [("a@x.org", "A"), ("a@x.org", None), ("A@x.org", "B"), (" a@x.org", None), (None, "n")], schemas.ROSTER
    )
    got = sorted(map(tuple, readers.load_roster(roster).collect()))
    assert got == [(" a@x.org", None), ("A@x.org", "B"), ("a@x.org", "A")]
