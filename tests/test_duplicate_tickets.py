"""Tickets filed twice, against an all-pairs computation on tickets made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from deskpulse.operators import duplicates as D
from deskpulse.sources import schemas


def _tickets(n: int = 400) -> list[tuple]:
    """Tickets around midnight, some before 1970, with fractions of a second, repeated ids and rows, and empty fields."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        opened = rng.choice([dt.datetime(2024, 3, 1, 22), dt.datetime(1969, 12, 31, 22)])
        opened += dt.timedelta(minutes=rng.choice([0, 59, 60, 61, 119, 120, 121, 180, rng.randint(0, 300)]), microseconds=rng.choice([0, 999_999]))
        title = rng.choice(["VPN down", " vpn  DOWN ", "Printer", "printer", "", "  ", None])
        ticket = rng.choice([i, i, i, i, rng.randint(0, n), None])
        rows.append((ticket, title, rng.choice([opened, opened, opened, None]), None, None, 1, rng.choice([1, 2, 3, None]), 1))
    return rows + rows[:40]


def _all_pairs(rows: list[tuple], gap: int) -> Counter:
    kept = [(r[0], r[6], " ".join(r[1].lower().split()), r[2].replace(microsecond=0)) for r in rows if None not in (r[0], r[1], r[2], r[6]) and r[1].strip()]
    near = lambda a, b: int(abs((a[3] - b[3]).total_seconds()))
    return Counter((a[0], b[0], a[1], near(a, b)) for a in kept for b in kept if a[0] < b[0] and a[1:3] == b[1:3] and near(a, b) <= gap)


def test_all_pairs_within_the_gap_are_found_once(spark):
    rows = _tickets()
    tickets = spark.createDataFrame(rows, schemas.TICKETS)
    for gap in (60, 3600):
        want = _all_pairs(rows, gap)
        assert want and Counter(map(tuple, D.duplicate_tickets(tickets, gap).collect())) == want
    assert D.duplicate_tickets(tickets.limit(0)).count() == 0


def test_each_ticket_moves_once(spark):
    plan = D.duplicate_tickets(spark.createDataFrame(_tickets(), schemas.TICKETS))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Join" not in plan
