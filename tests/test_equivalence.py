"""The aggregate-first ranking equals the row-by-row definition on random helpdesks."""

from __future__ import annotations

import datetime as dt

from brute_force import ranking
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from deskpulse.functions import periods as P
from deskpulse.functions.labels import COUNTERS
from deskpulse.operators import leaderboard as LB
from deskpulse.sources import schemas

BASE = dt.datetime(2024, 1, 8)
times = st.one_of(st.none(), st.integers(0, 30 * 24).map(lambda h: BASE + dt.timedelta(hours=h)))
ids = st.sampled_from([None, 0, 1, 2, 3, 4, 5, 99])
emails = st.sampled_from([None, "a@x.org", "A@x.org", "b@x.org", " b@x.org", "t@x.org", "z@x.org"])


@st.composite
def helpdesks(draw):
    n = draw(st.integers(0, 25))
    tickets = [
        (i + 1, "t", draw(times), draw(times), draw(times), draw(st.sampled_from([None, 1, 2, 3, 4, 5, 6, 7])), draw(ids), draw(ids))
        for i in range(n)
    ]
    users = [(u, draw(st.sampled_from([None, "Ann", "Bo"])), f"login{u}") for u in (0, 1, 2, 3, 4, 5)]
    user_emails = draw(st.lists(st.tuples(st.sampled_from([1, 2, 3, 4, 5, 7]), emails), max_size=10))
    roster = draw(st.lists(st.tuples(emails.filter(lambda e: e is not None), st.just("n")), max_size=5))
    return tickets, users, user_emails, roster


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=helpdesks(), kind=st.sampled_from(["week", "month"]))
def test_matches_row_by_row_definition(spark, data, kind):
    tickets, users, user_emails, roster = data
    period = P.resolve_period(kind, dt.date(2024, 1, 17))
    board = LB.leaderboard(
        spark.createDataFrame(tickets, schemas.TICKETS).repartition(3),
        spark.createDataFrame(users, schemas.USERS),
        spark.createDataFrame(user_emails, schemas.USER_EMAILS),
        spark.createDataFrame(roster, schemas.ROSTER),
        period,
    )
    got = [
        (r.position, r.email, r.first_name, tuple(r[c] for c in COUNTERS), r.score)
        for r in board.orderBy("position").collect()
    ]
    assert got == ranking(tickets, users, user_emails, roster, period.start, period.end)
