"""Golden results on the hand-built helpdesk (one ticket per edge case)."""

from __future__ import annotations

import edge_case as E
from pyspark.sql import functions as F

from deskpulse.functions import periods as P
from deskpulse.functions.labels import COUNTERS, DEFAULT_WEIGHTS
from deskpulse.operators import activity as A
from deskpulse.operators import addresses as AD
from deskpulse.operators import leaderboard as LB


def _board(edge, kind, weights=None):
    return LB.leaderboard_for(kind, E.AS_OF, edge["tickets"], edge["users"], edge["user_emails"], edge["roster"], weights)


def test_leaderboards_match_hand_worked_results(edge):
    got = []
    for kind in ("week", "month", "year"):
        for r in _board(edge, kind).orderBy("position").collect():
            got.append((kind, r.position, r.email, r.first_name, *[r[c] for c in COUNTERS], r.score))
    assert got == E.EXPECTED_LEADERBOARD


def test_tiers_badges_and_names(edge):
    rows = {r.email: r for r in _board(edge, "week").collect()}
    assert (rows["ben@example.org"].tier, rows["ben@example.org"].badge) == ("gold", "🥇")
    assert (rows["ada@example.org"].tier, rows["ada@example.org"].badge) == ("silver", "🥈")
    assert (rows["cem.a@example.org"].tier, rows["cem.a@example.org"].badge) == ("bronze", "🥉")
    assert (rows["cem.b@example.org"].tier, rows["cem.b@example.org"].badge) == ("none", "")
    assert rows["dorn@example.org"].full_name == " dorn"
    assert rows["team@example.org"].full_name == "Finn falk"
    assert "ira@example.org" not in rows


def test_default_weights_given_explicitly_change_nothing(edge):
    a = _board(edge, "week").collect()
    b = _board(edge, "week", dict(DEFAULT_WEIGHTS)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_custom_weights_reorder(edge):
    weights = {"created_count": 0, "processed_count": 1, "waiting_count": 0, "solved_count": 0, "closed_count": 10}
    rows = _board(edge, "week", weights).orderBy("position").collect()
    assert [r.email for r in rows][:2] == ["ben@example.org", "ada@example.org"]
    assert rows[0].score == 13.0


def test_activity_totals_and_slots(edge):
    week = P.resolve_period("week", E.AS_OF)
    t, u, ue, r = edge["tickets"], edge["users"], edge["user_emails"], edge["roster"]
    activity = A.ticket_activity(t, u, ue, r, week)
    assert activity.count() == 11
    seq = A.sort_activity(activity).orderBy("seq").collect()
    assert [x.seq for x in seq] == list(range(1, 12))
    weighted = A.weighted_counters(A.updater_counters(A.tickets_in_period(t, week)), A.roster_accounts(u, ue, r))
    totals = A.row_weighted_totals(weighted).first()
    assert (totals.created_total, totals.closed_total) == (6, 4)
    detail = activity.agg(F.sum("created_count"), F.sum("closed_count")).first()
    assert tuple(detail) == (6, 4)
    summary = {x.email: x for x in A.address_summary(weighted).collect()}
    assert summary["team@example.org"].slot_ticket_id == 10
    assert summary["team@example.org"].value_ticket_id == 11
    assert summary["team@example.org"].first_name == "Finn"
    assert LB.team_closed_total(_board(edge, "week")).first().closed_total == 1


def test_creator_names_and_updater_copies(edge):
    week = P.resolve_period("week", E.AS_OF)
    rows = A.ticket_activity(edge["tickets"], edge["users"], edge["user_emails"], edge["roster"], week).collect()
    by_ticket = {}
    for r in rows:
        by_ticket.setdefault(r.ticket_id, []).append(r)
    assert len(by_ticket[8]) == 2
    assert by_ticket[5][0].creator_first_name is None
    assert by_ticket[5][0].updater_first_name == "Ada"
    assert 4 not in by_ticket and 14 not in by_ticket


def test_roster_side_checks(edge):
    week = P.resolve_period("week", E.AS_OF)
    t, u, ue, r = edge["tickets"], edge["users"], edge["user_emails"], edge["roster"]
    unrostered = {x.user_id: x.tickets for x in AD.unrostered_technicians(t, u, ue, r, week).collect()}
    assert unrostered == {7: 1, 8: 1}
    inactive = {x.email: x.reaches_account for x in AD.inactive_roster_members(t, u, ue, r, week).collect()}
    assert inactive == {"ira@example.org": True}
    shared = {x.email: (x.user_ids, x.on_roster) for x in AD.shared_addresses(ue, r).collect()}
    assert shared == {"team@example.org": ([5, 6], True)}


def test_empty_roster_gives_empty_ranking(edge, spark):
    empty = spark.createDataFrame([], edge["roster"].schema)
    board = LB.leaderboard_for("week", E.AS_OF, edge["tickets"], edge["users"], edge["user_emails"], empty)
    assert board.count() == 0
    assert LB.team_closed_total(board).first().closed_total == 0
