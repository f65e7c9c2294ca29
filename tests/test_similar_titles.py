"""Near-duplicate subjects against an all-pairs computation on generated tickets.

The tickets are made up for the test: a small vocabulary so that many
subjects overlap, term sets of 0 to 12 words, repeated subjects, and odd
rows (no creator, no opening time, no subject, punctuation only).
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re

import pytest

from deskpulse.operators import duplicates as D
from deskpulse.sources import schemas

WORDS = ["drucker", "vpn", "wlan", "laptop", "monitor", "nicht", "geht", "büro", "kiel", "lager", "süd", "x", "a1", "7"]


def _tickets(seed: int, n: int = 260):
    rng = random.Random(seed)
    start = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(1, n + 1):
        k = rng.randint(0, 12)
        title = " ".join(rng.choice(WORDS) for _ in range(k))
        if rng.random() < 0.2 and rows:
            title = rng.choice(rows)[1]
        if rng.random() < 0.05:
            title = rng.choice([None, "", " -- !! ", title.upper() + "?"])
        created = start + dt.timedelta(hours=rng.randint(0, 24 * 30))
        if rng.random() < 0.04:
            created = None
        creator = rng.choice([1, 1, 1, 2, 3, None])
        rows.append((i, title, created, created, None, 2, creator, 1))
    return rows


def _terms(title):
    if title is None:
        return set()
    return {p for p in re.split(r"[^\w]+|_", title.lower()) if len(p) >= 2}


def _brute(rows, threshold=0.8, max_days=7):
    out = {}
    for a, b in itertools.combinations(rows, 2):
        if a[6] is None or a[6] != b[6] or a[2] is None or b[2] is None:
            continue
        if abs((a[2] - b[2]).total_seconds()) > max_days * 86400:
            continue
        ta, tb = _terms(a[1]), _terms(b[1])
        if not ta or not tb:
            continue
        j = len(ta & tb) / len(ta | tb)
        if j >= threshold - 1e-9:
            out[(min(a[0], b[0]), max(a[0], b[0]))] = j
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_similar_titles_match_all_pairs(spark, seed, threshold):
    rows = _tickets(seed)
    df = spark.createDataFrame(rows, schemas.TICKETS)
    got = {(r.first_id, r.second_id): r.jaccard for r in D.similar_ticket_titles(df, threshold).collect()}
    want = _brute(rows, threshold)
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_prefix_lengths():
    assert [D.required_prefix(n, 0.8) for n in (1, 4, 5, 6, 10)] == [1, 1, 2, 2, 3]
    assert [D.index_prefix(n, 0.8) for n in (1, 5, 8, 9, 10)] == [1, 1, 1, 2, 2]


def test_short_sets_differ_by_one_term_at_most():
    assert [D.short_size(t) for t in (0.5, 0.8, 1.0)] == [2, 8, 64]


def test_short_subjects_meet_on_all_their_terms(spark):
    df = spark.createDataFrame(_tickets(4), schemas.TICKETS)
    joins = [line for line in D.similar_ticket_titles(df)._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line]
    assert len(joins) == 2 and sum("(name#" in line for line in joins) == 1
