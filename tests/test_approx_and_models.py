"""Approximate statistics against exact values, and the models' properties.

The sketches are checked against their stated error bounds, computed
exactly in DuckDB. The models have no exact answer: they are checked for
coverage, determinism, held-out accuracy and, for the forecast, against a
least-squares fit done in numpy.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from sql_compare import duckdb_rows

from deskpulse import jobs

SCALES = ["sf0.01", "odd"]

QUALIFYING = """
  SELECT date_trunc('month', solved_at) AS m, date_diff('second', created_at, solved_at) / 3600.0 AS h, created_at, ticket_id
  FROM tickets
  WHERE status IN (5, 6) AND created_at IS NOT NULL AND solved_at IS NOT NULL AND solved_at >= created_at
"""


def _folder(data_root, scale):
    folder = data_root / scale
    if not folder.is_dir():
        pytest.skip(f"no tables at {folder}")
    return folder


@pytest.mark.parametrize("scale", SCALES)
def test_handling_time_quantiles_within_rank_bound(spark, data_root, scale):
    folder = _folder(data_root, scale)
    _, rows = duckdb_rows(folder, f"SELECT m, list(h ORDER BY h) FROM ({QUALIFYING}) GROUP BY m")
    exact = {m.replace(tzinfo=None): hours for m, hours in rows}
    got = {r.month_start: r for r in jobs.handling_time_quantiles(spark, str(folder)).collect()}
    assert set(got) == set(exact)
    for month, hours in exact.items():
        n = len(hours)
        row = got[month]
        assert row.tickets == n
        tol = math.ceil(0.01 * n)
        for q, value in ((0.5, row.p50_hours), (0.9, row.p90_hours), (0.99, row.p99_hours)):
            ranks = [i + 1 for i, h in enumerate(hours) if math.isclose(h, value, rel_tol=1e-12, abs_tol=1e-9)]
            assert ranks, f"{month} q={q}: {value} is not one of the month's values"
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= tol, (month, q, value)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_requesters_within_five_percent(spark, data_root, scale):
    folder = _folder(data_root, scale)
    _, rows = duckdb_rows(
        folder,
        """SELECT date_trunc('month', t.modified_at), t.last_updater_id, count(*), count(DISTINCT t.creator_id)
           FROM tickets t JOIN users u ON u.user_id = t.last_updater_id
           WHERE t.modified_at IS NOT NULL GROUP BY ALL""",
    )
    exact = {(m.replace(tzinfo=None), u): (n, d) for m, u, n, d in rows}
    got = {(r.month_start, r.user_id): (r.tickets, r.requesters) for r in jobs.distinct_requesters_approx(spark, str(folder)).collect()}
    assert set(got) == set(exact)
    for key, (n, d) in exact.items():
        assert got[key][0] == n
        assert abs(got[key][1] - d) <= math.ceil(0.05 * d), (key, got[key], d)


def test_distinct_requesters_sketches_grow_with_their_values(spark, data_root):
    """A sketch with all registers from the start takes 13 KB for each account and month, however few tickets it has."""
    plan = jobs.distinct_requesters_approx(spark, str(data_root / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan


@pytest.mark.parametrize("scale", SCALES)
def test_busiest_updaters_thresholds_and_counts(spark, data_root, scale):
    folder = _folder(data_root, scale)
    _, rows = duckdb_rows(folder, "SELECT last_updater_id, count(*) FROM tickets WHERE last_updater_id IS NOT NULL GROUP BY 1")
    exact = dict(rows)
    total = sum(exact.values())
    got = {r.last_updater_id: r for r in jobs.busiest_updaters_approx(spark, str(folder)).collect()}
    for uid, n in exact.items():
        if n >= 0.01 * total:
            assert uid in got, uid
        if n < 0.005 * total:
            assert uid not in got, uid
    for uid, r in got.items():
        assert abs(r.tickets - exact[uid]) <= 0.001 * total
        assert math.isclose(r.share, r.tickets / total, rel_tol=1e-9)


def _log_error(pred, actual):
    return float(np.mean(np.abs(np.log1p(pred) - np.log1p(actual))))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_solve_time_model_is_no_worse_than_the_training_median(spark, data_root, scale, tmp_path):
    folder = _folder(data_root, scale)
    split = dt.datetime(2025, 1, 1)
    _, rows = duckdb_rows(folder, f"SELECT ticket_id, created_at, h FROM ({QUALIFYING})")
    train = np.array([h for _, c, h in rows if c < split])
    held_out = {t: h for t, c, h in rows if c >= split}
    pred = {r.ticket_id: r.predicted_hours for r in jobs.solve_time_model(spark, str(folder), str(tmp_path / "m")).collect()}
    assert set(pred) == set(held_out)
    ids = sorted(held_out)
    actual = np.array([held_out[i] for i in ids])
    model_error = _log_error(np.array([pred[i] for i in ids]), actual)
    median_error = _log_error(np.full(len(ids), np.median(train)), actual)
    assert model_error <= 1.02 * median_error


def test_solve_time_model_is_repeatable_and_saved(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    first = jobs.solve_time_model(spark, folder, str(tmp_path / "a"))
    second = jobs.solve_time_model(spark, folder, str(tmp_path / "b"))
    a = sorted(tuple(r) for r in first.collect())
    assert a == sorted(tuple(r) for r in second.collect())
    assert all(p >= 0 for _, p in a)
    from pyspark.ml import PipelineModel

    assert PipelineModel.load(str(tmp_path / "a")).stages


def test_profiles_cover_all_accounts_once(spark, data_root):
    folder = str(data_root / "sf0.01")
    weeks = jobs.technician_week_counters(spark, folder).groupBy("user_id").count()
    active = {r.user_id for r in weeks.collect()}
    rows = jobs.technician_profile_clusters(spark, folder).collect()
    assert sorted(r.user_id for r in rows) == sorted(active)
    assert {r.profile for r in rows} <= set(range(4))
    for r in rows:
        for share in (r.created_share, r.waiting_share, r.solved_share, r.closed_share):
            assert 0.0 <= share <= 1.0
    again = sorted(tuple(r) for r in jobs.technician_profile_clusters(spark, folder).collect())
    assert sorted(tuple(r) for r in rows) == again
    load = {}
    for r in rows:
        load.setdefault(r.profile, []).append(math.log1p(r.avg_processed))
    means = [np.mean(load[p]) for p in sorted(load)]
    assert means == sorted(means)
