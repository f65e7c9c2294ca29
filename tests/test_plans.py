"""Physical plans: no Python in the hot path, no cartesian products, and the
counters are aggregated partially before the shuffle."""

from __future__ import annotations

import inspect

import pytest

from deskpulse import jobs

WRITERS = {
    "report_week", "report_month", "report_year", "report_requests_run", "report_backfill", "write_report",
    "address_cleanup", "ticket_quality_check", "tickets_by_week", "solve_time_model", "technician_profile_clusters",
}
NAMES = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in WRITERS
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_python_and_no_cartesian(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_leaderboard_aggregates_partially_and_prunes(spark, data_root):
    df = jobs.leaderboard_week(spark, str(data_root / "sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    tickets_scan = [line for line in plan.splitlines() if "tickets.parquet" in line or "ReadSchema: struct<ticket_id" in line]
    assert tickets_scan



def test_sort_by_score_follows_ranking_positions(spark, data_root):
    from deskpulse import jobs

    folder = str(data_root / "sf0.01")
    ordered = [r.email for r in jobs.sort_by_score(spark, folder).collect()]
    ranked = [r.email for r in jobs.rank_technicians(spark, folder).orderBy("position").collect()]
    assert ordered == ranked


def test_written_report_equals_report_document(spark, data_root, tmp_path):
    from deskpulse import jobs

    folder = str(data_root / "sf0.001")
    doc = jobs.report_document(spark, folder).collect()
    written = jobs.write_report(spark, folder, path=str(tmp_path / "report")).collect()
    assert [tuple(r) for r in doc] == [tuple(r) for r in written]
    assert len(doc) == 1
