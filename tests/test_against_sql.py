"""Every query that has a DuckDB statement gives the same rows on Spark."""

from __future__ import annotations

import pytest

from deskpulse import jobs
from deskpulse.duckdb_sql import statements
from sql_compare import assert_same

NAMES = sorted(statements())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_root, name, scale):
    """``odd`` is the small copy with nulls, repeated rows and repeated keys."""
    folder = data_root / scale
    if not folder.is_dir():
        pytest.skip(f"no tables at {folder}")
    df = getattr(jobs, name)(spark, str(folder))
    assert_same(df, folder, statements()[name])
