"""The exact lower median against sorting each group in Python."""

from __future__ import annotations

import math
import random

import pytest

from deskpulse.operators.ordering import lower_median


def _groups(seed: int):
    rng = random.Random(seed)
    rows = []
    for g in range(40):
        n = rng.choice([1, 2, 3, 4, 7, 50, 400])
        spread = rng.choice([1, 10, 3600, 10**6, 10**9])
        rows += [(g % 7, g, rng.randint(0, spread)) for _ in range(n)]
    # one group holding most rows, with many repeated values
    rows += [(99, 99, rng.choice([0, 5, 5, 7200, 7201])) for _ in range(3000)]
    return rows


@pytest.mark.parametrize("width", [1, 60, 3600, 10**7])
@pytest.mark.parametrize("seed", [1, 2])
def test_lower_median_matches_sorting(spark, seed, width):
    rows = _groups(seed)
    df = spark.createDataFrame(rows, "a int, b int, v long")
    got = {(r.a, r.b): r.median for r in lower_median(df, ["a", "b"], "v", width).collect()}
    want = {}
    for a, b, v in rows:
        want.setdefault((a, b), []).append(v)
    assert got == {k: sorted(vs)[math.ceil(len(vs) / 2) - 1] for k, vs in want.items()}
