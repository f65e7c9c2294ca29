"""Scalar cases: periods, captions, handling time, labels, names, score text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskpulse.functions import labels as L
from deskpulse.functions import periods as P

PERIOD_CASES = [
    ("week", "2024-01-15", "2024-01-15 00:00:00", "2024-01-19 23:59:59", "15.01.2024 bis 19.01.2024"),
    ("week", "2024-01-20", "2024-01-15 00:00:00", "2024-01-19 23:59:59", "15.01.2024 bis 19.01.2024"),
    ("week", "2024-01-21", "2024-01-15 00:00:00", "2024-01-19 23:59:59", "15.01.2024 bis 19.01.2024"),
    ("week", "2025-01-01", "2024-12-30 00:00:00", "2025-01-03 23:59:59", "30.12.2024 bis 03.01.2025"),
    ("month", "2024-02-10", "2024-02-01 00:00:00", "2024-02-29 23:59:59", "02.2024"),
    ("month", "2023-02-10", "2023-02-01 00:00:00", "2023-02-28 23:59:59", "02.2023"),
    ("year", "2024-12-31", "2024-01-01 00:00:00", "2024-12-31 23:59:59", "2024"),
]

DURATION_CASES = [
    ("2024-01-15 08:00:00", None, "Noch nicht abgeschlossen"),
    ("2024-01-15 08:00:00", "2024-01-15 08:00:59", "0 Minuten"),
    ("2024-01-15 08:00:00", "2024-01-15 08:59:59", "59 Minuten"),
    ("2024-01-15 08:00:00", "2024-01-15 09:00:00", "1 Stunden, 0 Minuten"),
    ("2024-01-15 08:00:00", "2024-01-16 07:59:59", "23 Stunden, 59 Minuten"),
    ("2024-01-15 08:00:00", "2024-01-16 08:30:00", "1 Tage, 0 Stunden"),
    ("2024-01-15 08:00:00", "2024-03-01 11:00:00", "46 Tage, 3 Stunden"),
    ("2024-01-15 10:05:00", "2024-01-15 08:00:00", "2 Stunden, 5 Minuten"),
    (None, "2024-01-15 08:00:00", None),
]


@pytest.mark.parametrize("kind,as_of,start,end,caption", PERIOD_CASES)
def test_resolved_period(kind, as_of, start, end, caption):
    p = P.resolve_period(kind, as_of)
    assert (str(p.start), str(p.end), p.caption) == (start, end, caption)


def test_period_columns_agree_with_resolved_periods(spark):
    rows = spark.createDataFrame(
        [(k, dt.date.fromisoformat(a)) for k, a, *_ in PERIOD_CASES] + [("quarter", dt.date(2024, 1, 1))],
        "period string, as_of date",
    )
    cols = P.period_columns(F.col("period"), F.col("as_of"))
    got = rows.select("period", "as_of", *[c.alias(n) for n, c in cols.items()]).collect()
    for r in got:
        if r.period == "quarter":
            assert r.period_start is None and r.caption is None
            continue
        p = P.resolve_period(r.period, r.as_of)
        assert (r.period_start, r.period_end, r.label, r.caption) == (p.start, p.end, p.label, p.caption)


def test_unknown_period_is_rejected():
    with pytest.raises(ValueError):
        P.resolve_period("quarter", "2024-01-17")
    with pytest.raises(ValueError):
        P.resolve_period("Week", "2024-01-17")


def test_handling_time_cases(spark):
    rows = [
        (None if a is None else dt.datetime.fromisoformat(a), None if b is None else dt.datetime.fromisoformat(b), text)
        for a, b, text in DURATION_CASES
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, text string")
    for r in df.select("text", L.handling_time(F.col("a"), F.col("b")).alias("got")).collect():
        assert r.got == r.text


def test_status_labels(spark):
    df = spark.createDataFrame([(s,) for s in (1, 2, 3, 4, 5, 6, 0, 7, 99, None)], "s int")
    got = [r.label for r in df.select(L.status_label(F.col("s")).alias("label")).collect()]
    assert got == ["Neu", "In Bearbeitung", "Unbekannt", "Wartend", "Gelöst", "Geschlossen"] + ["Unbekannt"] * 4


def test_full_name_keeps_the_blank(spark):
    df = spark.createDataFrame([(None, "dorn"), ("Ada", None), ("  Bo ", "x")], "f string, l string")
    got = [r.n for r in df.select(L.full_name(F.col("f"), F.col("l")).alias("n")).collect()]
    assert got == [" dorn", "Ada ", "  Bo  x"]


def test_score_text_and_escaping(spark):
    df = spark.createDataFrame([(7.0, "<b>&'\""), (10.5, "Zoë"), (1200.0, None)], "s double, n string")
    got = df.select(L.score_text(F.col("s")).alias("t"), L.html_escape(F.col("n")).alias("e")).collect()
    assert [r.t for r in got] == ["7", "10.5", "1200"]
    assert got[0].e == "&lt;b&gt;&amp;&#39;&quot;"
    assert got[1].e == "Zoë" and got[2].e is None
