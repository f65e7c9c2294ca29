"""Reporting periods: working week, calendar month and calendar year.

A week runs Monday 00:00:00 to Friday 23:59:59 of its Monday-to-Sunday
week, so a Saturday or Sunday belongs to the week just ended and a ticket
changed on a weekend lies outside every week. Months and years are whole
calendar months and years. All bounds are inclusive wall-clock
``TIMESTAMP_NTZ`` values with no time zone or daylight-saving shift.

Each period exists twice: as Python values for a literal ``as_of`` (so the
bounds fold into the plan and the period filter reaches the scan), and as
column expressions that assign every row's date to its period.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_KINDS = ("week", "month", "year")

# Printed names of the period kinds.
PERIOD_LABELS = {"week": "Woche", "month": "Monat", "year": "Jahr"}

LAST_SECOND = dt.timedelta(hours=23, minutes=59, seconds=59)


@dataclass(frozen=True)
class Period:
    kind: str
    start: dt.datetime
    end: dt.datetime
    label: str
    caption: str


def check_kind(kind: str) -> str:
    """Return ``kind`` if it names a period, else raise ``ValueError``."""
    if kind not in PERIOD_KINDS:
        raise ValueError(f"unknown period {kind!r}; expected one of {', '.join(PERIOD_KINDS)}")
    return kind


def resolve_period(kind: str, as_of: dt.date | str) -> Period:
    """Bounds, label and caption of the ``kind`` period containing ``as_of``."""
    check_kind(kind)
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    if kind == "week":
        first = as_of - dt.timedelta(days=as_of.weekday())
        last = first + dt.timedelta(days=4)
        caption = f"{first:%d.%m.%Y} bis {last:%d.%m.%Y}"
    elif kind == "month":
        first = as_of.replace(day=1)
        last = as_of.replace(day=calendar.monthrange(as_of.year, as_of.month)[1])
        caption = f"{as_of:%m}.{as_of.year:04d}"
    else:
        first = dt.date(as_of.year, 1, 1)
        last = dt.date(as_of.year, 12, 31)
        caption = f"{as_of.year:04d}"
    start = dt.datetime.combine(first, dt.time())
    return Period(kind, start, start + (last - first) + LAST_SECOND, PERIOD_LABELS[kind], caption)


def _day_start(d: Column) -> Column:
    return d.cast("timestamp_ntz")


def _day_end(d: Column) -> Column:
    return d.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(23), F.lit(59), F.lit(59))


def week_monday(d: Column) -> Column:
    return F.trunc(d, "week")


def week_start(d: Column) -> Column:
    """Monday 00:00:00 of the Monday-to-Sunday week of date ``d``."""
    return _day_start(week_monday(d))


def week_end(d: Column) -> Column:
    """Friday 23:59:59 of the week of date ``d``."""
    return _day_end(F.date_add(week_monday(d), 4))


def month_start(d: Column) -> Column:
    return _day_start(F.trunc(d, "month"))


def month_end(d: Column) -> Column:
    return _day_end(F.last_day(d))


def year_start(d: Column) -> Column:
    return _day_start(F.trunc(d, "year"))


def year_end(d: Column) -> Column:
    return _day_end(F.make_date(F.year(d), F.lit(12), F.lit(31)))


def week_caption(d: Column) -> Column:
    monday = week_monday(d)
    return F.concat(
        F.date_format(monday, "dd.MM.yyyy"), F.lit(" bis "), F.date_format(F.date_add(monday, 4), "dd.MM.yyyy")
    )


def month_caption(d: Column) -> Column:
    return F.date_format(d, "MM.yyyy")


def year_caption(d: Column) -> Column:
    return F.lpad(F.year(d).cast("string"), 4, "0")


def start_of(kind: str, d: Column) -> Column:
    return {"week": week_start, "month": month_start, "year": year_start}[check_kind(kind)](d)


def end_of(kind: str, d: Column) -> Column:
    return {"week": week_end, "month": month_end, "year": year_end}[check_kind(kind)](d)


def caption_of(kind: str, d: Column) -> Column:
    return {"week": week_caption, "month": month_caption, "year": year_caption}[check_kind(kind)](d)


def period_columns(kind_col: Column, d: Column) -> dict[str, Column]:
    """Bounds, label and caption for a per-row period kind and date.

    Kinds other than week, month and year give nulls.
    """

    def pick(fn_by_kind):
        expr = None
        for kind in PERIOD_KINDS:
            value = fn_by_kind(kind)
            expr = F.when(kind_col == kind, value) if expr is None else expr.when(kind_col == kind, value)
        return expr

    return {
        "period_start": pick(lambda k: start_of(k, d)),
        "period_end": pick(lambda k: end_of(k, d)),
        "label": pick(lambda k: F.lit(PERIOD_LABELS[k])),
        "caption": pick(lambda k: caption_of(k, d)),
    }
