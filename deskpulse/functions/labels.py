"""Ticket labels, display names, scores and the podium, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.functions.clock import seconds_between

# Readable German names of the ticket status codes; every other code is unknown.
STATUS_LABELS = {
    1: "Neu",
    2: "In Bearbeitung",
    4: "Wartend",
    5: "Gelöst",
    6: "Geschlossen",
}
UNKNOWN_STATUS = "Unbekannt"

# Handling-time wording: not yet solved, days, hours, minutes.
NOT_SOLVED = "Noch nicht abgeschlossen"
DAYS, HOURS, MINUTES = "Tage", "Stunden", "Minuten"

# Default score weights per counter.
DEFAULT_WEIGHTS = {
    "created_count": 1.5,
    "processed_count": 2.5,
    "waiting_count": 1.0,
    "solved_count": 3.0,
    "closed_count": 1.5,
}
COUNTERS = tuple(DEFAULT_WEIGHTS)

# Podium: position -> (tier, badge); every other position is "none" with no badge.
PODIUM = {1: ("gold", "🥇"), 2: ("silver", "🥈"), 3: ("bronze", "🥉")}
NO_TIER = "none"


def status_label(status: Column) -> Column:
    """Readable name of a status code; unknown codes and null are 'Unbekannt'."""
    expr = F
    for code, name in STATUS_LABELS.items():
        expr = expr.when(status == code, F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN_STATUS))


def handling_time(start: Column, end: Column) -> Column:
    """Elapsed time in words, at most two units, plural always, sign ignored.

    No end gives 'Noch nicht abgeschlossen'; an end without a start gives null.
    """
    d = F.abs(seconds_between(start, end))
    days = F.floor(d / 86400)
    hours = F.floor((d % 86400) / 3600)
    minutes = F.floor((d % 3600) / 60)

    def words(n: Column, unit: str) -> Column:
        return F.concat(n.cast("string"), F.lit(f" {unit}"))

    text = (
        F.when(days >= 1, F.concat(words(days, DAYS), F.lit(", "), words(hours, HOURS)))
        .when(hours >= 1, F.concat(words(hours, HOURS), F.lit(", "), words(minutes, MINUTES)))
        .otherwise(words(minutes, MINUTES))
    )
    return F.when(end.isNull(), F.lit(NOT_SOLVED)).when(start.isNull(), F.lit(None).cast("string")).otherwise(text)


def full_name(first: Column, last: Column) -> Column:
    """First name, one blank, last name; a null part is empty, the blank stays."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def score(weights: dict[str, float] | None = None) -> Column:
    """Weighted sum of the five counters as a double."""
    w = DEFAULT_WEIGHTS if weights is None else weights
    total = F.lit(0.0)
    for name in COUNTERS:
        total = total + F.col(name).cast("double") * F.lit(float(w[name]))
    return total


def tier(position: Column) -> Column:
    expr = F
    for pos, (name, _) in PODIUM.items():
        expr = expr.when(position == pos, F.lit(name))
    return expr.otherwise(F.lit(NO_TIER))


def badge(position: Column) -> Column:
    expr = F
    for pos, (_, mark) in PODIUM.items():
        expr = expr.when(position == pos, F.lit(mark))
    return expr.otherwise(F.lit(""))


def html_escape(text: Column) -> Column:
    """Escape the five HTML special characters."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def score_text(value: Column) -> Column:
    """A score without a trailing '.0': 7, 10.5, 1200."""
    return F.call_function("format_number", value, F.lit("0.#"))
