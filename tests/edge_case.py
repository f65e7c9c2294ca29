"""A small hand-built helpdesk with one ticket per edge case.

All names, addresses and tickets are made up for the tests. The title of
each ticket says what it exercises; ``as_of`` 2024-01-17 is a Wednesday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from deskpulse.sources import schemas

AS_OF = dt.date(2024, 1, 17)


def _ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


USERS = [
    (1, "Ada", "adler"),
    (2, "Ben", "berg"),
    (3, "Cem", "celik"),
    (4, None, "dorn"),
    (5, "Eva", "ernst"),
    (6, "Finn", "falk"),
    (7, "Gil", "graf"),
    (8, "Hal", "horn"),
    (9, "Ira", "imhof"),
]

USER_EMAILS = [
    (1, "ada@example.org"),
    (1, "ada.home@example.org"),
    (2, "ben@example.org"),
    (3, "cem.a@example.org"),
    (3, "cem.b@example.org"),
    (4, "dorn@example.org"),
    (5, "team@example.org"),
    (6, "team@example.org"),
    (7, "gil@example.org"),
    (8, None),
    (9, "ira@example.org"),
]

ROSTER = [
    (e, "unused")
    for e in (
        "ada@example.org",
        "ben@example.org",
        "cem.a@example.org",
        "cem.b@example.org",
        "dorn@example.org",
        "team@example.org",
        "ira@example.org",
    )
]

TICKETS = [
    (1, "first second of week", "2024-01-15 00:00:00", "2024-01-15 00:00:00", None, 1, 2, 2),
    (2, "last second of week", "2024-01-10 09:00:00", "2024-01-19 23:59:59", "2024-01-16 11:30:00", 6, 1, 2),
    (3, "closed but solved last week", "2024-01-09 08:00:00", "2024-01-16 10:00:00", "2024-01-12 08:00:00", 6, 2, 2),
    (4, "touched on Saturday", "2024-01-16 08:00:00", "2024-01-20 00:00:00", None, 2, 2, 2),
    (5, "dangling creator", "2024-01-16 08:00:00", "2024-01-16 10:05:59", "2024-01-16 10:05:59", 5, 99, 1),
    (6, "unlabelled status", "2024-01-02 08:00:00", "2024-01-17 09:00:00", None, 3, 2, 1),
    (7, "created by someone else", "2024-01-17 08:00:00", "2024-01-18 09:00:00", None, 2, 2, 1),
    (8, "two roster addresses", "2024-01-08 08:00:00", "2024-01-17 12:00:00", None, 4, 1, 3),
    (9, "null first name", "2024-01-16 08:00:00", "2024-01-18 12:00:00", None, 1, 4, 4),
    (10, "shared address overwritten", "2024-01-17 08:00:00", "2024-01-17 09:00:00", "2024-01-17 08:45:00", 6, 5, 5),
    (11, "created after week end", "2024-01-22 08:00:00", "2024-01-16 09:00:00", None, 2, 6, 6),
    (12, "not on roster", "2024-01-16 08:00:00", "2024-01-16 09:00:00", None, 1, 7, 7),
    (13, "null address", "2024-01-16 08:00:00", "2024-01-16 09:00:00", None, 1, 8, 8),
    (14, "dangling updater", "2024-01-16 08:00:00", "2024-01-16 09:00:00", None, 1, 1, 0),
    (15, "year only", "2024-02-28 08:00:00", "2024-02-29 23:59:59", None, 4, 4, 4),
    (16, "previous year", "2023-12-30 08:00:00", "2023-12-31 23:59:59", None, 2, 1, 1),
]

# period, position, email, first_name, created, processed, waiting, solved, closed, score
EXPECTED_LEADERBOARD = [
    ("week", 1, "ben@example.org", "Ben", 1, 3, 0, 0, 1, 10.5),
    ("week", 2, "ada@example.org", "Ada", 0, 3, 0, 1, 0, 10.5),
    ("week", 3, "cem.a@example.org", "Cem", 0, 2, 2, 0, 0, 7.0),
    ("week", 4, "cem.b@example.org", "Cem", 0, 2, 2, 0, 0, 7.0),
    ("week", 5, "team@example.org", "Finn", 1, 1, 0, 0, 0, 4.0),
    ("week", 6, "dorn@example.org", None, 1, 1, 0, 0, 0, 4.0),
    ("month", 1, "ben@example.org", "Ben", 3, 4, 0, 0, 2, 17.5),
    ("month", 2, "ada@example.org", "Ada", 0, 3, 0, 1, 0, 10.5),
    ("month", 3, "cem.a@example.org", "Cem", 0, 2, 2, 0, 0, 7.0),
    ("month", 4, "cem.b@example.org", "Cem", 0, 2, 2, 0, 0, 7.0),
    ("month", 5, "team@example.org", "Finn", 1, 1, 0, 0, 0, 4.0),
    ("month", 6, "dorn@example.org", None, 1, 1, 0, 0, 0, 4.0),
    ("year", 1, "ben@example.org", "Ben", 3, 4, 0, 0, 2, 17.5),
    ("year", 2, "ada@example.org", "Ada", 0, 3, 0, 1, 0, 10.5),
    ("year", 3, "dorn@example.org", None, 2, 2, 1, 0, 0, 9.0),
    ("year", 4, "cem.a@example.org", "Cem", 0, 2, 2, 0, 0, 7.0),
    ("year", 5, "cem.b@example.org", "Cem", 0, 2, 2, 0, 0, 7.0),
    ("year", 6, "team@example.org", "Finn", 1, 1, 0, 0, 0, 4.0),
]


def frames(spark: SparkSession) -> dict[str, DataFrame]:
    """The four input tables as DataFrames with their declared schemas."""
    tickets = [
        (tid, title, _ts(c), _ts(m), _ts(s), st, cr, up) for tid, title, c, m, s, st, cr, up in TICKETS
    ]
    return {
        "tickets": spark.createDataFrame(tickets, schemas.TICKETS),
        "users": spark.createDataFrame(USERS, schemas.USERS),
        "user_emails": spark.createDataFrame(USER_EMAILS, schemas.USER_EMAILS),
        "roster": spark.createDataFrame(ROSTER, schemas.ROSTER),
    }
