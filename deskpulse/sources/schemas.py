"""Declared schemas of the helpdesk tables.

Only the columns the analytics use are declared; other columns of a
source are never read, so Parquet scans prune them.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TICKETS = StructType(
    [
        StructField("ticket_id", LongType()),
        StructField("title", StringType()),
        StructField("created_at", TimestampNTZType()),
        StructField("modified_at", TimestampNTZType()),
        StructField("solved_at", TimestampNTZType()),
        StructField("status", IntegerType()),
        StructField("creator_id", LongType()),
        StructField("last_updater_id", LongType()),
    ]
)

USERS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
    ]
)

USER_EMAILS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("email", StringType()),
    ]
)

ROSTER = StructType(
    [
        StructField("email", StringType()),
        StructField("roster_name", StringType()),
    ]
)

REPORT_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("period", StringType()),
        StructField("as_of", DateType()),
        StructField("requested_at", TimestampNTZType()),
    ]
)

TIMESTAMP_COLUMNS = ("created_at", "modified_at", "solved_at")
