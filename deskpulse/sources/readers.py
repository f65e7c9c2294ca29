"""Readers that give every helpdesk table its declared schema.

Tables are read with their declared schema, never an inferred one. Before any
data is read, each file's own schema is checked: a declared column that is
missing in one file, or stored with a type that cannot be read as the declared
one, raises ``ValueError`` instead of turning into nulls for that file's rows.

A ticket table laid out by week (see :func:`write_tickets_by_week`) is read one
period at a time: only the folders of the period's weeks are opened.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from deskpulse.functions.clock import whole_seconds
from deskpulse.sources import schemas

# Stored types that the Parquet reader widens to the declared type.
_WIDENINGS: dict[type, tuple[type, ...]] = {
    LongType: (LongType, IntegerType, ShortType, ByteType),
    IntegerType: (IntegerType, ShortType, ByteType),
}


def _readable_as(stored: DataType, declared: DataType) -> bool:
    if stored == declared:
        return True
    allowed = _WIDENINGS.get(type(declared), ())
    return isinstance(stored, allowed)


def check_schema(stored: StructType, declared: StructType, what: str) -> None:
    """Raise ``ValueError`` when ``stored`` cannot supply ``declared``."""
    by_name = {f.name: f.dataType for f in stored.fields}
    missing = [f.name for f in declared.fields if f.name not in by_name]
    if missing:
        raise ValueError(f"{what}: missing column(s) {', '.join(missing)}")
    wrong = [
        f"{f.name} is {by_name[f.name].simpleString()}, needs {f.dataType.simpleString()}"
        for f in declared.fields
        if not _readable_as(by_name[f.name], f.dataType)
    ]
    if wrong:
        raise ValueError(f"{what}: " + "; ".join(wrong))


def _footer_schema(spark: SparkSession, file: str) -> str:
    """The schema in the footer of one Parquet file, as text."""
    jvm, conf = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(file), conf)
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        return reader.getFileMetaData().getSchema().toString()
    finally:
        reader.close()


def check_files(spark: SparkSession, files: list[str], declared: StructType, fmt: str = "parquet") -> None:
    """Check the schema that each of ``files`` has by itself.

    Of Parquet files only the footers are read, many at a time, and files with
    equal footer schemas are checked once.
    """
    if fmt == "parquet":
        with ThreadPoolExecutor(16) as pool:
            files = list(dict(zip(pool.map(lambda file: _footer_schema(spark, file), files), files)).values())
    for file in files:
        check_schema(spark.read.format(fmt).load(file).schema, declared, file)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    wanted: Callable[[str], bool] = lambda file: True,
) -> DataFrame:
    """Read ``path`` as ``schema``: exactly the declared columns and types.

    The files whose path is ``wanted`` are checked first. Columns that come
    from folder names follow the declared ones.
    """
    table = spark.read.format(fmt).schema(schema).load(path)
    check_files(spark, [unquote(f) for f in table.inputFiles() if wanted(f)], schema, fmt)
    return table


def _as_timestamp(value: dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.combine(value, dt.time())


#: The folder column of a ticket table laid out by week: the Monday of the week of ``modified_at``.
WEEK = "modified_week"


def write_tickets_by_week(tickets: DataFrame, path: str) -> None:
    """Write the ticket table with a folder for each week of last change.

    Weeks with very many tickets get several files, weeks with few share tasks.
    Tickets without a last change lie in a folder of their own.
    """
    by_week = tickets.select(*schemas.TICKETS.fieldNames(), F.trunc(F.to_date("modified_at"), "week").alias(WEEK))
    by_week.hint("rebalance", WEEK).write.partitionBy(WEEK).parquet(path)


def read_tickets(
    spark: SparkSession,
    path: str,
    modified_between: tuple[dt.datetime, dt.datetime] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read the ticket table: eight columns, timestamps cut to whole seconds.

    ``modified_between`` (inclusive whole-second bounds) keeps only tickets
    last changed in that range. In a table laid out by week, only its weeks
    are read and checked. Parquet has no usable statistics for this type of
    timestamp, so of any other table every row is read and then filtered.
    """
    if modified_between is None:
        df = read_table(spark, path, schemas.TICKETS, fmt)
    else:
        start, end = (_as_timestamp(v) for v in modified_between)
        first, last = (t.date() - dt.timedelta(days=t.weekday()) for t in (start, end))

        def wanted(file: str) -> bool:
            week = re.search(rf"/{WEEK}=([^/]*)/", file)
            return not week or first.isoformat() <= week[1] <= last.isoformat()

        df = read_table(spark, path, schemas.TICKETS, fmt, wanted)
        # the stored time has its fraction still: start <= modified_at < end + 1 s
        df = df.where(
            (F.col("modified_at") >= F.lit(start).cast("timestamp_ntz"))
            & (F.col("modified_at") < F.lit(end + dt.timedelta(seconds=1)).cast("timestamp_ntz"))
        )
        if WEEK in df.columns:
            df = df.where(F.col(WEEK).between(F.lit(first), F.lit(last)))
    return _whole_second_tickets(df)


def _whole_second_tickets(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            whole_seconds(F.col(f.name)).alias(f.name)
            if f.name in schemas.TIMESTAMP_COLUMNS
            else F.col(f.name)
            for f in schemas.TICKETS.fields
        ]
    )


def read_users(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read accounts: id, given name and login (reports print it as surname)."""
    return read_table(spark, path, schemas.USERS, fmt)


def read_user_emails(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read every address row; repeated rows are kept because they count."""
    return read_table(spark, path, schemas.USER_EMAILS, fmt)


def read_roster(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the hand-kept roster as stored, repeats included."""
    return read_table(spark, path, schemas.ROSTER, fmt)


def read_report_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the table of requested report runs."""
    return read_table(spark, path, schemas.REPORT_REQUESTS, fmt)


def load_roster(roster: DataFrame) -> DataFrame:
    """One row per distinct stored address; null addresses are dropped.

    Case and blanks keep addresses apart. ``roster_name`` is the greatest
    non-null name given for the address, or null; names never rank anyone.
    """
    return (
        roster.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.max("roster_name").alias("roster_name"))
    )


# Column names of the helpdesk database the exports come from, mapped to ours.
TICKET_SOURCE_COLUMNS = {
    "ticket_id": "id",
    "title": "name",
    "created_at": "date",
    "modified_at": "date_mod",
    "solved_at": "solvedate",
    "status": "status",
    "creator_id": "users_id_recipient",
    "last_updater_id": "users_id_lastupdater",
}
USER_SOURCE_COLUMNS = {"user_id": "id", "first_name": "firstname", "last_name": "name"}
USER_EMAIL_SOURCE_COLUMNS = {"user_id": "users_id", "email": "email"}


@dataclass(frozen=True)
class Database:
    """The live helpdesk database as the source of a job, in place of a folder.

    ``properties`` are the JDBC options, such as user, password and driver.
    ``folder`` holds what the database doesn't have: the roster and the table
    of requested reports. With ``id_bounds``, tickets, accounts and addresses
    are each read in ``partitions`` ranges of ids at a time.
    """

    url: str
    folder: str
    properties: dict[str, str] = field(default_factory=dict, hash=False)
    tickets: str = "glpi_tickets"
    users: str = "glpi_users"
    user_emails: str = "glpi_useremails"
    id_bounds: tuple[int, int] | None = None
    partitions: int = 1


def source_query(table: str, columns: dict[str, str], modified_between: tuple[dt.datetime, dt.datetime] | None = None) -> str:
    """The query that the database runs: our column names, and tickets of one period only."""
    query = f"SELECT {', '.join(f'{theirs} AS {ours}' for ours, theirs in columns.items())} FROM {table}"
    if modified_between is not None:
        start, end = (_as_timestamp(v).replace(microsecond=0) for v in modified_between)
        changed, after = columns["modified_at"], end + dt.timedelta(seconds=1)
        query += f" WHERE {changed} >= TIMESTAMP '{start}' AND {changed} < TIMESTAMP '{after}'"
    return query


def _read_jdbc(source: Database, spark: SparkSession, query: str, schema: StructType, id_column: str) -> DataFrame:
    options = {"url": source.url, "dbtable": f"({query}) src", "preferTimestampNTZ": "true", **source.properties}
    if source.id_bounds is not None and source.partitions > 1:
        low, high = source.id_bounds
        options |= {"partitionColumn": id_column, "lowerBound": str(low), "upperBound": str(high), "numPartitions": str(source.partitions)}
    df = spark.read.format("jdbc").options(**options).load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tickets_jdbc(
    spark: SparkSession, source: Database, modified_between: tuple[dt.datetime, dt.datetime] | None = None
) -> DataFrame:
    """Read tickets straight from the helpdesk database, of one period if given.

    The period stands in the database's own query, on its unchanged column,
    so an index there can serve it.
    """
    query = source_query(source.tickets, TICKET_SOURCE_COLUMNS, modified_between)
    return _whole_second_tickets(_read_jdbc(source, spark, query, schemas.TICKETS, "ticket_id"))


def read_users_jdbc(spark: SparkSession, source: Database) -> DataFrame:
    """Read accounts from the helpdesk database."""
    return _read_jdbc(source, spark, source_query(source.users, USER_SOURCE_COLUMNS), schemas.USERS, "user_id")


def read_user_emails_jdbc(spark: SparkSession, source: Database) -> DataFrame:
    """Read stored addresses from the helpdesk database, every row kept."""
    query = source_query(source.user_emails, USER_EMAIL_SOURCE_COLUMNS)
    return _read_jdbc(source, spark, query, schemas.USER_EMAILS, "user_id")
