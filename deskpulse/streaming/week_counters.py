"""Weekly technician counters kept current while ticket files arrive.

The ticket files are read as a stream in any order. A ticket counts once, in the
working week of its last change (weekend changes fall in no week). When a later
version of it arrives, it moves: what it added to its old week and account is
taken off again, however long ago that was.

To know what a ticket added, the stream keeps the latest version of every ticket
in a keyed table, with the columns that the counters read. Each micro-batch compares its tickets with that table, writes
the differences of the counters as its own partition ``batch=<id>``, and then
merges its tickets. A batch stopped in between finds the table unchanged and
writes the same differences again; one that comes again later changes nothing.
The counters are the sums of the differences, a few small rows for each batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from deskpulse.functions import periods as P
from deskpulse.functions.labels import COUNTERS
from deskpulse.operators.activity import counter_columns
from deskpulse.sources import schemas
from deskpulse.functions.clock import whole_seconds
from deskpulse.streaming.ticket_table import TicketTable

#: What the counters need of a ticket: all but its title, which is most of its bytes.
COUNTED = StructType([f for f in schemas.TICKETS if f.name != "title"])


def read_ticket_files(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Ticket files under ``source`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(schemas.TICKETS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    return stream.select(
        *[
            whole_seconds(F.col(f.name)).alias(f.name) if f.name in schemas.TIMESTAMP_COLUMNS else F.col(f.name)
            for f in schemas.TICKETS.fields
        ]
    )


def counter_differences(before: DataFrame, batch: DataFrame, users: DataFrame) -> DataFrame:
    """What the counters per working week and account with a users row gain when ``batch`` arrives after ``before``."""
    rest = [c for c in COUNTED.names if c not in ("ticket_id", "modified_at")]
    rank, day = F.struct("modified_at", *rest), F.to_date("modified_at")
    both = before.withColumn("old", F.lit(True)).unionByName(batch.withColumn("old", F.lit(False)))
    tickets = both.groupBy("ticket_id").agg(F.max(F.when(F.col("old"), rank)).alias("was"), F.max(rank).alias("now"))
    moved = tickets.where(~F.col("was").eqNullSafe(F.col("now")))
    signed = moved.select(F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("was").alias("v")), F.struct(F.lit(1).alias("sign"), F.col("now").alias("v")))).alias("s"))
    weekly = (
        signed.select("s.sign", "s.v.*")
        .where(F.col("modified_at").isNotNull())
        .withColumns({"period_start": P.week_start(day), "period_end": P.week_end(day)})
        .where(F.col("modified_at") <= F.col("period_end"))
    )
    counted = weekly.groupBy("period_start", "period_end", "last_updater_id", "sign").agg(
        *counter_columns(F.col("period_start"), F.col("period_end"), F.col("last_updater_id"))
    )
    known = counted.join(users.select(F.col("user_id").alias("last_updater_id")), "last_updater_id")
    return known.groupBy(F.col("period_start").alias("week_start"), F.col("last_updater_id").alias("user_id")).agg(
        *(F.sum(F.col("sign") * F.col(c)).alias(c) for c in COUNTERS)
    )


def start_week_counters(
    tickets: DataFrame, users: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start keeping the counter table at ``table`` current."""

    def add(batch: DataFrame, batch_id: int) -> None:
        known = TicketTable(batch.sparkSession, os.path.join(table, "tickets"), schema=COUNTED)
        if known.has(batch_id):
            return
        batch = batch.select(*COUNTED.names).persist()
        places = known.places(batch)
        (
            counter_differences(known.before(batch, places), batch, users)
            .withColumn("batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(os.path.join(table, "differences"))
        )
        known.upsert(batch, batch_id, places)
        batch.unpersist()

    writer = tickets.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_week_counters(spark: SparkSession, table: str) -> DataFrame:
    """The counters as of the latest batch: one row per week and account with a ticket."""
    schema = "week_start timestamp_ntz, user_id long, " + ", ".join(f"{c} long" for c in COUNTERS) + ", batch long"
    sums = spark.read.schema(schema).parquet(os.path.join(table, "differences")).groupBy("week_start", "user_id")
    return sums.agg(*(F.sum(c).alias(c) for c in COUNTERS)).where("processed_count > 0")
