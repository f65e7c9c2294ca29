"""Keep the current-state ticket table from a stream of ticket versions.

Versions arrive as Parquet files in any order. Each micro-batch is merged into
a table keyed by ``ticket_id`` (:mod:`deskpulse.streaming.ticket_table`): the
greatest ``modified_at`` wins, and a version without ``modified_at`` never
replaces one that has it. The file source's checkpoint makes a restart resume
after the last committed batch, and a batch replayed then changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deskpulse.sources import schemas
from deskpulse.streaming.ticket_table import TicketTable


def read_versions(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The ticket versions under ``source`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(schemas.TICKETS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_upserts(versions: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start merging the version stream into the table at ``table``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        TicketTable(batch.sparkSession, table).upsert(batch, batch_id)

    writer = versions.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_tickets(spark: SparkSession, table: str) -> DataFrame:
    """The current-state ticket table: the latest version of every ticket."""
    return TicketTable(spark, table).current()
