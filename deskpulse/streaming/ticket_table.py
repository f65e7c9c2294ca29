"""A ticket table keyed by ticket number that streams can write to.

Tickets lie in buckets by a hash of their number. A batch writes its versions
into a folder of its own, by bucket, and then adds them to the list of commits.
Readers take each ticket's latest version from the committed folders, so what a
stopped batch left behind is never read. Once a bucket has ``MOST_FOLDERS``, the
next batch writes it anew without the old versions, so reads stay bounded. A
batch that comes again after its commit changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskpulse.plans.storage import read_if_exists
from deskpulse.sources import schemas

#: ``whole``: the folder replaces the bucket's earlier ones (null: it does).
COMMITS_SCHEMA = "batch long, bucket int, buckets int, folder string, whole boolean"
MOST_FOLDERS = 16


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per ticket: its latest version. Any ``modified_at`` beats none; equal ones are told apart by the other columns.

    A ticket's versions lie in different files, so they are moved together before
    they are compared: sorting each file's rows first would remove hardly any.
    """
    rank = F.struct("modified_at", *(c for c in versions.columns if c not in ("ticket_id", "modified_at")))
    return versions.repartition("ticket_id").groupBy("ticket_id").agg(F.max(rank).alias("v")).select("ticket_id", "v.*").select(*versions.columns)


class TicketTable:
    """The table at ``path``. ``buckets`` holds for a new table; one that exists keeps its own number.

    ``schema`` may leave out columns of the tickets that nobody reads from this table.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16, schema: StructType = schemas.TICKETS):
        self.spark, self.path, self.buckets, self.schema = spark, path, buckets, schema

    def _commits(self) -> DataFrame:
        commits = read_if_exists(self.spark, os.path.join(self.path, "commits"), COMMITS_SCHEMA)
        return self.spark.createDataFrame([], COMMITS_SCHEMA) if commits is None else commits

    def has(self, batch: int) -> bool:
        """Whether ``batch`` has been committed."""
        return not self._commits().where(F.col("batch") == batch).isEmpty()

    def _folders(self) -> dict[int, list[str]]:
        """The folders of each bucket that hold its versions: at most ``MOST_FOLDERS`` rows for each are collected."""
        replaced = F.max(F.when(F.coalesce("whole", F.lit(True)), F.col("batch"))).over(Window.partitionBy("bucket"))
        live = self._commits().withColumn("since", replaced).where("since is null or batch >= since").collect()
        self.buckets = live[0].buckets if live else self.buckets
        out: dict[int, list[str]] = {}
        for r in live:
            out.setdefault(r.bucket, []).append(os.path.join(self.path, "data", r.folder, f"bucket={r.bucket}"))
        return out

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def places(self, versions: DataFrame) -> dict[int, list[str]]:
        """The buckets of the tickets in ``versions``, each with the folders that hold it now.

        A batch that is looked up and then merged can give this to both
        ``before`` and ``upsert``, so that it is worked out once.
        """
        folders = self._folders()
        return {r[0]: folders.get(r[0], []) for r in versions.select(self._bucket()).distinct().collect()}

    def current(self) -> DataFrame:
        """The latest version of every ticket."""
        return latest_versions(self._read([f for folders in self._folders().values() for f in folders]))

    def before(self, versions: DataFrame, places: dict[int, list[str]] | None = None) -> DataFrame:
        """What the table holds of the tickets in ``versions``; reads their buckets only."""
        places = self.places(versions) if places is None else places
        tickets = self._read([f for folders in places.values() for f in folders])
        return latest_versions(tickets.join(versions.select("ticket_id"), "ticket_id", "left_semi"))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("ticket_id"), F.lit(self.buckets)).cast("int").alias("bucket")

    def upsert(self, versions: DataFrame, batch: int, places: dict[int, list[str]] | None = None) -> None:
        """Merge ``versions`` into the table as batch number ``batch``; batches count upwards.

        ``places`` is only for a batch that the caller found not committed.
        """
        if places is None:
            if self.has(batch):
                return
            places = self.places(versions)
        if not places:
            return
        full = [b for b in places if len(places[b]) >= MOST_FOLDERS]
        placed, rows = versions.select(*self.schema.names, self._bucket()), []
        for buckets, whole in (([b for b in places if b not in full], False), (full, True)):
            if not buckets:
                continue
            written = placed.where(F.col("bucket").isin(buckets))
            if whole:
                merged = written.select(*self.schema.names).unionByName(self._read([f for b in buckets for f in places[b]]))
                written = latest_versions(merged).select("*", self._bucket()).hint("rebalance", "bucket")
            folder = f"{batch}-{uuid.uuid4().hex}"
            written.write.option("compression", "zstd").partitionBy("bucket").parquet(os.path.join(self.path, "data", folder))
            rows += [(batch, b, self.buckets, folder, whole) for b in buckets]
        self.spark.createDataFrame(rows, COMMITS_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(self.path, "commits"))
