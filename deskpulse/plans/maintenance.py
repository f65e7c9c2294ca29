"""Maintaining the ticket table from exports.

The source system keeps only the current state of each ticket, so two
things are built here: a comparison of two exports (what was inserted,
updated or deleted), and merging export batches into a table keyed by
ticket number.

Merging keeps three things under the table folder:

* ``snapshots/<n>-<id>``: complete states of the table, each written once
  into a folder of its own;
* ``ledger``: one row per merged batch with the snapshot that holds it.

A merge reads the latest snapshot named in the ledger, takes the batches
not in the ledger, keeps per ticket the row of the latest batch (the
snapshot counts as older than any batch), writes a new snapshot, then
appends the merged batches to the ledger. A run stopped before its ledger
append left a snapshot nobody points to; the rerun writes the same
content again into a new folder and never touches the old one. A batch already in the ledger is not
merged again, so replaying it changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.plans.storage import read_if_exists, shared_root
from deskpulse.sources import schemas

LEDGER_SCHEMA = "batch string, batch_order long, snapshot long, snapshot_dir string"
_COLUMNS = [f.name for f in schemas.TICKETS.fields]


def snapshot_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Tickets that differ between two exports of the ticket table.

    ``change`` is 'inserted' (only in ``new``), 'deleted' (only in ``old``)
    or 'updated' (some column differs; nulls equal nulls).
    """
    a = old.select(*[F.col(c).alias(f"o_{c}") for c in _COLUMNS], F.lit(True).alias("_in_old"))
    b = new.select(*[F.col(c).alias(f"n_{c}") for c in _COLUMNS], F.lit(True).alias("_in_new"))
    joined = a.join(b, F.col("o_ticket_id") == F.col("n_ticket_id"), "full_outer")
    same = F.lit(True)
    for c in _COLUMNS:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("inserted"))
        .when(F.col("_in_new").isNull(), F.lit("deleted"))
        .when(~same, F.lit("updated"))
    )
    return (
        joined.select(
            F.coalesce("n_ticket_id", "o_ticket_id").alias("ticket_id"),
            change.alias("change"),
            F.col("o_status").alias("old_status"),
            F.col("n_status").alias("new_status"),
        )
        .where(F.col("change").isNotNull())
    )


def write_changes(changes: DataFrame, path: str, export_pair: str) -> DataFrame:
    """Write a change list under its export pair, replacing only that pair."""
    (
        changes.withColumn("export_pair", F.lit(export_pair))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("export_pair")
        .parquet(path)
    )
    return (
        changes.sparkSession.read.parquet(path)
        .where(F.col("export_pair") == export_pair)
        .select("ticket_id", "change", "old_status", "new_status")
    )


def _ledger(spark: SparkSession, table: str) -> DataFrame | None:
    return read_if_exists(spark, os.path.join(table, "ledger"), schema=LEDGER_SCHEMA)


def merged_state(spark: SparkSession, table: str) -> DataFrame:
    """The table as of its last completed merge (empty before the first)."""
    ledger = _ledger(spark, table)
    empty = spark.createDataFrame([], schemas.TICKETS)
    if ledger is None:
        return empty
    last = ledger.agg(F.max_by("snapshot_dir", "snapshot")).first()[0]
    if last is None:
        return empty
    return spark.read.schema(schemas.TICKETS).parquet(os.path.join(table, "snapshots", last))


def merge_batches(exports: DataFrame, table: str) -> DataFrame:
    """Upsert the export batches not yet merged into the table at ``table``.

    ``exports`` holds ticket rows with ``batch`` (a batch name) and
    ``batch_order`` (merge order; a later batch's row replaces an earlier
    one). Returns the table after the merge.
    """
    spark = exports.sparkSession
    shared_root(spark)  # where checkpoints go
    ledger = _ledger(spark, table)
    batches = exports.select("batch", "batch_order").distinct()
    if ledger is not None:
        batches = batches.join(ledger.select("batch"), "batch", "left_anti")
    pending = batches.checkpoint()
    if pending.isEmpty():
        return merged_state(spark, table)
    last = None if ledger is None else ledger.agg(F.max("snapshot")).first()[0]
    current = merged_state(spark, table).withColumn("batch_order", F.lit(None).cast("long"))
    incoming = exports.join(pending.select("batch"), "batch", "left_semi").select(*_COLUMNS, "batch_order")
    rank = F.struct(F.col("batch_order").isNotNull(), F.col("batch_order"))
    state = (
        current.unionByName(incoming)
        .groupBy("ticket_id")
        .agg(F.max_by(F.struct(*_COLUMNS), rank).alias("row"))
        .select("row.*")
    )
    snapshot = 0 if last is None else last + 1
    folder = f"{snapshot}-{uuid.uuid4().hex}"
    state.write.parquet(os.path.join(table, "snapshots", folder))
    (
        pending.withColumn("snapshot", F.lit(snapshot).cast("long"))
        .withColumn("snapshot_dir", F.lit(folder))
        .select("batch", "batch_order", "snapshot", "snapshot_dir")
        .write.mode("append")
        .parquet(os.path.join(table, "ledger"))
    )
    return merged_state(spark, table)
