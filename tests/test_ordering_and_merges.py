"""Row numbers over many partitions, and repeated merges of export batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from deskpulse.operators.ordering import number_rows
from deskpulse.plans.maintenance import merge_batches
from deskpulse.sources import schemas


def test_every_number_is_given_once(spark):
    rows = spark.range(1_000_000).select((F.col("id") * 7919 % 1_000_003).alias("k"), F.xxhash64("id").alias("carried"))
    found = number_rows(rows, [F.col("k")], partitions=16).agg(F.count_distinct("seq"), F.min("seq"), F.max("seq")).first()
    assert tuple(found) == (1_000_000, 1, 1_000_000)


def test_no_ticket_is_lost_over_several_merges(spark, tmp_path):
    """Forty made-up batches of five tickets, three merged first, some delivered again."""
    start = dt.datetime(2024, 1, 1)
    tickets = [(5 * b + i, f"t{b}", start, start, None, 1, 1, 1) for b in range(40) for i in range(5)]
    frame = spark.createDataFrame(tickets, schemas.TICKETS).withColumn("batch_order", F.floor(F.col("ticket_id") / 5))
    exports = frame.withColumn("batch", F.col("batch_order").cast("string"))
    table = str(tmp_path / "table")
    merge_batches(exports.where("batch_order < 3"), table)
    merge_batches(exports, table)
    merged = merge_batches(exports.where("batch_order > 30"), table)
    assert sorted(r.ticket_id for r in merged.collect()) == list(range(200))
    snapshots = spark.read.parquet(f"{table}/ledger").groupBy("snapshot").count().collect()
    assert {r["snapshot"]: r["count"] for r in snapshots} == {0: 3, 1: 37}
