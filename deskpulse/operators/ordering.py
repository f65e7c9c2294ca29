"""Numbering rows 1..n in a total order without funnelling them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.plans.storage import staged

_PART_SHIFT = 1 << 33  # monotonically_increasing_id keeps the partition id above bit 33


def number_rows(df: DataFrame, order: list[Column], name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n (a long) following ``order``.

    A window with no partition key would sort every row in a single task.
    Instead the rows are range-partitioned on the order, sorted inside each
    partition and numbered locally; each partition then adds the row count
    of the partitions before it. The partitioned rows are written once:
    planning them anew for the counts could cut the ranges elsewhere. The
    offsets table has one row per partition, so broadcasting it is bounded
    by the partition count.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    part = F.spark_partition_id()
    within = F.monotonically_increasing_id() - part.cast("long") * F.lit(_PART_SHIFT)
    tagged = staged(ranged.withColumns({"_part": part, "_local": within}), "numbered")
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + 1)
        .drop("_part", "_offset", "_local")
    )


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str = "rank", buckets: int = 64
) -> DataFrame:
    """Rows ranked 1..k per group, ties broken by ``order``, exactly.

    A large group (a month with millions of distinct terms, say) would be
    sorted in one task by a plain window. The rows are first cut to the top
    ``k`` inside ``buckets`` hash slices of each group, which hold the
    group's top ``k`` between them, and only those are ranked per group.
    ``order`` must be a total order for the ranking to be unique.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*[c for c in df.columns]), F.lit(buckets)))
    first = sliced.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group, "_slice").orderBy(*order))
    ).where(F.col("_r") <= k)
    final = first.withColumn(rank_name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int"))
    return final.where(F.col(rank_name) <= k).drop("_slice", "_r")


def lower_median(df: DataFrame, keys: list[str], value: str, width: int = 3600) -> DataFrame:
    """Per group of ``keys``: the value at position ceil(n/2) of the group's
    whole-number ``value`` column sorted ascending, exactly.

    No group is gathered into one task. Values are first counted per bucket
    of ``width``, which partial aggregation combines map-side; a running
    count over a group's non-empty buckets finds the bucket holding the
    position and the rank inside it. Only that bucket's rows are then
    counted value by value (at most ``width`` distinct values per group).
    Keys must not be null. Returns ``keys`` and ``median``.
    """
    bucket = F.floor(F.col(value) / F.lit(width)).cast("long")
    coarse = df.groupBy(*keys, bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_c"))
    by_bucket = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    running = coarse.select(
        *keys,
        "_b",
        "_c",
        F.sum("_c").over(by_bucket).alias("_upto"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"),
    )
    target = F.ceil(F.col("_n") / F.lit(2)).cast("long")
    before = F.col("_upto") - F.col("_c")
    chosen = running.where((F.col("_upto") >= target) & (before < target)).select(
        *keys, "_b", (target - before).alias("_k")
    )
    inside = (
        df.select(*keys, bucket.alias("_b"), F.col(value).alias("_v"))
        .join(chosen, [*keys, "_b"])
        .groupBy(*keys, "_k", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    by_value = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("_upto", F.sum("_c").over(by_value))
    return ranked.where((F.col("_upto") >= F.col("_k")) & (F.col("_upto") - F.col("_c") < F.col("_k"))).select(
        *keys, F.col("_v").alias("median")
    )
