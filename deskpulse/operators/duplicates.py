"""Repeated and near-duplicate tickets, and the words of ticket subjects.

Pairs are found within groups of equal keys, never by pairing every
ticket of a creator with every other: a creator's tickets are cut into
time buckets, and each ticket meets only tickets of its own bucket and
those next to it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions import periods as P
from deskpulse.functions.clock import seconds_between, wall_seconds
from deskpulse.functions.text import title_normal_form, title_terms
from deskpulse.operators.ordering import top_k_per_group
from deskpulse.plans.storage import staged

#: How many allowed gaps a bucket of ``duplicate_tickets`` spans: the wider, the fewer tickets go to two buckets.
GAPS_PER_BUCKET = 24


def _bucket(ts: str, width_seconds: int):
    """Bucket number of a wall-clock time, free of any time zone."""
    return F.floor(wall_seconds(F.col(ts)) / F.lit(width_seconds)).cast("long")


def _neighbours(df: DataFrame, bucket: str) -> DataFrame:
    """``df`` once for each of its bucket and the two buckets around it."""
    return df.withColumn(bucket, F.explode(F.array(F.col(bucket) - 1, F.col(bucket), F.col(bucket) + 1)))


def duplicate_tickets(tickets: DataFrame, max_gap_seconds: int = 3600) -> DataFrame:
    """Pairs of tickets with the same creator and subject (normal form),
    opened at most ``max_gap_seconds`` apart.

    Each ticket moves to its time bucket and, if opened within the gap before
    the bucket's end, to the next one too. In its own bucket it then meets the
    tickets opened within the gap before it. What the window needs besides is
    worked out after the move, so that it doesn't travel.
    """
    width, at = GAPS_PER_BUCKET * max_gap_seconds, wall_seconds(F.col("created_at"))
    base = (
        tickets.where(F.col("creator_id").isNotNull() & F.col("created_at").isNotNull())
        .select("ticket_id", "creator_id", "created_at", title_normal_form(F.col("title")).alias("norm"))
        .where(F.col("norm").isNotNull() & (F.col("norm") != ""))
        .withColumn("bucket", _bucket("created_at", width))
    )
    start = F.col("bucket") * width
    placed = _neighbours(base, "bucket").where((at >= start - max_gap_seconds) & (at < start + width))
    keys = ["creator_id", "norm", "bucket"]
    within_gap = Window.partitionBy(*keys).orderBy(at).rangeBetween(-max_gap_seconds, 0)
    a, b = F.col("ticket_id"), F.col("earlier.ticket_id")
    gap = seconds_between(F.col("earlier.created_at"), F.col("created_at"))
    return (
        placed.repartition(*keys)
        .withColumn("near", F.collect_list(F.struct("ticket_id", "created_at")).over(within_gap))
        .where(at >= start)
        .select("ticket_id", "creator_id", "created_at", F.explode("near").alias("earlier"))
        .select(F.least(a, b).alias("first_id"), F.greatest(a, b).alias("second_id"), "creator_id", gap.alias("gap_seconds"), (b < a).alias("once"))
        .where((F.col("first_id") < F.col("second_id")) & ((F.col("gap_seconds") > 0) | F.col("once")))
        .drop("once")
    )


def ticket_terms(tickets: DataFrame) -> DataFrame:
    """Tickets with their distinct subject terms (``terms``), where any."""
    return tickets.withColumn("terms", title_terms(F.col("title"))).where(F.size("terms") > 0)


def similar_ticket_titles(tickets: DataFrame, threshold: float = 0.8, max_days: int = 7) -> DataFrame:
    """Pairs from the same creator, opened at most ``max_days`` apart, whose
    subject term sets have Jaccard similarity of at least ``threshold``.

    Every qualifying pair is found. A short subject can only be similar to one
    with the same terms or one term less, so such pairs meet on the whole set
    of the smaller one. Longer subjects (from nine terms at 0.8) meet on their
    rarest terms and are compared term by term.
    """
    subjects = staged(
        tickets.where(F.col("creator_id").isNotNull() & F.col("created_at").isNotNull())
        .withColumn("terms", title_terms(F.col("title")))
        .select(
            "ticket_id",
            "creator_id",
            wall_seconds(F.col("created_at")).alias("at"),
            "terms",
            F.size("terms").alias("n"),
            F.aggregate("terms", F.lit(0).cast("long"), lambda name, t: name.bitwiseXOR(F.xxhash64(t))).alias("name"),
        ),
        "subject_terms",
    ).where("n > 0")
    width, longest = max_days * 86400, short_size(threshold)
    short = _pairs_one_term_apart(subjects.where(F.col("n") <= longest), threshold, width)
    first_long = math.ceil((longest + 1) * threshold - 1e-9)  # terms of the smallest set that a longer one can be similar to
    return short.unionByName(_pairs_by_rare_terms(subjects.where(F.col("n") >= first_long), threshold, width, longest))


def short_size(threshold: float, most: int = 64) -> int:
    """Up to how many terms two similar sets are equal or differ by one term that only the larger has."""

    def within_one(n: int) -> bool:
        sizes = range(math.ceil(n * threshold - 1e-9), n + 1)
        return sizes[0] >= max(n - 1, 1) and all(math.ceil((n + m) * threshold / (1 + threshold) - 1e-9) == m for m in sizes)

    return next((n for n in range(most) if not within_one(n + 1)), most)


def _pairs_one_term_apart(subjects: DataFrame, threshold: float, width: int) -> DataFrame:
    """Similar pairs of sets of which the smaller lies within the larger and lacks one term at most.

    The name of a set is the exclusive or of its terms' 64-bit hashes, so that
    taking one out gives the name of the set without that term. Only names are
    moved. Two sets of one creator and time have the same name by chance once
    in 2^64 pairs.
    """
    placed = subjects.withColumn("bucket", F.floor(F.col("at") / width).cast("int"))
    columns = ["ticket_id", "creator_id", "at", "n", "bucket"]
    without_one = F.when(
        F.col("n") - 1 >= F.col("n") * threshold - 1e-9, F.transform("terms", lambda t: F.col("name").bitwiseXOR(F.xxhash64(t)))
    ).otherwise(F.array().cast("array<bigint>"))
    a = placed.select(*columns, F.explode(F.concat(F.array("name"), without_one)).alias("name")).alias("a")
    b = _neighbours(placed.select(*columns, "name"), "bucket").alias("b")
    larger = (F.col("a.n") > F.col("b.n")) | ((F.col("a.n") == F.col("b.n")) & (F.col("a.ticket_id") < F.col("b.ticket_id")))
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("creator_id", "bucket", "name")]
    pairs = a.join(b, [*same, larger, F.abs(F.col("a.at") - F.col("b.at")) <= width])
    return pairs.select(
        F.least("a.ticket_id", "b.ticket_id").alias("first_id"),
        F.greatest("a.ticket_id", "b.ticket_id").alias("second_id"),
        (F.col("b.n") / F.col("a.n")).alias("jaccard"),
    )


def _pairs_by_rare_terms(subjects: DataFrame, threshold: float, width: int, longest: int) -> DataFrame:
    """Similar pairs of which the larger set has more than ``longest`` terms.

    Candidates come from prefix filtering, which finds every qualifying
    pair. Each term set is ordered from the rarest term. A pair is looked
    at from its larger set (the smaller ticket id among equal sizes): if
    the larger set ``x`` and the smaller ``y`` have Jaccard similarity
    >= t, they share a term among the first |x| - ceil(t |x|) + 1 terms of
    ``x`` (its probe prefix) and the first |y| - ceil(2t / (1 + t) |y|) + 1
    terms of ``y`` (its index prefix), since their overlap is at least
    both t |x| and 2t / (1 + t) |y|. The index prefix is short and starts
    with the rarest term, so few tickets meet. Tickets meet only on such
    shared terms within the same creator and neighbouring time buckets; a
    pair sharing several is kept at the rarest, so every pair is produced
    once, and the ordered term sets travel with the candidates to be
    checked exactly.
    """
    keys = ["ticket_id", "creator_id", "at", "n"]
    exploded = subjects.select(*keys, F.explode("terms").alias("term"))
    rarity = exploded.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    ordered = staged(
        exploded.join(rarity, "term")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("df", "term"))).alias("ranked"))
        .select(*keys, F.floor(F.col("at") / width).alias("bucket"), F.transform("ranked", lambda x: x["term"]).alias("terms")),
        "ranked_terms",
    )
    n = F.col("n")
    probe_len = (n - F.ceil(n * F.lit(threshold) - F.lit(1e-9)) + 1).cast("int")
    index_len = (n - F.ceil(n * F.lit(2 * threshold / (1 + threshold)) - F.lit(1e-9)) + 1).cast("int")
    probe = ordered.where(n > longest).withColumn("prefix", F.slice("terms", 1, probe_len)).withColumn("term", F.explode("prefix"))
    index = ordered.withColumn("prefix", F.slice("terms", 1, index_len)).withColumn("term", F.explode("prefix"))
    a = probe.alias("a")
    b = _neighbours(index, "bucket").alias("b")
    larger = (F.col("a.n") > F.col("b.n")) | ((F.col("a.n") == F.col("b.n")) & (F.col("a.ticket_id") < F.col("b.ticket_id")))
    pairs = a.join(
        b,
        (F.col("a.creator_id") == F.col("b.creator_id"))
        & (F.col("a.term") == F.col("b.term"))
        & (F.col("a.bucket") == F.col("b.bucket"))
        & larger,
    ).where(
        (F.abs(F.col("a.at") - F.col("b.at")) <= width)
        & (F.col("b.n") >= F.col("a.n") * F.lit(threshold) - F.lit(1e-9))
        & (F.element_at(F.array_intersect("a.prefix", "b.prefix"), 1) == F.col("a.term"))
    )
    shared = F.size(F.array_intersect("a.terms", "b.terms"))
    return (
        pairs.select(
            F.least("a.ticket_id", "b.ticket_id").alias("first_id"),
            F.greatest("a.ticket_id", "b.ticket_id").alias("second_id"),
            shared.alias("shared"),
            (F.col("a.n") + F.col("b.n")).alias("sizes"),
        )
        .withColumn("union", F.col("sizes") - F.col("shared"))
        .where(F.col("shared") >= F.col("union") * F.lit(threshold) - F.lit(1e-9))
        .select("first_id", "second_id", (F.col("shared") / F.col("union")).alias("jaccard"))
    )


def title_term_counts(tickets: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` subject terms per month of opening, by tickets containing them."""
    terms = ticket_terms(tickets.where(F.col("created_at").isNotNull() & F.col("title").isNotNull()))
    counts = (
        terms.select(P.month_start(F.to_date("created_at")).alias("month_start"), F.explode("terms").alias("term"))
        .groupBy("month_start", "term")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    ranked = top_k_per_group(counts, ["month_start"], [F.col("tickets").desc(), F.col("term").asc()], top)
    return ranked.select("month_start", "rank", "term", "tickets")


def required_prefix(n: int, threshold: float) -> int:
    """Probe prefix: leading terms of the larger set of a pair to compare on."""
    return n - math.ceil(n * threshold - 1e-9) + 1


def index_prefix(n: int, threshold: float) -> int:
    """Index prefix: leading terms of the smaller set of a pair to compare on."""
    return n - math.ceil(n * 2 * threshold / (1 + threshold) - 1e-9) + 1
