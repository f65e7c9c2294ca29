"""Group near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit for each of 64 places that is set where more than half
of the text's shingle hashes have it set, so similar texts differ in few bits.
To find fingerprints within ``d`` bits without comparing all, the 64 bits are
cut into ``d + r`` blocks: two fingerprints that differ in ``d`` bits share at
least ``r`` blocks. Fingerprints are joined on every choice of ``r`` blocks
and then compared in full. Equal fingerprints are one from the start.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm import texts as T
from deskpulse.operators.graph import connected_components
from deskpulse.plans.storage import staged

_CHUNK = 1 << 16


def _simhash(text: str | None, words: int) -> int:
    """The fingerprint as a signed 64-bit integer."""
    tokens = (text or "").encode().lower().split()  # bytes: blanks and case of ASCII only
    if not tokens:
        return 0
    whole = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(len(tokens) - words + 1, 1)
    ends = ends[min(words, len(tokens)) - 1 :].tolist()
    starts = starts[:n].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        spans = zip(starts[at : at + _CHUNK], ends[at : at + _CHUNK])
        hashes = b"".join([xxhash.xxh64_digest(whole[a:b], 42) for a, b in spans])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, words: int) -> Column:
    """SimHash of the lower-cased text's shingles of ``words`` words, as a long.

    A text with fewer words is one shingle; one without words (or null) has
    the fingerprint zero.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([_simhash(t, words) for t in texts], dtype="int64")

    return simhash(text)


def _forest(prints: np.ndarray, max_bits: int) -> list[dict]:
    """Links that connect what links within ``max_bits`` connect, one fewer than nodes at most."""
    rest, links = np.unique(np.asarray(prints, np.int64)).view(np.uint64), []
    while len(rest):
        todo, rest = [rest[0]], rest[1:]
        while todo and len(rest):
            one = todo.pop()
            near = np.bitwise_count(rest ^ one) <= max_bits
            for other in rest[near]:
                links.append({"a": int(one.astype(np.int64)), "b": int(other.astype(np.int64))})
                todo.append(other)
            rest = rest[~near]
    return links


def links(prints: DataFrame, max_bits: int, group_rows: int = 2048) -> DataFrame:
    """Links ``a, b`` that connect the distinct longs ``fp`` as all pairs within ``max_bits`` bits do.

    The number of shared blocks grows with the number of fingerprints, so
    that a block value has about one fingerprint by chance. A value that more
    than ``group_rows`` fingerprints share is cut into parts of that size, and
    every two parts are compared in a task of their own.
    """
    n = prints.count()
    shared = 1
    while shared < 6 and n > 2 ** (64 * shared / (max_bits + shared)):
        shared += 1
    edges = np.linspace(0, 64, max_bits + shared + 1).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, shared)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = prints.select(
        "fp", F.explode(F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(masks)))).alias("k")
    ).select("fp", "k.choice", "k.value")
    crowded = keys.groupBy("choice", "value").count().filter("count > 1")
    parts = F.ceil(F.col("count") / group_rows).cast("int")
    own = F.pmod(F.hash("fp"), parts)
    paired = (
        keys.join(crowded, ["choice", "value"])
        .select("fp", "choice", "value", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .groupBy("choice", "value", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"))
        .agg(F.collect_list("fp").alias("fps"))
        .filter(F.size("fps") > 1)
    )

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def forest(groups: pd.Series) -> pd.Series:
        return pd.Series([_forest(g, max_bits) for g in groups])

    return paired.select(F.explode(forest("fps")).alias("l")).select("l.a", "l.b").distinct()


def near_duplicate_groups(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Every document's fingerprint and group: ``doc_id, text_hash, fp, component_id, component``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; a group is what links connect, directly or over others, and is named
    by its smallest ``doc_id``. Texts without words link like any other.
    ``component`` tells groups apart that have no id at all. One row for each
    input row.
    """
    marked = staged(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
            fingerprint(F.col("text"), words).alias("fp"),
        ),
        "simhash",
    )
    prints = staged(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash_distinct")
    groups = connected_components(links(prints.select("fp"), max_bits))
    placed = prints.join(groups, prints.fp == groups.node, "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(names, "component").select("fp", "component_id", "component")
    return marked.join(named, "fp").select("doc_id", "text_hash", "fp", "component_id", "component")


def keep_one_of_each(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents, all columns, less those that near-duplicate one with a smaller ``doc_id``.

    Rows that repeat the kept document's id and text stay once.
    """
    groups = near_duplicate_groups(docs, words, max_bits).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    chosen = groups.groupBy("component").agg(F.min_by("doc_id", "text_hash").alias("doc_id"), F.min("text_hash").alias("text_hash"))
    rows = T.join_to_rows(docs, chosen).filter("component is not null")
    return rows.groupBy("component").agg(F.first("row").alias("row")).select("row.*")


def near_duplicates(spark, folder: str) -> DataFrame:
    """Fingerprint in hexadecimal digits and group of every document."""
    groups = near_duplicate_groups(T.read_documents(spark, folder).select("doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
