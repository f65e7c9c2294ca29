"""Find the vectors with the largest inner products by collision counting.

Each block of vectors is projected on a number of random lines, and the values
on each line are sorted. A query looks at a window around its own value on
every line. The windows grow together, step by step, and a vector that falls
into the windows of enough lines is verified with its true inner product. The
windows stop growing when a fixed share of the block is to be verified. Each
search starts a little before the windows at which the last one ended.

Largest inner products become nearest neighbours by one more dimension that
brings all vectors of a block to the same length.

Queries and vectors meet in blocks: each block of vectors is sorted and searched
in one task, for one block of queries, and each task returns its best only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Random lines, and the share of them that has to agree.
LINES, AGREE = 48, 0.7
#: Half widths of the windows, as shares of the vectors' length.
WIDTHS = 0.25 * 1.12 ** np.arange(40)


class SortedLines:
    """The values of a block of vectors on random lines, sorted on each."""

    def __init__(self, vectors: np.ndarray, lines: int = LINES, seed: int = 7):
        self.vectors = vectors.astype(np.float64)
        squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        rest = np.sqrt(np.maximum(squares.max() - squares, 0))
        self._lines = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, lines))
        values = (np.c_[self.vectors, rest] @ self._lines).T
        self._order = np.argsort(values, axis=1)
        self._values = np.take_along_axis(values, self._order, axis=1)
        self._length = np.sqrt(squares.max())
        self._begin = 0

    def candidates(self, queries: np.ndarray, wanted: int, agree: float = AGREE, at_once: int = 256) -> Iterator[np.ndarray]:
        """For each query, places of the vectors that share enough windows with it once ``wanted`` of them do."""
        reach = self._length * np.r_[-WIDTHS[::-1], WIDTHS]
        for first in range(0, len(queries), at_once):
            asked = queries[first : first + at_once]
            directions = asked * (self._length / np.linalg.norm(asked, axis=1, keepdims=True))
            centres = np.c_[directions, np.zeros(len(asked))] @ self._lines
            # where the windows end on each line, for all these queries together
            ends = np.stack([np.searchsorted(v, c[:, None] + reach) for v, c in zip(self._values, centres.T)], axis=2)
            for own in ends:
                yield self._agreeing(own, wanted, agree * len(self._values))

    def _agreeing(self, ends: np.ndarray, wanted: int, agree: float) -> np.ndarray:
        n, middle = len(self.vectors), len(WIDTHS)
        if wanted >= n:
            return np.arange(n)
        begin = self._begin
        while True:
            hits = np.zeros(n, np.int64)
            low = high = ends[middle].tolist()
            for step in range(begin, len(WIDTHS)):
                # only what the windows have gained: a vector counts once on each line
                a, b = ends[middle - 1 - step].tolist(), ends[middle + step].tolist()
                gained = [o[i:j] for o, i, j in zip(self._order, a, low)] + [o[i:j] for o, i, j in zip(self._order, high, b)]
                hits += np.bincount(np.concatenate(gained), minlength=n)
                low, high = a, b
                found = np.flatnonzero(hits >= agree)
                if len(found) >= wanted:
                    break
            else:
                return np.arange(n)  # far from everything: the whole block
            if step > begin or not begin:
                break
            begin = max(begin - 2, 0)  # enough at once: smaller windows may do
        self._begin = max(step - 1, 0)
        return found


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or empty, all components finite, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    share: float = 0.25,
    block_rows: int = 16384,
    query_rows: int = 4096,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; the rows where ``is_query``
    holds are the queries, and every other row than the query's own id is a
    candidate. Beside ``16 k`` vectors, ``share`` of every block is verified,
    which is what recall depends on. Returns ``query_id, rank, vec_id, score``;
    ties go to the smaller ``vec_id``. Vectors without a direction and rows
    without an id take no part, vectors of different sizes don't meet, and of
    rows that repeat an id, the one with the smallest vector counts.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks"))
    rows = rows.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).withColumn("size", F.size("embedding"))
    total = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("q")).first()
    blocks, parts = -(-total.n // block_rows) or 1, -(-total.q // query_rows) or 1
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    base = rows.select("size", "vec_id", "embedding", part(blocks).alias("block"), every(parts).alias("part"))
    queries = rows.filter("asks").select("size", "vec_id", "embedding", every(blocks).alias("block"), part(parts).alias("part"))

    def once(rows: pd.DataFrame) -> pd.DataFrame:
        if not rows["vec_id"].is_unique:
            rows = rows.iloc[sorted(range(len(rows)), key=lambda i: tuple(rows["embedding"].iat[i]))].drop_duplicates("vec_id")
        return rows.sort_values("vec_id")

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(asked):
            own, asked = once(own), once(asked)
            ids, lines = own["vec_id"].to_numpy(), SortedLines(np.stack(own["embedding"]))
            wanted = int(share * len(ids)) + 16 * k + 1
            queries = np.stack(asked["embedding"])
            for name, query, at in zip(asked["vec_id"], queries, lines.candidates(queries, wanted)):
                at = at[ids[at] != name]
                scores = lines.vectors.take(at, axis=0) @ query
                best = np.lexsort((ids[at], -scores))[:k]
                found.append(pd.DataFrame({"query_id": name, "vec_id": ids[at][best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["size", "block", "part"]
    met = base.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
