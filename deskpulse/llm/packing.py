"""Pack documents into training sequences of fixed length.

Only the number of documents of each token length decides how well they can be
packed. Patterns of up to three lengths that fill a sequence exactly are
listed, and non-negative least squares finds how often to repeat each so that
together they use up the histogram. The counts are rounded, and what is left
is packed longest first, each time with the longest lengths that still fit.
All this works on one count for each length, however many documents there are.
Spark then numbers the documents of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm import texts as T
from deskpulse.llm.token_ids import encode, vocabulary_file
from deskpulse.plans.storage import staged

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(n: int, size: int) -> list[tuple[int, int]]:
    """Start and end of the pieces of ``n`` ids: all have ``size`` but the first, which may be shorter."""
    first = (n - 1) % size + 1
    edges = [0, *range(first, n + 1, size)]
    return list(zip(edges, edges[1:]))


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int = 0) -> DataFrame:
    """The pieces of every document's ids (null text: only ``end_id``), without the ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encode(text.as_py(), tokenizer), np.uint32(end_id)).astype("<u4")
                rows += [(name, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(cut(len(ids), size))]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, _PIECES)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 400) -> np.ndarray:
    """How often to repeat each pattern: least squares over non-negative numbers.

    ``patterns`` has a row of up to three lengths each, 0 for none; ``counts``
    the pieces of each length. Uses projected gradient steps with momentum.
    """
    goal = counts.astype(float)
    goal[0] = 0
    used = lambda x: np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), len(counts)) * (np.arange(len(counts)) > 0)
    step = 1 / max(patterns.shape[1] * used(np.ones(len(patterns))).max(), 1)
    x = ahead = np.zeros(len(patterns))
    t = 1.0
    for _ in range(rounds):
        over = used(ahead) - goal
        new = np.maximum(ahead - step * over[patterns].sum(axis=1), 0)
        t, was = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        ahead, x = new + (was - 1) / t * (new - x), new
    return x


def exact_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """All choices of two or three of ``lengths`` that sum to ``size``, longest first, 0 for no third."""
    there = np.zeros(size + 1, bool)
    there[lengths] = there[0] = True
    lengths = lengths[lengths < size]
    found = [np.zeros((0, 3), np.int64)]
    for a in lengths:
        b = lengths[(lengths <= a) & (lengths >= (size - a + 1) // 2) & (lengths <= size - a)]
        b = b[there[size - a - b]]
        found.append(np.stack([np.full(len(b), a), b, size - a - b], axis=1))
    return np.concatenate(found)


def plan_sequences(counts: np.ndarray, size: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how many sequences follow each; together they use every piece once."""
    left = counts.copy()
    plan = [([size], int(left[size]))] if left[size] else []
    left[size] = 0
    patterns = exact_patterns(np.flatnonzero(left), size)
    # round the running total, so that many small shares still add up
    total = np.floor(np.cumsum(fit_repeats(patterns, left)) + 0.5)
    for i in np.flatnonzero(np.diff(np.r_[0, total])):
        parts = [int(p) for p in patterns[i] if p]
        n = min([int(total[i] - (total[i - 1] if i else 0)), *(int(left[p]) // parts.count(p) for p in parts)])
        if n:
            plan.append((parts, n))
            for p in parts:
                left[p] -= n
    lengths = np.flatnonzero(left).tolist()
    while lengths:
        parts, room, below = [], size, len(lengths)
        while below and (below := bisect_right(lengths, room, 0, below)):
            below -= 1
            fits = min(int(left[lengths[below]]), room // lengths[below])
            parts += [lengths[below]] * fits
            room -= lengths[below] * fits
        n = min(int(left[p]) // parts.count(p) for p in set(parts))
        plan.append((parts, n))
        for p in parts:
            left[p] -= n
        lengths = [p for p in lengths if left[p]]
    return plan


def _slots(plan: list[tuple[list[int], int]], size: int) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, by their number: sorted by length and first number."""
    taken, rows, sequence = np.zeros(size + 1, np.int64), [], 0
    for parts, n in plan:
        offset = 0
        for p in parts:
            rows.append((p, taken[p], sequence, offset))
            taken[p] += n
            offset += p
        sequence += n
    length, first, sequence_id, offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    return {"key": (length << 48) + first, "first": first, "sequence_id": sequence_id, "offset": offset}


def pack(pieces: DataFrame, size: int, group_rows: int = 100_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; their order in ties between equal rows is free.

    The pieces of a length are numbered in groups of about ``group_rows``, so
    a length that most pieces share is spread over many tasks.
    """
    pieces = staged(pieces, "pieces")
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # a row for each length up to size
        counts[row["length"]] = row["count"]
    slots = pieces.sparkSession.sparkContext.broadcast(_slots(plan_sequences(counts, size), size))
    groups = max(1, -(-int(counts.max()) // group_rows))
    split = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = split.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = split.withColumn("number", F.row_number().over(own)).join(firsts, ["length", "part"])
    numbered = numbered.select(*pieces.columns, (F.col("before") + F.col("number") - 1).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = slots.value
        for batch in batches:
            number = batch["number"].to_numpy()
            at = np.searchsorted(s["key"], (batch["length"].to_numpy() << 48) + number, "right") - 1
            ids = s["sequence_id"][at] + number - s["first"][at]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ids), pa.array(s["offset"][at])], [*batch.schema.names[:-1], "sequence_id", "offset"])

    return numbered.mapInArrow(place, f"{_PIECES}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut and pack all documents: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    return pack(token_pieces(docs, tokenizer, size, end_id), size)


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every document's pieces in sequences of 2048 ids."""
    return pack_documents(T.read_documents(spark, folder), tokenizer or vocabulary_file("byte_bpe_50k.json"))
