"""Remove lines that many documents share, such as menus and licence notes.

Every line becomes a hash of its key: the line without blanks at its ends and
with A-Z in lower case. The hashes are partitioned by range and sorted by
document and position, so one pass over each partition meets all occurrences
of a line one after the other, counts the documents among them and marks the
lines to drop. Ranges cut through the occurrences of very common lines, so
none of them gathers in one task. Only hashes travel, never text; what comes
back is a compressed bitmap of the kept lines of each document that loses any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm import texts as T
from deskpulse.plans.storage import staged

#: drop: the line goes. edge: its occurrences go on in a neighbouring
#: partition and are too few here to tell. full: enough at such an edge.
_MARKS = "doc_id long, text_hash long, pos int, key long, key2 int, mark string"


def line_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Kept lines of every document that loses at least one.

    A line is dropped everywhere if its key has ``min_chars`` code points or
    more and occurs in ``min_docs`` documents or more. Returns ``doc_id,
    text_hash, keep_bits``: for each block of 64 lines that loses one, its
    number and a bit per kept line. Blocks not listed are kept whole.
    A null text has one empty line; repeated rows count as one document.
    """
    lines = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
        F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("pos", "line"),
    )
    line = T.lower_ascii(F.btrim("line", F.lit(T.BLANKS)))
    hashed = lines.filter(F.length(line) >= min_chars).select(
        "doc_id", "text_hash", "pos", F.xxhash64(line).alias("key"), F.hash(line).alias("key2")
    )
    order = ["key", "key2", "doc_id", "text_hash", "pos"]
    scanned = hashed.repartitionByRange(*order).sortWithinPartitions(*order)
    marks = staged(scanned.mapInArrow(lambda it: _scan(it, min_docs), _MARKS), "line_marks")
    # at most min_docs documents for each end of each partition
    edges = marks.filter("mark <> 'drop'")
    common = (
        edges.groupBy("key", "key2")
        .agg(F.count_distinct(F.struct("doc_id", "text_hash")).alias("n"), F.max(F.col("mark") == "full").alias("full"))
        .filter(F.col("full") | (F.col("n") >= min_docs))
    )
    dropped = marks.filter("mark = 'drop'").unionByName(
        edges.filter("mark = 'edge'").join(common.select("key", "key2"), ["key", "key2"], "left_semi").select(*marks.columns)
    )
    bit = F.expr("shiftleft(1L, pos % 64)")
    return (
        dropped.groupBy("doc_id", "text_hash", F.expr("pos div 64").cast("int").alias("block"))
        .agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("block", "bits")).alias("keep_bits"))
    )


def _scan(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Mark the lines of one sorted partition; holds fewer than ``min_docs`` documents of one line between batches."""
    held: pa.Table | None = None  # the last line's occurrences, while too few to tell
    common: tuple | None = None  # the last line, once it has enough
    first: tuple | None = None

    def out(table: pa.Table, mark: str) -> Iterator[pa.RecordBatch]:
        yield from table.append_column("mark", pa.array([mark] * len(table), pa.string())).to_batches()

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if held is not None:
            rows = pa.concat_tables([held, rows])
        if not len(rows):
            continue
        key, key2 = rows["key"].to_numpy(), rows["key2"].to_numpy()
        doc, text = pc.fill_null(rows["doc_id"], 0).to_numpy(), rows["text_hash"].to_numpy()
        new_key = np.r_[True, (key[1:] != key[:-1]) | (key2[1:] != key2[:-1])]
        new_doc = new_key | np.r_[True, (doc[1:] != doc[:-1]) | (text[1:] != text[:-1])]
        starts = np.flatnonzero(new_key)
        n_docs = np.add.reduceat(new_doc.astype(np.int64), starts)
        here = lambda i: (key[starts[i]], key2[starts[i]])
        first = first or here(0)
        enough = n_docs >= min_docs
        if common == here(0):
            enough[0] = True
        state = np.repeat(enough, np.diff(np.r_[starts, len(key)]))
        yield from out(rows.filter(pa.array(state)), "drop")
        if here(0) == first and enough[0] and common != first:
            yield from out(rows.slice(0, 1), "full")
        elif here(0) == first and not enough[0] and len(starts) > 1:
            yield from out(rows.slice(0, starts[1]), "edge")
        common = here(-1) if enough[-1] else None
        held = None if enough[-1] else rows.slice(starts[-1])
        last = rows.slice(len(rows) - 1)
    if held is not None:
        yield from out(held, "edge")
    elif common is not None and common != first:
        yield from out(last, "full")


def _apply(text: pd.Series, keep_bits: pd.Series) -> pd.DataFrame:
    made = []
    for whole, blocks in zip(text, keep_bits):
        lines = whole.split("\n")
        keep = np.ones(len(lines) + 63 & ~63, bool)
        for block in blocks if blocks is not None else ():
            bits = np.array([block["bits"]], "<i8").view(np.uint8)
            keep[block["block"] * 64 :][:64] = np.unpackbits(bits, bitorder="little")
        kept = [line for line, stays in zip(lines, keep) if stays]
        made.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return pd.DataFrame(made, columns=["n_lines", "n_dropped", "text"])


def kept_lines(text: Column, keep_bits: Column) -> Column:
    """Struct ``n_lines, n_dropped, text`` after applying a bitmap (null: all lines stay)."""
    apply = F.pandas_udf(_apply, "n_lines long, n_dropped long, text string")
    return apply(F.coalesce(text, F.lit("")), keep_bits)


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """The documents, all columns, without their common lines; null texts become empty."""
    rows = T.join_to_rows(docs, line_bitmaps(docs, min_docs, min_chars))
    return T.replace_text(rows.select("row", kept_lines(F.col("row.text"), F.col("keep_bits")).alias("kept")), docs.columns, F.col("kept.text"))


def line_dedup(spark, folder: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of the rest."""
    docs = T.read_documents(spark, folder).select("doc_id", "text")
    rows = T.join_to_rows(docs, line_bitmaps(docs))
    kept = rows.select("row.doc_id", kept_lines(F.col("row.text"), F.col("keep_bits")).alias("kept"))
    return kept.select("doc_id", "kept.n_lines", "kept.n_dropped", F.sha2("kept.text", 256).alias("kept_sha256"))
