"""What the corpus operators share: reading, keys and text rules.

A document is a row with a ``doc_id`` and a ``text``. Operators that bring a
result back to the documents join on both, the text by its hash, so that
rows which repeat an id with another text keep results of their own, and
rows that repeat both get the same result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The bytes 0x09-0x0D and 0x20.
BLANKS = "\t\n\x0b\x0c\r "


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def keyed(docs: DataFrame) -> DataFrame:
    """The rows as one struct ``row`` beside their key ``doc_id, text_hash``.

    The struct keeps columns of any name out of the operators' way.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"))


def join_to_rows(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``row`` of every document with the columns ``found`` has for its key, or nulls."""
    rows, found = keyed(docs).alias("r"), found.alias("f")
    same = F.col("r.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("r.text_hash") == F.col("f.text_hash"))
    rest = [F.col(f"f.{c}") for c in found.columns if c not in ("doc_id", "text_hash")]
    return rows.join(found, same, "left").select("r.row", *rest)


def replace_text(rows: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The documents in ``row`` with another text, and ``n_chars`` to match where they have it."""
    new = {"text": text.alias("text"), "n_chars": F.length(text).cast("int").alias("n_chars")}
    return rows.select(*(new.get(c, F.col("row").getField(c).alias(c)) for c in columns))
