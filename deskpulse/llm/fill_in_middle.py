"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two random word borders, and the middle part moves to the end.
Marks show what is what, in one of two orders:

* ``psm``: prefix, suffix, middle;
* ``spm``: suffix, prefix, middle.

``regexp_count`` counts the units of a text, a word with the blanks before it
each. From the two drawn places every row gets a pattern of its own, whose
counted quantifiers take so many units at once, so one match cuts the text and
puts it together again. The quantifiers are possessive: they take each unit once
and never go back, which keeps the match of a very long text short and flat.

All draws are hashes of the document's id and a seed, so a repeated run, or a
retried task, cuts every text at the same places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import texts as T

#: A word with the blanks before it, or the blanks that end a text.
UNIT = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")


def rearrange(docs: DataFrame, seed: int = 42, share: int = 50, spm_share: int = 80) -> DataFrame:
    """The documents with ``n``, ``form`` and ``output`` for each text, in a struct ``fim``; other columns in ``row``.

    ``share`` percent of the texts are rearranged, ``spm_share`` percent of
    those as ``spm`` and the rest as ``psm``. Texts that are null or empty, or
    that hold a mark themselves, stay ``plain``. ``n`` counts the units. Rows
    without id draw as if their id were empty; rows that repeat an id draw alike.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    rows = docs.select(
        F.struct("*").alias("row"),
        text.alias("text"),
        F.regexp_count(text, F.lit(UNIT)).cast("long").alias("n"),
        F.array(*map(draw, range(4))).alias("h"),
    )
    marked = F.lit(False)
    for mark in MARKS:
        marked = marked | F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | marked | (F.col("h")[2] % 100 >= share)
    cut, end = (F.col("h")[i] % (F.col("n") + 1) for i in range(2))
    rows = rows.select(
        "row",
        "text",
        "n",
        F.when(plain, "plain").when(F.col("h")[3] % 100 < spm_share, "spm").otherwise("psm").alias("form"),
        F.least(cut, end).alias("first"),
        F.abs(cut - end).alias("units"),
    )
    counted = lambda n: F.concat(F.lit(f"({UNIT}{{"), n.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"(?s)\A"), counted(F.col("first")), counted(F.col("units")), F.lit("(.*+)"))
    order = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    return rows.select("row", F.struct("n", "form", output.alias("output")).alias("fim"))


def parts(output: Column, form: Column) -> Column:
    """``prefix, middle, suffix`` of a rearranged text; all null where it is plain."""
    cut = F.when(form != "plain", F.split(output, "<[PSM]>", -1))
    spm = form == "spm"
    return F.struct(
        F.when(spm, cut[2]).otherwise(cut[1]).alias("prefix"),
        cut[3].alias("middle"),
        F.when(spm, cut[1]).otherwise(cut[2]).alias("suffix"),
    )


def restore(output: Column, form: Column) -> Column:
    """The text as it was before it was rearranged."""
    part = parts(output, form)
    return F.when(form == "plain", output).otherwise(F.concat(part["prefix"], part["middle"], part["suffix"]))


def with_middles_last(docs: DataFrame, seed: int = 42, share: int = 50, spm_share: int = 80) -> DataFrame:
    """The documents, all columns, with rearranged texts; null texts become empty."""
    return T.replace_text(rearrange(docs, seed, share, spm_share), docs.columns, F.col("fim.output"))


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """How each document was rearranged, and digests of the result and of the text rebuilt from it."""
    output, form = F.col("fim.output"), F.col("fim.form")
    done = rearrange(T.read_documents(spark, folder).select("doc_id", "text"))
    part = parts(output, form)
    return done.select(
        "row.doc_id",
        "fim.n",
        "fim.form",
        F.length(part["prefix"]).cast("long").alias("prefix_chars"),
        F.length(part["middle"]).cast("long").alias("middle_chars"),
        F.sha2(F.encode(output, "UTF-8"), 256).alias("output_sha256"),
        F.sha2(F.encode(restore(output, form), "UTF-8"), 256).alias("restored_sha256"),
    )
