"""Prepare a corpus for training: filter, deduplicate and pack its documents.

Each stage takes the documents that the one before it kept, with all their
columns, and its result is written before the next one starts. The last stage
returns where the pieces of every remaining document lie in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.llm.line_dedup import drop_common_lines
from deskpulse.llm.near_duplicates import keep_one_of_each
from deskpulse.llm.packing import pack_documents
from deskpulse.llm.quality_rules import drop_failed
from deskpulse.llm.repeated_passages import drop_repeats
from deskpulse.llm.texts import read_documents
from deskpulse.llm.token_ids import vocabulary_file
from deskpulse.plans.storage import staged


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from hosts that mostly do."""
    return drop_failed(docs)


def dedupe_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that ten documents or more share."""
    return drop_common_lines(docs, min_docs=10)


def dedupe_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs, words=4, max_bits=4)


def dedupe_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop passages of over 50 words, or of 400 bytes or more, that occur more than once."""
    return drop_repeats(docs, length=400, words=51)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining texts into sequences of 2048 token ids."""
    return pack_documents(docs, vocabulary_file("byte_bpe_50k.json"), size=2048)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedupe_lines),
    ("near_duplicates", dedupe_documents),
    ("repeated_passages", dedupe_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take ``documents`` in ``folder`` through all stages."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"pipeline_{name}")
    return docs
