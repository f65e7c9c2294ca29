"""Find the words of a corpus that are spelling variants of a much more frequent one.

Two words are near if one character inserted, deleted or replaced makes one the
other. That shows in what they share at both ends: the common prefix and the
common suffix together reach the longer length less one.

Words are compared in dense tiles. A tile of words is a matrix with a code point
in each cell, padded to equal width, and two tiles give the shared prefix and
suffix of all their pairs at once, column by column. Only tiles that can hold
near words meet: a single edit leaves the first or the last half of a word as it
was, so every word stands in one block for each half. Blocks of very many words
are split into parts, and every two parts are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm import texts as T
from deskpulse.plans.storage import staged

#: Runs of Latin letters, with diacritics (U+00C0 to U+00FF).
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Most words of a tile, and most cells.
TILE, CELLS = 512, 1 << 22


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: every run of letters in the texts, with A-Z in lower case; repeats included."""
    runs = F.regexp_extract_all(T.lower_ascii(F.col("text")), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many characters each word of tile ``a`` shares with each of ``b`` from the start on.

    Tiles hold code points; the rest of a row is padded, with another value in each tile.
    """
    same, shared = np.ones((len(a), len(b)), bool), np.zeros((len(a), len(b)), np.int32)
    for x, y in zip(a.T, b.T):
        same &= x[:, None] == y
        if not same.any():
            break
        shared += same
    return shared


def _tile(words: list[str], width: int, pad: int) -> np.ndarray:
    codes = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)
    codes = np.where(np.arange(width) < np.array([len(w) for w in words])[:, None], codes, pad)
    return codes.astype(np.uint16) if codes.max() < 1 << 16 else codes


def near_in_tiles(a: list[str], b: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every two words of ``a`` and ``b``: whether they are near, and the length of their common prefix."""
    width = max(map(len, a + b))
    prefix = shared_ends(_tile(a, width, 0), _tile(b, width, 1))
    suffix = shared_ends(_tile([w[::-1] for w in a], width, 0), _tile([w[::-1] for w in b], width, 1))
    n_a, n_b = np.array([len(w) for w in a])[:, None], np.array([len(w) for w in b])
    return (prefix + suffix >= np.maximum(n_a, n_b) - 1) & (np.abs(n_a - n_b) <= 1), prefix


def _compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Near words among rows in order of their blocks, all rows of a block included."""
    words, counts, sides = table["word"].to_pylist(), table["n"].to_numpy(), table["last"].to_numpy()
    short, own, split = table["short"].to_numpy(), table["own"].to_numpy(), table["p"].to_numpy() != table["q"].to_numpy()
    block = np.stack([table[c].to_numpy() for c in ("short", "key", "p", "q")])
    block = np.cumsum(np.r_[False, (block[:, 1:] != block[:, :-1]).any(axis=0)])
    rows = max(1, min(TILE, CELLS // max(map(len, words))))
    names, longer = np.array(words, object), np.array([len(w) for w in words]) > short
    for i in range(0, len(words), rows):
        for j in range(i, len(words), rows):
            one, two = slice(i, i + rows), slice(j, j + rows)
            if j > i and block[j] != block[min(i + rows, len(words)) - 1]:
                break
            near, prefix = near_in_tiles(words[one], words[two])
            # two longer words meet in another block, where both are the shorter ones
            near &= (block[one, None] == block[two]) & ~(longer[one, None] & longer[two])
            # parts meet each other here and themselves elsewhere
            near &= ~split[one, None] | (own[one, None] != own[two])
            # what shares both halves is found by the first
            near &= ~sides[one, None] | (prefix < short[one, None] // 2)
            a, b = np.nonzero(near if j > i else np.triu(near, 1))
            a, b = a + i, b + j
            if len(a):
                a, b = np.r_[a, b], np.r_[b, a]
                columns = [pa.array(names[a], pa.string()), pa.array(names[b], pa.string()), pa.array(counts[b])]
                yield pa.RecordBatch.from_arrays(columns, ["word", "near", "near_n"])


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_compare`` for batches in order of their blocks, which may go on from one batch to the next."""
    held: list[pa.RecordBatch] = []
    names = ("short", "key", "p", "q")
    for batch in batches:
        if not batch.num_rows:
            continue
        block = np.stack([batch[c].to_numpy() for c in names])
        new = np.flatnonzero((block != block[:, -1:]).any(axis=0))
        cut = int(new[-1]) + 1 if len(new) else 0
        if held and (cut or any(held[-1][c][-1].as_py() != batch[c][0].as_py() for c in names)):
            yield from _compare(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        elif cut:
            yield from _compare(pa.Table.from_batches([batch.slice(0, cut)]))
        held.append(batch.slice(cut))
    if held:
        yield from _compare(pa.Table.from_batches(held))


def near_words(words: DataFrame, part_words: int = 8192) -> DataFrame:
    """``word, near, near_n``: every two near words of a table ``word, n`` of distinct words, in both orders.

    Blocks of over ``part_words`` words are split into parts of about that size.
    """
    # the shorter of two near words has the length of this one, or one less
    short = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("short")
    halves = words.select("word", "n", short).filter("short > 0").select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("last"))
    half = F.when(F.col("last"), F.expr("right(word, short - short div 2)")).otherwise(F.expr("left(word, short div 2)"))
    placed = halves.withColumn("key", F.xxhash64("last", half))
    crowds = placed.groupBy("short", "key").count().filter("count > 1")
    parts = crowds.select("short", "key", F.ceil(F.col("count") / part_words).cast("int").alias("parts"))
    placed = placed.join(parts, ["short", "key"]).withColumn("own", F.pmod(F.hash("word"), F.col("parts")))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.select("short", "key", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "own", "last", "word", "n")
    ordered = placed.repartition("short", "key", "p", "q").sortWithinPartitions("short", "key", "p", "q")
    return ordered.mapInArrow(_whole_blocks, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: where the forms of forms end.

    Every round doubles how many forms a word has followed, and a form is
    always more frequent than the word, so the rounds end.
    """
    links = staged(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = links.join(further, "root", "left")
        links = staged(joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        if not links.filter("moved").limit(1).count():
            return links.select("word", "root")
        links = links.select("word", "root")


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The distinct words of a table with a row for each occurrence, and what each is a variant of.

    Takes part what has ``min_length`` characters and occurs ``min_count``
    times; null words don't. A word's ``form`` is its most frequent near word
    (ties: the first in code-point order) if that occurs ``ratio`` times as
    often, or else null. ``root`` is where its form, the form of that, and so
    on end: the word itself if it has none. Returns ``word, form, root, n,
    n_near, form_n``, with the occurrences of word and form and the number of
    near words. An empty table gives no rows.
    """
    counts = words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counts = staged(counts.filter(F.col("n") >= min_count), "frequent_words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    found = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.less") >= ratio * F.col("n")
    judged = staged(
        counts.join(found, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        ),
        "word_forms",
    )
    rooted = judged.join(_roots(judged.filter("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
