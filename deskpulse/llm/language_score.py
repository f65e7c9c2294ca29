"""Score texts by a byte-level language model: prediction by partial matching.

The model is a trie of byte contexts. A byte is looked up after its longest
known context. If it never followed there, the model escapes to the context one
byte shorter, and so on; below the empty context all bytes are equally likely.
A byte that followed a longer context can't be the one that escaped from it, so
the shorter contexts leave it out. A context in which ``q`` different bytes
followed ``t`` times escapes with probability ``q / 2t``.

A context stops at the start of its word, so a word costs the same
wherever it stands in texts of one kind. That makes the work grow with the distinct words: Spark
counts the words of the corpus, the trie is counted from that table, every
word is coded once, and the documents add up the costs of their words.

Every context counts, however rare, so the trie grows with the corpus and is
never in one place. It is cut by the last three bytes of the contexts: whatever
the cost of a byte depends on has the same ending, but for the contexts of up to
two bytes, whose number has a bound and which go to every worker. A fixed number
of the bytes that most words need, and of the most frequent words, also go to every
worker with their costs; the rest, which has no hot keys, meets its costs in a join.

A text also adapts to itself: a word it has used before gets likelier with each
use. The trie's probability then counts as a number of words seen in advance,
one of ``OWN``. Of the learned and the adapted codes, the text takes the average
probability.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import texts as T
from deskpulse.plans.storage import discard, staged

#: Bytes of the longest context; with their number they fit in 64 bits.
DEPTH = 5
#: Bytes of the contexts that every worker has.
SHORT = 2
#: How many of a text's words weigh as much as what was learned: in texts that repeat themselves, and in others.
OWN = (100.0, 1600.0)
#: Texts that a task holds as counted words at once.
TEXTS = 512
_END = b""  # the token that ends every text; no word is empty


def tokens(text: str | None) -> list[bytes]:
    """The words in lower case (A-Z only), then the end token."""
    return [*(text or "").encode().lower().split(), _END]


def _contexts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte to code: its word's place, the byte, and the numbers of its contexts.

    Every word is coded as its bytes and a blank, after a blank. Column ``k``
    numbers the context of ``k`` bytes, 0 where the word hasn't as many; the
    top byte of a number is ``k + 1``.
    """
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint64)
    sizes = np.array([len(w) + 1 for w in words])
    inside = np.arange(1, len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)  # bytes before, the blank included
    context = np.zeros((len(data) - 1, DEPTH + 1), np.uint64)
    so_far = np.zeros(len(data) - 1, np.uint64)
    for k in range(DEPTH + 1):
        if k:
            so_far[k - 1 :] += data[: max(len(data) - k, 0)] << np.uint64(8 * (k - 1))
        context[:, k] = np.where(inside >= k, so_far + np.uint64((k + 1) << 56), 0)
    return np.repeat(np.arange(len(words)), sizes), data[1:].astype(np.int64), context


def repeat_gain(log_expected: np.ndarray, times: np.ndarray) -> np.ndarray:
    """log10 of what ``times`` uses gain over as many first uses.

    With ``expected`` uses in advance, given as log10 since it may be tiny,
    that is the sum of log10(1 + j / expected) for 0 < j < times.
    """
    expected = 10.0**log_expected

    def log_gamma(x):  # Stirling's series, from 8 on
        z = x + 8
        below = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5) * (x + 6) * (x + 7)
        return (z - 0.5) * np.log(z) - z + 1 / (12 * z) - 1 / (360 * z * z * z) - np.log(below)

    return (log_gamma(expected + times) - log_gamma(expected + 1)) / float(np.log(10)) - (times - 1) * log_expected


class Trie:
    """Counts of bytes after contexts."""

    def __init__(self, context: np.ndarray, byte: np.ndarray, count: np.ndarray):
        """A row for each context and byte that followed it; contexts are numbered as in ``_contexts``."""
        order = np.lexsort((byte, context))
        context, byte, count = context[order], byte[order], count[order].astype(float)
        self.context, first = np.unique(context, return_index=True)
        self.total = np.add.reduceat(count, first) if len(count) else count
        self.kinds = np.diff(np.r_[first, len(context)]).astype(float)
        node = np.repeat(np.arange(len(first)), self.kinds.astype(int))
        self.follower, self.count = node * 256 + byte.astype(np.int64), count
        # how often the followers of each context followed the one a byte shorter
        length = (self.context >> np.uint64(56)).astype(np.int64) - 1
        shorter = np.zeros_like(self.context)
        for k in range(1, DEPTH + 1):
            shorter[length == k] = _cut(self.context[length == k], k - 1)
        above = np.minimum(np.searchsorted(self.context, shorter), max(len(first) - 1, 0))
        again = self.count[self._find(above[node] * 256 + byte.astype(np.int64))] if len(count) else count
        self.excluded = np.bincount(node, again, len(first))

    def _find(self, follower: np.ndarray) -> np.ndarray:
        return np.minimum(np.searchsorted(self.follower, follower), max(len(self.follower) - 1, 0))

    def log10(self, word: np.ndarray, byte: np.ndarray, context: np.ndarray) -> np.ndarray:
        """The log10 probability of each word and the blank after it, from what ``_contexts`` gives for them."""
        p, escaped = np.ones(len(word)), np.ones(len(word), bool)
        left_out, kinds_out = np.zeros(len(word)), np.zeros(len(word))
        for k in range(DEPTH, -1, -1) if len(self.context) else ():
            node = np.minimum(np.searchsorted(self.context, context[:, k]), len(self.context) - 1)
            rows = np.flatnonzero(escaped & (self.context[node] == context[:, k]))
            node = node[rows]
            follower = node * 256 + byte[rows]
            at = self._find(follower)
            n = np.where(self.follower[at] == follower, self.count[at], 0)
            total, kinds = self.total[node] - left_out[rows], self.kinds[node] - kinds_out[rows]
            part = np.where(n > 0, n - 0.5, kinds / 2)
            p[rows] *= np.divide(part, total, out=np.ones(len(rows)), where=kinds > 0)  # nothing left: escapes for sure
            escaped[rows] = n == 0
            left_out[rows], kinds_out[rows] = self.excluded[node], self.kinds[node]
        p[escaped] /= 256 - kinds_out[escaped]
        return np.bincount(word, np.log10(p))


def _word_counts(docs: DataFrame) -> DataFrame:
    """``word, kind, c``: every token, and how often the texts of each kind have it (kind null: 0 times)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int | None, Counter] = defaultdict(Counter)

        def out() -> Iterator[pa.RecordBatch]:
            for kind, words in found.items():
                times = [0] * len(words) if kind is None else list(words.values())
                columns = [pa.array(list(words), pa.binary()), pa.array([kind] * len(words), pa.int32()), pa.array(times, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["word", "kind", "c"])
            found.clear()

        for batch in batches:
            for text, kind in zip(batch["text"], batch["kind"].to_pylist()):
                found[kind].update(tokens(text.as_py()))
                if sum(map(len, found.values())) > 500_000:
                    yield from out()
        yield from out()

    parts = docs.select("text", "kind").mapInArrow(count, "word binary, kind int, c long")
    return parts.groupBy("word", "kind").agg(F.sum("c").alias("c"))


def _added(keys: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of ``keys`` (two columns) in order, with the sum of their ``times``."""
    key, n = np.concatenate(keys), np.concatenate(times)
    order = np.lexsort(key.T[::-1])
    key, n = key[order], n[order]
    new = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1)])
    return key[new], np.add.reduceat(n, new)


def _cut(context: np.ndarray, depth: int) -> np.ndarray:
    """The numbers of the contexts' last ``depth`` bytes, 0 where they haven't as many."""
    last = context & np.uint64((1 << 8 * depth) - 1)
    return np.where(context >> np.uint64(56) > depth, last + np.uint64((depth + 1) << 56), np.uint64(0))


def _levels(context: np.ndarray, byte: np.ndarray, n: np.ndarray, depths: range) -> tuple[np.ndarray, np.ndarray]:
    """What followed the contexts of ``depths`` bytes, and how often (a column for each kind)."""
    keys, times = [], []
    for depth in depths:
        own = _cut(context, depth)
        keys.append(np.stack([own, byte.astype(np.uint64)], axis=1)[own > 0])
        times.append(n[own > 0])
    return _added(keys, times) if sum(map(len, times)) else (keys[0], times[0])


def _largest(table: DataFrame, column: str, most: int) -> Column:
    """Whether ``column`` is among the largest of the table: at most ``most`` rows, and not many fewer."""
    steps = table.filter(F.col(column) > 0).groupBy(F.floor(F.log2(column) * 16).alias("step"))
    least = None
    for step in steps.agg(F.count("*").alias("n"), F.min(column).alias("least")).orderBy(F.desc("step")).collect():
        most -= step.n
        if most < 0:
            break
        least = step.least
    return F.lit(False) if least is None else F.col(column) >= least


def _lists(of: np.ndarray, n: int, **columns: pa.Array) -> pa.ListArray:
    """``n`` lists of structs; ``of`` says in ascending order which list each struct belongs to."""
    ends = np.cumsum(np.bincount(of, minlength=n))
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.StructArray.from_arrays(list(columns.values()), list(columns)))


def _sums(of: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """``n`` rows with the sums of the rows of ``values`` that belong to each."""
    return np.stack([np.bincount(of, column, n) for column in values.T], axis=1)


def _matrix(table: pa.Table, names: list[str]) -> np.ndarray:
    return np.stack([table[c].to_numpy() for c in names], axis=1)


def byte_costs(words: DataFrame, kinds: int) -> DataFrame:
    """``context, byte, uses, cost0, cost1, ...`` over a table ``word, kind, c``.

    A row for each byte after the longest context it has in a word, with its
    log10 probability by the trie of each kind. ``uses`` counts its places in
    the rows of the table.
    """
    counts, costs = [f"n{i}" for i in range(kinds)], [f"cost{i}" for i in range(kinds)]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                word, byte, context = _contexts(batch["word"].to_pylist())
                kind, c = pc.fill_null(batch["kind"], 0).to_numpy()[word], batch["c"].to_numpy()[word]
                n = np.zeros((len(word), kinds + 1), np.int64)
                n[:, 0], n[np.arange(len(word)), kind + 1] = 1, c
                key, n = _added([np.stack([context.max(axis=1), byte.astype(np.uint64)], axis=1)], [n])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key[:, 0].view(np.int64), key[:, 1].astype(np.int32), *n.T)], ["context", "byte", "uses", *counts])

    longs = lambda names: ", ".join(f"{c} long" for c in names)
    sums = [F.sum(c).alias(c) for c in ("uses", *counts)]
    found = staged(words.mapInArrow(split, f"context long, byte int, {longs(['uses', *counts])}").groupBy("context", "byte").agg(*sums), "byte_counts")
    ending = lambda depth: F.when(
        F.shiftright("context", 56) > depth, F.col("context").bitwiseAND(F.lit((1 << 8 * depth) - 1)) + F.lit((depth + 1) << 56)
    ).otherwise(F.col("context"))
    table = found.groupBy(ending(SHORT).alias("context"), "byte").agg(*sums).toArrow()
    short = words.sparkSession.sparkContext.broadcast(
        _levels(table["context"].to_numpy().view(np.uint64), table["byte"].to_numpy(), _matrix(table, counts), range(SHORT + 1))
    )

    def code(table: pa.Table) -> Iterator[pa.RecordBatch]:
        """``table`` has all contexts that share their last bytes with one of its own."""
        context, byte = table["context"].to_numpy().view(np.uint64), table["byte"].to_numpy().astype(np.int64)
        every = np.stack([_cut(context, depth) for depth in range(DEPTH + 1)], axis=1)
        key, n = _levels(context, byte, _matrix(table, counts), range(SHORT + 1, DEPTH + 1))
        needed = np.isin(short.value[0][:, 0], np.unique(every[:, : SHORT + 1]))
        key, n = np.concatenate([short.value[0][needed], key]), np.concatenate([short.value[1][needed], n])
        for i, cost in enumerate(costs):
            there = n[:, i] > 0
            trie = Trie(key[there, 0], key[there, 1], n[there, i])
            table = table.append_column(cost, pa.array(trie.log10(np.arange(len(byte)), byte, every)))
        yield from table.select(["context", "byte", "uses", *costs]).to_batches(max_chunksize=1 << 16)

    def slices(batches: Iterator[pa.RecordBatch], rows: int = 1 << 18) -> Iterator[pa.RecordBatch]:
        held, size, enough = [], 0, rows
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= enough:
                table = pa.Table.from_batches(held)
                cut = int(np.searchsorted(table["ending"].to_numpy(), table["ending"][-1].as_py()))  # the last ending may go on
                if cut:
                    yield from code(table.slice(0, cut))
                held, size = table.slice(cut).to_batches(), size - cut
                enough = max(rows, 2 * size)
        if size:
            yield from code(pa.Table.from_batches(held))

    ordered = found.withColumn("ending", ending(SHORT + 1)).repartition("ending").sortWithinPartitions("ending")
    doubles = ", ".join(f"{c} double" for c in costs)
    coded = staged(ordered.mapInArrow(slices, f"context long, byte int, uses long, {doubles}"), "byte_costs")
    discard(found)
    return coded


def word_costs(counts: DataFrame, kinds: int, common_bytes: int = 1 << 17) -> DataFrame:
    """``word, c, cost0, cost1, ...``: the log10 probability of every word in a table ``word, kind, c`` by each kind's trie."""
    costs = [f"cost{i}" for i in range(kinds)]
    coded = byte_costs(counts, kinds)
    is_common = _largest(coded, "uses", common_bytes)
    table = coded.filter(is_common).sort("context", "byte").toArrow()
    contexts, node = np.unique(table["context"].to_numpy().view(np.uint64), return_inverse=True)
    common = counts.sparkSession.sparkContext.broadcast((contexts, node * 256 + table["byte"].to_numpy(), _matrix(table, costs)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sums for each word, and those of its bytes whose cost isn't at hand."""
        contexts, followers, values = common.value
        for batch in batches:
            if not batch.num_rows:
                continue
            word, byte, context = _contexts(batch["word"].to_pylist())
            longest, known = context.max(axis=1), np.zeros(len(word), bool)
            sums = np.zeros((batch.num_rows, kinds))
            if len(contexts):
                node = np.minimum(np.searchsorted(contexts, longest), len(contexts) - 1)
                at = np.minimum(np.searchsorted(followers, node * 256 + byte), len(followers) - 1)
                known = (contexts[node] == longest) & (followers[at] == node * 256 + byte)
                sums = _sums(word[known], values[at[known]], batch.num_rows)
            rare = _lists(word[~known], batch.num_rows, context=pa.array(longest[~known].view(np.int64)), byte=pa.array(byte[~known].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, sums.T), rare], ["word", "c", *costs, "rare"])

    words = counts.groupBy("word").agg(F.sum("c").alias("c"))
    doubles = ", ".join(f"{c} double" for c in costs)
    parts = staged(words.mapInArrow(add_up, f"word binary, c long, {doubles}, rare array<struct<context: long, byte: int>>"), "word_bytes")
    rest = parts.filter(F.size("rare") > 0).select("word", "c", *(F.col(c).alias(f"known_{c}") for c in costs), F.inline("rare"))
    rest = rest.join(coded.filter(~is_common), ["context", "byte"]).groupBy("word")
    rest = rest.agg(F.max("c").alias("c"), *((F.max(f"known_{c}") + F.sum(c)).alias(c) for c in costs))
    done = staged(parts.filter(F.size("rare") == 0).drop("rare").union(rest), "word_costs")
    discard(coded, parts)
    return done


def score(
    docs: DataFrame,
    learn: Column,
    kind: Column | None = None,
    max_kinds: int = 8,
    common_words: int = 1 << 18,
) -> DataFrame:
    """Score every text by a model that learns from the documents where ``learn`` is true.

    ``kind`` may name the kind of each document to learn from, such as its
    language. Each of the ``max_kinds - 1`` most frequent kinds then gets a trie
    of its own, and the others share one. The kind of a text to score isn't
    looked at: its probability is the sum over all kinds.

    Returns ``doc_id, text_hash, n_tokens, n_known, train_tokens, base_score,
    score``. ``score`` is the model's log10 probability of the text's tokens,
    ``base_score`` that of smoothed token frequencies, ``n_known`` counts
    tokens that were learned. A null text has only the end token. Every row
    comes back, rows that repeat id and text with equal results.
    """
    spark = docs.sparkSession
    named = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
        "text",
        F.coalesce(learn, F.lit(False)).alias("learn"),
        F.coalesce((F.lit("") if kind is None else kind).cast("string"), F.lit("")).alias("kind"),
    )
    frequent = named.filter("learn").groupBy("kind").count().orderBy(F.desc("count"), "kind").limit(max_kinds - 1).collect()
    total = named.filter("learn").count()
    sizes = [r["count"] for r in frequent]
    sizes = [n for n in [*sizes, total - sum(sizes)] if n] or [1]
    number = F.lit(len(sizes) - 1)
    for i, row in enumerate(frequent):
        number = F.when(F.col("kind") == row["kind"], i).otherwise(number)
    counts = staged(_word_counts(named.select("text", F.when(F.col("learn"), number).alias("kind"))), "word_counts")
    coded = word_costs(counts, len(sizes))
    discard(counts)
    sums = coded.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count_if(F.col("c") > 0).alias("v")).first()
    n, v = sums.n, sums.v
    costs = [f"cost{i}" for i in range(len(sizes))]
    again = [f"again{j}_{i}" for j in range(len(OWN)) for i in range(len(sizes))]
    summed = ["n_known", "base", *costs, *again]
    is_common = _largest(coded, "c", common_words)
    table = coded.filter(is_common).toArrow()
    places = {w: i for i, w in enumerate(table["word"].to_pylist())}
    values = np.stack([table[c].to_numpy().astype(float) for c in ("c", *costs)], axis=1)
    common = spark.sparkContext.broadcast((places, np.c_[np.log10((values[:, 0] + 1) / (n + v + 1)), values[:, 1:]]))
    doubles = ", ".join(f"{c} double" for c in summed)

    def gains(log_costs: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What each word gains by its repeated uses, a column for each of ``again``."""
        out, often = np.zeros((len(times), len(again))), times > 1
        out[often] = np.concatenate([repeat_gain(own + log_costs[often], times[often, None]) for own in np.log10(OWN)], axis=1)
        return out

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sums for each text, and its rare words."""
        places, values = common.value
        for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, b.num_rows, TEXTS)):
            found = [Counter(tokens(text.as_py())) for text in batch["text"]]
            of = np.repeat(np.arange(len(found)), [len(words) for words in found])
            times = np.fromiter(chain.from_iterable(words.values() for words in found), np.int64, len(of))
            at = np.fromiter(map(places.get, chain.from_iterable(found), repeat(-1)), np.int64, len(of))
            met, rare = at >= 0, at < 0
            own, k = values[at[met]], times[met]
            sums = _sums(of[met], np.c_[k, own * k[:, None], gains(own[:, 1:], k)], len(found))
            n_tokens = np.bincount(of, times, len(found))
            sums[:, -len(again) :] -= np.repeat([repeat_gain(own, n_tokens) for own in np.log10(OWN)], len(costs), axis=0).T
            words = pa.array(compress(chain.from_iterable(found), rare.tolist()), pa.binary())
            columns = [pa.array(n_tokens.astype(np.int64)), *map(pa.array, sums.T), _lists(of[rare], len(found), word=words, times=pa.array(times[rare]))]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns("text").columns, *columns], ["row", "doc_id", "text_hash", "n_tokens", *summed, "rare"])

    def add_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over the rare words of each text, which come together; a text may go on in the next batch."""
        for batch in batches:
            row, of = np.unique(batch["row"].to_numpy(), return_inverse=True)
            k, c = batch["times"].to_numpy(), batch["c"].to_numpy()
            own = _matrix(batch, costs)
            sums = _sums(of, np.c_[k * (c > 0), k * np.log10((c + 1) / (n + v + 1)), own * k[:, None], gains(own, k)], len(row))
            yield pa.RecordBatch.from_arrays([pa.array(row), *map(pa.array, sums.T)], ["row", *summed])

    rows = named.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text_hash", "text")
    schema = f"row long, doc_id long, text_hash long, n_tokens long, {doubles}, rare array<struct<word: binary, times: long>>"
    parts = staged(rows.mapInArrow(add_up, schema), "text_words")
    rare = parts.select("row", F.inline("rare")).join(coded.filter(~is_common), "word").select("row", "times", "c", *costs)
    met = rare.repartition("row").sortWithinPartitions("row").mapInArrow(add_rare, f"row long, {doubles}")
    once = ["doc_id", "text_hash", "n_tokens"]
    sums = parts.drop("rare").unionByName(met, allowMissingColumns=True).groupBy("row").agg(*(F.max(c).alias(c) for c in once), *(F.sum(c).alias(c) for c in summed))
    learned = [F.col(c) + float(np.log10(size / sum(sizes) / (1 + len(OWN)))) for c, size in zip(costs, sizes)]
    each = [*learned, *(c + F.col(a) for c, a in zip(learned * len(OWN), again))]
    best = F.array_max(F.array(*each))
    return sums.select(
        "doc_id",
        "text_hash",
        "n_tokens",
        F.col("n_known").cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        (best + F.log10(sum(F.pow(F.lit(10.0), e - best) for e in each))).alias("score"),
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a model of six sevenths of them; the rest are held out."""
    held_out = lambda name: F.coalesce(F.crc32(F.encode(name.cast("string"), "UTF-8")) % 7 == 2, F.lit(False))
    scored = score(T.read_documents(spark, folder), ~held_out(F.col("doc_id")), F.col("lang"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
