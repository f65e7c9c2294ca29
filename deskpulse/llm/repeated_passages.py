"""Remove long passages that occur more than once in a corpus.

A suffix array of all text would be many times its size. So only some suffixes
are sorted: those that start at anchors, which are the places where a short
piece of text has the smallest hash for some distance. Equal passages have
equal anchors, and every string of the wanted length holds at least one. An
anchor whose piece occurs nowhere else is dropped at once. For the others,
Spark sorts the text that follows them, and with the common prefixes of
neighbours this is an enhanced suffix array for the repeated parts only.

A stack scan turns the common prefixes into a tree of intervals: all places
that share so many bytes to the right. The places of an interval are then
compared to the left. Where what they share on both sides adds up to the wanted
length, that is a repeat, and all of its places are reported, not neighbours only.

Passages can also be measured in words. Every word is then replaced by a code of
a few bytes, and the same search runs over the codes, whatever blanks lie between.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm import texts as T
from deskpulse.plans.storage import staged

#: Bytes of an anchor's piece, and of text that is hashed at once.
PIECE, CHUNK = 50, 1 << 19
#: Bytes of a word's code.
CODE = 5
#: How many texts a task remembers, so as not to search copies of them again.
SEEN = 1 << 17
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)])


_UP = _DOWN = np.zeros(0, np.uint64)


def _sums(data: np.ndarray) -> np.ndarray:
    """Sums of the bytes before each place, every byte times a power for its place."""
    global _UP, _DOWN
    if len(_UP) < len(data) + 1:
        n = max(len(data) + 1, CHUNK + 4096)
        _UP, _DOWN = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
    sums = np.zeros(len(data) + 1, np.uint64)
    values = data.astype(np.uint64)
    values += np.uint64(1)
    values *= _UP[: len(data)]
    np.cumsum(values, out=sums[1:])
    return sums


def _mixed(sums: np.ndarray) -> np.ndarray:
    mixed = sums ^ (sums >> np.uint64(32))
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


def _piece_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the piece that starts at each byte."""
    total, n = _sums(data), len(data) - PIECE + 1
    return _mixed((total[PIECE:] - total[:n]) * _DOWN[:n])


def word_places(data: np.ndarray) -> np.ndarray:
    """Start and end of every word."""
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    return np.flatnonzero(blank[1:] != blank[:-1]).reshape(-1, 2)


def word_codes(data: np.ndarray) -> np.ndarray:
    """The codes of all words in a row."""
    places, hashes, first = word_places(data), [], 0
    while first < len(places):
        at = places[first, 0]
        last = max(int(np.searchsorted(places[:, 1], at + CHUNK, "right")), first + 1)
        start, end = (places[first:last] - at).T
        total = _sums(data[at : at + end[-1]])
        hashes.append(_mixed((total[end] - total[start]) * _DOWN[start]))
        first = last
    codes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    return np.ascontiguousarray(codes.view(np.uint8).reshape(-1, 8)[:, :CODE]).ravel()


def _windowed(best: np.ufunc, values: np.ndarray, width: int, fill: int) -> np.ndarray:
    """``best`` (minimum or maximum) of each run of ``width`` values, by its start."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, fill, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    head = best.accumulate(blocks, axis=1).ravel()
    tail = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(tail[:n], head[width - 1 : width - 1 + n])


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors: every string of ``length`` bytes holds one whole piece of theirs."""
    places, keys = [], []
    width = length - PIECE + 1
    for at in range(0, max(len(data) - length + 1, 0), CHUNK):
        hashes = _piece_hashes(data[at : at + CHUNK + length - 1])
        least = _windowed(np.minimum, hashes, width, 2**64 - 1)
        # smallest of some window: equal to the largest minimum of the windows it lies in
        padded = np.zeros(len(least) + 2 * (width - 1), np.uint64)
        padded[width - 1 : width - 1 + len(least)] = least
        chosen = np.flatnonzero(_windowed(np.maximum, padded, width, 0) == hashes)
        places.append(chosen + at)
        keys.append(hashes[chosen])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    if len(places) == 1:
        return places[0], keys[0]
    place, first = np.unique(np.concatenate(places), return_index=True)
    return place, np.concatenate(keys)[first]


def _thin_runs(place: np.ndarray, key: np.ndarray, length: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Which anchors to keep, and the spans of texts that repeat themselves at short distance.

    A piece that overlaps with itself over a long run, as in a line of equal
    characters, has an anchor in each repetition. Such a run is a repeat by
    itself; towards other texts, the anchors near its ends stand for all.
    """
    keep, spans = np.ones(len(place), bool), []
    joined = (np.diff(place) < PIECE) & (key[1:] == key[:-1]) if len(place) else np.zeros(0, bool)
    if joined.any():
        edges = np.flatnonzero(np.diff(np.r_[False, joined, False].astype(np.int8)))
        for a, b in edges.reshape(-1, 2):
            step = int((place[a + 1 : b + 1] - place[a:b]).max())
            start, end = int(place[a]), int(place[b]) + PIECE
            if end - start >= length + step:
                spans.append((start, end))
                inner = place[a : b + 1]
                keep[a : b + 1] = (inner < start + length + step) | (inner > end - length - step)
    return keep, spans


def _rows(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Binary values as rows of ``width`` bytes, and their lengths."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    lengths, out = np.diff(offsets), np.zeros((len(values), width), np.uint8)
    if len(values) and offsets[-1] > offsets[0]:
        out[np.arange(width) < lengths[:, None]] = np.frombuffer(values.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return out, lengths


def _common(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """How many bytes each two rows share from their start on."""
    differ = a != b
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])
    return np.minimum(first, np.minimum(n_a, n_b))


def _most(common: np.ndarray) -> np.ndarray:
    """For each place in a row, the larger of what it shares with the one before and the one after."""
    most = np.zeros(len(common) + 1, np.int64)
    most[:-1] = common
    np.maximum(most[1:], common, out=most[1:])
    return most


def intervals(common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The tree of intervals over sorted suffixes: shared bytes, first and last place.

    ``common`` has the bytes that neighbours share. Every interval is as wide
    as it can be for its number of shared bytes.
    """
    stack: list[tuple[int, int]] = []
    for i, value in enumerate([*common.tolist(), -1]):
        first = i
        while stack and stack[-1][0] > value:
            shared, first = stack.pop()
            yield shared, first, i
        if value >= 0 and (not stack or stack[-1][0] < value):
            stack.append((value, first))


def shared_reach(right: np.ndarray, n_right: np.ndarray, left: np.ndarray, n_left: np.ndarray, common: np.ndarray, length: int) -> np.ndarray:
    """For sorted places with one anchor: bytes to the left and right that lie in repeats of ``length``.

    ``common`` has what neighbours share to the right. Returns two columns,
    0 where a place has no repeat.
    """
    reach = np.zeros((len(right), 2), np.int64)
    # the lengths come last: of equal bytes, shorter texts go first
    by_left = np.argsort(np.c_[left, n_left.astype(">u4").view(np.uint8).reshape(-1, 4)].view(f"S{left.shape[1] + 4}").ravel())
    rank = np.argsort(by_left)
    a, b = by_left[:-1], by_left[1:]
    both = _common(left[a], left[b], n_left[a], n_left[b])
    # no interval gives a place more than this; once it has that, wider intervals can't change it
    bound = _most(both)[rank]
    unsettled = bound + _most(common) >= length
    for shared, first, last in intervals(common):
        if shared + left.shape[1] < length or not unsettled[first : last + 1].any():
            continue
        ranks = np.sort(rank[first : last + 1])
        members = by_left[ranks]
        # to the left, neighbours in that order share the most; two places share the least of what lies between them
        most = _most(np.minimum.reduceat(both[: ranks[-1]], ranks[:-1]))
        # where that is too little, the repeat can't grow to the left
        enough = most + shared >= length
        found, most = members[enough], most[enough]
        reach[found, 0] = np.maximum(reach[found, 0], most)
        reach[found, 1] = np.maximum(reach[found, 1], shared)
        unsettled[found] = reach[found, 0] < bound[found]
    return reach


_GROUP = ("measure", "key", "p", "q")


def _scan(batches: Iterator[pa.RecordBatch], lengths: list[int]) -> Iterator[pa.RecordBatch]:
    """Spans that repeat, from places sorted by measure, anchor, part and following text."""

    def spans(table: pa.Table) -> Iterator[pa.RecordBatch]:
        edges = np.searchsorted(table["measure"].to_numpy(), np.arange(len(lengths) + 1))
        for length, a, b in zip(lengths, edges, edges[1:]):
            if b > a:
                yield from spans_of(table.slice(a, b - a), length)

    def spans_of(table: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        column = lambda name: table[name].chunk(0) if table[name].num_chunks else pa.array([], table.schema.field(name).type)
        right, n_right = _rows(column("right"), length)
        left, n_left = _rows(column("left"), length - PIECE)
        group = np.stack([table[c].to_numpy() for c in _GROUP])
        new = (group[:, 1:] != group[:, :-1]).any(axis=0)
        common = _common(right[1:], right[:-1], n_right[1:], n_right[:-1])
        starts = np.r_[0, np.flatnonzero(new) + 1]
        sizes = np.diff(np.r_[starts, len(right)])
        reach = np.zeros((len(right), 2), np.int64)
        two = starts[sizes == 2]  # most anchors have two places: no tree to build
        both = _common(left[two], left[two + 1], n_left[two], n_left[two + 1])
        pair = np.stack([both, common[two]], axis=1) * (both + common[two] >= length)[:, None]
        reach[two], reach[two + 1] = pair, pair
        for a, n in zip(starts[sizes > 2], sizes[sizes > 2]):
            part = slice(a, a + n)
            reach[part] = shared_reach(right[part], n_right[part], left[part], n_left[part], common[a : a + n - 1], length)
        found = np.flatnonzero(reach[:, 1])
        place = table["place"].to_numpy()[found]
        kept = table.select(["text_a", "text_b", "measure"]).take(pa.array(found))
        kept = kept.append_column("start", pa.array(place - reach[found, 0])).append_column("end", pa.array(place + reach[found, 1]))
        yield from kept.to_batches()

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        group = np.stack([batch[c].to_numpy() for c in _GROUP])
        new = np.flatnonzero((group != group[:, -1:]).any(axis=0))
        cut = int(new[-1]) + 1 if len(new) else 0  # the last anchor may go on in the next batch
        if held and (cut or any(held[-1][c][-1].as_py() != batch[c][0].as_py() for c in _GROUP)):
            yield from spans(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        elif cut:
            yield from spans(pa.Table.from_batches([batch.slice(0, cut)]))
        held.append(batch.slice(cut))
    if held:
        yield from spans(pa.Table.from_batches(held))


def repeated_spans(docs: DataFrame, length: int = 400, group_rows: int = 8192, words: int | None = None) -> DataFrame:
    """Where the texts repeat: ``text_a, text_b, copies, spans``, keyed by two hashes of the text.

    ``spans`` are the places ``start, end`` of bytes (UTF-8) that lie in a
    string of ``length`` bytes which also starts elsewhere, in any text or the
    same one. They may overlap. ``copies`` counts the rows with that text;
    where there are several, all of it repeats and ``spans`` need not say so.
    With ``words``, the same pass over the texts also finds passages of so many
    words, as ``word_spans``, whose places are those in the codes of the words.
    Anchors with more than ``group_rows`` places are split into parts of that
    size, and every two parts are compared in a task of their own.
    """
    measures = [(length, np.asarray)] if words is None else [(length, np.asarray), (CODE * words, word_codes)]
    texts = _named(docs)
    schema = "text_a long, text_b long, measure int, key long, place long, end long"
    names = ["text_a", "text_b", "measure", "key", "place", "end"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each anchor, with 0 as its end, and one for each run that repeats itself."""
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            rows, of, keys, places, ends = [], [], [], [], []
            for i, (text, *name) in enumerate(zip(batch["text"], batch["text_a"].to_pylist(), batch["text_b"].to_pylist())):
                if tuple(name) in seen:
                    continue
                if len(seen) < SEEN:
                    seen.add(tuple(name))
                whole = np.frombuffer(text.as_buffer() or b"", np.uint8)
                for measure, (size, code) in enumerate(measures):
                    data = code(whole)
                    if len(data) >= size:
                        place, key = anchors(data, size)
                        keep, spans = _thin_runs(place, key, size)
                        rows.append(np.full(int(keep.sum()) + len(spans), i))
                        of.append(np.full(len(rows[-1]), measure, np.int32))
                        keys.append(np.r_[key[keep].view(np.int64), np.full(len(spans), name[0], np.int64)])
                        places.append(np.r_[place[keep], np.array([a for a, _ in spans], np.int64)])
                        ends.append(np.r_[np.zeros(keep.sum(), np.int64), np.array([b for _, b in spans], np.int64)])
            if rows:
                both = batch.select(["text_a", "text_b"]).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([*both.columns, *(pa.array(np.concatenate(c)) for c in (of, keys, places, ends))], names)

    # All rows of an anchor move once, to one place: there copies of a text fall together, and anchors with one place are dropped.
    anchor = ["measure", "key", "end"]
    once = texts.select("text_a", "text_b", "text").mapInArrow(find, schema).repartition(*anchor).distinct()
    counted = once.withColumn("count", F.count("*").over(Window.partitionBy(*anchor)))
    found = staged(counted.filter("count > 1 or end > 0"), "anchors")
    parts = F.ceil(F.col("count") / group_rows).cast("int").alias("parts")
    marks = found.filter("end = 0").select("text_a", "text_b", F.struct("measure", "key", "place", parts).alias("mark"))
    wanted = marks.groupBy("text_a", "text_b").agg(F.collect_list("mark").alias("marks"))
    copies = texts.groupBy("text_a", "text_b").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"))
    chosen = wanted.join(copies.withColumnRenamed("doc_id", "first_id"), ["text_a", "text_b"])
    # compared after the join and not in its key: so the texts move as they do for other joins by their hashes, and Spark can move them once for all
    is_first = F.coalesce(F.col("doc_id") <= F.col("first_id"), F.col("first_id").isNull())
    one = texts.join(chosen, ["text_a", "text_b"]).filter(is_first).select("text_a", "text_b", "text", "marks")
    context = "text_a long, text_b long, measure int, key long, place long, parts int, right binary, left binary"

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch["text"]):
                marks = batch["marks"][i].values
                of, places = marks.field("measure").to_numpy(), marks.field("place").to_numpy()
                for measure in np.unique(of):
                    size, code = measures[measure]
                    whole, chosen = code(np.frombuffer(text.as_buffer() or b"", np.uint8)).tobytes(), pa.array(of == measure)
                    at = places[of == measure].tolist()
                    right = [whole[p : p + size] for p in at]
                    left = [whole[max(p - size + PIECE, 0) : p][::-1] for p in at]
                    both = batch.select(["text_a", "text_b"]).take(pa.array([i] * len(at), pa.int64()))
                    columns = [*both.columns, *(marks.field(c).filter(chosen) for c in ("measure", "key", "place", "parts")), pa.array(right, pa.binary()), pa.array(left, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, context.replace(",", "").split()[::2])

    own = F.pmod(F.hash("text_a", "place"), F.col("parts"))
    places = one.mapInArrow(around, context).select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    places = places.select("text_a", "text_b", "measure", "key", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "place", "right", "left")
    ordered = places.repartition(*_GROUP).sortWithinPartitions(*_GROUP, "right")
    lengths = [size for size, _ in measures]
    repeats = ordered.mapInArrow(lambda it: _scan(it, lengths), "text_a long, text_b long, measure int, start long, end long")
    alone = found.filter("end > 0").select("text_a", "text_b", "measure", F.col("place").alias("start"), "end")
    lists = [F.collect_list(F.when(F.col("measure") == i, F.struct("start", "end"))).alias(name) for i, name in zip(range(len(measures)), ("spans", "word_spans"))]
    spans = repeats.union(alone).groupBy("text_a", "text_b").agg(*lists)
    return copies.drop("doc_id").join(spans, ["text_a", "text_b"], "left").filter("copies > 1 or spans is not null")


def _named(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` (null: empty) and two hashes of the text, which together name it."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_a"), F.xxhash64(text, F.lit(1)).alias("text_b"))


def merged(spans: list[dict] | None, copies: int | None, size: int, length: int) -> list[tuple[int, int]]:
    """The spans of one text in order, without overlaps."""
    if (copies or 0) > 1 and size >= length:
        return [(0, size)]
    out: list[tuple[int, int]] = []
    for a, b in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    ends = [0, *(b for _, b in spans)]
    starts = [*(a for a, _ in spans), len(data)]
    return b"".join(data[b:a] for b, a in zip(ends, starts))


def whole_characters(data: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans less the bytes of characters (UTF-8) that they cut."""
    inside = lambda i: i < len(data) and data[i] & 0xC0 == 0x80
    out = []
    for a, b in spans:
        while a < b and inside(a):
            a += 1
        while b > a and inside(b):
            b -= 1
        if a < b:
            out.append((a, b))
    return out


def word_spans(data: bytes, spans: list[dict] | None, copies: int | None, words: int) -> list[dict]:
    """Spans of codes as spans of the text, from the first word's start to the last one's end."""
    if spans is None and (copies or 0) < 2:
        return []
    places = word_places(np.frombuffer(data, np.uint8))
    found = ((-(-a // CODE), b // CODE) for a, b in merged(spans, copies, CODE * len(places), CODE * words))
    return [{"start": int(places[a, 0]), "end": int(places[b - 1, 1])} for a, b in found]


def text_left(data: bytes, gone: list[tuple[int, int]], coded: list[dict] | None, copies: int | None, words: int) -> str:
    """A text without the spans ``gone``, except characters that they cut, and without repeated passages of ``words`` words."""
    both = [{"start": a, "end": b} for a, b in whole_characters(data, gone)] + word_spans(data, coded, copies, words)
    return without(data, merged(both, 0, len(data), 0)).decode()


def _with_spans(docs: DataFrame, length: int, words: int) -> DataFrame:
    """``row`` of every document beside what :func:`repeated_spans` finds for its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("text_a"), F.xxhash64(text, F.lit(1)).alias("text_b"))
    return rows.join(repeated_spans(docs, length, words=words), ["text_a", "text_b"], "left").drop("text_a", "text_b")


def drop_repeats(docs: DataFrame, length: int = 400, words: int = 51) -> DataFrame:
    """The documents, all columns, without passages of ``length`` bytes or ``words`` words that repeat.

    Either is enough: short words fill few bytes, and some scripts have no
    blanks between words. Characters stay whole, null texts become empty.
    """

    @F.pandas_udf("string")
    def kept(texts: pd.Series, copies: pd.Series, spans: pd.Series, coded: pd.Series) -> pd.Series:
        out = []
        for text, n, own, of_words in zip(texts, copies.fillna(0), spans, coded):
            data = (text or "").encode()
            out.append(text_left(data, merged(own, n, len(data), length), of_words, n, words))
        return pd.Series(out, dtype=object)

    rows = _with_spans(docs, length, words).select("row", kept("row.text", "copies", "spans", "word_spans").alias("kept"))
    return T.replace_text(rows, docs.columns, F.col("kept"))


def repeated_passages(spark: SparkSession, folder: str, length: int = 400, words: int = 51) -> DataFrame:
    """How much of each document repeats, the rest, and a digest of the rest.

    The counts, the digest and ``kept_text`` are about repeats of ``length``
    bytes; characters of which only a part repeats show as U+FFFD. ``text``,
    which can replace the document's own, has such characters whole and also
    lacks repeated passages of ``words`` words, as in :func:`drop_repeats`.
    """

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string, text string")
    def digest(texts: pd.Series, copies: pd.Series, spans: pd.Series, coded: pd.Series) -> pd.DataFrame:
        out = []
        for text, n, own, of_words in zip(texts, copies.fillna(0), spans, coded):
            data = text.encode()
            gone = merged(own, n, len(data), length)
            rest = without(data, gone)
            out.append((len(data), sum(b - a for a, b in gone), len(gone), hashlib.sha256(rest).hexdigest(), rest.decode(errors="replace"), text_left(data, gone, of_words, n, words)))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text", "text"])

    docs = T.read_documents(spark, folder).select("doc_id", "text")
    rows = _named(docs).join(repeated_spans(docs, length, words=words), ["text_a", "text_b"], "left")
    return rows.select("doc_id", digest("text", "copies", "spans", "word_spans").alias("d")).select("doc_id", "d.*")
