"""Token ids, packing, archives, language scores and vector search against plain versions."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import plain
import pyarrow.parquet as pq
import pytest
from plain import documents
from pyspark.sql import functions as F

from deskpulse.llm import language_score, nearest_vectors, packing, token_files, web_archives, word_bpe
from deskpulse.llm.token_ids import vocabulary_file


@pytest.fixture(scope="module", autouse=True)
def tokenizers_there():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")


@lru_cache
def library(name: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def ids_of(text: str | None) -> np.ndarray:
    ids = library("byte_bpe_50k.json").encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 0], "<u4")


def test_word_ids_and_decoded_text_match_the_library(spark, folder):
    tokenizer, want = library("word_bpe_49k.json"), Counter()
    for name, text in documents(folder):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want[name, len(ids), plain.sha(" ".join(map(str, ids))), plain.sha(tokenizer.decode(ids, skip_special_tokens=False))] += 1
    assert Counter(map(tuple, word_bpe.word_bpe_round_trip(spark, folder).collect())) == want


def test_word_ids_survive_a_column_round_trip(spark):
    vocabulary = vocabulary_file("word_bpe_49k.json")
    docs = spark.createDataFrame([("Reading  READS readers' 42",), (None,), ("",)], "text string")
    back = docs.select(word_bpe.decode(word_bpe.encode("text", vocabulary), vocabulary).alias("t")).collect()
    assert [r.t for r in back] == ["reading</w> reads</w> readers</w> '</w> 4</w> 2</w>", "", ""]


def test_token_files_hold_every_document_in_order(spark, folder):
    found = sorted(token_files.token_files(spark, folder).collect(), key=lambda r: r.start)
    ids = [(name, ids_of(text)) for name, text in documents(folder)]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter((name, len(i), zlib.crc32(i.tobytes())) for name, i in ids)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    known = [r.doc_id for r in found if r.doc_id is not None]
    assert known == sorted(known)


def test_token_files_stay_small(spark, odd_documents, tmp_path):
    path, vocabulary = f"file://{tmp_path}/ids", vocabulary_file("byte_bpe_50k.json")
    token_files.write_token_files(odd_documents.coalesce(1), path, vocabulary, file_ids=500)
    files = [token_files.unpack(f.read_bytes()) for f in (tmp_path / "ids").glob("part-*")]
    assert len(files) > 20 and all(len(ids) <= 500 or len(names) == 1 for _, names, _, ids in files)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    want = Counter((r.doc_id, zlib.crc32(ids_of(r.text).tobytes())) for r in odd_documents.select("doc_id", "text").collect())
    assert Counter((r.doc_id, r.ids_crc32) for r in found) == want
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    known = [r.doc_id for r in found if r.doc_id is not None]
    assert known == sorted(known)


@pytest.mark.parametrize("values", [[], [7], [-5, -5, 0, 1 << 40], list(range(1000)), sorted(np.random.default_rng(0).integers(0, 1 << 33, 2000).tolist())])
def test_elias_fano_returns_every_entry(values):
    packed = token_files.EliasFano(token_files.EliasFano.pack(np.array(values, np.int64)))
    assert packed.all().tolist() == values
    assert [packed[i] for i in range(len(values))] == values


def test_packing_places_every_piece_without_gaps(spark, folder):
    found, want = packing.packed_sequences(spark, folder).collect(), Counter()
    for name, text in documents(folder):
        ids = ids_of(text)
        first = len(ids) % 2048 or 2048
        edges = [0, *range(first, len(ids) + 1, 2048)]
        for i, (a, b) in enumerate(zip(edges, edges[1:])):
            want[name, i, a, b - a, zlib.crc32(ids[a:b].tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == want
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1].tolist()] and ends[-1] <= 2048
    total = sum(r.length for r in found)
    assert len(sequences) <= math.ceil(total / 2048) * 1.05 + 1


def test_plan_uses_every_piece_once_and_wastes_little():
    counts = np.zeros(2049, np.int64)
    lengths = np.random.default_rng(2).lognormal(5.5, 1, 50_000).astype(int).clip(1, 2048)
    np.add.at(counts, lengths, 1)
    used, plan = np.zeros_like(counts), packing.plan_sequences(counts, 2048)
    for parts, n in plan:
        assert sum(parts) <= 2048
        np.add.at(used, parts, n)
    assert (used == counts).all()
    assert sum(n for _, n in plan) <= math.ceil(lengths.sum() / 2048) * 1.002


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_archives_hold_every_page(spark, data_root, name):
    pages = pq.read_table(data_root / name / "pages.parquet", columns=["page_id", "html"]).to_pylist()
    data = [(p["page_id"], (p["html"] or "").encode()) for p in pages]
    first: dict[bytes, int] = {}
    for page, payload in data:
        if len(payload) >= 100 and page is not None:
            first[payload] = min(page, first.get(payload, page))
    want = Counter()
    for page, payload in data:
        refers = first.get(payload, page)
        refers = None if refers == page else refers
        want[page, len(payload), plain.sha(payload), "response" if refers is None else "revisit", refers] += 1
    assert Counter(map(tuple, web_archives.web_archives(spark, str(data_root / name)).collect())) == want


def test_records_are_whole_and_files_stay_small(spark, tmp_path):
    """Pages made up for the test: most are copies of one, and columns have names that the records use."""
    html = "<p>" + "x" * 200
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", html if i % 3 else f"{html}{i}", "d", 1) for i in range(60)], "page_id long, url string, html string, digest string, slice int")
    records = [r.record for r in web_archives.page_records(pages).collect()]
    again = [r for r in records if "WARC-Type: revisit" in r]
    assert len(again) == 39 and all("\r\nWARC-Refers-To: <urn:page:1>\r\n" in r and f"\r\nWARC-Profile: {web_archives.SAME_PAYLOAD}\r\n" in r for r in again)
    for name in ("WARC-Record-ID", "WARC-Date", "Content-Type", "Content-Length"):
        assert all(f"\r\n{name}: " in r.split("\r\n\r\n")[0] for r in records)
    web_archives.write_archives(web_archives.page_records(pages).coalesce(1), f"file://{tmp_path}/streams", 25)
    assert len(list((tmp_path / "streams").glob("part-*"))) == 3
    web_archives.normalise(spark, f"file://{tmp_path}/streams", f"file://{tmp_path}")
    assert sorted(r.page_id for r in web_archives.read_records(spark, f"file://{tmp_path}").collect()) == list(range(60))


def test_repeated_ids_count_once(spark):
    """Vectors made up for the test, in any order: id 0 asks, id 1 stands there twice."""
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.0]), (1, [9.0, 0.0]), (2, [2.0, 1.0]), (None, [5.0, 5.0])]
    for given in (rows, rows[::-1]):
        vectors = spark.createDataFrame([(*r, 7) for r in given], "vec_id long, embedding array<double>, score int")
        found = nearest_vectors.nearest(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
        assert [tuple(r) for r in found] == [(0, 1, 2, 2.0), (0, 2, 1, 0.5)]


def test_one_stream_archives_become_seekable(spark, tmp_path):
    """Records made up for the test, one holding what looks like a record end."""
    blocks = [b"", b"x\r\n\r\nWARC/1.1\r\n\r\n", os.urandom(200_000), b"last"]
    records = [b"WARC/1.1\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: %d\r\n\r\n" % (i, len(b)) + b for i, b in enumerate(blocks)]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc.gz").write_bytes(packer.compress(b"".join(r + b"\r\n\r\n" for r in records)) + packer.flush())
    index = web_archives.normalise(spark, f"file://{tmp_path}/in", f"file://{tmp_path}/out").collect()
    assert len(index) == len(records)
    for place in index:
        with open(place.file.removeprefix("file:"), "rb") as file:
            file.seek(place.offset)
            record = zlib.decompress(file.read(place.length), 31)
        assert record == records[int(place.record_id[10:-1])] + b"\r\n\r\n"


def test_trie_matches_plain_prediction():
    words = Counter("the then there this that hat that's a an anthem tent tenth the the those banana".split())
    of = {w.encode(): n for w, n in words.items()} | {b"": 9}
    context, byte, count = [], [], []
    for word, n in of.items():
        _, followers, contexts = language_score._contexts([word])
        for row, b in zip(contexts, followers):
            context += [c for c in row if c]
            byte += [b] * int((row > 0).sum())
            count += [n] * int((row > 0).sum())
    pairs = Counter()
    for c, b, n in zip(context, byte, count):
        pairs[int(c), int(b)] += n
    c, b = np.array(list(pairs), np.uint64).T
    trie = language_score.Trie(c, b.astype(np.int64), np.array(list(pairs.values())))
    slow = plain.Ppm(of, language_score.DEPTH)
    asked = [*of, b"thesis", b"ant", b"zebra", "ß".encode(), b"bananabanana"]
    assert trie.log10(*language_score._contexts(asked)) == pytest.approx([math.log10(slow.probability(w)) for w in asked])
    assert sum(10 ** trie.log10(*language_score._contexts([bytes([i]) for i in range(256) if i != 32] + [b""]))) <= 1


def test_rare_contexts_are_learned_in_a_large_corpus(spark):
    """Words made up for the test: one seen once beside 100,000 of others, and some never seen."""
    chance = np.random.default_rng(4)
    words = ["".join(chance.choice(list("abcdefgh"), n)) for n in chance.integers(1, 12, 400)]
    texts = [" ".join(chance.choice(words, 1000)) for _ in range(100)] + ["quixotry"]
    learned = Counter(w.encode() for t in texts for w in t.split()) | {b"": len(texts)}
    asked = ["quixotry", "quixotic", "abcquix", words[0], "zz"]
    rows = [(i, t, i < len(texts)) for i, t in enumerate([*texts, *asked])]
    scores = language_score.score(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.col("learn"))
    found = {r.doc_id - len(texts): r.score for r in scores.filter(F.col("doc_id") >= len(texts)).collect()}
    slow = plain.Ppm(learned, language_score.DEPTH)
    want = [plain.text_score([w.encode(), b""], [(1.0, slow)], language_score.OWN) for w in asked]
    assert [found[i] for i in range(len(asked))] == pytest.approx(want, abs=1e-6)


def test_whole_texts_match_plain_prediction(spark):
    """Texts made up for the test, in two languages; some repeat their own words, two rows are the same."""
    english = ["the then there the THE this", "that hat that's a an anthem", "the hat then"]
    german = ["der die das dann den denn", "banana der banana die"]
    asked = ["the hat there", "den den den zebra zebra zebra", "", None, "banana " * 40, "banana " * 40]
    rows = [(i, t, "en" if i < 3 else "de", True) for i, t in enumerate(english + german)] + [(9 + min(i, 4), t, "de", False) for i, t in enumerate(asked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, learn boolean")
    found = language_score.score(docs, F.col("learn"), F.col("lang"), common_words=3).collect()
    kinds = [(len(texts) / 5, plain.Ppm(Counter(w for t in texts for w in language_score.tokens(t)), language_score.DEPTH)) for texts in (english, german)]
    want = [(name, plain.text_score(language_score.tokens(text), kinds, language_score.OWN)) for name, text, *_ in rows]
    got = sorted((r.doc_id, r.score) for r in found)
    assert [name for name, _ in got] == [name for name, _ in sorted(want)]
    assert [score for _, score in got] == pytest.approx([score for _, score in sorted(want)], abs=1e-6)


@pytest.mark.parametrize("common_bytes", [0, 50, 1 << 17])
def test_word_costs_match_plain_prediction(spark, common_bytes):
    """Two kinds of words made up for the test, and words of neither."""
    kinds = [Counter("the then there this that hat that's a an anthem".split()), Counter("der die das dann den denn bananabanana".split())]
    rows = [(w.encode(), i, n) for i, words in enumerate(kinds) for w, n in words.items()] + [(w, None, 0) for w in (b"thesis", b"zebra", b"a", b"")]
    found = language_score.word_costs(spark.createDataFrame(rows, "word binary, kind int, c long"), 2, common_bytes).collect()
    assert {bytes(r.word): r.c for r in found} == {w: sum(words[w.decode()] for words in kinds) for w, _, _ in rows}
    for i, words in enumerate(kinds):
        slow = plain.Ppm({w.encode(): n for w, n in words.items()}, language_score.DEPTH)
        assert [r[f"cost{i}"] for r in found] == pytest.approx([math.log10(slow.probability(bytes(r.word))) for r in found])


def test_rare_words_stay_in_the_row_of_their_text(spark, monkeypatch):
    """Texts of words made up for the test, each word used once."""
    kept, staged = {}, language_score.staged
    monkeypatch.setattr(language_score, "staged", lambda df, name: kept.setdefault(name, staged(df, name)))
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(100)), True) for i in range(20)]
    scores = language_score.score(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.col("learn"), common_words=50)
    assert {(r.n_tokens, r.n_known) for r in scores.collect()} == {(101, 101)}
    assert kept["text_words"].count() == len(rows)


def test_largest_values_fill_the_room_there_is(spark):
    table = spark.range(5000).select((F.col("id") * F.col("id")).alias("c"))
    least = table.filter(language_score._largest(table, "c", 1000)).agg(F.count("*"), F.min("c")).first()
    assert 800 < least[0] <= 1000 and least[1] == (5000 - least[0]) ** 2
    assert table.filter(language_score._largest(table, "c", 0)).count() == 0


def test_repeated_words_gain_what_the_sum_says():
    for expected, times in ((1e-7, 3), (0.4, 1), (55.0, 4000)):
        want = sum(math.log10(1 + j / expected) for j in range(1, times))
        assert float(language_score.repeat_gain(math.log10(expected), times)) == pytest.approx(want, abs=1e-7)


def test_token_frequencies_match_plain_version(spark, folder):
    docs = documents(folder)
    tokens = lambda text: [*plain.WORDS.findall(plain.lower(text or "")), None]
    learned = Counter(t for name, text in documents(folder) if not plain.held_out(name) for t in tokens(text))
    n, v = learned.total(), len(learned)
    found = language_score.language_scores(spark, folder).collect()
    assert len(found) == len(docs)
    got = Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in found)
    want = Counter()
    for name, text in docs:
        own = tokens(text)
        base = sum(math.log10((learned[t] + 1) / (n + v + 1)) for t in own)
        want[name, plain.held_out(name), len(own), sum(learned[t] > 0 for t in own), n, round(base, 3)] += 1
    assert got == want
    assert all(r.score < 0 for r in found)


def test_model_beats_token_frequencies_on_held_out_texts(spark, data_root):
    rows = language_score.language_scores(spark, str(data_root / "sf0.01")).filter("held_out")
    sums = rows.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert sums.score > 0.97 * sums.base  # both below zero


@pytest.mark.parametrize("name", ["sf0.001", "odd", "sf0.01", "sf0.1"])
def test_nearest_vectors_reach_nine_tenths_of_the_true_ones(spark, data_root, name):
    found = defaultdict(list)
    for r in nearest_vectors.nearest_vectors(spark, str(data_root / name)).collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    rows = pq.read_table(data_root / name / "embeddings.parquet").to_pylist()
    good = {r["vec_id"]: np.array(r["embedding"], float) for r in rows if r["vec_id"] is not None and r["embedding"] and None not in r["embedding"] and np.isfinite(r["embedding"]).all() and any(r["embedding"])}
    hits = wanted = 0
    assert found.keys() == {i for i in good if i % 20 == 0}
    for query, own in found.items():
        scores = {i: float(v @ good[query]) for i, v in good.items() if i != query and len(v) == len(good[query])}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:20]
        own.sort()
        assert [r for r, _, _ in own] == list(range(1, len(best) + 1))
        if len(good) == len({r["vec_id"] for r in rows}):
            assert all(scores[i] == pytest.approx(s) for _, i, s in own)
        hits, wanted = hits + len({i for _, i, _ in own} & set(best)), wanted + len(best)
    assert hits >= 0.9 * wanted


def test_queries_on_empty_tables(spark, empty_folder):
    for query in (word_bpe.word_bpe_round_trip, token_files.token_files, packing.packed_sequences, web_archives.web_archives, language_score.language_scores, nearest_vectors.nearest_vectors):
        assert query(spark, empty_folder).count() == 0, query
