"""Line removal, quality rules, near-duplicates and repeated passages against plain versions."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
import numpy as np
import plain
import pytest
from plain import documents

from deskpulse.llm import line_dedup, near_duplicates, quality_rules, repeated_passages


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_lines_match_plain_version(spark, folder):
    assert rows(line_dedup.line_dedup(spark, folder)) == Counter(plain.kept_lines(documents(folder)))


def test_common_lines_are_found_across_partitions(spark):
    """One line in every document and some in exactly ten or nine, cut into many ranges."""
    made = [(i, "\n".join(["everywhere", f"ten {i // 10}", f"nine {i // 9}", f"own {i}"])) for i in range(900)]
    kept = line_dedup.drop_common_lines(spark.createDataFrame(made, "doc_id long, text string").repartition(40))
    assert {r.doc_id: r.text for r in kept.collect()} == {i: f"nine {i // 9}\nown {i}" for i in range(900)}


def test_fingerprints_and_groups_match_all_pairs(spark, folder):
    assert rows(near_duplicates.near_duplicates(spark, folder)) == Counter(plain.near_groups(documents(folder)))


@pytest.mark.parametrize("group_rows", [4, 2048])
def test_links_reach_every_close_fingerprint(spark, group_rows):
    """Random fingerprints with neighbours at up to five bits; small parts split the crowded blocks."""
    chance = np.random.default_rng(3)
    prints = chance.integers(-(2**63), 2**63 - 1, 300).tolist()
    for p in prints[:200]:
        flips = chance.choice(63, chance.integers(1, 6), replace=False)
        prints.append(p ^ sum(1 << int(b) for b in flips))
    links = near_duplicates.links(spark.createDataFrame([(p,) for p in prints], "fp long"), 4, group_rows).collect()
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4
    assert all(near(*link) for link in links)
    joined = {frozenset(link) for link in links}
    for a, b in zip(prints[:200], prints[300:]):
        assert (frozenset((a, b)) in joined) == near(a, b)


def test_measures_match_plain_version(spark, folder):
    found = quality_rules.quality_rules(spark, folder).select("doc_id", *quality_rules.MEASURES, "base_failed")
    want = []
    for name, text in documents(folder):
        m = plain.measures(text)
        want.append((name, *m, m[0] < 50 or 100 * m[4] > 50 * m[0]))
    assert rows(found) == Counter(want)


def test_failing_host_takes_its_other_documents_along(spark):
    """Texts made up for the test: one host of junk with one good page, one good host, many small ones."""
    good, junk = " ".join(f"word{i}" for i in range(80)), "buy now"
    made = [(i, junk if i else good, "bad.example") for i in range(400)]
    made += [(1000 + i, good if i % 50 else junk, "good.example") for i in range(400)]
    made += [(2000 + i, junk if i % 4 == 0 else good, f"small{i}.example") for i in range(200)]
    judged = quality_rules.judge(spark.createDataFrame(made, "doc_id long, text string, source string"))
    kept = {r.doc_id: r.kept for r in judged.collect()}
    assert not kept[0] and kept[1001]
    assert all(kept[i] == (text == good) for i, text, host in made if host != "bad.example")


def test_repeats_match_plain_version(spark, folder):
    found = repeated_passages.repeated_passages(spark, folder)
    assert found.filter("n_removed = 0 and n_bytes != octet_length(kept_text)").count() == 0
    assert rows(found.select("doc_id", "text")) == Counter(plain.texts_left(documents(folder)))
    assert rows(found.drop("kept_text", "text")) == Counter(plain.repeats(documents(folder)))


def test_text_left_lacks_repeated_passages_of_short_words(spark, tmp_path):
    """Texts made up for the test: three share 51 words in under 400 bytes, two of them also 50 others."""
    long, short = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 51), ("b", 50)))
    texts = [f"one {long} two", f"three {short} {long}", f"{long} four {short}", "five"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"file://{tmp_path}/documents.parquet")
    found = repeated_passages.repeated_passages(spark, f"file://{tmp_path}").orderBy("doc_id").collect()
    assert [r.text for r in found] == ["one  two", f"three {short} ", f" four {short}", "five"]
    assert [(r.n_removed, r.kept_text) for r in found] == [(0, t) for t in texts]


def test_text_left_has_whole_characters(spark, tmp_path):
    """Texts made up for the test: two end in the same 400 bytes, of which the first is half a character."""
    shared = "".join(f"{i:03}" for i in range(133))
    texts = [f"one é{shared}", f"two ©{shared}", "three"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"file://{tmp_path}/documents.parquet")
    found = repeated_passages.repeated_passages(spark, f"file://{tmp_path}").orderBy("doc_id").collect()
    assert [(r.n_removed, r.kept_text, r.text) for r in found] == [(400, "one \ufffd", "one é"), (400, "two \ufffd", "two ©"), (0, "three", "three")]


@pytest.mark.parametrize("group_rows", [3, 8192])
def test_repeats_with_split_anchors(spark, group_rows):
    """Strings over two letters repeat in many ways; small parts split every anchor."""
    chance = np.random.default_rng(1)
    phrases = ["".join(chance.choice(["a", "b"], n)) for n in (150, 260, 390, 400, 401, 700)]
    texts = [(i, "".join(phrases[j] for j in chance.integers(0, 6, 5))) for i in range(40)]
    found = repeated_passages.repeated_spans(spark.createDataFrame(texts, "doc_id long, text string"), 400, group_rows)
    named = repeated_passages._named(spark.createDataFrame(texts, "doc_id long, text string"))
    got = {}
    for r in named.join(found, ["text_a", "text_b"], "left").collect():
        spans = repeated_passages.merged(r.spans, r.copies, len(r.text), 400)
        got[r.doc_id] = (sum(b - a for a, b in spans), len(spans))
    assert got == {name: (removed, runs) for name, _, removed, runs, _ in plain.repeats(texts)}


def test_only_anchors_that_occur_again_are_kept(spark, monkeypatch):
    kept = {}
    staged = repeated_passages.staged
    monkeypatch.setattr(repeated_passages, "staged", lambda df, name: kept.setdefault(name, staged(df, name)))
    chance = np.random.default_rng(3)
    prose = lambda n: " ".join(map(str, chance.integers(0, 10**9, n)))  # made up for the test
    shared, copied = prose(60), prose(500)
    texts = [*(f"{prose(500)} {shared} {prose(500)}" for _ in range(4)), prose(500), copied, copied]
    repeated_passages.repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3), 400)
    anchors = kept["anchors"].groupBy("measure", "key").count().collect()
    assert anchors and {r["count"] for r in anchors} == {4}


def test_passages_of_over_fifty_words_are_dropped(spark):
    """Texts made up for the test: 51 short words are shared, with other blanks between, and 50 others."""
    own = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    long, short, unspaced = own("a", 51), own("b", 50), "".join(map(chr, range(0x4E00, 0x4E00 + 140)))
    texts = [f"{own('c', 30)} {long} {own('d', 20)} {short} e", f"f {short} {own('g', 9)} {long.replace(' ', chr(10))}", f"h {unspaced}\ti", f"j\t{unspaced} k", own("l", 60), own("l", 60)]
    assert len(long) < 400
    kept = corpus_pipeline.dedupe_passages(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "")
    want = [f"{own('c', 30)} {own('d', 20)} {short} e", f"f {short} {own('g', 9)}", "h i", "j k", "", ""]
    assert [" ".join(r.text.split()) for r in kept.orderBy("doc_id").collect()] == want


def test_word_codes_don_t_depend_on_place(monkeypatch):
    data = np.frombuffer(b"  one two\tthree \n" * 50 + b"x" * 300 + b" one", np.uint8)
    codes = repeated_passages.word_codes(data)
    monkeypatch.setattr(repeated_passages, "CHUNK", 64)
    assert (repeated_passages.word_codes(data) == codes).all()
    assert len({bytes(c) for c in codes.reshape(-1, repeated_passages.CODE)}) == 4


def test_intervals_hold_all_occurrences():
    assert sorted(repeated_passages.intervals(np.array([3, 5, 5, 1]))) == [(1, 0, 4), (3, 0, 3), (5, 1, 3)]


@pytest.mark.parametrize("drop", [line_dedup.drop_common_lines, near_duplicates.keep_one_of_each, quality_rules.drop_failed, repeated_passages.drop_repeats])
def test_filters_keep_all_columns(odd_documents, no_documents, drop):
    kept = drop(odd_documents)
    assert kept.schema.simpleString() == odd_documents.schema.simpleString()
    names = Counter(r.doc_id for r in odd_documents.collect())
    assert not Counter(r.doc_id for r in kept.collect()) - names
    assert drop(no_documents).columns == no_documents.columns and not drop(no_documents).count()


def test_one_document_of_each_group_stays(odd_documents):
    groups = plain.near_groups([(r.doc_id, r.text) for r in odd_documents.collect()])
    kept = [r.doc_id for r in near_duplicates.keep_one_of_each(odd_documents).collect()]
    # one id may name two groups, as rows can repeat it with another text
    assert Counter(kept) == Counter(g for g, _ in {(g, fingerprint) for name, fingerprint, g in groups if name == g})


def test_documents_without_id_stay_apart(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in ("red", "green", "blue")]
    docs = spark.createDataFrame([(None, t) for t in [*texts, texts[0]]], "doc_id long, text string")
    assert sorted(r.text for r in near_duplicates.keep_one_of_each(docs).collect()) == sorted(texts)


@pytest.mark.parametrize("given", ["odd_documents", "no_documents"])
def test_all_stages_take_odd_rows_and_empty_tables(spark, request, tmp_path, given):
    docs = request.getfixturevalue(given)
    docs.write.parquet(f"file://{tmp_path}/documents.parquet")
    placed = corpus_pipeline.run(spark, f"file://{tmp_path}").collect()
    assert {r.doc_id for r in placed} <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert bool(placed) == (given == "odd_documents")


def test_queries_on_empty_tables(spark, empty_folder):
    for query in (line_dedup.line_dedup, near_duplicates.near_duplicates, quality_rules.quality_rules, repeated_passages.repeated_passages):
        assert query(spark, empty_folder).count() == 0
