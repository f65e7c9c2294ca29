"""Middles to fill in, spelling variants and chat formatting against plain versions."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from plain import documents, lower, sha

from deskpulse.llm import chat_formatting, fill_in_middle, spelling_variants
from deskpulse.llm.texts import read_documents
from deskpulse.llm.token_ids import vocabulary_file

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def rearranged(name: int | None, text: str | None) -> tuple:
    """Document, number of units, form, length of prefix and middle, digests of the output and the text."""
    text = text or ""
    units, digest = UNITS.findall(text), sha(f"42:{'' if name is None else name}")
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return name, len(units), "plain", None, None, sha(text), sha(text)
    form = "spm" if h[3] % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return name, len(units), form, len(prefix), len(middle), sha(output), sha(text)


def test_texts_are_cut_and_restored_as_drawn(spark, folder):
    found = Counter(map(tuple, fill_in_middle.fill_in_middle(spark, folder).collect()))
    assert found == Counter(rearranged(*doc) for doc in documents(folder))


def test_marks_in_texts_and_very_long_texts(spark):
    """Made-up texts: some hold marks or pieces of them, one is long enough to overflow a careless pattern."""
    odd = ["a <P> b", "<S", "> c <", "$1 \\$2", " \n ", "x" * 300_000, "w\n" * 400_000, "<M>"]
    docs = spark.createDataFrame([(i, t) for t in odd for i in range(8)], "doc_id long, text string")
    fim = fill_in_middle.rearrange(docs, share=100)
    rows = fim.select("row.text", "fim.*", fill_in_middle.restore(fim["fim.output"], fim["fim.form"]).alias("restored")).collect()
    assert all(r.restored == r.text for r in rows)
    assert {r.text for r in rows if r.form == "plain"} == {"a <P> b", "<M>"}
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_rearranged_documents_keep_their_columns(odd_documents, no_documents):
    done = fill_in_middle.with_middles_last(odd_documents)
    assert done.schema.simpleString() == odd_documents.schema.simpleString() and done.count() == odd_documents.count()
    assert fill_in_middle.with_middles_last(no_documents).count() == 0


def near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def variants(words: list[str | None], length: int = 6, count: int = 5, ratio: int = 5) -> set[tuple]:
    found = {w: n for w, n in Counter(w for w in words if w and len(w) >= length).items() if n >= count}
    close = {w: [x for x in found if near(w, x)] for w in found}
    best = {w: min(own, key=lambda x: (-found[x], x), default=None) for w, own in close.items()}
    form = {w: b if b and found[b] >= ratio * found[w] else None for w, b in best.items()}
    out = set()
    for word in found:
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, found[word], len(close[word]), found.get(form[word])))
    return out


def test_variants_match_plain_version(spark):
    """Made-up words over few letters, so that many are near each other and forms make chains."""
    chance = np.random.default_rng(8)
    distinct = ["".join(chance.choice(list("abß"), n)) for n in chance.integers(4, 10, 400)]
    chain = [("chainaa", 5), ("chainab", 30), ("chainbb", 200), ("chainbbb", 1000), ("日本語の言葉", 6), ("日本語の葉", 40), ("日本語言葉", 9), ("x" * 5000, 5), ("x" * 5001, 30)]
    words = [None, "", *(w for w in distinct for _ in range(int(chance.pareto(0.7) * 4) % 400)), *(w for w, n in chain for _ in range(n))]
    found = spelling_variants.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string").repartition(3))
    want = variants(words)
    assert set(map(tuple, found.collect())) == want
    assert ("chainaa", "chainab", "chainbbb", 5, 1, 30) in want


@pytest.mark.parametrize("part_words", [3, 8192])
def test_every_two_near_words_are_found_once(spark, part_words):
    """Small parts split every block; words of one to three letters have empty halves."""
    chance = np.random.default_rng(9)
    words = sorted({"".join(chance.choice(list("abc"), n)) for n in chance.integers(1, 8, 300)})
    rows = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    found = Counter((r.word, r.near, r.near_n) for r in spelling_variants.near_words(rows, part_words).collect())
    assert found == Counter((a, b, words.index(b)) for a in words for b in words if near(a, b))


def test_words_of_documents(spark, folder):
    found = spelling_variants.words_of(read_documents(spark, folder)).groupBy("word").count().collect()
    assert {r.word: r["count"] for r in found} == Counter(w for _, t in documents(folder) for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t or "")))


def test_no_words_no_variants(spark, no_documents):
    assert spelling_variants.spelling_variants(spelling_variants.words_of(no_documents)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return vocabulary_file("byte_bpe_50k.json")


@given(st.text(alphabet="<|\\>a", max_size=30))
def test_escaped_text_has_no_marks_and_comes_back(text):
    assert "<|" not in chat_formatting.escape(text)
    assert chat_formatting.unescape(chat_formatting.escape(text)) == text


def test_masks_cover_learned_texts_only():
    mask = chat_formatting.loss_mask(np.array([6, 5, 4]), np.array([2, 0, 1]), np.array([True, True, False]))
    assert mask.tolist() == [0, 0, 0, 1, 1, 0] + [0] * 9


#: Turns made up for the test, with control strings, nulls, repeated turns and clashing columns.
TURNS = [
    (1, 1, "assistant", "one <|done|> two <|endoftext|>", 0),
    (1, 0, "user", "<|turn|>assistant<|says|>", 0),
    (1, 2, None, None, 0),
    (2, None, "assistant", "", 0),
    (2, 5, "assistant", "é 日本 🙂 \\<\\| ", 0),
    (2, 5, "assistant", "é 日本 🙂 \\<\\| ", 0),
    (None, 0, "user", "w " * 50_000, 0),
    (None, 1, "assistant", "w " * 50_000, 0),
]


def test_conversations_come_back_from_their_tokens(spark, vocabulary):
    turns = spark.createDataFrame([t + (None, None) for t in TURNS], "conv_id long, turn long, role string, text string, position long, ids string, start int").repartition(4)
    want, by_conversation = set(), defaultdict(list)
    for name, turn, role, text, _ in TURNS:
        by_conversation[name].append((-1 if turn is None else turn, role or "", text or ""))
    for name, own in by_conversation.items():
        learned = "".join(text for _, role, text in sorted(own) if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for _, role, text in sorted(own))
        want.add((name, len(own), sha(said), len(learned), sha(learned)))
    formatted = chat_formatting.format_conversations(turns, vocabulary)
    assert {tuple(r)[:5] for r in chat_formatting.conversation_digests(formatted, vocabulary).collect()} == want
    rows = sorted(formatted.filter("conv_id = 1").collect(), key=lambda r: r.position)
    assert [r.start for r in rows] == [0, len(rows[0].ids), len(rows[0].ids) + len(rows[1].ids)]
    assert [sum(r.loss) > 0 for r in rows] == [False, True, False] and all(len(r.loss) == len(r.ids) for r in rows)


def test_missing_turns_are_noticed(spark, vocabulary):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string, n int").coalesce(1)
    formatted = chat_formatting.format_conversations(turns, vocabulary)
    with pytest.raises(Exception, match="turn 2 stands where 1 should"):
        chat_formatting.conversation_digests(formatted.filter("position != 1"), vocabulary).collect()
    assert chat_formatting.conversation_digests(formatted.limit(0), vocabulary).count() == 0
