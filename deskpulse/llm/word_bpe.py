"""Encode and decode text with a word-level BPE vocabulary.

The new words of a batch of documents are merged together. An index maps
each pair of neighbouring symbols to all its places in those words. Starting
from the pair with the lowest rank, a pair is merged at all its places at once,
and the places of the pairs this makes and breaks are brought up to date.
Words that were merged before are looked up.

The vocabulary file is one of the ``tokenizers`` library, for lower-cased words
with a word-end mark. Results equal the library's, special tokens in the text
included, without added special tokens, truncation or padding.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections import defaultdict
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import texts as T
from deskpulse.llm.token_ids import byte_characters, vocabulary_file

#: How the vocabulary cuts text into words.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_KEPT_WORDS = 400_000


class WordBpe:
    """A vocabulary, and the words it has met; forgets them when they are too many."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = model["vocab"] | self.special
        self.tokens = [""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.tokens[i] = token
        end = model["end_of_word_suffix"]
        characters = sorted(byte_characters().items(), key=lambda x: x[1])
        self._inner = [vocab[c] for c, _ in characters]
        self._last = [vocab[c + end] for c, _ in characters]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._rank = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self._merged = [vocab[a + b] for a, b in merges]
        self._pairs = list(self._rank)
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._words: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """Normalised words and special tokens of ``text``, in order."""
        found = []
        parts = self._cut.split(text) if self._cut and any(s in text for s in self.special) else [text]
        for i, part in enumerate(parts):
            if i % 2:
                found.append(part)
            else:
                # a capital sigma becomes the same letter wherever it stands
                lower = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += _WORDS.findall(lower)
        return found

    def learn(self, words: set[str]) -> None:
        """Merge words that were not met before."""
        if len(self._words) > _KEPT_WORDS:
            self._words.clear()
        new = [w for w in words if w not in self._words]
        for word, ids in zip(new, self._merge(new)):
            self._words[word] = np.array(ids, "<i4").tobytes()
        for token, i in self.special.items():
            self._words[token] = np.array([i], "<i4").tobytes()

    def _merge(self, words: list[str]) -> list[list[int]]:
        symbols, after, before, starts = [-1], [0], [0], []
        for word in words:
            raw = word.encode()
            starts.append(len(symbols))
            symbols += [self._inner[b] for b in raw[:-1]]
            symbols += [self._last[raw[-1]], -1]  # a gap after each word, which pairs with nothing
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        rank_of, places, active = self._rank, defaultdict(list), []
        for i, pair in enumerate(zip(symbols, symbols[1:])):
            if (rank := rank_of.get(pair)) is not None:
                places[rank].append(i)
        active = sorted(places)
        while active:
            rank = heappop(active)
            (a, b), new = self._pairs[rank], self._merged[rank]
            for i in sorted(places.pop(rank)):
                if symbols[i] != a or symbols[j := after[i]] != b:
                    continue  # another merge took one of the two
                symbols[i], symbols[j] = new, -2
                after[i] = k = after[j]
                before[k] = i
                for at, pair in ((before[i], (symbols[before[i]], new)), (i, (new, symbols[k]))):
                    if (r := rank_of.get(pair)) is not None:
                        if r not in places:
                            heappush(active, r)
                        places[r].append(at)
        ends = [*(s - 1 for s in starts[1:]), len(symbols) - 1]
        return [[s for s in symbols[a:b] if s >= 0] for a, b in zip(starts, ends)]

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        out, size = [], 1 << 22  # characters at a time, so that a batch of long texts stays small
        at = 0
        while at < len(texts):
            split, chars = [], 0
            while at < len(texts) and chars < size:
                split.append(self.words(texts[at]))
                chars += len(texts[at]) + 1
                at += 1
            self.learn(set().union(*split))
            out += [np.frombuffer(b"".join(map(self._words.__getitem__, words)), "<i4") for words in split]
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The tokens with blanks between, as the library gives them for a vocabulary without a decoder."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def _load(path: str) -> WordBpe:
    """One vocabulary for each worker process, with the words it has met."""
    return WordBpe(path)


def encode(text: Column, vocabulary: str) -> Column:
    """Token ids of a text column (null or empty: none)."""

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series(_load(vocabulary).encode_batch([t or "" for t in texts]), dtype=object)

    return ids(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The text of a column of token ids, special tokens included (null: empty)."""

    @F.pandas_udf("string")
    def text(rows: pd.Series) -> pd.Series:
        bpe = _load(vocabulary)
        return pd.Series(["" if r is None else bpe.decode(np.asarray(r)) for r in rows], dtype=object)

    return text(ids)


def word_bpe_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and digest of the text decoded from them."""
    vocabulary = vocabulary or vocabulary_file("word_bpe_49k.json")

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        bpe, rows = _load(vocabulary), []
        for ids in bpe.encode_batch([t or "" for t in texts]):
            listed, decoded = " ".join(map(str, ids.tolist())), bpe.decode(ids)
            rows.append((len(ids), *(hashlib.sha256(s.encode()).hexdigest() for s in (listed, decoded))))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = T.read_documents(spark, folder)
    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
