"""The corpus operators computed the slow way, in plain Python over lists of rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import xxhash

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
BLANKS = "\t\n\x0b\x0c\r "


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def kept_lines(docs: list[tuple], min_docs: int = 10) -> list[tuple]:
    """``doc_id, number of lines, dropped lines, digest of the rest``."""
    key = lambda line: lower(line.strip(BLANKS))
    found = defaultdict(set)
    for name, text in docs:
        for line in (text or "").split("\n"):
            found[key(line)].add((name, text or ""))
    out = []
    for name, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or len(found[key(x)]) < min_docs]
        out.append((name, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    return out


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words, seen, again = WORDS.findall(text), set(), 0
    for line in text.split("\n"):
        if WORDS.search(line):
            again += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(covered)


def simhash(text: str | None, size: int = 4) -> int:
    words = WORDS.findall(lower(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_groups(docs: list[tuple], max_bits: int = 4) -> list[tuple]:
    """``doc_id, fingerprint, smallest id reachable`` over all pairs."""
    prints = {t: simhash(t) for _, t in docs}
    rest, group = set(prints.values()), {}
    while rest:
        todo = [rest.pop()]
        for one in todo:
            near = {p for p in rest if (p ^ one).bit_count() <= max_bits}
            rest -= near
            todo += near
        group |= dict.fromkeys(todo, todo[0])
    names = defaultdict(set)
    for name, text in docs:
        names[group[prints[text]]].add(name)
    first = {g: min((n for n in own if n is not None), default=None) for g, own in names.items()}
    return [(name, f"{prints[text]:016x}", first[group[prints[text]]]) for name, text in docs]


def repeats(docs: list[tuple], length: int = 400) -> list[tuple]:
    """``doc_id, bytes, removed bytes, removed runs, digest of the rest``."""
    texts = [(text or "").encode() for _, text in docs]
    starts = Counter(hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1))
    out = []
    for (name, _), t in zip(docs, texts):
        gone, end, runs = bytearray(len(t)), 0, 0
        for i in range(len(t) - length + 1):
            if starts[hash(t[i : i + length])] > 1:
                runs += i > end or not end
                gone[max(i, end) : i + length] = b"\1" * (i + length - max(i, end))
                end = i + length
        out.append((name, len(t), sum(gone), runs, sha(bytes(b for b, g in zip(t, gone) if not g))))
    return out


def texts_left(docs: list[tuple], length: int = 400, size: int = 51) -> list[tuple]:
    """``doc_id, text`` without repeats of ``length`` bytes or ``size`` words; characters stay whole."""
    texts = [text or "" for _, text in docs]
    coded = [t.encode() for t in texts]
    words = [[(m[0], *m.span()) for m in WORDS.finditer(t)] for t in texts]
    runs = [[hash(tuple(w for w, _, _ in own[i : i + size])) for i in range(len(own) - size + 1)] for own in words]
    starts = Counter(hash(t[i : i + length]) for t in coded for i in range(len(t) - length + 1))
    again = Counter(run for own in runs for run in own)
    out = []
    for (name, _), text, t, own, found in zip(docs, texts, coded, words, runs):
        gone, end = bytearray(len(t)), 0
        for i in range(len(t) - length + 1):
            if starts[hash(t[i : i + length])] > 1:
                gone[max(i, end) : i + length] = b"\1" * (i + length - max(i, end))
                end = i + length
        dropped, at = bytearray(len(text)), 0
        for i, char in enumerate(text):
            n = len(char.encode())
            dropped[i], at = all(gone[at : at + n]), at + n
        covered = {i + j for i, run in enumerate(found) if again[run] > 1 for j in range(size)}
        for i in covered:  # with the blanks before the next word, if that goes as well
            a, b = own[i][1], own[i + 1][1] if i + 1 in covered else own[i][2]
            dropped[a:b] = b"\1" * (b - a)
        out.append((name, "".join(c for c, d in zip(text, dropped) if not d)))
    return out


class Ppm:
    """Prediction by partial matching: escapes to shorter contexts, without the bytes that longer ones knew."""

    def __init__(self, words: dict[bytes, int], depth: int):
        self.depth, self.follows = depth, defaultdict(Counter)
        for word, n in words.items():
            for before, byte in self._coded(word):
                for k in range(min(depth, len(before)) + 1):
                    self.follows[before[len(before) - k :]][byte] += n

    @staticmethod
    def _coded(word: bytes):
        data = b" " + word + b" "
        return [(data[:i], data[i]) for i in range(1, len(data))]

    def _byte(self, before: bytes, byte: int) -> float:
        p, known = 1.0, set()
        for k in range(min(self.depth, len(before)), -1, -1):
            seen = {b: n for b, n in self.follows.get(before[len(before) - k :], {}).items() if b not in known}
            if byte in seen:
                return p * (seen[byte] - 0.5) / sum(seen.values())
            if seen:
                p *= len(seen) / (2 * sum(seen.values()))
                known |= seen.keys()
        return p / (256 - len(known))

    def probability(self, word: bytes) -> float:
        return math.prod(self._byte(before, byte) for before, byte in self._coded(word))


def text_score(words: list[bytes], kinds: list[tuple[float, Ppm]], own: tuple[float, ...]) -> float:
    """log10 of a text's average probability by all kinds, each as learned and with the text's own words at each rate."""
    total = 0.0
    for weight, model in kinds:
        chances = {w: model.probability(w) for w in set(words)}
        total += weight * math.prod(chances[w] for w in words) / (1 + len(own))
        for rate in own:
            seen, p = Counter(), 1.0
            for w in words:
                p *= (rate * chances[w] + seen[w]) / (rate + seen.total())
                seen[w] += 1
            total += weight * p / (1 + len(own))
    return math.log10(total)


def held_out(name: int | None) -> bool:
    return name is not None and zlib.crc32(str(name).encode()) % 7 == 2


def documents(folder: str) -> list[tuple[int | None, str | None]]:
    return [(r["doc_id"], r["text"]) for r in pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist()]
