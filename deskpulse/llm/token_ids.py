"""Token ids of whole texts by a byte-level BPE vocabulary file.

The file is one of the ``tokenizers`` library. That library takes most of a
corpus job's time, so texts go through ``tiktoken`` with the file's vocabulary
as ranks, which gives the same ids several times faster. Only texts with
extremely long unbroken runs, where its time grows with the square of the run,
go through the library itself.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np

#: How a byte-level vocabulary cuts text before merging.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_RUN = 2000


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """The path of ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def _encoders(path: str):
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    of = byte_characters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    if any(spec["model"]["vocab"][a + b] != 256 + i for i, (a, b) in enumerate(merges)):
        raise ValueError(f"{path}: ids don't follow the order of the merges")
    fast = tiktoken.Encoding(path, pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return fast, Tokenizer.from_file(path)


def _has_long_run(text: str) -> bool:
    if len(text) < _LONG_RUN:
        return False
    words = text.split()
    solid = sum(map(len, words))
    return max(map(len, words), default=0) >= _LONG_RUN or len(text) - solid - len(words) >= _LONG_RUN


def encode(text: str | None, path: str) -> np.ndarray:
    """The ids of ``text`` (null: none), as the library gives them without added special tokens."""
    text = text or ""
    fast, exact = _encoders(path)
    if _has_long_run(text):
        return np.array(exact.encode(text, add_special_tokens=False).ids, np.uint32)
    return fast.encode_to_numpy(text, allowed_special="all")


def vocabulary_size(path: str) -> int:
    """The first id after those of the vocabulary and its special tokens."""
    return _encoders(path)[0].n_vocab


def decode(ids: np.ndarray, path: str) -> str:
    """The text of ``ids``, which have to hold whole characters."""
    return _encoders(path)[0].decode_bytes(ids.tolist()).decode()
