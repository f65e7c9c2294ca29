"""Write a corpus as files of token ids, with compact document boundaries.

Documents are sorted by id over all files. A file holds the ids of its
documents one after the other, and two Elias-Fano sequences: where each
document ends, and the documents' own ids. Such a sequence keeps the low bits
of each number as they are and the high bits as gaps in a bit string, about
two bits and the low ones a number, and still finds any entry by the sampled
places of the set bits, without a table of 64-bit offsets.

File layout, little-endian: magic ``TIDS``; shard number, documents, documents
without id, bytes an id, length of each sequence (uint64 each); the sequences;
the ids. One line feed ends the file.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm import texts as T
from deskpulse.llm.byte_files import read_bytes, write_bytes
from deskpulse.llm.token_ids import encode, vocabulary_file
from deskpulse.plans.storage import run_folder, staged

_MAGIC, _HEAD = b"TIDS", struct.Struct("<4s6Q")
_EVERY = 256
#: Most ids of a file, at up to four bytes each. It is read back whole, which Spark can do with up to 2 GB.
FILE_IDS = 1 << 26
_TOP = struct.Struct("<qQQQ")


class EliasFano:
    """A sequence of integers that never falls, in near-minimal space."""

    def __init__(self, data: bytes | memoryview):
        self.base, self.n, self.low_bits, n_high = _TOP.unpack_from(data)
        at = _TOP.size
        n_samples = -(-self.n // _EVERY)
        self._samples = np.frombuffer(data, "<u8", n_samples, at)
        at += 8 * n_samples
        self._high = np.frombuffer(data, np.uint8, n_high, at)
        self._low = np.frombuffer(data, np.uint8, offset=at + n_high)

    @staticmethod
    def pack(values: np.ndarray) -> bytes:
        values = np.asarray(values, np.int64)
        n = len(values)
        base = int(values[0]) if n else 0
        rest = (values - base).astype(np.uint64)
        low_bits = max(int(rest[-1]) // n, 1).bit_length() - 1 if n else 0
        places = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        high[places] = 1
        low = (rest[:, None] >> np.arange(low_bits, dtype=np.uint64)).astype(np.uint8) & 1
        high = np.packbits(high, bitorder="little")
        head = _TOP.pack(base, n, low_bits, len(high))
        return head + places[::_EVERY].astype("<u8").tobytes() + high.tobytes() + np.packbits(low, bitorder="little").tobytes()

    def _value(self, i: np.ndarray, places: np.ndarray) -> np.ndarray:
        bits = i[:, None] * self.low_bits + np.arange(self.low_bits)
        low = ((self._low[bits >> 3] >> (bits & 7)) & 1).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return self.base + (((places - i) << self.low_bits) | low)

    def __getitem__(self, i: int) -> int:
        """Entry ``i``, reading from the nearest sampled place on only."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at = int(self._samples[i // _EVERY])
        left, byte = i % _EVERY, at >> 3
        ones = np.flatnonzero(np.unpackbits(self._high[byte : byte + 64], bitorder="little"))
        ones = ones[ones >= at & 7]
        while len(ones) <= left:
            left, byte = left - len(ones), byte + 64
            ones = np.flatnonzero(np.unpackbits(self._high[byte : byte + 64], bitorder="little"))
        return int(self._value(np.array([i]), np.array([byte * 8 + ones[left]]))[0])

    def all(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))
        return self._value(np.arange(self.n), places)


def _pack_shards(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, file_ids: int) -> Iterator[pa.RecordBatch]:
    names, lengths, parts = [], [], []
    shard = TaskContext.get().partitionId() << 32

    def packed() -> pa.RecordBatch:
        width = 2 if all(p.max() <= 0xFFFF for p in parts) else 4
        known = [n for n in names if n is not None]
        ends, ids = EliasFano.pack(np.cumsum(lengths)), EliasFano.pack(np.array(known, np.int64))
        head = _HEAD.pack(_MAGIC, shard, len(names), len(names) - len(known), width, len(ends), len(ids))
        content = b"".join([head, ends, ids, *(p.astype(f"<u{width}").tobytes() for p in parts)])
        return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["shard"])

    held = 0
    for batch in batches:
        for name, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids = np.append(encode(text.as_py(), tokenizer), np.uint32(end_id))
            if names and held + len(ids) > file_ids:
                yield packed()
                names, lengths, parts, held, shard = [], [], [], 0, shard + 1
            names.append(name)
            lengths.append(len(ids))
            parts.append(ids.astype("<u2") if ids.max() <= 0xFFFF else ids)
            held += len(ids)
    if names:
        yield packed()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, file_ids: int = FILE_IDS) -> None:
    """Write all documents to new folder ``path``, by rising ``doc_id`` (nulls first).

    Every text (null: empty) is followed by ``end_id``. A file holds up to
    ``file_ids`` ids, or one longer document.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    shards = ordered.mapInArrow(lambda it: _pack_shards(it, tokenizer, end_id, file_ids), "shard binary")
    write_bytes(shards, "shard", path, maxRecordsPerFile=1)


def unpack(content: bytes) -> tuple[int, list[int | None], EliasFano, np.ndarray]:
    """Shard number, document ids, the documents' ends, and all token ids of one file."""
    magic, shard, n, unknown, width, n_ends, n_ids = _HEAD.unpack_from(content)
    if magic != _MAGIC:
        raise ValueError("not a file of token ids")
    view, at = memoryview(content), _HEAD.size
    ends, names = EliasFano(view[at : at + n_ends]), EliasFano(view[at + n_ends : at + n_ends + n_ids])
    ids = np.frombuffer(view[at + n_ends + n_ids : -1], f"<u{width}")
    return shard, [None] * unknown + names.all().tolist(), ends, ids


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, over all files; the
    checksum is that of the ids as little-endian 32-bit integers.
    """
    schema = "shard long, doc_id long, place long, n_tokens long, ids_crc32 long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                shard, names, packed, ids = unpack(content.as_py())
                ends = packed.all()
                starts = np.r_[0, ends[:-1]]
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
                columns = [np.full(len(names), shard), names, starts, ends - starts, sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["shard", "doc_id", "place", "n_tokens", "ids_crc32"])

    found = staged(read_bytes(spark, path).select("content").mapInArrow(read, schema), "token_documents")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    shards = found.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return found.join(shards, "shard").select("doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents as token files and describe them from the files alone."""
    path = run_folder(spark, "token_files")
    write_token_files(T.read_documents(spark, folder), path, tokenizer or vocabulary_file("byte_bpe_50k.json"))
    return read_token_files(spark, path)
