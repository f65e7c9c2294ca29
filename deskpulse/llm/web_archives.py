"""Store web pages in WARC archives that can be read one record at a time.

Archives often come as one gzip stream for the whole file, in which no record
can be reached without inflating all before it. :func:`normalise` inflates
each such stream once and rewrites every record as a gzip member of its own,
with an index of where each member lies.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.byte_files import read_bytes, write_bytes
from deskpulse.plans.storage import run_folder

#: Most records of a file. It is read back whole, which Spark can do with up to 2 GB.
FILE_RECORDS = 10_000
_CHUNK = 1 << 16
_END = b"\r\n\r\n"


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


#: An empty gzip member; it stands between the records of a normalised archive.
_GAP = _member(b"")


#: What a revisit record has in common with the one it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def page_records(pages: DataFrame, min_bytes: int = 100, slices: int = 16) -> DataFrame:
    """A WARC record for each page: ``record``, without the blank lines that end it.

    Of the pages with an equal payload of ``min_bytes`` or more, the one with
    the smallest ``page_id`` holds the payload and the others refer to it;
    rows that repeat that id hold it too. A null page is empty. A page
    without id never holds what one with an id can hold. Every record bears
    the time of this run. Equal pages are found by their digests; the copies of
    a very common page then meet its digest in ``slices`` tasks.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    given = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.translate(F.coalesce("url", F.lit("")), "\r\n", "").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    size = F.octet_length("payload")
    firsts = given.filter(size >= min_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    firsts = firsts.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    known = given.withColumn("slice", F.pmod(F.xxhash64("page_id", "url"), F.lit(slices)).cast("int")).join(firsts, ["digest", "slice"], "left")
    again = F.coalesce(~F.col("first").eqNullSafe(F.col("page_id")), F.lit(False)) & F.col("first").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", size.cast("string")), F.lit("\r\n"))
    block = F.concat(http, F.when(again, "").otherwise(F.col("payload").cast("string")))
    urn = lambda of: F.concat(F.lit("<urn:page:"), F.coalesce(of.cast("string"), F.lit("")), F.lit(">"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("page_id"))),
        line("WARC-Date", now),
        line("WARC-Target-URI", F.col("url")),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(again, F.concat(line("WARC-Refers-To", urn(F.col("first"))), line("WARC-Profile", F.lit(SAME_PAYLOAD)))).otherwise(""),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    return known.select(record.alias("record"))


def write_archives(records: DataFrame, path: str, file_records: int = FILE_RECORDS) -> None:
    """Write ``record`` as WARC files of up to ``file_records`` records, each one gzip stream."""
    write_bytes(records, "record", path, _END, compression="gzip", maxRecordsPerFile=file_records)


def _inflated(content: bytes) -> Iterator[bytes]:
    """The bytes of a gzip file of any number of members, piece by piece."""
    view, at = memoryview(content), 0
    while at < len(content):
        stream = zlib.decompressobj(31)
        while not stream.eof:
            chunk = view[at : at + _CHUNK]
            if not chunk:
                raise ValueError("the archive ends inside a gzip member")
            at += len(chunk)
            yield stream.decompress(chunk)
        at -= len(stream.unused_data)


def records_of(content: bytes) -> Iterator[bytes]:
    """The records of a gzipped archive, one at a time, without the blank lines after each.

    Inflates the file once and holds no more than the longest record and a
    piece of the stream.
    """
    buffer, need = bytearray(), 0
    for piece in _inflated(content):
        buffer += piece
        while need or (head := buffer.find(_END)) >= 0:
            if not need:
                length = re.search(rb"\r\ncontent-length:\s*(\d+)", buffer[:head], re.I)
                if not length:
                    raise ValueError("a record without Content-Length")
                need = head + len(_END) + int(length[1])
            if len(buffer) < need + len(_END):
                break
            yield bytes(buffer[:need])
            del buffer[: need + len(_END)]
            need = 0
    if buffer:
        raise ValueError("the archive ends inside a record")


def members_of(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and record of every gzip member that isn't empty."""
    view, at = memoryview(content), 0
    while at < len(content):
        stream, made, end = zlib.decompressobj(31), [], at
        while not stream.eof:
            chunk = view[end : end + _CHUNK]
            if not chunk:
                raise ValueError("the archive ends inside a member")
            end += len(chunk)
            made.append(stream.decompress(chunk))
        end -= len(stream.unused_data)
        if record := b"".join(made):
            yield at, end - at, record
        at = end


def _header(record: bytes, name: str) -> str | None:
    found = re.search(rb"\r\n" + name.encode() + rb": ([^\r]*)", record[: record.find(_END)])
    return found and found[1].decode()


def normalise(spark: SparkSession, archives: str, path: str) -> DataFrame:
    """Rewrite the archives in folder ``archives`` with a gzip member for each record.

    The new archives go to ``path``/records and the index to ``path``/index.
    Returns the index: ``file, record_id, offset, length``.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                for record in records_of(content.as_py()):
                    yield pa.RecordBatch.from_arrays([pa.array([_member(record + _END)], pa.binary())], ["member"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows = [(file, _header(r, "WARC-Record-ID"), at, n) for at, n, r in members_of(content.as_py())]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["file", "record_id", "offset", "length"])

    members = read_bytes(spark, archives).select("content").mapInArrow(rewrite, "member binary")
    write_bytes(members, "member", f"{path}/records", _GAP, maxRecordsPerFile=FILE_RECORDS)
    index = read_bytes(spark, f"{path}/records").mapInArrow(place, "file string, record_id string, offset long, length long")
    index.write.parquet(f"{path}/index")
    return spark.read.schema(index.schema).parquet(f"{path}/index")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of normalised archives that their index names.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to``. The
    payload of a response is digested anew and has to match its record. Each
    archive is inflated where it is read, and only the rows about its records
    meet the index.
    """
    fields = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    schema = f"file string, offset long, length long, {fields}"
    number = lambda urn: int(urn[10:-1]) if urn and urn != "<urn:page:>" else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows = []
                for offset, length, record in members_of(content.as_buffer()):
                    record = record[: -len(_END)]
                    http = record[record.find(_END) + len(_END) :]
                    payload, kind = http[http.find(_END) + len(_END) :], _header(record, "WARC-Type")
                    digest = _header(record, "WARC-Payload-Digest").removeprefix("sha256:")
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{_header(record, 'WARC-Record-ID')}: the payload doesn't match its digest")
                    refers = number(_header(record, "WARC-Refers-To"))
                    rows.append((file, offset, length, number(_header(record, "WARC-Record-ID")), int(_header(http, "Content-Length")), digest, kind, refers))
                if rows:
                    kinds = [pa.string(), *[pa.int64()] * 4, pa.string(), pa.string(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], schema.replace(",", "").split()[::2])

    index = spark.read.parquet(f"{path}/index").select("file", "offset", "length")
    found = read_bytes(spark, f"{path}/records").mapInArrow(read, schema)
    return found.join(index, ["file", "offset", "length"]).select(*fields.replace(",", "").split()[::2])


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, make the archives seekable, and list what they hold."""
    path = run_folder(spark, "web_archives")
    write_archives(page_records(spark.read.parquet(f"{folder}/pages.parquet")), f"{path}/streams")
    normalise(spark, f"{path}/streams", path)
    return read_records(spark, path)
