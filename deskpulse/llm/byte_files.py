"""Plain binary files in any store that Spark writes to.

Spark's text writer copies the bytes of a string column as they are, so a
binary column cast to string gives exact binary files without a file system
of the executors' own. A fixed separator follows each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_bytes(df: DataFrame, column: str, path: str, separator: bytes = b"\n", **options) -> None:
    """One file for each partition, with ``column`` of its rows in order, ``separator`` after each."""
    rows = df.select(F.col(column).cast("string"))
    writer = rows.write.option("lineSep", separator.decode("latin-1")).option("encoding", "ISO-8859-1")
    writer.options(**options).text(path)


def read_bytes(spark: SparkSession, path: str) -> DataFrame:
    """``path, content`` of every file; a file has to stay under 2 GB."""
    return spark.read.format("binaryFile").load(path).select("path", "content")
