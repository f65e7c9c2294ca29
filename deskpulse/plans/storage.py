"""Where jobs write: a shared folder every executor can reach.

Tables that jobs write, and streaming checkpoints, live under the folder
the cluster names in ``spark.checkpoint.dir``. On a local master with no
such setting a fresh temporary folder is taken and recorded in the
session; on a cluster the setting is required, since a machine-local
folder would be lost with its executor.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_KEY = "spark.checkpoint.dir"
_written: dict[str, str] = {}  # the tables that staged() wrote in this process, by their folder's own name


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set on local masters if missing."""
    root = spark.conf.get(_KEY, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(f"set {_KEY} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="deskpulse-")
        spark.conf.set(_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of ``name`` under the shared root."""
    path = os.path.join(shared_root(spark), "deskpulse", name, uuid.uuid4().hex)
    return path


def lasting_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder under the shared root that holds table ``name`` made from ``source``, in every run."""
    of = f"{os.path.basename(source.rstrip('/'))[:40]}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"
    return os.path.join(shared_root(spark), "deskpulse", "lasting", name, re.sub(r"[^\w.-]", "_", of))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    Later steps read the same rows however often they run, and losing an
    executor doesn't repeat the work before this point.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    _written[os.path.basename(path)] = path
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``staged`` wrote in this process, once nothing reads them any more.

    Files of any other table stay.
    """
    for table in tables:
        spark = table.sparkSession
        for name in {os.path.basename(os.path.dirname(file)) for file in table.inputFiles()} & _written.keys():
            path = spark._jvm.org.apache.hadoop.fs.Path(_written.pop(name))
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def read_if_exists(spark: SparkSession, path: str, schema, fmt: str = "parquet"):
    """The table at ``path`` read with ``schema``, or None when nothing is there yet."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.format(fmt).load(path)
    except AnalysisException:
        return None
    return spark.read.format(fmt).schema(schema).load(path)
