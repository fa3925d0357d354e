"""Shared working storage.

Intermediate tables (term statistics, fitted models, stream outputs) are
written under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach.  Writing a table and reading it back cuts the
lineage, so a lost executor never forces the text analysis to run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKAGE_FOLDER = "sentiframe"
#: Read option for file streams: a file is taken however old it is when it arrives.
ANY_AGE = {"maxFileAge": "36500d"}
#: Keyed stream state lies in RocksDB, on the executors' disks and in the checkpoint, so it may outgrow
#: memory.  Each store is closed after its batch instead of staying open.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def work_root(spark: SparkSession) -> str:
    """The shared folder for this package's tables, from the session settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    return root.rstrip("/") + "/" + PACKAGE_FOLDER


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the working root (not created yet)."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet to a fresh working folder and read it back."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def readable(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Parquet dataset."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Let streams started inside keep their state on disk."""
    before = {name: spark.conf.get(name) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def write_batch_once(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``sink/batch_id=<id>`` exactly once.

    Each attempt writes into its own ``attempt=`` folder.  Only when all its
    files are there is the attempt entered among the commit records beside the
    sink, in one small file.  A batch that died half written is therefore
    written anew, and readers never see its leftovers.  The rows of a batch that
    is committed already are computed all the same, because that is what brings
    the stream's own state up to date.
    """
    spark = df.sparkSession
    if batch_committed(spark, sink, batch_id):
        df.write.format("noop").mode("overwrite").save()
        return
    attempt = f"a{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{sink}/batch_id={batch_id}/attempt={attempt}")
    record = spark.createDataFrame([(batch_id, attempt)], "batch_id bigint, attempt string")
    record.coalesce(1).write.mode("append").parquet(f"{sink}-commits")


def batch_committed(spark: SparkSession, sink: str, batch_id: int) -> bool:
    commits = f"{sink}-commits"
    return readable(spark, commits) and not spark.read.parquet(commits).where(F.col("batch_id") == batch_id).isEmpty()


def read_batches(spark: SparkSession, sink: str) -> DataFrame:
    """The rows of all committed micro-batches, with their ``batch_id``."""
    commits = spark.read.parquet(f"{sink}-commits").groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return spark.read.parquet(sink).join(commits, ["batch_id", "attempt"], "left_semi").drop("attempt")
