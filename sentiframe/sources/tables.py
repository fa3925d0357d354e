"""Reading the input tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a data
folder.  Small datasets are often a single row group and therefore scan as a
single partition, while the text analysis is CPU-heavy; ``spread`` gives such
a scan at least one partition per core.  Large datasets already split into
many partitions and are left alone, so no shuffle is added at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVIEW_TABLES = ("review_train", "review_test", "review_unlabeled")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def with_row_key(df: DataFrame, name: str = "_row") -> DataFrame:
    """Add a unique 64-bit row key.

    Call it right after the scan: the id derives from the scan partition and
    the row's place in it, both deterministic for a file scan, so a retried
    task produces the same keys.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Repartition only when the input has fewer partitions than cores."""
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """Deal the rows out evenly over all cores, by the hash of ``keys`` if given.

    For work that costs far more than moving the rows, such as text analysis.  Spark
    may cut a file into many partitions, but all rows of a row group are read by one
    of them, so many partitions do not mean that the rows are spread.  Groupings by
    keys that include the given ones need no further shuffle.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, *keys)
