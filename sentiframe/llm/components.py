"""Connected components of a large graph by alternating star steps.

Each round hangs every vertex's larger neighbours under its smallest one, then
does the same for the smaller neighbours, until every vertex hangs directly
under the smallest vertex of its component.  Links stay in Spark tables; only a
checksum per round reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiframe.sources.storage import materialize


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Takes links with v < u."""
    smallest = links.groupBy("u").agg(F.min("v").alias("least"))
    moved = links.join(smallest, "u").where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.union(smallest.select("u", F.col("least").alias("v"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (u, root) for every vertex that is not the smallest of its component, from links (u, v)."""
    links = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    links, before = materialize(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.withColumnRenamed("v", "root")
        links, before = materialize(_small_star(_large_star(links)), "links"), state
