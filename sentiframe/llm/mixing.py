"""Mixing sources to target weights by repeating documents.

Tokens are summed per source, the target of each source gives its repetition
rate, and every document is emitted floor(rate) times plus one more copy with
a probability equal to the fraction.  The draw is a hash of the document's id,
so reruns agree.

Odd input: a null or empty text has size 0; documents without a source form a
source of their own, last in order; an empty table gives an empty result;
repeated rows share their id's draw; a column that shares a name with one the
mix adds is replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiframe.sources.storage import materialize
from sentiframe.sources.tables import read_table, spread

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
#: Hash seeds tried per source; the one whose draws come nearest to the target is used.
SEEDS = 32

PLAN_COLUMNS = ("source_size", "target", "rate", "seed")


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; null has none."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")
    return F.size(words).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Per source: its size, target and repetition rate, from rows (source, size).

    Sources in code-point order weigh ``weights`` in turn and share the total
    size.  A target stops at ``max_repeats`` times its source's size and the
    excess goes to the others by weight.  That is a water level: sources are
    sorted by the level at which they fill up, and running sums find the level
    at which everything is dealt out.  The unpartitioned windows see one row
    per source, never documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (place % len(weights) + 1).cast("int"))
    capped = totals.withColumn("weight", weight).withColumn("cap", max_repeats * F.col("source_size"))
    everything = Window.partitionBy()
    before = Window.orderBy("fills_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        capped.withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("left_size", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
        .withColumn("left_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("level", F.col("left_size") / F.col("left_weight"))
    )
    open_level = F.when(F.col("fills_at") > F.col("level"), F.struct("fills_at", "source", "level"))
    level = F.min(open_level).over(everything)["level"]
    target = F.least(F.col("cap").cast("double"), F.coalesce(level * F.col("weight"), F.col("cap").cast("double")))
    return (
        levels.withColumn("target", target)
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
        .select("source", "source_size", "target", "rate")
    )


def _draw(doc_id: Column, seed: Column) -> Column:
    """A number in [0, 1) from the id and a seed."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, seed), 11) / F.lit(float(1 << 53))


def _join_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Join a per-source table; a source with many documents is split by adaptive execution."""
    named = plan.withColumnRenamed("source", "_source")
    return docs.join(named, docs["source"].eqNullSafe(named["_source"]), "left").drop("_source")


def choose_seeds(sizes: DataFrame, targets: DataFrame, doc_id: str = "doc_id", seeds: int = SEEDS) -> DataFrame:
    """Add to each source the hash seed whose extra copies come nearest to its target."""
    fraction = F.col("rate") - F.floor("rate")
    extra = [
        F.sum(F.when(_draw(F.col(doc_id), F.lit(seed)) < fraction, F.col("size")).otherwise(0)).alias(f"extra_{seed}")
        for seed in range(seeds)
    ]
    sums = _join_plan(sizes, targets).groupBy("source", "source_size", "target", "rate").agg(*extra)
    misses = F.array(*[F.abs(F.col(f"extra_{seed}") - fraction * F.col("source_size")) for seed in range(seeds)])
    return sums.select(
        "source", "source_size", "target", "rate",
        (F.array_position(misses, F.array_min(misses)) - 1).cast("int").alias("seed"),
    )


def plan_mix(sizes: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The mix: one row per source with size, target, repetition rate and hash seed."""
    targets = materialize(source_targets(sizes), "mix-targets")
    return materialize(choose_seeds(sizes, targets, doc_id), "mix-plan")


def count_copies(docs: DataFrame, plan: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Add the plan's columns and ``copies``, how often each document is emitted."""
    clash = [c for c in docs.columns if c in (*PLAN_COLUMNS, "copies")]
    whole = F.floor("rate")
    extra = F.when(_draw(F.col(doc_id), F.col("seed")) < F.col("rate") - whole, 1).otherwise(0)
    return _join_plan(docs.drop(*clash), plan).withColumn("copies", (whole + extra).cast("int"))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The mixed corpus: the input's rows and columns, each row repeated as the mix says.

    Only (id, source, size) is written and aggregated; texts are read once more
    and never shuffled while the per-source plan is small enough to broadcast.
    """
    sizes = materialize(docs.select(doc_id, "source", word_count(F.col(text)).alias("size")), "mix-sizes")
    rows = docs.select(doc_id, "source", F.struct(*docs.columns).alias("_row"))
    return (
        count_copies(rows, plan_mix(sizes, doc_id), doc_id)
        .select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
        .select("_row.*")
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    return count_copies(sizes, plan_mix(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
