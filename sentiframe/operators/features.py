"""Term statistics, vocabulary selection and sparse term vectors.

The expensive part of training is one pass over the analysed corpus: each
document's terms are counted inside the row (sort and run-length count, no
shuffle), one row per distinct (document, term) is emitted, and a single
``groupBy(term)`` with map-side partial aggregation yields occurrences and
per-class document frequencies.  Everything else in the model is computed from
that table, so the text is analysed once per fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiframe.functions.text import term_counts
from sentiframe.sources.storage import materialize

VOCABULARY_SIZE = 1 << 18


def term_statistics(train: DataFrame, label_col: str = "label", terms_col: str = "terms") -> DataFrame:
    """``term, occurrences, df, df_0, df_1`` over all distinct terms."""
    per_doc = train.select(
        F.col(label_col).alias("_label"),
        F.explode_outer(term_counts(F.col(terms_col))).alias("_tc"),
    ).where(F.col("_tc").isNotNull())
    return per_doc.groupBy(F.col("_tc.term").alias("term")).agg(
        F.sum("_tc.n").alias("occurrences"),
        F.count(F.lit(1)).alias("df"),
        F.count_if(F.col("_label") == 0.0).alias("df_0"),
        F.count_if(F.col("_label") == 1.0).alias("df_1"),
    )


def added_statistics(*parts: DataFrame) -> DataFrame:
    """The term statistics of several sets of documents together."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("term").agg(*[F.sum(c).alias(c) for c in ("occurrences", "df", "df_0", "df_1")])


def class_counts(train: DataFrame, label_col: str = "label") -> dict[float, int]:
    """Training rows per class, as a two-entry dict (only the label column is read)."""
    rows = train.groupBy(F.col(label_col).alias("label")).count().collect()
    counts = {0.0: 0, 1.0: 0}
    for r in rows:
        counts[float(r["label"])] = int(r["count"])
    return counts


def occurrence_cutoff(stats: DataFrame, size: int) -> tuple[int, int, int] | None:
    """``(cutoff, n_above, n_tied)`` for the ``size``-th most frequent term; None if fewer terms.

    ``cutoff`` is that term's occurrence count, ``n_above`` the number of terms
    with more occurrences (fewer than ``size``) and ``n_tied`` the number with
    exactly ``cutoff``.  Works on the histogram of occurrence counts, whose
    length is bounded by sqrt(2 * total occurrences), so the single-partition
    window below stays small whatever the corpus size.
    """
    hist = stats.groupBy("occurrences").agg(F.count(F.lit(1)).alias("n_terms"))
    running = F.sum("n_terms").over(
        Window.orderBy(F.desc("occurrences")).rowsBetween(Window.unboundedPreceding, 0)
    )
    row = (
        hist.withColumn("at_least", running)
        .where(F.col("at_least") >= size)
        .orderBy(F.desc("occurrences"))
        .first()
    )
    if row is None:
        return None
    return int(row["occurrences"]), int(row["at_least"] - row["n_terms"]), int(row["n_terms"])


def smallest_terms(rows: DataFrame, count: int) -> DataFrame:
    """The ``count`` rows with the smallest ``term`` (code-point order), without a single-task merge.

    Rows are range-partitioned on ``term`` and written once (so the partition
    of every row is fixed); per-partition counts (one row per partition) give
    the partitions taken whole and the one boundary partition, inside which an
    ordered top-k picks the rest.
    """
    spark = rows.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    ranged = materialize(
        rows.repartitionByRange(n, "term").withColumn("_part", F.spark_partition_id()), "term-ranges"
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).orderBy("_part").collect()
    whole, taken, boundary = [], 0, None
    for r in sizes:
        if taken + r["n"] <= count:
            whole.append(r["_part"])
            taken += r["n"]
        else:
            boundary = r["_part"]
            break
    out = ranged.where(F.col("_part").isin(whole)) if whole else ranged.limit(0)
    if boundary is not None and count > taken:
        edge = ranged.where(F.col("_part") == boundary).orderBy("term").limit(count - taken)
        out = out.unionByName(edge)
    return out.drop("_part")


def select_vocabulary(stats: DataFrame, size: int = VOCABULARY_SIZE, max_merge_rows: int | None = None) -> DataFrame:
    """The ``size`` most frequent terms, ties by term (code-point order), numbered by rank.

    Keeps every column of ``stats`` and adds ``term_id`` (0-based rank).  The
    histogram cut-off splits the terms into those kept for sure (more
    occurrences than the cut-off, fewer than ``size``) and those tied at the
    cut-off, of which the smallest by term are kept.  A small tie group is
    cut with an ordered top-k; one larger than ``max_merge_rows`` (default
    4 x ``size``) is cut by range partitioning, so no task ever merges more
    than a bounded number of rows.
    """
    limit = 4 * size if max_merge_rows is None else max_merge_rows
    cut = occurrence_cutoff(stats, size)
    if cut is None:
        top = stats
    else:
        cutoff, n_above, n_tied = cut
        above = stats.where(F.col("occurrences") > cutoff)
        tied = stats.where(F.col("occurrences") == cutoff)
        need = size - n_above
        if n_tied <= limit:
            chosen = tied.orderBy("term").limit(need)
        else:
            chosen = smallest_terms(tied, need)
        top = above.unionByName(chosen)
    rank = F.row_number().over(Window.orderBy(F.desc("occurrences"), F.asc("term"))) - 1
    return top.withColumn("term_id", rank.cast("int"))


def binary_term_vectors(
    docs: DataFrame, vocabulary: DataFrame, key_col: str, terms_col: str = "terms",
    broadcast_vocabulary: bool = True,
) -> DataFrame:
    """``key_col, term_ids``: ascending distinct vocabulary ids present in each row.

    The vocabulary (at most ``VOCABULARY_SIZE`` rows) is broadcast; unknown
    terms are dropped and a row with none gets an empty array.
    """
    vocab = vocabulary.select("term", "term_id")
    if broadcast_vocabulary:
        vocab = F.broadcast(vocab)
    exploded = docs.select(key_col, F.explode_outer(F.array_distinct(F.col(terms_col))).alias("term"))
    joined = exploded.join(vocab, "term", "left")
    return joined.groupBy(key_col).agg(
        F.array_sort(F.array_compact(F.collect_list("term_id"))).alias("term_ids")
    )
