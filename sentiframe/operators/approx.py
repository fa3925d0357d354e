"""Approximate vocabulary from lossy per-batch counts.

Exact term statistics shuffle one row per distinct (partition, term), and
most one- to four-word terms are rare, so nearly every occurrence crosses the
network.  Here each Arrow batch of a partition counts its own terms and
keeps its ``size`` most frequent terms and all those above ``epsilon`` times
the batch's occurrences; at most ``max(size, 1 / epsilon)`` terms per batch are
shuffled.
A term loses at most ``epsilon * M`` occurrences in total (M = all
occurrences), so the summed counts underestimate by at most ``epsilon * M``
and the top ``size`` terms by estimated count satisfy: every term whose exact
count exceeds ``c + epsilon * M`` is kept and every kept term has an exact
count of at least ``c - epsilon * M`` (c = count of the last exactly-kept
term).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCHEMA = "term string, n bigint"


def _lossy_counts(epsilon: float, terms_col: str, size: int):
    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        for batch in batches:
            flat = pc.list_flatten(batch.column(terms_col))
            total = len(flat)
            if total == 0:
                continue
            counts = pc.value_counts(flat)
            values = counts.field("values")
            n = counts.field("counts").cast(pa.int64())
            frequent = pc.sum(pc.greater(n, pa.scalar(epsilon * total))).as_py()
            order = pc.sort_indices(
                pa.table({"n": n, "term": values}), sort_keys=[("n", "descending"), ("term", "ascending")]
            )
            keep = order[: max(frequent, size)]
            yield pa.RecordBatch.from_arrays([values.take(keep), n.take(keep)], names=["term", "n"])

    return run


def approximate_top_terms(docs: DataFrame, terms_col: str, size: int, epsilon: float = 1e-4) -> DataFrame:
    """``term, occurrences`` (estimates) of about the ``size`` most frequent terms."""
    partial = docs.select(terms_col).mapInArrow(_lossy_counts(epsilon, terms_col, size), _SCHEMA)
    summed = partial.groupBy("term").agg(F.sum("n").alias("occurrences"))
    return summed.orderBy(F.desc("occurrences"), F.asc("term")).limit(size)
