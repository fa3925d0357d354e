"""Hard negatives for training embeddings, by slot-decomposed selection.

An anchor's positives are the nearest vectors of its own label.  A hard negative
for a positive is a vector of another label whose score lies in a window below
the positive's own score.  The windows of one anchor overlap, but their upper
limits cut the scores into disjoint slots.  Each block of vectors keeps only the
best few per slot, blocks are merged slot by slot, and every window reads its
answer from the merged slots in descending order.

Anchors meet all vectors in blocks of bounded size, so no task and no broadcast
grows with the table.

Scores are integer inner products of vectors scaled and rounded down.  They are
exact while they stay below 2^53.

Odd input: rows with a null id, label or vector, or with a component that is
null or not finite, take no part; of rows with the same id the smallest (label,
vector) counts; shorter vectors are read as if zeros followed; ties go to the
smaller id; an anchor without positives, or a positive with a score below zero,
has no negatives; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiframe.sources.storage import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative's score, as a percentage of the positive's: at least, at most.
WINDOW = (30, 90)
#: Vectors and anchors that meet in one task.
VECTOR_BLOCK = 4096
ANCHOR_BLOCK = 4096

BLOCKS = ["anchor_block", "vector_block"]


def prepare(vectors: DataFrame, vec_id: str = "vec_id", label: str = "label", embedding: str = "embedding") -> DataFrame:
    """Rows (vec_id, label, vector) with whole components, one per id."""
    values = F.col(embedding)
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & values.isNotNull() & finite)
    whole = F.transform(values, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    rows = usable.select(F.col(vec_id).cast("long").alias("vec_id"), F.struct(F.col(label).alias("label"), whole.alias("vector")).alias("row"))
    return materialize(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of equal width."""
    values = column.combine_chunks()
    sizes = values.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values.flatten().to_numpy(zero_copy_only=False)
    return out


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def _meet(
    vectors: DataFrame, anchors: DataFrame, choose: Callable, columns: list[str], schema: str
) -> DataFrame:
    """Let every block of anchors meet every block of vectors.

    ``choose`` gets one anchor (its row), the scores, ids and labels of a block
    of vectors, and returns (places, *values) of what it keeps.
    """
    n_vectors, n_anchors = vectors.count(), anchors.count()
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    v_blocks, a_blocks = 1 + n_vectors // VECTOR_BLOCK, 1 + n_anchors // ANCHOR_BLOCK

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own)
        return rows.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other)).groupBy(*BLOCKS)

    def score(own: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and others.num_rows:
            scores = _matrix(own["vector"], width) @ _matrix(others["vector"], width).T
            ids, labels = others["vec_id"].to_numpy(), others["label"].to_numpy()
            for row, anchor in zip(scores, own.drop_columns(["vector"]).to_pylist()):
                places, *values = choose(anchor, row, ids, labels)
                found.append((np.full(len(places), anchor["vec_id"]), *values, ids[places], row[places].astype(np.int64)))
        parts = [np.concatenate(part) for part in zip(*found)] or [[] for _ in columns]
        return pa.table([pa.array(part, pa.int64()) for part in parts], columns)

    left = dealt(anchors, "anchor_block", a_blocks, "vector_block", v_blocks)
    return left.cogroup(dealt(vectors, "vector_block", v_blocks, "anchor_block", a_blocks)).applyInArrow(score, schema)


def _first_of(rows: DataFrame, keys: list[str], other: str, k: int) -> DataFrame:
    """The ``k`` highest scores per key, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_positives(vectors: DataFrame, anchors: DataFrame, k: int = POSITIVES) -> DataFrame:
    """Rows (anchor_id, positive_id, score): each anchor's ``k`` nearest other vectors of its label."""
    def same_label(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> tuple:
        alike = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        return (alike[best(scores[alike], ids[alike], k)],)

    columns = ["anchor_id", "positive_id", "score"]
    found = _meet(vectors, anchors, same_label, columns, "anchor_id long, positive_id long, score long")
    return _first_of(found, ["anchor_id"], "positive_id", k).drop("rank")


def slot_limits(scores: Column, window: tuple[int, int]) -> tuple[Column, Column]:
    """The ascending upper limits of the windows of these scores, and the lowest score any window takes."""
    usable = F.filter(scores, lambda s: s >= 0)
    uppers = F.array_sort(F.array_distinct(F.transform(usable, lambda s: F.floor(s * window[1] / 100))))
    return uppers, F.ceil(F.array_min(usable) * window[0] / 100)


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` comes from ``prepare``; ``is_anchor`` picks the anchors by ``vec_id``.
    """
    anchors = materialize(vectors.where(is_anchor), "anchors")
    chosen = materialize(nearest_positives(vectors, anchors, positives), "positives")
    uppers, lowest = slot_limits(F.collect_list("score"), window)
    slots = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(uppers.alias("uppers"), lowest.alias("lowest"))

    def per_slot(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> tuple:
        limits = np.array(anchor["uppers"])
        other = np.flatnonzero((labels != anchor["label"]) & (scores >= anchor["lowest"]) & (scores <= limits[-1]))
        slot = np.searchsorted(limits, scores[other])
        kept = [other[slot == s][best(scores[other[slot == s]], ids[other[slot == s]], negatives)] for s in range(len(limits))]
        return np.concatenate(kept), np.repeat(np.arange(len(limits)), [len(part) for part in kept])

    asked = anchors.join(slots.where(F.size("uppers") > 0), "vec_id")
    found = _meet(
        vectors, asked, per_slot, ["anchor_id", "slot", "negative_id", "score"],
        "anchor_id long, slot long, negative_id long, score long",
    )
    # At most ``negatives`` per slot and ``positives`` slots are left of each anchor.
    merged = _first_of(found, ["anchor_id", "slot"], "negative_id", negatives).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "negative_id"))).alias("ranked")
    )
    low, high = (F.lit(percent) * F.col("score") for percent in window)
    inside = F.filter("ranked", lambda c: (-100 * c["below"]).between(low, high))
    return (
        chosen.join(merged, "anchor_id")
        .select("anchor_id", "positive_id", "score", F.posexplode(F.slice(inside, 1, negatives)).alias("at", "n"))
        .select(
            "anchor_id", "positive_id", (F.col("at") + 1).cast("long").alias("rank"), "n.negative_id",
            F.col("score").alias("positive_score"), (-F.col("n.below")).alias("negative_score"),
        )
    )
