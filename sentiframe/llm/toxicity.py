"""Toxicity scores from positive and unlabelled texts.

Only confirmed toxic examples are taken from the labels; everything else is
unlabelled text that may be toxic too.  A linear classifier minimises the
non-negative positive-unlabelled risk: the class prior corrects for toxic texts
among the unlabelled ones, and the estimated risk of the clean class is kept
from falling below zero, which would be overfitting.

A text is the set of its words and their inner letter groups, so inflected and
compounded words count too.  The classifier is fitted on a bounded sample; all
texts are scored whole.

Odd input: null and empty texts get the score of a text without any evidence;
repeated rows are scored each on its own; documents without a label row are
unlabelled; without toxic examples every score is 0.  Scoring returns ids and
scores only; filtering leaves all columns as they are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.sources.tables import read_table, spread

#: Documents the classifier is fitted on, at most.
TOXIC_SAMPLE = 2_000
UNLABELLED_SAMPLE = 5_000
#: Most telling features kept.
FEATURES = 2_000
#: Pull of the weights towards zero.
SHRINKAGE = 3e-4
GROUP_LENGTHS = (4, 5)
EDGES = ".,;:!?\"'()[]"
REMEMBERED = 400_000


class Model(NamedTuple):
    features: np.ndarray  # sorted feature hashes
    weights: np.ndarray
    bias: float


def word_features(word: str) -> set[int]:
    """Hashes of the word and of its letter groups; ^ and $ mark its ends."""
    marked = f"^{word}$"
    groups = {marked[i : i + n] for n in GROUP_LENGTHS for i in range(len(marked) - n + 1)}
    return {zlib.crc32(group.encode("utf-8", "surrogatepass")) for group in groups | {marked}}


def words_of(text: str | None) -> set[str]:
    return {word.strip(EDGES) for word in (text or "").lower().split()} - {""}


def held_out(doc_id: Column) -> Column:
    """One document in five is never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def _features(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [
            np.fromiter(set().union(*map(word_features, words_of(text))), dtype=np.uint32).tobytes()
            for text in batch["text"]
        ]
        yield pd.DataFrame({"toxic": batch["toxic"], "features": found})


def sample(docs: DataFrame, labels: DataFrame) -> tuple[list[np.ndarray], list[np.ndarray], float]:
    """Features of toxic and of unlabelled documents, and the share of toxic ones among labelled documents."""
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    order = F.xxhash64("doc_id")
    toxic = known.where("toxic = 1").orderBy(order, "doc_id").limit(TOXIC_SAMPLE).select("doc_id", "toxic")
    others = (
        docs.select("doc_id").where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
        .limit(UNLABELLED_SAMPLE).select("doc_id", F.lit(0).alias("toxic"))
    )
    chosen = toxic.select("doc_id", F.col("toxic").cast("int").alias("toxic")).union(others)
    # The sample is bounded above, so it is small enough to broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    rows = texts.mapInPandas(_features, "toxic int, features binary").toPandas()
    sets = [np.frombuffer(data, dtype=np.uint32) for data in rows["features"]]
    positive = rows["toxic"].to_numpy() == 1
    return [s for s, p in zip(sets, positive) if p], [s for s, p in zip(sets, positive) if not p], float(prior)


def _telling(toxic: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """The features whose share among toxic texts differs most surely from that among the others."""
    names, counts = np.unique(np.concatenate(toxic), return_counts=True)
    names, counts = names[counts >= 3], counts[counts >= 3]
    other_names, other_counts = np.unique(np.concatenate(others), return_counts=True)
    place = np.searchsorted(other_names, names).clip(max=len(other_names) - 1)
    matched = np.where(other_names[place] == names, other_counts[place], 0)
    share, other_share = counts / len(toxic), matched / len(others)
    spread_ = np.sqrt(share * (1 - share) / len(toxic) + (other_share + 1 / len(others)) / len(others))
    best = np.argsort(-np.abs(share - other_share) / spread_, kind="stable")[:FEATURES]
    return np.sort(names[best])


def _matrix(sets: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    return np.stack([np.isin(features, s) for s in sets]).astype(np.float32)


def fit(toxic: list[np.ndarray], others: list[np.ndarray], prior: float, steps: int = 400) -> Model:
    """Minimise the non-negative risk of a linear classifier with logistic loss by Adam."""
    if not toxic or not others:
        return Model(np.zeros(0, np.uint32), np.zeros(0), -50.0)
    features = _telling(toxic, others)
    p, u = _matrix(toxic, features), _matrix(others, features)
    prior = min(max(prior, 0.001), 0.999)
    weights, mean, square = np.zeros(p.shape[1] + 1), 0.0, 0.0
    weights[-1] = np.log(prior / (1 - prior))
    late = np.zeros_like(weights)  # sum over the second half of the steps, which evens out their back and forth
    for step in range(1, steps + 1):
        slim = weights[:-1].astype(np.float32)
        score_p, score_u = p @ slim + weights[-1], u @ slim + weights[-1]
        clean_risk = np.logaddexp(0, score_u).mean() - prior * np.logaddexp(0, score_p).mean()
        prob_p, prob_u = 1 / (1 + np.exp(-score_p)), 1 / (1 + np.exp(-score_u))
        pull_p = prior * (prob_p - 1) / len(p)
        push_p, push_u = -prior * prob_p / len(p), prob_u / len(u)
        if clean_risk < 0:  # step back from a negative risk instead of following it
            pull_p, push_p, push_u = 0 * pull_p, -push_p, -push_u
        on_p = pull_p + push_p
        slope = np.append(on_p.astype(np.float32) @ p + push_u.astype(np.float32) @ u, on_p.sum() + push_u.sum())
        slope[:-1] += SHRINKAGE * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights = weights - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        late += weights * (2 * step > steps)
    late /= steps - steps // 2
    return Model(features, late[:-1], float(late[-1]))


def _score(batches: Iterable[pd.DataFrame], model: Model) -> Iterator[pd.DataFrame]:
    weight = dict(zip(model.features.tolist(), model.weights.tolist()))
    known: dict[str, frozenset[int]] = {}
    for batch in batches:
        scores = []
        for text in batch["text"]:
            words, found = words_of(text), set()
            if len(known) > REMEMBERED:
                known.clear()
            for word in words:
                hits = known.get(word)
                if hits is None:
                    hits = known[word] = frozenset(word_features(word) & weight.keys())
                if hits:
                    found |= hits
            scores.append(model.bias + sum(weight[f] for f in sorted(found)))
        yield batch.drop(columns="text").assign(score=1 / (1 + np.exp(-np.clip(scores, -500, 500))))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Rows (doc_id, score) for every document's whole text."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        lambda it: _score(it, model), "doc_id long, score double"
    )


def remove_toxic(docs: DataFrame, labels: DataFrame, model: Model | None = None) -> DataFrame:
    """The documents whose score is below one half, with all their columns."""
    model = model or fit(*sample(docs, labels))

    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in _score((part.to_frame("text") for part in texts), model):
            yield batch["score"]

    return docs.where(F.pandas_udf(scores, "double")("text") < 0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the documents is held out."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    model = fit(*sample(docs, read_table(spark, data_dir, "labels")))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
