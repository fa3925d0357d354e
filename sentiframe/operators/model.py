"""Multinomial Naive Bayes over IDF-weighted term presence.

The fitted model is two small tables:

* ``terms``: ``term, term_id, occurrences, df, idf, theta_0, theta_1``, one
  row per vocabulary term (at most 2^18 rows);
* ``classes``: ``label, n_docs, log_prior``, two rows.

With N training rows, N_c of class c, V vocabulary terms and smoothing a:
``idf(t) = ln((N + 1) / (df(t) + 1))``, ``W(c, t) = df_c(t) * idf(t)``,
``theta_c(t) = ln((W(c, t) + a) / (sum_u W(c, u) + a * V))`` and
``log_prior(c) = ln((N_c + a) / (N + 2a))``.

Both tables are written to shared storage when fitted, so scoring never
re-runs the fit.  Their byte size is measured at fit time and decides whether
scoring broadcasts the term table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.operators.features import (
    VOCABULARY_SIZE,
    added_statistics,
    class_counts,
    select_vocabulary,
    term_statistics,
)
from sentiframe.sources.storage import materialize

SMOOTHING = 0.84
# Largest term table that scoring broadcasts; larger tables are shuffle-joined.
MAX_BROADCAST_BYTES = 512 * 1024 * 1024

TERMS_SCHEMA = (
    "term string, term_id int, occurrences bigint, df bigint, idf double, "
    "theta_0 double, theta_1 double"
)
CLASSES_SCHEMA = "label double, n_docs bigint, log_prior double"


@dataclass(frozen=True)
class NaiveBayesModel:
    terms: DataFrame
    classes: DataFrame
    log_prior_0: float
    log_prior_1: float
    vocabulary_size: int
    term_bytes: int
    smoothing: float = SMOOTHING

    @property
    def broadcastable(self) -> bool:
        return self.term_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(terms: DataFrame) -> DataFrame:
    """A table with one row per vocabulary term, marked for broadcast unless its terms are too long for it."""
    size = terms.agg(F.sum(F.length("term") + 48)).first()[0] or 0
    return F.broadcast(terms) if size <= MAX_BROADCAST_BYTES else terms


def require_both_classes(counts: dict[float, int]) -> None:
    missing = [label for label in (0.0, 1.0) if counts.get(label, 0) == 0]
    if missing:
        raise ValueError(
            f"training data has no row of class {', '.join(str(m) for m in missing)}; "
            "both classes 0 and 1 are needed"
        )


def class_table(spark: SparkSession, counts: dict[float, int], smoothing: float) -> DataFrame:
    n = counts[0.0] + counts[1.0]
    rows = [
        (label, counts[label], math.log((counts[label] + smoothing) / (n + 2 * smoothing)))
        for label in (0.0, 1.0)
    ]
    return spark.createDataFrame(rows, CLASSES_SCHEMA)


def vocabulary_with_idf(stats: DataFrame, counts: dict[float, int], size: int = VOCABULARY_SIZE) -> DataFrame:
    """Vocabulary rows (with ``df_0``, ``df_1``) plus ``idf``, written to storage."""
    n = sum(counts.values())
    vocab = select_vocabulary(stats, size)
    vocab = vocab.withColumn("idf", F.log(F.lit(float(n + 1)) / (F.col("df") + F.lit(1.0))))
    return materialize(vocab, "vocabulary")


def model_from_vocabulary(
    vocab: DataFrame, counts: dict[float, int], smoothing: float = SMOOTHING
) -> NaiveBayesModel:
    """Class likelihoods and priors from a vocabulary table with idf and class dfs."""
    require_both_classes(counts)
    spark = vocab.sparkSession
    w0 = F.col("df_0") * F.col("idf")
    w1 = F.col("df_1") * F.col("idf")
    totals = vocab.agg(
        F.sum(w0).alias("s0"), F.sum(w1).alias("s1"), F.count(F.lit(1)).alias("v"),
        F.sum(F.length("term") + 48).alias("bytes"),
    ).first()
    v = int(totals["v"])
    s0 = float(totals["s0"] or 0.0)
    s1 = float(totals["s1"] or 0.0)
    a = float(smoothing)
    terms = vocab.select(
        "term", "term_id", "occurrences", "df", "idf",
        F.log((w0 + F.lit(a)) / F.lit(s0 + a * v)).alias("theta_0"),
        F.log((w1 + F.lit(a)) / F.lit(s1 + a * v)).alias("theta_1"),
    )
    terms = materialize(terms, "model-terms")
    classes = class_table(spark, counts, a)
    n = counts[0.0] + counts[1.0]
    return NaiveBayesModel(
        terms=terms,
        classes=classes,
        log_prior_0=math.log((counts[0.0] + a) / (n + 2 * a)),
        log_prior_1=math.log((counts[1.0] + a) / (n + 2 * a)),
        vocabulary_size=v,
        term_bytes=int(totals["bytes"] or 0),
        smoothing=a,
    )


def fit_from_statistics(
    stats: DataFrame, counts: dict[float, int], smoothing: float = SMOOTHING,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> NaiveBayesModel:
    require_both_classes(counts)
    return model_from_vocabulary(vocabulary_with_idf(stats, counts, vocabulary_size), counts, smoothing)


@dataclass(frozen=True)
class TrainingSummary:
    statistics: DataFrame
    vocabulary: DataFrame
    counts: dict
    model: NaiveBayesModel


@dataclass(frozen=True)
class Vocabulary:
    statistics: DataFrame
    vocabulary: DataFrame
    counts: dict


def fit_vocabulary(
    train: DataFrame, label_col: str = "label", terms_col: str = "terms", vocabulary_size: int = VOCABULARY_SIZE
) -> Vocabulary:
    """Term statistics and vocabulary with IDF; a class may be absent."""
    counts = {0.0: 0, 1.0: 0} | class_counts(train, label_col)
    stats = materialize(term_statistics(train, label_col, terms_col), "term-statistics")
    return Vocabulary(stats, vocabulary_with_idf(stats, counts, vocabulary_size), counts)


def fit(
    train: DataFrame,
    label_col: str = "label",
    terms_col: str = "terms",
    smoothing: float = SMOOTHING,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> TrainingSummary:
    """Fit the model on ``label`` (0.0/1.0) and ``terms`` rows.

    One pass analyses the text and aggregates the term statistics, which are
    written to storage; the class counts read only the label column.
    """
    counts = class_counts(train, label_col)
    require_both_classes(counts)
    stats = materialize(term_statistics(train, label_col, terms_col), "term-statistics")
    vocab = vocabulary_with_idf(stats, counts, vocabulary_size)
    model = model_from_vocabulary(vocab, counts, smoothing)
    return TrainingSummary(statistics=stats, vocabulary=vocab, counts=counts, model=model)


def fit_more(
    fitted: TrainingSummary, more: DataFrame, label_col: str = "label", terms_col: str = "terms",
    vocabulary_size: int = VOCABULARY_SIZE,
) -> TrainingSummary:
    """The fit on an earlier fit's rows and ``more``, of which only the latter are read."""
    added = class_counts(more, label_col)
    counts = {label: n + added[label] for label, n in fitted.counts.items()}
    both = added_statistics(fitted.statistics, term_statistics(more, label_col, terms_col))
    stats = materialize(both, "term-statistics")
    vocab = vocabulary_with_idf(stats, counts, vocabulary_size)
    model = model_from_vocabulary(vocab, counts, fitted.model.smoothing)
    return TrainingSummary(statistics=stats, vocabulary=vocab, counts=counts, model=model)


def save(model: NaiveBayesModel, path: str) -> None:
    """Write the term and class tables under ``path`` (fails if it exists)."""
    model.terms.write.mode("errorifexists").parquet(f"{path}/terms")
    model.classes.write.mode("errorifexists").parquet(f"{path}/classes")


def load(spark: SparkSession, path: str) -> NaiveBayesModel:
    """Read a stored model back; nothing is refitted."""
    terms = spark.read.schema(TERMS_SCHEMA).parquet(f"{path}/terms")
    classes = spark.read.schema(CLASSES_SCHEMA).parquet(f"{path}/classes")
    priors = {float(r["label"]): float(r["log_prior"]) for r in classes.collect()}
    sizes = terms.agg(F.count(F.lit(1)).alias("v"), F.sum(F.length("term") + 48).alias("b")).first()
    return NaiveBayesModel(
        terms=terms,
        classes=classes,
        log_prior_0=priors[0.0],
        log_prior_1=priors[1.0],
        vocabulary_size=int(sizes["v"]),
        term_bytes=int(sizes["b"] or 0),
    )
