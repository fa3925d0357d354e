"""Scoring documents with a fitted model.

For each document, ``score_c = log_prior(c) + sum idf(t) * theta_c(t)`` over
its distinct vocabulary terms.  The plan: explode each row's distinct terms
(``explode_outer`` keeps rows without terms), left-join the term weights
(broadcast when the measured size allows, else a shuffle join), and sum per
row key.  Rows of one document are adjacent in the partition, so the partial
aggregation before the shuffle already reduces them to about one row per
document.  Large payload columns (the text) are not copied per term: they are
joined back by row key after scoring.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiframe.functions.text import analyze
from sentiframe.operators.model import NaiveBayesModel

SCORE_COLUMNS = ("score_0", "score_1", "margin", "p_negative", "p_positive", "prediction")


def term_weights(model: NaiveBayesModel) -> DataFrame:
    weights = model.terms.select(
        "term",
        (F.col("idf") * F.col("theta_0")).alias("_w0"),
        (F.col("idf") * F.col("theta_1")).alias("_w1"),
    )
    return F.broadcast(weights) if model.broadcastable else weights


def score_columns(score_0: Column, score_1: Column) -> list[Column]:
    margin = score_1 - score_0
    return [
        score_0.alias("score_0"),
        score_1.alias("score_1"),
        margin.alias("margin"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(margin))).alias("p_negative"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("p_positive"),
        F.when(score_1 > score_0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    ]


def score_terms(
    model: NaiveBayesModel,
    docs: DataFrame,
    key_col: str,
    terms_col: str = "terms",
    carry: Sequence[str] = (),
) -> DataFrame:
    """``key_col, *carry, score_0, score_1, margin, p_negative, p_positive, prediction``.

    ``docs`` holds one row per ``key_col`` value; ``carry`` columns should be
    small (ids, labels, timestamps): they ride along the exploded rows.
    """
    exploded = docs.select(
        key_col, *carry, F.explode_outer(F.array_distinct(F.col(terms_col))).alias("term")
    )
    joined = exploded.join(term_weights(model), "term", "left")
    sums = joined.groupBy(key_col, *carry).agg(
        F.coalesce(F.sum("_w0"), F.lit(0.0)).alias("_s0"),
        F.coalesce(F.sum("_w1"), F.lit(0.0)).alias("_s1"),
    )
    s0 = F.lit(model.log_prior_0) + F.col("_s0")
    s1 = F.lit(model.log_prior_1) + F.col("_s1")
    return sums.select(key_col, *carry, *score_columns(s0, s1))


def predict_text(
    model: NaiveBayesModel,
    docs: DataFrame,
    text_col: str,
    key_col: str,
    carry: Sequence[str] = (),
    attach: Sequence[str] = (),
) -> DataFrame:
    """Analyse ``text_col`` and score every row of ``docs``.

    ``key_col`` must be unique per row (see ``with_row_key``, applied at the
    scan, since ids may repeat and repeated rows are scored each time).
    ``attach`` columns (large ones such as the text) are joined back by key.
    """
    terms = docs.select(key_col, *carry, analyze(F.col(text_col)).alias("_terms"))
    scored = score_terms(model, terms, key_col, "_terms", carry)
    if attach:
        scored = scored.join(docs.select(key_col, *attach), key_col)
    return scored
