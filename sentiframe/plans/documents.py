"""Jobs over the document tables: toxicity and quality classifiers.

``documents`` (doc_id, text, ...) joined to ``labels`` (doc_id, quality,
toxic) on ``doc_id``; a document without a labels row is unlabelled.  A label
column counts when it holds 0 or 1; other or null values are neither trained
nor scored.  Both tables grow with the data, so the join is a shuffle join on
``doc_id`` (no side has a size bound to broadcast); only ``doc_id``, the text
and the label cross the shuffle, and the text is analysed after the join, on
the already distributed rows.  Both sides are hash-partitioned on ``doc_id``
with an explicit partition count, so the join adds no exchange and adaptive
execution does not merge the join's output into a few partitions: the text
analysis after it is CPU-bound and needs every core.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.functions.text import analyze
from sentiframe.operators import evaluation
from sentiframe.operators import model as nb
from sentiframe.operators import scoring
from sentiframe.sources.tables import read_table, spread, with_row_key

HOLDOUT_MODULUS = 5


def by_doc_id(df: DataFrame) -> DataFrame:
    """Hash-partition on ``doc_id`` into max(shuffle partitions, cores) partitions."""
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, "doc_id")


def labelled_documents(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """``doc_id, text, label`` (0.0/1.0) for documents with a valid ``label``."""
    docs = by_doc_id(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col(label).alias("_y"))
    joined = docs.join(by_doc_id(labels.where(F.col("_y").isin(0, 1))), "doc_id")
    return joined.select("doc_id", "text", F.col("_y").cast("double").alias("label"))


def _fit(rows: DataFrame) -> nb.NaiveBayesModel:
    train = rows.select("label", analyze(F.col("text")).alias("terms"))
    return nb.fit(train).model


def holdout_scores(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Train on labelled documents whose doc_id is not a multiple of 5, score the rest."""
    rows = labelled_documents(spark, data_dir, label)
    held_out = (F.col("doc_id") % HOLDOUT_MODULUS) == 0
    model = _fit(rows.where(~held_out))
    scored = scoring.predict_text(model, rows.where(held_out), "text", "doc_id", carry=("label",))
    return scored.select("doc_id", "label", "prediction", "p_positive", "margin")


def holdout_metrics(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    scored = holdout_scores(spark, data_dir, label)
    counts = evaluation.with_areas(evaluation.confusion_counts(scored))
    return counts.select(
        "tp", "fp", "fn", "tn", "area_under_pr", "area_under_pr_legacy", "area_under_roc",
        evaluation.percent(F.col("area_under_pr_legacy")).alias("pr_percent"),
        evaluation.percent(F.col("area_under_roc")).alias("roc_percent"),
    )


def toxicity_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_scores(spark, data_dir, "toxic")


def toxicity_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_metrics(spark, data_dir, "toxic")


def quality_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_scores(spark, data_dir, "quality")


def quality_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_metrics(spark, data_dir, "quality")


def toxicity_model(spark: SparkSession, data_dir: str) -> nb.NaiveBayesModel:
    """Model fitted on every document with a valid toxic label."""
    return _fit(labelled_documents(spark, data_dir, "toxic"))


def score_unlabeled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    model = toxicity_model(spark, data_dir)
    docs = by_doc_id(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    labelled = by_doc_id(read_table(spark, data_dir, "labels").select("doc_id"))
    unlabelled = docs.join(labelled, "doc_id", "left_anti")
    scored = scoring.predict_text(model, unlabelled, "text", "doc_id")
    return scored.select("doc_id", "prediction", "p_positive", "margin")


def score_conversation_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turn scored on its own text; repeated turns are scored each time."""
    model = toxicity_model(spark, data_dir)
    turns = spread(with_row_key(read_table(spark, data_dir, "conversations")))
    scored = scoring.predict_text(model, turns, "text", "_row", carry=("conv_id", "turn", "role"))
    return scored.select("conv_id", "turn", "role", "prediction", "p_positive", "margin")


def score_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw HTML analysed as plain text, so tag names count as words."""
    model = toxicity_model(spark, data_dir)
    pages = spread(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    scored = scoring.predict_text(model, pages, "html", "page_id", carry=("url",))
    return scored.select("page_id", "url", "prediction", "p_positive", "margin")
