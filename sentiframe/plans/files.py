"""Jobs over review files (see ``sentiframe.sources.review_files``).

Training reads a labelled file, sets rows with invalid labels aside in a
quarantine output and fits the model once; scoring and evaluation jobs take
the model as an argument.  Stored models are two Parquet tables (terms and
classes) that scoring reads back without refitting.
"""

from __future__ import annotations

import warnings

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiframe.functions.labels import is_valid_label, parse_label
from sentiframe.functions.text import analyze
from sentiframe.operators import evaluation
from sentiframe.operators import model as nb
from sentiframe.operators import scoring
from sentiframe.sources.review_files import (
    read_columns,
    read_review_file,
    single_line,
    write_text_lines,
)
from sentiframe.sources.storage import materialize, new_folder
from sentiframe.sources.tables import deal_out, read_table, with_row_key

LABEL_COLUMN = "sentiment"

# DuckDB statements of what some jobs return, over the tables registered as views
# under their own names; tests run them against the jobs of the same name.
WRITE_REVIEW_TEXT_SQL = """
SELECT id || chr(9) || regexp_replace(review, '\\r\\n|\\r|\\n', ' ', 'g') AS value
FROM review_unlabeled
WHERE review IS NOT NULL
"""

READ_REVIEW_TSV_SQL = """
SELECT id, nullif(sentiment, '') AS sentiment, nullif(review, '') AS review
FROM review_train
"""


def read_review_tsv(spark: SparkSession, path: str) -> DataFrame:
    """``id, sentiment, review`` of a labelled review file, by header name."""
    return read_columns(spark, path, ("id", LABEL_COLUMN, "review"))


def read_escaped_review_tsv(spark: SparkSession, path: str) -> DataFrame:
    """The same for a file whose quotes and backslashes stand behind a backslash."""
    return read_columns(spark, path, ("id", LABEL_COLUMN, "review"), escape="\\")


def _require_label_column(df: DataFrame, path: str) -> None:
    if LABEL_COLUMN not in df.columns:
        raise ValueError(
            f"review file {path} has no '{LABEL_COLUMN}' column and cannot be used for "
            f"training or evaluation; header: {df.columns}"
        )


def _parsed(raw: DataFrame) -> DataFrame:
    """The file parsed once and kept as Parquet.

    One task parses a file, because a record may span lines; the rows are then
    deal_out, so that every core takes part in analysing even a single large file.
    """
    return materialize(deal_out(raw.select("id", LABEL_COLUMN, "review")), "parsed-review-file")


def _labelled_file(spark: SparkSession, path: str) -> DataFrame:
    raw = read_review_file(spark, path)
    _require_label_column(raw, path)
    return _parsed(raw)


def train_from_file(spark: SparkSession, path: str, quarantine_path: str | None = None):
    """Fit on the valid rows of a labelled file; returns (summary, counts row)."""
    parsed = _labelled_file(spark, path)
    valid = is_valid_label(F.col(LABEL_COLUMN))
    if quarantine_path:
        parsed.where(~valid).write.mode("errorifexists").parquet(quarantine_path)
    counts = parsed.agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(~valid).alias("rows_quarantined")
    ).first()
    train = parsed.where(valid).select(
        parse_label(F.col(LABEL_COLUMN)).alias("label"), analyze(F.col("review")).alias("terms")
    )
    return nb.fit(train), counts


def train_review_model(spark: SparkSession, train_path: str, model_path: str) -> DataFrame:
    """Train from a labelled file and store the model under ``model_path``.

    Writes ``quarantine`` (invalid-label rows), ``terms`` and ``classes``; one
    output row of counts.
    """
    fitted, counts = train_from_file(spark, train_path, f"{model_path}/quarantine")
    nb.save(fitted.model, model_path)
    docs = fitted.counts
    return spark.createDataFrame(
        [(counts["rows_read"], counts["rows_quarantined"], docs[0.0] + docs[1.0], docs[0.0], docs[1.0],
          fitted.model.vocabulary_size)],
        "rows_read bigint, rows_quarantined bigint, rows_trained bigint, docs_0 bigint, "
        "docs_1 bigint, vocabulary_size bigint",
    )


def evaluate_rows(model: nb.NaiveBayesModel, rows: DataFrame) -> DataFrame:
    """``evaluate_holdout``'s one-row report for labelled ``id, sentiment, review`` rows."""
    keyed = deal_out(with_row_key(rows), "_row")
    valid = is_valid_label(F.col(LABEL_COLUMN))
    excluded = keyed.where(~valid).count()
    test = keyed.where(valid).withColumn("label", parse_label(F.col(LABEL_COLUMN)))
    scored = scoring.predict_text(model, test, "review", "_row", carry=("label",))
    return evaluation.holdout_report(scored, F.lit(excluded))


def train_and_evaluate(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Train once from the training file and evaluate the test file with that model."""
    fitted, _ = train_from_file(spark, train_path)
    return evaluate_rows(fitted.model, _labelled_file(spark, test_path))


EVALUATION_SCHEMA = (
    "file string, has_sentiment boolean, n_scored bigint, n_excluded bigint, "
    "pr_percent int, roc_percent int"
)


def evaluate_file(spark: SparkSession, model: nb.NaiveBayesModel, name: str, path: str) -> tuple:
    """One evaluation row for a file; a file without a label column is refused."""
    raw = read_review_file(spark, path)
    if LABEL_COLUMN not in raw.columns:
        warnings.warn(f"file {name} is not evaluated: it has no column {LABEL_COLUMN}", stacklevel=2)
        return (name, False, None, None, None, None)
    report = evaluate_rows(model, _parsed(raw)).first()
    return (name, True, report["n_scored"], report["n_excluded"], report["pr_percent"], report["roc_percent"])


def evaluate_tsv(spark: SparkSession, model: nb.NaiveBayesModel, files: list[tuple[str, str]]) -> DataFrame:
    """Evaluate each ``(name, path)`` file with the given model, one row per file."""
    rows = [evaluate_file(spark, model, name, path) for name, path in files]
    return spark.createDataFrame(rows, EVALUATION_SCHEMA)


def classified(model: nb.NaiveBayesModel, docs: DataFrame, carry=("id",), attach=()) -> DataFrame:
    keyed = with_row_key(docs)
    scored = scoring.predict_text(model, keyed, "review", "_row", carry=carry, attach=attach)
    return scored.withColumn(
        "label", F.when(F.col("prediction") == 1.0, F.lit("positive")).otherwise(F.lit("negative"))
    )


def classify_review_file(spark: SparkSession, train_path: str, unlabeled_path: str, output_path: str) -> DataFrame:
    """Train from the labelled file, classify the unlabelled file, publish the rows.

    Each run writes a new folder under ``output_path/runs`` and then appends
    its id to ``output_path/published``; ``read_published`` returns the rows of
    the latest run, so a rerun replaces what readers see without appending to
    it or deleting anything.
    """
    fitted, _ = train_from_file(spark, train_path)
    docs = read_columns(spark, unlabeled_path, ("id", "review"))
    rows = classified(fitted.model, docs, attach=("review",)).select(
        "id", "review", "label", "p_negative", "p_positive"
    )
    run_id = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(f"{output_path}/runs/{run_id}")
    spark.createDataFrame([(run_id,)], "run_id string").write.mode("append").parquet(
        f"{output_path}/published"
    )
    return read_published(spark, output_path)


def read_published(spark: SparkSession, output_path: str) -> DataFrame:
    latest = spark.read.parquet(f"{output_path}/published").agg(F.max("run_id")).first()[0]
    return spark.read.parquet(f"{output_path}/runs/{latest}")


def score_with_stored_model(spark: SparkSession, model_path: str, docs: DataFrame) -> DataFrame:
    """Score ``id, review`` rows with a model read back from ``model_path``."""
    model = nb.load(spark, model_path)
    return classified(model, docs).select("id", "label", "p_negative", "p_positive", "prediction", "margin")


def write_review_text(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """One line per unlabelled review with text: id, a tab, the text on one line.

    Writes text files to a new folder (fails if it exists) and returns the
    lines read back.
    """
    out = output_path or new_folder(spark, "review-text")
    rows = read_table(spark, data_dir, "review_unlabeled").where(F.col("review").isNotNull())
    lines = rows.select(F.concat(F.col("id"), F.lit("\t"), single_line(F.col("review"))).alias("value"))
    write_text_lines(lines, out)
    return spark.read.text(out)
