"""Corpus preparation: analysed, labelled and unlabelled document tables.

All functions are DataFrame-to-DataFrame projections or filters next to the
scan; none shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiframe.functions.labels import is_valid_label, parse_label
from sentiframe.functions.text import analyze


def analyzed(df: DataFrame, text_col: str = "review", out_col: str = "terms") -> DataFrame:
    """Add the ordered term array of ``text_col``."""
    return df.withColumn(out_col, analyze(F.col(text_col)))


def labeled_reviews(
    df: DataFrame,
    id_col: str = "id",
    text_col: str = "review",
    label_col: str = "sentiment",
) -> DataFrame:
    """Rows with a valid label: ``id, words, sentiment`` (0.0 or 1.0).

    Rows with an invalid label give no row; the text is dropped.
    """
    return df.where(is_valid_label(F.col(label_col))).select(
        F.col(id_col).alias("id"),
        analyze(F.col(text_col)).alias("words"),
        parse_label(F.col(label_col)).alias("sentiment"),
    )


def unlabeled_reviews(df: DataFrame, id_col: str = "id", text_col: str = "review") -> DataFrame:
    """Every row: ``id, review`` (unchanged) ``, words``; no label is read."""
    return df.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("review"),
        analyze(F.col(text_col)).alias("words"),
    )


def training_rows(
    df: DataFrame,
    text_col: str = "review",
    label_col: str = "sentiment",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``label`` (double) and ``terms`` for every row with a valid label.

    Repeated rows count each time; rows without terms stay (they count in
    the class totals).
    """
    return df.where(is_valid_label(F.col(label_col))).select(
        *keep,
        parse_label(F.col(label_col)).alias("label"),
        analyze(F.col(text_col)).alias("terms"),
    )


def review_problems(df: DataFrame, text_col: str = "review", label_col: str = "sentiment") -> DataFrame:
    """Add ``problems``: ``invalid_label`` and/or ``missing_text``, in that order.

    Text is missing when null, empty or only white space (spaces, tabs, line
    breaks).  Rows without problems get an empty array.
    """
    missing_text = F.col(text_col).isNull() | ~F.col(text_col).rlike(r"[^ \t\r\n]")
    problems = F.array_compact(
        F.array(
            F.when(~is_valid_label(F.col(label_col)), F.lit("invalid_label")),
            F.when(missing_text, F.lit("missing_text")),
        )
    )
    return df.withColumn("problems", problems)


def repeated_ids(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Ids found on two or more rows, with row and distinct-row counts.

    Distinct rows compare all columns, nulls equal to nulls.  The repeated ids
    come from the id column alone, so other rows' texts are never grouped.
    """
    repeated = df.groupBy(F.col(id_col).alias("_id")).agg(F.count("*").alias("n_rows")).where("n_rows > 1")
    rows = df.join(repeated, F.col(id_col).eqNullSafe(F.col("_id")))
    return (
        rows.groupBy("_id", "n_rows").agg(F.count_distinct(F.struct(*df.columns)).alias("n_distinct"))
        .select(F.col("_id").alias("id"), "n_rows", "n_distinct")
    )


def term_occurrences(df: DataFrame, terms_col: str = "terms", keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per term occurrence: ``*keep, pos, term`` (no row for no terms)."""
    return df.select(*keep, F.posexplode_outer(F.col(terms_col)).alias("pos", "term")).where(
        F.col("term").isNotNull()
    )
