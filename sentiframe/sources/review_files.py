"""Review files: tab-separated text with a header line and ``"`` quoting.

Every field is read as a string and columns are found by header name, in any
order; extra columns are ignored.  Values may hold tabs, quotes, backslashes
and line breaks: quoted values spanning lines are kept in one record
(``multiLine``), a doubled quote inside a quoted value is a quote, and
surrounding white space is kept.  An empty field reads as null.

A "file" is a Spark output folder of part files; each part is read by one
task (multi-line records cannot be split inside a file), so a large table
written as many parts is read in parallel.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMON = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {**_COMMON, "multiLine": "true", "inferSchema": "false", "mode": "PERMISSIVE"}
WRITE_OPTIONS = {**_COMMON, "quoteAll": "true"}


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The part files of ``path``, grouped by their header line."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), "value",
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"),
    )
    headers = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header")
    # Spark names files by URI but reads them by plain path.
    return [[unquote(file) for file in row["files"]] for row in groups.collect()]


def read_review_file(spark: SparkSession, path: str, escape: str = '"') -> DataFrame:
    """All columns of the file as strings, named by its header.

    The parts of a folder may have their columns in different orders; columns
    that a part lacks are null there.  ``escape`` is the character that stands
    before a quote inside a quoted value: another quote, or a backslash.
    """
    reader = spark.read.options(**{**READ_OPTIONS, "escape": escape})
    whole = reader.csv(path)
    groups = _files_by_header(spark, path) if len(whole.inputFiles()) > 1 else []
    if len(groups) < 2:
        return whole
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), [reader.csv(files) for files in groups])


def read_columns(spark: SparkSession, path: str, columns: tuple[str, ...], escape: str = '"') -> DataFrame:
    """Named columns of a review file; fails clearly if one is missing."""
    df = read_review_file(spark, path, escape)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"review file {path} has no column {', '.join(missing)}; header: {df.columns}")
    return df.select(*columns)


def write_review_file(df: DataFrame, path: str, escape: str = '"') -> None:
    """Write every column as text; fails if ``path`` exists."""
    out = df.select(*[F.col(c).cast("string") for c in df.columns])
    out.write.options(**{**WRITE_OPTIONS, "escape": escape}).mode("errorifexists").csv(path)


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write a one-string-column table as text files; fails if ``path`` exists."""
    lines.write.mode("errorifexists").text(path)


def single_line(text):
    """Replace every line break (CRLF, LF or a lone CR) by one space."""
    return F.regexp_replace(text, "\r\n|\r|\n", " ")
