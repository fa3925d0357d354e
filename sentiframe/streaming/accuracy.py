"""How often live classification is right, from labels that readers give later.

Classified lines and labels are two streams.  A label may come before its line,
with it or any time after it, so both sides of the match are kept in keyed state
on disk, without expiry.  A pair is emitted once, in the batch in which its later
half arrives, and each micro-batch writes only how many lines and matches it adds
to each day.  No batch rereads earlier lines, labels or results.

Lines come from the output folder of a feed classification
(``sentiframe.streaming.feed``), which may go on running meanwhile; what a failed
attempt left there counts once, like any re-delivered line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiframe.functions.labels import is_valid_label, parse_label
from sentiframe.sources.storage import ANY_AGE, disk_state, read_batches, write_batch_once

CLASSIFIED_SCHEMA = "seq bigint, sent_at timestamp_ntz, prediction double"
LABEL_SCHEMA = "seq bigint, labelled_at timestamp_ntz, sentiment string"
OUTCOMES = {"tp": (1.0, 1.0), "fp": (0.0, 1.0), "fn": (1.0, 0.0), "tn": (0.0, 0.0)}


def _files(spark: SparkSession, path: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).options(recursiveFileLookup="true", **ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def labelled_lines(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """``day, label, prediction``: every line once without a label, and once more when it meets a valid one."""
    seen = lines.dropDuplicates(["seq"]).select("seq", F.to_date("sent_at").alias("day"), "prediction")
    given = labels.where(is_valid_label(F.col("sentiment"))).dropDuplicates(["seq"]).select(
        F.col("seq").alias("label_seq"), parse_label(F.col("sentiment")).alias("label")
    )
    matched = seen.join(given, F.col("seq") == F.col("label_seq")).select("day", "label", "prediction")
    return seen.select("day", F.lit(None).cast("double").alias("label"), "prediction").unionByName(matched)


def day_counts(rows: DataFrame) -> DataFrame:
    """``day, n_lines, tp, fp, fn, tn`` of a batch of ``labelled_lines``."""
    counts = [
        F.count_if((F.col("label") == label) & (F.col("prediction") == prediction)).alias(name)
        for name, (label, prediction) in OUTCOMES.items()
    ]
    return rows.groupBy("day").agg(F.count_if(F.col("label").isNull()).alias("n_lines"), *counts)


def start_accuracy_stream(
    spark: SparkSession, classified: str, labels_path: str, sink: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Match the lines that a feed classification writes under ``classified`` with arriving labels."""
    rows = labelled_lines(
        _files(spark, f"{classified}/lines", CLASSIFIED_SCHEMA, max_files_per_trigger),
        _files(spark, labels_path, LABEL_SCHEMA, max_files_per_trigger),
    )
    writer = rows.writeStream.foreachBatch(
        lambda batch, batch_id: write_batch_once(day_counts(batch), sink, batch_id)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with disk_state(spark):
        return writer.start()


def read_accuracy(spark: SparkSession, sink: str) -> DataFrame:
    """``day, tp, fp, fn, tn, n_unlabeled, accuracy`` as of the latest batch."""
    totals = read_batches(spark, sink).groupBy("day").agg(*[F.sum(name).alias(name) for name in ("n_lines", *OUTCOMES)])
    labelled = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return totals.select(
        "day", *OUTCOMES, (F.col("n_lines") - labelled).alias("n_unlabeled"),
        F.when(labelled > 0, (F.col("tp") + F.col("tn")) / labelled).alias("accuracy"),
    )
