"""Evaluation of review files as they land in a watched folder.

The stream lists new files only (``binaryFile`` source with just the path
selected, so no content is read by the stream itself).  Each micro-batch
hands its few new paths to ``foreachBatch``, which evaluates every file as a
distributed job with the model it was given, refusing files without a label
column, and writes the batch's rows once per batch id.  The checkpoint
records which files were processed, so a restart evaluates no file twice and
misses none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiframe.operators import model as nb
from sentiframe.plans.files import EVALUATION_SCHEMA, evaluate_file
from sentiframe.sources.storage import ANY_AGE, batch_committed, read_batches, write_batch_once


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def file_name(path: str) -> str:
    base = path.rstrip("/").rsplit("/", 1)[-1]
    return base.rsplit(".", 1)[0] if "." in base else base


def start_file_evaluation(
    spark: SparkSession, model: nb.NaiveBayesModel, watch_dir: str, sink: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    paths = reader.load(watch_dir).select("path")

    def evaluate_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_committed(batch.sparkSession, sink, batch_id):
            return
        new = sorted(r["path"] for r in batch.select("path").collect())
        rows = [evaluate_file(batch.sparkSession, model, file_name(p), p) for p in new]
        write_batch_once(batch.sparkSession.createDataFrame(rows, EVALUATION_SCHEMA), sink, batch_id)

    writer = paths.writeStream.foreachBatch(evaluate_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_evaluations(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, sink).select(*[c.split()[0] for c in EVALUATION_SCHEMA.split(", ")])
