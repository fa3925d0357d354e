"""Training statistics accumulated from labelled reviews arriving as a stream.

Each micro-batch's term statistics and class counts are merged into a
``TermStatisticsStore``, which keeps the state of every term across batches on
shared storage.  A batch costs what its own texts cost, plus now and then a merge
of stored runs; no term is looked up one by one.  The result does not depend on how
rows are cut into batches.  The store counts a batch id once, so a restart from
the checkpoint neither loses nor repeats a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sentiframe.operators import corpus
from sentiframe.operators.incremental import TermStatisticsStore
from sentiframe.sources.storage import ANY_AGE
from sentiframe.sources.tables import deal_out

REVIEW_SCHEMA = "id string, sentiment string, review string, title_id bigint, posted_at timestamp_ntz"


def review_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REVIEW_SCHEMA).options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_path)


def start_statistics_stream(
    spark: SparkSession, source_path: str, sink: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, available_now: bool = True,
) -> StreamingQuery:
    store = TermStatisticsStore(sink)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch.sparkSession, str(batch_id), corpus.training_rows(deal_out(batch)))

    writer = review_stream(spark, source_path, max_files_per_trigger).writeStream.foreachBatch(merge)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_term_statistics(spark: SparkSession, sink: str) -> DataFrame:
    """``term, occurrences, df, df_0, df_1`` as of the latest batch."""
    return TermStatisticsStore(sink).statistics(spark)


def read_class_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Side output: ``label, n_docs`` as of the latest batch."""
    counts = TermStatisticsStore(sink).class_counts(spark)
    return spark.createDataFrame([(label, n) for label, n in counts.items() if n], "label double, n_docs bigint")
