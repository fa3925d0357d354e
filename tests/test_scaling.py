"""Text analysis uses all cores, joins do not shuffle terms, and fits reuse earlier statistics."""

import os

import pytest
from pyspark.sql import functions as F

from sentiframe.operators import model as nb
from sentiframe.plans import reviews
from sentiframe.sources.storage import new_folder
from sentiframe.streaming import statistics

SCHEMA = "label double, terms array<string>"


@pytest.fixture
def folder(spark):
    """Invented reviews in one row group."""
    path = new_folder(spark, "test-tables")
    rows = [(f"r{i}", str(i % 2), f"film number{i} was {'good' if i % 2 else 'bad'}", i, None) for i in range(4000)]
    table = spark.createDataFrame(rows, statistics.REVIEW_SCHEMA)
    table.coalesce(1).write.parquet(f"{path}/review_train.parquet")
    return path


def test_rows_of_one_row_group_are_spread(spark, folder):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        keyed = reviews.keyed_reviews(spark, folder, "review_train")
        sizes = [r["count"] for r in keyed.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sum(sizes) == 4000
    assert max(sizes) < 1000


def test_vectors_do_not_shuffle_terms_to_the_vocabulary(spark, folder):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = reviews.tfidf_vectors(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_fitting_more_rows_equals_fitting_all(spark):
    old = spark.createDataFrame([(1.0, ["a", "b", "a"]), (0.0, ["b"]), (0.0, [])], SCHEMA)
    new = spark.createDataFrame([(1.0, ["a", "c"]), (1.0, ["c", "c"])], SCHEMA)
    more, whole = nb.fit_more(nb.fit(old), new), nb.fit(old.unionByName(new))
    assert more.counts == whole.counts
    assert sorted(more.model.terms.collect()) == sorted(whole.model.terms.collect())


def test_streamed_statistics_keep_no_state_per_term_in_the_checkpoint(spark, folder):
    sink, checkpoint = f"{folder}/sink", f"{folder}/checkpoint"
    statistics.start_statistics_stream(spark, f"{folder}/review_train.parquet", sink, checkpoint).awaitTermination()
    found = {r.term: r.df for r in statistics.read_term_statistics(spark, sink).where("term in ('film', 'good')").collect()}
    assert found == {"film": 4000, "good": 2000}
    assert not os.path.exists(f"{checkpoint.removeprefix('file:')}/state")
