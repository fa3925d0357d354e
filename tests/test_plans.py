"""Physical plans keep the text analysis JVM-side, single and next to the scan."""

import re

import pytest

from sentiframe.plans import documents, reviews


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_training_statistics_plan(spark, sf):
    plan = _plan(reviews.term_statistics(spark, sf))
    assert plan.count("regexp_extract_all") == 1
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython", plan)
    # partial aggregation sits below the shuffle on term
    partial = plan.index("partial_sum")
    exchange = plan.index("Exchange hashpartitioning")
    assert exchange < partial


def test_scoring_plan_broadcasts_the_model(spark, sf):
    plan = _plan(reviews.predict_reviews(spark, sf))
    assert plan.count("regexp_extract_all") == 1
    assert "BroadcastHashJoin" in plan
    assert "LeftOuter" in plan
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython", plan)


def test_document_join_keeps_partitions(spark, sf):
    rows = documents.labelled_documents(spark, sf, "toxic")
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    assert rows.rdd.getNumPartitions() == n
