"""Golden cases for the model, scoring, vocabulary selection and metrics."""

import math

import pytest
from pyspark.sql import functions as F

from sentiframe.operators import evaluation, features
from sentiframe.operators import model as nb
from sentiframe.operators import scoring

FIVE = [
    (1.0, ["good", "good", "film"]),
    (1.0, ["good", "fun", "film"]),
    (1.0, ["fun", "film"]),
    (0.0, ["bad", "film"]),
    (0.0, ["bad", "dull", "film"]),
]
SCHEMA = "label double, terms array<string>"


@pytest.fixture(scope="module")
def five(spark):
    return nb.fit(spark.createDataFrame(FIVE, SCHEMA))


def test_five_document_model(five):
    model = five.model
    assert math.isclose(model.log_prior_0, -0.855314, abs_tol=1e-6)
    assert math.isclose(model.log_prior_1, -0.553646, abs_tol=1e-6)
    rows = {r.term: r for r in model.terms.collect()}
    expected = {
        "film": (5, 0.0, -2.074206, -2.116340),
        "good": (2, 0.693147, -2.074206, -1.141648),
        "bad": (2, 0.693147, -1.099514, -2.116340),
        "fun": (2, 0.693147, -2.074206, -1.141648),
        "dull": (1, 1.098612, -1.237880, -2.116340),
    }
    assert set(rows) == set(expected)
    for term, (df, idf, t0, t1) in expected.items():
        r = rows[term]
        assert r.df == df
        assert math.isclose(r.idf, idf, abs_tol=1e-6)
        assert math.isclose(r.theta_0, t0, abs_tol=1e-6)
        assert math.isclose(r.theta_1, t1, abs_tol=1e-6)
    # term ids follow (occurrences desc, term asc)
    order = [r.term for r in sorted(rows.values(), key=lambda r: r.term_id)]
    assert order == ["film", "good", "bad", "fun", "dull"]


SCORED = [
    (["good"], -2.293044, -1.344976, 0.720726, 1.0),
    (["good", "good", "good"], -2.293044, -1.344976, 0.720726, 1.0),
    (["bad", "dull"], -2.977389, -4.345618, 0.202906, 0.0),
    (["good", "bad"], -3.055169, -2.811911, 0.560516, 1.0),
    (["film"], -0.855314, -0.553646, 0.574850, 1.0),
    (["unseen"], -0.855314, -0.553646, 0.574850, 1.0),
    ([], -0.855314, -0.553646, 0.574850, 1.0),
]


def test_five_document_scores(spark, five):
    docs = spark.createDataFrame([(i, t) for i, (t, *_) in enumerate(SCORED)], "k long, terms array<string>")
    got = {r.k: r for r in scoring.score_terms(five.model, docs, "k").collect()}
    assert len(got) == len(SCORED)
    for i, (_, s0, s1, p, pred) in enumerate(SCORED):
        r = got[i]
        assert math.isclose(r.score_0, s0, abs_tol=1e-6)
        assert math.isclose(r.score_1, s1, abs_tol=1e-6)
        assert math.isclose(r.p_positive, p, abs_tol=1e-6)
        assert math.isclose(r.p_negative + r.p_positive, 1.0, abs_tol=1e-12)
        assert r.prediction == pred


def test_scoring_leaves_model_unchanged(spark, five):
    before = sorted(five.model.terms.collect())
    docs = spark.createDataFrame([(0, ["good"])], "k long, terms array<string>")
    scoring.score_terms(five.model, docs, "k").collect()
    assert sorted(five.model.terms.collect()) == before


def test_ranking_counts_every_occurrence(spark):
    rows = spark.createDataFrame([(1.0, ["x"] * 5 + ["y"]), (0.0, ["y"])], SCHEMA)
    fitted = nb.fit(rows, vocabulary_size=1)
    assert [r.term for r in fitted.vocabulary.collect()] == ["x"]


def test_tie_predicts_class_zero(spark):
    fitted = nb.fit(spark.createDataFrame([(0.0, ["a"]), (1.0, ["b"])], SCHEMA))
    docs = spark.createDataFrame([(0, ["zzz"])], "k long, terms array<string>")
    r = scoring.score_terms(fitted.model, docs, "k").first()
    assert r.p_positive == 0.5 and r.prediction == 0.0


def test_single_class_is_refused(spark):
    with pytest.raises(ValueError, match="class 0.0"):
        nb.fit(spark.createDataFrame([(1.0, ["a"]), (1.0, ["b"])], SCHEMA))


def test_vocabulary_cap_and_ties(spark):
    # 7 terms: counts a=3, b=2, c=2, d=2, e=1, f=1, g=1.
    rows = [(1.0, ["a", "a", "a", "b", "c"]), (0.0, ["d", "c", "b", "d", "e", "g", "f"])]
    stats = features.term_statistics(spark.createDataFrame(rows, SCHEMA))
    for cap, expected in [(1, ["a"]), (2, ["a", "b"]), (3, ["a", "b", "c"]), (5, ["a", "b", "c", "d", "e"]),
                          (6, list("abcdef")), (7, list("abcdefg")), (100, list("abcdefg"))]:
        # max_merge_rows=0 forces the range-partitioned cut of the tie group
        for merge in (None, 0):
            got = features.select_vocabulary(stats, cap, max_merge_rows=merge).orderBy("term_id").collect()
            assert [r.term for r in got] == expected
            assert [r.term_id for r in got] == list(range(len(expected)))


METRICS = [
    ((3, 2, 1, 4), 0.708333, 0.575, 0.725),
    ((3, 1, 0, 0), 0.5, 0.75, 0.875),
    ((0, 0, 3, 1), 0.5, 0.75, 0.875),
    ((3, 0, 1, 0), 1.0, 1.0, 1.0),
    ((0, 1, 0, 3), 0.0, 0.0, 0.0),
]


@pytest.mark.parametrize("counts,roc,pr,legacy", METRICS)
def test_metrics(spark, counts, roc, pr, legacy):
    tp, fp, fn, tn = counts
    rows = [(1.0, 1.0)] * tp + [(0.0, 1.0)] * fp + [(1.0, 0.0)] * fn + [(0.0, 0.0)] * tn
    scored = spark.createDataFrame(rows, "label double, prediction double")
    got = evaluation.with_areas(evaluation.confusion_counts(scored)).first()
    assert (got.tp, got.fp, got.fn, got.tn) == counts
    assert math.isclose(got.area_under_roc, roc, abs_tol=1e-6)
    assert math.isclose(got.area_under_pr, pr, abs_tol=1e-9)
    assert math.isclose(got.area_under_pr_legacy, legacy, abs_tol=1e-9)


def test_metrics_empty_is_null(spark):
    scored = spark.createDataFrame([], "label double, prediction double")
    got = evaluation.with_areas(evaluation.confusion_counts(scored)).first()
    assert got.area_under_roc is None and got.area_under_pr is None


def test_percent_rounds_halves_up(spark):
    df = spark.createDataFrame([(0.625,), (0.575,), (0.0,), (1.0,)], "a double")
    got = [r.p for r in df.select(evaluation.percent(F.col("a")).alias("p")).collect()]
    assert got == [63, 57, 0, 100]


def test_ranking_auc_counts_ties_half(spark):
    rows = [(1.0, 2.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)]
    scored = spark.createDataFrame(rows, "label double, margin double")
    # pairs: (2>1), (2>0), (1=1 -> 0.5), (1>0)  => 3.5 / 4
    assert math.isclose(evaluation.ranking_auc(scored), 0.875)
    assert evaluation.ranking_auc(scored.where("label = 1")) is None


def test_vocabulary_needs_no_second_class(spark):
    fitted = nb.fit_vocabulary(spark.createDataFrame([(1.0, ["a", "b"]), (1.0, ["b"])], SCHEMA))
    assert [(r.term, r.df) for r in fitted.vocabulary.orderBy("term_id").collect()] == [("b", 2), ("a", 1)]
    assert fitted.counts == {0.0: 0, 1.0: 2}
