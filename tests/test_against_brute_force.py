"""The Spark jobs against the plain-Python versions, on the small tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from sentiframe.functions.labels import parse_label
from sentiframe.functions.text import analyze, tokenize
from sentiframe.operators import corpus
from sentiframe.operators import model as nb
from sentiframe.plans import reviews
from sentiframe.sources.tables import read_table

from . import brute_force as bf


def _dirs(root):
    return [d for d in (f"{root}/sf0.01", f"{root}/odd") if os.path.isdir(d)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {path}")
    return path


def _label(raw):
    return None if raw is None else {"0": 0.0, "1": 1.0}.get(_norm(raw))


def _norm(raw):
    text = raw.strip(" \t")
    try:
        value = float(text)
    except ValueError:
        return None
    if text.lower() in ("nan", "inf", "-inf", "infinity") or not all(c in "+-.0123456789" for c in text):
        return None
    return "0" if value == 0 else "1" if value == 1 else None


@pytest.mark.parametrize("table", ["review_train", "review_test", "review_unlabeled"])
def test_analysis_matches(spark, data_dir, table):
    df = read_table(spark, data_dir, table)
    rows = df.select("review", tokenize(F.col("review")).alias("t"), analyze(F.col("review")).alias("a")).collect()
    assert rows
    for r in rows:
        assert r.t == bf.tokens(r.review), r.review[:200] if r.review else r.review
        assert r.a == bf.analyze(r.review), r.review[:200] if r.review else r.review


def test_feed_analysis_matches(spark, data_dir):
    rows = read_table(spark, data_dir, "review_feed").select(
        "text", analyze(F.col("text")).alias("a")
    ).collect()
    for r in rows:
        assert r.a == bf.analyze(r.text)


def test_labels_match(spark, data_dir):
    rows = read_table(spark, data_dir, "review_train").select(
        "sentiment", parse_label(F.col("sentiment")).alias("y")
    ).collect()
    for r in rows:
        assert r.y == _label(r.sentiment), repr(r.sentiment)


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    raw = read_table(spark, data_dir, "review_train").select("sentiment", "review").collect()
    rows = [(_label(r.sentiment), bf.analyze(r.review)) for r in raw if _label(r.sentiment) is not None]
    return bf.fit(rows)


def test_model_matches(spark, data_dir, trained):
    got = {r.term: r for r in reviews.train_classifier(spark, data_dir).collect()}
    assert len(got) == len(trained["vocab"])
    for i, term in enumerate(trained["vocab"]):
        row = got[term]
        assert row.term_id == i
        assert row.occurrences == trained["occ"][term]
        assert math.isclose(row.idf, trained["idf"][term], rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(row.theta_0, trained["theta"][0.0][term], rel_tol=1e-9)
        assert math.isclose(row.theta_1, trained["theta"][1.0][term], rel_tol=1e-9)
    priors = {r.label: r.log_prior for r in reviews.class_priors(spark, data_dir).collect()}
    assert math.isclose(priors[0.0], trained["prior"][0.0], rel_tol=1e-12)


def test_predictions_and_metrics_match(spark, data_dir, trained):
    test = read_table(spark, data_dir, "review_test").select("id", "sentiment", "review").collect()
    expected = []
    for r in test:
        y = _label(r.sentiment)
        if y is None:
            continue
        s0, s1 = bf.score(trained, bf.analyze(r.review))
        expected.append((r.id, y, s0, s1))
    got = reviews.predict_reviews(spark, data_dir).collect()
    assert len(got) == len(expected)
    got_sorted = sorted((r.id, r.label, r.score_0, r.score_1, r.prediction) for r in got)
    exp_sorted = sorted(expected)
    tp = fp = fn = tn = 0
    for g, e in zip(got_sorted, exp_sorted):
        assert g[0] == e[0] and g[1] == e[1]
        assert math.isclose(g[2], e[2], rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(g[3], e[3], rel_tol=1e-9, abs_tol=1e-9)
        pred = 1.0 if e[3] > e[2] else 0.0
        if abs(e[3] - e[2]) > 1e-9 * (abs(e[2]) + abs(e[3])):
            assert g[4] == pred
        tp += e[1] == 1.0 and pred == 1.0
        fp += e[1] == 0.0 and pred == 1.0
        fn += e[1] == 1.0 and pred == 0.0
        tn += e[1] == 0.0 and pred == 0.0
    report = reviews.evaluate_holdout(spark, data_dir).first()
    pr, legacy, roc = bf.areas(tp, fp, fn, tn)
    assert report.n_scored == len(expected)
    assert math.isclose(report.area_under_pr, pr, rel_tol=1e-12)
    assert math.isclose(report.area_under_pr_legacy, legacy, rel_tol=1e-12)
    assert math.isclose(report.area_under_roc, roc, rel_tol=1e-12)
    assert report.roc_percent == math.floor(roc * 100 + 0.5)
