"""Drift, bias, back-test, reasons and self-training, against plain Python over the same rows."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from sentiframe.plans import monitoring, reviews
from sentiframe.sources.tables import read_table

from . import brute_force as bf
from .test_against_brute_force import _label


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def train(spark, sf):
    rows = [(_label(r.sentiment), r) for r in read_table(spark, sf, "review_train").collect()]
    return [(label, r) for label, r in rows if label is not None]


@pytest.fixture(scope="module")
def unlabeled(spark, sf):
    return read_table(spark, sf, "review_unlabeled").collect()


def test_vocabulary_drift(spark, sf, train, unlabeled):
    got = {r.term: r for r in monitoring.vocabulary_drift(spark, sf).collect()}
    before = Counter(t for _, r in train for t in set(bf.analyze(r.review)))
    now = Counter(t for r in unlabeled for t in set(bf.analyze(r.review)))
    assert set(got) == {r.term for r in reviews.fit_vocabulary(spark, sf).collect()}
    gaps = {t: abs(Fraction(now[t], len(unlabeled)) - Fraction(before[t], len(train))) for t in got}
    for rank, term in enumerate(sorted(got, key=lambda t: (-gaps[t], t)), 1):
        row = got[term]
        assert (row["rank"], row.train_df, row.unlabeled_df) == (rank, before[term], now[term])
        assert row.difference == pytest.approx(now[term] / len(unlabeled) - before[term] / len(train))


def test_title_prior_bias(spark, sf, train):
    got = {r.title_id: r for r in monitoring.title_prior_bias(spark, sf).collect()}
    per_title = defaultdict(list)
    for label, r in train:
        per_title[r.title_id].append(label)
    predicted = reviews.predict_reviews(spark, sf).collect()
    assert sum(r.n_test for r in got.values()) == len(predicted)
    total = sum(r.mean_margin * r.n_test for r in got.values())
    assert total == pytest.approx(sum(r.margin for r in predicted))
    for title, row in got.items():
        labels = per_title[title]
        assert row.n_train == len(labels)
        assert row.train_positive_share == (pytest.approx(sum(labels) / len(labels)) if labels else None)
        assert (row.mean_margin_1 is None) == (row.test_positive_share == 0)
        assert (row.mean_margin_0 is None) == (row.test_positive_share == 1)


def test_backtest_by_year(spark, sf, train):
    by_year = defaultdict(list)
    for label, r in train:
        if r.posted_at is not None:
            by_year[r.posted_at.year].append((label, bf.analyze(r.review)))
    got = {r.year: r for r in monitoring.backtest_by_year(spark, sf).collect()}
    assert set(got) == set(by_year)
    earlier = []
    for year in sorted(by_year):
        row = got[year]
        assert (row.n_train, row.n_test) == (len(earlier), len(by_year[year]))
        if len({label for label, _ in earlier}) < 2:
            assert row.tp is None and row.area_under_roc is None
        else:
            model, counts = bf.fit(earlier), Counter()
            for label, terms in by_year[year]:
                s0, s1 = bf.score(model, terms)
                counts[label, s1 > s0] += 1
            assert (row.tp, row.fp, row.fn, row.tn) == (
                counts[1.0, True], counts[0.0, True], counts[1.0, False], counts[0.0, False]
            )
        earlier += by_year[year]


def test_explain_predictions(spark, sf, unlabeled):
    weight = {
        r.term: r.idf * (r.theta_1 - r.theta_0) for r in reviews.train_classifier(spark, sf).collect()
    }
    labels = Counter((r.id, r.label) for r in reviews.classify_texts(spark, sf).collect())
    got = monitoring.explain_predictions(spark, sf).collect()
    assert Counter((r.id, r.label) for r in got) == labels
    texts = defaultdict(list)
    for r in unlabeled:
        texts[r.id].append(r.review)
    for row in got:
        if len(texts[row.id]) > 1:
            continue
        sign = 1 if row.label == "positive" else -1
        known = {t: weight[t] for t in set(bf.analyze(texts[row.id][0])) if weight.get(t, 0.0) * sign > 0}
        best = sorted((abs(w) for w in known.values()), reverse=True)[:5]
        assert [w * sign for w in row.weights] == pytest.approx(best)
        assert all(math.isclose(known[t], w) for t, w in zip(row.terms, row.weights, strict=True))


def test_self_training(spark, sf, unlabeled):
    got = {r.model: r for r in monitoring.self_train_with_unlabeled(spark, sf).collect()}
    plain, extended = got["labeled"], got["extended"]
    counts = reviews.confusion_counts(spark, sf).first()
    assert (plain.tp, plain.fp, plain.fn, plain.tn) == (counts.tp, counts.fp, counts.fn, counts.tn)
    labels = Counter(r.label for r in reviews.classify_texts(spark, sf).collect())
    assert extended.docs_0 - plain.docs_0 == labels["negative"]
    assert extended.docs_1 - plain.docs_1 == labels["positive"]
    assert extended.tp + extended.fn == plain.tp + plain.fn
