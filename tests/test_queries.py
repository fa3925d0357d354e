"""Query-level checks on the small tables: stated laws and brute-force comparisons."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sentiframe.operators import corpus, features
from sentiframe.operators import model as nb
from sentiframe.operators.approx import approximate_top_terms
from sentiframe.plans import documents, files, reviews
from sentiframe.sources.tables import read_table

from . import brute_force as bf
from .test_against_brute_force import _label


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def train_rows(spark, sf):
    raw = read_table(spark, sf, "review_train").select("id", "sentiment", "review", "title_id", "posted_at").collect()
    return raw


def test_token_stem_dictionary(spark, sf, train_rows):
    got = {r.token: r for r in reviews.token_stem_dictionary(spark, sf).collect()}
    expected = Counter(t for r in train_rows for t in bf.gaps(bf.tokens(r.review)) if t is not None)
    assert {t: r.occurrences for t, r in got.items()} == dict(expected)
    for token, row in got.items():
        assert row.stem == bf.stem(token)


def test_review_terms_table_round_trip(spark, sf, train_rows):
    got = reviews.review_terms_table(spark, sf)
    assert got.count() == sum(len(bf.analyze(r.review)) for r in train_rows)
    sample = got.where(F.col("id") == train_rows[0].id).orderBy("pos").collect()
    expected = bf.analyze(train_rows[0].review)
    matching = [r for r in train_rows if r.id == train_rows[0].id]
    if len(matching) == 1:
        assert [r.term for r in sample] == expected
        assert [r.pos for r in sample] == list(range(len(expected)))


def test_validate_review_rows_law(spark, sf):
    bad = reviews.validate_review_rows(spark, sf)
    for table in ("review_train", "review_test"):
        raw = read_table(spark, sf, table).collect()
        n_bad = bad.where(F.col("source") == table).count()
        def problems(r):
            out = []
            if _label(r.sentiment) is None:
                out.append("invalid_label")
            if r.review is None or r.review.strip(" \t\r\n") == "":
                out.append("missing_text")
            return out
        assert n_bad == sum(1 for r in raw if problems(r))
    for r in bad.collect():
        assert r.problems and r.problems == sorted(r.problems, key=["invalid_label", "missing_text"].index)


def test_repeated_review_ids(spark, sf, train_rows):
    by_id = {}
    for r in train_rows:
        by_id.setdefault(r.id, []).append(tuple(r))
    expected = {i: (len(v), len(set(v))) for i, v in by_id.items() if len(v) > 1}
    got = {r.id: (r.n_rows, r.n_distinct) for r in reviews.repeated_review_ids(spark, sf).collect()}
    assert got == expected


def test_vocabulary_cap_against_brute_force(spark, sf, train_rows):
    rows = [(_label(r.sentiment), bf.analyze(r.review)) for r in train_rows if _label(r.sentiment) is not None]
    occ = Counter(t for _, terms in rows for t in terms)
    stats = features.term_statistics(corpus.training_rows(read_table(spark, sf, "review_train")))
    for cap in (1000, 50000):
        expected = sorted(occ, key=lambda t: (-occ[t], t))[:cap]
        for merge in (None, 0):
            got = features.select_vocabulary(stats, cap, max_merge_rows=merge).orderBy("term_id").collect()
            assert [r.term for r in got] == expected


def test_approx_vocabulary_bounds(spark, sf, train_rows):
    terms = [bf.analyze(r.review) for r in train_rows if _label(r.sentiment) is not None]
    occ = Counter(t for ts in terms for t in ts)
    total = sum(occ.values())
    size, eps = 2000, 1e-3
    ranked = sorted(occ, key=lambda t: (-occ[t], t))
    c = occ[ranked[size - 1]] if len(ranked) > size else 0
    docs = corpus.training_rows(read_table(spark, sf, "review_train")).select("terms").repartition(4)
    got = {r.term: r.occurrences for r in approximate_top_terms(docs, "terms", size, eps).collect()}
    assert len(got) <= size
    bound = eps * total
    for term, est in got.items():
        assert abs(est - occ[term]) <= bound
        assert occ[term] >= c - bound
    for term, n in occ.items():
        if n > c + bound:
            assert term in got


def test_approx_distinct_terms(spark, sf, train_rows):
    row = reviews.approx_distinct_terms(spark, sf).first()
    exact = {t for r in train_rows for t in bf.analyze(r.review)}
    assert abs(row.distinct_terms - len(exact)) <= 0.05 * len(exact)
    assert row.occurrences == sum(len(bf.analyze(r.review)) for r in train_rows)


def test_model_summary_law(spark, sf):
    r = reviews.model_summary(spark, sf).first()
    assert r.vocabulary_size == min(262144, r.distinct_terms)
    assert r.n_train == r.n_0 + r.n_1


def test_refresh_equals_training_on_both_tables(spark, sf):
    refreshed = {r.term: r for r in reviews.refresh_model_with_new_reviews(spark, sf).collect()}
    both = read_table(spark, sf, "review_train").unionByName(read_table(spark, sf, "review_test"))
    direct = {r.term: r for r in nb.fit(corpus.training_rows(both)).model.terms.collect()}
    assert refreshed.keys() == direct.keys()
    for term, r in direct.items():
        g = refreshed[term]
        assert g.term_id == r.term_id and g.occurrences == r.occurrences and g.df == r.df
        assert math.isclose(g.theta_0, r.theta_0, rel_tol=1e-9)
        assert math.isclose(g.theta_1, r.theta_1, rel_tol=1e-9)


def test_smoothing_sweep_matches_holdout(spark, sf):
    sweep = {r.alpha: r for r in reviews.smoothing_sweep(spark, sf).collect()}
    assert sorted(sweep) == [0.1, 0.5, 0.84, 1.0, 2.0]
    hold = reviews.evaluate_holdout(spark, sf).first()
    auc = reviews.area_under_roc_by_probability(spark, sf).first().auc
    at = sweep[0.84]
    assert math.isclose(at.area_under_roc, hold.area_under_roc, rel_tol=1e-12)
    assert math.isclose(at.area_under_pr, hold.area_under_pr, rel_tol=1e-12)
    assert math.isclose(at.auc, auc, rel_tol=1e-9)


def test_indicative_terms(spark, sf):
    rows = reviews.indicative_terms(spark, sf).collect()
    terms = {r.term: r for r in reviews.train_classifier(spark, sf).collect()}
    for label in (0.0, 1.0):
        mine = sorted((r for r in rows if r.label == label), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 21))
        other = "theta_1" if label == 0.0 else "theta_0"
        own = "theta_0" if label == 0.0 else "theta_1"
        expected = sorted(terms.values(), key=lambda t: (-(t[own] - t[other]), t.term))[:20]
        assert [r.term for r in mine] == [t.term for t in expected]


def test_vocabulary_coverage_law(spark, sf):
    rows = reviews.vocabulary_coverage(spark, sf).collect()
    assert {r.source for r in rows} == {"review_train", "review_test", "review_unlabeled"}
    for r in rows:
        assert r.known_occurrences <= r.term_occurrences
        assert r.n_rows == read_table(spark, sf, r.source).count()


def test_classify_texts_probabilities(spark, sf):
    rows = reviews.classify_texts(spark, sf).collect()
    assert len(rows) == read_table(spark, sf, "review_unlabeled").count()
    for r in rows:
        assert math.isclose(r.p_negative + r.p_positive, 1.0, abs_tol=1e-12)
        assert r.label == ("positive" if r.prediction == 1.0 else "negative")


def test_write_review_text(spark, sf):
    raw = read_table(spark, sf, "review_unlabeled").where("review is not null").collect()
    lines = sorted(r.value for r in files.write_review_text(spark, sf).collect())
    expected = sorted(
        r.id + "\t" + r.review.replace("\r\n", " ").replace("\r", " ").replace("\n", " ") for r in raw
    )
    assert lines == expected


def test_toxicity_holdout_against_brute_force(spark, data_root):
    sf = f"{data_root}/sf0.001"
    docs = {r.doc_id: r.text for r in read_table(spark, sf, "documents").collect()}
    labels = {r.doc_id: r.toxic for r in read_table(spark, sf, "labels").collect()}
    rows = [(d, float(y)) for d, y in labels.items() if y in (0, 1) and d in docs]
    model = bf.fit([(y, bf.analyze(docs[d])) for d, y in rows if d % 5 != 0])
    got = {r.doc_id: r for r in documents.toxicity_holdout_scores(spark, sf).collect()}
    held = [(d, y) for d, y in rows if d % 5 == 0]
    assert sorted(got) == sorted(d for d, _ in held)
    for d, y in held:
        s0, s1 = bf.score(model, bf.analyze(docs[d]))
        assert got[d].label == y
        assert math.isclose(got[d].margin, s1 - s0, rel_tol=1e-9, abs_tol=1e-9)


def test_grouped_holdout_counts_add_up(spark, sf):
    overall = reviews.confusion_counts(spark, sf).first()
    for job in (reviews.holdout_metrics_by_year, reviews.title_holdout_metrics):
        rows = job(spark, sf).collect()
        for field in ("tp", "fp", "fn", "tn"):
            assert sum(r[field] for r in rows) == overall[field]


def test_feed_daily_sentiment_counts_each_line_once(spark, sf):
    feed = read_table(spark, sf, "review_feed").collect()
    expected = {r.seq for r in feed if r.text not in ("", "q")}
    rows = reviews.feed_daily_sentiment(spark, sf).collect()
    assert sum(r.n_lines for r in rows) == len(expected)
    assert all(0 <= r.n_positive <= r.n_lines for r in rows)
