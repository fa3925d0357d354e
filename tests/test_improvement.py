"""Calibration, release of retrained models and titles that drift."""

import math
from collections import defaultdict
from fractions import Fraction

import pytest

from sentiframe.operators import calibration
from sentiframe.plans import monitoring, reviews
from sentiframe.sources.tables import read_table

from .test_against_brute_force import _label


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.001"


def pooled(points):
    """Isotonic regression by pooling neighbours that fall: a value for every distinct margin."""
    by_margin = defaultdict(list)
    for margin, label in points:
        by_margin[margin].append(label)
    blocks = []
    for margin in sorted(by_margin):
        blocks.append([sum(by_margin[margin]), len(by_margin[margin]), [margin]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n, margins = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + margins]
    return {margin: total / n for total, n, margins in blocks for margin in margins}


def test_calibration_example(spark):
    rows = spark.createDataFrame([(-2.0, 0.0), (-1.0, 1.0), (1.0, 0.0), (3.0, 1.0)], "margin double, label double")
    asked = spark.createDataFrame([(m,) for m in (-9.0, -2.0, -1.5, -1.0, 0.0, 1.0, 2.0, 3.0, 9.0)], "margin double")
    got = [r.calibrated_positive for r in calibration.apply(calibration.fit(rows), asked).orderBy("margin").collect()]
    assert got == pytest.approx([0, 0, 0.25, 0.5, 0.5, 0.5, 0.75, 1, 1])
    with pytest.raises(ValueError, match="held-out"):
        calibration.fit(rows.limit(0))


def test_drifting_titles(spark, sf):
    labels = defaultdict(list)
    for r in read_table(spark, sf, "review_train").collect():
        if _label(r.sentiment) is not None:
            labels[r.title_id].append(int(_label(r.sentiment)))
    per_title = {r.title_id: r for r in reviews.title_sentiment(spark, sf).collect()}
    got = {r.title_id: r for r in monitoring.drifting_titles(spark, sf).collect()}
    assert set(got) == set(labels) & set(per_title)
    gap = {
        t: abs(Fraction(per_title[t].n_positive, per_title[t].n_reviews) - Fraction(sum(labels[t]), len(labels[t])))
        for t in got
    }
    assert [got[t]["rank"] for t in sorted(got, key=lambda t: (-gap[t], t))] == list(range(1, len(got) + 1))
    for t, r in got.items():
        assert (r.n_train, r.n_unlabeled) == (len(labels[t]), per_title[t].n_reviews)
        assert math.isclose(abs(r.difference), gap[t], abs_tol=1e-12)
