"""Evaluation of 0/1 predictions.

Both areas are computed from the predicted class, not a probability, so the
four confusion counts determine them; one global aggregation (partial on
every partition, then a single tiny merge) produces the counts and the areas
are closed-form column expressions over that one row.

With P = TP + FN, Q = FP + TN, n = P + Q, r = TP/P, p = TP/(TP + FP),
f = FP/Q and b = P/n:

* ROC area ``(1 + r - f) / 2`` (balanced accuracy);
* PR area ``r p + (1 - r)(p + b) / 2`` (curve starting at recall 0 with
  precision p, the current convention);
* legacy PR area ``r (1 + p) / 2 + (1 - r)(p + b) / 2`` (curve starting at
  precision 1, as older Spark versions drew it).

If every prediction is the same class, r = 1, p = b and f = 1.  With no
negative label both areas are 1; with no positive label both are 0; with no
row they are null.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AREA_COLUMNS = ("area_under_pr", "area_under_pr_legacy", "area_under_roc")


def confusion_counts(scored: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """One row: ``tp, fp, fn, tn``."""
    label = F.col(label_col)
    pred = F.col(prediction_col)
    return scored.agg(
        F.count_if((label == 1.0) & (pred == 1.0)).alias("tp"),
        F.count_if((label == 0.0) & (pred == 1.0)).alias("fp"),
        F.count_if((label == 1.0) & (pred == 0.0)).alias("fn"),
        F.count_if((label == 0.0) & (pred == 0.0)).alias("tn"),
    )


def _areas(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    tp, fp, fn, tn = (c.cast("double") for c in (tp, fp, fn, tn))
    pos = tp + fn
    neg = fp + tn
    n = pos + neg
    b = pos / n
    same = ((tp + fp) == 0) | ((tp + fp) == n)
    r = F.when(same, F.lit(1.0)).otherwise(tp / pos)
    p = F.when(same, b).otherwise(tp / (tp + fp))
    f = F.when(same, F.lit(1.0)).otherwise(fp / neg)

    def guarded(expr: Column) -> Column:
        return (
            F.when(n == 0, F.lit(None).cast("double"))
            .when(neg == 0, F.lit(1.0))
            .when(pos == 0, F.lit(0.0))
            .otherwise(expr)
        )

    return {
        "area_under_pr": guarded(r * p + (1 - r) * (p + b) / 2),
        "area_under_pr_legacy": guarded(r * (1 + p) / 2 + (1 - r) * (p + b) / 2),
        "area_under_roc": guarded((1 + r - f) / 2),
    }


def with_areas(counts: DataFrame) -> DataFrame:
    """Add the three area columns to a ``tp, fp, fn, tn`` table."""
    areas = _areas(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return counts.select("*", *[expr.alias(name) for name, expr in areas.items()])


def percent(area: Column) -> Column:
    """Whole percentage, halves rounding up: ``floor(area * 100 + 0.5)``."""
    return F.floor(area * 100 + F.lit(0.5)).cast("int")


def holdout_report(scored: DataFrame, n_excluded: Column, label_col: str = "label",
                   prediction_col: str = "prediction") -> DataFrame:
    """One row: ``n_scored, n_excluded``, the three areas and their percentages."""
    counts = with_areas(confusion_counts(scored, label_col, prediction_col))
    return counts.select(
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n_scored"),
        n_excluded.cast("long").alias("n_excluded"),
        "area_under_pr",
        "area_under_pr_legacy",
        "area_under_roc",
        percent(F.col("area_under_pr_legacy")).alias("pr_percent"),
        percent(F.col("area_under_pr")).alias("pr_percent_current"),
        percent(F.col("area_under_roc")).alias("roc_percent"),
    )


def ranking_auc(scored: DataFrame, label_col: str = "label", score_col: str = "margin") -> float | None:
    """Area under the ROC curve of rows ranked by ``score_col`` (ties count one half).

    Uses Spark's binary-classification metrics without down-sampling, which
    sort the scores across the cluster; None when a class has no row.
    """
    counts = scored.agg(
        F.count_if(F.col(label_col) == 1.0).alias("p"), F.count_if(F.col(label_col) == 0.0).alias("q")
    ).first()
    if not counts["p"] or not counts["q"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(scored.select(F.col(score_col).cast("double"), F.col(label_col).cast("double"))))
