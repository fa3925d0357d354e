"""Probabilities that match how often predictions prove right.

Naive Bayes adds up evidence as if terms were independent, so its own
probabilities are nearly always close to 0 or 1.  Isotonic regression of held-out
labels on the margin between the class scores mends that without changing the
order of any two documents.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Equal evidence can differ in the last digits, by the order in which it was added up.
MARGIN_DIGITS = 8


def rounded(margin: Column) -> Column:
    return F.round(margin, MARGIN_DIGITS)


def fit(scored: DataFrame, label_col: str = "label", margin_col: str = "margin") -> IsotonicRegressionModel:
    """Calibrate on held-out rows; every row counts, repeated ones too."""
    rows = scored.select(F.col(label_col).alias("label"), rounded(F.col(margin_col)).alias("margin"))
    if rows.isEmpty():
        raise ValueError("calibration needs at least one held-out row with a valid label")
    return IsotonicRegression(featuresCol="margin", labelCol="label").fit(rows)


def apply(calibration: IsotonicRegressionModel, scored: DataFrame, out_col: str = "calibrated_positive") -> DataFrame:
    """Add the calibrated probability of class 1 to rows with a ``margin``."""
    rows = scored.withColumn("_margin", rounded(F.col("margin")))
    return calibration.setFeaturesCol("_margin").setPredictionCol(out_col).transform(rows).drop("_margin")
