"""Formulas on counts of large inputs, and scores without spread."""

import math

import pytest
from pyspark.sql import functions as F

from foldwise.operators.encode import skew_factor
from foldwise.operators.metrics import pooled_size, prediction_agreement


def test_counts_above_four_billion_do_not_overflow(spark):
    n = 5_000_000_000
    row = spark.range(1).select(pooled_size(F.lit(n), F.lit(n)).alias("pooled"), skew_factor(F.lit(n)).alias("factor"),
                                skew_factor(F.lit(2)).alias("two")).first()
    assert row["pooled"] == pytest.approx(n / 2)
    assert row["factor"] == pytest.approx(1)
    assert row["two"] is None


def test_agreement_with_a_constant_score_is_null(spark):
    rows = [(float(k), 1.0, math.sqrt(k)) for k in range(5)]
    df = spark.createDataFrame(rows, "a double, flat double, b double")
    assert tuple(prediction_agreement(df, "a", "flat").first()) == (None, None)
    assert prediction_agreement(df, "a", "b").first()["spearman"] == pytest.approx(1)
