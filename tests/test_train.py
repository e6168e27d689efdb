"""Model summaries over fold models: importance summary and boosting curve."""

import math

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from foldwise.operators import train as T


def small_fit(spark):
    # Made-up rows: the label follows x1, x2 is noise, x3 is constant.
    rows = [(i, i % 3, float(i % 7), float((i * 37) % 11), 1.0, int(i % 7 >= 4)) for i in range(240)]
    df = spark.createDataFrame(rows, "id int, fold int, x1 double, x2 double, x3 double, y int")
    data = T.assemble(["x1", "x2", "x3"]).transform(df)
    est = GBTClassifier(featuresCol="features", labelCol="y", maxIter=5, maxDepth=2, seed=3)
    fit = T.cross_fit(data, None, "id", "fold", est, lambda: T.positive_probability(),
                      lambda o, g: o.groupBy(g).agg(F.count(F.lit(1)).alias("score")), "y", [0, 1, 2])
    return data, fit


def test_importance_summary_and_curve(spark):
    data, fit = small_fit(spark)
    imp = {r["feature"]: r.asDict() for r in T.importance_summary(spark, fit.models, ["x1", "x2", "x3"]).collect()}
    assert math.isclose(sum(r["mean_importance"] for r in imp.values()), 1.0, rel_tol=1e-9)
    assert imp["x1"]["rank"] == 1 and imp["x1"]["folds_used"] == 3
    assert imp["x3"]["mean_importance"] == 0.0 and imp["x3"]["folds_used"] == 0
    assert sorted(r["rank"] for r in imp.values()) == [1, 2, 3]

    curve = T.boosting_curve(data, "fold", [0, 1, 2], fit.models).collect()
    per = {(r["fold"], r["iteration"]): r["loss"] for r in curve}
    assert sorted({k[1] for k in per}) == [1, 2, 3, 4, 5]
    assert sorted({k[0] for k in per}) == [-1, 0, 1, 2]
    for it in range(1, 6):
        assert math.isclose(per[(-1, it)], sum(per[(f, it)] for f in (0, 1, 2)) / 3, rel_tol=1e-9)
    # The label is a threshold on x1, so the validation loss falls as trees are added.
    assert per[(-1, 5)] < per[(-1, 1)]
