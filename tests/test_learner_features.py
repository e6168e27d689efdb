"""The learners' feature table against plain SQL, and the outcome classifier."""

import pytest
from pyspark.ml.classification import GBTClassifier

from foldwise.operators import train as T
from foldwise.plans import learner_features as LF
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_feature_table(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(LF.learner_feature_table(spark, root), duck(root), LF.LEARNER_FEATURE_TABLE_SQL)


def test_every_assessment_gets_a_probability_per_group(spark, small_dir):
    found = LF.classify_assessment_outcomes(spark, small_dir).collect()
    expected = duck(small_dir).sql(f"SELECT game_session, accuracy_group FROM ({LF.LEARNER_FEATURE_TABLE_SQL})").fetchall()
    assert len(found) == len(expected) and {r["game_session"]: r["accuracy_group"] for r in found} == dict(expected)
    folds = {}
    for r in found:
        chances = [r[f"p{k}"] for k in range(4)]
        assert min(chances) >= 0 and sum(chances) == pytest.approx(1, abs=1e-6)
        assert r["predicted"] == chances.index(max(chances))
        assert (r["fold"] is None) == (r["split"] == "predict")
        folds.setdefault(r["installation_id"], set()).add(r["fold"])
    assert all(len(f) == 1 for f in folds.values())


def test_rare_classes_are_found(spark):
    # Made-up rows: the class follows x, and class 2 is rare.
    rows = [(float(i % 50), 2 if i % 50 == 49 else int(i % 50 > 25)) for i in range(500)]
    data = T.assemble(["x"]).transform(spark.createDataFrame(rows, "x double, y int"))
    models = T.fit_one_vs_rest(data, "y", [0, 1, 2], GBTClassifier(labelCol="is_class", weightCol="weight", maxIter=5, maxDepth=2, maxBins=64, seed=1))
    for r in T.class_probabilities(data, models, ["a", "b", "c"]).collect():
        chances = [r["a"], r["b"], r["c"]]
        assert sum(chances) == pytest.approx(1) and chances.index(max(chances)) == r["y"]
