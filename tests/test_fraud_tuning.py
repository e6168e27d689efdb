"""The random search for fraud model settings."""

from foldwise.plans import fraud_tuning as FT


def test_settings_repeat_and_stay_in_range():
    trials = FT.random_trials(200)
    assert trials == FT.random_trials(200)
    assert all(1e-5 <= t.learning_rate <= 0.5 and 0 < t.column_share <= 1 for t in trials)
    assert {t.max_depth for t in trials} == {4, 5, 6, 7, 8}
    assert 60 < sum(t.learning_rate < (1e-5 * 0.5) ** 0.5 for t in trials) < 140  # even on a log scale


def test_search_gives_up_only_trials_below_a_complete_one(spark, small_dir):
    found = sorted(FT.tune_fraud_model(spark, small_dir).collect())
    assert [r["trial"] for r in found] == list(range(FT.TRIALS))
    assert [(r["learning_rate"], r["max_depth"], r["column_share"]) for r in found] == [
        (t.learning_rate, t.max_depth, t.column_share) for t in FT.random_trials()]
    complete = [r for r in found if r["folds"] == FT.FOLDS]
    assert found[0] in complete
    assert all(r["auc"] < found[0]["auc"] for r in found if r not in complete)
    best = [r for r in found if r["best"]]
    assert best == [max(complete, key=lambda r: (r["auc"], -r["trial"]))]
