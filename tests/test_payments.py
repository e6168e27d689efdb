"""Card payment jobs against their SQL statements on the odd tables, plus laws of the
jobs whose exact rows are open (folds, approximate sketches)."""

import pytest
from pyspark.sql import functions as F

from foldwise.plans import payments as P
from tests.conftest import assert_same, duck

NAMES = [
    "enrich_payments_with_identity", "split_identity_fields", "email_domain_features", "collapse_rare_devices",
    "card_holder_keys", "mask_unstable_card_values", "label_encode_categoricals", "frequency_encode_payments",
    "payment_oof_target_encoding", "top_n_one_hot", "standardize_amounts", "minmax_scale_by_fold",
    "map_match_flags", "missing_flags", "row_stats_c_columns", "card_email_cooccurrence", "impute_distances",
    "payment_time_parts", "payment_group_stats", "payment_group_quartiles", "amount_relative_to_card",
    "payment_neighbour_deltas", "card_period_share", "class_mean_distance", "card_split_overlap",
    "amount_seen_in_other_split", "screen_sparse_columns", "ks_drift_train_test", "correlated_feature_pairs",
    "downcast_payment_columns", "drop_zero_columns", "class_balance_report", "fraud_rate_by_value",
    "sigma_outlier_counts", "column_profile", "device_value_counts", "describe_by_class",
    "amount_histogram_by_class", "box_stats_by_product", "time_series_folds", "ordered_holdout_split",
    "amount_auc_by_product", "fraud_binary_losses", "blend_predictions", "rank_blend", "prediction_agreement",
    "knn_class_distance", "amount_ecdf_by_split", "card_key_interactions",
]


@pytest.fixture(scope="module")
def con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd_dir, con, name):
    assert_same(getattr(P, name)(spark, odd_dir), con, getattr(P, f"{name.upper()}_SQL"))


def test_group_moments_match_hand_values(spark):
    from foldwise.operators.profile import group_moments
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 4.0), (1, 10.0)], "k int, x double")
    r = group_moments(df, ["k"], "x").collect()[0]
    assert round(r["skew_biased"], 6) == 0.848321
    assert round(r["skew_corrected"], 6) == 1.469335
    assert round(r["kurt_biased"], 6) == -0.929231


def test_stratified_folds_balance_each_class(spark, small_dir):
    out = P.stratified_fold_assignment(spark, small_dir).join(
        P.train_payments(spark, small_dir).select("TransactionID", "isFraud"), "TransactionID")
    sizes = out.groupBy("isFraud", "fold").count().groupBy("isFraud").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r["spread"] <= 1 for r in sizes)
    again = P.stratified_fold_assignment(spark, small_dir)
    assert out.select("TransactionID", "fold").exceptAll(again).count() == 0


def test_approx_quantiles_within_rank_error(spark, small_dir):
    q = P.approx_amount_quantiles(spark, small_dir).collect()
    pooled = P.pooled_payments(spark, small_dir).select("ProductCD", "TransactionAmt").toPandas()
    for r in q:
        vals = pooled[pooled.ProductCD == r["ProductCD"]].TransactionAmt.dropna().sort_values().to_numpy()
        n = len(vals)
        below = (vals < r["value"]).sum()
        upto = (vals <= r["value"]).sum()
        assert below - 0.01 * n - 1 <= r["p"] * n <= upto + 0.01 * n + 1


def test_approx_devices_close_to_exact(spark, small_dir):
    approx = P.approx_devices_per_card(spark, small_dir)
    ident = spark.read.parquet(f"{small_dir}/card_identity.parquet").where(F.col("DeviceInfo").isNotNull())
    exact = (P.pooled_payments(spark, small_dir).select("TransactionID", "card1").join(ident, "TransactionID")
             .groupBy("card1").agg(F.count_distinct("DeviceInfo").alias("exact")))
    j = approx.join(exact, "card1").collect()
    good = sum(1 for r in j if abs(r["devices"] - r["exact"]) <= 0.05 * r["exact"])
    assert good >= 0.95 * len(j)
