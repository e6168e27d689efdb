"""Small hand-computed cases for the building blocks."""

from pyspark.sql import functions as F

from foldwise.functions import scalars as S
from foldwise.operators import clean, encode, metrics, ordering, panel, profile
from foldwise.operators.train import blend_columns, kappa_from_counts


def test_period_lags_count_months_not_rows(spark):
    df = spark.createDataFrame([(1, 0, 5.0), (1, 1, 7.0), (1, 3, 9.0)], "k int, p int, v double")
    out = panel.period_lags(df, ["k"], "p", "v", [1]).orderBy("p").collect()
    assert [r["v_lag_1"] for r in out] == [None, 5.0, None]


def test_periods_since_last_both_modes(spark):
    df = spark.createDataFrame([(1, 0, 0.0), (1, 1, 2.0), (1, 2, 0.0), (1, 4, 0.0)], "k int, p int, u double")
    true = panel.periods_since_last(df, ["k"], "p", F.col("u") > 0, "r").orderBy("p").collect()
    obs = panel.periods_since_last(df, ["k"], "p", F.col("u") > 0, "r", mode="observed").orderBy("p").collect()
    assert [r["r"] for r in true] == [-1, -1, 1, 3]
    assert [r["r"] for r in obs] == [-1, -1, 1, 2]


def test_average_and_dense_rank(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 20.0), (4, 30.0)], "id int, x double")
    avg = ordering.average_rank(df, "x", "r").orderBy("id").collect()
    dense = ordering.average_rank(df, "x", "r", method="dense").orderBy("id").collect()
    assert [r["r"] for r in avg] == [1.0, 2.5, 2.5, 4.0]
    assert [r["r"] for r in dense] == [1.0, 2.0, 2.0, 3.0]


def test_global_row_number_is_a_permutation(spark):
    df = spark.range(1000).withColumn("k", (F.col("id") * 7919) % 101)
    out = ordering.with_row_number(df, ["k", "id"], "k", "pos", buckets=7).toPandas()
    assert sorted(out.pos) == list(range(1000))
    ordered = out.sort_values("pos")
    assert list(zip(ordered.k, ordered.id)) == sorted(zip(out.k, out.id))


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(-1.0,), (7.0,), (25.0,), (None,)], "x double")
    assert [r[0] for r in df.select(S.clip("x", 0.0, 20.0)).collect()] == [0.0, 7.0, 20.0, None]


def test_downcast_bounds_are_strict(spark):
    df = spark.createDataFrame([(0, 0), (126, 127)], "a int, b int")
    out = {r["column"]: r["type"] for r in clean.downcast_plan(df, ["a", "b"]).collect()}
    assert out == {"a": "TINYINT", "b": "SMALLINT"}


def test_profile_entropy(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "b"), (5, None)], "id int, c string")
    r = profile.column_profile(df, "id", ["c"]).collect()[0]
    assert (r["missing"], r["distinct"], r["entropy"]) == (1, 2, 1.0)


def test_exact_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double")
    r = profile.exact_quantiles(df, "x", [0.25, 0.5, 0.75]).collect()[0]
    assert (r["q0"], r["q1"], r["q2"]) == (1.75, 3.0, 5.5)


def test_frequency_encode_null_modes(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, None)], "id int, c string")
    a = encode.frequency_encode(df, ["c"], count_null=True).orderBy("id").collect()
    b = encode.frequency_encode(df, ["c"], count_null=False).orderBy("id").collect()
    assert [r["c_freq"] for r in a] == [1, 2, 2]
    assert [r["c_freq"] for r in b] == [1, None, None]


def test_oof_encoding_and_fallbacks(spark):
    df = spark.createDataFrame([(1, "a", 0, 1.0), (2, "a", 1, 0.0), (3, "a", 1, 1.0), (4, "b", 0, 1.0)],
                               "id int, k string, f int, y double")
    other = encode.oof_mean_encode(df, "k", "y", "f", "e").orderBy("id").collect()
    glob = encode.oof_mean_encode(df, "k", "y", "f", "e", fallback="global").orderBy("id").collect()
    assert [r["e"] for r in other] == [0.5, 1.0, 1.0, 0.5]
    assert glob[3]["e"] == 0.75


def test_mask_unstable(spark):
    rows = [(i, s, v) for i, (s, v) in enumerate(
        [("train", "a"), ("train", "a"), ("train", "b"), ("train", "c"), ("train", "c"), ("train", "c"),
         ("test", "a"), ("test", "b")])]
    df = spark.createDataFrame(rows, "id int, split string, v string")
    kept = {r["m"] for r in encode.mask_unstable(df, "v", "split", "m").collect()}
    assert kept == {"a", None}


def test_keys_and_text_parts(spark):
    df = spark.createDataFrame([(7, None, "iOS 11.2.1")], "a int, b double, os string")
    r = df.select(S.composite_key("a", "b").alias("k"), S.letters_only("os").alias("n"),
                  S.digits_only("os").alias("v")).collect()[0]
    assert (r["k"], r["n"], r["v"]) == ("7_nan", "ios", "1121")


def test_right_closed_bins(spark):
    df = spark.createDataFrame([(0.5,), (0.51,), (2.5,), (2.51,)], "x double")
    assert [r[0] for r in df.select(S.right_closed_bin("x", [0.5, 1.5, 2.5])).collect()] == [0, 1, 2, 3]


def test_auc_and_kappa(spark):
    df = spark.createDataFrame([(0, 0.1, 0), (0, 0.5, 1), (1, 0.5, 2), (1, 0.9, 2)], "y int, p double, q int")
    assert metrics.roc_auc(df, "y", "p").collect()[0]["auc"] == 0.875
    k = spark.createDataFrame([(0, 0), (1, 1), (2, 2), (3, 2)], "y int, p int")
    assert round(metrics.quadratic_kappa(k, "y", "p").collect()[0]["kappa"], 6) == 0.875
    assert round(kappa_from_counts([(0.0, 0, 1), (1.0, 1, 1), (2.0, 2, 1), (2.0, 3, 1)], [0.5, 1.5, 2.5]), 6) == 0.875


def test_ks_statistic(spark):
    rows = [("c", float(v), True) for v in (1, 2, 3, 4)] + [("c", float(v), False) for v in (3, 4, 5, 6)]
    df = spark.createDataFrame(rows, "g string, v double, a boolean")
    assert metrics.ks_two_sample(df, "g", "v", "a").collect()[0]["statistic"] == 0.5


def test_geometric_blend(spark):
    df = spark.createDataFrame([(0.25, 1.0), (0.0, 1.0)], "a double, b double")
    assert [r[0] for r in df.select(blend_columns(["a", "b"], "geometric")).collect()] == [0.5, 0.0]


def test_impute_mean_and_exact_median(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (2, None, None), (3, 4.0, 10.0), (4, 10.0, None)],
                               "id int, a double, b double")
    out = clean.impute(df, df, {"a": "median", "b": "mean"}).orderBy("id").collect()
    assert [r["a"] for r in out] == [1.0, 4.0, 4.0, 10.0]
    assert [r["b"] for r in out] == [2.0, 6.0, 10.0, 6.0]


def test_repair_with_median_interpolates_and_drops_hopeless_groups(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 4.0), (1, -1.0), (1, None), (2, -5.0), (3, 7.0)], "k int, p double")
    out = sorted((r["k"], r["p"]) for r in clean.repair_with_median(df, "p", ["k"]).collect()
                 if r["p"] is not None)
    assert out == [(1, 2.0), (1, 3.0), (1, 4.0), (3, 7.0)]
    assert clean.repair_with_median(df, "p", ["k"]).where("p IS NULL").count() == 1


def test_dense_rank_of_text_follows_byte_order(spark):
    # Shared six-byte heads, non-ASCII text, an empty string and a NULL.
    words = ["abcdefZ", "abcdefA", "abcdef", "abc", "", "zeta", "Zeta", "émile", "ébène", "日本", None, "abc"]
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "i int, w string")
    out = {r["i"]: r["r"] for r in ordering.average_rank(df, "w", "r", method="dense", buckets=3).collect()}
    ordered = sorted({w for w in words if w is not None}, key=lambda w: w.encode("utf-8"))
    for i, w in enumerate(words):
        assert out[i] == (None if w is None else ordered.index(w) + 1), (w, out[i])
