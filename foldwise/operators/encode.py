"""Encoders: each one fits a small lookup table (or statistics row) and applies it with a
join, so fitted state is a DataFrame rather than a driver-side dictionary."""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.operators.ordering import attach_row, average_rank, null_safe_join


def frequency_encode(df: DataFrame, cols: Sequence[str], count_null: bool = True,
                     fit_on: DataFrame | None = None, suffix: str = "_freq") -> DataFrame:
    """Attach the number of rows (of ``fit_on``, default ``df``) sharing each value.

    With ``count_null`` NULL is a value of its own; otherwise NULL rows get NULL.
    """
    src = fit_on if fit_on is not None else df
    out = df
    for c in cols:
        counts = src.groupBy(c).agg(F.count(F.lit(1)).alias(f"{c}{suffix}"))
        if count_null:
            out = null_safe_join(out, counts, [c], "left")
        else:
            out = out.join(counts.where(F.col(c).isNotNull()), [c], "left")
    return out


def period_share(df: DataFrame, key: str, period: Column, prefix: str = "") -> DataFrame:
    """Rows per period, rows of the key in the period, and the key's share of the period."""
    d = df.withColumn("_fw_period", period)
    per = d.groupBy("_fw_period").agg(F.count(F.lit(1)).alias(f"{prefix}day_rows"))
    per_key = d.groupBy("_fw_period", key).agg(F.count(F.lit(1)).alias(f"{prefix}card_rows"))
    out = d.join(per, "_fw_period", "left")
    out = null_safe_join(out, per_key, ["_fw_period", key], "left")
    return out.withColumn(f"{prefix}share", F.col(f"{prefix}card_rows") / F.col(f"{prefix}day_rows")).drop("_fw_period")


def label_vocabulary(df: DataFrame, cols: Sequence[str], null_text: str = "nan") -> DataFrame:
    """Pooled vocabulary ``(column, value, code)``: distinct texts sorted by code point and
    numbered from 0, NULL read as ``null_text``.

    Codes are a distributed dense rank (ranges of the sorted texts, numbered in parallel),
    so a vocabulary of millions of values is never sorted in one task.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c).cast("string"), F.lit(null_text)).alias("value"))
        for c in cols])).alias("kv")).select("kv.column", "kv.value").distinct()
    ranked = average_rank(long, "value", "_fw_rank", ["column"], method="dense")
    return ranked.select("column", "value", (F.col("_fw_rank") - 1).cast("int").alias("code"))


def label_encode_long(df: DataFrame, id_col: str, cols: Sequence[str], vocab: DataFrame,
                      null_text: str = "nan") -> DataFrame:
    """One row per (id, column) with the column value's code from ``vocab``."""
    long = df.select(id_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c).cast("string"), F.lit(null_text)).alias("value"))
        for c in cols])).alias("kv")).select(id_col, "kv.column", "kv.value")
    return long.join(vocab, ["column", "value"], "left").select(id_col, "column", "code")


def label_encode(df: DataFrame, cols: Sequence[str], vocab: DataFrame, suffix: str = "",
                 null_text: str = "nan") -> DataFrame:
    """Wide form: replace (or add, with ``suffix``) each column by its integer code."""
    out = df
    for c in cols:
        v = vocab.where(F.col("column") == c).select(F.col("value").alias(f"_fw_v_{c}"),
                                                     F.col("code").alias(f"{c}{suffix}_code"))
        key = F.coalesce(F.col(c).cast("string"), F.lit(null_text))
        out = out.join(v, key == F.col(f"_fw_v_{c}"), "left").drop(f"_fw_v_{c}")
        if not suffix:
            out = out.drop(c).withColumnRenamed(f"{c}_code", c)
    return out


def collapse_rare(df: DataFrame, col: str, min_count: int, other: str = "Others",
                  fit_on: DataFrame | None = None) -> DataFrame:
    """Values seen fewer than ``min_count`` times become ``other``; NULL stays NULL."""
    src = fit_on if fit_on is not None else df
    counts = src.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_fw_n"))
    out = df.join(counts, col, "left")
    return out.withColumn(col, F.when(F.col(col).isNull(), F.lit(None).cast("string"))
                          .when(F.col("_fw_n") < min_count, F.lit(other))
                          .otherwise(F.col(col))).drop("_fw_n")


def mask_unstable(df: DataFrame, col: str, split_col: str, name: str, min_count: int = 3,
                  splits: Sequence[str] = ("train", "test")) -> DataFrame:
    """Keep a value only if it occurs in every split and at least ``min_count`` times."""
    a, b = splits
    stats = df.where(F.col(col).isNotNull()).groupBy(col).agg(
        F.count(F.lit(1)).alias("_fw_n"),
        F.max((F.col(split_col) == a).cast("int")).alias("_fw_a"),
        F.max((F.col(split_col) == b).cast("int")).alias("_fw_b"),
    )
    keep = stats.where((F.col("_fw_n") >= min_count) & (F.col("_fw_a") == 1) & (F.col("_fw_b") == 1))
    out = df.join(keep.select(col, F.lit(True).alias("_fw_keep")), col, "left")
    return out.withColumn(name, F.when(F.col("_fw_keep"), F.col(col))).drop("_fw_keep")


def top_n_vocabulary(train: DataFrame, col: str, n: int) -> DataFrame:
    """The ``n - 1`` most frequent non-NULL values (ties by value): a bounded top-k table."""
    counts = train.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_fw_n"))
    return counts.orderBy(F.col("_fw_n").desc(), F.col(col).asc()).limit(n - 1).select(col)


def top_n_one_hot_value(df: DataFrame, col: str, vocab: DataFrame, name: str = "value",
                        other: str = "Other") -> DataFrame:
    """Long one-hot: the row's value when in the vocabulary, else ``other``."""
    v = vocab.select(F.col(col).alias("_fw_hit"))
    out = df.join(F.broadcast(v), df[col] == v["_fw_hit"], "left")
    return out.withColumn(name, F.coalesce(F.col("_fw_hit"), F.lit(other))).drop("_fw_hit")


def one_hot_columns(df: DataFrame, col: str, values: Sequence[str], prefix: str) -> DataFrame:
    """Wide indicator columns for a fixed value list."""
    return df.withColumns({f"{prefix}{v}": (F.col(col) == F.lit(v)).cast("int") for v in values})


def target_encode(df: DataFrame, train: DataFrame, cols: Sequence[str], label: str,
                  suffix: str = "_te") -> DataFrame:
    """Unsmoothed train mean of ``label`` per value; unseen and NULL keys give NULL."""
    out = df
    for c in cols:
        means = train.where(F.col(c).isNotNull()).groupBy(c).agg(F.avg(label).alias(f"{c}{suffix}"))
        out = out.join(means, c, "left")
    return out


def oof_mean_encode(df: DataFrame, key: str, value: str, fold: str, name: str,
                    fallback: str = "other_folds") -> DataFrame:
    """Mean of ``value`` per ``key`` over the rows of the *other* folds.

    One aggregate per (key, fold) gives sums and counts; a row's encoding is the key's
    total minus its own fold.  When the key has no rows in other folds the fallback is
    the mean of all other-fold rows (``other_folds``), the overall mean (``global``), or
    NULL (``none``).  A NULL key never matches and takes the fallback.
    """
    cf = df.groupBy(key, fold).agg(F.sum(value).alias("_fw_cfs"), F.count(value).alias("_fw_cfn"))
    c = cf.groupBy(key).agg(F.sum("_fw_cfs").alias("_fw_cs"), F.sum("_fw_cfn").alias("_fw_cn"))
    f = df.groupBy(fold).agg(F.sum(value).alias("_fw_fs"), F.count(value).alias("_fw_fn"))
    t = df.agg(F.sum(value).alias("_fw_ts"), F.count(value).alias("_fw_tn"))
    out = (df.join(c.where(F.col(key).isNotNull()), key, "left")
             .join(cf.where(F.col(key).isNotNull()), [key, fold], "left")
             .join(F.broadcast(f), fold, "left"))
    out = attach_row(out, t)
    n_other = F.col("_fw_cn") - F.coalesce(F.col("_fw_cfn"), F.lit(0))
    s_other = F.col("_fw_cs") - F.coalesce(F.col("_fw_cfs"), F.lit(0.0))
    if fallback == "other_folds":
        fb = F.try_divide(F.col("_fw_ts") - F.col("_fw_fs"), F.col("_fw_tn") - F.col("_fw_fn"))
    elif fallback == "global":
        fb = F.try_divide(F.col("_fw_ts"), F.col("_fw_tn"))
    elif fallback == "none":
        fb = F.lit(None).cast("double")
    else:
        raise ValueError(fallback)
    enc = F.when(n_other > 0, s_other / n_other).otherwise(fb)
    return out.withColumn(name, enc.cast("double")).drop(
        "_fw_cs", "_fw_cn", "_fw_cfs", "_fw_cfn", "_fw_fs", "_fw_fn", "_fw_ts", "_fw_tn")


def transfer_fold_encoding(train: DataFrame, test: DataFrame, key: str, value: str, fold: str,
                           folds: Sequence[int], name: str) -> DataFrame:
    """Encode ``test`` with the mean over folds f of the key's encoding fitted without f,
    over the folds where the key has rows outside f; unseen keys get the train mean."""
    cf = train.groupBy(key, fold).agg(F.sum(value).alias("_fw_cfs"), F.count(value).alias("_fw_cfn"))
    c = cf.groupBy(key).agg(F.sum("_fw_cfs").alias("_fw_cs"), F.sum("_fw_cfn").alias("_fw_cn"))
    per_fold = (c.where(F.col(key).isNotNull())
                 .withColumn(fold, F.explode(F.array(*[F.lit(int(x)) for x in folds])))
                 .join(cf, [key, fold], "left"))
    n_other = F.col("_fw_cn") - F.coalesce(F.col("_fw_cfn"), F.lit(0))
    s_other = F.col("_fw_cs") - F.coalesce(F.col("_fw_cfs"), F.lit(0.0))
    enc = per_fold.groupBy(key).agg(F.avg(F.when(n_other > 0, s_other / n_other)).alias("_fw_enc"))
    t = train.agg(F.avg(value).alias("_fw_mean"))
    out = attach_row(test.join(enc, key, "left"), t)
    return out.withColumn(name, F.coalesce(F.col("_fw_enc"), F.col("_fw_mean"))).drop("_fw_enc", "_fw_mean")


def skew_corrected(x: Column) -> Column:
    """Bias-corrected sample skewness from Spark's biased ``skewness``; NULL for two values."""
    return F.skewness(x) * skew_factor(F.count(x))


def skew_factor(n: Column) -> Column:
    """``sqrt(n (n - 1)) / (n - 2)`` in doubles, since the product exceeds a BIGINT at scale."""
    n = n.cast("double")
    return F.try_divide(F.sqrt(n * (n - 1)), n - 2)


def standardize(df: DataFrame, train: DataFrame, cols: dict[str, str], skew_threshold: float = 1.0,
                eps: float = 1e-6) -> DataFrame:
    """Log ``ln(1 + x)`` a column when its train bias-corrected skew exceeds the threshold,
    then z-score with train mean and sample std plus ``eps``.  ``cols`` maps input column to
    output name.  Statistics come from one aggregate over ``train``."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [skew_corrected(x).alias(f"_fw_sk_{c}"),
                 F.avg(x).alias(f"_fw_m0_{c}"), F.stddev_samp(x).alias(f"_fw_s0_{c}"),
                 F.avg(F.log1p(x)).alias(f"_fw_m1_{c}"), F.stddev_samp(F.log1p(x)).alias(f"_fw_s1_{c}")]
    stats = train.agg(*aggs)
    out = attach_row(df, stats)
    for c, name in cols.items():
        logged = F.coalesce(F.col(f"_fw_sk_{c}") > skew_threshold, F.lit(False))
        x = F.when(logged, F.log1p(F.col(c).cast("double"))).otherwise(F.col(c).cast("double"))
        mean = F.when(logged, F.col(f"_fw_m1_{c}")).otherwise(F.col(f"_fw_m0_{c}"))
        std = F.when(logged, F.col(f"_fw_s1_{c}")).otherwise(F.col(f"_fw_s0_{c}"))
        out = out.withColumn(name, (x - mean) / (std + F.lit(eps)))
    return out.drop(*[c for c in out.columns if c.startswith("_fw_")])


def minmax_scale(df: DataFrame, col: str, name: str, by: Sequence[str] = (),
                 fit_on: DataFrame | None = None) -> DataFrame:
    """Scale to [0, 1] with min and max of ``fit_on`` (default ``df``), per ``by`` group;
    a constant group gives 0."""
    src = fit_on if fit_on is not None else df
    stats = src.groupBy(*by).agg(F.min(col).alias("_fw_lo"), F.max(col).alias("_fw_hi"))
    out = df.join(stats, list(by), "left") if by else attach_row(df, stats)
    span = F.col("_fw_hi") - F.col("_fw_lo")
    scaled = F.when(span == 0, F.lit(0.0)).otherwise((F.col(col) - F.col("_fw_lo")) / span)
    return out.withColumn(name, scaled).drop("_fw_lo", "_fw_hi")


def cooccurrence(df: DataFrame, a: str, b: str) -> DataFrame:
    """Count of each non-NULL ``b`` value seen with each ``a`` value (long form)."""
    return df.where(F.col(b).isNotNull()).groupBy(a, b).agg(F.count(F.lit(1)).alias("count"))


def column_products(df: DataFrame, columns: Sequence[str], n: int, seed: int = 0) -> DataFrame:
    """Add the products of two seeded samples of ``n`` numeric columns each, named like ``a_x_b``.

    Two columns are multiplied once, whichever sample they come from, and none by itself.  A product
    is NULL where a factor is.
    """
    rng = Random(seed)
    left, right = (rng.sample(sorted(columns), n) for _ in range(2))
    pairs = sorted({(min(a, b), max(a, b)) for a in left for b in right if a != b})
    return df.withColumns({f"{a}_x_{b}": F.col(a) * F.col(b) for a, b in pairs})
