"""Evaluation metrics as aggregates: every metric is one or two distributed passes, and
grouped variants return one row per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.operators.ordering import average_rank, null_safe_join, with_prefix_sums


def regression_metrics(df: DataFrame, y: str, p: str, by: Sequence[str] = ()) -> DataFrame:
    """RMSE, MSE, MAE and R^2 (SST around each group's own mean), per group."""
    e = F.col(y) - F.col(p)
    g = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_fw_sse"), F.var_pop(y).alias("_fw_var"))
    return g.select(*by, "rows", F.sqrt("mse").alias("rmse"), "mse", "mae",
                    (1 - F.try_divide(F.col("_fw_sse"), F.col("_fw_var") * F.col("rows"))).alias("r2"))


def roc_auc(df: DataFrame, y: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs ranked correctly,
    ties counting one half.  Rows are reduced to counts per distinct score, and the number
    of negatives below each score comes from distributed running sums.  NULL when a class
    is absent."""
    vc = df.groupBy(*by, score).agg(
        F.sum(F.when(F.col(y) == 1, 1).otherwise(0)).alias("_fw_pos"),
        F.sum(F.when(F.col(y) == 0, 1).otherwise(0)).alias("_fw_neg"))
    cum = with_prefix_sums(vc, score, ["_fw_neg"], by, inclusive=False)
    agg = cum.groupBy(*by).agg(
        F.sum("_fw_pos").alias("positives"), F.sum("_fw_neg").alias("negatives"),
        F.sum(F.col("_fw_pos") * (F.col("_fw_neg_cum") + F.col("_fw_neg") / 2.0)).alias("_fw_num"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_fw_num") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*by, F.col("positives").cast("long"), F.col("negatives").cast("long"), auc.alias("auc"))


def quadratic_kappa(df: DataFrame, y: str, p: str, by: Sequence[str] = (), classes: int = 4) -> DataFrame:
    """Quadratic weighted kappa per group: ``1 - sum(w O) / sum(w E)`` with
    ``w = (i - j)^2 / (K - 1)^2`` and E the outer product of the marginals scaled to the
    total.  Expanding the weights gives one aggregate of sums and sums of squares."""
    yi, pi = F.col(y).cast("double"), F.col(p).cast("double")
    g = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum((yi - pi) * (yi - pi)).alias("_fw_o"),
        F.sum(yi).alias("_fw_sy"), F.sum(pi).alias("_fw_sp"),
        F.sum(yi * yi).alias("_fw_syy"), F.sum(pi * pi).alias("_fw_spp"))
    n = F.col("n")
    expected = F.col("_fw_syy") + F.col("_fw_spp") - 2 * F.col("_fw_sy") * F.col("_fw_sp") / n
    return g.select(*by, "n", (1 - F.try_divide(F.col("_fw_o"), expected)).alias("kappa"))


def group_log_mae(df: DataFrame, y: str, p: str, group: str, floor: float = 1e-9) -> DataFrame:
    """Mean over groups of ``ln(max(MAE, floor))``."""
    per = df.groupBy(group).agg(F.avg(F.abs(F.col(y) - F.col(p))).alias("_fw_mae"))
    return per.agg(F.avg(F.log(F.greatest(F.col("_fw_mae"), F.lit(floor)))).alias("score"))


def binary_losses(df: DataFrame, y: str, p: Column, by: Sequence[str] = (), gamma: float = 2.0,
                  alpha: float = 0.25, eps: float = 1e-7) -> DataFrame:
    """Log loss and focal loss of probability ``p`` per group."""
    yy = F.col(y).cast("double")
    ll = -(yy * F.log(p + eps) + (1 - yy) * F.log(1 - p + eps))
    focal = F.when(yy == 1, -alpha * F.pow(1 - p, gamma) * F.log(p + eps)).otherwise(
        -(1 - alpha) * F.pow(p, gamma) * F.log(1 - p + eps))
    return df.groupBy(*by).agg(F.avg(ll).alias("log_loss"), F.avg(focal).alias("focal"))


def cv_summary(scores: DataFrame, score: str, weight: str | None = None) -> DataFrame:
    """Mean, population std, min and max of fold scores, and the size-weighted mean."""
    aggs = [F.avg(score).alias("mean"), F.stddev_pop(score).alias("std"),
            F.min(score).alias("min"), F.max(score).alias("max")]
    if weight:
        aggs.append((F.sum(F.col(score) * F.col(weight)) / F.sum(weight)).alias("weighted_mean"))
    return scores.agg(*aggs)


def prediction_agreement(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson correlation of two scores, and Spearman as Pearson of average ranks.
    NULL when a score is constant."""
    ranked = average_rank(df, a, "_fw_ra")
    ranked = average_rank(ranked, b, "_fw_rb")
    return ranked.agg(correlation(a, b).alias("pearson"), correlation("_fw_ra", "_fw_rb").alias("spearman"))


def correlation(a: str, b: str) -> Column:
    """Pearson correlation over rows with both values; NULL when one is constant."""
    x, y = (F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.col(c)) for c in (a, b))
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def ks_two_sample(long: DataFrame, group: str, value: str, is_first: str) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic and asymptotic two-sided p-value per group.

    ``long`` holds ``(group, value, is_first)``; NULL values are ignored.  Counts per
    distinct value and distributed running sums give both empirical CDFs at every value.
    """
    d = long.where(F.col(value).isNotNull())
    vc = d.groupBy(group, value).agg(
        F.sum(F.col(is_first).cast("int")).alias("_fw_a"),
        F.sum(1 - F.col(is_first).cast("int")).alias("_fw_b"))
    cum = with_prefix_sums(vc, value, ["_fw_a", "_fw_b"], [group], inclusive=True)
    n = vc.groupBy(group).agg(F.sum("_fw_a").alias("_fw_na"), F.sum("_fw_b").alias("_fw_nb"))
    j = null_safe_join(cum, n, [group])
    gap = F.abs(F.col("_fw_a_cum") / F.col("_fw_na") - F.col("_fw_b_cum") / F.col("_fw_nb"))
    stat = j.groupBy(group).agg(F.max(gap).alias("statistic"), F.first("_fw_na").alias("_fw_na"),
                                F.first("_fw_nb").alias("_fw_nb"))
    ok = (F.col("_fw_na") > 0) & (F.col("_fw_nb") > 0)
    lam = F.col("statistic") * F.sqrt(pooled_size(F.col("_fw_na"), F.col("_fw_nb")))
    out = stat.select(group, F.when(ok, F.col("statistic")).alias("statistic"),
                      F.when(ok, kolmogorov_sf(lam)).alias("p_value"))
    return out


def pooled_size(a: Column, b: Column) -> Column:
    """``a b / (a + b)`` of two counts, in doubles: their product exceeds a BIGINT at scale."""
    return F.try_divide(a.cast("double") * b, a + b)


def kolmogorov_sf(lam: Column, terms: int = 100) -> Column:
    """Survival function of the Kolmogorov distribution,
    ``Q(l) = 2 sum_{k>=1} (-1)^(k-1) exp(-2 k^2 l^2)``, clamped to [0, 1]; 1 for l < 0.2
    where the series has not converged and Q is 1 to double precision."""
    ks = F.sequence(F.lit(1), F.lit(terms))
    total = F.aggregate(ks, F.lit(0.0), lambda acc, k: acc + F.when(k % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
                        * F.exp(F.lit(-2.0) * k * k * lam * lam))
    q = F.least(F.greatest(2 * total, F.lit(0.0)), F.lit(1.0))
    return F.when(lam < 0.2, F.lit(1.0)).otherwise(q)
