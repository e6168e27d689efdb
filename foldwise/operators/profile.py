"""Aggregations and profiling: value counts, column profiles, exact quantiles, moments,
group statistics attached to rows, histograms and box statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.operators.ordering import null_safe_join, split_large_groups, with_prefix_sums


def scalar(df: DataFrame, expr: Column) -> Column:
    """A one-row statistic of ``df`` usable in any expression (a scalar subquery: it is
    computed once and never joined)."""
    return df.select(expr).scalar()


def to_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str], as_text: bool = False,
            var: str = "column", value: str = "value") -> DataFrame:
    """Unpivot ``cols`` to ``(ids..., column, value)``; values cast to text or double."""
    t = "string" if as_text else "double"
    return df.select(*ids, F.explode(F.array(*[
        F.struct(F.lit(c).alias(var), F.col(c).cast(t).alias(value)) for c in cols])).alias("_fw_kv")
    ).select(*ids, f"_fw_kv.{var}", f"_fw_kv.{value}")


def value_counts(df: DataFrame, cols: Sequence[str], dropna: bool = False) -> DataFrame:
    """``(column, value, count, share)`` per value of each column; NULL counted unless
    ``dropna``.  Shares are of all rows."""
    long = to_long(df, [], cols, as_text=True)
    if dropna:
        long = long.where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    total = scalar(df, F.count(F.lit(1)))
    return counts.withColumn("share", F.col("count") / total)


def column_profile(df: DataFrame, order_by: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: type, NULL count, non-NULL distinct count, the first three values in
    ``order_by`` order (as text, NULL kept) and base-2 entropy of non-NULL values (2 dp)."""
    cols = list(cols or df.columns)
    long = to_long(df, [], cols, as_text=True)
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    nonnull = F.col("value").isNotNull()
    per = counts.groupBy("column").agg(
        F.sum(F.when(~nonnull, F.col("n")).otherwise(0)).alias("missing"),
        F.count(F.when(nonnull, F.lit(1))).alias("distinct"),
        F.sum(F.when(nonnull, F.col("n"))).alias("_fw_nn"),
    )
    ent = (counts.where(nonnull).join(per.select("column", "_fw_nn"), "column")
           .withColumn("_fw_p", F.col("n") / F.col("_fw_nn"))
           .groupBy("column").agg(F.round(-F.sum(F.col("_fw_p") * F.log2(F.col("_fw_p"))), 2).alias("entropy")))
    head = df.orderBy(order_by).limit(3)
    firsts = to_long(head.withColumn("_fw_ord", F.col(order_by)), ["_fw_ord"], cols, as_text=True).groupBy("column").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_fw_ord", "value"))), lambda s: s["value"]).alias("first_values"))
    types = df.sparkSession.createDataFrame(
        [(c, df.schema[c].dataType.simpleString()) for c in cols], "column string, type string")
    out = types.join(per.drop("_fw_nn"), "column", "left").join(firsts, "column", "left").join(ent, "column", "left")
    return out.select("column", "type", "missing", "distinct", "first_values",
                      F.coalesce(F.col("entropy"), F.lit(0.0)).alias("entropy"))


def ecdf(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Empirical CDF per group: ``(by..., value, count, ecdf)`` with one row per distinct
    non-NULL value, ``ecdf`` being the share of the group's values at or below it.

    Rows are first reduced to counts per distinct value; the running counts come from the
    bucketed global order, so no group is ever sorted in one task."""
    vc = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("count"))
    cum = with_prefix_sums(vc, value, ["count"], by, inclusive=True)
    totals = vc.groupBy(*by).agg(F.sum("count").alias("_fw_total"))
    out = null_safe_join(cum, totals, list(by))
    return out.select(*by, value, "count", (F.col("count_cum") / F.col("_fw_total")).alias("ecdf"))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], group_cols: Sequence[str] = (),
                    few_groups: bool = True, prefix: str = "q") -> DataFrame:
    """Exact quantiles with linear interpolation at position ``p (n - 1)``, per group.

    Rows are first reduced to counts per distinct value; positions come from running sums
    of those counts.  With ``few_groups`` the running sums use the bucketed global order
    (no single-task window even for one group); otherwise a window per group, in which
    groups with very many values are cut into ranges.  No group's values are ever buffered
    in memory, unlike the ``percentile`` aggregate.
    Output: one row per group with ``n`` and ``{prefix}{i}`` for each probability.
    """
    vc = (df.where(F.col(value).isNotNull()).groupBy(*group_cols, value)
          .agg(F.count(F.lit(1)).alias("_fw_c")))
    if few_groups:
        cum = with_prefix_sums(vc, value, ["_fw_c"], group_cols, inclusive=True)
    else:
        vc = split_large_groups(vc, group_cols, value, "_fw_part")
        w = Window.partitionBy(*group_cols, "_fw_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
        earlier = Window.partitionBy(*group_cols).orderBy("_fw_part").rowsBetween(Window.unboundedPreceding, -1)
        parts = vc.where(F.col("_fw_part") > 0).groupBy(*group_cols, "_fw_part").agg(F.sum("_fw_c").alias("_fw_own"))
        offsets = parts.select(*group_cols, "_fw_part", F.sum("_fw_own").over(earlier).alias("_fw_offset"))
        cum = null_safe_join(vc.withColumn("_fw_run", F.sum("_fw_c").over(w)), offsets, [*group_cols, "_fw_part"], "left")
        cum = cum.withColumn("_fw_c_cum", F.col("_fw_run") + F.coalesce("_fw_offset", F.lit(0)))
    cum = cum.withColumn("_fw_before", F.col("_fw_c_cum") - F.col("_fw_c"))
    n = cum.groupBy(*group_cols).agg(F.sum("_fw_c").alias("n"))
    cum = null_safe_join(cum, n, list(group_cols)) if group_cols else cum.withColumn("n", scalar(n, F.max("n")))
    aggs = []
    for i, p in enumerate(probs):
        h = F.lit(float(p)) * (F.col("n") - 1)
        lo_i, hi_i = F.floor(h), F.ceil(h)
        aggs += [F.max(F.when(F.col("_fw_before") <= lo_i, F.col(value))).alias(f"_fw_lo{i}"),
                 F.max(F.when(F.col("_fw_before") <= hi_i, F.col(value))).alias(f"_fw_hi{i}"),
                 F.first(h - lo_i).alias(f"_fw_fr{i}")]
    agg = cum.groupBy(*group_cols).agg(F.first("n").alias("n"), *aggs)
    return agg.select(*group_cols, "n", *[
        (F.col(f"_fw_lo{i}") + F.col(f"_fw_fr{i}") * (F.col(f"_fw_hi{i}") - F.col(f"_fw_lo{i}"))).alias(f"{prefix}{i}")
        for i in range(len(probs))])


def describe(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each column per ``by`` group
    (non-NULL values), in long form ``(by..., column, ...)``."""
    long = to_long(df, list(by), cols).where(F.col("value").isNotNull())
    base = long.groupBy(*by, "column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], [*by, "column"]).drop("n")
    out = null_safe_join(base, q, [*by, "column"], "left")
    return out.select(*by, "column", "count", "mean", "std", "min",
                      F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max")


def sigma_outliers(df: DataFrame, col: str, k: float = 3.0) -> DataFrame:
    """Counts below, above and strictly inside mean +- k population std, with both shares."""
    x = F.col(col)
    stats = df.where(x.isNotNull())
    mean, std = scalar(stats, F.avg(col)), scalar(stats, F.stddev_pop(col))
    lo, hi = mean - F.lit(k) * std, mean + F.lit(k) * std
    agg = stats.agg(F.first(mean).alias("mean"), F.first(std).alias("std"),
                    F.count_if(x < lo).alias("lower"), F.count_if(x > hi).alias("upper"),
                    F.count_if((x > lo) & (x < hi)).alias("inside"), F.count(x).alias("_fw_n"))
    return agg.select("mean", "std", "lower", "upper", "inside",
                      ((F.col("lower") + F.col("upper")) / F.col("_fw_n")).alias("outlier_share_of_all"),
                      F.try_divide(F.col("lower") + F.col("upper"), F.col("inside")).alias("outlier_share_of_inside"))


def class_balance(df: DataFrame, label: str, amount: str) -> DataFrame:
    """Each class's rows and amount, and their shares of the totals."""
    g = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"), F.sum(amount).alias("amount"))
    return g.select(label, "rows", (F.col("rows") / scalar(df, F.count(F.lit(1)))).alias("row_share"),
                    "amount", (F.col("amount") / scalar(df, F.sum(amount))).alias("amount_share"))


def target_rate(df: DataFrame, col: str, label: str, amount: str) -> DataFrame:
    """Row-normalised crosstab in percent and each cell's percent of the grand total amount."""
    cell = df.groupBy(col, label).agg(F.count(F.lit(1)).alias("rows"), F.sum(amount).alias("_fw_amt"))
    per = df.groupBy(col).agg(F.count(F.lit(1)).alias("_fw_rows"))
    out = null_safe_join(cell, per, [col])
    return out.select(col, label, "rows", (100.0 * F.col("rows") / F.col("_fw_rows")).alias("pct"),
                      (100.0 * F.col("_fw_amt") / scalar(df, F.sum(amount))).alias("amount_pct"))


def histogram(df: DataFrame, x: Column, bins: int, by: str) -> DataFrame:
    """Equal-width bins between the overall min and max of ``x``, left-closed except the
    last; one row per (class, bin) including empty bins."""
    d = df.withColumn("_fw_x", x).where(F.col("_fw_x").isNotNull())
    lo, hi = scalar(d, F.min("_fw_x")), scalar(d, F.max("_fw_x"))
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((F.col("_fw_x") - lo) / (hi - lo) * F.lit(float(bins)))
    b = F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")
    counts = d.groupBy(by, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    classes = d.select(by).distinct()
    grid = classes.select(by, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = null_safe_join(grid, counts, [by, "bin"], "left")
    return out.select(by, "bin", (lo + F.col("bin") * width).alias("lo"),
                      (lo + (F.col("bin") + 1) * width).alias("hi"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def box_stats(df: DataFrame, value: str, by: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (the most extreme values inside the 1.5 IQR fences) and the
    number of values outside the whiskers, per group."""
    d = df.where(F.col(value).isNotNull())
    q = exact_quantiles(d, value, [0.25, 0.5, 0.75], by).select(
        *by, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    j = null_safe_join(d, q, list(by))
    iqr = F.col("q3") - F.col("q1")
    lo_f, hi_f = F.col("q1") - whisker * iqr, F.col("q3") + whisker * iqr
    v = F.col(value)
    agg = j.groupBy(*by).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(v >= lo_f, v)).alias("lo_whisker"), F.max(F.when(v <= hi_f, v)).alias("hi_whisker"),
        F.count_if((v < lo_f) | (v > hi_f)).alias("outliers"))
    return agg


def activity_by_time(df: DataFrame, ts: str) -> DataFrame:
    """Row counts per date (``yyyy-MM-dd``), weekday (0 = Monday) and hour, long form."""
    t = F.col(ts)
    long = df.select(F.explode(F.array(
        F.struct(F.lit("date").alias("grain"), F.date_format(t, "yyyy-MM-dd").alias("bucket")),
        F.struct(F.lit("weekday").alias("grain"), F.weekday(t).cast("string").alias("bucket")),
        F.struct(F.lit("hour").alias("grain"), F.hour(t).cast("string").alias("bucket")),
    )).alias("g")).select("g.grain", "g.bucket")
    return long.groupBy("grain", "bucket").agg(F.count(F.lit(1)).alias("events"))


def group_stats(df: DataFrame, keys: Sequence[str], col: str, stats: Sequence[str], suffix: str) -> DataFrame:
    """Attach statistics of ``col`` over the row's ``keys`` group (one aggregate per key
    set, joined back; a NULL key forms no group)."""
    fns = {"cnt": lambda x: F.count(F.lit(1)), "mean": F.avg, "std": F.stddev_samp, "max": F.max,
           "min": F.min, "sum": F.sum, "nunique": F.count_distinct}
    agg = df.groupBy(*keys).agg(*[fns[s](F.col(col)).alias(f"{s}{suffix}") for s in stats])
    return df.join(agg, list(keys), "left")


def group_moments(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Per group: n, biased and bias-corrected skew and excess kurtosis (NULL when
    undefined: zero variance or too few rows for the correction).

    Spark's ``skewness`` and ``kurtosis`` are the biased population forms, computed with
    a numerically stable update; the corrections are applied on top.
    """
    x = F.col(col)
    g = df.where(x.isNotNull()).groupBy(*keys).agg(
        F.count(x).alias("n"), F.skewness(x).alias("_fw_g1"), F.kurtosis(x).alias("_fw_g2"),
        F.var_pop(x).alias("_fw_v"))
    n, ok = F.col("n").cast("double"), F.col("_fw_v") > 0  # products of counts exceed a BIGINT at scale
    g1, g2 = F.when(ok, F.col("_fw_g1")), F.when(ok, F.col("_fw_g2"))
    return g.select(*keys, "n", g1.alias("skew_biased"),
                    F.when(n > 2, g1 * F.sqrt(n * (n - 1)) / (n - 2)).alias("skew_corrected"),
                    g2.alias("kurt_biased"),
                    F.when(n > 3, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))).alias("kurt_corrected"))


def relative_to_group(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """``x - mean``, ``x / mean`` and ``x / std`` of the row's group (sample std)."""
    agg = df.groupBy(*keys).agg(F.avg(col).alias("_fw_mean"), F.stddev_samp(col).alias("_fw_std"))
    out = df.join(agg, list(keys), "left")
    return (out.withColumn("diff_mean", F.col(col) - F.col("_fw_mean"))
               .withColumn("ratio_mean", F.try_divide(F.col(col), F.col("_fw_mean")))
               .withColumn("ratio_std", F.try_divide(F.col(col), F.col("_fw_std")))
               .drop("_fw_mean", "_fw_std"))
