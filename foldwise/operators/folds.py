"""Splits and folds, returned as columns (or long ``(fold, id, role)`` tables), never as
index arrays.  Ordered assignments use the distributed row numbering of
:mod:`foldwise.operators.ordering`, so no step runs as a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.operators.ordering import with_row_number


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A seeded 64-bit hash of the given columns (stable across runs and engines' reruns)."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def kfold(df: DataFrame, id_col: str, k: int, seed: int = 0, name: str = "fold") -> DataFrame:
    """Shuffled k-fold: a seeded hash of the id modulo ``k``."""
    return df.withColumn(name, F.pmod(seeded_hash(seed, id_col), F.lit(k)).cast("int"))


def stratified_kfold(df: DataFrame, id_col: str, label: str, k: int, seed: int = 0,
                     name: str = "fold") -> DataFrame:
    """Within each class, rows are ordered by a seeded hash and dealt round-robin, so each
    class's fold sizes differ by at most one."""
    d = df.withColumn("_fw_h", seeded_hash(seed, id_col))
    numbered = with_row_number(d, ["_fw_h", id_col], "_fw_h", "_fw_pos", partition_cols=[label])
    return numbered.withColumn(name, F.pmod(F.col("_fw_pos"), F.lit(k)).cast("int")).drop("_fw_h", "_fw_pos")


def sorted_target_folds(df: DataFrame, target: str, id_col: str, k: int, name: str = "fold") -> DataFrame:
    """Sort by target (ties by id) and deal rows round-robin into ``k`` folds."""
    numbered = with_row_number(df, [target, id_col], target, "_fw_pos")
    return numbered.withColumn(name, F.pmod(F.col("_fw_pos"), F.lit(k)).cast("int")).drop("_fw_pos")


def group_kfold(df: DataFrame, group: str, k: int, balanced: bool = True, seed: int = 0,
                name: str = "fold") -> DataFrame:
    """Keep each group in one fold.

    ``balanced``: groups sorted by size (largest first, ties by group id) are dealt in
    snake order, so the largest fold exceeds the smallest by at most the largest group.
    Otherwise a seeded hash of the group id.
    """
    if not balanced:
        return df.withColumn(name, F.pmod(seeded_hash(seed, group), F.lit(k)).cast("int"))
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_fw_size")).withColumn("_fw_neg", -F.col("_fw_size"))
    numbered = with_row_number(sizes, ["_fw_neg", group], "_fw_neg", "_fw_pos")
    rnd, j = F.floor(F.col("_fw_pos") / k), F.pmod(F.col("_fw_pos"), F.lit(k))
    fold = F.when(F.pmod(rnd, F.lit(2)) == 0, j).otherwise(F.lit(k - 1) - j).cast("int")
    assign = numbered.select(group, fold.alias(name))
    return df.join(assign, group, "left")


def time_series_folds(df: DataFrame, order: Sequence[str], key: str, id_col: str, k: int) -> DataFrame:
    """Expanding-window folds over rows in time order.

    With block size ``b = n // (k + 1)``, fold ``f`` validates positions
    ``[(f + 1) b, (f + 2) b)`` and trains on positions below ``(f + 1) b``.  Output is
    long: one row per (fold, id) used, with role ``train`` or ``valid``.
    """
    cols = list(dict.fromkeys([*order, id_col]))
    numbered = with_row_number(df.select(*cols), list(order), key, "_fw_pos")
    n = df.select(F.count(F.lit(1))).scalar()
    numbered = numbered.withColumn("_fw_b", F.floor(n / F.lit(k + 1)))
    numbered = numbered.withColumn("_fw_blk", F.when(F.col("_fw_b") > 0, F.floor(F.col("_fw_pos") / F.col("_fw_b"))).cast("int"))
    b, blk = F.col("_fw_b"), F.col("_fw_blk")
    empty = F.array().cast(_ROLE_ARRAY)
    train = F.when(blk <= k - 1, F.transform(
        F.sequence(blk, F.lit(k - 1)), lambda f: F.struct(f.alias("fold"), F.lit("train").alias("role")))
    ).otherwise(empty)
    valid = F.when((blk >= 1) & (blk <= k), F.array(
        F.struct((blk - 1).alias("fold"), F.lit("valid").alias("role")))).otherwise(empty)
    parts = F.when(b > 0, F.concat(train.cast(_ROLE_ARRAY), valid.cast(_ROLE_ARRAY))).otherwise(empty)
    out = numbered.select(id_col, F.explode(parts).alias("_fw_r"))
    return out.select(F.col("_fw_r.fold").cast("int").alias("fold"), id_col, F.col("_fw_r.role").alias("role"))


_ROLE_ARRAY = "array<struct<fold:int,role:string>>"


def ordered_holdout(df: DataFrame, order: Sequence[str], key: str, fraction_num: int = 4,
                    fraction_den: int = 5, name: str = "role") -> DataFrame:
    """The first ``floor(n * num / den)`` rows in order are ``train``, the rest ``valid``."""
    numbered = with_row_number(df, list(order), key, "_fw_pos")
    n = df.select(F.count(F.lit(1))).scalar()
    cut = F.floor(n * F.lit(fraction_num) / F.lit(fraction_den))
    return numbered.withColumn(name, F.when(F.col("_fw_pos") < cut, F.lit("train")).otherwise(F.lit("valid"))).drop("_fw_pos")


def period_holdout(df: DataFrame, period: str, warmup_below: int, valid_period: int, test_period: int,
                   name: str = "role") -> DataFrame:
    """Tag rows as warm-up, train, validation or test by period."""
    p = F.col(period)
    return df.withColumn(name, F.when(p < warmup_below, F.lit("warmup")).when(p < valid_period, F.lit("train"))
                         .when(p == valid_period, F.lit("valid")).when(p == test_period, F.lit("test")))
