"""Projection, filtering and cleaning operators."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.scalars import clip as clip_col
from foldwise.functions.scalars import map_values
from foldwise.operators.ordering import attach_row
from foldwise.operators.profile import exact_quantiles


def select_features(df: DataFrame, include: Sequence[str] | None = None,
                    exclude: Sequence[str] = (), contains: Sequence[str] = (),
                    types: Sequence[type] = (), rename: Mapping[str, str] | None = None) -> DataFrame:
    """Keep columns by name list, name fragment or type, drop ``exclude``, keep order."""
    cols = list(df.columns)
    if include is not None:
        keep = set(include)
        cols = [c for c in cols if c in keep]
    if contains:
        cols = [c for c in cols if any(f in c for f in contains)]
    if types:
        cols = [c for c in cols if isinstance(df.schema[c].dataType, tuple(types))]
    cols = [c for c in cols if c not in set(exclude)]
    out = df.select(*cols)
    return out.withColumnsRenamed(dict(rename)) if rename else out


def derive(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns in one projection."""
    return df.withColumns(dict(exprs))


def filter_rows(df: DataFrame, predicate: Column | None = None, drop_null: Sequence[str] = (),
                drop_all_zero: Sequence[str] = ()) -> DataFrame:
    out = df
    if predicate is not None:
        out = out.where(predicate)
    if drop_null:
        out = out.na.drop(subset=list(drop_null))
    if drop_all_zero:
        out = out.where(~F.greatest(*[F.abs(F.col(c)) for c in drop_all_zero]).eqNullSafe(F.lit(0)))
    return out


def trim_outliers(df: DataFrame, upper: Mapping[str, float]) -> DataFrame:
    """Keep rows with every column strictly below its bound; NULL fails the test."""
    cond = None
    for c, bound in upper.items():
        t = F.col(c) < F.lit(bound)
        cond = t if cond is None else cond & t
    return df.where(cond)


def repair_with_median(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """Replace negative ``col`` values by the exact median of the positive values of the
    same ``keys`` group; rows whose group has no positive value are dropped.

    Only groups that contain a negative value are aggregated, and the median comes from
    counts per distinct value with running sums, so even a hot group is never buffered.
    """
    bad_keys = df.where(F.col(col) < 0).select(*keys).distinct()
    positive = df.where(F.col(col) > 0).join(bad_keys, list(keys), "left_semi")
    medians = exact_quantiles(positive, col, [0.5], list(keys), few_groups=False).select(
        *keys, F.col("q0").alias("_fw_median"))
    neg = (df.where(F.col(col) < 0).join(medians, list(keys), "inner")
           .withColumn(col, F.col("_fw_median")).drop("_fw_median"))
    return df.where(~(F.col(col) < 0) | F.col(col).isNull()).unionByName(neg)


def remap_ids(df: DataFrame, col: str, mapping: Mapping) -> DataFrame:
    """Recode listed ids (e.g. duplicate shops); unlisted values are kept."""
    x = F.col(col)
    expr = None
    for k, v in mapping.items():
        expr = F.when(x == k, F.lit(v)) if expr is None else expr.when(x == k, F.lit(v))
    if expr is None:
        return df
    return df.withColumn(col, expr.otherwise(x).cast(df.schema[col].dataType))


def recode(df: DataFrame, cols: Sequence[str], mapping: Mapping, default=None) -> DataFrame:
    """Dictionary recode of several columns; unlisted values become ``default``."""
    return df.withColumns({c: map_values(c, mapping, default) for c in cols})


def fill_constant(df: DataFrame, value, cols: Sequence[str] | None = None,
                  pattern: str | None = None) -> DataFrame:
    """Fill NULLs with ``value`` in ``cols``, in columns matching ``pattern``, or everywhere."""
    targets = list(cols) if cols is not None else list(df.columns)
    if pattern is not None:
        rx = re.compile(pattern)
        targets = [c for c in targets if rx.search(c)]
    return df.na.fill(value, subset=targets)


def impute(df: DataFrame, stats_from: DataFrame, strategies: Mapping[str, str]) -> DataFrame:
    """Fill NULLs with the exact ``mean`` or ``median`` of ``stats_from`` (e.g. train).

    The statistics form a one-row aggregate attached to every row, so nothing reaches the
    driver.
    """
    out, aggs = df, []
    for c, how in strategies.items():
        if how == "mean":
            aggs.append(F.avg(c).alias(f"_fw_fill_{c}"))
        elif how == "median":
            med = exact_quantiles(stats_from.select(c), c, [0.5]).select(F.col("q0").alias(f"_fw_fill_{c}"))
            out = attach_row(out, med)
        else:
            raise ValueError(how)
    if aggs:
        out = attach_row(out, stats_from.agg(*aggs))
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"_fw_fill_{c}")) for c in strategies})
    return out.drop(*[f"_fw_fill_{c}" for c in strategies])


def clip_columns(df: DataFrame, cols: Sequence[str], lo: float, hi: float) -> DataFrame:
    return df.withColumns({c: clip_col(c, lo, hi) for c in cols})


# Integer types with their bounds; a column gets the first whose bounds strictly contain
# its minimum and maximum.
INTEGER_TYPES = [
    ("TINYINT", -(2 ** 7), 2 ** 7 - 1),
    ("SMALLINT", -(2 ** 15), 2 ** 15 - 1),
    ("INT", -(2 ** 31), 2 ** 31 - 1),
    ("BIGINT", -(2 ** 63), 2 ** 63 - 1),
]
FLOAT32_MAX = 3.4028234663852886e38


def downcast_plan(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: min, max and the narrowest type that strictly holds them.

    One aggregate computes every column's min, max and whether all values are whole.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
                 F.bool_and(F.when(x.isNotNull(), x == F.floor(x))).alias(f"{c}__whole")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__min`, `{c}__max`, `{c}__whole`" for c in cols)
    long = wide.selectExpr(f"stack({len(cols)}, {stack}) as (column, min, max, whole)")
    lo, hi, whole = F.col("min"), F.col("max"), F.coalesce(F.col("whole"), F.lit(True))
    t = None
    for name, tlo, thi in INTEGER_TYPES:
        cond = whole & (lo.isNull() | ((lo > F.lit(float(tlo))) & (hi < F.lit(float(thi)))))
        t = F.when(cond, F.lit(name)) if t is None else t.when(cond, F.lit(name))
    fcond = (lo > F.lit(-FLOAT32_MAX)) & (hi < F.lit(FLOAT32_MAX))
    t = t.when(fcond, F.lit("FLOAT")).otherwise(F.lit("DOUBLE"))
    return long.select("column", "min", "max", t.alias("type"))


_SPARK_TYPES = {"TINYINT": T.ByteType(), "SMALLINT": T.ShortType(), "INT": T.IntegerType(),
                "BIGINT": T.LongType(), "FLOAT": T.FloatType(), "DOUBLE": T.DoubleType()}


def apply_downcast(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the chosen type names (from :func:`downcast_plan`)."""
    return df.withColumns({c: F.col(c).cast(_SPARK_TYPES[t]) for c, t in types.items()})


def missing_flag_columns(df: DataFrame, cols: Sequence[str] | None = None) -> list[str]:
    """Columns with at least one NULL (one aggregate, one row to the driver)."""
    cols = list(cols or df.columns)
    row = df.agg(*[F.max(F.col(c).isNull().cast("int")).alias(c) for c in cols]).collect()[0]
    return [c for c in cols if row[c] == 1]


def missing_flags(df: DataFrame, cols: Sequence[str], suffix: str = "_isna") -> DataFrame:
    return df.withColumns({f"{c}{suffix}": F.col(c).isNull().cast("int") for c in cols})


def sanitize_names(df: DataFrame) -> DataFrame:
    """Replace each non-alphanumeric character in column names with ``_``."""
    new = [re.sub(r"[^0-9A-Za-z]", "_", c) for c in df.columns]
    if len(set(new)) != len(new):
        raise ValueError("sanitized column names collide")
    return df.toDF(*new)


def sample_rows(df: DataFrame, n: int, seed: int, id_col: str) -> DataFrame:
    """Exactly ``n`` rows chosen by a seeded hash of the id (a sampling operator)."""
    return df.orderBy(F.xxhash64(F.lit(seed), F.col(id_col)), id_col).limit(n)
