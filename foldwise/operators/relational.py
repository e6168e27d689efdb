"""Joins, reshaping, sort/top-k and set operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.operators.ordering import null_safe_join

_SALT = "_fw_salt"


def enrich(fact: DataFrame, side: DataFrame, on: Sequence[str] | str, marker: str | None = None) -> DataFrame:
    """Left join of a dimension or optional 0/1-row side table, with a presence marker."""
    on = [on] if isinstance(on, str) else list(on)
    if marker:
        side = side.withColumn(marker, F.lit(1))
    out = fact.join(side, on, "left")
    if marker:
        out = out.withColumn(marker, F.coalesce(F.col(marker), F.lit(0)))
    return out


def align_to_keys(values: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Every requested key survives (right join of values onto keys)."""
    return keys.join(values, list(on), "left")


def inner_join(a: DataFrame, b: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
    on = list(on) if on is not None else [c for c in a.columns if c in b.columns]
    return a.join(b, on, "inner")


def keep_entities(df: DataFrame, other: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows whose entity appears in ``other`` (semi join)."""
    return df.join(other.select(key if isinstance(key, str) else list(key)), key, "left_semi")


def missing_entities(df: DataFrame, other: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows whose entity is absent from ``other`` (anti join)."""
    return df.join(other.select(key if isinstance(key, str) else list(key)), key, "left_anti")


def seen_in_other_split(df: DataFrame, col: str, split_col: str = "split", name: str = "seen") -> DataFrame:
    """1 when the row's value of ``col`` also occurs in another split (NULL matches NULL)."""
    per = df.groupBy(col).agg(F.collect_set(split_col).alias("_fw_splits"))
    out = null_safe_join(df, per, [col], "left")
    other = F.size(F.filter("_fw_splits", lambda s: s != F.col(split_col)))
    return out.withColumn(name, (other > 0).cast("int")).drop("_fw_splits")


def period_product(cols: DataFrame, rows: DataFrame, period: str, col_key: str,
                    buckets: int | None = None) -> DataFrame:
    """Equi-join of ``cols`` and ``rows`` on ``period`` spread over ``period x bucket`` keys.

    A join on the period alone has as many keys as periods, so a few tasks would build
    the whole product.  Column keys are hashed into ``buckets`` and the (smaller) row
    keys are copied once per bucket; each period's product is then built by ``buckets``
    tasks.  When the copied side is small Spark still broadcasts it.
    """
    n = buckets or max(1, int(cols.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    c = cols.withColumn(_SALT, F.pmod(F.xxhash64(col_key), F.lit(n)).cast("int"))
    r = rows.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return c.join(r, [period, _SALT], "inner").drop(_SALT)


def active_grid(df: DataFrame, period: str, row_key: str, col_key: str,
                buckets: int | None = None) -> DataFrame:
    """Per period: every ``row_key`` active that period times every ``col_key`` active
    that period, as a salted equi-join on the period (row keys are the smaller side)."""
    rows = df.select(period, row_key).distinct()
    cols = df.select(period, col_key).distinct()
    return period_product(cols, rows, period, col_key, buckets).select(period, row_key, col_key)


def full_grid(periods: DataFrame, row_keys: DataFrame, col_keys: DataFrame, period: str) -> DataFrame:
    """Every period times every row key times every column key.

    Periods are attached to both key sets by generators, and the two sets then meet in
    a salted equi-join on the period, so no unkeyed product is planned and each period's
    product is split over many tasks.
    """
    p = periods.select(period)
    r = _with_periods(row_keys, p, period)
    c = _with_periods(col_keys, p, period)
    return period_product(c, r, period, col_keys.columns[0])


def _with_periods(keys: DataFrame, periods: DataFrame, period: str) -> DataFrame:
    lo_hi = periods.agg(F.min(period).alias("lo"), F.max(period).alias("hi")).collect()[0]
    seq = F.explode(F.sequence(F.lit(int(lo_hi["lo"])), F.lit(int(lo_hi["hi"]))))
    return keys.withColumn(period, seq.cast(periods.schema[period].dataType))


def pivot_counts(df: DataFrame, row: str, col: str, values: Sequence, agg=None) -> DataFrame:
    """Long to wide over a fixed value list; absent cells stay NULL."""
    g = df.groupBy(row).pivot(col, list(values))
    return g.agg(agg if agg is not None else F.count(F.lit(1)))


def melt(df: DataFrame, ids: Sequence[str], cols: Sequence[str], var: str = "column",
         value: str = "value") -> DataFrame:
    return df.unpivot(list(ids), list(cols), var, value)


def sort_limit(df: DataFrame, order: Sequence, n: int | None = None) -> DataFrame:
    out = df.orderBy(*order)
    return out.limit(n) if n is not None else out


def top_k(df: DataFrame, key: str, measure, k: int, name: str = "measure") -> DataFrame:
    """Top ``k`` groups by an aggregate, ties broken by the smaller key."""
    agg = df.groupBy(key).agg(measure.alias(name))
    return agg.orderBy(F.col(name).desc(), F.col(key).asc()).limit(k)


def stack_splits(named: dict[str, DataFrame], split_col: str = "split") -> DataFrame:
    """Union by name, padding missing columns, tagging each part with its split name."""
    out = None
    for name, df in named.items():
        part = df.withColumn(split_col, F.lit(name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def vocabulary(dfs: Sequence[DataFrame], col: str) -> DataFrame:
    out = None
    for df in dfs:
        part = df.select(col)
        out = part if out is None else out.union(part)
    return out.distinct()


def split_overlap(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    return a.select(key).intersect(b.select(key))
