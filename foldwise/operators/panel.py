"""Window operators over period panels (integer periods, one row per key and period).

Lags count periods, not rows: a range frame ``[-k, -k]`` over the period finds the row
exactly ``k`` periods earlier, or nothing.  Several lags share one partitioning and sort,
so they plan as a single Window operator.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.scalars import clip
from foldwise.operators.ordering import null_safe_join, split_large_groups
from foldwise.sources.tables import stored


def _w(keys: Sequence[str], period: str):
    return Window.partitionBy(*keys).orderBy(period)


def period_lags(df: DataFrame, keys: Sequence[str], period: str, col: str, lags: Sequence[int],
                prefix: str | None = None) -> DataFrame:
    """Value of ``col`` exactly ``k`` periods earlier for the same keys; NULL if absent.

    ``keys`` + ``period`` must be unique.
    """
    w = _w(keys, period)
    name = prefix or f"{col}_lag_"
    return df.withColumns({f"{name}{k}": F.max(col).over(w.rangeBetween(-k, -k)) for k in lags})


def lagged_group_means(grid: DataFrame, pair_keys: Sequence[str], period: str, col: str,
                       groups: Mapping[str, Sequence[str]], lag: int = 1) -> DataFrame:
    """For each named group (a list of keys besides the period), the mean of ``col`` over
    the group's rows of period ``m - lag``, attached to each row only if the same pair had a
    row in period ``m - lag``.

    Each group mean is one partial aggregate, stored and joined back on its keys; the lag then
    follows the pair with a range frame, which also gives NULL when the pair was absent.
    """
    out = grid
    for name, gkeys in groups.items():
        keys = [period, *gkeys]
        means = grid.groupBy(*keys).agg(F.avg(col).alias(f"_fw_m_{name}"))
        out = out.join(stored(means, "group_means"), keys, "left")
    w = _w(pair_keys, period).rangeBetween(-lag, -lag)
    out = out.withColumns({f"{name}_mean_lag_{lag}": F.max(f"_fw_m_{name}").over(w) for name in groups})
    return out.drop(*[f"_fw_m_{name}" for name in groups])


def period_diff(df: DataFrame, keys: Sequence[str], period: str, col: str, name: str = "diff") -> DataFrame:
    """Change from the previous period of the same keys; 0 when there is no previous row."""
    prev = F.max(col).over(_w(keys, period).rangeBetween(-1, -1))
    return df.withColumn(name, F.coalesce(F.col(col) - prev, F.lit(0.0)))


def neighbour_deltas(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str, range_by: str,
                     prefix: str = "") -> DataFrame:
    """Previous and next row's value per entity in ``order``, and the differences.

    ``range_by`` is a number that never falls along ``order``.  By it, an entity with very many rows is
    cut into parts, and each part gets the last value of the part before and the first of the next.
    """
    d = split_large_groups(df, keys, range_by, "_fw_part")
    w = Window.partitionBy(*keys, "_fw_part").orderBy(*order)
    value, at = F.struct(F.col(col).alias("v")), F.struct(*order)  # a struct tells a missing row from a NULL value
    parts = d.where(F.col("_fw_part") > 0).groupBy(*keys, "_fw_part").agg(F.min_by(value, at).alias("first"), F.max_by(value, at).alias("last"))
    across = Window.partitionBy(*keys).orderBy("_fw_part")
    borders = parts.select(*keys, "_fw_part", F.lag("last").over(across).alias("_fw_before"), F.lead("first").over(across).alias("_fw_after"))
    near = d.withColumns({"_fw_prev": F.lag(value).over(w), "_fw_next": F.lead(value).over(w)})
    near = null_safe_join(near, borders, [*keys, "_fw_part"], "left")
    out = near.withColumns({f"{prefix}prev_amt": F.coalesce("_fw_prev", "_fw_before")["v"], f"{prefix}next_amt": F.coalesce("_fw_next", "_fw_after")["v"]})
    return (out.withColumn(f"{prefix}diff_prev", F.col(col) - F.col(f"{prefix}prev_amt"))
               .withColumn(f"{prefix}diff_next", F.col(col) - F.col(f"{prefix}next_amt"))
               .drop("_fw_part", "_fw_prev", "_fw_next", "_fw_before", "_fw_after"))


def periods_since_last(df: DataFrame, keys: Sequence[str], period: str, active: Column,
                       name: str, mode: str = "true") -> DataFrame:
    """Periods since the last earlier period where ``active`` held for the same keys; -1 if
    none.

    ``mode='observed'`` gives the gap to the previous row when any earlier row was
    active, else -1.
    """
    w = _w(keys, period)
    before = w.rangeBetween(Window.unboundedPreceding, -1)
    if mode == "true":
        last = F.max(F.when(active, F.col(period))).over(before)
        value = F.coalesce(F.col(period) - last, F.lit(-1))
    elif mode == "observed":
        any_active = F.max(active.cast("int")).over(before)
        prev = F.max(period).over(before)
        value = F.when(any_active == 1, F.col(period) - prev).otherwise(F.lit(-1))
    else:
        raise ValueError(mode)
    return df.withColumn(name, value.cast("int"))


def item_periods_since_last(grid: DataFrame, item_key: str, period: str, active: Column,
                            name: str) -> DataFrame:
    """Periods since the last earlier period in which any row of the item was active.

    Rows are first reduced to one per (item, period), so the window never sees more than
    the item's periods, however many shops sell it.
    """
    per = grid.groupBy(item_key, period).agg(F.max(active.cast("int")).alias("_fw_act"))
    per = periods_since_last(per, [item_key], period, F.col("_fw_act") == 1, name)
    return grid.join(per.select(item_key, period, name), [item_key, period], "left")


def periods_since_first(df: DataFrame, keys: Sequence[str], period: str, name: str) -> DataFrame:
    """Periods since the keys first appeared (aggregate-and-join, no window over a hot key)."""
    first = df.groupBy(*keys).agg(F.min(period).alias("_fw_first"))
    return df.join(first, list(keys), "left").withColumn(
        name, (F.col(period) - F.col("_fw_first")).cast("int")).drop("_fw_first")


def naive_forecast(panel: DataFrame, requests: DataFrame, keys: Sequence[str], period: str,
                   col: str, last_period: int, name: str, lo: float = 0.0, hi: float = 20.0) -> DataFrame:
    """Last period's value for each requested key, zero-filled and clipped."""
    last = panel.where(F.col(period) == last_period).groupBy(*keys).agg(F.sum(col).alias("_fw_v"))
    out = requests.join(last, list(keys), "left")
    return out.withColumn(name, clip(F.coalesce(F.col("_fw_v"), F.lit(0.0)), lo, hi)).drop("_fw_v")
