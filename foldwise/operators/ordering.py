"""Global order without a single-task window.

A window with an ``orderBy`` but no ``partitionBy`` moves every row into one task.
Ranks, positions, ECDFs and AUC need a global order, so this module computes it in a
distributed way:

1. cut the ordering key into ``buckets`` ranges by approximate quantiles (one small
   aggregate; at most ``buckets`` numbers per group reach the driver);
2. number or sum rows inside each range with a window partitioned by the range;
3. add the totals of all earlier ranges, taken from a table with one row per range.

Rows with equal primary key always fall into the same range, so ties and secondary
ordering keys are resolved inside one window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BOUNDS = "_fw_bounds"
_BKT = "_fw_bucket"


def _default_buckets(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(2, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add every column of a one-row table (a global aggregate) to each row of ``df``.

    Each column becomes a scalar subquery, so no join is planned; Spark merges scalar
    subqueries over the same aggregate and computes it once."""
    return df.withColumns({c: one_row.select(c).scalar() for c in one_row.columns})


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps one copy of each key column.
    With no keys ``right`` must be a one-row table, whose columns are attached."""
    if not keys:
        return attach_row(left, right)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _sort_number(df: DataFrame, key: str) -> Column:
    """A double that never decreases along the order of ``key``.

    Numbers are cast; text maps to its first six UTF-8 bytes read as a big-endian
    number (48 bits, exact in a double), which follows Spark's byte-wise string order;
    texts sharing those bytes share the number and so land in the same range."""
    if isinstance(df.schema[key].dataType, T.StringType):
        head = F.rpad(F.hex(F.substring(F.encode(F.col(key), "UTF-8"), 1, 6)), 12, "0")
        return F.when(F.col(key).isNotNull(), F.conv(head, 16, 10).cast("double"))
    return F.col(key).cast("double")


def assign_buckets(df: DataFrame, key: str, partition_cols: Sequence[str] = (),
                   buckets: int | None = None) -> DataFrame:
    """Add ``_fw_bucket``: the index of the quantile range of ``key`` within its group.

    The bounds are computed once and fixed, so later re-evaluation of the plan sees the
    same buckets.  ``partition_cols`` must have few distinct values (columns, classes,
    products): their bounds are gathered on the driver.
    """
    n = buckets or _default_buckets(df)
    probs = [i / n for i in range(1, n)]
    k = _sort_number(df, key)
    agg = F.percentile_approx(k, probs, 10000).alias(_BOUNDS)
    spark = df.sparkSession
    if partition_cols:
        rows = df.groupBy(*partition_cols).agg(agg).collect()
        schema = T.StructType(
            [df.schema[c] for c in partition_cols]
            + [T.StructField(_BOUNDS, T.ArrayType(T.DoubleType()), True)]
        )
        bounds = spark.createDataFrame([tuple(r) for r in rows], schema)
        withb = null_safe_join(df, F.broadcast(bounds), list(partition_cols), "left")
    else:
        row = df.agg(agg).collect()[0]
        withb = df.withColumn(_BOUNDS, F.lit(row[0]).cast(T.ArrayType(T.DoubleType())))
    # The number of bounds below the key, by halving steps: a handful of comparisons a row for any number of ranges.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(n.bit_length()))])
    bucket = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(_BOUNDS, at + step - 1) < k, at + step).otherwise(at))
    return withb.withColumn(_BKT, F.when(k.isNull(), F.lit(0)).otherwise(bucket)).drop(_BOUNDS)


def split_large_groups(df: DataFrame, keys: Sequence[str], order: str, name: str, buckets: int | None = None) -> DataFrame:
    """Add ``name``, which cuts large groups into consecutive parts that a window can handle by itself.

    It is 0 in most groups.  In a group that holds more than one in ``buckets`` of all rows it is the
    row's range of ``order``, from 1.  Ranges are cut over all rows, so no part is much larger than one
    range, whatever share of the rows a group has.  Fewer than ``buckets`` groups can be that large.
    """
    n = buckets or _default_buckets(df)
    fair = df.agg((F.count(F.lit(1)) / n).alias("n")).scalar()
    large = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_fw_n")).where(F.col("_fw_n") > fair)
    marked = null_safe_join(assign_buckets(df, order, buckets=n), F.broadcast(large), keys, "left")
    return marked.withColumn(name, F.when(F.col("_fw_n").isNotNull(), F.col(_BKT) + 1).otherwise(0)).drop("_fw_n", _BKT)


def _bucket_offsets(bucketed: DataFrame, partition_cols: Sequence[str], sums: dict[str, Column]) -> DataFrame:
    """Per (group, bucket): totals of all earlier buckets of the group (one row per bucket)."""
    totals = bucketed.groupBy(*partition_cols, _BKT).agg(*[e.alias(f"_t_{n}") for n, e in sums.items()])
    w = Window.partitionBy(*partition_cols).orderBy(_BKT).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        *partition_cols, _BKT,
        *[F.coalesce(F.sum(f"_t_{n}").over(w), F.lit(0)).alias(f"_o_{n}") for n in sums],
    )


def with_row_number(df: DataFrame, order_cols: Sequence[str | Column], key: str, name: str = "pos",
                    partition_cols: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Add a 0-based position of each row in the order ``order_cols`` (ascending on the
    primary ``key``, NULLs first), counted within ``partition_cols``."""
    b = assign_buckets(df, key, partition_cols, buckets)
    w = Window.partitionBy(*partition_cols, _BKT).orderBy(*order_cols)
    local = b.withColumn("_fw_ln", F.row_number().over(w) - 1)
    offs = _bucket_offsets(b, partition_cols, {"n": F.count(F.lit(1))})
    out = null_safe_join(local, F.broadcast(offs), [*partition_cols, _BKT])
    return out.withColumn(name, (F.col("_o_n") + F.col("_fw_ln")).cast("long")).drop("_o_n", "_fw_ln", _BKT)


def with_prefix_sums(df: DataFrame, key: str, value_cols: Sequence[str], partition_cols: Sequence[str] = (),
                     inclusive: bool = True, suffix: str = "_cum", buckets: int | None = None) -> DataFrame:
    """Running sums of ``value_cols`` in ascending ``key`` order within ``partition_cols``.

    ``key`` must be unique within a group (aggregate per distinct value first).  With
    ``inclusive=False`` the row's own value is excluded.
    """
    b = assign_buckets(df, key, partition_cols, buckets)
    end = 0 if inclusive else -1
    w = Window.partitionBy(*partition_cols, _BKT).orderBy(key).rowsBetween(Window.unboundedPreceding, end)
    local = b.select("*", *[F.coalesce(F.sum(v).over(w), F.lit(0)).alias(f"_l_{v}") for v in value_cols])
    offs = _bucket_offsets(b, partition_cols, {v: F.sum(v) for v in value_cols})
    out = null_safe_join(local, F.broadcast(offs), [*partition_cols, _BKT])
    for v in value_cols:
        out = out.withColumn(f"{v}{suffix}", F.col(f"_o_{v}") + F.col(f"_l_{v}"))
    return out.drop(*[f"_o_{v}" for v in value_cols], *[f"_l_{v}" for v in value_cols], _BKT)


def average_rank(df: DataFrame, col: str, name: str, partition_cols: Sequence[str] = (),
                 method: str = "average", buckets: int | None = None) -> DataFrame:
    """Rank of ``col`` from 1 (ascending): ``average`` gives ties their mean rank,
    ``dense`` numbers distinct values.  NULLs get a NULL rank."""
    vals = (df.where(F.col(col).isNotNull()).groupBy(*partition_cols, col)
            .agg(F.count(F.lit(1)).alias("_fw_n"))
            .withColumn("_fw_one", F.lit(1)))
    cum = with_prefix_sums(vals, col, ["_fw_n", "_fw_one"], partition_cols, inclusive=False, buckets=buckets)
    if method == "average":
        rank = F.col("_fw_n_cum") + (F.col("_fw_n") + 1) / 2.0
    elif method == "dense":
        rank = F.col("_fw_one_cum") + 1
    else:
        raise ValueError(method)
    ranks = cum.select(*partition_cols, col, rank.cast("double").alias(name))
    return null_safe_join(df, ranks, [*partition_cols, col], "left")
