"""Exact nearest-neighbour distance sums without an all-pairs join.

For every row and class, the sum of the ``j`` smallest Euclidean distances (``j = 1..k``)
to rows of that class in *other* folds.  Coordinates must lie in ``[0, 1]`` (min-max
scaled).

The search runs on a grid that widens in rounds:

1. Rows are reduced to distinct points ``(vector, class, fold)`` with a multiplicity, and
   the questions to distinct ``(vector, fold, class)`` keys, so a vector shared by a third
   of all rows is one point and one question.
2. A question whose own vector occurs ``k`` times in other folds has only zero distances and
   needs no search.
3. In a round with cell width ``h`` each point sits in the cell ``floor(x / h)``; each
   open question is joined (an equi-join on cell coordinates) with the points of its
   class in its own and the adjacent cells.  Any point outside those cells is farther
   than ``h`` in at least one coordinate.
4. Per question the ``k`` nearest candidates are kept by a ranked window (Spark plans it
   as a group limit, applied before the shuffle too).  The ``j``-th distance is final
   once ``j`` candidates lie within ``h``, or once no more points of the class exist in
   other folds.  Settled questions leave; the rest go to the next round with ``h``
   multiplied by ``growth``.
5. At ``h >= 1`` the adjacent cells cover the whole unit cube, so the last round settles
   every question.

The first width follows the data: the widest at which a point shares its cell with few others.
Dense regions settle in the first, narrow rounds with few candidates each; only sparse
questions reach the wide rounds.  Doubling the width per round multiplies a cell's volume
by ``2 ** dims``, so the candidates a question meets grow gently from round to round.  Each
round's open questions are checkpointed, which cuts the lineage and lets a lost executor
recompute one round, not all of them.

Joins carry a merge hint: a question has ``3 ** dims`` copies in a round, which Spark's size
estimates leave out, so it would take them for small enough to pass through the driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.workspace import checkpoint_root

_N = "_fw_n"
_D = "_fw_d"
#: Points that a cell of the first width holds on average, as its points see it.
CROWD = 16
#: The narrowest first width is 1/2 to this power.
NARROWEST = 24


def _cells(cols: Sequence[str], width: float) -> list[Column]:
    return [F.floor(F.col(c) / F.lit(width)).cast("long").alias(f"_fw_cell{i}") for i, c in enumerate(cols)]


def _adjacent(dims: int) -> Column:
    """All ``3 ** dims`` offsets of a cell and its neighbours, as an array of structs."""
    offs = itertools.product((-1, 0, 1), repeat=dims)
    return F.array(*[F.struct(*[F.lit(o).alias(f"o{i}") for i, o in enumerate(off)]) for off in offs])


def _widths(start: float, growth: float) -> list[float]:
    out, w = [], start
    while w < 1.0:
        out.append(w)
        w *= growth
    out.append(1.0)
    return out


def first_width(points: DataFrame, vector: Sequence[str], crowd: int = CROWD) -> float:
    """The widest power of 1/2 at which a point shares its cell with ``crowd`` points at most, on average.

    At the narrowest width tried, points that still crowd a cell are as good as equal.
    """
    halvings = F.explode(F.sequence(F.lit(1), F.lit(NARROWEST))).alias("_fw_e")
    cells = [F.floor(F.col(c) * F.pow(F.lit(2.0), F.col("_fw_e"))).alias(f"_fw_cell{i}") for i, c in enumerate(vector)]
    held = points.select(*vector, halvings).groupBy("_fw_e", *cells).agg(F.count(F.lit(1)).cast("double").alias(_N))
    shared = held.groupBy("_fw_e").agg((F.sum(F.col(_N) * F.col(_N)) / F.sum(_N)).alias("_fw_shared"))
    return 0.5 ** (shared.where(F.col("_fw_shared") <= crowd).agg(F.min("_fw_e")).first()[0] or NARROWEST)


def class_distance_sums(df: DataFrame, key: str, vector: Sequence[str], label: str, fold: str,
                        classes: Sequence, k: int = 3, start_width: float | None = None,
                        growth: float = 2.0) -> DataFrame:
    """``key`` plus ``d_{class}_{j}`` for each class and ``j <= k``: the sum of the ``j``
    smallest Euclidean distances over ``vector`` from the row to rows of that class whose
    ``fold`` differs; NULL when fewer than ``j`` such rows exist.  Ties do not change a sum.

    ``vector`` columns must hold values in ``[0, 1]`` without NULLs.  The first cell width follows
    the data unless ``start_width`` is given.
    """
    vec = list(vector)
    dims = len(vec)
    qv = [f"_fw_q{i}" for i in range(dims)]
    spark = df.sparkSession
    checkpoint_root(spark)
    # Small tables whose rows multiply in a round: spread them by number, not by their size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    base = df.select(key, *vec, label, fold)
    points = base.groupBy(*vec, label, fold).agg(F.count(F.lit(1)).alias(_N)).repartition(tasks, *vec).checkpoint()
    # Rows of each class per fold; a question's supply is its class total minus its fold.
    per_fold = points.groupBy(label, fold).agg(F.sum(_N).alias("_fw_in_fold"))
    totals = per_fold.groupBy(label).agg(F.sum("_fw_in_fold").alias("_fw_total"))
    questions = (points.select(*[F.col(c).alias(q) for c, q in zip(vec, qv)], F.col(fold).alias("_fw_qfold"))
                 .distinct()
                 .withColumn(label, F.explode(F.array(*[F.lit(c) for c in classes]))))
    supply = (F.coalesce(F.col("_fw_total"), F.lit(0)) - F.coalesce(F.col("_fw_in_fold"), F.lit(0)))
    questions = (questions.join(totals, label, "left")
                 .join(per_fold.withColumnRenamed(fold, "_fw_qfold"), [label, "_fw_qfold"], "left")
                 .select(*qv, "_fw_qfold", label, F.least(supply, F.lit(k)).cast("int").alias("_fw_need")))

    qkey = [*qv, "_fw_qfold", label]
    copies = points.groupBy(*[F.col(c).alias(q) for c, q in zip(vec, qv)], label).agg(
        F.collect_list(F.struct(F.col(fold).alias("f"), F.col(_N).alias("n"))).alias("_fw_copies"))
    elsewhere = F.aggregate(F.filter("_fw_copies", lambda c: c["f"] != F.col("_fw_qfold")), F.lit(0).cast("long"), lambda n, c: n + c["n"])
    questions = (questions.join(copies.hint("merge"), [*qv, label], "left")
                 .select(*qkey, "_fw_need", (F.coalesce(elsewhere, F.lit(0)) >= F.col("_fw_need")).alias("_fw_settled"))
                 .repartition(tasks, *qkey).checkpoint())
    settled_parts = [questions.where("_fw_settled").select(*qkey, F.array_repeat(F.lit(0.0), F.col("_fw_need")).alias("_fw_near"))]
    open_q = questions.where("NOT _fw_settled").drop("_fw_settled")

    widths = _widths(start_width or first_width(points, vec), growth)
    for r, h in enumerate(widths):
        last = r == len(widths) - 1
        cells = [f"_fw_cell{i}" for i in range(dims)]
        pts = points.select(*vec, label, fold, _N, *_cells(vec, h))
        probe = (open_q.select(*qkey, "_fw_need", *_cells(qv, h), F.explode(_adjacent(dims)).alias("_fw_off"))
                 .select(*qkey, "_fw_need",
                         *[(F.col(c) + F.col(f"_fw_off.o{i}")).alias(c) for i, c in enumerate(cells)]))
        pairs = (probe.join(pts.hint("merge"), [*cells, label])
                 .where(F.col(fold) != F.col("_fw_qfold"))
                 .select(*qkey, "_fw_need", _N,
                         F.sqrt(sum((F.col(q) - F.col(c)) ** 2 for q, c in zip(qv, vec))).alias(_D)))
        w = Window.partitionBy(*qkey).orderBy(_D)
        nearest = (pairs.withColumn("_fw_rank", F.row_number().over(w)).where(F.col("_fw_rank") <= k)
                   .groupBy(*qkey, "_fw_need")
                   .agg(F.array_sort(F.collect_list(F.struct(_D, _N))).alias("_fw_c")))
        # Expand multiplicities (at most k each) and keep the k smallest distances.
        near = nearest.select(*qkey, "_fw_need", F.slice(F.flatten(F.transform(
            "_fw_c", lambda s: F.array_repeat(s[_D], F.least(s[_N], F.lit(k)).cast("int")))), 1, k).alias("_fw_near"))
        near = near.checkpoint()
        if last:
            done = near
        else:
            done = near.where((F.size("_fw_near") >= F.col("_fw_need"))
                              & (F.try_element_at("_fw_near", F.col("_fw_need")) <= F.lit(h)))
        done = done.select(*qkey, "_fw_near")
        settled_parts.append(done)
        if last:
            break
        open_q = open_q.join(done.select(*qkey).hint("merge"), qkey, "left_anti").repartition(tasks, *qkey).checkpoint()
        if open_q.isEmpty():
            break

    settled = settled_parts[0]
    for part in settled_parts[1:]:
        settled = settled.unionByName(part)
    feats = []
    for c in classes:
        for j in range(1, k + 1):
            s = F.when(F.size("_fw_near") >= j,
                       F.aggregate(F.slice("_fw_near", 1, j), F.lit(0.0), lambda acc, x: acc + x))
            feats.append(F.max(F.when(F.col(label) == F.lit(c), s)).alias(f"d_{c}_{j}"))
    wide = settled.groupBy(*qv, "_fw_qfold").agg(*feats)
    joined = base.join(wide.hint("merge"), [F.col(v) == F.col(q) for v, q in zip(vec, qv)]
                       + [F.col(fold) == F.col("_fw_qfold")], "left")
    return joined.select(key, *[f"d_{c}_{j}" for c in classes for j in range(1, k + 1)])
