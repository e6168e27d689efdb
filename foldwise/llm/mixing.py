"""Mixing text sources to target weights by weighted fair queueing.

Every source gets a share of a total budget of words.  Its documents are put in a random
but repeatable order, and each gets a virtual finish time: the source's words up to and
including it, divided by the source's target.  Taking documents of all sources in order
of finish time until the budget is spent fills every source in step with its target.  A
source whose target exceeds its size is read again, each pass following the one before.

Running totals never gather a source in one task.  Rows are split over about sqrt(n)
ranges of the order; totals of ranges give each range its start, and a window inside the
range does the rest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.rows import packed, staged, table, text_key, word_count

#: Weights dealt to sources in order of name, again and again.
WEIGHT_CYCLE = (5.0, 2.0, 1.0)
BUDGET_SHARE = 1.5
MAX_PASSES = 2


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = WEIGHT_CYCLE) -> DataFrame:
    """Give ``sources`` (one row per source) a ``weight`` by their place in name order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")))


def source_targets(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Split ``budget`` over ``sources`` (source, source_size, weight) by weight, at most
    ``max_passes`` times a source's size each.

    What a full source can't take goes to the others by weight.  Sorted by the level at which
    they fill up, the full sources come first, so one pass over the sorted sources finds them.
    The table has one row per source, so its windows stay small whatever the corpus holds.
    """
    cap = F.col("source_size") * F.lit(float(max_passes))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    ranked = (
        sources.withColumn("cap", cap)
        .withColumn("filled", F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("full", F.col("cap") * F.col("open_weight") <= (F.lit(budget) - F.col("filled")) * F.col("weight"))
    )
    everything = Window.partitionBy()
    left = F.lit(budget) - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(left * F.col("weight") / weight)
    return ranked.withColumn("target", target).select("source", "source_size", "target")


def plan_mix(
    docs: DataFrame,
    cycle: tuple[float, ...] = WEIGHT_CYCLE,
    budget_share: float = BUDGET_SHARE,
    max_passes: int = MAX_PASSES,
    seed: int = 42,
) -> DataFrame:
    """Decide how often the mix takes each document of ``docs`` (doc_id, text, source).

    Returns one row per different (doc_id, text, source): ``copies`` (how many input rows it
    stands for), ``size`` in words, ``source_size``, ``target``, ``passes`` (times the mix takes
    it) and ``finish`` (its virtual finish time in the first pass).  A NULL source is a source
    of its own; NULL and empty texts have size 0 and are never taken.  Rows repeated exactly are
    decided together.  An empty table gives an empty plan.
    """
    items = staged(
        docs.select("doc_id", "source", text_key(F.col("text")).alias("text_key"), word_count(F.col("text")).alias("size"))
        .groupBy("doc_id", "source", "text_key", "size")
        .agg(F.count("*").alias("copies"))
        .withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "text_key"))
    )
    sources = items.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"))
    n, total = items.agg(F.count("*"), F.coalesce(F.sum(F.col("size") * F.col("copies")), F.lit(0))).first()
    budget = budget_share * total
    targets = source_targets(cycled_weights(sources, cycle), budget, max_passes)

    bits = max(1, math.ceil(math.log2(max(2, n)) / 2))
    in_range = F.shiftrightunsigned("place", 64 - bits)
    ranges = items.groupBy("source", in_range.alias("range")).agg(F.sum(F.col("size") * F.col("copies")).alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(F.col("source").alias("of"), F.col("range").alias("at"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source", "range").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    targets = targets.withColumnRenamed("source", "name")
    placed = staged(
        items.withColumn("range", in_range)
        .withColumn("upto", F.sum(F.col("size") * F.col("copies")).over(inside))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
        .join(targets, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("upto", F.col("upto") + F.col("start"))
        .drop("range", "of", "at", "start", "name")
    )

    def finish(turn: Column | int) -> Column:
        words = F.col("upto") + turn * F.col("source_size")
        return F.when(F.col("target") > 0, words / F.col("target")).otherwise(F.lit(0.0))

    turns = placed.filter("size > 0").select(
        "place", (F.col("size") * F.col("copies")).alias("words"), "target", "upto", "source_size",
        F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))).alias("turn"),
    ).withColumn("finish", finish(F.col("turn")))
    end, last = _cut(turns, budget, 2 ** (bits + 1))
    taken = [
        F.when((F.col("size") > 0) & (F.struct(finish(k), F.col("place")) <= F.struct(F.lit(end), F.lit(last).cast("long"))), 1).otherwise(0)
        for k in range(max_passes)
    ]
    return placed.select(
        "doc_id", "source", "text_key", "copies", "size", "source_size", "target",
        sum(taken[1:], taken[0]).alias("passes"), finish(0).alias("finish"), "place",
    )


def _cut(turns: DataFrame, budget: float, slots: int) -> tuple[float, int]:
    """The last (finish, place) that fits ``budget`` when ``turns`` are taken in that order.

    Slots of finish time are summed first; only the slot in which the budget ends is sorted.
    """
    slot = F.floor(F.col("finish") / (1 + F.col("finish")) * slots)
    upto = Window.orderBy("slot")
    over = (
        turns.groupBy(slot.alias("slot")).agg(F.sum("words").alias("words"))
        .withColumn("total", F.sum("words").over(upto))
        .filter(F.col("total") > budget).orderBy("slot").first()
    )
    if over is None:
        return math.inf, 0
    room = budget - (over["total"] - over["words"])
    order = Window.orderBy("finish", "place")
    last = (
        turns.filter(slot == over["slot"])
        .withColumn("total", F.sum("words").over(order))
        .filter(F.col("total") <= room).orderBy(F.desc("finish"), F.desc("place")).first()
    )
    if last is None:  # nothing of this slot fits: the cut lies at its lower edge
        edge = turns.filter(slot < over["slot"]).agg(F.max(F.struct("finish", "place"))).first()[0]
        return (edge["finish"], edge["place"]) if edge else (-1.0, 0)
    return last["finish"], last["place"]


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: rows of ``docs`` in order of finish time, once for each pass taken.

    Keeps the columns of ``docs``.  Options are those of :func:`plan_mix`.
    """
    plan = plan_mix(docs, **options).filter("passes > 0")
    plan = plan.select("doc_id", "source", "text_key", "passes", "finish", "source_size", "target")
    rows = packed(docs, F.col("doc_id").alias("id"), F.col("source").alias("from"), text_key(F.col("text")).alias("key"))
    return (
        rows.join(plan, F.col("id").eqNullSafe(F.col("doc_id")) & F.col("from").eqNullSafe(F.col("source")) & (F.col("key") == F.col("text_key")))
        .select("row", "finish", "source_size", "target", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)).alias("turn"))
        .orderBy(F.col("finish") + F.col("turn") * F.col("source_size") / F.col("target"))
        .select("row.*")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes from each document, beside its source's size and target."""
    plan = plan_mix(table(spark, sf_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken"),
        "source", "passes", "finish", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    )
