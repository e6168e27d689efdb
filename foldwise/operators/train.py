"""Training, cross-fitting and ensembling on Spark MLlib.

Fold membership is a column; every fold's model is fitted on the rows of the other folds
with an ``Estimator`` (usually a ``Pipeline``), so fitted transformers never see the
validation fold.  Predictions come back as ``(id, fold, prediction)`` rows and test
predictions are averaged per id, so nothing is positional.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.scalars import map_values
from foldwise.operators.encode import minmax_scale
from foldwise.operators.ordering import average_rank, with_prefix_sums
from foldwise.workspace import checkpoint_root


def blend_columns(cols: Sequence[str], method: str = "arithmetic") -> Column:
    """Arithmetic or geometric mean across columns of one row (geometric is 0 when any
    member is 0)."""
    xs = [F.col(c) for c in cols]
    if method == "arithmetic":
        total = xs[0]
        for x in xs[1:]:
            total = total + x
        return total / F.lit(float(len(xs)))
    if method == "geometric":
        prod = xs[0]
        for x in xs[1:]:
            prod = prod * x
        return F.pow(prod, F.lit(1.0 / len(xs)))
    raise ValueError(method)


def blend(preds: DataFrame, id_col: str, pred_col: str, method: str = "arithmetic", name: str = "prediction") -> DataFrame:
    """Blend long predictions ``(id, model, prediction)`` per id."""
    if method == "arithmetic":
        agg = F.avg(pred_col)
    elif method == "geometric":
        agg = F.when(F.min(pred_col) <= 0, F.lit(0.0)).otherwise(F.exp(F.avg(F.log(pred_col))))
    else:
        raise ValueError(method)
    return preds.groupBy(id_col).agg(agg.alias(name))


def rank_blend(df: DataFrame, id_col: str, cols: Sequence[str], name: str = "blend") -> DataFrame:
    """Mean of each column's average rank, min-max scaled to [0, 1] over all rows."""
    out = df
    for c in cols:
        out = average_rank(out, c, f"_fw_rank_{c}")
    out = out.withColumn("_fw_mean_rank", blend_columns([f"_fw_rank_{c}" for c in cols]))
    out = minmax_scale(out, "_fw_mean_rank", name)
    return out.drop("_fw_mean_rank", *[f"_fw_rank_{c}" for c in cols])


def assemble(features: Sequence[str], output: str = "features") -> VectorAssembler:
    """Model matrix from numeric columns; NULLs are kept for the learner to reject, so fill
    or flag them before (see ``clean.fill_constant`` and ``clean.missing_flags``)."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="keep")


def positive_probability(col: str = "probability") -> Column:
    """Probability of class 1 from a binary classifier's probability vector."""
    return vector_to_array(F.col(col))[1]


@dataclass
class CrossFit:
    """Result of :func:`cross_fit`."""

    oof: DataFrame           # (id, fold, prediction) for validated train rows
    test: DataFrame | None   # (id, prediction) averaged over folds
    fold_scores: DataFrame   # (fold, rows, score)
    models: list[PipelineModel]


def cross_fit(train: DataFrame, test: DataFrame | None, id_col: str, fold_col: str,
              estimator: Estimator, prediction: Callable[[], Column],
              score: Callable[[DataFrame, str], DataFrame], label: str,
              folds: Sequence[int], parallelism: int = 1,
              view: Callable[[DataFrame, int], DataFrame] = lambda rows, fold: rows) -> CrossFit:
    """Fit ``estimator`` once per fold on the other folds; predict the fold's rows and the
    test rows.  ``prediction()`` extracts the score column from the model output;
    ``score(df, group)`` returns one row per group with a ``score`` column.  With
    ``parallelism > 1`` fold fits are submitted as concurrent Spark jobs.  ``view(rows, f)``
    gives rows as the model of fold f sees them, for features that depend on the fold left out."""
    def fit_one(f: int):
        rows = view(train.where(F.col(fold_col) != f), f).persist()  # boosting reads its stopping rows once per tree
        try:
            return estimator.fit(rows)
        finally:
            rows.unpersist()

    if parallelism > 1:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            models = list(pool.map(fit_one, folds))
    else:
        models = [fit_one(f) for f in folds]
    oofs, tests = [], []
    for f, model in zip(folds, models):
        val_rows = view(train.where(F.col(fold_col) == f), f)
        oofs.append(model.transform(val_rows).select(id_col, F.lit(int(f)).alias(fold_col), label,
                                                     prediction().alias("prediction")))
        if test is not None:
            tests.append(model.transform(view(test, f)).select(id_col, F.lit(int(f)).alias(fold_col),
                                                      prediction().alias("prediction")))
    oof = _union(oofs)
    fold_scores = score(oof, fold_col)
    test_pred = None
    if tests:
        test_pred = _union(tests).groupBy(id_col).agg(F.avg("prediction").alias("prediction"))
    return CrossFit(oof=oof, test=test_pred, fold_scores=fold_scores, models=models)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_one_vs_rest(rows: DataFrame, label: str, classes: Sequence[int], estimator: Estimator) -> list:
    """One binary model for each class against all others, fitted side by side.

    ``estimator`` reads its label from ``is_class`` and its weights from ``weight``, which give all
    classes that ``rows`` have the same total.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    total = sum(counts.values())
    weighted = rows.withColumn("weight", map_values(label, {c: total / (len(counts) * n) for c, n in counts.items()})).persist()
    try:
        with ThreadPoolExecutor(len(classes)) as pool:
            return list(pool.map(lambda c: estimator.fit(weighted.withColumn("is_class", (F.col(label) == c).cast("double"))), classes))
    finally:
        weighted.unpersist()


def class_probabilities(rows: DataFrame, models: Sequence, names: Sequence[str]) -> DataFrame:
    """``rows`` with the probability of each class by its model, scaled to a sum of 1."""
    for model, name in zip(models, names, strict=True):
        rows = model.transform(rows).withColumn(name, positive_probability()).drop("rawPrediction", "probability", "prediction")
    total = sum((F.col(name) for name in names[1:]), F.col(names[0]))
    return rows.withColumns({name: F.col(name) / total for name in names})


def importance_summary(spark, models: Sequence, features: Sequence[str]) -> DataFrame:
    """Impurity importance of each feature per fold model, summarised over folds:
    ``(feature, mean_importance, std_importance, folds_used, rank)``; rank 1 is the
    strongest (ties broken by name).  ``folds_used`` counts models that split on it.

    Importances are model metadata (one number per feature and model), so they are read
    from the fitted models, not from the data."""
    per = [[float(v) for v in m.featureImportances.toArray()] for m in models]
    rows = []
    for j, name in enumerate(features):
        vals = [imp[j] for imp in per]
        mean = sum(vals) / len(vals)
        std = (sum((v - mean) ** 2 for v in vals) / len(vals)) ** 0.5
        rows.append((name, mean, std, sum(1 for v in vals if v > 0)))
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(*r, i + 1) for i, r in enumerate(ranked)],
                                 "feature string, mean_importance double, std_importance double, "
                                 "folds_used int, rank int")


def boosting_curve(train: DataFrame, fold_col: str, folds: Sequence[int], models: Sequence,
                   view: Callable[[DataFrame, int], DataFrame] = lambda rows, fold: rows) -> DataFrame:
    """Validation loss of each fold's boosted model after every iteration:
    ``(fold, iteration, loss)`` with 1-based iterations, plus ``fold = -1`` holding the
    mean over folds, in which a model that stopped early keeps its last loss.  Each fold's
    losses come from one distributed pass over its rows."""
    losses = [model.evaluateEachIteration(view(train.where(F.col(fold_col) == f), f)) for f, model in zip(folds, models)]
    rows = [(int(f), i + 1, float(v)) for f, own in zip(folds, losses) for i, v in enumerate(own)]
    for i in range(max(map(len, losses))):
        rows.append((-1, i + 1, float(sum(own[min(i, len(own) - 1)] for own in losses) / len(losses))))
    return train.sparkSession.createDataFrame(rows, "fold int, iteration int, loss double")


def pipeline(*stages) -> Pipeline:
    return Pipeline(stages=list(stages))


def kappa_from_counts(counts, cuts) -> float:
    """Quadratic kappa of right-closed bins of scores against labels, from rows of
    ``(score, label, n)`` (a small aggregated table)."""
    import numpy as np

    s = np.array([r[0] for r in counts], dtype=float)
    y = np.array([r[1] for r in counts], dtype=float)
    n = np.array([r[2] for r in counts], dtype=float)
    p = np.zeros_like(s)
    for c in sorted(cuts):
        p += (s > c)
    tot = n.sum()
    sy, sp = (n * y).sum(), (n * p).sum()
    expected = (n * y * y).sum() + (n * p * p).sum() - 2 * sy * sp / tot
    if expected == 0:
        return 0.0
    return 1.0 - (n * (y - p) ** 2).sum() / expected


def _cut_kappa(passed, totals) -> float:
    """Quadratic kappa from how many rows, and what sum of labels, lie above each cut (ascending)."""
    n, sy, syy = totals
    sp = sum(rows for rows, _ in passed)
    spp = sum((2 * i + 1) * rows for i, (rows, _) in enumerate(passed))
    expected = syy + spp - 2 * sy * sp / n
    return 1.0 - (syy + spp - 2 * sum(labels for _, labels in passed)) / expected if expected > 0 else 0.0


def optimize_cuts(df: DataFrame, score: str, label: str, start=(0.5, 1.5, 2.5)) -> tuple[list[float], float, float]:
    """The cut points on a continuous score with the highest quadratic kappa against an ordinal label.

    Returns (cuts, kappa of ``start``, kappa).  A row's class is the number of cuts below its score.
    No set of cuts does better; ``start`` is kept if none beats it.  Rows without score or label don't count.

    Disagreement and its expected value are both sums over the cuts, of terms that depend only on the
    rows above a cut.  For a fixed kappa the best place of every cut is therefore one minimum over the
    running totals of the distinct scores.  Repeating this with the kappa reached so far ends at the
    optimum after a few rounds, each a single aggregate however many scores there are.
    """
    known = df.select(F.col(score).cast("double").alias("score"), F.col(label).cast("double").alias("label")).dropna()
    above = [F.struct(F.count_if(F.col("score") > c).alias("rows"), F.coalesce(F.sum(F.when(F.col("score") > c, F.col("label"))), F.lit(0.0)).alias("labels"))
             for c in sorted(start)]
    first = known.agg(F.count(F.lit(1)), F.sum("label"), F.sum(F.col("label") ** 2), F.min("score"), *above).first()
    n, sy, syy, lowest = first[:4]
    if not n:
        return list(start), 0.0, 0.0
    cuts, base = sorted(start), _cut_kappa(first[4:], (n, sy, syy))
    per_score = known.groupBy("score").agg(F.count(F.lit(1)).alias("rows"), F.sum("label").alias("labels"))
    checkpoint_root(df.sparkSession)
    running = with_prefix_sums(per_score, "score", ["rows", "labels"]).select(
        "score", (n - F.col("rows_cum")).alias("rows"), (sy - F.col("labels_cum")).alias("labels")).checkpoint()
    best = base
    while True:
        ratio = min(1.0, 1.0 - best)  # one class for all rows has kappa 0

        def loss(i: int, rows, labels, ratio=ratio):
            return rows * ((2 * i + 1) * (1 - ratio) + 2 * ratio * sy / n) - 2 * labels

        found = running.agg(*[
            F.min(F.struct(loss(i, F.col("rows"), F.col("labels")).alias("loss"), "score", "rows", "labels")) for i in range(len(cuts))]).first()
        places = [(r["score"], r["rows"], r["labels"]) if r["loss"] < loss(i, n, sy) else (lowest - 1.0, n, sy) for i, r in enumerate(found)]
        places.sort()
        kappa = _cut_kappa([p[1:] for p in places], (n, sy, syy))
        if kappa <= best + 1e-12:
            return cuts, base, best
        cuts, best = [p[0] for p in places], kappa
