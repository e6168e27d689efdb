"""Random search for the settings of the boosted fraud model."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from math import exp, log
from random import Random

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from foldwise.operators import encode as E
from foldwise.operators import metrics as M
from foldwise.operators import train as T
from foldwise.operators.folds import kfold
from foldwise.plans import payments as PAY
from foldwise.plans.fraud import ID, LABEL, gbt, model_input
from foldwise.sources.tables import save_stage
from foldwise.workspace import join_path, run_dir

TRIALS = 10
FOLDS = 3
#: Models fitted at the same time.
PARALLEL_FITS = 8


@dataclass
class Trial:
    """One setting and the ROC AUC of each fold predicted so far (None where a class is missing)."""

    learning_rate: float
    max_depth: int
    column_share: float
    scores: list[float | None] = field(default_factory=list)

    @property
    def auc(self) -> float | None:
        known = [s for s in self.scores if s is not None]
        return sum(known) / len(known) if known else None


def random_trials(n: int = TRIALS, seed: int = 19) -> list[Trial]:
    """Seeded settings: the learning rate even on a log scale, depth and share of columns even."""
    rng = Random(seed)
    return [Trial(exp(rng.uniform(log(1e-5), log(0.5))), rng.randint(4, 8), max(1e-4, round(1 - rng.random(), 4))) for _ in range(n)]


def run_trials(rows: DataFrame, trials: list[Trial], folds: int = FOLDS) -> None:
    """Score ``trials`` on the folds of ``rows`` (id, label, fold, features, stops).

    The first trial runs in full and sets the mark.  The others run side by side, fold by fold, and a
    trial whose mean falls below the mark is given up.
    """

    def score(trial: Trial, f: int) -> float | None:
        model = gbt(19, max_depth=trial.max_depth, step=trial.learning_rate, columns=f"{trial.column_share:.4f}").fit(rows.where(F.col("fold") != f))
        scored = model.transform(rows.where(F.col("fold") == f)).select(LABEL, T.positive_probability().alias("prediction"))
        found = M.roc_auc(scored, LABEL, "prediction").first()
        return found["auc"] if found else None

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        first, running = trials[0], trials[1:]
        first.scores = list(pool.map(lambda f: score(first, f), range(folds)))
        for f in range(folds):
            for trial, auc in zip(running, list(pool.map(lambda t: score(t, f), running)), strict=True):
                trial.scores.append(auc)
            running = [t for t in running if t.auc is None or first.auc is None or t.auc >= first.auc]


def saved_classifier(spark: SparkSession, path: str, seed: int = 7) -> GBTClassifier:
    """The boosted model with the best settings that a search stored in ``path``."""
    best = spark.read.parquet(path).first()
    return gbt(seed, max_depth=best["max_depth"], step=best["learning_rate"], columns=f"{best['column_share']:.4f}")


def tune_fraud_model(spark: SparkSession, root: str) -> DataFrame:
    """Ten random settings of the boosted fraud model with their mean ROC AUC over three folds.

    The best one is stored in the run's folder ``best``, from where :func:`saved_classifier` builds the model.
    """
    out_dir = run_dir(spark, "tune_fraud_model")
    train = PAY.train_payments(spark, root)
    texts = [f.name for f in train.schema if isinstance(f.dataType, StringType)]
    coded = E.label_encode(train, texts, E.label_vocabulary(train, texts))
    columns = [f.name for f in coded.schema if isinstance(f.dataType, NumericType) and f.name not in (ID, LABEL)]
    rows = model_input(kfold(coded, ID, FOLDS, seed=19), columns).select(ID, LABEL, "fold", "features", "stops")
    save_stage(rows, join_path(out_dir, "rows"))
    rows = spark.read.parquet(join_path(out_dir, "rows")).persist()
    trials = random_trials()
    try:
        run_trials(rows, trials)
    finally:
        rows.unpersist()
    complete = [i for i, t in enumerate(trials) if len(t.scores) == FOLDS and t.auc is not None]
    best = max(complete, key=lambda i: (trials[i].auc, -i), default=None)
    out = spark.createDataFrame(
        [(i, t.learning_rate, t.max_depth, t.column_share, len(t.scores), t.auc, i == best) for i, t in enumerate(trials)],
        "trial int, learning_rate double, max_depth int, column_share double, folds int, auc double, best boolean")
    save_stage(out.where("best"), join_path(out_dir, "best"))
    return out
