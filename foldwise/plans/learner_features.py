"""One feature table for the learners' assessments, and a classifier of their outcome built on it."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.operators import encode as E
from foldwise.operators import history as H
from foldwise.operators import metrics as M
from foldwise.operators import train as T
from foldwise.operators.folds import group_kfold
from foldwise.plans import learners as L
from foldwise.plans.learners import SESSION, USER
from foldwise.sources.tables import read_table, save_stage
from foldwise.workspace import join_path, run_dir

TYPE_COLUMNS = ["prior_events", *[f"prior_{t.lower()}" for t in L.SESSION_TYPES]]
#: What the outcome model reads.  Statistics over all examples of a user stay out: a user to be
#: predicted has a single example, so they would mean something else there.
MODEL_COLUMNS = ["title", *L.HISTORY_COLUMNS, *TYPE_COLUMNS, "unseen_codes"]
GROUPS = [0, 1, 2, 3]
FOLDS = 5


def _unseen_codes(ev: DataFrame, sessions: DataFrame, rows: DataFrame) -> DataFrame:
    """Add the number of event codes that no earlier session of the row's user has.

    A user holds one first start for each code, so the list is as short as the vocabulary of codes.
    """
    codes = ev.select("event_code").distinct().agg(F.count("event_code").alias("n")).scalar()
    per_session = ev.groupBy(SESSION, "event_code").agg(F.first(USER).alias(USER)).join(sessions.select(SESSION, "start"), SESSION)
    first = per_session.groupBy(USER, "event_code").agg(F.min("start").alias("start"))
    seen = first.groupBy(USER).agg(F.collect_list("start").alias("_first"))
    earlier = F.size(F.filter("_first", lambda t: t < F.col("start")))
    return rows.join(seen, USER).withColumn("unseen_codes", (codes - earlier).cast("long")).drop("_first")


def learner_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """History features of the labelled users' attempted assessments (split ``train``) and of the last
    assessment of every other user (split ``predict``, whose outcome is left out).

    Features look at sessions that started earlier, apart from the statistics over all examples of a
    user, from ``sessions`` on.  The table is stored in the run's folder.
    """
    out_dir = run_dir(spark, "learner_feature_table")
    ev = L.events(spark, root)
    save_stage(L.sessions_of(ev), join_path(out_dir, "sessions"))
    sessions = spark.read.parquet(join_path(out_dir, "sessions"))
    labelled = read_table(spark, root, "learner_labels").select(USER, F.lit("train").alias("split")).distinct()
    history = L.outcomes_of(ev, sessions).join(labelled, USER, "left").fillna("predict", ["split"])
    history = H.prior_outcomes(history.where((F.col("split") == "predict") | (F.col("events") > 1)), USER)
    last = Window.partitionBy(USER).orderBy(F.col("start").desc(), F.col(SESSION).desc())
    predict = history.where(F.col("split") == "predict").withColumn("_n", F.row_number().over(last)).where(F.col("_n") == 1).drop("_n")
    rows = history.where((F.col("split") == "train") & (F.col("num_attempts") > 0)).unionByName(
        predict.withColumn("accuracy_group", F.lit(None).cast("int")))
    rows = rows.join(H.prior_type_counts(sessions, USER, L.SESSION_TYPES).select(SESSION, *TYPE_COLUMNS), SESSION)
    rows = _unseen_codes(ev, sessions, rows).select("split", SESSION, USER, "title", "accuracy_group", *L.HISTORY_COLUMNS, *TYPE_COLUMNS, "unseen_codes")
    save_stage(rows, join_path(out_dir, "rows"))
    save_stage(L.with_group_stats(spark.read.parquet(join_path(out_dir, "rows"))), join_path(out_dir, "features"))
    return spark.read.parquet(join_path(out_dir, "features"))


LEARNER_FEATURE_TABLE_SQL = f"""
WITH s AS ({L.SESSIONS_SQL}),
o AS (SELECT *, CASE WHEN installation_id IN (SELECT installation_id FROM learner_labels) THEN 'train' ELSE 'predict' END AS split
      FROM ({L.OUTCOMES_SQL})),
w AS (SELECT *,
  coalesce(sum(num_correct) OVER p, 0) AS prior_correct, coalesce(sum(num_incorrect) OVER p, 0) AS prior_incorrect,
  coalesce(avg(accuracy) OVER p, 0.0) AS prior_accuracy, coalesce(avg(accuracy_group) OVER p, 0.0) AS prior_group,
  coalesce(avg(duration_s) OVER p, 0.0) AS prior_duration,
  {", ".join(f"count(*) FILTER (WHERE accuracy_group = {k}) OVER p AS prior_group_{k}" for k in GROUPS)},
  row_number() OVER (PARTITION BY installation_id ORDER BY start DESC, game_session DESC) AS from_last
  FROM o WHERE split = 'predict' OR events > 1
  WINDOW p AS (PARTITION BY installation_id ORDER BY start, game_session ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
r AS (SELECT * FROM w WHERE CASE WHEN split = 'train' THEN num_attempts > 0 ELSE from_last = 1 END),
t AS (SELECT r.game_session, coalesce(sum(p.events), 0) AS prior_events,
        {", ".join(f"count(p.game_session) FILTER (WHERE p.type = '{t}') AS prior_{t.lower()}" for t in L.SESSION_TYPES)}
      FROM r LEFT JOIN s p ON p.installation_id = r.installation_id AND p.start < r.start GROUP BY r.game_session),
c AS (SELECT r.game_session, (SELECT count(DISTINCT event_code) FROM learner_events) - count(DISTINCT e.event_code) AS unseen_codes
      FROM r LEFT JOIN (SELECT DISTINCT s.installation_id, s.start, event_code FROM learner_events JOIN s USING (game_session)) e
        ON e.installation_id = r.installation_id AND e.start < r.start GROUP BY r.game_session),
x AS (SELECT * FROM r JOIN t USING (game_session) JOIN c USING (game_session)),
n AS (SELECT installation_id, count(DISTINCT title) AS titles FROM x GROUP BY installation_id)
SELECT split, game_session, installation_id, title, CASE WHEN split = 'train' THEN accuracy_group END AS accuracy_group,
  {", ".join(L.HISTORY_COLUMNS)}, {", ".join(TYPE_COLUMNS)}, unseen_codes, count(*) OVER u AS sessions, titles,
  avg(prior_duration) OVER u AS duration_mean, stddev_samp(prior_duration) OVER u AS duration_std,
  avg(prior_events) OVER u AS events_mean, stddev_samp(prior_events) OVER u AS events_std, max(prior_events) OVER u AS events_max,
  avg(prior_duration) OVER t AS title_duration_mean, stddev_samp(prior_duration) OVER t AS title_duration_std,
  avg(prior_events) OVER t AS title_events_mean, stddev_samp(prior_events) OVER t AS title_events_std,
  max(prior_events) OVER t AS title_events_max
FROM x JOIN n USING (installation_id)
WINDOW u AS (PARTITION BY installation_id), t AS (PARTITION BY installation_id, title)
"""


def classify_assessment_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Probability of each accuracy group for every assessment of the feature table, and the likeliest group.

    One boosted model for each group tells it from the others; groups weigh the same in total, so rare
    ones count.  A labelled user's rows are predicted by models that never saw the user, the others by
    the mean over all folds.  The out-of-fold kappa is stored beside the predictions.
    """
    out_dir = run_dir(spark, "classify_assessment_outcomes")
    rows = learner_feature_table(spark, root)
    coded = E.label_encode(rows, ["title"], E.label_vocabulary(rows, ["title"]))
    folds = group_kfold(rows.where(F.col("split") == "train").select(SESSION, USER), USER, FOLDS, balanced=True).select(SESSION, "fold")
    coded = T.assemble(MODEL_COLUMNS).transform(coded.join(folds, SESSION, "left"))
    save_stage(coded.select("split", SESSION, USER, "fold", "accuracy_group", "features"), join_path(out_dir, "rows"))
    rows = spark.read.parquet(join_path(out_dir, "rows"))
    train, predict = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "predict")
    chances = [f"p{k}" for k in GROUPS]
    boosting = GBTClassifier(featuresCol="features", labelCol="is_class", weightCol="weight", maxIter=20, maxDepth=3, stepSize=0.2, seed=3)
    used = [r[0] for r in train.select("fold").distinct().orderBy("fold").collect()]
    with ThreadPoolExecutor(FOLDS) as pool:
        models = list(pool.map(lambda f: T.fit_one_vs_rest(train.where(F.col("fold") != f), "accuracy_group", GROUPS, boosting), used))
    keys = ["split", SESSION, USER, "fold", "accuracy_group"]
    own = [T.class_probabilities(train.where(F.col("fold") == f), m, chances).select(*keys, *chances) for f, m in zip(used, models, strict=True)]
    every = T._union([T.class_probabilities(predict, m, chances).select(*keys, *chances) for m in models])
    scored = T._union([*own, every.groupBy(*keys).agg(*[F.avg(p).alias(p) for p in chances])])
    likeliest = (F.array_position(F.array(*chances), F.greatest(*chances)) - 1).cast("int")
    save_stage(scored.withColumn("predicted", likeliest), join_path(out_dir, "predictions"))
    scored = spark.read.parquet(join_path(out_dir, "predictions"))
    save_stage(M.quadratic_kappa(scored.where(F.col("split") == "train"), "accuracy_group", "predicted"), join_path(out_dir, "kappa"))
    return scored.select("split", SESSION, USER, "fold", "accuracy_group", *chances, "predicted")
