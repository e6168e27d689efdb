"""Learner activity: an event log of app sessions to per-assessment history features and
ordinal outcome predictions.

Copies of an event share ``(game_session, event_count)``; every job counts distinct
event positions instead of shuffling the log to drop copies.  Features of an assessment
use only the user's sessions that started earlier.  The ``*_SQL`` constants state the
results in plain SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.operators import history as H
from foldwise.operators import metrics as M
from foldwise.operators.folds import group_kfold
from foldwise.operators.relational import pivot_counts
from foldwise.sources.tables import read_table
from foldwise.workspace import checkpoint_root

USER, SESSION, POS = "installation_id", "game_session", "event_count"
SESSION_TYPES = ["Clip", "Activity", "Game", "Assessment"]
# Attempts are events with code 4100, except in the titles listed here, which use their
# own code (and whose 4100 events are not attempts).
ATTEMPT_CODE = 4100
TITLE_ATTEMPT_CODES = {"Tide Measurer (Assessment)": 4110}


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "learner_events")


def sessions_of(ev: DataFrame) -> DataFrame:
    return H.session_summary(ev, USER, SESSION, "timestamp", POS, "game_time")


def learner_session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per session: user, first type and title, distinct events, game seconds,
    wall-clock duration and start."""
    s = sessions_of(events(spark, root))
    return s.select(SESSION, USER, "type", "title", "start", "events", "game_seconds", "duration_s")


SESSIONS_SQL = """
SELECT game_session, any_value(installation_id) AS installation_id,
  arg_min(type, (timestamp, event_count)) AS type, arg_min(title, (timestamp, event_count)) AS title,
  min(timestamp) AS start, count(DISTINCT event_count) AS events,
  CAST(floor(arg_max(game_time, (timestamp, event_count)) / 1000) AS BIGINT) AS game_seconds,
  CAST(floor((epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1000000) AS BIGINT) AS duration_s
FROM learner_events GROUP BY game_session
"""

LEARNER_SESSION_SUMMARY_SQL = SESSIONS_SQL


def outcomes_of(ev: DataFrame, sessions: DataFrame) -> DataFrame:
    """Attempt outcomes of every assessment session (sessions whose first type is
    Assessment), with accuracy and accuracy group."""
    is_attempt = H.attempt_flag(TITLE_ATTEMPT_CODES, ATTEMPT_CODE)
    att = H.attempt_outcomes(ev, SESSION, POS, is_attempt)
    assess = sessions.where(F.col("type") == "Assessment")
    out = assess.join(att, SESSION, "left").fillna(0, ["num_attempts", "num_correct", "num_incorrect"])
    return out.withColumns(H.accuracy_columns())


def assessment_attempt_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Correct and incorrect attempts, accuracy and accuracy group of each assessment."""
    ev = events(spark, root)
    out = outcomes_of(ev, sessions_of(ev))
    return out.select(SESSION, USER, "title", F.col("num_correct").cast("long"),
                      F.col("num_incorrect").cast("long"), "accuracy", "accuracy_group")


OUTCOMES_SQL = f"""
WITH s AS ({SESSIONS_SQL}),
a AS (SELECT game_session,
        count(DISTINCT event_count) AS num_attempts,
        count(DISTINCT CASE WHEN json_extract_string(event_data, '$.correct') = 'true' THEN event_count END) AS c,
        count(DISTINCT CASE WHEN json_extract_string(event_data, '$.correct') = 'false' THEN event_count END) AS i
      FROM learner_events
      WHERE (title = 'Tide Measurer (Assessment)' AND event_code = 4110)
         OR (title <> 'Tide Measurer (Assessment)' AND event_code = 4100)
      GROUP BY game_session),
o AS (SELECT s.*, coalesce(a.num_attempts, 0) AS num_attempts, coalesce(a.c, 0) AS num_correct,
             coalesce(a.i, 0) AS num_incorrect
      FROM s LEFT JOIN a ON a.game_session = s.game_session WHERE s.type = 'Assessment')
SELECT *, CASE WHEN num_correct + num_incorrect > 0 THEN num_correct / (num_correct + num_incorrect) ELSE 0.0 END AS accuracy,
  CAST(CASE WHEN num_correct = 0 THEN 0 WHEN num_incorrect = 0 THEN 3 WHEN num_correct = num_incorrect THEN 2 ELSE 1 END AS INTEGER)
    AS accuracy_group
FROM o
"""

ASSESSMENT_ATTEMPT_OUTCOMES_SQL = f"""
SELECT game_session, installation_id, title, CAST(num_correct AS BIGINT) AS num_correct,
       CAST(num_incorrect AS BIGINT) AS num_incorrect, accuracy, accuracy_group
FROM ({OUTCOMES_SQL})
"""

HISTORY_COLUMNS = ["prior_correct", "prior_incorrect", "prior_accuracy", "prior_group", "prior_duration",
                   "prior_group_0", "prior_group_1", "prior_group_2", "prior_group_3"]


def history_of(outcomes: DataFrame, mode: str = "train") -> DataFrame:
    """Assessment history with prior-outcome features.

    ``train``: assessments with more than one event form the history, and those with an
    attempt are emitted.  ``test``: every assessment forms the history, and all are
    returned (the caller keeps the last per user).
    """
    hist = outcomes.where(F.col("events") > 1) if mode == "train" else outcomes
    out = H.prior_outcomes(hist, USER)
    return out.where(F.col("num_attempts") > 0) if mode == "train" else out


def learner_history_examples(spark: SparkSession, root: str) -> DataFrame:
    """Attempted assessments with the user's earlier assessment outcomes."""
    ev = events(spark, root)
    ex = history_of(outcomes_of(ev, sessions_of(ev)))
    return ex.select(SESSION, USER, "title", "accuracy_group", *HISTORY_COLUMNS)


LEARNER_HISTORY_EXAMPLES_SQL = f"""
WITH h AS (SELECT * FROM ({OUTCOMES_SQL}) WHERE events > 1),
w AS (SELECT *,
  coalesce(sum(num_correct) OVER p, 0) AS prior_correct, coalesce(sum(num_incorrect) OVER p, 0) AS prior_incorrect,
  coalesce(avg(accuracy) OVER p, 0.0) AS prior_accuracy, coalesce(avg(accuracy_group) OVER p, 0.0) AS prior_group,
  coalesce(avg(duration_s) OVER p, 0.0) AS prior_duration,
  coalesce(sum(CAST(accuracy_group = 0 AS BIGINT)) OVER p, 0) AS prior_group_0,
  coalesce(sum(CAST(accuracy_group = 1 AS BIGINT)) OVER p, 0) AS prior_group_1,
  coalesce(sum(CAST(accuracy_group = 2 AS BIGINT)) OVER p, 0) AS prior_group_2,
  coalesce(sum(CAST(accuracy_group = 3 AS BIGINT)) OVER p, 0) AS prior_group_3
  FROM h WINDOW p AS (PARTITION BY installation_id ORDER BY start, game_session
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT game_session, installation_id, title, accuracy_group, CAST(prior_correct AS BIGINT) AS prior_correct,
  CAST(prior_incorrect AS BIGINT) AS prior_incorrect, prior_accuracy, prior_group, prior_duration,
  CAST(prior_group_0 AS BIGINT) AS prior_group_0, CAST(prior_group_1 AS BIGINT) AS prior_group_1,
  CAST(prior_group_2 AS BIGINT) AS prior_group_2, CAST(prior_group_3 AS BIGINT) AS prior_group_3
FROM w WHERE num_attempts > 0
"""


TITLE_HISTORY_COLUMNS = ["prior_title_sessions", "prior_title_correct", "prior_title_incorrect",
                         "prior_title_accuracy", "prior_title_group"]


def prior_accuracy_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Attempted assessments with the user's earlier outcomes on the same assessment
    title: how often they took it, their correct and incorrect attempts there and their
    mean accuracy and accuracy group.  Only strictly earlier history sessions count (the
    same history as the all-title features), so no outcome leaks into its own row."""
    ev = events(spark, root)
    outcomes = outcomes_of(ev, sessions_of(ev))
    hist = outcomes.where(F.col("events") > 1)
    out = H.prior_title_outcomes(hist, USER).where(F.col("num_attempts") > 0)
    return out.select(SESSION, USER, "title", "accuracy_group", *TITLE_HISTORY_COLUMNS)


PRIOR_ACCURACY_BY_TITLE_SQL = f"""
WITH h AS (SELECT * FROM ({OUTCOMES_SQL}) WHERE events > 1),
w AS (SELECT *, count(*) OVER p AS prior_title_sessions,
  coalesce(sum(num_correct) OVER p, 0) AS prior_title_correct,
  coalesce(sum(num_incorrect) OVER p, 0) AS prior_title_incorrect,
  coalesce(avg(accuracy) OVER p, 0.0) AS prior_title_accuracy,
  coalesce(avg(accuracy_group) OVER p, 0.0) AS prior_title_group
  FROM h WINDOW p AS (PARTITION BY installation_id, title ORDER BY start, game_session
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT game_session, installation_id, title, accuracy_group, CAST(prior_title_sessions AS BIGINT) AS prior_title_sessions,
  CAST(prior_title_correct AS BIGINT) AS prior_title_correct, CAST(prior_title_incorrect AS BIGINT) AS prior_title_incorrect,
  prior_title_accuracy, prior_title_group
FROM w WHERE num_attempts > 0
"""


def _emitted(spark: SparkSession, root: str):
    ev = events(spark, root)
    sessions = sessions_of(ev)
    emitted = history_of(outcomes_of(ev, sessions)).select(SESSION, USER, "start")
    return ev, sessions, emitted


def prior_session_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """For each emitted assessment: earlier events and earlier sessions per type."""
    _, sessions, emitted = _emitted(spark, root)
    counts = H.prior_type_counts(sessions, USER, SESSION_TYPES)
    cols = ["prior_events", *[f"prior_{t.lower()}" for t in SESSION_TYPES]]
    return emitted.join(counts.select(SESSION, *cols), SESSION, "inner").select(SESSION, *cols)


PRIOR_SESSION_TYPE_COUNTS_SQL = f"""
WITH s AS ({SESSIONS_SQL}), e AS (SELECT game_session, installation_id, start FROM ({LEARNER_HISTORY_EXAMPLES_SQL}) x
                                  JOIN s USING (game_session, installation_id))
SELECT e.game_session,
  CAST(coalesce(sum(p.events), 0) AS BIGINT) AS prior_events,
  count(p.game_session) FILTER (WHERE p.type = 'Clip') AS prior_clip,
  count(p.game_session) FILTER (WHERE p.type = 'Activity') AS prior_activity,
  count(p.game_session) FILTER (WHERE p.type = 'Game') AS prior_game,
  count(p.game_session) FILTER (WHERE p.type = 'Assessment') AS prior_assessment
FROM e LEFT JOIN s p ON p.installation_id = e.installation_id AND p.start < e.start
GROUP BY e.game_session
"""


def with_group_stats(ex: DataFrame) -> DataFrame:
    """``ex`` with the number of its user's examples and titles, and how their prior durations and
    prior events spread over all of them and over those of the same title."""

    def spread(prefix: str) -> list:
        return [F.avg("prior_duration").alias(f"{prefix}duration_mean"), F.stddev_samp("prior_duration").alias(f"{prefix}duration_std"),
                F.avg("prior_events").alias(f"{prefix}events_mean"), F.stddev_samp("prior_events").alias(f"{prefix}events_std"),
                F.max("prior_events").alias(f"{prefix}events_max")]

    per_user = ex.groupBy(USER).agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("title").alias("titles"), *spread(""))
    per_title = ex.groupBy(USER, "title").agg(*spread("title_"))
    out = ex.join(per_user, USER).join(per_title, [USER, "title"])
    return out.select(*ex.columns, *per_user.columns[1:], *per_title.columns[2:])


def learner_example_group_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per training example, how the user's examples look overall and on the same title:
    their number, and prior durations and prior events across them."""
    ex = learner_history_examples(spark, root).select(SESSION, USER, "title", "prior_duration")
    checkpoint_root(spark)
    # Both aggregates and the result read the examples: build them once.
    ex = ex.join(prior_session_type_counts(spark, root).select(SESSION, "prior_events"), SESSION).checkpoint()
    return with_group_stats(ex).drop("prior_duration", "prior_events")


LEARNER_EXAMPLE_GROUP_STATS_SQL = f"""
WITH x AS (SELECT game_session, installation_id, title, prior_duration, prior_events
           FROM ({LEARNER_HISTORY_EXAMPLES_SQL}) h JOIN ({PRIOR_SESSION_TYPE_COUNTS_SQL}) p USING (game_session)),
n AS (SELECT installation_id, count(DISTINCT title) AS titles FROM x GROUP BY installation_id)
SELECT game_session, installation_id, title, count(*) OVER u AS sessions, titles,
  avg(prior_duration) OVER u AS duration_mean, stddev_samp(prior_duration) OVER u AS duration_std,
  avg(prior_events) OVER u AS events_mean, stddev_samp(prior_events) OVER u AS events_std, max(prior_events) OVER u AS events_max,
  avg(prior_duration) OVER t AS title_duration_mean, stddev_samp(prior_duration) OVER t AS title_duration_std,
  avg(prior_events) OVER t AS title_events_mean, stddev_samp(prior_events) OVER t AS title_events_std,
  max(prior_events) OVER t AS title_events_max
FROM x JOIN n USING (installation_id)
WINDOW u AS (PARTITION BY installation_id), t AS (PARTITION BY installation_id, title)
"""


def prior_event_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """For each emitted assessment: the user's earlier distinct events per event code."""
    ev, sessions, emitted = _emitted(spark, root)
    per = (ev.groupBy(USER, SESSION, "event_code").agg(F.count_distinct(POS).alias("n"))
           .join(sessions.select(SESSION, "start"), SESSION))
    q = emitted.select(USER, F.col(SESSION).alias("query_id"), "start")
    out = H.prior_totals_long(per, q, USER, "event_code", ["n"])
    return out.where(F.col("n_prior") > 0).select(F.col("query_id").alias(SESSION), "event_code",
                                                  F.col("n_prior").cast("long").alias("count"))


PRIOR_EVENT_CODE_COUNTS_SQL = f"""
WITH s AS ({SESSIONS_SQL}),
e AS (SELECT x.game_session, x.installation_id, s.start FROM ({LEARNER_HISTORY_EXAMPLES_SQL}) x
      JOIN s ON s.game_session = x.game_session),
d AS (SELECT DISTINCT l.installation_id, l.game_session, l.event_code, l.event_count, s.start
      FROM learner_events l JOIN s ON s.game_session = l.game_session)
SELECT e.game_session, d.event_code, count(*) AS count
FROM e JOIN d ON d.installation_id = e.installation_id AND d.start < e.start
GROUP BY e.game_session, d.event_code
"""


def prior_time_by_title(spark: SparkSession, root: str) -> DataFrame:
    """For each emitted assessment: earlier seconds per non-assessment title."""
    _, sessions, emitted = _emitted(spark, root)
    facts = (sessions.where(F.col("type") != "Assessment")
             .select(USER, "title", "start", F.col("duration_s").cast("long").alias("secs"),
                     F.lit(1).cast("long").alias("cnt")))
    q = emitted.select(USER, F.col(SESSION).alias("query_id"), "start")
    out = H.prior_totals_long(facts, q, USER, "title", ["secs", "cnt"])
    return out.where(F.col("cnt_prior") > 0).select(F.col("query_id").alias(SESSION), "title",
                                                    F.col("secs_prior").cast("long").alias("seconds"))


PRIOR_TIME_BY_TITLE_SQL = f"""
WITH s AS ({SESSIONS_SQL}),
e AS (SELECT x.game_session, x.installation_id, s.start FROM ({LEARNER_HISTORY_EXAMPLES_SQL}) x
      JOIN s ON s.game_session = x.game_session)
SELECT e.game_session, p.title, CAST(sum(p.duration_s) AS BIGINT) AS seconds
FROM e JOIN s p ON p.installation_id = e.installation_id AND p.start < e.start AND p.type <> 'Assessment'
GROUP BY e.game_session, p.title
"""


def assessed_learners(spark: SparkSession, root: str) -> DataFrame:
    """Users with at least one attempt, with their distinct events and sessions.

    Per-session aggregates come first, so even the heaviest user is summed from one row
    per session."""
    ev = events(spark, root)
    is_attempt = H.attempt_flag(TITLE_ATTEMPT_CODES, ATTEMPT_CODE)
    per = ev.groupBy(SESSION).agg(F.first(USER).alias(USER), F.count_distinct(POS).alias("events"),
                                  F.max(is_attempt.cast("int")).alias("_att"))
    g = per.groupBy(USER).agg(F.sum("events").cast("long").alias("events"), F.count(F.lit(1)).alias("sessions"),
                              F.max("_att").alias("_att"))
    return g.where(F.col("_att") == 1).select(USER, "events", "sessions")


ASSESSED_LEARNERS_SQL = """
SELECT installation_id, count(DISTINCT (game_session, event_count)) AS events, count(DISTINCT game_session) AS sessions
FROM learner_events GROUP BY installation_id
HAVING bool_or((title = 'Tide Measurer (Assessment)' AND event_code = 4110)
            OR (title <> 'Tide Measurer (Assessment)' AND event_code = 4100))
"""


def unlabelled_learners(spark: SparkSession, root: str) -> DataFrame:
    """Users with events but no labelled session, and whether they have an assessment."""
    s = sessions_of(events(spark, root))
    users = s.groupBy(USER).agg(F.max((F.col("type") == "Assessment").cast("int")).alias("_a"))
    labels = read_table(spark, root, "learner_labels").select(USER)
    return users.join(labels, USER, "left_anti").select(USER, (F.col("_a") == 1).alias("has_assessment"))


UNLABELLED_LEARNERS_SQL = f"""
WITH s AS ({SESSIONS_SQL})
SELECT installation_id, bool_or(type = 'Assessment') AS has_assessment FROM s
WHERE installation_id NOT IN (SELECT installation_id FROM learner_labels WHERE installation_id IS NOT NULL)
GROUP BY installation_id
"""


def title_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Sorted vocabularies of titles (code-point order) and event codes (numeric order)."""
    ev = events(spark, root)
    titles = ev.select(F.lit("title").alias("kind"), F.col("title").alias("value"),
                       F.lit(None).cast("long").alias("_num")).distinct()
    codes = ev.select(F.lit("event_code").alias("kind"), F.col("event_code").cast("string").alias("value"),
                      F.col("event_code").cast("long").alias("_num")).distinct()
    both = titles.unionByName(codes).where(F.col("value").isNotNull())
    w = Window.partitionBy("kind").orderBy("_num", "value")
    return both.select("kind", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


TITLE_VOCABULARY_SQL = """
WITH v AS (SELECT DISTINCT 'title' AS kind, title AS value, NULL::BIGINT AS num FROM learner_events WHERE title IS NOT NULL
           UNION ALL
           SELECT DISTINCT 'event_code', CAST(event_code AS VARCHAR), event_code FROM learner_events WHERE event_code IS NOT NULL)
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY num, value) - 1 AS INTEGER) AS code FROM v
"""


def session_type_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per user and type, wide; NULL where the user has none of a type."""
    s = sessions_of(events(spark, root))
    return pivot_counts(s, USER, "type", SESSION_TYPES)


SESSION_TYPE_PIVOT_SQL = f"""
WITH s AS ({SESSIONS_SQL})
SELECT installation_id,
  nullif(count(*) FILTER (WHERE type = 'Clip'), 0) AS Clip,
  nullif(count(*) FILTER (WHERE type = 'Activity'), 0) AS Activity,
  nullif(count(*) FILTER (WHERE type = 'Game'), 0) AS Game,
  nullif(count(*) FILTER (WHERE type = 'Assessment'), 0) AS Assessment
FROM s GROUP BY installation_id
"""


def learner_activity_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Event counts (copies included) per UTC date, weekday and hour of day."""
    from foldwise.operators.profile import activity_by_time
    ev = events(spark, root).select(F.to_utc_timestamp("timestamp", F.current_timezone()).alias("_utc"))
    return activity_by_time(ev, "_utc")


LEARNER_ACTIVITY_BY_HOUR_SQL = """
SELECT 'date' AS grain, strftime(timestamp, '%Y-%m-%d') AS bucket, count(*) AS events FROM learner_events GROUP BY 2
UNION ALL
SELECT 'weekday', CAST(isodow(timestamp) - 1 AS VARCHAR), count(*) FROM learner_events GROUP BY 2
UNION ALL
SELECT 'hour', CAST(hour(timestamp) AS VARCHAR), count(*) FROM learner_events GROUP BY 2
"""


def title_mode_kappa(spark: SparkSession, root: str) -> DataFrame:
    """Quadratic kappa of predicting each labelled session by its title's most common
    accuracy group (ties to the larger group), per title and overall."""
    lab = read_table(spark, root, "learner_labels")
    counts = lab.groupBy("title", "accuracy_group").agg(F.count(F.lit(1)).alias("n"))
    mode = counts.groupBy("title").agg(F.max_by("accuracy_group", F.struct("n", "accuracy_group")).alias("pred"))
    j = lab.join(mode, "title", "left")
    both = j.unionByName(j.withColumn("title", F.lit("ALL")))
    return M.quadratic_kappa(both, "accuracy_group", "pred", ["title"]).select(
        "title", F.col("n").cast("long").alias("sessions"), "kappa")


TITLE_MODE_KAPPA_SQL = """
WITH c AS (SELECT title, accuracy_group, count(*) AS n FROM learner_labels GROUP BY ALL),
m AS (SELECT title, arg_max(accuracy_group, n * 10 + accuracy_group) AS pred FROM c GROUP BY title),
j AS (SELECT l.title, CAST(l.accuracy_group AS DOUBLE) AS y, CAST(m.pred AS DOUBLE) AS p FROM learner_labels l JOIN m ON m.title = l.title),
b AS (SELECT * FROM j UNION ALL SELECT 'ALL', y, p FROM j),
g AS (SELECT title, count(*) AS n, sum((y - p) * (y - p)) AS o, sum(y) AS sy, sum(p) AS sp, sum(y * y) AS syy, sum(p * p) AS spp
      FROM b GROUP BY title)
SELECT title, n AS sessions,
  CASE WHEN syy + spp - 2 * sy * sp / n <> 0 THEN 1 - o / (syy + spp - 2 * sy * sp / n) END AS kappa
FROM g
"""


def group_fold_assignment(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Five size-balanced folds over labelled sessions, each user in one fold."""
    lab = read_table(spark, root, "learner_labels").select(SESSION, USER)
    return group_kfold(lab, USER, folds, balanced=True).select(SESSION, USER, "fold")


# ---------------------------------------------------------------- outcome model

def _wide_prior_features(ev: DataFrame, sessions: DataFrame, queries: DataFrame) -> DataFrame:
    """Per query session: earlier event counts per event code and earlier seconds per
    non-assessment title, pivoted over sorted vocabularies (fixed, sorted column lists)."""
    from foldwise.operators.clean import sanitize_names

    per_code = (ev.groupBy(USER, SESSION, "event_code").agg(F.count_distinct(POS).alias("n"))
                .join(sessions.select(SESSION, "start"), SESSION))
    codes = H.prior_totals_long(per_code, queries, USER, "event_code", ["n"])
    facts = (sessions.where(F.col("type") != "Assessment")
             .select(USER, "title", "start", F.col("duration_s").cast("long").alias("secs")))
    titles = H.prior_totals_long(facts, queries, USER, "title", ["secs"])
    code_vocab = [r[0] for r in ev.select("event_code").distinct().orderBy("event_code").collect()]
    title_vocab = [r[0] for r in facts.select("title").distinct().orderBy("title").collect()]
    wc = codes.groupBy("query_id").pivot("event_code", code_vocab).agg(F.first("n_prior"))
    wc = wc.toDF("query_id", *[f"code_{c}" for c in code_vocab])
    wt = titles.groupBy("query_id").pivot("title", title_vocab).agg(F.first("secs_prior"))
    wt = sanitize_names(wt.toDF("query_id", *[f"secs_{t}" for t in title_vocab]))
    return queries.select("query_id").join(wc, "query_id", "left").join(wt, "query_id", "left")


def outcome_features(spark: SparkSession, root: str, stage_dir: str) -> DataFrame:
    """Training examples (attempted assessments of labelled users, train-mode history)
    and one test row per unlabelled user with an assessment (the last one, test-mode
    history), with history, type-count, event-code and title-time features."""
    from foldwise.sources.tables import save_stage
    from foldwise.workspace import join_path

    ev = events(spark, root)
    sessions = sessions_of(ev)
    save_stage(sessions, join_path(stage_dir, "sessions"))
    sessions = spark.read.parquet(join_path(stage_dir, "sessions"))
    outcomes = outcomes_of(ev, sessions)
    labels = read_table(spark, root, "learner_labels").select(USER).distinct()
    train = history_of(outcomes, "train").join(labels, USER, "left_semi").withColumn("split", F.lit("train"))
    last = Window.partitionBy(USER).orderBy(F.col("start").desc(), F.col(SESSION).desc())
    test = (history_of(outcomes, "test").join(labels, USER, "left_anti")
            .withColumn("_rn", F.row_number().over(last)).where(F.col("_rn") == 1).drop("_rn")
            .withColumn("split", F.lit("test")))
    rows = train.unionByName(test)
    types = H.prior_type_counts(sessions, USER, SESSION_TYPES).select(
        SESSION, "prior_events", *[f"prior_{t.lower()}" for t in SESSION_TYPES])
    q = rows.select(USER, F.col(SESSION).alias("query_id"), "start")
    wide = _wide_prior_features(ev, sessions, q).withColumnRenamed("query_id", SESSION)
    title_codes = title_vocabulary(spark, root).where(F.col("kind") == "title").select(
        F.col("value").alias("title"), F.col("code").alias("title_code"))
    out = rows.join(types, SESSION, "left").join(wide, SESSION, "left").join(title_codes, "title", "left")
    path = join_path(stage_dir, "features")
    save_stage(out, path)
    return spark.read.parquet(path)


def run_outcome_model(spark: SparkSession, root: str, out_dir: str | None = None):
    """Group-fold regression of the accuracy group, cut points tuned on out-of-fold
    scores, and fold-averaged scores for the test rows.  Returns (features, oof, test
    scores, cuts, kappa report)."""
    from pyspark.ml.regression import GBTRegressor

    from foldwise.operators import train as T
    from foldwise.sources.tables import save_stage
    from foldwise.workspace import join_path, run_dir

    out_dir = out_dir or run_dir(spark, "predict_assessment_outcomes")
    feats = outcome_features(spark, root, join_path(out_dir, "stage"))
    skip = {SESSION, USER, "title", "split", "start", "type", "accuracy_group", "accuracy", "num_attempts",
            "num_correct", "num_incorrect", "game_seconds", "events", "duration_s"}
    cols = [c for c in feats.columns if c not in skip]
    train = group_kfold(feats.where(F.col("split") == "train"), USER, 5, balanced=True)
    save_stage(train.select(SESSION, USER, "fold"), join_path(out_dir, "folds"))
    train = T.assemble(cols).transform(train.fillna(0.0, cols).withColumn("label", F.col("accuracy_group").cast("double")))
    test = T.assemble(cols).transform(feats.where(F.col("split") == "test").fillna(0.0, cols))
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=25, maxDepth=4, stepSize=0.1, seed=3)
    folds = [r[0] for r in train.select("fold").distinct().orderBy("fold").collect()]
    fit = T.cross_fit(train, test, SESSION, "fold", gbt, lambda: F.col("prediction"),
                      lambda d, g: M.regression_metrics(d, "label", "prediction", [g]).withColumnRenamed("rmse", "score"),
                      "label", folds, parallelism=len(folds))
    save_stage(fit.oof, join_path(out_dir, "oof"))
    oof = spark.read.parquet(join_path(out_dir, "oof"))
    cuts, start_kappa, kappa = T.optimize_cuts(oof, "prediction", "label")
    report = spark.createDataFrame([(float(start_kappa), float(kappa), *[float(c) for c in cuts])],
                                   "kappa_start_cuts double, kappa double, cut_1 double, cut_2 double, cut_3 double")
    save_stage(report, join_path(out_dir, "oof_kappa"))
    save_stage(feats, join_path(out_dir, "history_features"))
    return feats, oof, fit.test, cuts, spark.read.parquet(join_path(out_dir, "oof_kappa")), out_dir


def predict_assessment_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: one accuracy group (0-3) per unlabelled user's last assessment."""
    from foldwise.functions.scalars import right_closed_bin
    from foldwise.sources.tables import save_stage
    from foldwise.workspace import join_path

    feats, _, test_scores, cuts, _, out_dir = run_outcome_model(spark, root)
    test_rows = feats.where(F.col("split") == "test").select(SESSION, USER)
    out = test_rows.join(test_scores, SESSION, "left").select(
        USER, right_closed_bin(F.coalesce(F.col("prediction"), F.lit(0.0)), cuts).cast("int").alias("accuracy_group"))
    path = join_path(out_dir, "submission")
    save_stage(out, path)
    return spark.read.parquet(path)


def optimize_ordinal_cuts(spark: SparkSession, root: str) -> DataFrame:
    """Cut points on out-of-fold outcome scores that maximise quadratic kappa, starting
    at 0.5, 1.5, 2.5; one row per cut with its start and tuned value, plus kappas."""
    _, _, _, cuts, report, _ = run_outcome_model(spark, root)
    r = report.collect()[0]
    rows = [(i + 1, float(s), float(c), float(r["kappa_start_cuts"]), float(r["kappa"]))
            for i, (s, c) in enumerate(zip((0.5, 1.5, 2.5), cuts))]
    return spark.createDataFrame(rows, "cut int, start double, value double, kappa_start double, kappa double")
