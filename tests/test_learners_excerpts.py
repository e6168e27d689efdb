"""Learner and excerpt jobs against their SQL statements on the odd tables, plus laws of
group folds and token encoding."""

import pytest
from pyspark.sql import functions as F
from foldwise.plans import learners as L
from tests.conftest import assert_same, duck

LEARNER = ["learner_session_summary", "assessment_attempt_outcomes", "learner_history_examples",
           "prior_session_type_counts", "prior_event_code_counts", "prior_time_by_title", "assessed_learners",
           "unlabelled_learners", "title_vocabulary", "session_type_pivot", "learner_activity_by_hour",
           "title_mode_kappa", "prior_accuracy_by_title", "learner_example_group_stats"]


@pytest.fixture(scope="module")
def con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", LEARNER)
def test_learner_jobs_match_sql(spark, odd_dir, con, name):
    assert_same(getattr(L, name)(spark, odd_dir), con, getattr(L, f"{name.upper()}_SQL"))


def test_group_folds_keep_users_together_and_balance(spark, small_dir):
    out = L.group_fold_assignment(spark, small_dir)
    assert out.groupBy("installation_id").agg(F.count_distinct("fold").alias("n")).where("n > 1").count() == 0
    sizes = [r["count"] for r in out.groupBy("fold").count().collect()]
    largest_user = out.groupBy("installation_id").count().agg(F.max("count")).collect()[0][0]
    assert max(sizes) <= min(sizes) + largest_user
