"""Physical plans stay on the JVM, avoid Cartesian products and read only needed columns."""

import pytest

from commitlake import jobs
from commitlake.plans import build

JOBS = [
    "typed_events", "push_events", "push_commits", "fork_events", "merged_events", "repo_dimension",
    "daily_activity", "user_contributions", "repo_health", "team_performance", "quality_metrics",
    "freshness_report", "incremental_window", "contributions_refresh_corrected", "check_push_rules",
    "repo_activity_summary", "weekly_top_repositories", "identity_changes", "approx_daily_active_users",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_or_cartesian_operators(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not [op for op in FORBIDDEN if op in plan]


def test_scan_reads_only_the_document_column(spark, small_dir):
    plan = _plan(jobs.daily_activity(spark, small_dir))
    assert "ReadSchema: struct<event_data:string>" in plan


def test_documents_are_parsed_once_per_scan(spark, small_dir):
    plan = _plan(jobs.daily_activity(spark, small_dir))
    assert plan.count("from_json(") == plan.count("FileScan parquet") == 1


def test_weekly_ranking_limits_groups_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs.weekly_top_repositories(spark, small_dir))
    assert "WindowGroupLimit" in plan
