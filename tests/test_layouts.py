"""Stored layouts, live views and full rebuilds keep rows intact."""

import os
import shutil

from pyspark.sql import functions as F

from commitlake import jobs
from commitlake.operators import silver
from compare import rows_multiset


def test_partition_layout_round_trip_and_pruning(spark, small_dir):
    stored = jobs.partition_layout(spark, small_dir)
    merged = jobs.merged_events(spark, small_dir).withColumn("activity_date", F.to_date("event_created_at"))
    assert rows_multiset(stored.collect()) == rows_multiset(merged.select(*stored.columns).collect())
    day = stored.select("activity_date").where(F.col("activity_date").isNotNull()).first()[0]
    one = stored.where(F.col("activity_date") == F.lit(day))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(activity_date" in plan
    assert one.count() == merged.where(F.col("activity_date") == F.lit(day)).count()


def test_cluster_layout_keeps_rows(spark, small_dir):
    stored = jobs.cluster_layout(spark, small_dir)
    daily = jobs.daily_activity(spark, small_dir)
    assert rows_multiset(stored.collect()) == rows_multiset(daily.collect())


def test_full_build_counts_every_relation(spark, small_dir):
    counts = {r.relation: r.row_count for r in jobs.full_build(spark, small_dir).collect()}
    assert set(counts) == {
        "typed_events", "push_events", "fork_events", "push_commits", "merged_events", "repo_dimension",
        "daily_activity", "user_contributions", "repo_health", "team_performance", "quality_metrics",
    }
    assert counts["push_commits"] == jobs.push_commits(spark, small_dir).count()
    assert counts["daily_activity"] == jobs.daily_activity(spark, small_dir).count()


def test_partition_refresh_equals_full_recompute(spark, small_dir):
    refreshed = jobs.daily_activity_partition_refresh(spark, small_dir)
    landed = jobs.land_archive_files(spark, small_dir).select("event_data", "event_time")
    combined = jobs.read_bronze(spark, small_dir).unionByName(landed)
    from commitlake.operators import gold

    expected = gold.daily_activity(silver.merged_events(silver.push_events(combined), silver.fork_events(combined)), jobs.AS_OF, ordered=False)
    assert rows_multiset(refreshed.collect()) == rows_multiset(expected.collect())
