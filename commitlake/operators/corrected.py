"""Opt-in corrected variants of models whose default definition miscounts.

The default team activity counts distinct *values* of daily totals and treats
pushes as commits, because it is built from the short-name keyed daily facts.
The variant here counts from the events themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.expressions import team_key, week_start
from commitlake.operators.silver import commit_shas


def team_activity_event_level(pushes: DataFrame, forks: DataFrame) -> DataFrame:
    """Per (team key, week): distinct events, logins, (owner, name) pairs and commit SHAs."""
    push_rows = pushes.select(
        F.col("push_repo_owner").alias("owner"),
        F.col("push_repo_name").alias("name"),
        F.col("push_event_created_at").alias("ts"),
        F.col("push_user_login").alias("login"),
        "event_id",
        commit_shas(F.col("push_commits_array")).alias("shas"),
    )
    fork_rows = forks.select(
        F.col("fork_repo_owner").alias("owner"),
        F.col("fork_repo_name").alias("name"),
        F.col("fork_event_created_at").alias("ts"),
        F.col("fork_user_login").alias("login"),
        "event_id",
        F.array().cast("array<string>").alias("shas"),
    )
    events = push_rows.unionByName(fork_rows).where(F.col("owner").isNotNull() & F.col("ts").isNotNull())
    rows = events.select(
        team_key(F.col("owner")).alias("team_key"),
        week_start(F.col("ts")).alias("activity_week"),
        "owner", "name", "login", "event_id",
        F.explode_outer("shas").alias("sha"),
    )
    return rows.groupBy("team_key", "activity_week").agg(
        F.count_distinct("event_id").cast("bigint").alias("total_events"),
        F.count_distinct("login").cast("bigint").alias("active_members"),
        F.count_distinct("owner", "name").cast("bigint").alias("active_repos"),
        F.count_distinct("sha").cast("bigint").alias("total_commits"),
    )
