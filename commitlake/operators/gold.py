"""Gold layer: repository, activity, contributor, team and quality marts.

Inputs are silver relations (see ``silver``); ``as_of`` is the build timestamp
written into ``updated_at``-style columns. It defaults to the current time; a
fixed value makes a rebuild reproduce its earlier output exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.documents import first_part
from commitlake.functions.expressions import (
    as_of_literal,
    day_start,
    hours_between,
    null_safe_greatest,
    round2_ratio,
    team_key,
    week_start,
)

USER_CONTRIBUTION_COLUMNS = [
    "user_id", "user_login", "total_contributions", "repos_contributed_to",
    "first_contribution_date", "last_contribution_date", "updated_at",
]

FRESH_ICON = "\u2705"  # white heavy check mark
STALE_ICON = "\u26a0\ufe0f"  # warning sign, emoji presentation
VERY_STALE_ICON = "\u274c"  # cross mark


def _count_distinct(col) -> F.Column:
    return F.count_distinct(col).cast("bigint")


def repo_dimension(pushes: DataFrame, forks: DataFrame, as_of=None, fork_match: str = "short_name") -> DataFrame:
    """Each named repository with first and last push, distinct pushes and fork count.

    One row per distinct (id, short name, owner) seen on pushes. Activity is
    aggregated per repository id over all its pushes, named or not. By default
    forks are matched by comparing the fork source's full 'owner/name' with the
    short name, which only matches names without a slash; ``fork_match='id'``
    matches on repository id instead.
    """
    # One pass over pushes: activity per repository id, plus the set of its
    # (name, owner) spellings, which is bounded by that repository's renames.
    named = F.when(
        F.col("push_repo_name").isNotNull() & F.col("push_repo_owner").isNotNull(),
        F.struct(F.col("push_repo_name").alias("repo_name"), F.col("push_repo_owner").alias("repo_owner")),
    )
    activity = (
        pushes.where(F.col("push_repo_id").isNotNull())
        .groupBy(F.col("push_repo_id").alias("repo_id"))
        .agg(
            F.min("push_event_created_at").alias("first_activity_date"),
            F.max("push_event_created_at").alias("last_activity_date"),
            _count_distinct("event_id").alias("total_events"),
            F.collect_set(named).alias("_names"),
        )
    )
    dim = activity.select(
        "repo_id", F.inline("_names"), "first_activity_date", "last_activity_date", "total_events"
    )
    if fork_match == "id":
        fork_counts = (
            forks.where(F.col("fork_repo_id").isNotNull())
            .groupBy(F.col("fork_repo_id").alias("repo_id"))
            .agg(F.count(F.lit(1)).alias("fork_count"))
        )
        dim = dim.join(fork_counts, "repo_id", "left")
    else:
        fork_counts = (
            forks.where(F.col("fork_original_repo").isNotNull())
            .groupBy(F.col("fork_original_repo").alias("repo_name"))
            .agg(F.count(F.lit(1)).alias("fork_count"))
        )
        dim = dim.join(fork_counts, "repo_name", "left")
    return dim.select(
        "repo_id", "repo_name", "repo_owner", "first_activity_date", "last_activity_date",
        F.coalesce("total_events", F.lit(0)).cast("bigint").alias("total_events"),
        F.coalesce("fork_count", F.lit(0)).cast("bigint").alias("fork_count"),
        as_of_literal(as_of).alias("updated_at"),
    )


def daily_activity(merged: DataFrame, as_of=None, keys=("repo_name",), ordered: bool = True) -> DataFrame:
    """Distinct events, pushes, forks and users per day and repository key."""
    rows = merged.where(F.col("event_created_at").isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    day = ["activity_date", *keys]
    nothing = F.lit(None).cast("string")
    # one entry for each event with flags for its types, and one for its user; both are made distinct together
    event = F.struct(F.col("event_id").alias("event"), nothing.alias("user"), (F.col("activity_type") == "Push").alias("is_push"), (F.col("activity_type") == "Fork").alias("is_fork"))
    user = F.struct(nothing.alias("event"), F.col("user_login").alias("user"), F.lit(False).alias("is_push"), F.lit(False).alias("is_fork"))
    entries = rows.select(F.to_date("event_created_at").alias("activity_date"), *keys, F.inline(F.array(event, user)))
    distinct = entries.groupBy(*day, "event", "user").agg(F.bool_or("is_push").alias("is_push"), F.bool_or("is_fork").alias("is_fork"))
    result = distinct.groupBy(*day).agg(
        F.count("event").alias("total_events"),
        F.count_if(F.col("is_push") & F.col("event").isNotNull()).alias("push_events"),
        F.count_if(F.col("is_fork") & F.col("event").isNotNull()).alias("fork_events"),
        F.count("user").alias("active_users"),
    ).withColumn("updated_at", as_of_literal(as_of))
    if ordered:
        result = result.orderBy(F.desc("activity_date"), F.desc("total_events"))
    return result


def user_contributions(pushes: DataFrame, as_of=None) -> DataFrame:
    """Distinct pushes and repositories, first and last push per (user id, login)."""
    rows = qualifying_contributions(pushes)
    return contributions_from_rows(rows, as_of)


def qualifying_contributions(pushes: DataFrame) -> DataFrame:
    """Push rows that count towards contributions, in the narrow contribution shape."""
    return pushes.where(
        F.col("push_user_id").isNotNull()
        & F.col("push_user_login").isNotNull()
        & F.col("event_id").isNotNull()
        & F.col("push_repo_id").isNotNull()
        & F.col("push_event_created_at").isNotNull()
    ).select(
        F.col("push_user_id").alias("user_id"),
        F.col("push_user_login").alias("user_login"),
        "event_id",
        F.col("push_repo_id").alias("repo_id"),
        F.col("push_event_created_at").alias("event_created_at"),
    )


def contributions_from_rows(rows: DataFrame, as_of=None) -> DataFrame:
    """Aggregate qualifying contribution rows per (user_id, user_login)."""
    return rows.groupBy("user_id", "user_login").agg(
        _count_distinct("event_id").alias("total_contributions"),
        _count_distinct("repo_id").alias("repos_contributed_to"),
        F.min("event_created_at").alias("first_contribution_date"),
        F.max("event_created_at").alias("last_contribution_date"),
    ).withColumn("updated_at", as_of_literal(as_of)).select(*USER_CONTRIBUTION_COLUMNS)


def repo_health(commits: DataFrame, keys=("push_repo_name",)) -> DataFrame:
    """Distinct commits, active days, commit rate, message length and contributors."""
    rows = commits
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    agg = rows.groupBy(*keys).agg(
        _count_distinct("commit_sha").alias("total_commits"),
        F.min("push_event_created_at").alias("_first"),
        F.max("push_event_created_at").alias("_last"),
        F.avg(F.length("commit_message")).alias("avg_commit_message_length"),
        _count_distinct("author_email").alias("unique_contributors"),
    )
    days = null_safe_greatest(1, F.datediff(F.to_date("_last"), F.to_date("_first"))).cast("bigint")
    renamed = [F.col(k).alias(k.replace("push_", "")) for k in keys]
    return agg.select(
        *renamed,
        "total_commits",
        days.alias("days_active"),
        (F.col("total_commits") / days).cast("double").alias("commits_per_day"),
        F.col("avg_commit_message_length").cast("double"),
        "unique_contributors",
    )


def team_dimension(repos: DataFrame, forks: DataFrame) -> DataFrame:
    """Distinct owner spellings with their team key, from repositories and fork sources."""
    owners = repos.where(F.col("repo_owner").isNotNull()).select(F.col("repo_owner").alias("team_name"))
    sources = forks.where(F.col("fork_original_repo").isNotNull()).select(
        first_part(F.col("fork_original_repo")).alias("team_name")
    )
    return (
        owners.unionByName(sources)
        .distinct()
        .select(team_key(F.col("team_name")).alias("team_key"), "team_name")
    )


def team_weekly_activity(daily: DataFrame, repos: DataFrame) -> DataFrame:
    """Weekly team activity: daily facts joined to repositories on the short name.

    Every repository row sharing a short name receives the name's daily facts.
    The repository side is first reduced to (short name, team key) with the
    number of repository rows behind it, so the join fans out per owner key
    rather than per repository row; the push sum is weighted by that number.
    """
    owners = (
        repos.select("repo_name", team_key(F.col("repo_owner")).alias("team_key"))
        .groupBy("repo_name", "team_key")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    facts = daily.select(
        "repo_name", week_start(F.col("activity_date")).alias("activity_week"),
        "total_events", "active_users", "push_events",
    )
    return (
        facts.join(owners, "repo_name")
        .groupBy("team_key", "activity_week")
        .agg(
            _count_distinct("total_events").alias("total_events"),
            _count_distinct("repo_name").alias("active_repos"),
            _count_distinct("active_users").alias("active_members"),
            F.sum(F.col("push_events") * F.col("_rows")).cast("bigint").alias("total_commits"),
        )
    )


def team_fork_counts(forks: DataFrame) -> DataFrame:
    """All-time fork rows per team key of the fork source's owner."""
    return (
        forks.where(F.col("fork_original_repo").isNotNull())
        .groupBy(team_key(first_part(F.col("fork_original_repo"))).alias("team_key"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("forks_received"))
    )


def team_push_cadence(pushes: DataFrame) -> DataFrame:
    """Mean hours between consecutive pushes of each owner spelling, per team key.

    Hour gaps between consecutive pushes telescope: for one spelling with n
    pushes they sum to the hours between its first and last push, over n - 1
    gaps. So the mean needs only min, max and count per spelling, a plain
    partial aggregation, rather than a window that sorts every push of an
    owner in one task (one owner can hold a large share of all pushes).
    """
    per_spelling = (
        pushes.where(F.col("push_repo_owner").isNotNull() & F.col("push_event_created_at").isNotNull())
        .groupBy("push_repo_owner")
        .agg(
            F.min("push_event_created_at").alias("_first"),
            F.max("push_event_created_at").alias("_last"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    return (
        per_spelling.groupBy(team_key(F.col("push_repo_owner")).alias("team_key"))
        .agg(
            F.sum(hours_between(F.col("_first"), F.col("_last"))).alias("_hours"),
            F.sum(F.col("_n") - 1).alias("_gaps"),
        )
        .select(
            "team_key",
            F.when(F.col("_gaps") > 0, F.col("_hours") / F.col("_gaps")).cast("double").alias("avg_hours_between_commits"),
        )
    )


def team_performance(teams: DataFrame, weekly: DataFrame, fork_counts: DataFrame, cadence: DataFrame) -> DataFrame:
    """Weekly scorecard per owner spelling; a key's numbers repeat for each spelling."""
    joined = (
        teams.join(weekly, "team_key")
        .join(fork_counts, "team_key", "left")
        .join(cadence, "team_key", "left")
    )
    return joined.select(
        "team_name", "activity_week", "total_events", "active_repos", "active_members", "total_commits",
        F.coalesce("forks_received", F.lit(0)).cast("bigint").alias("forks_received"),
        F.coalesce("avg_hours_between_commits", F.lit(0.0)).cast("double").alias("avg_hours_between_commits"),
        round2_ratio(F.col("total_commits"), F.col("active_members")).alias("commits_per_member"),
    )


def quality_metrics(pushes: DataFrame, as_of=None, ordered: bool = True) -> DataFrame:
    """Daily push quality figures with an error rate and a rating."""
    missing_repo = F.col("push_repo_owner").isNull() | F.col("push_repo_name").isNull()
    agg = pushes.groupBy(day_start(F.col("push_event_created_at")).alias("metric_date")).agg(
        F.count(F.lit(1)).alias("total_events"),
        _count_distinct("push_user_id").alias("unique_users"),
        _count_distinct("push_repo_id").alias("unique_repositories"),
        F.sum("number_of_commits").alias("_commit_sum"),
        F.count("number_of_commits").alias("_commit_n"),
        F.count_if(F.col("parsed_commits").isNull()).alias("events_without_commits"),
        F.count_if(missing_repo).alias("events_without_repo_info"),
    )
    return quality_from_counts(agg, as_of, ordered)


def quality_from_counts(agg: DataFrame, as_of=None, ordered: bool = True) -> DataFrame:
    """Rate and rating from per-day counts; the rating uses the unrounded rate."""
    errors = F.col("events_without_commits") + F.col("events_without_repo_info")
    scaled = errors * 100  # rate < k  <=>  100 * errors < k * total, compared exactly
    total = F.col("total_events")
    rating = (
        F.when(scaled < total * 1, "Excellent")
        .when(scaled < total * 5, "Good")
        .when(scaled < total * 10, "Fair")
        .otherwise("Poor")
    )
    result = agg.select(
        "metric_date",
        F.col("total_events").cast("bigint").alias("total_events"),
        "unique_users",
        "unique_repositories",
        round2_ratio(F.col("_commit_sum"), F.col("_commit_n")).alias("avg_commits_per_push"),
        F.col("events_without_commits").cast("bigint").alias("events_without_commits"),
        F.col("events_without_repo_info").cast("bigint").alias("events_without_repo_info"),
        round2_ratio(scaled, total).alias("error_rate"),
        rating.alias("quality_rating"),
        as_of_literal(as_of).alias("last_updated"),
    )
    if ordered:
        result = result.orderBy(F.desc_nulls_first("metric_date"))
    return result


def freshness_report(pushes: DataFrame, as_of=None) -> DataFrame:
    """One row: newest push time, push count, hours since, status and icon."""
    now = as_of_literal(as_of)
    agg = pushes.agg(
        F.max("push_event_created_at").alias("latest_event_time"),
        F.count(F.lit(1)).cast("bigint").alias("total_events"),
    )
    hours = hours_between(F.col("latest_event_time"), now)
    with_hours = agg.withColumn("hours_since_last_event", hours.cast("bigint"))
    h = F.col("hours_since_last_event")
    status = F.when(h <= 24, "Fresh").when(h <= 48, "Stale").otherwise("Very Stale")
    icon = F.when(h <= 24, FRESH_ICON).when(h <= 48, STALE_ICON).otherwise(VERY_STALE_ICON)
    return with_hours.select(
        "latest_event_time", "total_events", "hours_since_last_event",
        status.alias("freshness_status"), icon.alias("status_icon"),
    )
