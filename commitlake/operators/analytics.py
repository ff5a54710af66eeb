"""Activity reports over the silver relations and the parsed bronze documents.

All counts are exact unless the function name says ``approx``. Distinct counts
use Spark's distinct aggregation, which first groups on (key, value) and so
spreads one very busy key over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlake.functions.documents import LABELS_SCHEMA, as_long, as_wallclock, parse_commits
from commitlake.functions.expressions import team_key, week_start
from commitlake.operators.silver import ISSUES, PULL_REQUEST, documents


def _cd(*cols) -> F.Column:
    """Exact distinct count; with several columns, rows with any null are skipped."""
    return F.count_distinct(*cols).cast("bigint")


def _commits_of(pushes: DataFrame, *keep: str) -> DataFrame:
    """One row per commit element of each push, keeping ``keep`` columns."""
    return pushes.select(*keep, F.explode(parse_commits(F.col("push_commits_array"))).alias("_c")).select(
        *keep, F.col("_c")["sha"].alias("sha"), F.col("_c")["author"]["email"].alias("author_email")
    )


def repo_activity_summary(pushes: DataFrame, forks: DataFrame) -> DataFrame:
    """Per repository id: pushes, distinct commits and authors, forks received, push span."""
    push_side = (
        _commits_of(pushes.where(F.col("push_repo_id").isNotNull()), "push_repo_id", "event_id", "push_event_created_at")
        .groupBy(F.col("push_repo_id").alias("repo_id"))
        .agg(
            _cd("event_id").alias("pushes"),
            _cd("sha").alias("distinct_commits"),
            _cd("author_email").alias("distinct_authors"),
            F.min("push_event_created_at").alias("first_push_at"),
            F.max("push_event_created_at").alias("last_push_at"),
        )
    )
    fork_side = (
        forks.where(F.col("fork_repo_id").isNotNull())
        .groupBy(F.col("fork_repo_id").alias("repo_id"))
        .agg(_cd("event_id").alias("forks_received"))
    )
    joined = push_side.join(fork_side, "repo_id", "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "repo_id",
        F.coalesce("pushes", zero).alias("pushes"),
        F.coalesce("distinct_commits", zero).alias("distinct_commits"),
        F.coalesce("distinct_authors", zero).alias("distinct_authors"),
        F.coalesce("forks_received", zero).alias("forks_received"),
        "first_push_at",
        "last_push_at",
    )


def branch_activity(pushes: DataFrame) -> DataFrame:
    """Pushes, distinct commits and latest push per (owner, name, branch)."""
    keys = ["push_repo_owner", "push_repo_name", "push_branch_name"]
    rows = pushes.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull() & F.col(keys[2]).isNotNull())
    return (
        _commits_of(rows, *keys, "event_id", "push_event_created_at")
        .groupBy(*keys)
        .agg(
            _cd("event_id").alias("pushes"),
            _cd("sha").alias("distinct_commits"),
            F.max("push_event_created_at").alias("last_push_at"),
        )
        .select(
            F.col("push_repo_owner").alias("repo_owner"),
            F.col("push_repo_name").alias("repo_name"),
            F.col("push_branch_name").alias("branch_name"),
            "pushes", "distinct_commits", "last_push_at",
        )
    )


def author_daily_commits(commits: DataFrame) -> DataFrame:
    """Commits, pushes and repositories per normalised author email and day."""
    author = F.lower(F.regexp_replace(F.col("author_email"), r"^\s+|\s+$", ""))
    rows = (
        commits.where(F.col("author_email").isNotNull() & F.col("push_event_created_at").isNotNull())
        .withColumn("author", author)
        .where(F.col("author") != "")
    )
    return rows.groupBy("author", F.to_date("push_event_created_at").alias("activity_date")).agg(
        _cd("commit_sha").alias("commits"),
        _cd("event_id").alias("pushes"),
        _cd("push_repo_owner", "push_repo_name").alias("repositories"),
    )


def duplicate_deliveries(bronze: DataFrame) -> DataFrame:
    """Event ids held by two or more bronze rows, with copy counts and recording spread.

    Documents are compared through a SHA-256 digest, so the distinct count
    shuffles 32 bytes per row rather than the whole document text.
    """
    docs = documents(bronze).where(F.col("doc")["id"].isNotNull())
    return (
        docs.select(
            F.col("doc")["id"].alias("event_id"),
            F.unhex(F.sha2(F.col("event_data"), 256)).alias("_digest"),
            "event_time",
        )
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("copies"),
            _cd("_digest").alias("distinct_documents"),
            F.min("event_time").alias("first_recorded"),
            F.max("event_time").alias("last_recorded"),
        )
        .where(F.col("copies") >= 2)
    )


def identity_changes(bronze: DataFrame) -> DataFrame:
    """Actors and repositories seen under more than one name for one id."""
    d = F.col("doc")
    docs = documents(bronze).where(F.col("is_object"))
    pairs = docs.select(
        F.inline(
            F.array(
                F.struct(F.lit("actor").alias("entity"), as_long(d["actor"]["id"]).alias("entity_id"), d["actor"]["login"].alias("name")),
                F.struct(F.lit("repo").alias("entity"), as_long(d["repo"]["id"]).alias("entity_id"), d["repo"]["name"].alias("name")),
            )
        )
    ).where(F.col("entity_id").isNotNull() & F.col("name").isNotNull())
    # Distinct pairs first: the per-id name list is then bounded by the names of one id.
    return (
        pairs.distinct()
        .groupBy("entity", "entity_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("name_count"), F.array_sort(F.collect_list("name")).alias("names"))
        .where(F.col("name_count") >= 2)
    )


def event_type_daily(typed: DataFrame) -> DataFrame:
    """Rows, distinct events and distinct actors per creation day and event type."""
    return (
        typed.where(F.col("event_type").isNotNull())
        .groupBy(F.to_date(as_wallclock(F.col("event_created_at"))).alias("event_date"), "event_type")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            _cd("event_id").alias("events"),
            _cd("actor_id").alias("actors"),
        )
    )


def pull_request_daily(bronze: DataFrame) -> DataFrame:
    """Pull requests opened, closed and merged per day and full repository name."""
    d = F.col("doc")
    p = d["payload"]
    created = as_wallclock(d["created_at"])
    rows = documents(bronze).where(
        (d["type"] == PULL_REQUEST) & d["id"].isNotNull() & d["repo"]["name"].isNotNull() & created.isNotNull()
    )
    action = p["action"]
    return rows.groupBy(F.to_date(created).alias("event_date"), d["repo"]["name"].alias("repo_name")).agg(
        _cd(F.when(action == "opened", d["id"])).alias("opened"),
        _cd(F.when(action == "closed", d["id"])).alias("closed"),
        _cd(F.when((action == "closed") & (p["pull_request"]["merged"]), d["id"])).alias("merged"),
    )


def issue_label_daily(bronze: DataFrame) -> DataFrame:
    """Issues opened per day and label; an issue without labels counts under a null label."""
    d = F.col("doc")
    p = d["payload"]
    created = as_wallclock(d["created_at"])
    rows = documents(bronze).where(
        (d["type"] == ISSUES) & (p["action"] == "opened") & d["id"].isNotNull() & created.isNotNull()
    )
    # element by element: one that is no object must not cost the others their names
    each = F.filter(F.from_json(p["issue"]["labels"], "array<string>"), lambda e: F.startswith(e, F.lit("{")))
    labels = F.transform(each, lambda e: F.from_json(e, LABELS_SCHEMA.elementType)["name"])
    return (
        rows.select(
            F.to_date(created).alias("event_date"),
            d["id"].alias("event_id"),
            F.explode_outer(F.when(F.startswith(p["issue"]["labels"], F.lit("[")), labels)).alias("label"),
        )
        .groupBy("event_date", "label")
        .agg(_cd("event_id").alias("issues"))
    )


def recording_lag_daily(bronze: DataFrame) -> DataFrame:
    """Delay between creation and recording per creation day, and rows over a day late."""
    created = as_wallclock(F.col("doc")["created_at"])
    rows = documents(bronze).where(created.isNotNull() & F.col("event_time").isNotNull())
    lag = F.timestamp_diff("MICROSECOND", created, F.col("event_time")) / F.lit(1_000_000.0)
    return (
        rows.select(F.to_date(created).alias("event_date"), lag.alias("lag"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.avg("lag").cast("double").alias("avg_lag_seconds"),
            F.max("lag").cast("double").alias("max_lag_seconds"),
            F.count_if(F.col("lag") > 86400).cast("bigint").alias("late_rows"),
        )
    )


def hourly_activity_profile(pushes: DataFrame) -> DataFrame:
    """Pushes, pushers and commits per ISO weekday (1 = Monday) and hour of day."""
    ts = F.col("push_event_created_at")
    return (
        pushes.where(ts.isNotNull())
        .groupBy((F.weekday(ts) + 1).cast("bigint").alias("weekday"), F.hour(ts).cast("bigint").alias("hour"))
        .agg(
            _cd("event_id").alias("pushes"),
            _cd("push_user_id").alias("pushers"),
            F.sum("number_of_commits").cast("bigint").alias("commits"),
        )
    )


def weekly_top_repositories(pushes: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` repositories with the most distinct pushers in each week.

    Aggregated per (week, repository) first; the rank filter lets Spark apply
    a per-week group limit before the window's shuffle.
    """
    rows = pushes.where(
        F.col("push_event_created_at").isNotNull()
        & F.col("push_repo_owner").isNotNull()
        & F.col("push_repo_name").isNotNull()
        & F.col("push_user_id").isNotNull()
    )
    per_repo = rows.groupBy(
        week_start(F.col("push_event_created_at")).alias("week"),
        F.concat_ws("/", "push_repo_owner", "push_repo_name").alias("repository"),
    ).agg(_cd("push_user_id").alias("pushers"), _cd("event_id").alias("pushes"))
    w = Window.partitionBy("week").orderBy(F.desc("pushers"), F.asc("repository"))
    return (
        per_repo.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= top)
        .select("week", "rank", "repository", "pushers", "pushes")
    )


def repeated_commits(commits: DataFrame) -> DataFrame:
    """SHAs delivered in two or more pushes, with where and when they reappeared."""
    rows = commits.where(F.col("commit_sha").isNotNull() & F.col("event_id").isNotNull())
    return (
        rows.groupBy("commit_sha")
        .agg(
            _cd("event_id").alias("pushes"),
            _cd("push_branch_name").alias("branches"),
            _cd("push_repo_owner", "push_repo_name").alias("repositories"),
            F.min("push_event_created_at").alias("first_seen"),
            F.max("push_event_created_at").alias("last_seen"),
        )
        .where(F.col("pushes") >= 2)
    )


def team_spelling_conflicts(teams: DataFrame) -> DataFrame:
    """Team keys spelled in two or more ways."""
    return (
        teams.groupBy("team_key")
        .agg(F.count(F.lit(1)).cast("bigint").alias("spellings"), F.array_sort(F.collect_list("team_name")).alias("names"))
        .where(F.col("spellings") >= 2)
    )


def short_name_collisions(repos: DataFrame) -> DataFrame:
    """Short names held by repositories of two or more owner keys."""
    rows = repos.select("repo_name", "repo_id", team_key(F.col("repo_owner")).alias("owner_key"))
    return (
        rows.groupBy("repo_name")
        .agg(
            _cd("owner_key").alias("owners"),
            _cd("repo_id").alias("repositories"),
            F.array_sort(F.collect_set("owner_key")).alias("owner_keys"),
        )
        .where(F.col("owners") >= 2)
    )


SKETCH_BITS = 14  # a HyperLogLog sketch of 2^14 slots: relative standard deviation below 1%
MEDIAN_ACCURACY = 10_000  # rank error at most n / accuracy


def approx_daily_active_users(merged: DataFrame) -> DataFrame:
    """Estimated distinct users per day and short repository name; sketches of small groups stay small."""
    rows = merged.where(F.col("event_created_at").isNotNull() & F.col("repo_name").isNotNull())
    return rows.groupBy(F.to_date("event_created_at").alias("activity_date"), "repo_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_login", SKETCH_BITS)).cast("double").alias("approx_active_users")
    )


def approx_repo_contributors(commits: DataFrame) -> DataFrame:
    """Estimate of distinct author emails per short repository name."""
    return (
        commits.where(F.col("push_repo_name").isNotNull())
        .groupBy(F.col("push_repo_name").alias("repo_name"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("author_email", SKETCH_BITS)).cast("double").alias("approx_contributors"))
    )


def approx_message_length_median(commits: DataFrame) -> DataFrame:
    """Approximate median message length (code points) per short repository name."""
    return (
        commits.where(F.col("push_repo_name").isNotNull())
        .groupBy(F.col("push_repo_name").alias("repo_name"))
        .agg(
            F.percentile_approx(F.length("commit_message"), 0.5, MEDIAN_ACCURACY)
            .cast("bigint")
            .alias("approx_median_length")
        )
    )
