"""Silver layer: typed views of the bronze event documents.

Every function takes the bronze DataFrame (``event_data`` JSON text,
``event_time`` recording time) or a relation derived from it and returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.documents import (
    array_length,
    as_long,
    as_wallclock,
    is_json_array,
    json_key,
    json_text,
    parse_commits,
    split_part,
    with_document,
)

PUSH = "PushEvent"
FORK = "ForkEvent"
PULL_REQUEST = "PullRequestEvent"
ISSUES = "IssuesEvent"

TYPED_EVENT_COLUMNS = [
    "event_id", "event_type", "repo_id", "repo_name", "actor_id", "actor_login", "event_created_at",
    "push_ref", "push_size", "push_distinct_size", "push_head", "push_before", "push_commits_array",
    "push_commits_count", "push_commits_sha", "push_commits_author_email", "push_commits_author_name",
    "push_commits_message", "push_commits_distinct", "pr_number", "pr_action", "pr_title",
    "pr_user_login", "pr_merged", "issue_number", "issue_action", "issue_title", "issue_user_login",
    "issue_labels",
]

# The 20 extracted values that identify one push delivery; rows equal in all of
# them are repeated deliveries and collapse into one push row.
PUSH_IDENTITY = [
    "event_id", "event_type", "push_is_public_event", "push_event_created_at", "push_user_id",
    "push_user_login", "push_user_display_login", "push_user_avatar_url", "push_repo_id",
    "push_repo_owner", "push_repo_name", "push_id", "push_repository_id", "push_git_reference",
    "push_branch_name", "push_head_commit_sha", "push_before_commit_sha", "push_total_commits",
    "push_distinct_commits", "push_commits_array",
]

PUSH_EVENT_COLUMNS = PUSH_IDENTITY + ["number_of_commits", "parsed_commits"]

PUSH_COMMIT_COLUMNS = [
    "event_id", "push_event_created_at", "push_user_login", "push_repo_owner", "push_repo_name",
    "commit_sha", "author_name", "author_email", "commit_message", "commit_url",
    "is_distinct_commit", "push_branch_name", "push_id",
]

FORK_EVENT_COLUMNS = [
    "event_id", "event_type", "fork_is_public_event", "fork_event_created_at", "fork_user_id",
    "fork_user_login", "fork_user_display_login", "fork_repo_id", "fork_original_repo",
    "fork_repo_owner", "fork_repo_name", "fork_forkee_id", "forked_repo", "forked_repo_owner",
    "forked_repo_name",
]

MERGED_EVENT_COLUMNS = [
    "event_id", "event_created_at", "user_login", "repo_name", "branch_name", "activity_type",
    "metric_value",
]


def documents(bronze: DataFrame) -> DataFrame:
    """Bronze rows with the parsed document ``doc`` (null unless a JSON object) and ``has_id``.

    Rows of ``parsed_events`` have both already and are returned as they are.
    """
    if {"doc", "has_id"} <= set(bronze.columns):
        return bronze
    return with_document(bronze).withColumn("has_id", _has_id_key(F.col("event_data"), F.col("doc")))


def parsed_events(bronze: DataFrame) -> DataFrame:
    """Every document's fields without its text, to store for jobs that build several models.

    All functions here take these rows in place of bronze. Read back from
    Parquet, a model then loads only the fields it uses, and no text is parsed again.
    """
    return documents(bronze).select("doc", "has_id")


def _has_id_key(text, doc):
    """The document has an ``id`` key; a JSON null id counts as present.

    The string leaf cannot tell a null id from a missing one, so only rows whose
    id text is null are re-parsed to look at the key itself.
    """
    raw_id = F.try_variant_get(F.try_parse_json(text), "$.id", "variant")
    return F.when(doc["id"].isNotNull(), F.lit(True)).otherwise(raw_id.isNotNull())


def typed_events(bronze: DataFrame) -> DataFrame:
    """One wide typed row per bronze row; type-specific fields are null for other types."""
    d = F.col("doc")
    p = d["payload"]
    t = d["type"]

    def only(kind, value):
        return F.when(t == kind, value)

    return documents(bronze).select(
        d["id"].alias("event_id"),
        t.alias("event_type"),
        d["repo"]["id"].alias("repo_id"),
        d["repo"]["name"].alias("repo_name"),
        d["actor"]["id"].alias("actor_id"),
        d["actor"]["login"].alias("actor_login"),
        d["created_at"].alias("event_created_at"),
        only(PUSH, p["ref"]).alias("push_ref"),
        only(PUSH, as_long(p["size"])).alias("push_size"),
        only(PUSH, as_long(p["distinct_size"])).alias("push_distinct_size"),
        only(PUSH, p["head"]).alias("push_head"),
        only(PUSH, p["before"]).alias("push_before"),
        only(PUSH, json_text(p["commits"])).alias("push_commits_array"),
        only(PUSH, array_length(p["commits"])).alias("push_commits_count"),
        only(PUSH, p["commits_sha"]).alias("push_commits_sha"),
        only(PUSH, p["commits_author_email"]).alias("push_commits_author_email"),
        only(PUSH, p["commits_author_name"]).alias("push_commits_author_name"),
        only(PUSH, p["commits_message"]).alias("push_commits_message"),
        only(PUSH, p["commits_distinct"]).alias("push_commits_distinct"),
        only(PULL_REQUEST, as_long(p["number"])).alias("pr_number"),
        only(PULL_REQUEST, p["action"]).alias("pr_action"),
        only(PULL_REQUEST, p["pull_request_title"]).alias("pr_title"),
        only(PULL_REQUEST, p["pull_request_user_login"]).alias("pr_user_login"),
        only(PULL_REQUEST, p["pull_request_merged"]).alias("pr_merged"),
        only(ISSUES, as_long(p["number"])).alias("issue_number"),
        only(ISSUES, p["action"]).alias("issue_action"),
        only(ISSUES, p["issue_title"]).alias("issue_title"),
        only(ISSUES, p["issue_user_login"]).alias("issue_user_login"),
        only(ISSUES, json_text(p["issue_labels"])).alias("issue_labels"),
    )


def push_deliveries(bronze: DataFrame) -> DataFrame:
    """Typed push rows before repeated deliveries are collapsed (the 20 identity columns)."""
    d = F.col("doc")
    p = d["payload"]
    a = d["actor"]
    repo_name = d["repo"]["name"]
    commits = p["commits"]
    docs = documents(bronze)
    pushes = docs.where(
        (d["type"] == PUSH)
        & is_json_array(commits)
        & (F.json_array_length(commits) > 0)
        & F.col("has_id")
    )
    return pushes.select(
        d["id"].alias("event_id"),
        d["type"].alias("event_type"),
        d["public"].alias("push_is_public_event"),
        as_wallclock(d["created_at"]).alias("push_event_created_at"),
        as_long(a["id"]).alias("push_user_id"),
        a["login"].alias("push_user_login"),
        a["display_login"].alias("push_user_display_login"),
        a["avatar_url"].alias("push_user_avatar_url"),
        as_long(d["repo"]["id"]).alias("push_repo_id"),
        split_part(repo_name, 1).alias("push_repo_owner"),
        split_part(repo_name, 2).alias("push_repo_name"),
        as_long(p["push_id"]).alias("push_id"),
        as_long(p["repository_id"]).alias("push_repository_id"),
        p["ref"].alias("push_git_reference"),
        F.regexp_replace(p["ref"], "refs/heads/", "").alias("push_branch_name"),
        p["head"].alias("push_head_commit_sha"),
        p["before"].alias("push_before_commit_sha"),
        as_long(p["size"]).alias("push_total_commits"),
        as_long(p["distinct_size"]).alias("push_distinct_commits"),
        json_text(commits).alias("push_commits_array"),
    )


def _commit_struct(c):
    return F.struct(
        c["sha"].alias("sha"),
        c["message"].alias("message"),
        c["author"]["name"].alias("author_name"),
        c["author"]["email"].alias("author_email"),
        c["distinct"].alias("distinct"),
        c["url"].alias("url"),
    )


def push_events(bronze: DataFrame) -> DataFrame:
    """Typed pushes with owner, name and branch; repeated deliveries collapsed.

    m identical deliveries become one row whose ``parsed_commits`` lists every
    commit m times, in array order. The repeat is produced per push with
    ``array_repeat`` after grouping, instead of flattening every delivery to
    commit rows and regrouping them, which would move each commit m times
    through the shuffle.
    """
    return push_events_from_deliveries(push_deliveries(bronze))


def push_events_from_deliveries(deliveries: DataFrame) -> DataFrame:
    """Collapse typed push deliveries equal in all identity values into push rows."""
    return with_parsed_commits(collapsed_deliveries(deliveries))


def collapsed_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row for deliveries equal in all identity values, with their number ``_copies``.

    Commit arrays are compared by a digest, so that their text is shuffled and stored once.
    """
    plain = [c for c in PUSH_IDENTITY if c != "push_commits_array"]
    digest = F.unhex(F.sha2(json_key(F.col("push_commits_array")), 256))
    return deliveries.groupBy(*plain, digest.alias("_commits_digest")).agg(
        F.count(F.lit(1)).cast("int").alias("_copies"), F.min("push_commits_array").alias("push_commits_array")
    )


def with_parsed_commits(collapsed: DataFrame) -> DataFrame:
    """Push rows with their number of commits and the commits themselves, repeated for each copy."""
    commits = parse_commits(F.col("push_commits_array"))
    parsed = F.flatten(F.transform(commits, lambda c: F.array_repeat(_commit_struct(c), F.col("_copies"))))
    return collapsed.select(
        *PUSH_IDENTITY,
        array_length(F.col("push_commits_array")).alias("number_of_commits"),
        parsed.alias("parsed_commits"),
    )


def push_commits(pushes: DataFrame) -> DataFrame:
    """One row per element of each push's delivered commit array."""
    exploded = pushes.select(
        "event_id", "push_event_created_at", "push_user_login", "push_repo_owner", "push_repo_name",
        "push_branch_name", "push_id",
        F.explode(parse_commits(F.col("push_commits_array"))).alias("c"),
    )
    c = F.col("c")
    return exploded.select(
        "event_id", "push_event_created_at", "push_user_login", "push_repo_owner", "push_repo_name",
        c["sha"].alias("commit_sha"),
        c["author"]["name"].alias("author_name"),
        c["author"]["email"].alias("author_email"),
        c["message"].alias("commit_message"),
        c["url"].alias("commit_url"),
        c["distinct"].alias("is_distinct_commit"),
        "push_branch_name", "push_id",
    )


def push_commit_positions(pushes: DataFrame) -> DataFrame:
    """Each push's commits with their 0-based position in the delivered array."""
    exploded = pushes.select(
        "event_id", "push_id",
        F.posexplode(parse_commits(F.col("push_commits_array"))).alias("position", "c"),
    )
    return exploded.select(
        "event_id", "push_id", F.col("position").cast("bigint").alias("position"),
        F.col("c")["sha"].alias("commit_sha"),
    )


def fork_events(bronze: DataFrame) -> DataFrame:
    """Typed forks: the source repository and the newly created copy; no deduplication."""
    d = F.col("doc")
    a = d["actor"]
    forkee = d["payload"]["forkee"]
    source = d["repo"]["name"]
    copy = forkee["full_name"]
    forks = documents(bronze).where((d["type"] == FORK) & F.col("has_id"))
    return forks.select(
        d["id"].alias("event_id"),
        d["type"].alias("event_type"),
        d["public"].alias("fork_is_public_event"),
        as_wallclock(d["created_at"]).alias("fork_event_created_at"),
        as_long(a["id"]).alias("fork_user_id"),
        a["login"].alias("fork_user_login"),
        a["display_login"].alias("fork_user_display_login"),
        as_long(d["repo"]["id"]).alias("fork_repo_id"),
        source.alias("fork_original_repo"),
        split_part(source, 1).alias("fork_repo_owner"),
        split_part(source, 2).alias("fork_repo_name"),
        as_long(forkee["id"]).alias("fork_forkee_id"),
        copy.alias("forked_repo"),
        split_part(copy, 1).alias("forked_repo_owner"),
        split_part(copy, 2).alias("forked_repo_name"),
    )


def commit_shas(commits_text):
    """Non-null SHAs of a commit array text, in order."""
    return F.filter(F.transform(parse_commits(commits_text), lambda c: c["sha"]), lambda s: s.isNotNull())


def merged_events(pushes: DataFrame, forks: DataFrame, with_owner: bool = False) -> DataFrame:
    """One activity feed of pushes and forks keyed by the short repository name.

    A push row's metric is its number of distinct commit SHAs over all push
    rows sharing its feed key. The distinct count's partial aggregation keeps
    only distinct (key, SHA) pairs, so however many deliveries share a key,
    no group holds more than its distinct SHAs.
    With ``with_owner`` the feed also carries the owner and groups on it.
    """
    push_key = ["event_id", "push_event_created_at", "push_user_login", "push_repo_name", "push_branch_name"]
    if with_owner:
        push_key.append("push_repo_owner")
    push_part = (
        pushes.where(
            F.col("event_id").isNotNull()
            & F.col("push_event_created_at").isNotNull()
            & F.col("push_user_login").isNotNull()
        )
        .select(*push_key, F.explode_outer(commit_shas(F.col("push_commits_array"))).alias("_sha"))
        .groupBy(*push_key)
        .agg(F.count_distinct("_sha").cast("bigint").alias("metric_value"))
        .select(
            "event_id",
            F.col("push_event_created_at").alias("event_created_at"),
            F.col("push_user_login").alias("user_login"),
            F.col("push_repo_name").alias("repo_name"),
            F.col("push_branch_name").alias("branch_name"),
            F.lit("Push").alias("activity_type"),
            "metric_value",
            *([F.col("push_repo_owner").alias("repo_owner")] if with_owner else []),
        )
    )
    fork_part = forks.where(
        F.col("event_id").isNotNull()
        & F.col("fork_event_created_at").isNotNull()
        & F.col("fork_user_login").isNotNull()
    ).select(
        "event_id",
        F.col("fork_event_created_at").alias("event_created_at"),
        F.col("fork_user_login").alias("user_login"),
        F.col("fork_repo_name").alias("repo_name"),
        F.lit(None).cast("string").alias("branch_name"),
        F.lit("Fork").alias("activity_type"),
        F.lit(1).cast("bigint").alias("metric_value"),
        *([F.col("fork_repo_owner").alias("repo_owner")] if with_owner else []),
    )
    return push_part.unionByName(fork_part)


def activity_feed(bronze: DataFrame, with_owner: bool = False) -> DataFrame:
    """Push and fork activity rows from a single parse of bronze, ungrouped.

    Yields, for every push delivery and every fork row that ``merged_events``
    would include, its (event_id, event_created_at, user_login, repo_name,
    activity_type) and, with ``with_owner``, the owner. Repeated deliveries
    stay repeated, so this feed suits distinct counts (daily activity and its
    variants) but not ``metric_value``. Pushes and forks come from one scan and
    one parse instead of one each.
    """
    d = F.col("doc")
    t = d["type"]
    commits = d["payload"]["commits"]
    repo_name = d["repo"]["name"]
    is_push = (t == PUSH) & is_json_array(commits) & (F.json_array_length(commits) > 0)
    rows = documents(bronze).where(
        (is_push | (t == FORK)) & F.col("has_id")
    ).select(
        d["id"].alias("event_id"),
        as_wallclock(d["created_at"]).alias("event_created_at"),
        d["actor"]["login"].alias("user_login"),
        split_part(repo_name, 2).alias("repo_name"),
        F.when(t == PUSH, F.lit("Push")).otherwise(F.lit("Fork")).alias("activity_type"),
        *([split_part(repo_name, 1).alias("repo_owner")] if with_owner else []),
    )
    return rows.where(
        F.col("event_id").isNotNull() & F.col("event_created_at").isNotNull() & F.col("user_login").isNotNull()
    )
