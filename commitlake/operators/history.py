"""How branches, contributors, pull requests and repository names develop over time.

Only events at plausible times count: from 2010 to the report's ``as_of``, both
included. Repeated deliveries and the order of arrival change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlake.functions.documents import as_long, as_wallclock
from commitlake.functions.expressions import as_of_literal, team_key, week_start
from commitlake.operators.quality import EARLIEST_PLAUSIBLE
from commitlake.operators.silver import PULL_REQUEST, commit_shas, documents

STALE_DAYS = 14
RETENTION_WEEKS = 4
REPOSITORY_NAME = r"\A[^/]+/[^/]+\z"


def is_plausible(time: Column, as_of) -> Column:
    return time.between(F.lit(EARLIEST_PLAUSIBLE).cast("timestamp_ntz"), as_of_literal(as_of))


def branch_lifetimes(deliveries: DataFrame, as_of=None) -> DataFrame:
    """First and last push, pushes and distinct commits per repository id and branch.

    A branch without a push in the 14 days before ``as_of`` is stale. The owner
    and name are those of its newest push that has both, so a renamed repository
    keeps one row per branch.
    """
    time, owner, name = (F.col(c) for c in ("push_event_created_at", "push_repo_owner", "push_repo_name"))
    rows = deliveries.where(F.col("push_repo_id").isNotNull() & F.startswith("push_git_reference", F.lit("refs/heads/")) & is_plausible(time, as_of))
    age = F.timestamp_diff("MICROSECOND", time, as_of_literal(as_of))
    shas = F.array_distinct(commit_shas(F.col("push_commits_array")))
    commits = rows.select("push_repo_id", "push_branch_name", time, "event_id", F.when(owner.isNotNull() & name.isNotNull(), F.struct(age.alias("age"), owner, name)).alias("named"), F.explode_outer(shas).alias("sha"))
    return (
        commits.groupBy(F.col("push_repo_id").alias("repo_id"), F.col("push_branch_name").alias("branch_name"))
        .agg(
            F.min("named").alias("named"),
            F.min(time).alias("first_push_at"),
            F.max(time).alias("last_push_at"),
            F.count_distinct("event_id").alias("pushes"),
            F.count_distinct("sha").alias("distinct_commits"),
        )
        .select(
            "repo_id", "branch_name", F.col("named.push_repo_owner").alias("repo_owner"), F.col("named.push_repo_name").alias("repo_name"),
            "first_push_at", "last_push_at", "pushes", "distinct_commits",
            (F.col("last_push_at") < as_of_literal(as_of) - F.expr(f"INTERVAL {STALE_DAYS} DAYS")).alias("is_stale"),
        )
    )


def contributor_retention(deliveries: DataFrame, as_of=None) -> DataFrame:
    """Of each team's pushers in a week, how many push to it again in the next four weeks.

    Pushes are first reduced to one row per team, week and user. A user's next
    active week then tells whether they came back, so no window holds more rows
    than a user has weeks.
    """
    time = F.col("push_event_created_at")
    rows = deliveries.where(F.col("push_user_id").isNotNull() & F.col("push_repo_owner").isNotNull() & is_plausible(time, as_of))
    active = rows.select(team_key(F.col("push_repo_owner")).alias("team_key"), week_start(time).cast("date").alias("week"), F.col("push_user_id").alias("user_id")).distinct()
    following = F.lead("week").over(Window.partitionBy("team_key", "user_id").orderBy("week"))
    returned = following <= F.date_add("week", 7 * RETENTION_WEEKS)
    counts = active.withColumn("returned", returned).groupBy("team_key", "week").agg(F.count("*").alias("pushers"), F.count_if("returned").alias("retained"))
    ended = F.date_add("week", 7 * (RETENTION_WEEKS + 1)).cast("timestamp_ntz") <= as_of_literal(as_of)
    return counts.select("team_key", "week", "pushers", "retained", (F.col("retained") / F.col("pushers")).alias("retention_rate"), ended.alias("is_complete"))


def pull_request_lead_time(bronze: DataFrame, as_of=None) -> DataFrame:
    """Time from a pull request's first opening to the first merge after it; null if not merged."""
    doc = F.col("doc")
    payload = doc["payload"]
    events = documents(bronze).where(doc["type"] == PULL_REQUEST).select(
        as_long(doc["repo"]["id"]).alias("repo_id"),
        as_long(payload["number"]).alias("pr_number"),
        as_wallclock(doc["created_at"]).alias("time"),
        (payload["action"] == "opened").alias("opens"),
        ((payload["action"] == "closed") & payload["pull_request"]["merged"]).alias("merges"),
    )
    known = events.where(F.col("repo_id").isNotNull() & F.col("pr_number").isNotNull() & is_plausible(F.col("time"), as_of))
    # a pull request's distinct merge times are few, however often they are delivered
    found = known.groupBy("repo_id", "pr_number").agg(
        F.min(F.when(F.col("opens"), F.col("time"))).alias("opened_at"), F.collect_set(F.when(F.col("merges"), F.col("time"))).alias("merges")
    )
    timed = found.where("opened_at is not null").withColumn("merged_at", F.array_min(F.filter("merges", lambda t: t >= F.col("opened_at"))))
    hours = F.timestamp_diff("MICROSECOND", F.col("opened_at"), F.col("merged_at")) / F.lit(3_600_000_000.0)
    return timed.select("repo_id", "pr_number", "opened_at", "merged_at", hours.alias("hours_to_merge"))


def repository_name_history(bronze: DataFrame, as_of=None) -> DataFrame:
    """Every name a repository has carried, from its first sighting to that of the next name.

    Runs of one name are joined within each day first. What is left of a busy
    repository, a row for each day and rename, is joined over its whole history.
    """
    doc = F.col("doc")
    events = documents(bronze).select(as_long(doc["repo"]["id"]).alias("repo_id"), doc["repo"]["name"].alias("full_name"), as_wallclock(doc["created_at"]).alias("valid_from"))
    named = events.where(F.col("repo_id").isNotNull() & F.col("full_name").rlike(REPOSITORY_NAME) & is_plausible(F.col("valid_from"), as_of))
    seen = named.groupBy("repo_id", "valid_from").agg(F.min("full_name").alias("full_name"))

    def changes(rows: DataFrame, *keys) -> DataFrame:
        before = F.lag("full_name").over(Window.partitionBy(*keys).orderBy("valid_from"))
        return rows.withColumn("before", before).where("before is distinct from full_name").drop("before")

    names = changes(changes(seen, "repo_id", F.to_date("valid_from")), "repo_id")
    until = F.lead("valid_from").over(Window.partitionBy("repo_id").orderBy("valid_from"))
    return names.select("repo_id", "full_name", "valid_from", until.alias("valid_to"))
