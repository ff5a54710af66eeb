"""Data-quality checks over bronze, silver and gold relations.

Each check returns its violations as a DataFrame (empty means pass) or, for
the per-column checks, one row per declared column with a failure count and a
status. ``test_suite`` evaluates every declared check in one Spark job.

Declarations mirror the project's schema files: which columns must be filled,
unique, within a list of values or positive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.functions.documents import as_wallclock, with_document
from commitlake.functions.expressions import as_of_literal

# Columns declared not-null, per relation.
NOT_NULL = {
    "raw_events": ["event_data", "event_time"],
    "typed_events": ["event_id", "event_type", "repo_id", "repo_name", "actor_id", "actor_login", "event_created_at"],
    "push_events": [
        "event_id", "push_id", "number_of_commits", "push_is_public_event", "push_event_created_at",
        "push_user_id", "push_user_login", "push_repo_id", "push_repo_owner", "push_repo_name",
        "push_repository_id", "push_git_reference", "push_head_commit_sha", "push_total_commits",
        "push_distinct_commits",
    ],
    "push_commits": ["commit_sha"],
    "repo_dimension": ["repo_id", "repo_name", "repo_owner", "total_events"],
    "daily_activity": ["activity_date", "repo_name", "total_events", "push_events", "fork_events", "active_users"],
    "user_contributions": [
        "user_id", "user_login", "total_contributions", "repos_contributed_to",
        "first_contribution_date", "last_contribution_date", "updated_at",
    ],
    "team_performance": ["team_name", "total_commits", "active_repos"],
    "quality_metrics": [
        "metric_date", "total_events", "error_rate", "unique_users", "unique_repositories",
        "avg_commits_per_push", "quality_rating",
    ],
}

# Columns declared unique (nulls ignored).
UNIQUE = [
    ("typed_events", "event_id"),
    ("push_events", "event_id"),
    ("repo_dimension", "repo_id"),
    ("user_contributions", "user_id"),
    ("quality_metrics", "metric_date"),
]

# Accepted value lists, exact and case-sensitive; nulls pass.
ACCEPTED_VALUES = [
    ("typed_events", "event_type", ["PushEvent", "PullRequestEvent", "IssuesEvent", "WatchEvent"]),
    ("push_events", "event_type", ["PushEvent"]),
    ("push_events", "push_branch_name", ["main", "master", "dev"]),
    ("quality_metrics", "quality_rating", ["Excellent", "Good", "Fair", "Poor"]),
]

# Metrics declared positive (> 0); nulls pass.
POSITIVE = [
    ("daily_activity", "total_events"),
    ("daily_activity", "active_users"),
    ("team_performance", "total_commits"),
    ("team_performance", "active_repos"),
    ("quality_metrics", "total_events"),
]

# Columns the models join on: child relation and column, parent relation and column.
RELATIONSHIPS = [
    ("push_events", "push_repo_id", "repo_dimension", "repo_id"),
    ("daily_activity", "repo_name", "repo_dimension", "repo_name"),
    ("fork_events", "fork_original_repo", "repo_dimension", "repo_name"),
    ("team_weekly_activity", "team_key", "team_dimension", "team_key"),
    ("team_fork_counts", "team_key", "team_dimension", "team_key"),
    ("team_push_cadence", "team_key", "team_dimension", "team_key"),
]

PUSH_RULES = ["missing_required", "time_out_of_range", "missing_repo_name", "commit_count_mismatch"]
EARLIEST_PLAUSIBLE = "2010-01-01 00:00:00"

COMPOSITE_KEY_NAME = "activity_date||repo_name"


def _status(failures):
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def _per_column_counts(df: DataFrame, relation: str, counts: dict) -> DataFrame:
    """One aggregation pass over ``df``; unpivoted to (relation, column_name, failures, status)."""
    names = list(counts)
    agg = df.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(f"c{i}") for i, c in enumerate(counts.values())])
    stacked = agg.select(
        F.inline(
            F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"c{i}").alias("failures")) for i, n in enumerate(names)])
        )
    )
    return stacked.select(F.lit(relation).alias("relation"), "column_name", "failures", _status(F.col("failures")).alias("status"))


def not_null_counts(relations: dict[str, DataFrame], declared=NOT_NULL) -> DataFrame:
    """Null rows per declared column; one row per column even when it passes."""
    parts = [
        _per_column_counts(relations[rel], rel, {c: F.count_if(F.col(c).isNull()) for c in cols})
        for rel, cols in declared.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _as_text(df: DataFrame, column: str):
    """A value as text: numbers in plain decimal, timestamps as yyyy-MM-dd HH:mm:ss."""
    dtype = df.schema[column].dataType.typeName()
    c = F.col(column)
    if dtype in ("timestamp", "timestamp_ntz"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def duplicate_values(relations: dict[str, DataFrame], declared=UNIQUE) -> DataFrame:
    """Values occurring in two or more rows of a column declared unique."""
    parts = []
    for rel, column in declared:
        df = relations[rel]
        parts.append(
            df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("_v"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(
                F.lit(rel).alias("relation"),
                F.lit(column).alias("column_name"),
                _as_text(df.select(F.col(column).alias("_v")), "_v").alias("value"),
                F.col("occurrences").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def orphan_counts(relations: dict[str, DataFrame], declared=RELATIONSHIPS) -> DataFrame:
    """Per link, the child rows with a value and those whose value no parent row has.

    Children are counted by value before the join, so a value that many rows
    share costs one row of it.
    """
    parts = []
    for child, column, parent, parent_column in declared:
        values = relations[child].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
        parents = relations[parent].select(F.col(parent_column).alias("value"), F.lit(True).alias("found")).distinct()
        counts = values.join(parents, "value", "left").agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("checked_rows"), F.coalesce(F.sum(F.when(F.col("found").isNull(), F.col("rows"))), F.lit(0)).alias("orphan_rows")
        )
        link = {"child_relation": child, "child_column": column, "parent_relation": parent, "parent_column": parent_column}
        parts.append(counts.select(*[F.lit(v).alias(k) for k, v in link.items()], "checked_rows", "orphan_rows", _status(F.col("orphan_rows")).alias("status")))
    return reduce(DataFrame.unionByName, parts)


def composite_key_duplicates(daily: DataFrame) -> DataFrame:
    """Daily activity keys (date text directly followed by name) occurring twice or more."""
    key = F.concat(F.date_format("activity_date", "yyyy-MM-dd"), F.col("repo_name"))
    return (
        daily.select(key.alias("key_value"))
        .where(F.col("key_value").isNotNull())
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def unaccepted_values(relations: dict[str, DataFrame], declared=ACCEPTED_VALUES) -> DataFrame:
    """Non-null values outside their declared list, with the rows holding each."""
    parts = []
    for rel, column, allowed in declared:
        df = relations[rel]
        parts.append(
            df.where(F.col(column).isNotNull() & ~F.col(column).isin(allowed))
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
            .select(F.lit(rel).alias("relation"), F.lit(column).alias("column_name"), "value", "occurrences")
        )
    return reduce(DataFrame.unionByName, parts)


def non_positive_counts(relations: dict[str, DataFrame], declared=POSITIVE) -> DataFrame:
    """Rows whose declared positive metric is zero or negative, per column."""
    by_rel: dict[str, dict] = {}
    for rel, column in declared:
        by_rel.setdefault(rel, {})[column] = F.count_if(F.col(column) <= 0)
    parts = [_per_column_counts(relations[rel], rel, counts) for rel, counts in by_rel.items()]
    return reduce(DataFrame.unionByName, parts)


def unreadable_timestamps(typed: DataFrame) -> DataFrame:
    """Typed events whose creation time is present but not a readable timestamp."""
    created = F.col("event_created_at")
    return typed.where(created.isNotNull() & as_wallclock(created).isNull()).select("event_id", "event_created_at")


def push_rule_violations(pushes: DataFrame, as_of) -> DataFrame:
    """One row per push and business rule it breaks."""
    ts = F.col("push_event_created_at")
    rules = {
        "missing_required": (
            F.col("event_id").isNull() | F.col("event_type").isNull() | ts.isNull()
            | F.col("push_user_id").isNull() | F.col("push_repo_id").isNull()
        ),
        "time_out_of_range": (ts < F.lit(EARLIEST_PLAUSIBLE).cast("timestamp_ntz")) | (ts > as_of_literal(as_of)),
        "missing_repo_name": (
            F.col("push_repo_owner").isNull() | (F.col("push_repo_owner") == "")
            | F.col("push_repo_name").isNull() | (F.col("push_repo_name") == "")
        ),
        "commit_count_mismatch": (
            (F.col("push_total_commits") < 0)
            | ((F.col("push_total_commits") > 0) & F.col("parsed_commits").isNull())
        ),
    }
    # Evaluate all rules in one pass, then fan out one row per broken rule.
    flagged = pushes.select(
        "event_id", "event_type", "push_event_created_at", "push_user_id", "push_repo_id",
        F.filter(
            F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]),
            lambda r: r.isNotNull(),
        ).alias("_rules"),
    )
    return flagged.select(
        F.explode("_rules").alias("rule"),
        "event_id", "event_type", "push_event_created_at", "push_user_id", "push_repo_id",
    )


def bronze_row_problems(bronze: DataFrame) -> DataFrame:
    """Bronze rows whose document is not a JSON object, or whose recording time is missing."""
    docs = with_document(bronze.select("event_data", "event_time"))
    problems = F.filter(
        F.array(
            F.when(~F.col("is_object"), F.lit("unparsable")),
            F.when(F.col("event_time").isNull(), F.lit("no_event_time")),
        ),
        lambda p: p.isNotNull(),
    )
    return docs.select(F.explode(problems).alias("problem"), "event_data", "event_time")


def test_suite(relations: dict[str, DataFrame], as_of) -> DataFrame:
    """Every declared check with its failure count and status, in one result.

    relation, check_name, column_name, failures, status; passing checks included.
    """
    def shaped(df, check_name):
        return df.select(
            "relation", F.lit(check_name).alias("check_name"), "column_name",
            F.col("failures").cast("bigint").alias("failures"),
        )

    not_null = shaped(not_null_counts(relations), "not_null")

    dup = duplicate_values(relations)
    unique = _count_groups(dup, UNIQUE, "unique")

    composite = composite_key_duplicates(relations["daily_activity"]).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("daily_activity").alias("relation"), F.lit(COMPOSITE_KEY_NAME).alias("column_name"), "failures"
    )
    composite = shaped(composite, "unique_combination")

    bad_values = unaccepted_values(relations)
    accepted = _count_groups(bad_values, [(r, c) for r, c, _ in ACCEPTED_VALUES], "accepted_values")

    positive = shaped(non_positive_counts(relations), "positive_value")

    event_time = F.col("event_time")
    is_ts = relations["raw_events"].agg(
        F.count_if(event_time.isNotNull() & event_time.cast("string").try_cast("timestamp_ntz").isNull()).alias("failures")
    ).select(F.lit("raw_events").alias("relation"), F.lit("event_time").alias("column_name"), "failures")
    is_ts = shaped(is_ts, "is_timestamp")

    violations = push_rule_violations(relations["push_events"], as_of)
    rule_counts = violations.groupBy("rule").agg(F.count(F.lit(1)).alias("n"))
    all_rules = relations["push_events"].sparkSession.createDataFrame([(r,) for r in PUSH_RULES], "rule string")
    rules = all_rules.join(rule_counts, "rule", "left").select(
        F.lit("push_events").alias("relation"),
        F.concat(F.lit("push_rule:"), F.col("rule")).alias("check_name"),
        F.lit("*").alias("column_name"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("failures"),
    )

    combined = reduce(DataFrame.unionByName, [not_null, unique, composite, accepted, positive, is_ts, rules])
    return combined.withColumn("status", _status(F.col("failures")))


def _count_groups(violations: DataFrame, declared, check_name: str) -> DataFrame:
    """Distinct offending values per declared (relation, column), zero when none."""
    spark = violations.sparkSession
    listed = spark.createDataFrame([(r, c) for r, c in declared], "relation string, column_name string")
    counts = violations.groupBy("relation", "column_name").agg(F.count(F.lit(1)).alias("n"))
    return listed.join(counts, ["relation", "column_name"], "left").select(
        "relation", F.lit(check_name).alias("check_name"), "column_name",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("failures"),
    )
