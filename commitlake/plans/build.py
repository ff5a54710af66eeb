"""Building every model from bronze in dependency order, and the scheduled
incremental run of the contributions table.

Order: typed, push and fork events (views) -> push commits, merged events,
repository dimension, user contributions, quality metrics (tables) -> repo
health, daily activity (tables) -> team performance (table).

The named views read bronze. The tables do not read the views: parsed documents
and collapsed pushes are stored once in the shared folder, so the JSON is parsed
once and a lost executor's work is read back from storage. Gold tables are built
from these and from the stored silver tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.operators import gold, incremental, silver
from commitlake.plans.storage import TableStore, quoted
from commitlake.plans.views import register_event_views
from commitlake.sources.tables import store_once

VIEWS = ["typed_events", "push_events", "fork_events"]
TABLES = [
    "push_commits", "merged_events", "repo_dimension", "daily_activity", "user_contributions",
    "repo_health", "team_performance", "quality_metrics",
]


def build_models(
    spark: SparkSession,
    bronze: DataFrame,
    store: TableStore,
    as_of,
    contributions: Callable[[DataFrame], DataFrame] | None = None,
    bronze_name: str | None = None,
) -> dict[str, DataFrame]:
    """Build all models; returns name -> stored relation.

    Given ``bronze_name``, the table or folder of ``bronze`` as SQL names it, the
    views show what it holds when they are read. Otherwise they show ``bronze``.
    ``bronze`` may also be stored rows of ``silver.parsed_events``.
    ``contributions``, given the push events, replaces the full
    user_contributions build (the incremental run passes its refresh).
    """
    if bronze_name is not None:
        register_event_views(spark, bronze_name, store.database)
    else:
        silver.typed_events(bronze).createOrReplaceTempView("typed_events")
        silver.push_events(bronze).createOrReplaceTempView("push_events")
        silver.fork_events(bronze).createOrReplaceTempView("fork_events")

    events = bronze if "doc" in bronze.columns else store_once(silver.parsed_events(bronze), "parsed-events")
    pushes = silver.with_parsed_commits(store_once(silver.collapsed_deliveries(silver.push_deliveries(events)), "pushes"))
    forks = silver.fork_events(events)
    out: dict[str, DataFrame] = {"typed_events": silver.typed_events(events), "push_events": pushes, "fork_events": forks}
    out["push_commits"] = store.replace("push_commits", silver.push_commits(pushes))
    out["merged_events"] = store.replace("merged_events", silver.merged_events(pushes, forks))
    out["repo_dimension"] = store.replace("repo_dimension", gold.repo_dimension(pushes, forks, as_of))
    built = gold.user_contributions(pushes, as_of) if contributions is None else contributions(pushes)
    out["user_contributions"] = store.replace("user_contributions", built)
    out["quality_metrics"] = store.replace("quality_metrics", gold.quality_metrics(pushes, as_of, ordered=False))
    out["repo_health"] = store.replace("repo_health", gold.repo_health(out["push_commits"]))
    out["daily_activity"] = store.replace(
        "daily_activity", gold.daily_activity(out["merged_events"], as_of, ordered=False)
    )
    teams = gold.team_dimension(out["repo_dimension"], forks)
    weekly = gold.team_weekly_activity(out["daily_activity"], out["repo_dimension"])
    performance = gold.team_performance(
        teams, weekly, gold.team_fork_counts(forks), gold.team_push_cadence(pushes)
    )
    out["team_performance"] = store.replace("team_performance", performance)
    return out


def row_counts(spark: SparkSession, relations: dict[str, DataFrame]) -> DataFrame:
    """(relation, row_count) for the given relations, counted on the executors."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("relation"), "row_count")
             for name, df in relations.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def build_database(spark: SparkSession, bronze_table: str, database: str, root: str, as_of) -> None:
    """Build all models from the table ``bronze_table`` into ``database``, made if missing.

    Tables are stored under ``root``. The views read the bronze table by its name,
    so rows appended to it show at once; tables stay as built.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    bronze = quoted(bronze_table)
    build_models(spark, spark.table(bronze), TableStore(spark, root, database), as_of, bronze_name=bronze)


def database_counts(spark: SparkSession, database: str) -> DataFrame:
    """(relation, kind, row_count) of all models in ``database``, read by name."""
    counts = row_counts(spark, {name: spark.table(quoted(f"{database}.{name}")) for name in VIEWS + TABLES})
    kind = F.when(F.col("relation").isin(VIEWS), "view").otherwise("table")
    return counts.select("relation", kind.alias("kind"), "row_count")


def full_build(spark: SparkSession, bronze: DataFrame, store: TableStore, as_of, bronze_name: str | None = None) -> DataFrame:
    """Rebuild every model in full and report stored row counts per relation."""
    relations = build_models(spark, bronze, store, as_of, bronze_name=bronze_name)
    counts = row_counts(spark, {n: relations[n] for n in VIEWS + TABLES})
    return spark.createDataFrame(counts.collect(), counts.schema)


def incremental_build(
    spark: SparkSession, bronze: DataFrame, store: TableStore, as_of, target: DataFrame | None, bronze_name: str | None = None
) -> DataFrame:
    """Scheduled run: other models in full, contributions by lookback refresh.

    With no stored target the contributions table is built in full. The
    refreshed table is written as a new snapshot, never over its input.
    """
    refresh = None if target is None else (lambda pushes: incremental.incremental_refresh(pushes, target, as_of))
    relations = build_models(spark, bronze, store, as_of, contributions=refresh, bronze_name=bronze_name)
    return relations["user_contributions"]
