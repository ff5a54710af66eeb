"""Refreshing a date-partitioned daily activity table as new bronze lands.

Daily activity counts only depend on the distinct (date, short name, event,
type, login) tuples of the merged feed, and every bronze document determines
its own tuple. So a fact table of those tuples, partitioned by date, is kept
beside the result: new documents are parsed once and appended as facts, and
only the dates they touch are recomputed, reading only those fact partitions
(the touched dates, at most one per day of history, become a partition filter)
and rewriting only those result partitions (dynamic partition overwrite).
Every other partition keeps its files. Late documents simply touch old dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.operators import gold, silver
from commitlake.plans.storage import write_partitioned_by_date
from commitlake.sources.tables import store_once

FACTS_PER_TASK = 500_000
FACT_COLUMNS = ["activity_date", "repo_name", "event_id", "activity_type", "user_login"]


def activity_facts(bronze: DataFrame) -> DataFrame:
    """Distinct daily activity facts of a bronze relation (one parse)."""
    feed = silver.activity_feed(bronze)
    return (
        feed.where(F.col("repo_name").isNotNull())
        .select(F.to_date("event_created_at").alias("activity_date"), *FACT_COLUMNS[1:])
        .distinct()
    )


def daily_from_facts(facts: DataFrame, as_of) -> DataFrame:
    """Daily activity of stored facts.

    Stored facts are so small that one read task would get many millions of them
    and hold them all to count distinct ones. They are dealt out by their number.
    """
    tasks = -(-facts.count() // FACTS_PER_TASK)
    shaped = facts.repartition(max(1, tasks), "event_id").select(
        "event_id", F.col("activity_date").cast("timestamp_ntz").alias("event_created_at"),
        "user_login", "repo_name", "activity_type",
    )
    return gold.daily_activity(shaped, as_of, ordered=False)


class DailyActivityTable:
    """A daily activity table and its fact table, both partitioned by activity date."""

    def __init__(self, spark: SparkSession, facts_dir: str, table_dir: str, as_of):
        self.spark = spark
        self.facts_dir = facts_dir
        self.table_dir = table_dir
        self.as_of = as_of

    def build(self, bronze: DataFrame) -> None:
        """Initial build: facts of all bronze, then every date of the table."""
        write_partitioned_by_date(activity_facts(bronze), self.facts_dir, "activity_date", mode="append")
        facts = self.spark.read.parquet(self.facts_dir)
        self._write(daily_from_facts(facts, self.as_of))

    def add(self, new_bronze: DataFrame) -> int:
        """Append the facts of newly landed documents and rewrite the dates they touch.

        Returns the number of touched dates. Re-adding the same documents
        changes nothing: facts are only counted distinctly.
        """
        new_facts = store_once(activity_facts(new_bronze), "new-facts")
        write_partitioned_by_date(new_facts, self.facts_dir, "activity_date", mode="append")
        dates = [r[0] for r in new_facts.select("activity_date").distinct().collect()]
        if not dates:
            return 0
        touched = self.spark.read.parquet(self.facts_dir).where(F.col("activity_date").isin(dates))
        self._write(daily_from_facts(touched, self.as_of))
        return len(dates)

    def _write(self, daily: DataFrame) -> None:
        (
            daily.hint("rebalance", "activity_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("activity_date")
            .parquet(self.table_dir)
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.table_dir).select(
            "activity_date", "repo_name", "total_events", "push_events", "fork_events", "active_users", "updated_at"
        )
