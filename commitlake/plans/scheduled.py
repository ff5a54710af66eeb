"""Scheduled runs that continue from one kept folder.

A run lands the archive files that no earlier run landed, rebuilds the models
from all bronze, and brings the stored contributions up to date: users with a
push among the new lines are computed again, other rows stay as stored.

The folder holds the landed bronze rows with their ledger, the stored tables,
and ``runs``: which landings each stored contributions table covers. Its rows are
written last and at once, so a run that stops before that is simply done again,
and the lines it had landed still count as new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.operators import gold, silver
from commitlake.plans.build import build_models
from commitlake.plans.storage import TableStore
from commitlake.sources.archive import ArchiveLanding, read_if_stored
from commitlake.sources.tables import store_once


class ScheduledRuns:
    """Runs over ``bronze`` and whatever lands, kept in ``work_dir``."""

    def __init__(self, spark: SparkSession, work_dir: str, bronze: DataFrame):
        self.spark = spark
        self.bronze = bronze.select("event_data", "event_time")
        self.runs_dir = f"{work_dir}/runs"
        self.landing = ArchiveLanding(spark, f"{work_dir}/bronze_landed", f"{work_dir}/ledger", f"{work_dir}/quarantine")
        self.store = TableStore(spark, f"{work_dir}/tables")
        self.parsed: DataFrame | None = None
        self.parsed_landings: set[str] = set()

    def documents(self) -> DataFrame:
        """The parsed documents of ``bronze`` and of all landed lines.

        A later run of this object parses only what landed since its last one.
        """
        landings = set(self.landing.landings()) - self.parsed_landings
        if landings or self.parsed is None:
            ids = self.spark.createDataFrame([(i,) for i in landings], "landing_id string")
            new = self.landing.committed_rows(ids).select("event_data", "event_time")
            if self.parsed is None:
                new = self.bronze.unionByName(new)
            stored = store_once(silver.parsed_events(new), "parsed-events")
            self.parsed = stored if self.parsed is None else self.parsed.unionByName(stored)
            self.parsed_landings |= landings
        return self.parsed

    def contributions(self) -> DataFrame | None:
        """The table that the last finished run stored."""
        runs = read_if_stored(self.spark, self.runs_dir)
        return None if runs is None else self.spark.read.parquet(runs.agg(F.max_by("location", "run")).first()[0])

    def run(self, lines: DataFrame, as_of) -> DataFrame:
        """Land the new files among ``lines``, rebuild the models, and return the contributions table."""
        self.landing.land(lines)
        stored, runs, ledger = self.contributions(), read_if_stored(self.spark, self.runs_dir), self.landing.ledger()
        landings = self.spark.createDataFrame([], "landing_id string") if ledger is None else ledger.select("landing_id").distinct()
        uncovered = landings if runs is None else landings.join(runs, "landing_id", "left_anti")
        new_lines = self.landing.committed_rows(uncovered)

        def refreshed(pushes: DataFrame) -> DataFrame:
            changed = gold.qualifying_contributions(silver.push_deliveries(new_lines))
            users = store_once(changed.select("user_id").distinct(), "changed-users")
            rows = gold.qualifying_contributions(pushes).join(users, "user_id", "left_semi")
            return stored.join(users, "user_id", "left_anti").select(*gold.USER_CONTRIBUTION_COLUMNS).unionByName(gold.contributions_from_rows(rows, as_of))

        build_models(self.spark, self.documents(), self.store, as_of, contributions=None if stored is None else refreshed)
        number = 1 if runs is None else runs.agg(F.max("run")).first()[0] + 1
        covered = uncovered.unionByName(self.spark.createDataFrame([(None,)], "landing_id string"))
        covered.select("landing_id", F.lit(number).alias("run"), F.lit(self.store.locations["user_contributions"]).alias("location")).coalesce(1).write.mode("append").parquet(self.runs_dir)
        return self.contributions()
