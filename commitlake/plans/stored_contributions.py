"""User contributions kept as a stored table in buckets of users.

An upsert replaces all rows of the users in a batch. It reads and writes only the
buckets that hold these users; all others keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.operators.gold import USER_CONTRIBUTION_COLUMNS
from commitlake.operators.incremental import delete_insert
from commitlake.plans.parts import PartedTable
from commitlake.sources.tables import store_once

START = "start"


class StoredContributions:
    """The table in ``folder``, begun with the rows of ``initial``.

    ``buckets`` is set once for a table. A small batch touches few of many buckets;
    each should fill a file of some hundred megabytes.
    """

    def __init__(self, spark: SparkSession, folder: str, initial: DataFrame, buckets: int = 64):
        self.buckets = buckets
        initial = initial.select(*USER_CONTRIBUTION_COLUMNS)
        self.table = PartedTable(spark, folder, initial.schema)
        if self.table.missing([START]):
            self.table.write(self.with_bucket(initial), [START])

    def with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(self.buckets)).cast("string"))

    def upsert(self, contributions: DataFrame, batches: list[str]) -> list[str]:
        """Replace the rows of all users in ``contributions``; returns the buckets written."""
        new = store_once(contributions.select(*USER_CONTRIBUTION_COLUMNS), "new-contributions")
        touched = [r.part for r in self.with_bucket(new).select("part").distinct().collect()]
        return self.table.write(self.with_bucket(delete_insert(self.table.read(touched), new)), batches)

    def read(self) -> DataFrame:
        return self.table.read()
