"""The next row of the same key, for keys of any size.

A window over each key would sort all rows of a busy key in one task. Here rows are
dealt by ranges of key and order, so a busy key is spread over many ranges, and
the window runs within each of them. Only the last row of a key in a range lacks its
successor: that is the key's first row in the ranges after it, which a small table of
first rows provides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlake.functions.expressions import hours_between
from commitlake.sources.tables import store_once


def with_next(rows: DataFrame, key: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` (one of ``order``) of the next row with the same ``key``, null for the last.

    Rows are ordered by ``order``, nulls first; which of two equal rows comes first
    makes no difference. ``key`` must not be null.
    """
    ranged = rows.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id())
    ranged = store_once(ranged, "ranged-rows")
    inside = Window.partitionBy("_range", key).orderBy(*order)
    firsts = ranged.groupBy(key, "_range").agg(F.min_by(value, F.struct(*order)).alias("_first"))
    after = firsts.select(key, "_range", F.lead("_first").over(Window.partitionBy(key).orderBy("_range")).alias("_after")).where("_after is not null")
    last = F.lead(F.lit(True)).over(inside).isNull()
    found = ranged.withColumn("_last", last).withColumn("_next", F.lead(value).over(inside)).join(after, [key, "_range"], "left")
    return found.select(*rows.columns, F.when(F.col("_last"), F.col("_after")).otherwise(F.col("_next")).alias(name))


def owner_push_gaps(pushes: DataFrame) -> DataFrame:
    """Each push with the time of the next push to any repository of the same owner spelling.

    Pushes without an owner or a readable time are left out. Hours are counted
    between the two times' hours, as in the mean cadence of teams.
    """
    rows = pushes.where("push_repo_owner is not null and push_event_created_at is not null")
    rows = rows.select("push_repo_owner", "event_id", F.col("push_event_created_at").alias("commit_time"))
    found = with_next(rows, "push_repo_owner", ["commit_time", "event_id"], "commit_time", "next_commit_time")
    return found.withColumn("hours_between_commits", hours_between(F.col("commit_time"), F.col("next_commit_time")).cast("bigint"))
