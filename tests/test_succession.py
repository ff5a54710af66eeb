"""The next push of each owner, against a plain window."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from commitlake import jobs
from commitlake.operators.succession import with_next
from compare import rows_multiset


def test_next_rows_equal_a_plain_window(spark):
    rng = random.Random(1)
    rows = [("busy" if k % 3 else f"k{k % 7}", rng.randint(0, 60), rng.choice([None, "a", "b", "é"])) for k in range(900)]
    df = spark.createDataFrame(rows, "owner string, at int, id string")
    plain = df.withColumn("next", F.lead("at").over(Window.partitionBy("owner").orderBy("at", "id")))
    assert rows_multiset(with_next(df, "owner", ["at", "id"], "at", "next").collect()) == rows_multiset(plain.collect())
    assert with_next(df.limit(0), "owner", ["at", "id"], "at", "next").count() == 0


def test_mean_gap_is_the_cadence_of_teams(spark, small_dir):
    gaps = jobs.owner_push_gaps(spark, small_dir)
    team = F.lower(F.trim("push_repo_owner")).alias("team_key")
    mean = {r.team_key: r.mean for r in gaps.groupBy(team).agg(F.avg("hours_between_commits").alias("mean")).collect()}
    cadence = {r.team_key: r.avg_hours_between_commits for r in jobs.team_push_cadence(spark, small_dir).collect()}
    assert mean.keys() == cadence.keys() and all(m == cadence[k] or abs(m - cadence[k]) < 1e-9 for k, m in mean.items())
