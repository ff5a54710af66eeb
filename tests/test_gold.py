"""Gold marts on inputs made up for these tests: edge rules and brute-force cross-checks."""

import datetime as dt
import random

from pyspark.sql import functions as F

from commitlake.functions.expressions import hours_between, round2_ratio
from commitlake.operators import gold, silver
from events import bronze, fork, push

AS_OF = "2024-03-31 12:00:00"


def test_round2_ratio_is_exact_half_up(spark):
    df = spark.createDataFrame([(23, 40), (1, 8), (5, 0), (2, 3), (0, 7)], "n long, d long")
    got = [r.v for r in df.select(round2_ratio(F.col("n"), F.col("d")).alias("v")).collect()]
    assert got == [0.58, 0.13, None, 0.67, 0.0]


def test_hours_between_counts_hour_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 1, 10, 59), dt.datetime(2024, 3, 1, 11, 1)),
         (dt.datetime(2024, 3, 2, 0, 0), dt.datetime(2024, 3, 1, 23, 59))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r.h for r in df.select(hours_between(F.col("a"), F.col("b")).alias("h")).collect()] == [1, -1]


def test_team_push_cadence_equals_window_of_gaps(spark):
    rng = random.Random(7)
    owners = ["Acme", "acme ", "zeta", "solo"]
    docs = []
    for i in range(60):
        owner = rng.choice(owners)
        t = dt.datetime(2024, 3, 1) + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 10))
        docs.append(push(str(i), created=t.strftime("%Y-%m-%dT%H:%M:%SZ"), repo=(i, f"{owner}/r{i % 3}")))
    docs.append(push("999", repo=(1, "lonely/x")))
    pushes = silver.push_events(bronze(spark, docs))
    got = {r.team_key: r.avg_hours_between_commits for r in gold.team_push_cadence(pushes).collect()}

    from pyspark.sql import Window

    w = Window.partitionBy("push_repo_owner").orderBy("push_event_created_at")
    ts = F.col("push_event_created_at")
    gaps = pushes.where(F.col("push_repo_owner").isNotNull() & ts.isNotNull()).select(
        F.lower(F.trim("push_repo_owner")).alias("k"), hours_between(ts, F.lead(ts).over(w)).alias("gap")
    )
    expected = {r.k: r.avg for r in gaps.groupBy("k").agg(F.avg("gap").alias("avg")).collect()}
    assert got.keys() == expected.keys()
    for k in got:
        if expected[k] is None:
            assert got[k] is None
        else:
            assert abs(got[k] - expected[k]) < 1e-9
    assert got["lonely"] is None


def test_freshness_report_on_empty_and_future_input(spark):
    empty = silver.push_events(bronze(spark, [fork("1")]))
    row = gold.freshness_report(empty, AS_OF).collect()[0]
    assert (row.latest_event_time, row.total_events, row.hours_since_last_event) == (None, 0, None)
    assert row.freshness_status == "Very Stale" and row.status_icon == "❌"
    future = silver.push_events(bronze(spark, [push("1", created="2024-06-01T00:00:00Z")]))
    row = gold.freshness_report(future, AS_OF).collect()[0]
    assert row.freshness_status == "Fresh" and row.hours_since_last_event < 0


def test_repo_dimension_fork_match_by_short_name_and_by_id(spark):
    docs = [push("1", repo=(100, "acme/api")), push("2", repo=(200, "api")), fork("3", repo=(100, "acme/api")),
            fork("4", repo=(300, "api"))]
    b = bronze(spark, docs)
    pushes, forks = silver.push_events(b), silver.fork_events(b)
    by_name = {(r.repo_id, r.repo_name): r.fork_count for r in gold.repo_dimension(pushes, forks).collect()}
    # Short name 'api' of acme/api equals only the slash-free fork source text 'api'.
    assert by_name == {(100, "api"): 1, (200, ""): 0}
    by_id = {r.repo_id: r.fork_count for r in gold.repo_dimension(pushes, forks, fork_match="id").collect()}
    assert by_id == {100: 1, 200: 0}


def test_team_weekly_counts_every_short_name_match(spark):
    docs = [
        push("1", created="2024-03-11T10:00:00Z", repo=(1, "acme/api"), user=(1, "a")),
        push("2", created="2024-03-12T10:00:00Z", repo=(2, "zeta/api"), user=(2, "b")),
        push("3", created="2024-03-12T11:00:00Z", repo=(3, "Zeta/api"), user=(3, "c")),
    ]
    b = bronze(spark, docs)
    pushes, forks = silver.push_events(b), silver.fork_events(b)
    repos = gold.repo_dimension(pushes, forks)
    daily = gold.daily_activity(silver.merged_events(pushes, forks), ordered=False)
    weekly = {r.team_key: r for r in gold.team_weekly_activity(daily, repos).collect()}
    # Daily 'api' facts: 1 event on Mon, 2 on Tue; zeta has two repository rows matching 'api'.
    assert weekly["acme"].total_commits == 3 and weekly["zeta"].total_commits == 6
    assert weekly["zeta"].total_events == 2 and weekly["zeta"].active_repos == 1
    assert str(weekly["zeta"].activity_week) == "2024-03-11"
