"""Lookback refresh, delete-and-insert and the corrected refresh.

Stored contribution rows and pushes here are made up for these tests.
"""

import datetime as dt

from commitlake.operators import gold, incremental, silver
from events import bronze, push

SCHEMA = ("user_id long, user_login string, total_contributions long, repos_contributed_to long, "
          "first_contribution_date timestamp_ntz, last_contribution_date timestamp_ntz, updated_at timestamp_ntz")
OLD = dt.datetime(2024, 3, 1)
AS_OF = "2024-03-31 12:00:00"


def _prior(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_window_cutoff_is_inclusive_to_the_microsecond(spark):
    prior = _prior(spark, [(1, "a", 1, 1, OLD, dt.datetime(2024, 3, 20, 18, 0), OLD)])
    docs = [push("1", created="2024-03-19T18:00:00Z"), push("2", created="2024-03-19T17:59:59.999999Z"),
            push("3", created="2024-09-01T00:00:00Z")]
    rows = incremental.refresh_window(silver.push_events(bronze(spark, docs)), prior).collect()
    assert sorted(r.event_id for r in rows) == ["1", "3"]


def test_empty_target_selects_nothing(spark):
    rows = incremental.refresh_window(silver.push_events(bronze(spark, [push("1")])), _prior(spark, []))
    assert rows.count() == 0


def test_delete_insert_replaces_all_logins_of_a_user_and_is_idempotent(spark):
    target = _prior(spark, [(7, "old-login", 9, 3, OLD, OLD, OLD), (7, "ana", 2, 1, OLD, OLD, OLD), (8, "bo", 1, 1, OLD, OLD, OLD)])
    batch = gold.user_contributions(silver.push_events(bronze(spark, [push("1", user=(7, "ana"))])), AS_OF)
    once = incremental.delete_insert(target, batch)
    twice = incremental.delete_insert(once, batch)
    rows = sorted(tuple(r) for r in once.collect())
    assert [(r[0], r[1], r[2]) for r in rows] == [(7, "ana", 1), (8, "bo", 1)]
    assert sorted(tuple(r) for r in twice.collect()) == rows


def test_corrected_refresh_with_empty_target_equals_full_build(spark):
    docs = [push(str(i), user=(i % 3, f"u{i % 3}"), repo=(i, f"o/r{i}")) for i in range(9)]
    pushes = silver.push_events(bronze(spark, docs))
    got = incremental.corrected_refresh(pushes, _prior(spark, []), AS_OF)
    full = gold.user_contributions(pushes, AS_OF)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, full.collect()))


def test_corrected_refresh_recomputes_lifetime_totals(spark):
    prior = _prior(spark, [(7, "ana", 1, 1, OLD, dt.datetime(2024, 3, 20), OLD), (9, "cy", 4, 2, OLD, OLD, OLD)])
    docs = [push("1", created="2024-03-02T00:00:00Z"), push("2", created="2024-03-25T00:00:00Z", repo=(5, "o/x"))]
    got = {r.user_id: r for r in incremental.corrected_refresh(silver.push_events(bronze(spark, docs)), prior, AS_OF).collect()}
    assert got[7].total_contributions == 2 and got[7].repos_contributed_to == 2
    assert got[9].total_contributions == 4
