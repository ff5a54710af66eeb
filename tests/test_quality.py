"""Each data-quality check reports violations it is aimed at, and passes otherwise.

The documents, including the broken ones, are made up for these tests.
"""

import datetime as dt

from commitlake import jobs
from commitlake.operators import quality, silver
from events import bronze, fork, push


def test_push_rules_fire_once_per_broken_rule(spark):
    docs = [
        push("1", created="2009-06-01T00:00:00Z"),
        push("2", repo=(5, "solo")),
        push("3", size=-1),
        '{"id":"4","type":"PushEvent","payload":{"commits":[{"sha":"q"}]}}',
        push("5"),
    ]
    rows = quality.push_rule_violations(silver.push_events(bronze(spark, docs)), "2024-03-31 12:00:00").collect()
    got = sorted((r.event_id, r.rule) for r in rows)
    assert got == [
        ("1", "time_out_of_range"),
        ("2", "missing_repo_name"),
        ("3", "commit_count_mismatch"),
        ("4", "missing_repo_name"),
        ("4", "missing_required"),
    ]


def test_bronze_problems(spark):
    b = bronze(spark, [push("1"), "{broken", push("2")], [dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1), None])
    got = sorted((r.problem, r.event_data[:7]) for r in quality.bronze_row_problems(b).collect())
    assert got == [("no_event_time", '{"id":"'), ("unparsable", "{broken")]


def test_unique_and_accepted_values_report_offenders(spark):
    b = bronze(spark, [push("1"), push("1", ref="refs/heads/feature/x"), fork("2")])
    rels = {
        "typed_events": silver.typed_events(b),
        "push_events": silver.push_events(b),
        "repo_dimension": spark.createDataFrame([(1,), (1,)], "repo_id long"),
        "user_contributions": spark.createDataFrame([(None,)], "user_id long"),
        "quality_metrics": spark.createDataFrame([(dt.datetime(2024, 3, 1), "Meh")], "metric_date timestamp_ntz, quality_rating string"),
    }
    dups = {(r.relation, r.value): r.occurrences for r in quality.duplicate_values(rels).collect()}
    assert dups == {("typed_events", "1"): 2, ("push_events", "1"): 2, ("repo_dimension", "1"): 2}
    bad = {(r.relation, r.column_name, r.value) for r in quality.unaccepted_values(rels).collect()}
    assert bad == {("typed_events", "event_type", "ForkEvent"), ("push_events", "push_branch_name", "feature/x"),
                   ("quality_metrics", "quality_rating", "Meh")}


def test_suite_reports_every_declared_check(spark, small_dir):
    rows = jobs.test_suite(spark, small_dir).collect()
    checks = {(r.relation, r.check_name, r.column_name): r for r in rows}
    n_not_null = sum(len(c) for c in quality.NOT_NULL.values())
    assert len(rows) == len(checks) == n_not_null + 5 + 1 + 4 + 5 + 1 + 4
    assert checks[("typed_events", "accepted_values", "event_type")].status == "fail"  # forks are not listed
    assert checks[("raw_events", "is_timestamp", "event_time")].failures == 0
    for r in rows:
        assert r.status == ("pass" if r.failures == 0 else "fail")


def test_unreadable_timestamps(spark):
    b = bronze(spark, [push("1", created="not-a-date"), push("2", created="2030-01-01T00:00:00Z"), fork("3")])
    got = [(r.event_id, r.event_created_at) for r in quality.unreadable_timestamps(silver.typed_events(b)).collect()]
    assert got == [("1", "not-a-date")]
