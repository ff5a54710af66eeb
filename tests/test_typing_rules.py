"""JSON rules that decide which documents, copies and elements count. All documents are made up."""

import json

from commitlake.operators import analytics, silver
from events import bronze, commit, push


def test_copies_with_another_key_order_are_one_push(spark):
    c = commit("a1")
    turned = dict(reversed(c.items()))
    rows = silver.push_events(bronze(spark, [push("1", commits=[c]), push("1", commits=[turned]), push("1", commits=[commit("a2")])])).collect()
    assert sorted(len(r.parsed_commits) for r in rows) == [1, 2]


def test_every_element_of_a_commit_array_counts(spark):
    pushes = silver.push_events(bronze(spark, [push("1", commits=["x", commit("a1"), 3, None])]))
    row = pushes.first()
    assert row.number_of_commits == 4 and len(row.parsed_commits) == 4
    assert [r.commit_sha for r in silver.push_commits(pushes).collect()] == [None, "a1", None, None]
    assert [(r.position, r.commit_sha) for r in silver.push_commit_positions(pushes).collect()] == [(0, None), (1, "a1"), (2, None), (3, None)]


def test_only_json_booleans_are_true(spark):
    pushes = silver.push_events(bronze(spark, [push("1", commits=[commit("a", distinct="true"), commit("b")]), push("2", extra={"public": "true"})]))
    assert {r.commit_sha: r.is_distinct_commit for r in silver.push_commits(pushes.where("event_id = '1'")).collect()} == {"a": None, "b": True}
    assert {r.event_id: r.push_is_public_event for r in pushes.collect()} == {"1": True, "2": None}
    closed = lambda i, merged: json.dumps({"id": i, "type": "PullRequestEvent", "repo": {"id": 1, "name": "a/b"}, "created_at": "2024-03-10T10:00:00Z", "payload": {"action": "closed", "pull_request": {"merged": merged}}})
    row = analytics.pull_request_daily(bronze(spark, [closed("1", True), closed("2", "true"), closed("3", False)])).first()
    assert (row.closed, row.merged) == (3, 1)


def test_long_columns_take_digits_only(spark):
    sizes = {"1": 34, "2": "34", "3": 3.9, "4": "1e2", "5": "x", "6": 15000000.5, "7": "-7", "8": "1.5.2", "9": True}
    rows = silver.typed_events(bronze(spark, [push(i, size=n) for i, n in sizes.items()])).collect()
    assert {r.event_id: r.push_size for r in rows} == {"1": 34, "2": 34, "3": 3, "4": None, "5": None, "6": 15000000, "7": -7, "8": None, "9": None}


def test_labels_beside_other_elements_count(spark):
    opened = lambda i, labels: json.dumps({"id": i, "type": "IssuesEvent", "repo": {"id": 1, "name": "a/b"}, "created_at": "2024-03-10T10:00:00Z", "payload": {"action": "opened", "issue": {"labels": labels}}})
    rows = analytics.issue_label_daily(bronze(spark, [opened("1", ["odd", {"name": "bug"}]), opened("2", ["odd"]), opened("3", []), opened("4", [{"name": "bug"}, {"name": "ui"}])])).collect()
    assert {r.label: r.issues for r in rows} == {"bug": 2, "ui": 1, None: 2}
