"""Typing rules of the silver models on small made-up documents, odd ones included."""

import datetime as dt
import json

from commitlake.operators import silver
from events import bronze, commit, fork, push


def test_created_at_suffix_is_ignored_and_bad_times_are_null(spark):
    docs = [
        push("1", created="2024-03-10T10:00:00+02:00"),
        push("2", created="2024-03-10T10:00:00.123Z"),
        push("3", created="not-a-date"),
        push("4", created="2024-02-30T10:00:00Z"),
        push("5", created="2009-01-01T00:00:00Z"),
    ]
    got = {r.event_id: r.push_event_created_at for r in silver.push_events(bronze(spark, docs)).collect()}
    assert got["1"] == dt.datetime(2024, 3, 10, 10, 0, 0)
    assert got["2"] == dt.datetime(2024, 3, 10, 10, 0, 0, 123000)
    assert got["3"] is None and got["4"] is None
    assert got["5"] == dt.datetime(2009, 1, 1)


def test_id_key_presence_and_commit_shapes(spark):
    docs = [
        push(None),  # JSON null id: kept with a null event_id
        push(...),  # no id key: dropped
        push("3", commits=[]),  # empty commits: dropped
        push("4", commits={"sha": "x"}),  # object instead of array: dropped
        push("5"),
        '{"id":"6","type":"PushEvent","payload":{"commits":"oops"}}',
        '{"id":"7","type":"PushEvent","payload":{"commits":[{"sha":"s7"}]',  # truncated
    ]
    ids = sorted((r.event_id or "null") for r in silver.push_events(bronze(spark, docs)).collect())
    assert ids == ["5", "null"]


def test_repeated_deliveries_collapse_with_repeated_commits(spark):
    doc = push("1", commits=[commit("a"), commit("b")])
    later = push("1", commits=[commit("a"), commit("b")], user=(7, "ana-renamed"))
    df = silver.push_events(bronze(spark, [doc, doc, doc, later]))
    rows = sorted(df.collect(), key=lambda r: r.push_user_login)
    assert [r.push_user_login for r in rows] == ["ana", "ana-renamed"]
    assert [c.sha for c in rows[0].parsed_commits] == ["a", "a", "a", "b", "b", "b"]
    assert rows[0].number_of_commits == 2
    # Commits are exploded from the delivered array, so copies are not multiplied.
    assert silver.push_commits(df).count() == 4


def test_owner_name_branch_and_numbers(spark):
    docs = [
        push("1", repo=(1, "acme/api/extra"), ref="refs/heads/a/refs/heads/x", size="3"),
        push("2", repo=(2, "solo"), ref="refs/tags/v1"),
        '{"id":"3","type":"PushEvent","actor":{"id":"x"},"repo":{"id":"12"},'
        '"payload":{"size":1.7,"ref":"main","commits":[{"sha":"z"}]}}',
    ]
    got = {r.event_id: r for r in silver.push_events(bronze(spark, docs)).collect()}
    assert (got["1"].push_repo_owner, got["1"].push_repo_name) == ("acme", "api")
    assert got["1"].push_branch_name == "a/x"
    assert got["1"].push_total_commits == 3
    assert (got["2"].push_repo_owner, got["2"].push_repo_name, got["2"].push_branch_name) == ("solo", "", "refs/tags/v1")
    assert got["3"].push_user_id is None and got["3"].push_repo_id == 12
    assert got["3"].push_repo_owner is None and got["3"].push_repo_name is None
    assert got["3"].push_total_commits == 1


def test_typed_events_text_rules(spark):
    docs = [
        push("1", commits=[commit("a", message="café")]),
        "truncated {",
        '{"id":"9","type":"WatchEvent","actor":{"id":5,"login":"w"},"repo":{"id":3,"name":"o/r"}}',
    ]
    rows = silver.typed_events(bronze(spark, docs)).collect()
    assert len(rows) == 3
    by_id = {r.event_id: r for r in rows}
    assert by_id[None].event_type is None  # the unparsable row has no keys
    p = by_id["1"]
    assert p.actor_id == "7" and p.repo_id == "100"
    assert json.loads(p.push_commits_array)[0]["message"] == "café"
    assert p.push_commits_array.startswith('[{"sha":"a","author":')  # original key order kept
    assert p.push_commits_count == 1
    w = by_id["9"]
    assert w.push_ref is None and w.pr_number is None and w.issue_labels is None


def test_fork_events_and_merged_feed(spark):
    docs = [push("1", commits=[commit("a"), commit("a"), commit("b")]), fork("2"), fork("2")]
    b = bronze(spark, docs)
    forks = silver.fork_events(b)
    assert forks.count() == 2
    f = forks.first()
    assert (f.fork_repo_owner, f.fork_repo_name, f.forked_repo_owner, f.fork_forkee_id) == ("acme", "api", "bo", 500)
    merged = silver.merged_events(silver.push_events(b), forks)
    got = sorted((r.activity_type, r.metric_value, r.repo_name) for r in merged.collect())
    assert got == [("Fork", 1, "api"), ("Fork", 1, "api"), ("Push", 2, "api")]


def test_push_commit_positions_follow_array_order(spark):
    docs = [push("1", commits=[commit("c"), commit("a"), commit("b")])]
    rows = silver.push_commit_positions(silver.push_events(bronze(spark, docs))).orderBy("position").collect()
    assert [(r.position, r.commit_sha) for r in rows] == [(0, "c"), (1, "a"), (2, "b")]
