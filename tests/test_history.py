"""Reports over time, checked on small made-up events."""

import datetime as dt
import json

from commitlake.operators import history, silver
from events import bronze, commit, fork, push

AS_OF = "2024-03-31 12:00:00"


def at(text):
    return dt.datetime.fromisoformat(text)


def test_branch_lifetimes(spark):
    docs = [
        push("1", "2024-03-01T00:00:00Z", repo=(1, "old/api"), commits=[commit("a"), commit("b")]),
        push("2", "2024-03-17T12:00:00Z", repo=(1, "new/api"), commits=[commit("b")]),
        push("2", "2024-03-17T12:00:00Z", repo=(1, "new/api"), commits=[commit("b")]),
        push("3", "2024-03-17T11:59:59Z", repo=(1, "new/api"), ref="refs/heads/dev", commits=[commit(None)]),
        push("4", "2024-03-20T00:00:00Z", repo=(1, "new/api"), ref="refs/tags/v1"),
        push("5", "2024-04-01T00:00:00Z", repo=(1, "new/api")),
        push("6", "2009-12-31T00:00:00Z", repo=(1, "new/api")),
        push("7", "2024-03-20T00:00:00Z", repo=(2, None)),
    ]
    got = {tuple(r) for r in history.branch_lifetimes(silver.push_deliveries(bronze(spark, docs)), AS_OF).collect()}
    assert got == {
        (1, "main", "new", "api", at("2024-03-01"), at("2024-03-17T12:00"), 2, 2, False),
        (1, "dev", "new", "api", at("2024-03-17T11:59:59"), at("2024-03-17T11:59:59"), 1, 0, True),
        (2, "main", None, None, at("2024-03-20"), at("2024-03-20"), 1, 1, False),
    }


def test_contributor_retention(spark):
    docs = [
        push("1", "2024-01-01T00:00:00Z", user=(1, "ana"), repo=(1, "Acme/api")),
        push("2", "2024-01-07T23:00:00Z", user=(1, "ana"), repo=(1, "acme/api")),  # the same week
        push("3", "2024-01-03T00:00:00Z", user=(2, "bo"), repo=(1, " acme /api")),
        push("4", "2024-01-29T00:00:00Z", user=(2, "bobby"), repo=(1, "acme/web")),  # the fourth week after
        push("5", "2024-02-05T00:00:00Z", user=(1, "ana"), repo=(1, "acme/api")),  # the fifth week after
        push("6", "2024-01-10T00:00:00Z", user=(1, "ana"), repo=(2, "other/api")),
        push("7", "2024-03-25T00:00:00Z", user=(1, "ana"), repo=(2, "other/api")),
    ]
    got = {(r.team_key, r.week.isoformat()): tuple(r)[2:] for r in history.contributor_retention(silver.push_deliveries(bronze(spark, docs)), AS_OF).collect()}
    assert got == {
        ("acme", "2024-01-01"): (2, 1, 0.5, True),
        ("acme", "2024-01-29"): (1, 0, 0.0, True),
        ("acme", "2024-02-05"): (1, 0, 0.0, True),
        ("other", "2024-01-08"): (1, 0, 0.0, True),
        ("other", "2024-03-25"): (1, 0, 0.0, False),
    }


def pull_request(number, action, created, merged=False, repo=1):
    return json.dumps({"id": "1", "type": "PullRequestEvent", "repo": {"id": repo, "name": "a/b"}, "created_at": created, "payload": {"number": number, "action": action, "pull_request": {"merged": merged}}})


def test_pull_request_lead_time(spark):
    docs = [
        pull_request(1, "closed", "2024-03-01T00:00:00Z", True),  # before the opening
        pull_request(1, "opened", "2024-03-02T00:00:00Z"),
        pull_request(1, "opened", "2024-03-03T00:00:00Z"),
        pull_request(1, "closed", "2024-03-02T01:30:00Z", True),
        pull_request(1, "closed", "2024-03-05T00:00:00Z", True),
        pull_request(2, "opened", "2024-03-02T00:00:00Z"),
        pull_request(2, "closed", "2024-03-03T00:00:00Z", "true"),  # a text is no JSON true
        pull_request(3, "closed", "2024-03-03T00:00:00Z", True),
    ]
    got = {tuple(r) for r in history.pull_request_lead_time(bronze(spark, docs), AS_OF).collect()}
    assert got == {(1, 1, at("2024-03-02"), at("2024-03-02T01:30"), 1.5), (1, 2, at("2024-03-02"), None, None)}


def test_repository_name_history(spark):
    seen = [("a/x", "2024-03-01T00:00:00Z"), ("a/x", "2024-03-01T05:00:00Z"), ("a/y", "2024-03-01T06:00:00Z"), ("a/y", "2024-03-02T00:00:00Z"), ("a/z", "2024-03-02T00:00:00Z"),
            ("a/x", "2024-03-03T00:00:00Z"), ("a/x", "2024-03-04T00:00:00Z"), ("no-owner", "2024-03-05T00:00:00Z"), ("a/b/c", "2024-03-05T00:00:00Z"), ("/c", "2024-03-05T00:00:00Z")]
    docs = [fork(str(i), created=time, repo=(1, name)) for i, (name, time) in enumerate(seen)]
    got = sorted((r.valid_from, r.full_name, r.valid_to) for r in history.repository_name_history(bronze(spark, docs + docs[::-1]), AS_OF).collect())
    assert got == [(at("2024-03-01"), "a/x", at("2024-03-01T06:00")), (at("2024-03-01T06:00"), "a/y", at("2024-03-03")), (at("2024-03-03"), "a/x", None)]
