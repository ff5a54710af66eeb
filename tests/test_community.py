"""Reports on issues, stars and related repositories, checked on small made-up events."""

import datetime as dt
import itertools
import json
import random

from commitlake.operators import community
from events import bronze

AS_OF = "2024-03-31 12:00:00"


def at(text):
    return dt.datetime.fromisoformat(text)


def event(kind, created, actor=1, repo=1, name="a/b", login="ana", **payload):
    return json.dumps({"id": "1", "type": kind, "actor": {"id": actor, "login": login}, "repo": {"id": repo, "name": name}, "payload": payload, "created_at": created})


def test_issue_first_response(spark):
    def comment(created, actor, number=1, action="created", **other):
        return event("IssueCommentEvent", created, actor, action=action, issue={"number": number}, **other)

    docs = [
        event("IssuesEvent", "2024-03-02T00:00:00Z", 2, action="opened", number=1),
        event("IssuesEvent", "2024-03-02T00:00:00Z", 1, action="opened", number="1"),  # same time: the smaller id opened it
        event("IssuesEvent", "2024-03-05T00:00:00Z", 9, action="opened", number=1),
        comment("2024-03-01T00:00:00Z", 5),  # before the opening
        comment("2024-03-02T00:10:00Z", 1),  # by the opener
        comment("2024-03-02T00:20:00Z", 5, action="edited"),
        comment("2024-03-02T00:30:00Z", 5, number=2),
        comment("2024-03-02T01:30:00Z", 2),
        comment("2024-03-03T00:00:00Z", 5),
        event("IssuesEvent", "2024-03-02T00:00:00Z", action="opened", number=3),
        comment("2024-05-01T00:00:00Z", 5, number=3),  # after the report's time
        event("IssuesEvent", "2024-03-02T00:00:00Z", action="closed", number=4),
        event("IssuesEvent", "2009-03-02T00:00:00Z", action="opened", number=5),
        "{broken", None,
    ]
    got = sorted(tuple(r) for r in community.issue_first_response(bronze(spark, docs + docs[::-1]), AS_OF).collect())
    assert got == [(1, 1, at("2024-03-02"), 1, at("2024-03-02T01:30"), 1.5), (1, 3, at("2024-03-02"), 1, None, None)]


def test_star_growth(spark):
    docs = [
        event("WatchEvent", "2024-02-26T00:00:00Z", 1, name="a/old"),
        event("WatchEvent", "2024-03-03T23:59:59Z", 2, name="a/old"),
        event("WatchEvent", "2024-03-04T00:00:00Z", 3, name="a/old"),
        event("WatchEvent", "2024-03-05T00:00:00Z", 1, name="a/old", login="renamed"),  # has starred before
        event("PushEvent", "2024-03-20T00:00:00Z", 1, name="a/new"),
        event("PushEvent", "2024-03-21T00:00:00Z", 1, name="nameless"),
        event("WatchEvent", "2024-03-25T00:00:00Z", 4, name=None),
        event("WatchEvent", "2024-03-25T00:00:00Z", "x", name="a/new"),  # nobody
        event("WatchEvent", "2024-04-25T00:00:00Z", 5, name="a/newer"),
        event("WatchEvent", "2024-03-26T00:00:00Z", 5, repo=2, name=None),
        event("PushEvent", "2024-03-20T00:00:00Z", 1, repo=3),
    ]
    got = sorted((r.repo_id, r.week.isoformat(), *tuple(r)[2:]) for r in community.star_growth(bronze(spark, docs + docs[::-1]), AS_OF).collect())
    assert got == [
        (1, "2024-02-26", "a/new", 2, 2, 2),
        (1, "2024-03-04", "a/new", 1, 3, -1),
        (1, "2024-03-11", "a/new", 0, 3, -1),
        (1, "2024-03-18", "a/new", 0, 3, 0),
        (1, "2024-03-25", "a/new", 1, 4, 1),
        (2, "2024-03-25", None, 1, 1, 1),
    ]


def test_related_repositories_equal_all_pairs(spark):
    rng = random.Random(5)
    active = [(rng.randrange(25), int(rng.paretovariate(0.7)) % 40) for _ in range(400)] + [(repo, 77) for repo in range(25)] + [(90, 1000), (90, None), (None, 5)]
    docs = [event("PushEvent", "2024-03-01T00:00:00Z", person, repo) for repo, person in active]
    docs.append(event("PushEvent", "2024-03-01T00:00:00Z", 77, None, login="helper[bot]"))  # seen as a bot once
    people = {}
    for repo, person in active:
        if None not in (repo, person) and person != 77:
            people.setdefault(repo, set()).add(person)
    expected = set()
    for repo in people:
        others = [(-len(people[repo] & people[o]) / len(people[repo] | people[o]), -len(people[repo] & people[o]), o) for o in people if o != repo and people[repo] & people[o]]
        expected |= {(repo, rank, o, -shared, -similarity) for rank, (similarity, shared, o) in enumerate(itertools.islice(sorted(others), 10), 1)}
    got = [tuple(r) for r in community.related_repositories(bronze(spark, docs)).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_reports_of_no_events(spark):
    nothing = bronze(spark, ["{broken", None])
    assert community.issue_first_response(nothing, AS_OF).count() == community.star_growth(nothing, AS_OF).count() == community.related_repositories(nothing).count() == 0


def test_related_repositories_shuffle_no_pairs(spark, monkeypatch):
    # twelve people who all share the same twenty repositories, counted two people at a time
    monkeypatch.setattr(community, "PEOPLE_AT_ONCE", 2)
    rows = bronze(spark, [event("WatchEvent", "2024-03-10T10:00:00Z", actor=a, repo=r) for a in range(12) for r in range(20)])
    related = community.related_repositories(rows, most=3)
    assert "Join" not in related._jdf.queryExecution().optimizedPlan().toString()
    got = sorted(tuple(r) for r in related.collect())
    assert got == [(r, k + 1, [o for o in range(20) if o != r][k], 12, 1.0) for r in range(20) for k in range(3)]
