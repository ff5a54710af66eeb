"""Marts and reports over a few made-up events, with the expected rows worked out by hand."""

import pytest
from events import bronze, commit, fork, push

from commitlake import jobs
from commitlake.operators import analytics, gold


@pytest.fixture(scope="module")
def events(spark):
    hello = [commit("a1"), commit("a2", "hello", "B@x.org ")]
    return bronze(spark, [
        push("1", "2024-03-10T10:00:00Z", commits=hello),
        push("2", "2024-03-11T09:00:00Z", user=(8, "bo"), commits=[commit("a2", "hello", "b@x.org")]),
        push("3", "2024-03-11T10:00:00Z", repo=(200, "Acme/web"), ref="refs/heads/dev", commits=[commit("c1")]),
        push("4", "2024-03-12T10:00:00Z", repo=(300, None), commits=[commit("d1", email=None)]),
        fork("9", "2024-03-11T11:00:00Z"),
    ])


def texts(df):
    """Rows as tuples, with times and days as text."""
    return sorted(tuple(v if isinstance(v, (int, float, type(None))) else str(v) for v in row) for row in df.collect())


def test_branch_activity(events):
    assert texts(analytics.branch_activity(jobs.Silver(events).pushes)) == [
        ("Acme", "web", "dev", 1, 1, "2024-03-11 10:00:00"),
        ("acme", "api", "main", 2, 2, "2024-03-11 09:00:00"),
    ]


def test_author_daily_commits(events):
    assert texts(analytics.author_daily_commits(jobs.Silver(events).commits)) == [
        ("a@example.com", "2024-03-10", 1, 1, 1),
        ("a@example.com", "2024-03-11", 1, 1, 1),
        ("b@x.org", "2024-03-10", 1, 1, 1),
        ("b@x.org", "2024-03-11", 1, 1, 1),
    ]


def test_event_type_daily(events):
    assert texts(analytics.event_type_daily(jobs.Silver(events).typed)) == [
        ("2024-03-10", "PushEvent", 1, 1, 1),
        ("2024-03-11", "ForkEvent", 1, 1, 1),
        ("2024-03-11", "PushEvent", 2, 2, 2),
        ("2024-03-12", "PushEvent", 1, 1, 1),
    ]


def test_repo_health(events):
    # three commit rows of 3, 5 and 5 characters; addresses count as written
    assert texts(gold.repo_health(jobs.Silver(events).commits)) == [("api", 2, 1, 2.0, 13 / 3, 3), ("web", 1, 1, 1.0, 3.0, 1)]


@pytest.mark.parametrize("silver", [jobs.Silver, jobs.StoredSilver])
def test_quality_metrics(events, silver):
    rows = gold.quality_metrics(silver(events).pushes, jobs.AS_OF).drop("last_updated")
    assert texts(rows) == [
        ("2024-03-10 00:00:00", 1, 1, 1, 2.0, 0, 0, 0.0, "Excellent"),
        ("2024-03-11 00:00:00", 2, 2, 2, 1.0, 0, 0, 0.0, "Excellent"),
        ("2024-03-12 00:00:00", 1, 1, 1, 1.0, 0, 1, 100.0, "Poor"),
    ]


@pytest.mark.parametrize("silver", [jobs.Silver, jobs.StoredSilver])
def test_team_performance(events, silver):
    # both spellings of the team get its figures; 23 hours lie between the two pushes of "acme"
    found = [(name, week[:10], *rest) for name, week, *rest in texts(silver(events).team_performance())]
    assert found == [
        (name, *figures)
        for name in ("Acme", "acme")
        for figures in [("2024-03-04", 1, 1, 1, 1, 1, 23.0, 1.0), ("2024-03-11", 2, 2, 1, 2, 1, 23.0, 2.0)]
    ]
