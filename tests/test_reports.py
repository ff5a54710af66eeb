"""Reports checked against brute-force computations over the same rows."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from commitlake import jobs
from commitlake.operators import analytics, silver
from events import bronze, fork


def test_approximations_within_stated_error(spark, small_dir):
    exact = {(r.activity_date, r.repo_name): r.active_users for r in jobs.daily_activity(spark, small_dir).collect()}
    approx = {(r.activity_date, r.repo_name): r.approx_active_users for r in jobs.approx_daily_active_users(spark, small_dir).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    commits = jobs.push_commits(spark, small_dir).where(F.col("push_repo_name").isNotNull()).collect()
    emails = defaultdict(set)
    for c in commits:
        if c.author_email is not None:
            emails[c.push_repo_name].add(c.author_email)
    contributors = {r.repo_name: r.approx_contributors for r in jobs.approx_repo_contributors(spark, small_dir).collect()}
    assert contributors.keys() == {c.push_repo_name for c in commits}
    assert all(abs(contributors[k] - len(emails[k])) <= 0.05 * len(emails[k]) for k in contributors)

    lengths = defaultdict(list)
    for c in commits:
        if c.commit_message is not None:
            lengths[c.push_repo_name].append(len(c.commit_message))
    medians = {r.repo_name: r.approx_median_length for r in jobs.approx_message_length_median(spark, small_dir).collect()}
    for name, ls in lengths.items():
        ls.sort()
        n = len(ls)
        target = math.ceil(n / 2)
        tol = max(1, int(0.01 * n))
        ranks = [i + 1 for i, v in enumerate(ls) if v == medians[name]]
        assert ranks and min(abs(r - target) for r in ranks) <= tol


def _brute_roots(edges):
    """Follow parents one step at a time; None for ids on or leading into a cycle."""
    out = {}
    for node in edges:
        seen, cur, depth = set(), node, 0
        while cur in edges and cur not in seen:
            seen.add(cur)
            cur = edges[cur]
            depth += 1
        out[node] = (None, None) if cur in edges else (cur, depth)
    return out


def test_weekly_top_repositories_is_top_ten_by_pushers(spark, small_dir):
    pushes = jobs.push_events(spark, small_dir)
    top = analytics.weekly_top_repositories(pushes).collect()
    per_week = defaultdict(list)
    for r in top:
        per_week[r.week].append(r)
    for week, rows in per_week.items():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
        keys = [(-r.pushers, r.repository) for r in rows]
        assert keys == sorted(keys)


def test_identity_changes_and_duplicates(spark):
    docs = [fork("1", user=(8, "bo")), fork("2", user=(8, "Bo")), fork("2", user=(8, "Bo"))]
    b = bronze(spark, docs)
    ids = {(r.entity, r.entity_id): (r.name_count, list(r.names)) for r in analytics.identity_changes(b).collect()}
    assert ids == {("actor", 8): (2, ["Bo", "bo"])}
    dups = {r.event_id: (r.copies, r.distinct_documents) for r in analytics.duplicate_deliveries(b).collect()}
    assert dups == {"2": (2, 1)}
