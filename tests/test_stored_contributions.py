"""Contributions stored in buckets: an upsert leaves the files of other users alone."""

import datetime as dt

from commitlake import jobs
from commitlake.plans.stored_contributions import StoredContributions
from compare import rows_multiset

TIME = dt.datetime(2024, 3, 10)
COLUMNS = "user_id long, user_login string, total_contributions long, repos_contributed_to long, first_contribution_date timestamp_ntz, last_contribution_date timestamp_ntz, updated_at timestamp_ntz"


def row(user, login, total):
    return (user, login, total, 1, TIME, TIME, TIME)


def test_only_buckets_of_the_batch_are_written(spark, scratch):
    initial = [row(i, f"u{i}", i) for i in range(50)] + [row(7, "old name", 1), row(None, "nobody", 1)]
    stored = StoredContributions(spark, f"{scratch}/c", spark.createDataFrame(initial, COLUMNS), buckets=16)
    before = stored.table.paths()
    new = [row(7, "u7", 70), row(99, "u99", 9)]
    written = stored.upsert(spark.createDataFrame(new, COLUMNS), ["a"])
    after = stored.table.paths()
    assert 1 <= len(written) <= 2 and {part for part in after if after[part] != before.get(part)} == set(written)
    assert rows_multiset(stored.read().collect()) == rows_multiset([r for r in initial if r[0] != 7] + new)
    assert stored.upsert(spark.createDataFrame([], COLUMNS), ["b"]) == [] and stored.table.paths() == after


def test_repeated_upsert_changes_nothing(spark, small_dir, scratch):
    first = rows_multiset(jobs.incremental_delete_insert(spark, small_dir, work_dir=scratch).collect())
    assert first == rows_multiset(jobs.incremental_delete_insert(spark, small_dir, work_dir=scratch).collect())
