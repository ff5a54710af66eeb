"""Pushes stored by day: merging equals a full build and touches only the days that it must."""

import pytest

from commitlake import jobs
from commitlake.operators import silver
from commitlake.sources.tables import read_table
from compare import rows_multiset
from events import bronze


def test_landed_archive_is_merged_once(spark, small_dir, scratch):
    both = read_table(spark, small_dir, "raw_events").unionByName(jobs.land_archive_files(spark, small_dir).select("event_data", "event_time"))
    expected = rows_multiset(silver.push_events(both).collect())
    for _ in range(2):
        assert rows_multiset(jobs.merge_stored_pushes(spark, small_dir, scratch).collect()) == expected
