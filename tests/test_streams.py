"""Streaming jobs end equal to their batch models."""

import glob

from commitlake import jobs
from compare import rows_multiset
from events import bronze


def _same(a, b):
    assert a.columns == b.columns
    assert rows_multiset(a.collect()) == rows_multiset(b.collect())


def test_stream_typed_and_fork_events(spark, small_dir):
    _same(jobs.stream_typed_events(spark, small_dir), jobs.typed_events(spark, small_dir))
    _same(jobs.stream_fork_events(spark, small_dir), jobs.fork_events(spark, small_dir))


def test_stream_daily_activity_and_quality(spark, small_dir):
    _same(jobs.stream_daily_activity(spark, small_dir), jobs.daily_activity(spark, small_dir))
    _same(jobs.stream_quality_metrics(spark, small_dir), jobs.quality_metrics(spark, small_dir))


def test_stream_landing_equals_batch_landing(spark, small_dir):
    _same(jobs.stream_land_archive(spark, small_dir), jobs.land_archive_files(spark, small_dir))
    _same(jobs.restart_landing_after_stop(spark, small_dir), jobs.land_archive_files(spark, small_dir))


def test_stream_upsert_over_one_batch_equals_delete_insert(spark, small_dir):
    _same(jobs.stream_contributions_upsert(spark, small_dir), jobs.incremental_delete_insert(spark, small_dir))


def test_streams_read_a_table_that_is_a_folder(spark, small_dir, scratch):
    for table in ("raw_events", "archive_lines", "prior_contributions"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    _same(jobs.stream_typed_events(spark, scratch), jobs.typed_events(spark, small_dir))
    _same(jobs.stream_daily_activity(spark, scratch), jobs.daily_activity(spark, small_dir))
    _same(jobs.stream_land_archive(spark, scratch), jobs.land_archive_files(spark, small_dir))
