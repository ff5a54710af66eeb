"""Live views of events, and builds into named databases."""

import os

import pytest

from commitlake import jobs
from commitlake.operators import silver
from commitlake.plans import build
from compare import rows_multiset
from events import bronze

MODELS = {"typed_events": silver.typed_events, "push_events": silver.push_events, "fork_events": silver.fork_events}


def assert_views_agree(spark, rows, database=None):
    for name, model in MODELS.items():
        shown = spark.table(name if database is None else f"{database}.{name}")
        expected = model(rows)
        assert [(f.name, f.dataType.simpleString()) for f in shown.schema] == [(f.name, f.dataType.simpleString()) for f in expected.schema], name
        assert rows_multiset(shown.collect()) == rows_multiset(expected.collect()), name


def test_builds_in_databases_do_not_meet(spark, small_dir):
    got = {(r.build, r.relation): (r.kind, r.row_count) for r in jobs.build_in_namespace(spark, small_dir, prefix="separate").collect()}
    assert len(got) == 22
    recent = {r.relation: r.row_count for r in jobs.full_build(spark, small_dir).collect()}
    landed = jobs.land_archive_files(spark, small_dir).count()
    for name in build.TABLES:
        assert got["recent", name] == ("table", recent[name])
    assert got["recent", "typed_events"] == ("view", recent["typed_events"] + landed)
    older = spark.read.parquet(os.path.join(small_dir, "older_events.parquet"))
    assert got["older", "typed_events"] == ("view", older.count())
    assert got["older", "push_events"] == ("view", silver.push_events(older).count())
    assert spark.table("separate_older.push_commits").count() == got["older", "push_commits"][1]
