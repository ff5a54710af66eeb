"""Layouts by any columns, relationship checks, and runs that continue from a kept folder."""

from collections import Counter

from pyspark.sql import functions as F

from commitlake import jobs
from commitlake.operators import quality, silver
from commitlake.plans.scheduled import ScheduledRuns

VALUES = [None, "", "null", "v", "001", "1", "2024-01-01", "A", "a", " a ", "a/b", "k=v", "100%", "%41", "~41", "ä\U0001f600", "__HIVE_DEFAULT_PARTITION__", "a+b", "x\ny", "."]


def test_orphans(spark):
    child = spark.createDataFrame([("a",), ("a",), ("b",), ("B",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "id string")
    rows = quality.orphan_counts({"c": child, "p": parent, "none": child.limit(0)}, [("c", "k", "p", "id"), ("none", "k", "p", "id")]).collect()
    assert {tuple(r)[0:1] + tuple(r)[4:] for r in rows} == {("c", 4, 1, "fail"), ("none", 0, 0, "pass")}


def test_successive_runs_equal_one_build(spark, small_dir, scratch):
    columns = [c for c in jobs.gold.USER_CONTRIBUTION_COLUMNS if c != "updated_at"]
    after_two = jobs.successive_runs(spark, small_dir, scratch).collect()
    bronze = jobs.read_bronze(spark, small_dir).select("event_data", "event_time").unionByName(jobs._landed_bronze(spark, small_dir))
    whole = jobs.gold.user_contributions(jobs.silver.push_events(bronze), jobs.AS_OF)
    assert Counter(tuple(r[c] for c in columns) for r in after_two) == Counter(map(tuple, whole.select(columns).collect()))
    again = jobs.successive_runs(spark, small_dir, scratch, times=["2024-04-02 00:00:00"]).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, after_two))


def test_later_runs_parse_only_what_landed_since(spark, small_dir, scratch, monkeypatch):
    parsed, parse = [], silver.parsed_events
    monkeypatch.setattr(silver, "parsed_events", lambda bronze: parsed.append(bronze.count()) or parse(bronze))
    bronze, lines = jobs.read_bronze(spark, small_dir), jobs.read_table(spark, small_dir, jobs.ARCHIVE)
    runs, sizes = ScheduledRuns(spark, scratch, bronze), []
    for as_of in (jobs.DAY_BEFORE, jobs.AS_OF, jobs.AS_OF):
        runs.run(lines.where(F.col("received_at") <= F.lit(as_of).cast("timestamp_ntz")), as_of)
        sizes.append(runs.documents().count())
    assert parsed == [sizes[0], sizes[1] - sizes[0]] and 0 < parsed[1] < parsed[0] and sizes[2] == sizes[1]
    everything = parse(bronze.select("event_data", "event_time").unionByName(runs.landing.committed_rows().select("event_data", "event_time")))
    text = F.to_json(F.struct("doc", "has_id"))
    assert Counter(map(tuple, runs.documents().select(text).collect())) == Counter(map(tuple, everything.select(text).collect()))


def test_second_landing_appends_nothing(spark, small_dir, scratch):
    first = jobs.land_archive_files(spark, small_dir, scratch)
    assert first.count() > 0
    assert jobs.land_archive_files(spark, small_dir, scratch).count() == 0
