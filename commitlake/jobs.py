"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``raw_events.parquet``, ``archive_lines.parquet``,
``prior_contributions.parquet``) and returns the job's result DataFrame.

These are the public entry points of the library; the functions they compose
live in ``commitlake.operators``, ``commitlake.plans`` and
``commitlake.streaming``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.operators import analytics, audits, community, corrected, forks, gold, history, incremental, quality, schema_profile, silver, succession
from commitlake.plans import build, refresh, storage, views
from commitlake.plans.scheduled import ScheduledRuns
from commitlake.plans.storage import TableStore
from commitlake.plans.stored_contributions import StoredContributions
from commitlake.plans.stored_pushes import StoredPushes
from commitlake.streaming import streams
from commitlake.sources import archive
from commitlake.sources.archive_files import load_new_files
from commitlake.sources.tables import (
    ARCHIVE,
    BRONZE,
    OLDER,
    PRIOR_CONTRIBUTIONS,
    fresh_work_dir,
    read_bronze,
    read_table,
    store_once,
    table_path,
)

# Build timestamp the jobs write into updated_at columns and measure freshness
# and plausibility against: the end of the history these tables cover.
AS_OF = "2024-03-31 12:00:00"
DAY_BEFORE = "2024-03-30 12:00:00"


def prepare_session(spark: SparkSession) -> None:
    """Session settings every job relies on: UTC wall clock and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


class Silver:
    """Lazily built silver relations over one bronze input, shared by a job."""

    def __init__(self, bronze: DataFrame):
        self.bronze = bronze
        self.events = bronze

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Silver":
        prepare_session(spark)
        return cls(read_bronze(spark, data_dir))

    @property
    def typed(self) -> DataFrame:
        return silver.typed_events(self.events)

    @property
    def deliveries(self) -> DataFrame:
        """Pushes with repeated deliveries, for models that count distinct values only.

        These need no grouping by all of a push's values.
        """
        return silver.push_deliveries(self.events)

    @property
    def pushes(self) -> DataFrame:
        return silver.push_events(self.events)

    @property
    def forks(self) -> DataFrame:
        return silver.fork_events(self.events)

    @property
    def commits(self) -> DataFrame:
        return silver.push_commits(self.pushes)

    @property
    def merged(self) -> DataFrame:
        return silver.merged_events(self.deliveries, self.forks)

    @property
    def feed(self) -> DataFrame:
        """Single-parse push and fork rows, for distinct counts over the merged feed."""
        return silver.activity_feed(self.events)

    def repos(self, as_of=AS_OF) -> DataFrame:
        return gold.repo_dimension(self.deliveries, self.forks, as_of)

    def daily(self, as_of=AS_OF, ordered=True) -> DataFrame:
        return gold.daily_activity(self.feed, as_of, ordered=ordered)

    def teams(self, as_of=AS_OF) -> DataFrame:
        return gold.team_dimension(self.repos(as_of), self.forks)

    def weekly(self, as_of=AS_OF) -> DataFrame:
        return gold.team_weekly_activity(self.daily(as_of, ordered=False), self.repos(as_of))

    def team_performance(self, as_of=AS_OF) -> DataFrame:
        return gold.team_performance(
            self.teams(as_of), self.weekly(as_of), gold.team_fork_counts(self.forks), gold.team_push_cadence(self.pushes)
        )


class StoredSilver(Silver):
    """Silver relations for jobs that read several of them.

    Bronze text is read and parsed once. The parsed fields, the collapsed pushes
    and the marts that others join are stored in the shared folder when first
    used, so later steps read only the columns they need and restart from there
    if an executor is lost.
    """

    def __init__(self, bronze: DataFrame):
        super().__init__(bronze)
        self.events = store_once(silver.parsed_events(bronze), "parsed-events")
        self._stored: dict[str, DataFrame] = {}

    def _once(self, name: str, rows: DataFrame) -> DataFrame:
        if name not in self._stored:
            self._stored[name] = store_once(rows, name)
        return self._stored[name]

    @property
    def pushes(self) -> DataFrame:
        return silver.with_parsed_commits(self._once("pushes", silver.collapsed_deliveries(self.deliveries)))

    def repos(self, as_of=AS_OF) -> DataFrame:
        return self._once("repositories", super().repos(as_of))

    def daily(self, as_of=AS_OF, ordered=False) -> DataFrame:
        return self._once("daily-activity", super().daily(as_of, ordered=False))


# --- silver ---------------------------------------------------------------

def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Silver.load(spark, data_dir).typed


def push_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Silver.load(spark, data_dir).pushes


def push_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return Silver.load(spark, data_dir).commits


def push_commit_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.push_commit_positions(Silver.load(spark, data_dir).pushes)


def fork_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Silver.load(spark, data_dir).forks


def merged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Silver.load(spark, data_dir).merged


# --- gold -----------------------------------------------------------------

def repo_dimension(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return Silver.load(spark, data_dir).repos(as_of)


def daily_activity(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return Silver.load(spark, data_dir).daily(as_of)


def user_contributions(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return gold.user_contributions(Silver.load(spark, data_dir).deliveries, as_of)


def repo_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.repo_health(Silver.load(spark, data_dir).commits)


def team_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return Silver.load(spark, data_dir).teams()


def team_weekly_activity(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return Silver.load(spark, data_dir).weekly(as_of)


def team_fork_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.team_fork_counts(Silver.load(spark, data_dir).forks)


def team_push_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.team_push_cadence(Silver.load(spark, data_dir).pushes)


def owner_push_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each push with the time of the next push to any repository of its owner."""
    return succession.owner_push_gaps(Silver.load(spark, data_dir).pushes)


def team_performance(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return StoredSilver.load(spark, data_dir).team_performance(as_of)


def quality_metrics(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return gold.quality_metrics(Silver.load(spark, data_dir).pushes, as_of)


def freshness_report(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return gold.freshness_report(Silver.load(spark, data_dir).pushes, as_of)


# --- data quality -----------------------------------------------------------

def _check_relations(s: Silver, as_of, declared) -> dict[str, DataFrame]:
    """The relations that the declared checks name; others are not built."""
    relations = {
        "raw_events": lambda: s.bronze,
        "typed_events": lambda: s.typed,
        "push_events": lambda: s.pushes,
        "push_commits": lambda: s.commits,
        "repo_dimension": lambda: s.repos(as_of),
        "daily_activity": lambda: s.daily(as_of, ordered=False),
        "user_contributions": lambda: gold.user_contributions(s.deliveries, as_of),
        "team_performance": lambda: s.team_performance(as_of),
        "quality_metrics": lambda: gold.quality_metrics(s.pushes, as_of, ordered=False),
    }
    return {name: relations[name]() for name in declared}


def check_not_null(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return quality.not_null_counts(_check_relations(StoredSilver.load(spark, data_dir), as_of, quality.NOT_NULL))


def check_unique(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return quality.duplicate_values(_check_relations(StoredSilver.load(spark, data_dir), as_of, {c[0] for c in quality.UNIQUE}))


def check_unique_composite(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return quality.composite_key_duplicates(Silver.load(spark, data_dir).daily(as_of, ordered=False))


def check_accepted_values(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return quality.unaccepted_values(_check_relations(StoredSilver.load(spark, data_dir), as_of, {c[0] for c in quality.ACCEPTED_VALUES}))


def check_positive_value(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return quality.non_positive_counts(_check_relations(StoredSilver.load(spark, data_dir), as_of, {c[0] for c in quality.POSITIVE}))


def check_is_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unreadable_timestamps(Silver.load(spark, data_dir).typed)


def check_push_rules(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return quality.push_rule_violations(Silver.load(spark, data_dir).pushes, as_of)


def check_bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bronze_row_problems(Silver.load(spark, data_dir).bronze)


def check_relationships(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Rows that point to a repository or team missing from its dimension."""
    s = StoredSilver.load(spark, data_dir)
    pushes, forks, repos, daily = s.pushes, s.forks, s.repos(as_of), s.daily(as_of)
    return quality.orphan_counts({
        "push_events": pushes,
        "fork_events": forks,
        "repo_dimension": repos,
        "daily_activity": daily,
        "team_dimension": gold.team_dimension(repos, forks),
        "team_weekly_activity": gold.team_weekly_activity(daily, repos),
        "team_fork_counts": gold.team_fork_counts(forks),
        "team_push_cadence": gold.team_push_cadence(pushes),
    })


def test_suite(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Every declared check in one run, each document parsed once for all of them."""
    return quality.test_suite(_check_relations(StoredSilver.load(spark, data_dir), as_of, quality.NOT_NULL), as_of)


# --- incremental ------------------------------------------------------------

def _prior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRIOR_CONTRIBUTIONS)


def _landed_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive lines as they would land (earliest delivery per file), as bronze."""
    return archive.landed_documents(read_table(spark, data_dir, ARCHIVE))


def incremental_window(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Silver.load(spark, data_dir)
    return incremental.refresh_window(s.pushes, _prior(spark, data_dir))


def incremental_delete_insert(spark: SparkSession, data_dir: str, as_of=AS_OF, work_dir: str | None = None) -> DataFrame:
    """Upsert contributions from newly arrived archive documents into the stored table.

    The table is kept in buckets of users beside the one it starts from, which is never
    written to. Given the ``work_dir`` of an earlier run, only buckets with users of the
    batch are read and written.
    """
    prepare_session(spark)
    batch = gold.user_contributions(silver.push_deliveries(_landed_bronze(spark, data_dir)), as_of)
    stored = StoredContributions(spark, f"{work_dir or fresh_work_dir(spark, 'contributions')}/contributions", _prior(spark, data_dir))
    stored.upsert(batch, [])
    return stored.read()


def contributions_refresh_corrected(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    s = Silver.load(spark, data_dir)
    return incremental.corrected_refresh(s.deliveries, _prior(spark, data_dir), as_of)


def late_pushes_missed_by_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    pushes = silver.push_events(_landed_bronze(spark, data_dir))
    return incremental.pushes_behind_cutoff(pushes, _prior(spark, data_dir))


def incremental_build(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    s = Silver.load(spark, data_dir)
    store = TableStore(spark, fresh_work_dir(spark, "incremental-build"))
    return build.incremental_build(spark, s.bronze, store, as_of, _prior(spark, data_dir), views.folder(table_path(data_dir, BRONZE)))


def full_build(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    s = Silver.load(spark, data_dir)
    store = TableStore(spark, fresh_work_dir(spark, "full-build"))
    return build.full_build(spark, s.bronze, store, as_of, views.folder(table_path(data_dir, BRONZE)))


def build_in_namespace(spark: SparkSession, data_dir: str, as_of=AS_OF, prefix: str | None = None) -> DataFrame:
    """Build recent and older history in databases of their own, land the archive in the recent bronze, and count what each name then shows.

    Each build reads ``<prefix>_<build>_bronze.events`` and fills the database
    ``<prefix>_<build>``. Without a ``prefix`` the databases are new ones.
    """
    prepare_session(spark)
    work = fresh_work_dir(spark, "databases")
    prefix = prefix or f"commitlake_{uuid.uuid4().hex}"
    for name, table in (("recent", BRONZE), ("older", OLDER)):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{prefix}_{name}_bronze`")
        rows = read_table(spark, data_dir, table).select("event_data", F.col("event_time").cast("timestamp_ntz").alias("event_time"))
        storage.TableStore(spark, f"{work}/{name}-bronze", f"{prefix}_{name}_bronze").replace("events", rows)
        build.build_database(spark, f"{prefix}_{name}_bronze.events", f"{prefix}_{name}", f"{work}/{name}", as_of)
    _landed_bronze(spark, data_dir).write.insertInto(f"`{prefix}_recent_bronze`.events")
    recent, older = (build.database_counts(spark, f"{prefix}_{name}").select(F.lit(name).alias("build"), "*") for name in ("recent", "older"))
    return recent.unionByName(older)


def successive_runs(spark: SparkSession, data_dir: str, work_dir: str | None = None, times=(DAY_BEFORE, AS_OF)) -> DataFrame:
    """Scheduled runs at ``times``, each with the archive lines received by then; the contributions after the last.

    With a ``work_dir`` that earlier runs used, these continue from there.
    """
    s = Silver.load(spark, data_dir)
    runs = ScheduledRuns(spark, work_dir or fresh_work_dir(spark, "scheduled-runs"), s.bronze)
    lines = read_table(spark, data_dir, ARCHIVE)
    for as_of in times:
        result = runs.run(lines.where(F.col("received_at") <= F.lit(as_of).cast("timestamp_ntz")), as_of)
    return result


# --- opt-in corrections -----------------------------------------------------

def repo_dimension_fork_by_id(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    s = Silver.load(spark, data_dir)
    return gold.repo_dimension(s.deliveries, s.forks, as_of, fork_match="id")


def repo_health_by_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.repo_health(Silver.load(spark, data_dir).commits, keys=("push_repo_owner", "push_repo_name"))


def daily_activity_by_full_name(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    feed = silver.activity_feed(Silver.load(spark, data_dir).bronze, with_owner=True)
    return gold.daily_activity(feed, as_of, keys=("repo_owner", "repo_name"), ordered=False)


def team_activity_event_level(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Silver.load(spark, data_dir)
    return corrected.team_activity_event_level(s.pushes, s.forks)


# --- reports ----------------------------------------------------------------

def repo_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Silver.load(spark, data_dir)
    return analytics.repo_activity_summary(s.pushes, s.forks)


def branch_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.branch_activity(Silver.load(spark, data_dir).pushes)


def author_daily_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.author_daily_commits(Silver.load(spark, data_dir).commits)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.duplicate_deliveries(Silver.load(spark, data_dir).bronze)


def identity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.identity_changes(Silver.load(spark, data_dir).bronze)


def event_type_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.event_type_daily(Silver.load(spark, data_dir).typed)


def pull_request_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.pull_request_daily(Silver.load(spark, data_dir).bronze)


def issue_label_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.issue_label_daily(Silver.load(spark, data_dir).bronze)


def recording_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.recording_lag_daily(Silver.load(spark, data_dir).bronze)


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hourly_activity_profile(Silver.load(spark, data_dir).pushes)


def weekly_top_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekly_top_repositories(Silver.load(spark, data_dir).pushes)


def branch_lifetimes(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return history.branch_lifetimes(silver.push_deliveries(Silver.load(spark, data_dir).bronze), as_of)


def contributor_retention(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Retention over the archived and the current event documents together."""
    columns = ["event_data", "event_time"]
    bronze = Silver.load(spark, data_dir).bronze.select(columns).unionByName(read_table(spark, data_dir, OLDER).select(columns))
    return history.contributor_retention(silver.push_deliveries(bronze), as_of)


def pull_request_lead_time(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return history.pull_request_lead_time(Silver.load(spark, data_dir).bronze, as_of)


def repository_name_history(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return history.repository_name_history(Silver.load(spark, data_dir).bronze, as_of)


def _all_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent and older history together."""
    prepare_session(spark)
    return read_bronze(spark, data_dir).select("event_data").unionByName(read_table(spark, data_dir, OLDER).select("event_data"))


def issue_first_response(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return community.issue_first_response(_all_bronze(spark, data_dir), as_of)


def star_growth(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return community.star_growth(_all_bronze(spark, data_dir), as_of)


def related_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    return community.related_repositories(Silver.load(spark, data_dir).bronze)


def archive_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return audits.archive_delivery_report(read_table(spark, data_dir, ARCHIVE))


def audit_stored_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the stored contributions that a rebuild from all history would change."""
    return audits.audit_contributions(_prior(spark, data_dir), silver.push_deliveries(_all_bronze(spark, data_dir)))


def document_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema_profile.document_schema_profile(Silver.load(spark, data_dir).bronze)


def repeated_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.repeated_commits(Silver.load(spark, data_dir).commits)


def team_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.team_spelling_conflicts(Silver.load(spark, data_dir).teams())


def short_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.short_name_collisions(Silver.load(spark, data_dir).repos())


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_daily_active_users(Silver.load(spark, data_dir).feed)


def approx_repo_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_repo_contributors(Silver.load(spark, data_dir).commits)


def approx_message_length_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_message_length_median(Silver.load(spark, data_dir).commits)


def fork_network_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    return forks.fork_network_roots(Silver.load(spark, data_dir).forks)


def fork_network_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return forks.fork_network_sizes(fork_network_roots(spark, data_dir))


# --- stored layouts and views ---------------------------------------------

def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fork events as a live named view over the bronze folder."""
    prepare_session(spark)
    return views.register_fork_events_view(spark, table_path(data_dir, BRONZE))


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-commit table stored as a table, replaced in full on each run."""
    s = Silver.load(spark, data_dir)
    store = TableStore(spark, fresh_work_dir(spark, "tables"))
    return store.replace("push_commits", s.commits)


def partition_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged feed stored partitioned by event date; read back with the date column."""
    s = Silver.load(spark, data_dir)
    path = fresh_work_dir(spark, "merged-by-date")
    feed = storage.with_activity_date(s.merged, F.col("event_created_at"))
    storage.write_partitioned_by_date(feed, path, "activity_date")
    return storage.read_partitioned(spark, path, feed.schema)


def table_layout(spark: SparkSession, data_dir: str, partition_by=("event_type",), cluster_by=("repo_id", "event_created_at")) -> DataFrame:
    """Typed events stored by any of their columns and read back."""
    typed = Silver.load(spark, data_dir).typed
    path = fresh_work_dir(spark, "typed-events")
    storage.write_layout(typed, path, list(partition_by), list(cluster_by))
    return storage.read_layout(spark, path, typed.schema, list(partition_by))


def cluster_layout(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Daily activity partitioned by date, files clustered by repository name."""
    s = Silver.load(spark, data_dir)
    path = fresh_work_dir(spark, "daily-clustered")
    daily = s.daily(as_of, ordered=False)
    storage.write_partitioned_by_date(daily, path, "activity_date", cluster_by=["repo_name"])
    return storage.read_partitioned(spark, path, daily.schema).select(*daily.columns)


def daily_activity_partition_refresh(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Build daily activity, land the archive, then rewrite only the touched date partitions."""
    s = Silver.load(spark, data_dir)
    work = fresh_work_dir(spark, "daily-refresh")
    table = refresh.DailyActivityTable(spark, f"{work}/facts", f"{work}/daily_activity", as_of)
    table.build(s.bronze)
    landing = _landing(spark, work)
    landing.land(read_table(spark, data_dir, ARCHIVE))
    table.add(landing.committed_rows().select("event_data", "event_time"))
    return table.read()


# --- landing ----------------------------------------------------------------

def _landing(spark: SparkSession, work: str) -> archive.ArchiveLanding:
    return archive.ArchiveLanding(spark, f"{work}/bronze_landed", f"{work}/ledger", f"{work}/quarantine")


def land_archive_files(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Land new archive files into bronze; returns the rows appended by this run.

    Files that an earlier run landed in the same ``work_dir`` are not landed again.
    """
    prepare_session(spark)
    landing = _landing(spark, work_dir or fresh_work_dir(spark, "landing"))
    landing.land(read_table(spark, data_dir, ARCHIVE))
    return landing.own_rows()


def load_archive_folder(spark: SparkSession, folder: str, work_dir: str, until=None) -> DataFrame:
    """Load new compressed archive files under ``folder`` into bronze; returns the rows appended by this run.

    Only files are opened that no earlier run with the same ``work_dir`` has loaded.
    """
    prepare_session(spark)
    landing = _landing(spark, work_dir)
    load_new_files(landing, folder, until)
    return landing.own_rows()


def merge_stored_pushes(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Keep typed pushes stored by day, and merge newly landed archive documents into them.

    Bronze is parsed by the first run in a ``work_dir`` only. Later runs merge what was
    landed since, including landings whose merge had stopped.
    """
    prepare_session(spark)
    work = work_dir or fresh_work_dir(spark, "stored-pushes")
    stored = StoredPushes(spark, f"{work}/pushes")
    if stored.table.missing([BRONZE]):
        stored.merge(read_bronze(spark, data_dir), [BRONZE])
    landing = _landing(spark, work)
    landing.land(read_table(spark, data_dir, ARCHIVE))
    new = stored.table.missing(landing.landings())
    if new:
        stored.merge(landing.committed_rows(spark.createDataFrame([(i,) for i in new], "landing_id string")), new)
    return stored.read()


def restart_landing_after_stop(spark: SparkSession, data_dir: str, stops: int = 2) -> DataFrame:
    """Land the archive in runs that stop part-way, resuming from the ledger.

    The first ``stops`` runs each stop after about a third of the files (two
    commit units per run); the last run finishes. What the runs committed
    together is returned and equals one uninterrupted landing.
    """
    prepare_session(spark)
    landing = _landing(spark, fresh_work_dir(spark, "landing-restart"))
    lines = read_table(spark, data_dir, ARCHIVE)
    files = archive.earliest_deliveries(lines).count()
    per_run = max(1, -(-files // (stops + 1)))
    for _ in range(stops):
        landing.land(lines, max_files=per_run, files_per_commit=max(1, -(-per_run // 2)))
    landing.land(lines)
    return landing.committed_rows()


# --- streaming --------------------------------------------------------------

def _bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return streams.stream_source(spark, table_path(data_dir, BRONZE), read_bronze(spark, data_dir).schema)


def stream_typed_events(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or fresh_work_dir(spark, "stream-typed")
    streams.stream_to_files(streams.typed_events_stream(_bronze_stream(spark, data_dir)), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def stream_fork_events(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or fresh_work_dir(spark, "stream-forks")
    streams.stream_to_files(streams.fork_events_stream(_bronze_stream(spark, data_dir)), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def stream_daily_activity(spark: SparkSession, data_dir: str, as_of=AS_OF, work_dir: str | None = None) -> DataFrame:
    work = work_dir or fresh_work_dir(spark, "stream-daily")
    job = streams.DailyActivityStream(spark, f"{work}/facts", f"{work}/result", as_of)
    streams.run_foreach_batch(_bronze_stream(spark, data_dir), job.process_batch, f"{work}/checkpoint")
    return job.result()


def stream_quality_metrics(spark: SparkSession, data_dir: str, as_of=AS_OF, work_dir: str | None = None) -> DataFrame:
    work = work_dir or fresh_work_dir(spark, "stream-quality")
    job = streams.QualityMetricsStream(spark, f"{work}/facts", f"{work}/result", as_of)
    streams.run_foreach_batch(_bronze_stream(spark, data_dir), job.process_batch, f"{work}/checkpoint")
    return job.result()


def _archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    schema = read_table(spark, data_dir, ARCHIVE).schema
    return streams.stream_source(spark, table_path(data_dir, ARCHIVE), schema)


def stream_land_archive(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or fresh_work_dir(spark, "stream-landing")
    landing = _landing(spark, work)
    streams.run_foreach_batch(_archive_stream(spark, data_dir), streams.landing_handler(landing), f"{work}/checkpoint")
    return landing.committed_rows()


def stream_contributions_upsert(spark: SparkSession, data_dir: str, as_of=AS_OF, work_dir: str | None = None) -> DataFrame:
    work = work_dir or fresh_work_dir(spark, "stream-upsert")
    job = streams.ContributionsUpsertStream(spark, _landing(spark, work), f"{work}/contributions", _prior(spark, data_dir), as_of)
    streams.run_foreach_batch(_archive_stream(spark, data_dir), job.process_batch, f"{work}/checkpoint")
    return job.result()
