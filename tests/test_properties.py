"""Results do not depend on input row order or partitioning, and refreshes are idempotent."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from commitlake.operators import gold, incremental, silver
from commitlake.sources.tables import read_bronze
from compare import rows_multiset

AS_OF = "2024-03-31 12:00:00"


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 7))
def test_order_and_partitioning_do_not_matter(spark, small_dir, seed, parts):
    bronze = read_bronze(spark, small_dir)
    shuffled = bronze.orderBy(F.rand(seed)).repartition(parts)
    for build in (
        lambda b: silver.push_events(b),
        lambda b: gold.daily_activity(silver.activity_feed(b), AS_OF, ordered=False),
        lambda b: gold.team_push_cadence(silver.push_events(b)),
    ):
        assert rows_multiset(build(bronze).collect()) == rows_multiset(build(shuffled).collect())


def test_commit_rows_equal_sum_of_commit_counts(spark, small_dir):
    pushes = silver.push_events(read_bronze(spark, small_dir))
    total = pushes.agg(F.sum("number_of_commits")).first()[0]
    assert silver.push_commits(pushes).count() == total


def test_delete_insert_is_idempotent_on_real_tables(spark, small_dir):
    from commitlake import jobs

    prior = jobs.read_table(spark, small_dir, "prior_contributions")
    batch = gold.user_contributions(silver.push_events(read_bronze(spark, small_dir)), AS_OF)
    once = incremental.delete_insert(prior, batch)
    twice = incremental.delete_insert(once, batch)
    assert rows_multiset(once.collect()) == rows_multiset(twice.collect())
