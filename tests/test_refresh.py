"""The refresh of stored daily activity."""

from commitlake.operators import gold, silver
from commitlake.plans import refresh
from compare import rows_multiset
from events import T0, bronze, fork, push


def test_stored_facts_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(refresh, "FACTS_PER_TASK", 3)
    events = bronze(spark, [push(str(k)) for k in range(9)] + [fork("10"), push("1")]).coalesce(1)
    daily = refresh.daily_from_facts(refresh.activity_facts(events), T0)
    assert "RepartitionByExpression [event_id" in (plan := daily._jdf.queryExecution().optimizedPlan().toString()) and "], 4" in plan
    assert rows_multiset(daily.collect()) == rows_multiset(gold.daily_activity(silver.activity_feed(events), T0, ordered=False).collect())
