"""Incremental refresh of the per-user contributions table.

The stored table is refreshed from recent pushes by delete-and-insert on
``user_id``: the refresh window starts one day before the stored high-water
mark (the newest ``last_contribution_date``), the window's pushes are
aggregated, and every stored row of a user present in that batch is replaced.

The high-water mark is a one-row aggregate used as a scalar subquery, so it
is computed once and compared on the executors; no join and no driver
round-trip is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.functions.expressions import as_of_literal, hours_between
from commitlake.operators.gold import (
    USER_CONTRIBUTION_COLUMNS,
    contributions_from_rows,
    qualifying_contributions,
)
from commitlake.sources.tables import store_once

LATE_ALLOWANCE_HOURS = 24


def _allowance() -> Column:
    return F.expr(f"INTERVAL {LATE_ALLOWANCE_HOURS} HOURS")


def high_water_mark(target: DataFrame) -> Column:
    """max(last_contribution_date) of the stored table as a scalar subquery (null if empty)."""
    return target.select(F.max("last_contribution_date")).scalar()


def refresh_cutoff(target: DataFrame) -> Column:
    """Start of the refresh window: high-water mark less exactly 24 hours."""
    return high_water_mark(target) - _allowance()


def capped_cutoff(target: DataFrame, as_of) -> Column:
    """Cutoff from the mark capped at ``as_of``, so a future-dated row cannot skip real data."""
    hwm = high_water_mark(target)
    # least() skips nulls, so an empty target must stay null explicitly.
    mark = F.when(hwm.isNotNull(), F.least(hwm, as_of_literal(as_of)))
    return mark - _allowance()


def refresh_window(pushes: DataFrame, target: DataFrame) -> DataFrame:
    """Qualifying push rows at or after the cutoff (none when the target is empty)."""
    rows = qualifying_contributions(pushes)
    return rows.where(F.col("event_created_at") >= refresh_cutoff(target))


def delete_insert(target: DataFrame, batch: DataFrame, key: str = "user_id") -> DataFrame:
    """Target rows whose key is absent from the batch, plus every batch row.

    A batch key removes all target rows holding it (a user under any login).
    The anti-join shuffles the target once on the key; the batch is reduced to
    its distinct keys first. Idempotent for a fixed batch, which is stored so
    that its two uses compute it once.
    """
    batch = store_once(batch, "refreshed-rows")
    keys = batch.select(key).distinct()
    kept = target.join(keys, key, "left_anti")
    return kept.select(*USER_CONTRIBUTION_COLUMNS).unionByName(batch.select(*USER_CONTRIBUTION_COLUMNS))


def incremental_refresh(pushes: DataFrame, target: DataFrame, as_of) -> DataFrame:
    """Lookback refresh: batch users keep only their window totals."""
    batch = contributions_from_rows(refresh_window(pushes, target), as_of)
    return delete_insert(target, batch)


def corrected_refresh(pushes: DataFrame, target: DataFrame, as_of) -> DataFrame:
    """Refresh that recomputes each affected user's lifetime totals.

    Affected users are those with a qualifying push at or after the capped
    cutoff; their rows are rebuilt from all their pushes (a semi-join on the
    affected ids), other stored rows stay. An empty target behaves as a first
    build: its cutoff is null, which admits every user.
    """
    rows = store_once(qualifying_contributions(pushes), "contribution-rows")
    cutoff = capped_cutoff(target, as_of)
    affected = rows.where(cutoff.isNull() | (F.col("event_created_at") >= cutoff)).select("user_id").distinct()
    recomputed = contributions_from_rows(rows.join(affected, "user_id", "left_semi"), as_of)
    kept = target.join(affected, "user_id", "left_anti")
    return kept.select(*USER_CONTRIBUTION_COLUMNS).unionByName(recomputed)


def pushes_behind_cutoff(pushes: DataFrame, target: DataFrame) -> DataFrame:
    """Pushes created before the refresh cutoff, which a lookback refresh never counts."""
    cutoff = refresh_cutoff(target)
    ts = F.col("push_event_created_at")
    return pushes.where(F.col("push_user_id").isNotNull() & ts.isNotNull() & (ts < cutoff)).select(
        "event_id",
        "push_user_id",
        "push_event_created_at",
        hours_between(ts, cutoff).cast("bigint").alias("lateness_hours"),
    )
