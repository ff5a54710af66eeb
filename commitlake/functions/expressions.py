"""Scalar expressions shared by the models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.date(1970, 1, 1)


def as_of_literal(as_of: dt.datetime | str | None) -> Column:
    """Build timestamp for the run, as timestamp_ntz; the current local time when None."""
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return F.lit(as_of).cast("timestamp_ntz")


def hour_index(ts: Column) -> Column:
    """Whole hours since the epoch of a timestamp_ntz, after truncating to the hour.

    Built from the date and the hour of day so it does not depend on the session
    time zone.
    """
    return (F.datediff(F.to_date(ts), F.lit(EPOCH)).cast("bigint") * 24 + F.hour(ts)).cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    """Hour boundaries crossed from ``start`` to ``end`` (negative if end is earlier)."""
    return hour_index(end) - hour_index(start)


def day_start(ts: Column) -> Column:
    """Midnight of the timestamp's day, as timestamp_ntz."""
    return F.to_date(ts).cast("timestamp_ntz")


def week_start(d: Column) -> Column:
    """Monday on or before the date."""
    return F.trunc(F.to_date(d), "week")


def team_key(owner: Column) -> Column:
    """Owner spelling normalised: surrounding spaces removed, then lower case."""
    return F.lower(F.trim(owner))


def round2_ratio(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to 2 places, exactly; null if den is 0.

    Integer arithmetic avoids the double rounding a decimal quotient of limited
    scale would introduce. Inputs are non-negative counts.
    """
    a = num.cast("bigint") * 200 + den.cast("bigint")
    b = den.cast("bigint") * 2
    whole = (a - F.pmod(a, b)) / b  # exact: a - (a mod b) is a multiple of b
    return F.when(den != 0, (whole / F.lit(100.0)).cast("double"))


def null_safe_greatest(floor_value: int, x: Column) -> Column:
    """greatest(floor_value, x), but null when x is null."""
    return F.when(x.isNotNull(), F.greatest(F.lit(floor_value), x))
