"""Time expressions that do not depend on the session time zone.

Test and lake timestamps are wall-clock values without zone
(``timestamp_ntz``); these helpers keep arithmetic on them exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal from ISO text or a naive datetime."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def micros(col: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp, as bigint."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), c)


def diff_micros(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in microseconds."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e)


def floor_seconds(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in whole seconds, rounded down (also for negative gaps)."""
    return F.floor(diff_micros(start, end) / F.lit(1_000_000)).cast("bigint")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in hours, as double."""
    return diff_micros(start, end) / F.lit(3_600_000_000.0)


def zero_padded_keys(ts: str | Column, grain: str = "day") -> list[Column]:
    """Partition-key columns year, month, day (and hour) as zero-padded text."""
    c = F.col(ts) if isinstance(ts, str) else ts
    keys = [F.date_format(c, "yyyy").alias("year"), F.date_format(c, "MM").alias("month"),
            F.date_format(c, "dd").alias("day")]
    if grain == "hour":
        keys.append(F.date_format(c, "HH").alias("hour"))
    elif grain != "day":
        raise ValueError(f"grain must be 'day' or 'hour', not {grain!r}")
    return keys
