"""Time literals and intervals. The run time is always passed in; nothing reads the clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(value) -> int:
    """Epoch seconds of a timestamp given as datetime (naive means UTC), ISO text or a number."""
    if isinstance(value, (int, float)):
        return int(value)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return int(value.timestamp())
    raise TypeError(f"not a time: {value!r}")


def ts_lit(value, offset_seconds: int = 0) -> Column:
    """A timestamp literal ``value + offset_seconds``; Catalyst folds it, so it reaches the scan."""
    return F.timestamp_seconds(F.lit(epoch_seconds(value) + int(offset_seconds)))


def utc(value) -> dt.datetime:
    return dt.datetime.fromtimestamp(epoch_seconds(value), tz=dt.timezone.utc)
