"""Record times: `rowtime` is epoch milliseconds, `ts` the same instant as a timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_ts(rowtime: Column) -> Column:
    """Epoch milliseconds as a UTC timestamp with millisecond precision."""
    return F.timestamp_millis(rowtime)
