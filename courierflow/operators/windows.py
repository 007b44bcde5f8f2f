"""Distinct free couriers per time window, with the windows' grace rule.

Windows are aligned to the epoch.  A record is counted in a window unless,
when it arrived, the log had already shown a record time more than `grace`
past that window's end; "already shown" is the running maximum of rowtime
over the records with a smaller seq, computed by a skew-safe ordered scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.config import FREE_STATUS, HOP_ADVANCE_MS, WINDOW_GRACE_MS, WINDOW_SIZE_MS
from courierflow.operators.ordered import prefix_max
from courierflow.operators.tables import is_free


def _interval(ms: int) -> str:
    return f"{ms} milliseconds"


def counted_records(statuses: DataFrame, size_ms: int, advance_ms: int, grace_ms: int, free_status: str = FREE_STATUS,
                    newest: int | None = None) -> DataFrame:
    """Free records with a key, one row per window they count in.

    `statuses` is the whole typed status stream (seq, coursierId, statut,
    rowtime, ts): every record moves the running maximum, free or not.  Given a
    later part of the stream, `newest` is the greatest rowtime before that part.
    Columns: window_start, window_end, coursierId.
    """
    seen = prefix_max(statuses.select("seq", "coursierId", "statut", "rowtime", "ts"), "rowtime", ["seq"], out="seen_before")
    if newest is not None:
        seen = seen.withColumn("seen_before", F.greatest("seen_before", F.lit(newest)))
    free = seen.where(is_free("statut", free_status) & F.col("coursierId").isNotNull())
    windowed = free.select(
        F.window("ts", _interval(size_ms), _interval(advance_ms)).alias("w"), "coursierId", "seen_before"
    )
    end_ms = F.unix_millis(F.col("w.end"))
    kept = windowed.where(F.col("seen_before").isNull() | (F.col("seen_before") <= end_ms + F.lit(grace_ms)))
    return kept.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "coursierId"
    )


def distinct_per_window(
    statuses: DataFrame,
    size_ms: int = WINDOW_SIZE_MS,
    advance_ms: int = HOP_ADVANCE_MS,
    grace_ms: int = WINDOW_GRACE_MS,
    count_col: str = "distinct_couriers",
    approximate: bool = False,
    rsd: float = 0.01,
) -> DataFrame:
    """One row per window with a counted record: window_start, window_end, distinct count.

    Exact counts deduplicate (window, courier) first, so a courier that
    reports all day costs one row per window.  The approximate count uses
    HyperLogLog++ (`approx_count_distinct`), fixed memory per window.
    """
    counted = counted_records(statuses, size_ms, advance_ms, grace_ms)
    if approximate:
        estimate = F.greatest(F.approx_count_distinct("coursierId", rsd), F.lit(1)).cast("long")
        return counted.groupBy("window_start", "window_end").agg(estimate.alias(count_col))
    return (
        counted.distinct()
        .groupBy("window_start", "window_end")
        .agg(F.count(F.lit(1)).cast("long").alias(count_col))
    )
