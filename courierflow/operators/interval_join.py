"""The status/position join: pairs of one courier within a time window.

Every status s and position p with the same key and
|p.rowtime - s.rowtime| <= window form a pair; the pair's record time is the
later of the two.  The band condition is turned into an equi-join by cutting
time into buckets as wide as the window: a position falls in one bucket, and
a status is copied to the (at most three) buckets its band touches, so each
pair meets exactly once.  The join key (courier, bucket) spreads a hot
courier over all of its buckets, and adaptive execution splits any bucket
that is still too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierflow.config import JOIN_WINDOW_MS


def floor_div(x: Column, n: int) -> Column:
    """Integer floor division of a long column by a positive constant."""
    return ((x - F.pmod(x, F.lit(n))) / F.lit(n)).cast("long")


def interval_join(statuses: DataFrame, positions: DataFrame, window_ms: int = JOIN_WINDOW_MS, nested: bool = True) -> DataFrame:
    """Status/position pairs within `window_ms` of each other, ends included.

    `statuses` needs seq, coursierId, statut, firstName, lastName, rowtime;
    `positions` needs seq, coursierId, rowtime and latitude, longitude
    (flat) or position (nested).  Null keys never join.  Columns:
    status_seq, position_seq, coursierId, firstName, lastName, statut,
    position (or latitude, longitude), rowtime.
    """
    bucket = window_ms
    s = (
        statuses.where(F.col("coursierId").isNotNull())
        .select(
            "coursierId",
            F.col("seq").alias("status_seq"),
            F.col("rowtime").alias("s_rowtime"),
            "firstName", "lastName", "statut",
        )
        .withColumn(
            "bucket",
            F.explode(F.sequence(
                floor_div(F.col("s_rowtime") - F.lit(window_ms), bucket),
                floor_div(F.col("s_rowtime") + F.lit(window_ms), bucket),
            )),
        )
    )
    pos_cols = ["position"] if nested else ["latitude", "longitude"]
    p = (
        positions.where(F.col("coursierId").isNotNull())
        .select(
            "coursierId",
            F.col("seq").alias("position_seq"),
            F.col("rowtime").alias("p_rowtime"),
            *pos_cols,
        )
        .withColumn("bucket", floor_div(F.col("p_rowtime"), bucket))
    )
    pairs = s.join(p, ["coursierId", "bucket"]).where(
        F.abs(F.col("p_rowtime") - F.col("s_rowtime")) <= F.lit(window_ms)
    )
    return pairs.select(
        "status_seq", "position_seq", "coursierId", "firstName", "lastName", "statut",
        *pos_cols,
        F.greatest("s_rowtime", "p_rowtime").alias("rowtime"),
    )
