"""Status periods: what a courier's status was from when to when, and at any moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.operators.ordered import prefix_max, previous_row
from courierflow.operators.tables import latest_by

ORDER = ["rowtime", "seq"]


def status_periods(records: DataFrame) -> DataFrame:
    """Columns (first_seq, coursierId, statut, valid_from, valid_to, records), times in epoch milliseconds.

    `records` has seq, coursierId, statut, rowtime and `gone`, which marks that the courier left the
    fleet.  In order of (rowtime, seq), a period starts with a courier's first status, a status after
    they were gone, or another status than before.  It ends when the next one starts or the
    courier is gone; `valid_to` is null while it lasts.
    """
    keyed = records.where(F.col("coursierId").isNotNull()).select("coursierId", "seq", "rowtime", "statut", "gone")
    rows = previous_row(keyed, ["coursierId"], ORDER, ["gone", "statut"])
    changed = F.coalesce("prev_gone", F.lit(True)) | ~F.col("prev_statut").eqNullSafe(F.col("statut"))
    rows = rows.select(*keyed.columns, (~F.col("gone") & changed).alias("starts"), (F.col("gone") & ~F.coalesce("prev_gone", F.lit(True))).alias("ends"))
    events = rows.where("starts or ends").select("coursierId", *ORDER, "statut", "starts")
    followed = previous_row(events, ["coursierId"], ORDER, ["starts", "seq", "rowtime", "statut"])
    closed = followed.where("prev_starts").select(
        F.col("prev_seq").alias("first_seq"), "coursierId", F.col("prev_statut").alias("statut"), F.col("prev_rowtime").alias("valid_from"), F.col("rowtime").alias("valid_to"))
    last = latest_by(events, ["coursierId"], ORDER, events.columns).where("starts")
    lasting = last.select(F.col("seq").alias("first_seq"), "coursierId", "statut", F.col("rowtime").alias("valid_from"), F.lit(None).cast("long").alias("valid_to"))
    begun = rows.where("not gone").withColumn("start", F.when(F.col("starts"), F.struct(*ORDER)))
    counted = prefix_max(begun, "start", ORDER, ["coursierId"], out="period", inclusive=True)
    counts = counted.groupBy(F.col("period.seq").alias("first_seq")).agg(F.count("*").alias("records"))
    return closed.unionByName(lasting).join(counts, "first_seq")


def with_period_then(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """`rows` (with coursierId, rowtime and a unique seq) with `period_then`: the courier's status period at that time.

    It is a struct of valid_from, first_seq, valid_to and statut, null when the courier had no status.
    Rows and periods are merged in order of time, so a courier with very many rows is spread over tasks.
    """
    moments = rows.select("*", F.col("rowtime").alias("_at"), F.lit(1).alias("_kind"), F.col("seq").alias("_tie"))
    starts = periods.select("coursierId", F.col("valid_from").alias("_at"), F.lit(0).alias("_kind"), F.col("first_seq").alias("_tie"),
                            F.struct("valid_from", "first_seq", "valid_to", "statut").alias("_period"))
    merged = prefix_max(moments.unionByName(starts, allowMissingColumns=True), "_period", ["_at", "_kind", "_tie"], ["coursierId"], out="_last", inclusive=True)
    valid = F.col("_last.valid_to").isNull() | (F.col("rowtime") < F.col("_last.valid_to"))
    return merged.where("_kind = 1").select(*rows.columns, F.when(valid, F.col("_last")).alias("period_then"))


def with_status_then(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """`rows` with `status_then`: the courier's status at that time, null when the courier had none."""
    return with_period_then(rows, periods).select(*rows.columns, F.col("period_then.statut").alias("status_then"))
