"""Keyed tables reduced from logs and pair streams, and their change feeds.

A table keeps the last value per key.  Reductions use `max_by` over an
ordering struct, which Spark aggregates partially on each partition before
the shuffle, so a hot key costs one row per partition, not one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.config import FREE_STATUS
from courierflow.operators.ordered import previous_row

PAIR_ORDER = ["rowtime", "status_seq", "position_seq"]
COURIER_COLUMNS = ["coursierId", "firstName", "lastName", "statut", "position", "rowtime", "status_seq", "position_seq"]
STATUS_TABLE_COLUMNS = ["courier_key", "id", "statut", "firstName", "lastName", "seq", "rowtime"]


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row last in `order`."""
    keys, order = list(keys), list(order)
    carried = [c for c in values if c not in keys]
    winner = F.max_by(F.struct(*[F.col(c) for c in carried]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(winner.alias("_w")).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in carried])


def latest_status(ingested: DataFrame, apply_tombstones: bool = False) -> DataFrame:
    """The status table: per courier key, the good status record with the greatest seq.

    `ingested` is the strict decoding of the status log.  Records with a
    null key are dropped; bad records, tombstones included, delete nothing
    unless `apply_tombstones` is set, in which case a tombstone later than
    the key's last good record removes the key.
    """
    return merge_status_records(None, ingested, apply_tombstones).where(F.col("good")).select(*STATUS_TABLE_COLUMNS)


def merge_status_records(stored: DataFrame | None, ingested: DataFrame, apply_tombstones: bool = False) -> DataFrame:
    """The newest record per courier key of a stored result of this function and newly ingested records.

    With `apply_tombstones`, a key's newest record may be a tombstone: a row that is not `good`.
    """
    counts = F.col("good") | (F.col("reason") == F.lit("tombstone")) if apply_tombstones else F.col("good")
    columns = [*STATUS_TABLE_COLUMNS, "good"]
    rows = ingested.where(F.col("courier_key").isNotNull() & counts).select(*columns)
    return latest_by(rows if stored is None else rows.unionByName(stored.select(*columns)), ["courier_key"], ["seq"], columns)


def merge_status_table(stored: DataFrame, batch_ingested: DataFrame) -> DataFrame:
    """Upsert a batch into a stored status table: the greater seq wins per key.

    Idempotent: merging the same batch again changes nothing.
    """
    fresh = batch_ingested.where(F.col("good") & F.col("courier_key").isNotNull()).select(*STATUS_TABLE_COLUMNS)
    return latest_by(stored.select(*STATUS_TABLE_COLUMNS).unionByName(fresh), ["courier_key"], ["seq"], STATUS_TABLE_COLUMNS)


def courier_table(pairs: DataFrame) -> DataFrame:
    """Per courier, its last joined pair in (rowtime, status_seq, position_seq) order."""
    keyed = pairs.where(F.col("coursierId").isNotNull())
    return latest_by(keyed, ["coursierId"], PAIR_ORDER, COURIER_COLUMNS)


def merge_courier_table(stored: DataFrame, batch_pairs: DataFrame) -> DataFrame:
    """Upsert new pairs into a stored courier table; the later pair wins per courier.

    Order-independent and idempotent, so batches may be merged in any order
    or twice.
    """
    fresh = batch_pairs.where(F.col("coursierId").isNotNull()).select(*COURIER_COLUMNS)
    return latest_by(stored.select(*COURIER_COLUMNS).unionByName(fresh), ["coursierId"], PAIR_ORDER, COURIER_COLUMNS)


def is_free(statut_col: str = "statut", free_status: str = FREE_STATUS):
    """True when the status is exactly the free status; NULL is not free."""
    return F.coalesce(F.col(statut_col) == F.lit(free_status), F.lit(False))


def free_couriers(table: DataFrame, free_status: str = FREE_STATUS) -> DataFrame:
    """Rows of the courier table whose status is exactly the free status.

    Filtering follows the reduction, so a courier whose last pair is not
    free is absent even if an earlier pair was free.
    """
    return table.where(is_free("statut", free_status))


CHANGE_COLUMNS = ["status_seq", "position_seq", "coursierId", "op", "delta", "rowtime", "firstName", "lastName", "statut", "position"]


def free_courier_changes(pairs: DataFrame, free_status: str = FREE_STATUS, chunks: int | None = None) -> DataFrame:
    """Change feed of the free-courier table, from the pairs in per-courier order.

    A free pair gives an upsert (delta 1 when the courier was not free
    before, 0 when it already was); a non-free pair after a free one gives a
    delete (delta -1); other pairs give nothing.  Columns: status_seq,
    position_seq, coursierId, op, delta, rowtime, firstName, lastName,
    statut, position (the last four NULL for deletes).
    """
    return followed_changes(pairs, None, free_status, chunks).where(F.col("op").isNotNull())


def followed_changes(pairs: DataFrame, newest: DataFrame | None, free_status: str = FREE_STATUS, chunks: int | None = None) -> DataFrame:
    """The change feed going on after `newest`, which has each courier's newest pair so far and whether it was free.

    Pairs that are not newer change nothing, and a pair that comes twice counts once.  Pairs without a
    change are rows without an `op`: a feed that keeps them says which pair was each courier's newest
    (see `newest_of`).  `newest` has the columns coursierId, rowtime, status_seq, position_seq, matched.
    """
    values = ["firstName", "lastName", "statut", "position"]
    flagged = pairs.where(F.col("coursierId").isNotNull()).select(*PAIR_ORDER, "coursierId", *values, is_free("statut", free_status).alias("matched"), F.lit(True).alias("_new"))
    if newest is not None:
        last = newest.select("coursierId", F.struct(*PAIR_ORDER).alias("_last"))
        fresh = flagged.dropDuplicates(["status_seq", "position_seq"]).join(last, "coursierId", "left")
        fresh = fresh.where(F.col("_last").isNull() | (F.struct(*PAIR_ORDER) > F.col("_last"))).drop("_last")
        touched = newest.join(fresh.select("coursierId"), "coursierId", "left_semi")
        flagged = fresh.unionByName(touched.select("coursierId", *PAIR_ORDER, "matched", F.lit(False).alias("_new")), allowMissingColumns=True)
    with_prev = previous_row(flagged, ["coursierId"], PAIR_ORDER, ["matched"], chunks=chunks).where("_new")
    was_free = F.coalesce(F.col("prev_matched"), F.lit(False))
    op = F.when(F.col("matched"), F.lit("upsert")).when(was_free, F.lit("delete"))
    delta = F.when(F.col("matched") & was_free, F.lit(0)).when(F.col("matched"), F.lit(1)).when(was_free, F.lit(-1))
    kept = [F.when(F.col("matched"), F.col(c)).alias(c) for c in values]
    return with_prev.select("status_seq", "position_seq", "coursierId", op.alias("op"), delta.cast("int").alias("delta"), "rowtime", *kept)


def newest_of(feed: DataFrame) -> DataFrame:
    """Each courier's newest pair in a feed of `followed_changes`, for going on with it."""
    last = latest_by(feed, ["coursierId"], PAIR_ORDER, [*PAIR_ORDER, "op"])
    return last.select("coursierId", *PAIR_ORDER, (F.coalesce("op", F.lit("")) == "upsert").alias("matched"))


def apply_changes(changes: DataFrame) -> DataFrame:
    """Fold a change feed into the table it describes: the last change per courier, if an upsert.

    The snapshot of an earlier part of the feed may be added to the later part.
    """
    last = latest_by(changes, ["coursierId"], PAIR_ORDER, ["op"] + COURIER_COLUMNS)
    return last.where(F.col("op") == F.lit("upsert")).select(*COURIER_COLUMNS)
