"""Typed streams and strict ingest of the raw logs.

`decoded_positions` / `decoded_statuses` decode every record once under both
policies.  From that, `position_stream` and `status_stream` are the typed
streams the SQL jobs declare (lenient decoding, keyed by the record key),
and `position_ingest` and `status_ingest` are the strict decodings of the
Java jobs: one row per record with a `good` flag and a bad-record reason.

All of them work on batch and streaming DataFrames alike; deduplication of
replayed copies is left to the caller (`sources.logs.records` in batch,
state in streaming).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.config import POSITION_FIELD
from courierflow.functions.json_decode import decode_positions, decode_statuses
from courierflow.functions.time import event_ts

POSITION_STREAM_COLUMNS = ["seq", "coursierId", "latitude", "longitude", "position", "rowtime", "ts", "arrived_at"]
STATUS_STREAM_COLUMNS = ["seq", "coursierId", "statut", "firstName", "lastName", "rowtime", "ts", "arrived_at"]
POSITION_INGEST_COLUMNS = ["seq", "courier_key", "rowtime", "good", "reason", "id", "has_position", "latitude", "longitude", "payload", "arrived_at"]
STATUS_INGEST_COLUMNS = ["seq", "courier_key", "rowtime", "good", "reason", "id", "statut", "firstName", "lastName", "payload", "arrived_at"]


def decoded_positions(records: DataFrame, field: str = POSITION_FIELD) -> DataFrame:
    """Every position record with its lenient and strict decodings."""
    return decode_positions(records, field)


def decoded_statuses(records: DataFrame) -> DataFrame:
    """Every status record with its lenient and strict decodings."""
    return decode_statuses(records)


def position_stream(decoded: DataFrame) -> DataFrame:
    """Typed position stream: seq, coursierId, latitude, longitude, position, rowtime, ts, arrived_at.

    Records with a null payload, invalid JSON, a non-object payload or
    position, or a non-numeric coordinate are skipped.  `position` is NULL
    when the payload's position is null or absent, else a struct of the two
    coordinates, each NULL when missing.
    """
    kept = decoded.where(F.col("ok"))
    return kept.select(
        "seq",
        F.col("courier_key").alias("coursierId"),
        "latitude", "longitude",
        F.when(F.col("has_position"), F.struct("latitude", "longitude")).alias("position"),
        "rowtime",
        event_ts(F.col("rowtime")).alias("ts"),
        "arrived_at",
    )


def status_stream(decoded: DataFrame) -> DataFrame:
    """Typed status stream: seq, coursierId, statut, firstName, lastName, rowtime, ts, arrived_at.

    Records with a null payload, invalid JSON or a non-object payload are
    skipped; texts are kept exactly as in the payload.
    """
    kept = decoded.where(F.col("ok"))
    return kept.select(
        "seq",
        F.col("courier_key").alias("coursierId"),
        "statut", "firstName", "lastName",
        "rowtime",
        event_ts(F.col("rowtime")).alias("ts"),
        "arrived_at",
    )


def position_ingest(decoded: DataFrame) -> DataFrame:
    """Strict decoding of position records, good and bad alike, plus payload and arrived_at."""
    return decoded.select(
        "seq", "courier_key", "rowtime", "good", "reason", "id",
        F.coalesce(F.col("strict_has_position"), F.lit(False)).alias("has_position"),
        F.col("strict_latitude").alias("latitude"),
        F.col("strict_longitude").alias("longitude"),
        "payload", "arrived_at",
    )


def status_ingest(decoded: DataFrame) -> DataFrame:
    """Strict decoding of status records, good and bad alike, plus payload and arrived_at."""
    return decoded.select(
        "seq", "courier_key", "rowtime", "good", "reason", "id",
        F.col("strict_statut").alias("statut"),
        F.col("strict_firstName").alias("firstName"),
        F.col("strict_lastName").alias("lastName"),
        "payload", "arrived_at",
    )
