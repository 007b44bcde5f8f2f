"""The landed tables and the derived tables most jobs start from.

The typed streams and the strict decodings are kept in growing tables: the JSON
of a landed file is parsed a single time, and later jobs read narrow typed
parquet columns with pruning and filter pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.config import DEPOTS, JOIN_WINDOW_MS, POSITION_FIELD, POSITION_LOG, STATUS_LOG, STATUS_REQUESTS
from courierflow.operators import decode
from courierflow.operators.interval_join import interval_join
from courierflow.operators.tables import PAIR_ORDER, latest_by
from courierflow.sources import logs
from courierflow.sources.growing import Parts, Step, grow, landed_files
from courierflow.sources.store import file_states

# Landed bytes of a log that one task decodes, at most, where there are more than two tasks for every core.
DECODED_BYTES = 1 << 24


def raw_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.read_log(spark, logs.table_path(tables_dir, POSITION_LOG))


def raw_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.read_log(spark, logs.table_path(tables_dir, STATUS_LOG))


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.read_requests(spark, logs.table_path(tables_dir, STATUS_REQUESTS))


def depots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.read_depots(spark, logs.table_path(tables_dir, DEPOTS))


def _new_records(step: Step) -> DataFrame:
    """The records that newly landed files bring, dealt evenly over tasks for decoding.

    Log files are small for their number of records, so a task for each of the usual pieces would take long.
    """
    landed = step.new[0]
    size = sum(length for _, length, _ in file_states(landed.sparkSession, landed.inputFiles()))
    tasks = max(2 * landed.sparkSession.sparkContext.defaultParallelism, size // DECODED_BYTES)
    return logs.new_records(landed, step.stored).repartition(tasks, "seq")


def position_parts(spark: SparkSession, tables_dir: str, field: str = POSITION_FIELD) -> Parts:
    """Every position record decoded under both policies, in a table that decodes only newly landed files."""
    landed = landed_files(raw_positions(spark, tables_dir), logs.table_path(tables_dir, POSITION_LOG))
    return grow(spark, "position_decoded", [landed],
                lambda step: decode.decoded_positions(_new_records(step), field), {"field": field})


def status_parts(spark: SparkSession, tables_dir: str) -> Parts:
    """Every status record decoded under both policies, in a table that decodes only newly landed files."""
    landed = landed_files(raw_statuses(spark, tables_dir), logs.table_path(tables_dir, STATUS_LOG))
    return grow(spark, "status_decoded", [landed], lambda step: decode.decoded_statuses(_new_records(step)))


def decoded_positions(spark: SparkSession, tables_dir: str, field: str = POSITION_FIELD) -> DataFrame:
    """Every position record (one row per seq) decoded under both policies."""
    return position_parts(spark, tables_dir, field).read()


def decoded_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status record (one row per seq) decoded under both policies."""
    return status_parts(spark, tables_dir).read()


def typed_positions(spark: SparkSession, tables_dir: str, field: str = POSITION_FIELD) -> DataFrame:
    """The typed position stream, one row per kept record."""
    return decode.position_stream(decoded_positions(spark, tables_dir, field))


def typed_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed status stream, one row per kept record."""
    return decode.status_stream(decoded_statuses(spark, tables_dir))


def ingested_positions(spark: SparkSession, tables_dir: str, field: str = POSITION_FIELD) -> DataFrame:
    """Strictly decoded position records, good and bad, one row per seq."""
    return decode.position_ingest(decoded_positions(spark, tables_dir, field))


def ingested_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly decoded status records, good and bad, one row per seq."""
    return decode.status_ingest(decoded_statuses(spark, tables_dir))


PAIR_VALUE_SCHEMA = {
    True: "firstName string, lastName string, statut string, position struct<latitude:double,longitude:double>",
    False: "firstName string, lastName string, statut string, latitude double, longitude double",
}


def _near(rows: DataFrame, others: DataFrame, window_ms: int) -> DataFrame:
    """The rows that may lie within the window of one of the others, by the range of their record times."""
    first, last = others.agg(F.min("rowtime"), F.max("rowtime")).first()
    return rows.where(F.lit(False) if first is None else F.col("rowtime").between(first - window_ms, last + window_ms))


def pair_parts(spark: SparkSession, tables_dir: str, window_ms: int = JOIN_WINDOW_MS, nested: bool = True) -> Parts:
    """The stored status/position pairs; new records are joined, and old ones only with new ones.

    Each pair is a record: key = coursierId, value = JSON of the pair's fields with nulls kept,
    plus its record time and the two log positions.
    """
    value_cols = ["firstName", "lastName", "statut"] + (["position"] if nested else ["latitude", "longitude"])

    def build(step: Step) -> DataFrame:
        new_s, new_p = decode.status_stream(step.new[0]), decode.position_stream(step.new[1])
        pairs = interval_join(new_s, new_p, window_ms, nested)
        if step.stored is not None:
            old_s, old_p = decode.status_stream(step.old[0]), decode.position_stream(step.old[1])
            pairs = pairs.unionByName(interval_join(new_s, _near(old_p, new_s, window_ms), window_ms, nested))
            pairs = pairs.unionByName(interval_join(_near(old_s, new_p, window_ms), new_p, window_ms, nested))
        return pairs.select(
            F.col("coursierId").alias("key"),
            F.to_json(F.struct(*value_cols), {"ignoreNullFields": "false"}).alias("value"),
            "rowtime", "status_seq", "position_seq",
        )

    name = "position_status_join" if nested else "position_status_join_flat"
    return grow(spark, name, [status_parts(spark, tables_dir), position_parts(spark, tables_dir)], build, {"window_ms": window_ms})


def read_pairs(stored: DataFrame, nested: bool = True) -> DataFrame:
    """Stored pairs with their values decoded by the declared schema."""
    decoded = stored.select("*", F.from_json("value", PAIR_VALUE_SCHEMA[nested]).alias("v"))
    columns = ["firstName", "lastName", "statut"] + (["position"] if nested else ["latitude", "longitude"])
    return decoded.select("status_seq", "position_seq", F.col("key").alias("coursierId"), *[F.col(f"v.{c}").alias(c) for c in columns], "rowtime")


def persisted_pairs(spark: SparkSession, tables_dir: str, window_ms: int = JOIN_WINDOW_MS, nested: bool = True) -> DataFrame:
    """The status/position pairs, written as a derived stream and read back."""
    return read_pairs(pair_parts(spark, tables_dir, window_ms, nested).read(), nested)


def newest_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each courier's last stored pair; only these are decoded."""
    return read_pairs(latest_by(pair_parts(spark, tables_dir).read(), ["key"], PAIR_ORDER, ["value", *PAIR_ORDER]))
