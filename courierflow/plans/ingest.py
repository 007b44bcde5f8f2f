"""Ingest jobs: strict decoding with quarantine, reject counts, log compaction.

The strict decoders split each log into a typed table of good records and
a quarantine of bad ones with their raw payload and reason; counts per
reason are gathered with `observe` while the quarantine is written and
reported through logging.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from courierflow.config import OLD_POSITION_FIELD, POSITION_FIELD, POSITION_LOG, STATUS_LOG
from courierflow.functions.json_decode import BAD_TYPE, MALFORMED, TOMBSTONE, UNKNOWN_FIELD, rename_field
from courierflow.operators import decode
from courierflow.plans import inputs
from courierflow.sources import logs
from courierflow.sources.growing import Parts, Step, grow, landed_files
from courierflow.sources.sinks import quarantine_records

log = logging.getLogger(__name__)

REASONS = [TOMBSTONE, MALFORMED, UNKNOWN_FIELD, BAD_TYPE]
POSITION_INGEST_COLUMNS = ["seq", "courier_key", "rowtime", "good", "reason", "id", "has_position", "latitude", "longitude"]
STATUS_INGEST_COLUMNS = ["seq", "courier_key", "rowtime", "good", "reason", "id", "statut", "firstName", "lastName"]


def _good_and_bad(spark: SparkSession, name: str, decoded: Parts, ingest: Callable[[DataFrame], DataFrame], columns: list[str], params: dict) -> DataFrame:
    """Keep a typed table of the good records and a quarantine of the bad ones; returns the records of both.

    Newly landed records are added to both tables, and their counts per reason are logged.
    """
    def add_bad(step: Step) -> DataFrame:
        counts = Observation()
        reasons = [F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
        observed.append(counts)
        return quarantine_records(ingest(step.new[0]).observe(counts, F.count_if("good").alias("good"), *reasons).where(~F.col("good")))

    observed: list[Observation] = []
    good = grow(spark, f"{name}_good", [decoded], lambda step: ingest(step.new[0]).where("good").select(*columns), params)
    bad = grow(spark, f"{name}_quarantine", [decoded], add_bad, params)
    for counts in observed:
        log.info("%s: %s", name, counts.get)
    return good.read().unionByName(bad.read().select("seq", "courier_key", "rowtime", F.lit(False).alias("good"), "reason"), allowMissingColumns=True)


def position_ingest_quarantine(spark: SparkSession, tables_dir: str, field: str = POSITION_FIELD) -> DataFrame:
    """Strict decoding of the position log: one row per record, good or bad with a reason.

    The good records are kept in a typed table; the bad ones, with raw payload and
    reason, in a quarantine.
    """
    decoded = inputs.position_parts(spark, tables_dir, field)
    both = _good_and_bad(spark, "position", decoded, decode.position_ingest, POSITION_INGEST_COLUMNS, {"field": field})
    return both.withColumn("has_position", F.coalesce("has_position", F.lit(False)))


def status_ingest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict decoding of the status log, with the bad records quarantined."""
    return _good_and_bad(spark, "status", inputs.status_parts(spark, tables_dir), decode.status_ingest, STATUS_INGEST_COLUMNS, {})


def ingest_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log and reason ('good' for good records): records, first_seq, last_seq."""
    both = inputs.ingested_positions(spark, tables_dir).select(F.lit("position").alias("log"), "seq", "reason").unionByName(
        inputs.ingested_statuses(spark, tables_dir).select(F.lit("status").alias("log"), "seq", "reason")
    )
    return both.groupBy("log", F.coalesce("reason", F.lit("good")).alias("reason")).agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


LOG_COLUMNS = ["seq", "courier_key", "payload", "rowtime", "arrived_at"]


def arrival_hour() -> Column:
    """The hour a record arrived in, which compacted logs are partitioned by."""
    return F.date_format("arrived_at", "yyyy-MM-dd-HH").alias("arrival_hour")


def compacted_log(spark: SparkSession, landed: Parts, log_name: str) -> Parts:
    """One row per log record, by arrival hour; newly landed files append the records they bring.

    A record that is there already is not written again.  Copies arrive in the hour of their
    record, so only the hours of the new rows are searched for them.
    """
    def build(step: Step) -> DataFrame:
        stored = step.stored
        if stored is not None:
            hours = [h for h, in step.new[0].select(arrival_hour()).distinct().collect()]
            stored = stored.where(F.col("arrival_hour").isin(hours))
        return logs.new_records(step.new[0], stored).select("*", arrival_hour())

    return grow(spark, f"{log_name}_compacted", [landed], build, partition_by=["arrival_hour"])


def log_replay_dedup(spark: SparkSession, tables_dir: str, log_name: str = POSITION_LOG) -> DataFrame:
    """Compact a landed log export: one row per seq, written partitioned by arrival hour."""
    if log_name not in (POSITION_LOG, STATUS_LOG):
        raise ValueError(f"unknown log {log_name!r}")
    path = logs.table_path(tables_dir, log_name)
    return compacted_log(spark, landed_files(logs.read_log(spark, path), path), log_name).read().select(*LOG_COLUMNS)


def upgraded(records: DataFrame) -> DataFrame:
    """Position records with the field name of older producers replaced, and whether that changed them (`rewritten`)."""
    newer = records.withColumn("_newer", rename_field(F.col("payload"), OLD_POSITION_FIELD, POSITION_FIELD))
    return newer.select("seq", "courier_key", F.coalesce("_newer", "payload").alias("payload"), "rowtime", "arrived_at", F.col("_newer").isNotNull().alias("rewritten"))


def position_log_upgrade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position log, one row per record, as if all producers named the position field alike.

    It is kept in a table that takes in newly landed files; jobs read it with the default field name.
    """
    path = logs.table_path(tables_dir, POSITION_LOG)
    landed = landed_files(logs.read_log(spark, path), path)
    return grow(spark, "position_log_upgraded", [landed], lambda step: upgraded(logs.new_records(step.new[0], step.stored))).read()
