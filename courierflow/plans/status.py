"""The status table, status lookups and the enrichment job.

The enrichment job keeps a status table copied to every instance and looks
each arriving position up in it.  A finished log replayed in batch therefore
joins every position to the courier's final status: that is the batch
meaning here.  The status table is written as a snapshot that lookups and
the enrichment read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.config import POSITION_FIELD
from courierflow.functions.text import enriched_text
from courierflow.operators import decode, tables
from courierflow.operators.ordered import prefix_max
from courierflow.plans import inputs
from courierflow.sources.sinks import keyed_records
from courierflow.sources.growing import Step, grow
from courierflow.sources.store import materialize

LOOKUP_COLUMNS = ["request_id", "courier_key", "found", "statut", "firstName", "lastName", "id", "status_seq"]


def latest_status(spark: SparkSession, tables_dir: str, apply_tombstones: bool = False) -> DataFrame:
    """The status table snapshot: per courier key, its good status record with the greatest seq.

    Newly landed records are merged into the stored snapshot.
    """
    def build(step: Step) -> DataFrame:
        return tables.merge_status_records(step.stored, decode.status_ingest(step.new[0]), apply_tombstones)

    snapshot = grow(spark, "latest_status", [inputs.status_parts(spark, tables_dir)], build, {"apply_tombstones": apply_tombstones}, snapshot=True)
    return snapshot.read().where(F.col("good")).select(*tables.STATUS_TABLE_COLUMNS)


def answer_lookups(requests: DataFrame, status_table: DataFrame) -> DataFrame:
    """Each request with the status-table row of exactly its key, or found = false."""
    table = status_table.select(
        F.col("courier_key").alias("_key"), "statut", "firstName", "lastName", "id",
        F.col("seq").alias("status_seq"),
    )
    joined = requests.join(table, requests["courier_key"] == table["_key"], "left")
    return joined.select(
        "request_id", "courier_key", F.col("_key").isNotNull().alias("found"),
        "statut", "firstName", "lastName", "id", "status_seq",
    )


def status_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every status request from the current status table."""
    return answer_lookups(inputs.requests(spark, tables_dir), latest_status(spark, tables_dir))


def status_lookup_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each calling service finds a status, and whether it asks for malformed or unknown keys.

    A key is malformed unless it is a plain number: ASCII digits without a leading zero, or "0".
    The answers are written separately for every service.
    """
    requests = inputs.requests(spark, tables_dir)
    asked = requests.select("request_id", "courier_key", "requested_by")

    def answered() -> DataFrame:
        found = status_lookup(spark, tables_dir).select("request_id", "found")
        return asked.join(found, "request_id").withColumn("service", F.col("requested_by"))

    answers = materialize(spark, "lookups_by_service", answered, [requests, inputs.raw_statuses(spark, tables_dir)], partition_by=["service"])
    plain = F.coalesce(F.col("courier_key").rlike(r"\A(0|[1-9][0-9]*)\z"), F.lit(False))
    return answers.groupBy("requested_by").agg(
        F.count("*").alias("lookups"), F.count_if(F.col("found")).alias("found"),
        F.count_if(~F.col("found") & ~plain).alias("malformed"), F.count_if(~F.col("found") & plain).alias("unknown"),
    ).withColumn("found_rate", F.col("found") / F.col("lookups"))


def lookups_as_of(requests: DataFrame, ingested_statuses: DataFrame) -> DataFrame:
    """Answer each request from the good status records that had arrived by its time.

    Statuses and requests of a key are merged in (time, statuses first)
    order and a running maximum of the status seq gives, for each request,
    the latest record that had arrived; the record itself is then fetched by
    its seq.  The ordered scan splits hot keys across tasks, and only
    answered requests take part in the fetch, so unanswered ones do not
    pile up under a NULL join key.
    """
    good = ingested_statuses.where(F.col("good") & F.col("courier_key").isNotNull())
    events = good.select(
        "courier_key", F.col("arrived_at").alias("t"), F.lit(0).alias("kind"),
        F.col("seq").alias("tie"), F.col("seq").alias("status_seq"), F.lit(None).cast("long").alias("request_id"),
    ).unionByName(
        requests.where(F.col("courier_key").isNotNull()).select(
            "courier_key", F.col("requested_at").alias("t"), F.lit(1).alias("kind"),
            F.col("request_id").alias("tie"), F.lit(None).cast("long").alias("status_seq"), "request_id",
        )
    )
    scanned = prefix_max(events, "status_seq", ["t", "kind", "tie"], keys=["courier_key"], out="answer_seq", inclusive=True)
    answers = scanned.where((F.col("kind") == 1) & F.col("answer_seq").isNotNull()).select("request_id", "answer_seq")
    records = good.select(F.col("seq").alias("answer_seq"), "statut", "firstName", "lastName", "id")
    found = answers.join(records, "answer_seq")
    return (
        requests.select("request_id", "courier_key")
        .join(found, "request_id", "left")
        .select(
            "request_id", "courier_key", F.col("answer_seq").isNotNull().alias("found"),
            "statut", "firstName", "lastName", "id", F.col("answer_seq").alias("status_seq"),
        )
    )


def status_lookup_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer each request as the live status store would have at request time."""
    return lookups_as_of(inputs.requests(spark, tables_dir), inputs.ingested_statuses(spark, tables_dir))


ENRICHED_COLUMNS = [
    "seq", "courier_key", "rowtime", "position_id", "has_position", "latitude", "longitude",
    "status_id", "statut", "firstName", "lastName", "status_seq",
]


def enrich(positions: DataFrame, status_table: DataFrame) -> DataFrame:
    """Inner lookup of each good position in the status table by record key (exact bytes).

    Spark broadcasts the table when its size allows and otherwise shuffles
    both sides, with adaptive execution splitting a hot courier's partition.
    """
    good = positions.where(F.col("good") & F.col("courier_key").isNotNull()).select(
        "seq", "courier_key", "rowtime", F.col("id").alias("position_id"), "has_position", "latitude", "longitude"
    )
    table = status_table.select(
        "courier_key", F.col("id").alias("status_id"), "statut", "firstName", "lastName",
        F.col("seq").alias("status_seq"),
    )
    return good.join(table, "courier_key").select(*ENRICHED_COLUMNS)


def enrich_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each good position with its courier's final status; positions without one are dropped."""
    return enrich(inputs.ingested_positions(spark, tables_dir, POSITION_FIELD), latest_status(spark, tables_dir))


def enrichment_text(enriched: DataFrame) -> DataFrame:
    """Enriched positions as (seq, courier_key, value) with the two-line text value."""
    value = enriched_text(
        F.col("position_id"), F.col("has_position"), F.col("latitude"), F.col("longitude"),
        F.col("status_id"), F.col("statut"), F.col("firstName"), F.col("lastName"),
    )
    return keyed_records(enriched, F.col("courier_key"), value).withColumnRenamed("key", "courier_key")


def status_enrichment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment job's output: keyed two-line text per enriched position, written once."""
    raw = [inputs.raw_positions(spark, tables_dir), inputs.raw_statuses(spark, tables_dir)]
    return materialize(
        spark, "status_enrichment_job",
        lambda: enrichment_text(enrich_positions(spark, tables_dir)),
        raw,
    )


def enrichment_corrections(positions: DataFrame, statuses: DataFrame) -> DataFrame:
    """Positions that the live job wrote with another text than their courier's status at the time gives.

    Both inputs are strictly decoded.  The live job took the courier's newest status in log order; the
    right one is the last by (rowtime, seq) up to the position's record time.  Only log positions and
    times go through the two ordered scans; texts are made where the scans disagree.  Columns (seq, courier_key,
    old_value, new_value); a text is null without a status, and a null new text withdraws the old one.
    """
    known = F.col("good") & F.col("courier_key").isNotNull()
    positions, statuses = positions.where(known), statuses.where(known)
    at = ["courier_key", "seq", "rowtime"]
    events = positions.select(*at, F.lit(False).alias("is_status")).unionByName(statuses.select(*at, F.lit(True).alias("is_status")))
    arrived = events.withColumn("status_seq", F.when(F.col("is_status"), F.col("seq")))
    live = prefix_max(arrived, "status_seq", ["seq", "is_status"], ["courier_key"], out="live_seq")
    timed = live.withColumn("status_at", F.when(F.col("is_status"), F.struct("rowtime", "seq"))).withColumn("is_position", ~F.col("is_status"))
    both = prefix_max(timed, "status_at", ["rowtime", "is_position", "seq"], ["courier_key"], out="right_at")
    differ = both.where("is_position").select("seq", "live_seq", F.col("right_at.seq").alias("right_seq")).where(~F.col("live_seq").eqNullSafe(F.col("right_seq")))
    table = statuses.select("seq", F.struct("id", "statut", "firstName", "lastName").alias("status"))
    found = positions.join(differ, "seq")
    for name in ("live", "right"):
        found = found.join(table.withColumnsRenamed({"seq": f"{name}_seq", "status": name}), f"{name}_seq", "left")

    def text(name: str) -> Column:
        status = [F.col(f"{name}.{field}") for field in ("id", "statut", "firstName", "lastName")]
        return F.when(F.col(name).isNotNull(), enriched_text(F.col("id"), F.col("has_position"), F.col("latitude"), F.col("longitude"), *status))

    texts = found.select("seq", "courier_key", text("live").alias("old_value"), text("right").alias("new_value"))
    return texts.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def status_enrichment_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections of the live enrichment job's output after late records."""
    return enrichment_corrections(inputs.ingested_positions(spark, tables_dir), inputs.ingested_statuses(spark, tables_dir))
