"""Erase couriers who left the fleet from the stored logs and tables.

The landed files and earlier tables stay where they are: what remains is written anew, and whoever runs
the erasure switches readers over and deletes the old folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.functions.json_decode import PLAIN_NUMBER, PLAIN_TEXT, as_object, parse
from courierflow.operators import decode, tables
from courierflow.plans import inputs
from courierflow.plans.fleet import position_status_join
from courierflow.sources import logs
from courierflow.sources.store import materialize

# A position or status as producers usually write it: a JSON object without blanks or escapes, its `id` first and only once.
USUAL_PAYLOAD = (
    rf'\A\{{"id":{PLAIN_TEXT},(?:"position":\{{"latitude":{PLAIN_NUMBER},"longitude":{PLAIN_NUMBER}\}}'
    rf'|"statut":{PLAIN_TEXT},"firstName":{PLAIN_TEXT},"lastName":{PLAIN_TEXT})\}}\z'
)


def departed_couriers(statuses: DataFrame) -> DataFrame:
    """The keys (courier_key) whose last status record in log order is a tombstone."""
    rows = statuses.where(F.col("courier_key").isNotNull()).select("courier_key", "seq", F.col("payload").isNull().alias("gone"))
    return tables.latest_by(rows, ["courier_key"], ["seq"], ["gone"]).where("gone").select("courier_key")


def _named(fields: Column) -> Column:
    """The couriers that a payload's fields name: its `id`, in any letter case, as text."""
    names = F.filter(F.map_keys(fields), lambda name: F.lower(name) == "id")
    return F.array_compact(F.transform(names, lambda name: F.try_variant_get(fields[name], "$", "string")))


def _with_named(records: DataFrame) -> DataFrame:
    """`records` with `_named`, the couriers that each payload names; those whose payload is neither null nor a JSON object are left out.

    A usual payload names one courier, which is read from its text; only the others are parsed, each once,
    since the column comes out of a generator (past which Spark doesn't push filters).
    """
    payload = F.col("payload")
    one = F.array(F.substring_index(F.substring_index(payload, '"', 4), '"', -1))
    fields = F.filter(F.array(as_object(parse(payload))), lambda f: f.isNotNull())
    several = F.transform(fields, lambda f: F.struct(_named(f).alias("_named")))
    named = [F.array(F.struct(names.alias("_named"))) for names in (F.array().cast("array<string>"), one)]
    return records.select("*", F.inline(F.when(payload.isNull(), named[0]).when(payload.rlike(USUAL_PAYLOAD), named[1]).otherwise(several)))


def without_couriers(records: DataFrame, departed: DataFrame) -> DataFrame:
    """The log records that neither belong to a departed courier nor name one.

    Records whose payload is neither null nor a JSON object go too, since nobody can tell whose data they hold.
    """
    read = _with_named(records).withColumn("_first", F.get("_named", F.lit(0)))
    # Few records spell the field in more than one way; the names after the first are looked up by themselves.
    unusual = _with_named(records.select("seq", "payload").where(~F.col("payload").rlike(USUAL_PAYLOAD)))
    more = unusual.where(F.size("_named") > 1).select("seq", F.explode("_named").alias("courier_key")).join(departed, "courier_key", "left_semi")
    kept = read.join(departed, "courier_key", "left_anti").join(departed.withColumnRenamed("courier_key", "_first"), "_first", "left_anti")
    return kept.join(more.select("seq"), "seq", "left_anti").select(*records.columns)


def _landed(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {"position": inputs.raw_positions(spark, tables_dir), "status": inputs.raw_statuses(spark, tables_dir)}


def remaining_log(spark: SparkSession, tables_dir: str, log: str) -> DataFrame:
    """The stored `position` or `status` log without the couriers who left, one row per record."""
    landed = _landed(spark, tables_dir)
    departed = materialize(spark, "departed_couriers", lambda: departed_couriers(landed["status"]), [landed["status"]])
    return materialize(spark, f"{log}_log_remaining", lambda: without_couriers(logs.new_records(landed[log]), departed), list(landed.values()))


def remaining_status_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored status table of the remaining status records."""
    def build() -> DataFrame:
        return tables.latest_status(decode.status_ingest(decode.decoded_statuses(remaining_log(spark, tables_dir, "status"))))

    return materialize(spark, "status_table_remaining", build, list(_landed(spark, tables_dir).values()))


def remaining_courier_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored courier table of the pairs whose two records both remain."""
    def build() -> DataFrame:
        pairs = position_status_join(spark, tables_dir)
        for log in ("status", "position"):
            seqs = remaining_log(spark, tables_dir, log).select(F.col("seq").alias(f"{log}_seq"))
            pairs = pairs.join(seqs, f"{log}_seq", "left_semi")
        return tables.courier_table(pairs)

    return materialize(spark, "courier_table_remaining", build, list(_landed(spark, tables_dir).values()))


def departed_courier_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both logs, the status table and the courier table without the couriers who left; returns the records of both logs."""
    remaining_status_table(spark, tables_dir)
    remaining_courier_table(spark, tables_dir)
    positions, statuses = (remaining_log(spark, tables_dir, log).select(F.lit(log).alias("log"), "*") for log in ("position", "status"))
    return positions.unionByName(statuses)
