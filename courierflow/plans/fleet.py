"""From statuses and positions to the free couriers: join, courier table, change feed.

The five-minute join is persisted as a derived stream; the courier table,
the free-courier table, its change feed and its count all read that written
stream, as the table declared over the join's output does.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.config import AS_OF_DEFAULT, DISPATCH_LIMIT_KM, FIXED_POINT, FREE_STATUS, JOIN_GRACE_MS, JOIN_WINDOW_MS
from courierflow.functions.geo import haversine, round_to_tens
from courierflow.functions.grid import round_to_grid
from courierflow.functions.time import event_ts
from courierflow.operators import tables
from courierflow.operators.dispatch import closest_first
from courierflow.operators.near import with_nearest_depot, within_radius
from courierflow.operators.ordered import prefix_max
from courierflow.plans import inputs
from courierflow.sources.growing import Parts, Step, grow

STREAM_COLUMNS = {
    "position_stream": ["seq", "coursierId", "latitude", "longitude", "rowtime", "ts"],
    "status_stream": ["seq", "coursierId", "statut", "firstName", "lastName", "rowtime", "ts"],
}


def position_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed position stream, registered as the temporary view `position_stream`."""
    df = inputs.typed_positions(spark, tables_dir).select(*STREAM_COLUMNS["position_stream"])
    df.createOrReplaceTempView("position_stream")
    return df


def status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed status stream, registered as the temporary view `status_stream`."""
    df = inputs.typed_statuses(spark, tables_dir).select(*STREAM_COLUMNS["status_stream"])
    df.createOrReplaceTempView("status_stream")
    return df


def position_status_join(spark: SparkSession, tables_dir: str, window_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Persisted status/position pairs within five minutes, position kept as a struct."""
    return inputs.persisted_pairs(spark, tables_dir, window_ms, nested=True)


def position_status_join_flat(spark: SparkSession, tables_dir: str, window_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Persisted status/position pairs within five minutes, flat coordinates."""
    return inputs.persisted_pairs(spark, tables_dir, window_ms, nested=False)


def joined_pairs_with_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every persisted pair with its record time as a UTC timestamp."""
    pairs = position_status_join(spark, tables_dir)
    return pairs.select(event_ts(F.col("rowtime")).alias("ts"), *pairs.columns)


def courier_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per courier, the last joined pair read back from the persisted join."""
    return inputs.newest_pairs(spark, tables_dir).where(F.col("coursierId").isNotNull()).select(*tables.COURIER_COLUMNS)


def free_couriers(spark: SparkSession, tables_dir: str, free_status: str = FREE_STATUS) -> DataFrame:
    """Couriers whose last joined pair is free, with that pair's position."""
    return tables.free_couriers(courier_table(spark, tables_dir), free_status)


def free_courier_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many couriers are free now (one row; zero when none is)."""
    return free_couriers(spark, tables_dir).agg(F.count(F.lit(1)).cast("long").alias("free_couriers"))


def free_courier_changes(spark: SparkSession, tables_dir: str, free_status: str = FREE_STATUS) -> DataFrame:
    """Upserts and deletes of the free-courier table, one row per change."""
    return tables.free_courier_changes(position_status_join(spark, tables_dir), free_status)


def epoch_ms(at: str | datetime) -> int:
    if isinstance(at, str):
        at = datetime.fromisoformat(at)
    if at.tzinfo is None:
        at = at.replace(tzinfo=timezone.utc)
    return int(at.timestamp() * 1000)


def free_couriers_as_of(spark: SparkSession, tables_dir: str, at: str | datetime = AS_OF_DEFAULT) -> DataFrame:
    """Couriers free at a past moment: built from the pairs whose record time is at most `at`."""
    pairs = position_status_join(spark, tables_dir).where(F.col("rowtime") <= F.lit(epoch_ms(at)))
    return tables.free_couriers(tables.courier_table(pairs))


def free_courier_changelog(spark: SparkSession, tables_dir: str, free_status: str = FREE_STATUS) -> Parts:
    """The stored change feed of the free-courier table; new pairs append their changes to it."""
    def build(step: Step) -> DataFrame:
        newest = None if step.stored is None else tables.newest_of(step.stored)
        return tables.followed_changes(inputs.read_pairs(step.new[0]), newest, free_status)

    return grow(spark, "free_couriers_changelog", [inputs.pair_parts(spark, tables_dir)], build, {"free_status": free_status})


def free_couriers_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The free-courier table kept as a changelog plus a compacted snapshot.

    New pairs append upserts and deletes keyed by coursierId to the changelog; the
    snapshot takes in only what was appended.  It has one row per free courier.
    """
    def build(step: Step) -> DataFrame:
        changes = step.new[0].where(F.col("op").isNotNull())
        if step.stored is not None:
            changes = changes.unionByName(step.stored.withColumn("op", F.lit("upsert")), allowMissingColumns=True)
        return tables.apply_changes(changes)

    snapshot = grow(spark, "free_couriers_snapshot", [free_courier_changelog(spark, tables_dir)], build, snapshot=True)
    return snapshot.read().select(*tables.COURIER_COLUMNS)


def _located(df: DataFrame) -> DataFrame:
    return df.select("*", F.col("position.latitude").alias("latitude"), F.col("position.longitude").alias("longitude"))


def free_couriers_distance(spark: SparkSession, tables_dir: str, point: tuple[float, float] = FIXED_POINT) -> DataFrame:
    """Free couriers with their last joined position and its distance to the point, rounded to tens of km."""
    free = _located(free_couriers(spark, tables_dir))
    distance = round_to_tens(haversine(F.col("latitude"), F.col("longitude"), point[0], point[1]))
    return free.select("coursierId", "firstName", "lastName", "latitude", "longitude", distance.alias("distance_km"))


def free_couriers_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free couriers with their last joined position snapped to the 0.1-degree grid."""
    free = _located(free_couriers(spark, tables_dir))
    return free.select(
        "coursierId", "firstName", "lastName", "rowtime",
        round_to_grid(F.col("latitude")).alias("latitude"),
        round_to_grid(F.col("longitude")).alias("longitude"),
    )


def free_couriers_nearest_depot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free couriers with the depot nearest to their last joined position."""
    free = _located(free_couriers(spark, tables_dir))
    return with_nearest_depot(free, inputs.depots(spark, tables_dir)).select(
        "coursierId", "firstName", "lastName", "depot_id", "depot_name", "distance_km"
    )


def dispatch_plan(spark: SparkSession, tables_dir: str, limit_km: float = DISPATCH_LIMIT_KM) -> DataFrame:
    """Which free courier to send to which depot now: one row per depot, without a courier where none is left nearby.

    The closest pair is decided first; no courier goes to two depots.
    """
    free = _located(free_couriers(spark, tables_dir)).select("coursierId", "latitude", "longitude")
    depots = inputs.depots(spark, tables_dir)
    places = depots.select("depot_id", F.col("latitude").alias("place_latitude"), F.col("longitude").alias("place_longitude"))
    distance = haversine(F.col("latitude"), F.col("longitude"), F.col("place_latitude"), F.col("place_longitude"))
    near = within_radius(free, places, limit_km).select("depot_id", "coursierId", distance.alias("distance_km"))
    return depots.select("depot_id", "depot_name").join(closest_first(near), "depot_id", "left").select("depot_id", "depot_name", "coursierId", "distance_km")


def late_records(positions: DataFrame, statuses: DataFrame, limit_ms: int) -> DataFrame:
    """Records whose lateness exceeds `limit_ms`.

    Lateness is the greatest rowtime among records of both streams with a
    smaller seq, minus the record's own rowtime (zero if negative): how far
    the joint log had already moved past the record when it arrived.
    """
    both = positions.select(F.lit("position").alias("log"), "seq", "coursierId", "rowtime", "arrived_at").unionByName(
        statuses.select(F.lit("status").alias("log"), "seq", "coursierId", "rowtime", "arrived_at")
    )
    scanned = prefix_max(both, "rowtime", ["seq"], out="seen_before")
    lateness = F.greatest(F.coalesce(F.col("seen_before") - F.col("rowtime"), F.lit(0)), F.lit(0)).cast("long")
    return (
        scanned.select("seq", "log", "coursierId", "rowtime", "arrived_at", lateness.alias("lateness_ms"))
        .where(F.col("lateness_ms") > F.lit(limit_ms))
    )


def late_join_records(spark: SparkSession, tables_dir: str, limit_ms: int = JOIN_WINDOW_MS + JOIN_GRACE_MS) -> DataFrame:
    """Records too late for the streaming join's window plus grace."""
    return late_records(inputs.typed_positions(spark, tables_dir), inputs.typed_statuses(spark, tables_dir), limit_ms)
