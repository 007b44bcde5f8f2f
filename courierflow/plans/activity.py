"""Reports on what couriers did: status periods, trips, time and distance on the road, supply by area, silence, depot visits.

All go by event time, in order of (rowtime, seq); when records arrived plays no part.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.config import BUSY_STATUS, FREE_STATUS
from courierflow.functions.geo import haversine, valid_coordinates
from courierflow.functions.grid import round_to_grid
from courierflow.functions.time import event_ts
from courierflow.operators import decode
from courierflow.operators.interval_join import floor_div
from courierflow.operators.near import within_radius
from courierflow.operators.ordered import previous_row
from courierflow.operators.periods import ORDER, status_periods, with_period_then, with_status_then
from courierflow.plans import inputs
from courierflow.plans.fleet import epoch_ms
from courierflow.sources.growing import grow

DAY_MS = 24 * 60 * 60 * 1000


def _periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status periods of all couriers, stored; new status records make them anew."""
    def build(decoded: DataFrame) -> DataFrame:
        statuses = decode.status_stream(decoded).select("seq", "coursierId", "statut", "rowtime", F.lit(False).alias("gone"))
        left = decoded.where(F.col("payload").isNull()).select("seq", F.col("courier_key").alias("coursierId"), F.lit(None).cast("string").alias("statut"), "rowtime", F.lit(True).alias("gone"))
        return status_periods(statuses.unionByName(left))

    log = inputs.status_parts(spark, tables_dir)
    return grow(spark, "status_periods", [log], lambda _: build(log.read()), snapshot=True).read()


def _fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of known couriers on the globe, without those at exactly (0, 0), which mean no fix."""
    p = inputs.typed_positions(spark, tables_dir).select("seq", "coursierId", "rowtime", "latitude", "longitude")
    somewhere = (F.col("latitude") != 0) | (F.col("longitude") != 0)
    return p.where(F.col("coursierId").isNotNull() & valid_coordinates(F.col("latitude"), F.col("longitude")) & somewhere)


def _date(day: Column) -> Column:
    return F.date_from_unix_date(day.cast("int"))


def courier_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each courier's statuses as periods with a start and an end; the last one may be open."""
    p = _periods(spark, tables_dir)
    return p.select("first_seq", "coursierId", "statut", event_ts(F.col("valid_from")).alias("valid_from"), event_ts(F.col("valid_to")).alias("valid_to"), "records")


def courier_activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per courier, UTC day and status at the time: how long they were under way, and how far.

    The time and way between two fixes count for the day and status of the first.
    """
    fixes = with_status_then(_fixes(spark, tables_dir), _periods(spark, tables_dir))
    stretches = previous_row(fixes, ["coursierId"], ORDER, ["rowtime", "latitude", "longitude", "status_then"]).where("prev_rowtime is not null")
    length = haversine(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    day = _date(floor_div(F.col("prev_rowtime"), DAY_MS)).alias("day")
    return stretches.groupBy("coursierId", day, F.col("prev_status_then").alias("statut")).agg(
        F.sum(F.col("rowtime") - F.col("prev_rowtime")).alias("duration_ms"), F.sum(length).alias("distance_km"))


def courier_trips(spark: SparkSession, tables_dir: str, busy_status: str = BUSY_STATUS) -> DataFrame:
    """Every period in which a courier was busy: when it began and ended, where, and how far they travelled.

    A trip without positions has no places and no distance; one with a single position has distance 0.
    """
    trips = _periods(spark, tables_dir).where(F.col("statut") == busy_status)
    fixes = with_period_then(_fixes(spark, tables_dir), trips).where(F.col("period_then").isNotNull()).withColumn("trip_id", F.col("period_then.first_seq"))
    stretches = previous_row(fixes.drop("period_then"), ["coursierId", "trip_id"], ORDER, ["latitude", "longitude"])
    length = haversine(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    place, order = F.struct("latitude", "longitude"), F.struct(*ORDER)
    travelled = stretches.groupBy("trip_id").agg(
        F.count("*").alias("fixes"), F.min_by(place, order).alias("first"), F.max_by(place, order).alias("last"), F.coalesce(F.sum(length), F.lit(0.0)).alias("distance_km"))
    return trips.withColumnRenamed("first_seq", "trip_id").join(travelled, "trip_id", "left").select(
        "trip_id", "coursierId", event_ts(F.col("valid_from")).alias("started_at"), event_ts(F.col("valid_to")).alias("ended_at"),
        F.coalesce("fixes", F.lit(0)).alias("fixes"), F.col("first.latitude").alias("from_latitude"), F.col("first.longitude").alias("from_longitude"),
        F.col("last.latitude").alias("to_latitude"), F.col("last.longitude").alias("to_longitude"), "distance_km")


def fleet_supply_map(spark: SparkSession, tables_dir: str, window_ms: int = 15 * 60 * 1000, free_status: str = FREE_STATUS) -> DataFrame:
    """Couriers, and free ones, per 0.1-degree cell and quarter of an hour.

    Each courier is first reduced to one row per cell and window, so both are plain counts.
    """
    fixes = with_status_then(_fixes(spark, tables_dir), _periods(spark, tables_dir))
    start = event_ts(floor_div(F.col("rowtime"), window_ms) * window_ms).alias("window_start")
    cell = [round_to_grid(F.col(c)).alias(c) for c in ("latitude", "longitude")]
    free = F.coalesce(F.col("status_then") == free_status, F.lit(False))
    there = fixes.groupBy(start, *cell, "coursierId").agg(F.max(free).alias("free"))
    return there.groupBy("window_start", "latitude", "longitude").agg(F.count("*").alias("couriers"), F.count_if("free").alias("free_couriers"))


def silent_free_couriers(spark: SparkSession, tables_dir: str, at: str | datetime | None = None, silence_ms: int = 15 * 60 * 1000,
                         free_status: str = FREE_STATUS) -> DataFrame:
    """Couriers who are free at a moment (default: the newest record time) but sent no position for a while before it."""
    positions, statuses = inputs.typed_positions(spark, tables_dir), inputs.typed_statuses(spark, tables_dir)
    if at is None:
        moment = positions.select("rowtime").union(statuses.select("rowtime")).agg(F.max("rowtime")).first()[0]
    else:
        moment = epoch_ms(at)
    now = F.lit(moment).cast("long")
    free = _periods(spark, tables_dir).where((F.col("statut") == free_status) & (F.col("valid_from") <= now) & (F.col("valid_to").isNull() | (F.col("valid_to") > now)))
    seen = positions.where(F.col("rowtime") <= now).groupBy("coursierId").agg(F.max("rowtime").alias("seen"))
    silent = free.join(seen, "coursierId", "left").where(F.col("seen").isNull() | (now - F.col("seen") > silence_ms))
    return silent.select("coursierId", event_ts(F.col("valid_from")).alias("free_since"), event_ts(F.col("seen")).alias("last_seen"), (now - F.col("seen")).alias("silent_ms"))


def courier_dwell_at_depot(spark: SparkSession, tables_dir: str, radius_km: float = 1.0) -> DataFrame:
    """How long each courier stayed within a radius of each depot, per UTC day.

    The time between two consecutive fixes counts when both are within the radius.
    """
    stretches = previous_row(_fixes(spark, tables_dir), ["coursierId"], ORDER, ["rowtime", "latitude", "longitude"]).where("prev_rowtime < rowtime")
    depots = inputs.depots(spark, tables_dir).select("depot_id", "depot_name", F.col("latitude").alias("place_latitude"), F.col("longitude").alias("place_longitude"))
    before = haversine(F.col("prev_latitude"), F.col("prev_longitude"), F.col("place_latitude"), F.col("place_longitude"))
    stays = within_radius(stretches, depots, radius_km).where(before <= radius_km)
    first, last = floor_div(F.col("prev_rowtime"), DAY_MS), floor_div(F.col("rowtime") - 1, DAY_MS)
    days = stays.select("coursierId", "depot_id", "depot_name", "prev_rowtime", "rowtime", F.explode(F.sequence(first, last)).alias("day"))
    within = F.least("rowtime", (F.col("day") + 1) * DAY_MS) - F.greatest("prev_rowtime", F.col("day") * DAY_MS)
    spent = days.groupBy("coursierId", "depot_id", "day", "depot_name").agg(F.sum(within).alias("dwell_ms"))
    return spent.select("coursierId", "depot_id", _date(F.col("day")).alias("day"), "depot_name", "dwell_ms")
