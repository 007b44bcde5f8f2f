"""Assign couriers to depots, the closest pair first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierflow.sources.store import keep


def closest_first(pairs: DataFrame) -> DataFrame:
    """The pairs (depot_id, coursierId, distance_km) that remain when the closest is taken again and again.

    A taken pair rules out all others of its depot and its courier; ties go to the smaller depot_id,
    then the smaller coursierId.  A pair that comes first both for its depot and for its courier is taken
    whatever happens elsewhere, so every round takes all such pairs at once.
    """
    order = F.struct("distance_km", "depot_id", "coursierId")
    left, taken = keep(pairs.select("depot_id", "coursierId", "distance_km"), "pairs"), None

    def first_of(name: str) -> Column:
        return F.min(order).over(Window.partitionBy(name)) == order

    while not left.isEmpty():
        best = keep(left.withColumn("_first", first_of("depot_id") & first_of("coursierId")).where("_first").drop("_first"), "assigned")
        taken = best if taken is None else taken.unionByName(best)
        left = keep(left.join(best.select("depot_id"), "depot_id", "left_anti").join(best.select("coursierId"), "coursierId", "left_anti"), "pairs")
    return left if taken is None else taken
