import random

from pyspark.sql import functions as F

from courierflow.operators.dispatch import closest_first
from courierflow.plans import fleet


def _one_by_one(pairs):
    plan, busy = {}, set()
    for km, depot, courier in sorted(pairs):
        if depot not in plan and courier not in busy:
            plan[depot] = (courier, km)
            busy.add(courier)
    return plan


def test_closest_first_equals_taking_pairs_one_by_one(spark):
    rng = random.Random(4)
    for depots, couriers, share in ((1, 5, 1.0), (12, 7, 0.6), (9, 40, 0.3)):
        # Few different distances, so that many are equal.
        pairs = [(float(rng.randrange(6)), d, str(c)) for d in range(depots) for c in range(couriers) if rng.random() < share]
        got = closest_first(spark.createDataFrame(pairs, "distance_km double, depot_id long, coursierId string")).collect()
        assert {r.depot_id: (r.coursierId, r.distance_km) for r in got} == _one_by_one(pairs) and len(got) == len({r.coursierId for r in got})


def test_no_pairs(spark):
    assert closest_first(spark.createDataFrame([], "distance_km double, depot_id long, coursierId string")).collect() == []


def test_plan_has_every_depot_and_no_courier_twice(spark, data_dir):
    base = str(data_dir / "sf0.001")
    plan = fleet.dispatch_plan(spark, base, limit_km=500.0).collect()
    near = fleet.free_couriers(spark, base).select("coursierId", "position.*")
    depots = spark.read.parquet(f"{base}/depots.parquet").select("depot_id", F.col("latitude").alias("la"), F.col("longitude").alias("lo"))
    distance = fleet.haversine(F.col("latitude"), F.col("longitude"), F.col("la"), F.col("lo"))
    pairs = near.crossJoin(depots).select(distance.alias("km"), "depot_id", "coursierId").where("km <= 500").collect()
    want = _one_by_one([tuple(r) for r in pairs])
    assert want and {r.depot_id: (r.coursierId, r.distance_km) for r in plan if r.coursierId} == want
    assert len(plan) == depots.count()
