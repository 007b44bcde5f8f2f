"""Places within a radius and nearest places, found through a grid of cubes around the globe.

Points on the globe lie in cubes as wide as the radius.  A place within the radius of a point
lies in the point's cube or one next to it, so the search is an equi-join on cubes.  Cubes
have no poles and no date line.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierflow.config import EARTH_RADIUS
from courierflow.functions.geo import haversine, valid_coordinates

CUBE = ["_x", "_y", "_z"]
# The search for the nearest place starts with at most START cubes and goes to ones 2**STEP times narrower at a time.
START = 64
STEP = 3
DIAGONAL = 3**0.5
ROUNDING = 1e-3


def _cube(lat: Column, lon: Column, width_km: float) -> list[Column]:
    phi, lam, r = F.radians(lat), F.radians(lon), F.lit(EARTH_RADIUS["km"] / width_km)
    return [F.floor(r * F.cos(phi) * F.cos(lam)), F.floor(r * F.cos(phi) * F.sin(lam)), F.floor(r * F.sin(phi))]


def _spread(df: DataFrame) -> DataFrame:
    """Every row once in its own cube and once in each of the 26 around it."""
    for name in CUBE:
        df = df.select("*", F.explode(F.sequence(F.lit(-1), F.lit(1))).alias("_step")).withColumn(name, F.col(name) + F.col("_step")).drop("_step")
    return df


def within_radius(points: DataFrame, places: DataFrame, radius_km: float) -> DataFrame:
    """Every pair of a point and a place at most `radius_km` apart, with the columns of both.

    Points have `latitude` and `longitude`, places `place_latitude` and `place_longitude`.
    Those without a position on the globe pair with none.
    """
    # A little wider, so that rounding doesn't put a place at the limit two cubes away.
    width = radius_km * 1.000001 + 1e-6
    located = places.where(valid_coordinates(F.col("place_latitude"), F.col("place_longitude")))
    spread = _spread(located.withColumns(dict(zip(CUBE, _cube(F.col("place_latitude"), F.col("place_longitude"), width), strict=True))))
    on_globe = points.where(valid_coordinates(F.col("latitude"), F.col("longitude")))
    placed = on_globe.withColumns(dict(zip(CUBE, _cube(F.col("latitude"), F.col("longitude"), width), strict=True)))
    distance = haversine(F.col("latitude"), F.col("longitude"), F.col("place_latitude"), F.col("place_longitude"))
    return placed.join(spread, CUBE).where(distance <= radius_km).drop(*CUBE)


def _above(level: int, prefix: str) -> list[Column]:
    """The cube 2**level times as wide around a row's own."""
    return [F.shiftright(name, level).alias(f"{prefix}{name}") for name in CUBE]


def _away(x: list[Column]) -> Column:
    """How far a point is from the centre of a row's cube, in widths of the cube."""
    return F.sqrt(sum(F.pow(at - F.col(name) - 0.5, 2) for name, at in zip(CUBE, x, strict=True)))


def _nearest_only(pairs: DataFrame, x: list[Column], slack: float) -> DataFrame:
    """For every cell the rows whose point `x` is no more than `slack` farther from the cell's centre than the nearest one."""
    least = F.min("_away").over(Window.partitionBy(*CUBE))
    return pairs.withColumn("_away", _away(x)).withColumn("_least", least).where(F.col("_away") <= F.col("_least") + slack + ROUNDING).drop("_away", "_least")


def _first_cubes(sites: DataFrame, levels: int) -> tuple[int, list[tuple[int, int, int]]]:
    """The lowest level at which the sites lie in at most START cubes, and these cubes; eight always hold the globe."""
    steps = range(0, levels + 1, STEP)
    filled = sites.agg(*[F.count_distinct(F.struct(*_above(level, ""))) for level in steps]).first()
    level = next(level for level, n in zip(steps, filled, strict=True) if n <= START)
    return level, [tuple(r) for r in sites.select(*_above(level, "")).distinct().collect()]


def _candidates(cells: DataFrame, sites: DataFrame, levels: int) -> DataFrame:
    """For every cube of `cells` the sites that can be the nearest one to a point in it, as an array `_sites`.

    The search starts with a few wide cubes and goes down to narrower ones.  Each step keeps
    only cubes that may still hold the nearest site, so few are left at every step.
    """
    up, inner = [f"_up{name}" for name in CUBE], [f"_in{name}" for name in CUBE]
    start, cubes = _first_cubes(sites, levels)
    reach = [
        F.struct(_away([F.lit((i + 0.5) * 2.0**start) for i in cube]).alias("away"), *[F.lit(i).cast("long").alias(name) for name, i in zip(up, cube, strict=True)])
        for cube in cubes
    ]
    measured = cells.withColumn("_reach", F.array(*reach)).withColumn("_least", F.array_min("_reach")["away"])
    near = F.filter("_reach", lambda c: c["away"] <= F.col("_least") + DIAGONAL * (2**start + 1) + ROUNDING)
    found = measured.select(*CUBE, F.inline(near)).drop("away")
    for level in range(start - STEP, 0, -STEP):
        narrower = sites.select(*_above(level + STEP, "_up"), *_above(level, "_in")).distinct()
        centres = [(F.col(name) + 0.5) * 2.0**level for name in inner]
        found = _nearest_only(found.join(narrower, up).drop(*up), centres, DIAGONAL * (2**level + 1))
        found = found.withColumnsRenamed(dict(zip(inner, up, strict=True)))
    last = sites.select(*_above(min(start, STEP), "_up"), "_site", "_px", "_py", "_pz")
    found = _nearest_only(found.join(last, up), [F.col("_px"), F.col("_py"), F.col("_pz")], DIAGONAL)
    return found.groupBy(*CUBE).agg(F.collect_list("_site").alias("_sites"))


def _cell_width(spots: DataFrame) -> float:
    """A width in km at which cubes around most places hold few of them; at most one km."""
    cube = [c.alias(name) for name, c in zip(CUBE, _cube(F.col("latitude"), F.col("longitude"), 1.0), strict=True)]
    crowd = spots.groupBy(*cube).count().agg(F.sum(F.col("count") * F.col("count")) / F.sum("count")).first()[0] or 1.0
    return 2.0 ** -min(10, ceil(log2(crowd) / 2))


def with_nearest_depot(df: DataFrame, depots: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add depot_id, depot_name and distance_km of the nearest depot to each row.

    The nearest depot has the smallest distance, and among equal distances the smallest depot_id.
    All three columns are NULL for a position off the globe or without coordinates, and where no
    depot has a position.  Any number of depots may be given: the few that can be nearest are found
    once for each cube that holds positions, and only these are measured for its rows.
    """
    d_lat, d_lon = F.col("latitude"), F.col("longitude")
    spots = depots.where(valid_coordinates(d_lat, d_lon)).groupBy("latitude", "longitude").agg(F.min(F.struct("depot_id", "depot_name")).alias("d"))
    if spots.isEmpty():
        return df.select("*", F.lit(None).cast("long").alias("depot_id"), F.lit(None).cast("string").alias("depot_name"), F.lit(None).cast("double").alias("distance_km"))
    width = _cell_width(spots)
    levels = STEP * ceil(log2(2 * EARTH_RADIUS["km"] / width) / STEP)
    phi, lam, r = F.radians(d_lat), F.radians(d_lon), F.lit(EARTH_RADIUS["km"] / width)
    sites = spots.select(
        F.struct(d_lat.alias("lat"), d_lon.alias("lon"), "d.depot_id", "d.depot_name").alias("_site"),
        (r * F.cos(phi) * F.cos(lam)).alias("_px"), (r * F.cos(phi) * F.sin(lam)).alias("_py"), (r * F.sin(phi)).alias("_pz"),
        *[c.alias(name) for name, c in zip(CUBE, _cube(d_lat, d_lon, width), strict=True)],
    )
    on_globe = valid_coordinates(F.col(lat), F.col(lon))
    placed = df.withColumns({name: F.when(on_globe, c) for name, c in zip(CUBE, _cube(F.col(lat), F.col(lon), width), strict=True)})
    near = _candidates(placed.select(*CUBE).where(F.col("_x").isNotNull()).distinct(), sites, levels)
    measured = F.transform("_sites", lambda s: F.struct(
        haversine(F.col(lat), F.col(lon), s["lat"], s["lon"]).alias("km"), s["depot_id"].alias("depot_id"), s["depot_name"].alias("depot_name"),
    ))
    best = placed.join(near, CUBE, "left").withColumn("_best", F.array_min(measured))
    return best.select(*df.columns, "_best.depot_id", "_best.depot_name", F.col("_best.km").alias("distance_km"))
