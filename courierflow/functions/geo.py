"""Great-circle distance on a sphere (haversine) as a Spark column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courierflow.config import EARTH_RADIUS


def _as_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def valid_coordinates(lat: Column, lon: Column) -> Column:
    """True when both coordinates are present and on the globe."""
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )


def haversine(lat1, lon1, lat2, lon2, unit: str = "km") -> Column:
    """Great-circle distance between two points given in degrees.

    2R * asin(sqrt(sin^2(dphi/2) + cos(phi1) cos(phi2) sin^2(dlambda/2))),
    R = 6371 for kilometres or 3959 for miles.  NULL when a coordinate is
    NULL or off the globe.  The asin argument is clamped with `when`, since
    `least(1.0, NULL)` would turn a NULL into 1.0.
    """
    radius = EARTH_RADIUS[unit]
    lat1, lon1, lat2, lon2 = (_as_col(v) for v in (lat1, lon1, lat2, lon2))
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    half_dphi = F.radians(lat2 - lat1) / 2.0
    half_dlambda = F.radians(lon2 - lon1) / 2.0
    h = F.pow(F.sin(half_dphi), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(half_dlambda), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    distance = F.lit(2.0 * radius) * F.asin(F.sqrt(h))
    ok = valid_coordinates(lat1, lon1) & valid_coordinates(lat2, lon2)
    return F.when(ok, distance)


def round_to_tens(x: Column) -> Column:
    """Round to the nearest multiple of 10, halves away from zero (15 -> 20, 25 -> 30)."""
    return F.round(x, -1)
