"""Render enriched positions as the two lines of text the enrichment job writes.

Numbers print as Java's `Double.toString` does (Spark's cast of a double to
string uses it): 48.85, 0.0, 4.0, 1.0E-4, 1.0E7.  A null text prints as
`null`, inside the quotes where quotes are shown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_text(s: Column) -> Column:
    """A string as Java string concatenation prints it: NULL becomes `null`."""
    return F.coalesce(s, F.lit("null"))


def java_double(x: Column) -> Column:
    """A double as Java's Double.toString prints it."""
    return java_text(x.cast("string"))


def position_text(has_position: Column, lat: Column, lon: Column) -> Column:
    """`Position{latitude=.., longitude=..}`, or `null` when there is no position."""
    return F.when(
        has_position,
        F.concat(
            F.lit("Position{latitude="), java_double(lat),
            F.lit(", longitude="), java_double(lon), F.lit("}"),
        ),
    ).otherwise(F.lit("null"))


def enriched_text(position_id, has_position, lat, lon, status_id, statut, first_name, last_name) -> Column:
    """Two lines: the position record, then the courier status, no trailing newline."""
    return F.concat(
        F.lit("CoursierPosition{id='"), java_text(position_id),
        F.lit("', position="), position_text(has_position, lat, lon), F.lit("}"),
        F.lit("\n"),
        F.lit("Coursier{id='"), java_text(status_id),
        F.lit("', statut="), java_text(statut),
        F.lit(", firstName='"), java_text(first_name),
        F.lit("', lastName='"), java_text(last_name), F.lit("'}"),
    )
