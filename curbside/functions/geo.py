"""Great-circle distance of a ride, as the import stores it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in statute miles used by the classic point-distance
# operator, and the miles-to-kilometres factor of the import (1.609 exactly,
# not 1.609344).  Both values decide the stored distance.
EARTH_RADIUS_MILES = 3958.747716
KM_PER_MILE = 1.609


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                    radius_miles: float = EARTH_RADIUS_MILES,
                    km_per_mile: float = KM_PER_MILE) -> Column:
    """Haversine distance in km between two points given in degrees.

    NULL when any coordinate is NULL.  Coordinates are used as given, with no
    range check.  The haversine term is clamped to 1 with ``when`` rather
    than ``least``, which would turn a NULL into 1.0.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    half_dlat = (F.radians(lat2) - F.radians(lat1)) / 2
    half_dlng = (F.radians(lng2) - F.radians(lng1)) / 2
    h = F.pow(F.sin(half_dlat), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(half_dlng), 2)
    s = F.sqrt(h)
    clamped = F.when(s > 1.0, F.lit(1.0)).otherwise(s)
    miles = 2.0 * radius_miles * F.asin(clamped)
    any_null = lat1.isNull() | lng1.isNull() | lat2.isNull() | lng2.isNull()
    return F.when(any_null, F.lit(None).cast("double")).otherwise(miles * km_per_mile)
