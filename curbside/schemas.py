"""Fixed schemas of the feeds, the stored tables and the vehicle report.

The schema is declared once here and never inferred.  Only keys are
required; every other column may be NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, D, L = T.StringType(), T.TimestampType(), T.DoubleType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Columns of each CSV feed, in file order.  Binding is by position.
RIDE_FIELDS = (
    ("ride_id", S), ("vehicle_id", S), ("time_ride_start", TS), ("time_ride_end", TS),
    ("start_lat", D), ("start_lng", D), ("end_lat", D), ("end_lng", D), ("gross_amount", D),
)
DEPLOYMENT_FIELDS = (
    ("task_id", S), ("vehicle_id", S), ("time_task_created", TS), ("time_task_resolved", TS),
)
PICKUP_FIELDS = (
    ("task_id", S), ("vehicle_id", S), ("qr_code", S),
    ("time_task_created", TS), ("time_task_resolved", TS),
)

RIDES_FEED = _struct(*RIDE_FIELDS)
DEPLOYMENTS_FEED = _struct(*DEPLOYMENT_FIELDS)
PICKUPS_FEED = _struct(*PICKUP_FIELDS)

# Stored rides carry the great-circle distance (km) before the amount.
RIDE_COLUMNS = [
    "ride_id", "vehicle_id", "time_ride_start", "time_ride_end",
    "start_lat", "start_lng", "end_lat", "end_lng", "distance", "gross_amount",
]
DEPLOYMENT_COLUMNS = [name for name, _ in DEPLOYMENT_FIELDS]
PICKUP_COLUMNS = [name for name, _ in PICKUP_FIELDS]

RIDES = _struct(*RIDE_FIELDS[:8], ("distance", D), ("gross_amount", D))
DEPLOYMENTS = DEPLOYMENTS_FEED
PICKUPS = PICKUPS_FEED

CYCLE_COLUMNS = [
    "deployment_task_id", "pickup_task_id", "vehicle_id", "qr_code",
    "time_deployment", "time_pickup",
]
CYCLES = _struct(
    ("deployment_task_id", S), ("pickup_task_id", S), ("vehicle_id", S), ("qr_code", S),
    ("time_deployment", TS), ("time_pickup", TS),
)
CYCLES_WITH_ID = T.StructType([T.StructField("id", L, False)] + CYCLES.fields)

POINT = _struct(("latitude", D), ("longitude", D))
RIDE_ITEM = _struct(
    ("revenue", S), ("ride_distance", S), ("time_ride_start", S), ("time_ride_end", S),
    ("start_point", POINT), ("end_point", POINT),
)
DEPLOYMENT_ITEM = _struct(("deployment_task_id", S), ("vehicle_id", S), ("time_deployment", S))
REPORT = _struct(
    ("qr_code", S), ("status", S),
    ("rides", T.ArrayType(RIDE_ITEM)), ("deployments", T.ArrayType(DEPLOYMENT_ITEM)),
)

# Feed name -> (prefix, key column, field list).
FEEDS = {
    "rides": ("rides", "ride_id", RIDE_FIELDS),
    "deployments": ("deployments", "task_id", DEPLOYMENT_FIELDS),
    "pickups": ("pickups", "task_id", PICKUP_FIELDS),
}

# Report statuses.
STATUS_OK = "ok"
STATUS_NOT_FOUND = "not_found"
STATUS_UNRESOLVED = "unresolved_deployment"
