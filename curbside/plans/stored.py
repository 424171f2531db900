"""Stored rides, deployments and pickups, built from delivered feed rows.

Each stored table holds one row per key: the first delivered row, by
(file_name, line_no) in byte order.  A later delivery of a key never changes
the stored row, even when it fills a missing value.  Rides also carry their
great-circle distance in kilometres, computed once here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside import schemas
from curbside.functions.geo import great_circle_km
from curbside.operators.dedup import first_per_key


def ride_distance_km(df: DataFrame) -> DataFrame:
    """Add ``distance`` (km) from the four coordinate columns."""
    return df.withColumn("distance", great_circle_km(
        F.col("start_lat"), F.col("start_lng"), F.col("end_lat"), F.col("end_lng")))


def stored_rides(ride_feed: DataFrame) -> DataFrame:
    """First delivered row per ride_id, plus its distance."""
    return ride_distance_km(first_per_key(ride_feed, "ride_id")).select(*schemas.RIDE_COLUMNS)


def stored_deployments(deployment_feed: DataFrame) -> DataFrame:
    """First delivered row per deployment task_id."""
    return first_per_key(deployment_feed, "task_id").select(*schemas.DEPLOYMENT_COLUMNS)


def stored_pickups(pickup_feed: DataFrame) -> DataFrame:
    """First delivered row per pickup task_id; codes keep their exact text."""
    return first_per_key(pickup_feed, "task_id").select(*schemas.PICKUP_COLUMNS)


def ride_distances(ride_feed: DataFrame) -> DataFrame:
    """(ride_id, distance) of every stored ride."""
    return stored_rides(ride_feed).select("ride_id", "distance")


# The same tables stated in SQL (DuckDB dialect, tables as views named like
# the delivered tables), used by the tests as an independent statement of
# the first-wins rule and the distance formula.
STORED_TABLES_SQL_CTES = """
stored_rides AS (
  SELECT ride_id, vehicle_id, time_ride_start, time_ride_end,
         start_lat, start_lng, end_lat, end_lng,
         CASE WHEN start_lat IS NULL OR start_lng IS NULL OR end_lat IS NULL OR end_lng IS NULL
              THEN NULL
              ELSE 2 * 3958.747716 * asin(least(1.0, sqrt(
                     pow(sin(radians(end_lat - start_lat) / 2), 2)
                     + cos(radians(start_lat)) * cos(radians(end_lat))
                       * pow(sin(radians(end_lng - start_lng) / 2), 2)))) * 1.609
         END AS distance,
         gross_amount
  FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY file_name, line_no) AS rn
        FROM ride_feed) WHERE rn = 1),
stored_deployments AS (
  SELECT task_id, vehicle_id, time_task_created, time_task_resolved
  FROM (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY file_name, line_no) AS rn
        FROM deployment_feed) WHERE rn = 1),
stored_pickups AS (
  SELECT task_id, vehicle_id, qr_code, time_task_created, time_task_resolved
  FROM (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY file_name, line_no) AS rn
        FROM pickup_feed) WHERE rn = 1)
"""

STORED_RIDES_SQL = f"WITH {STORED_TABLES_SQL_CTES} SELECT * FROM stored_rides"
STORED_DEPLOYMENTS_SQL = f"WITH {STORED_TABLES_SQL_CTES} SELECT * FROM stored_deployments"
STORED_PICKUPS_SQL = f"WITH {STORED_TABLES_SQL_CTES} SELECT * FROM stored_pickups"
RIDE_DISTANCE_SQL = f"WITH {STORED_TABLES_SQL_CTES} SELECT ride_id, distance FROM stored_rides"
