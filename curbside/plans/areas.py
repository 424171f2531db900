"""Where vehicles are and where they are wanted: map areas, flows and forecasts.

An area is a cell of the latitude and longitude grid.  A point counts if its
latitude is within 90 degrees, its longitude within 180, and they aren't both 0,
which is what devices send without a fix.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.plans.stored import STORED_TABLES_SQL_CTES

FLOW_CELLS_PER_DEGREE = 100
DEMAND_CELLS_PER_DEGREE = 10
#: The forecast learns from so many days, which count half as much every so many days.
HISTORY_DAYS, HALF_LIFE_DAYS = 56, 28
#: How much an area leans on its region: as if it had seen so many days like the
#: region's average area.  And a region on the fleet: so many rides per weekday.
AREA_PRIOR_DAYS, REGION_PRIOR_RIDES = 0.1, 300.0


def is_position(lat: Column, lng: Column) -> Column:
    return (F.abs(lat) <= 90) & (F.abs(lng) <= 180) & ~((lat == 0) & (lng == 0))


def cell(degrees: Column, per_degree: int) -> Column:
    return F.floor(degrees * F.lit(float(per_degree)))


def ride_ends(rides: DataFrame) -> DataFrame:
    """Both ends of every ride with a time and a position, each on its own:
    ride_id, vehicle_id, is_end, at, lat, lng."""
    def end(is_end, at, lat, lng):
        return F.struct(F.lit(is_end).alias("is_end"), F.col(at).alias("at"), F.col(lat).alias("lat"), F.col(lng).alias("lng"))

    ends = F.array(end(False, "time_ride_start", "start_lat", "start_lng"), end(True, "time_ride_end", "end_lat", "end_lng"))
    return (rides.select("ride_id", "vehicle_id", F.inline(ends))
                 .where(F.col("at").isNotNull() & is_position(F.col("lat"), F.col("lng"))))


def area_flows(rides: DataFrame, per_degree: int = FLOW_CELLS_PER_DEGREE) -> DataFrame:
    """Per day and area, how many rides left and how many arrived.  The ends of a
    ride count independently, each on its own day."""
    arrived = F.col("is_end").cast("long")
    return (ride_ends(rides)
            .groupBy(F.to_date("at").alias("day"), cell(F.col("lat"), per_degree).alias("lat_cell"),
                     cell(F.col("lng"), per_degree).alias("lng_cell"))
            .agg(F.sum(1 - arrived).alias("departures"), F.sum(arrived).alias("arrivals"))
            .withColumn("balance", F.col("arrivals") - F.col("departures")))


def vehicle_positions(rides: DataFrame, deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Where each vehicle was last seen, and whether it still stands on the street.

    Of sightings at one instant the largest ride_id counts, and of one ride its
    end.  A vehicle is on the street if no pickup followed its last deployment.
    All three sources are reduced to maxima per vehicle within each task first.
    """
    seen = ride_ends(rides).select("vehicle_id", F.struct("at", "ride_id", "is_end", "lat", "lng").alias("seen"))
    known = rides.select("vehicle_id")
    deployed = deployments.select("vehicle_id", F.col("time_task_resolved").alias("deployed"))
    picked = pickups.select("vehicle_id", F.col("time_task_created").alias("picked"))
    rows = seen
    for source in (known, deployed, picked):
        rows = rows.unionByName(source, allowMissingColumns=True)
    last = (rows.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id")
                .agg(*(F.max(name).alias(name) for name in ("seen", "deployed", "picked"))))
    waiting = F.col("deployed").isNotNull() & (F.col("picked").isNull() | (F.col("picked") <= F.col("deployed")))
    return last.select("vehicle_id", F.col("seen.at").alias("seen_at"), F.col("seen.lat").alias("latitude"),
                       F.col("seen.lng").alias("longitude"), waiting.alias("on_street"))


def area_demand_forecast(rides: DataFrame, first_day: dt.date, days: int = 7,
                         per_degree: int = DEMAND_CELLS_PER_DEGREE) -> DataFrame:
    """Per area and day from ``first_day`` on: the rides, and how many a model
    expected that knows only rides of earlier days.

    An area's level is its mean rides per day, recent days counting more.  Areas
    with little history lean on the average area of their region (a square of one
    degree).  The level is spread over the week by the region's weekdays, which
    lean on those of the whole fleet.  An area needs one earlier ride.
    """
    start = F.lit(first_day)
    counts = (rides.where(F.col("time_ride_start").isNotNull() & is_position(F.col("start_lat"), F.col("start_lng")))
                   .groupBy(F.to_date("time_ride_start").alias("day"), cell(F.col("start_lat"), per_degree).alias("lat_cell"),
                            cell(F.col("start_lng"), per_degree).alias("lng_cell"))
                   .agg(F.count("*").alias("rides"))
                   .withColumn("region", F.struct(F.floor(F.col("lat_cell") / per_degree), F.floor(F.col("lng_cell") / per_degree)))
                   .checkpoint())
    area = ["lat_cell", "lng_cell"]
    past = counts.where(F.col("day") < start).withColumn("age", F.date_diff(start, "day")).withColumn(
        "recent", F.when(F.col("age") <= HISTORY_DAYS, F.col("rides")).otherwise(0))
    weight = F.pow(F.lit(0.5), F.col("age") / HALF_LIFE_DAYS)
    all_weights = sum(0.5 ** (age / HALF_LIFE_DAYS) for age in range(1, HISTORY_DAYS + 1))
    levels = past.groupBy("region", *area).agg(F.sum(weight * F.col("recent")).alias("weighted"))
    averages = levels.groupBy("region").agg((F.avg("weighted") / all_weights).alias("average"))
    level = (F.col("weighted") + AREA_PRIOR_DAYS * F.col("average")) / (all_weights + AREA_PRIOR_DAYS)

    by_weekday = past.groupBy("region", F.weekday("day").alias("weekday")).agg(F.sum("recent").alias("seen"))
    fleet = dict(by_weekday.groupBy("weekday").agg(F.sum("seen")).collect())  # seven numbers
    mean = sum(fleet.values()) / 7
    usual = F.array(*(F.lit(fleet.get(day, 0) / mean if mean else 1.0) for day in range(7)))[F.col("weekday")]
    regions = by_weekday.groupBy("region").agg(
        F.map_from_entries(F.collect_list(F.struct("weekday", "seen"))).alias("week"), F.sum("seen").alias("total"))

    calendar = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda i: F.date_add(start, i))
    coming = (levels.join(averages, "region").join(regions, "region")
                    .withColumn("day", F.explode(calendar)).withColumn("weekday", F.weekday("day")))
    seen = F.coalesce(F.try_element_at("week", F.col("weekday")), F.lit(0))
    weekday = (seen + REGION_PRIOR_RIDES * usual) / (F.col("total") / 7 + REGION_PRIOR_RIDES)
    return (coming.join(counts.select("day", *area, "rides"), ["day", *area], "left")
                  .select("day", *area, F.coalesce("rides", F.lit(0)).alias("rides"), (level * weekday).alias("forecast")))


AREA_FLOWS_SQL = f"""WITH {STORED_TABLES_SQL_CTES},
halves AS (
  SELECT CAST(timezone('UTC', time_ride_start) AS DATE) AS day, start_lat AS lat, start_lng AS lng, 1 AS gone, 0 AS come FROM stored_rides
  UNION ALL
  SELECT CAST(timezone('UTC', time_ride_end) AS DATE), end_lat, end_lng, 0, 1 FROM stored_rides)
SELECT day, CAST(floor(lat * 100.0::DOUBLE) AS BIGINT) AS lat_cell, CAST(floor(lng * 100.0::DOUBLE) AS BIGINT) AS lng_cell,
       sum(gone) AS departures, sum(come) AS arrivals, sum(come) - sum(gone) AS balance
FROM halves WHERE day IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND (lat <> 0 OR lng <> 0)
GROUP BY ALL
"""

VEHICLE_POSITIONS_SQL = f"""WITH {STORED_TABLES_SQL_CTES},
sightings AS (
  SELECT vehicle_id, ride_id, time_ride_start AS seen_at, start_lat AS lat, start_lng AS lng, 0 AS last FROM stored_rides
  UNION ALL SELECT vehicle_id, ride_id, time_ride_end, end_lat, end_lng, 1 FROM stored_rides),
latest AS (
  SELECT * FROM sightings
  WHERE seen_at IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND (lat <> 0 OR lng <> 0)
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY seen_at DESC, ride_id DESC, last DESC) = 1),
vehicles AS (
  SELECT vehicle_id FROM stored_rides UNION SELECT vehicle_id FROM stored_deployments UNION SELECT vehicle_id FROM stored_pickups)
SELECT v.vehicle_id, l.seen_at, l.lat AS latitude, l.lng AS longitude,
       EXISTS (SELECT 1 FROM stored_deployments d WHERE d.vehicle_id = v.vehicle_id AND d.time_task_resolved IS NOT NULL)
       AND NOT EXISTS (SELECT 1 FROM stored_pickups p WHERE p.vehicle_id = v.vehicle_id AND p.time_task_created >
             (SELECT max(time_task_resolved) FROM stored_deployments d WHERE d.vehicle_id = v.vehicle_id)) AS on_street
FROM vehicles v LEFT JOIN latest l ON l.vehicle_id = v.vehicle_id
WHERE v.vehicle_id IS NOT NULL
"""
