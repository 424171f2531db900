"""Fleet analytics over the stored tables and the deployment cycles.

Rides are assigned to cycle windows with the bucketed interval join; daily
and per-vehicle figures are plain aggregations with map-side partial
aggregation; the timeline numbers each vehicle's history without sorting a
whole vehicle in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.interval import DEFAULT_BUCKET_SECONDS, events_in_windows
from curbside.operators.numbering import bucketed_row_number
from curbside.operators.overlap import count_overlaps
from curbside.plans.cycles import CYCLES_SQL_CTES, cycle_windows
from curbside.plans.stored import STORED_TABLES_SQL_CTES

WINDOW_COLUMNS = ["deployment_task_id", "pickup_task_id", "vehicle_id",
                  "time_deployment", "time_pickup"]


def rides_in_cycle(cycles: DataFrame, rides: DataFrame,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every (cycle window, ride) pair where the ride lies in the window.

    Closed windows include both bounds and need the ride's start and end
    inside; open windows take rides starting at or after the deployment.
    """
    ride_cols = rides.select("vehicle_id", "ride_id", "time_ride_start", "time_ride_end",
                             "gross_amount", "distance")
    return events_in_windows(cycle_windows(cycles), ride_cols, "vehicle_id",
                             "time_deployment", "time_pickup",
                             "time_ride_start", "time_ride_end", bucket_seconds)


def rides_in_cycle_view(members: DataFrame) -> DataFrame:
    return members.select("deployment_task_id", "pickup_task_id", "vehicle_id", "ride_id",
                          "time_ride_start", "time_ride_end", "gross_amount")


def rides_in_closed_cycle(members: DataFrame) -> DataFrame:
    return rides_in_cycle_view(members.where(F.col("pickup_task_id").isNotNull()))


def rides_in_open_cycle(members: DataFrame) -> DataFrame:
    return (members.where(F.col("pickup_task_id").isNull())
                   .select("deployment_task_id", "vehicle_id", "ride_id",
                           "time_ride_start", "time_ride_end", "gross_amount"))


def cycle_revenue(cycles: DataFrame, members: DataFrame) -> DataFrame:
    """Per window, also empty ones: rides, revenue and kilometres inside it.

    Empty windows and member rows are unioned and aggregated together, so
    the NULL pickup id of open windows never has to match in a join.
    """
    empty = cycle_windows(cycles).select(
        *WINDOW_COLUMNS, F.lit(0).alias("_one"),
        F.lit(None).cast("double").alias("gross_amount"),
        F.lit(None).cast("double").alias("distance"))
    present = members.select(*WINDOW_COLUMNS, F.lit(1).alias("_one"), "gross_amount", "distance")
    return (empty.unionByName(present)
                 .groupBy(*WINDOW_COLUMNS)
                 .agg(F.sum("_one").cast("long").alias("rides"),
                      F.coalesce(F.sum("gross_amount"), F.lit(0.0)).alias("revenue"),
                      F.coalesce(F.sum("distance"), F.lit(0.0)).alias("distance_km")))


def rides_outside_cycles(rides: DataFrame, members: DataFrame) -> DataFrame:
    """Rides with a vehicle and a start that lie in no window of their vehicle."""
    inside = members.select("ride_id").distinct()
    return (rides.where(F.col("vehicle_id").isNotNull() & F.col("time_ride_start").isNotNull())
                 .join(inside, "ride_id", "left_anti")
                 .select("ride_id", "vehicle_id", "time_ride_start", "time_ride_end",
                         "gross_amount"))


def vehicle_utilisation(deployments: DataFrame, pairs: DataFrame,
                        members: DataFrame) -> DataFrame:
    """Per vehicle: deployments, closed cycles, hours on the street, and the
    distinct rides (and their revenue) inside its cycles."""
    per_deployment = (pairs.where(F.col("vehicle_id").isNotNull())
                           .groupBy("deployment_task_id", "vehicle_id")
                           .agg(F.min("time_deployment").alias("t0"),
                                F.min("time_pickup").alias("t1")))
    hours = (F.unix_micros("t1") - F.unix_micros("t0")) / F.lit(3_600_000_000)
    street = (per_deployment.groupBy("vehicle_id")
                            .agg(F.count_if(F.col("t1").isNotNull()).alias("closed"),
                                 F.coalesce(F.sum(F.when(F.col("t1").isNotNull(), hours)),
                                            F.lit(0.0)).alias("street_hours")))
    counts = (deployments.where(F.col("vehicle_id").isNotNull())
                         .groupBy("vehicle_id").agg(F.count("*").alias("deployments")))
    ride_totals = (members.select("vehicle_id", "ride_id", "gross_amount").distinct()
                          .groupBy("vehicle_id")
                          .agg(F.count("*").alias("rides"),
                               F.coalesce(F.sum("gross_amount"), F.lit(0.0)).alias("revenue")))
    return (counts.join(street, "vehicle_id", "left")
                  .join(ride_totals, "vehicle_id", "left")
                  .select("vehicle_id", "deployments",
                          F.coalesce("closed", F.lit(0)).cast("long").alias("closed"),
                          F.coalesce("street_hours", F.lit(0.0)).alias("street_hours"),
                          F.coalesce("rides", F.lit(0)).cast("long").alias("rides"),
                          F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def daily_fleet_summary(rides: DataFrame) -> DataFrame:
    """Per UTC day of ride start: rides, active vehicles, revenue, km, unpriced."""
    return (rides.where(F.col("time_ride_start").isNotNull())
                 .groupBy(F.to_date("time_ride_start").alias("day"))
                 .agg(F.count("*").alias("rides"),
                      F.countDistinct("vehicle_id").alias("vehicles"),
                      F.coalesce(F.sum("gross_amount"), F.lit(0.0)).alias("revenue"),
                      F.coalesce(F.sum("distance"), F.lit(0.0)).alias("distance_km"),
                      F.count_if(F.col("gross_amount").isNull()).alias("unpriced")))


def restated_daily_revenue(ride_feed: DataFrame) -> DataFrame:
    """Per UTC day of the stored ride's start: revenue as stored and as restated
    by the last delivered amount.

    Deliveries are in order of the date in their folder's name, so that a replay
    of an old folder doesn't undo a later correction.  Both amounts of a ride
    come from one aggregation over its deliveries.
    """
    folder = F.try_element_at(F.split("file_name", "/"), F.lit(2))
    delivered = F.when(folder.rlike(r"^\d{4}-\d{2}-\d{2}$"), folder).otherwise("")
    amount = F.col("gross_amount")
    first = F.min_by(F.struct("time_ride_start", amount.alias("amount")), F.struct("file_name", "line_no"))
    last = F.max_by(amount, F.when(amount.isNotNull(), F.struct(delivered.alias("delivered"), "file_name", "line_no")))
    rides = ride_feed.groupBy("ride_id").agg(first.alias("stored"), last.alias("restated"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0.0))
    return (rides.where(F.col("stored.time_ride_start").isNotNull())
                 .groupBy(F.to_date("stored.time_ride_start").alias("day"))
                 .agg(F.count("*").alias("rides"),
                      F.count_if(~F.col("stored.amount").eqNullSafe(F.col("restated"))).alias("corrected"),
                      total("stored.amount").alias("stored_revenue"), total("restated").alias("restated_revenue")))


def double_booked_rides(rides: DataFrame) -> DataFrame:
    """Rides that overlap other rides of their vehicle, and how many."""
    return count_overlaps(rides, "vehicle_id", "ride_id", "time_ride_start", "time_ride_end").where("overlaps > 0")


def ride_anomaly_flags() -> F.Column:
    """The flags that apply to a stored ride, in a fixed order."""
    lat1, lng1, lat2, lng2 = (F.col(c) for c in ("start_lat", "start_lng", "end_lat", "end_lng"))
    start, end = F.col("time_ride_start"), F.col("time_ride_end")
    amount = F.col("gross_amount")

    def out_of_range(lat, lng):
        return (F.abs(lat) > 90) | (F.abs(lng) > 180)

    checks = [
        ("null_vehicle", F.col("vehicle_id").isNull()),
        ("null_start", start.isNull()),
        ("null_end", end.isNull()),
        ("end_before_start", end < start),
        ("null_coordinate", lat1.isNull() | lng1.isNull() | lat2.isNull() | lng2.isNull()),
        ("zero_point", ((lat1 == 0) & (lng1 == 0)) | ((lat2 == 0) & (lng2 == 0))),
        ("out_of_range", out_of_range(lat1, lng1) | out_of_range(lat2, lng2)),
        ("zero_distance", F.col("distance") == 0),
        ("null_amount", amount.isNull()),
        ("negative_amount", amount < 0),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return F.filter(flags, lambda x: x.isNotNull())


def ride_anomalies(rides: DataFrame) -> DataFrame:
    """Rides with at least one flag, and every flag that applies."""
    return (rides.select("ride_id", ride_anomaly_flags().alias("flags"))
                 .where(F.size("flags") > 0))


# Timeline rows are numbered within (vehicle, hour) and offset by the counts
# of the vehicle's earlier hours.  Items without a time go after every real
# hour, spread over a few sub-buckets by id so a vehicle's undated items are
# not numbered in one task.
TIMELINE_BUCKET_US = 3_600_000_000
UNDATED_BUCKET = 1 << 40
UNDATED_SPREAD = 64


def vehicle_timeline(deployments: DataFrame, pickups: DataFrame, rides: DataFrame) -> DataFrame:
    """One time-ordered history per vehicle: deployments (resolved time),
    pickups (created time) and rides (start time), numbered from 1 with
    undated items last."""
    items = (deployments.select("vehicle_id", F.lit("deployment").alias("kind"),
                                F.col("task_id").alias("ref_id"),
                                F.col("time_task_resolved").alias("event_time"))
             .unionByName(pickups.select("vehicle_id", F.lit("pickup").alias("kind"),
                                         F.col("task_id").alias("ref_id"),
                                         F.col("time_task_created").alias("event_time")))
             .unionByName(rides.select("vehicle_id", F.lit("ride").alias("kind"),
                                       F.col("ride_id").alias("ref_id"),
                                       F.col("time_ride_start").alias("event_time")))
             .where(F.col("vehicle_id").isNotNull()))
    t = F.col("event_time")
    bucket = F.when(t.isNull(), F.lit(UNDATED_BUCKET) + F.pmod(F.xxhash64("kind", "ref_id"),
                                                                F.lit(UNDATED_SPREAD))
                    ).otherwise(F.floor(F.unix_micros(t) / F.lit(TIMELINE_BUCKET_US)))
    return bucketed_row_number(items, "vehicle_id", bucket,
                               [t.asc_nulls_last(), F.col("kind"), F.col("ref_id")])


def qr_code_history(pickups: DataFrame) -> DataFrame:
    """Per (vehicle, code): pickups, first and last time the code was seen."""
    return (pickups.where(F.col("vehicle_id").isNotNull() & F.col("qr_code").isNotNull())
                   .groupBy("vehicle_id", "qr_code")
                   .agg(F.count("*").alias("pickups"),
                        F.min("time_task_created").alias("first_seen"),
                        F.max("time_task_created").alias("last_seen")))


def shared_qr_codes(pairs: DataFrame) -> DataFrame:
    """Codes attached to two or more vehicles, with those vehicles sorted."""
    return (pairs.where(F.col("vehicle_id").isNotNull() & F.col("qr_code").isNotNull())
                 .groupBy("qr_code")
                 .agg(F.count("*").alias("vehicles"),
                      F.array_sort(F.collect_list("vehicle_id")).alias("vehicle_ids"))
                 .where(F.col("vehicles") >= 2))


def vehicles_with_many_codes(pairs: DataFrame) -> DataFrame:
    """Vehicles shown with two or more distinct code texts."""
    return (pairs.where(F.col("vehicle_id").isNotNull())
                 .groupBy("vehicle_id")
                 .agg(F.count("qr_code").alias("codes"),
                      F.array_sort(F.collect_list("qr_code")).alias("qr_codes"),
                      F.max(F.col("qr_code").isNull()).alias("has_null_code"))
                 .where(F.col("codes") >= 2))


# Fleet figures stated in SQL (DuckDB dialect), for the tests.
MEMBERS_SQL_CTES = CYCLES_SQL_CTES + """,
windows AS (
  SELECT DISTINCT deployment_task_id, pickup_task_id, vehicle_id, time_deployment, time_pickup
  FROM cycles),
members AS (
  SELECT w.*, r.ride_id, r.time_ride_start, r.time_ride_end, r.gross_amount, r.distance
  FROM windows w JOIN stored_rides r ON r.vehicle_id = w.vehicle_id
  WHERE (w.time_pickup IS NOT NULL
         AND r.time_ride_start BETWEEN w.time_deployment AND w.time_pickup
         AND r.time_ride_end BETWEEN w.time_deployment AND w.time_pickup)
     OR (w.time_pickup IS NULL AND r.time_ride_start >= w.time_deployment))
"""

RIDES_IN_CYCLE_SQL = f"""WITH {MEMBERS_SQL_CTES}
SELECT deployment_task_id, pickup_task_id, vehicle_id, ride_id, time_ride_start, time_ride_end,
       gross_amount FROM members"""
RIDES_IN_CLOSED_CYCLE_SQL = RIDES_IN_CYCLE_SQL + " WHERE pickup_task_id IS NOT NULL"
RIDES_IN_OPEN_CYCLE_SQL = f"""WITH {MEMBERS_SQL_CTES}
SELECT deployment_task_id, vehicle_id, ride_id, time_ride_start, time_ride_end, gross_amount
FROM members WHERE pickup_task_id IS NULL"""
CYCLE_REVENUE_SQL = f"""WITH {MEMBERS_SQL_CTES}
SELECT w.deployment_task_id, w.pickup_task_id, w.vehicle_id, w.time_deployment, w.time_pickup,
       count(m.ride_id) AS rides, coalesce(sum(m.gross_amount), 0.0) AS revenue,
       coalesce(sum(m.distance), 0.0) AS distance_km
FROM windows w LEFT JOIN members m
  ON m.deployment_task_id = w.deployment_task_id
 AND m.pickup_task_id IS NOT DISTINCT FROM w.pickup_task_id
GROUP BY ALL"""
RIDES_OUTSIDE_CYCLES_SQL = f"""WITH {MEMBERS_SQL_CTES}
SELECT ride_id, vehicle_id, time_ride_start, time_ride_end, gross_amount FROM stored_rides
WHERE vehicle_id IS NOT NULL AND time_ride_start IS NOT NULL
  AND ride_id NOT IN (SELECT ride_id FROM members)"""
VEHICLE_UTILISATION_SQL = f"""WITH {MEMBERS_SQL_CTES},
per_dep AS (SELECT deployment_task_id, vehicle_id, min(time_deployment) AS t0,
                   min(time_pickup) AS t1
            FROM pairs WHERE vehicle_id IS NOT NULL GROUP BY ALL),
street AS (SELECT vehicle_id, count(t1) AS closed,
                  coalesce(sum(epoch_us(t1) - epoch_us(t0)) / 3600000000.0, 0.0) AS street_hours
           FROM per_dep GROUP BY vehicle_id),
rides AS (SELECT vehicle_id, count(*) AS rides, coalesce(sum(gross_amount), 0.0) AS revenue
          FROM (SELECT DISTINCT vehicle_id, ride_id, gross_amount FROM members) GROUP BY vehicle_id),
deps AS (SELECT vehicle_id, count(*) AS deployments FROM stored_deployments
         WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id)
SELECT d.vehicle_id, d.deployments, coalesce(s.closed, 0) AS closed,
       coalesce(s.street_hours, 0.0) AS street_hours, coalesce(r.rides, 0) AS rides,
       coalesce(r.revenue, 0.0) AS revenue
FROM deps d LEFT JOIN street s USING (vehicle_id) LEFT JOIN rides r USING (vehicle_id)"""
DAILY_FLEET_SUMMARY_SQL = f"""WITH {STORED_TABLES_SQL_CTES}
SELECT CAST(timezone('UTC', time_ride_start) AS DATE) AS day, count(*) AS rides,
       count(DISTINCT vehicle_id) AS vehicles, coalesce(sum(gross_amount), 0.0) AS revenue,
       coalesce(sum(distance), 0.0) AS distance_km,
       count(*) FILTER (WHERE gross_amount IS NULL) AS unpriced
FROM stored_rides WHERE time_ride_start IS NOT NULL GROUP BY 1"""
RIDE_ANOMALIES_SQL = f"""WITH {STORED_TABLES_SQL_CTES},
flagged AS (
  SELECT ride_id, list_filter([
    CASE WHEN vehicle_id IS NULL THEN 'null_vehicle' END,
    CASE WHEN time_ride_start IS NULL THEN 'null_start' END,
    CASE WHEN time_ride_end IS NULL THEN 'null_end' END,
    CASE WHEN time_ride_end < time_ride_start THEN 'end_before_start' END,
    CASE WHEN start_lat IS NULL OR start_lng IS NULL OR end_lat IS NULL OR end_lng IS NULL
         THEN 'null_coordinate' END,
    CASE WHEN (start_lat = 0 AND start_lng = 0) OR (end_lat = 0 AND end_lng = 0)
         THEN 'zero_point' END,
    CASE WHEN abs(start_lat) > 90 OR abs(start_lng) > 180 OR abs(end_lat) > 90
              OR abs(end_lng) > 180 THEN 'out_of_range' END,
    CASE WHEN distance = 0 THEN 'zero_distance' END,
    CASE WHEN gross_amount IS NULL THEN 'null_amount' END,
    CASE WHEN gross_amount < 0 THEN 'negative_amount' END], lambda x: x IS NOT NULL) AS flags
  FROM stored_rides)
SELECT ride_id, flags FROM flagged WHERE len(flags) > 0"""
QR_CODE_HISTORY_SQL = f"""WITH {STORED_TABLES_SQL_CTES}
SELECT vehicle_id, qr_code, count(*) AS pickups, min(time_task_created) AS first_seen,
       max(time_task_created) AS last_seen
FROM stored_pickups WHERE vehicle_id IS NOT NULL AND qr_code IS NOT NULL GROUP BY ALL"""
SHARED_QR_CODES_SQL = f"""WITH {STORED_TABLES_SQL_CTES}
SELECT qr_code, count(DISTINCT vehicle_id) AS vehicles,
       list_sort(list(DISTINCT vehicle_id)) AS vehicle_ids
FROM stored_pickups WHERE vehicle_id IS NOT NULL AND qr_code IS NOT NULL
GROUP BY qr_code HAVING count(DISTINCT vehicle_id) >= 2"""
VEHICLES_WITH_MANY_CODES_SQL = f"""WITH {STORED_TABLES_SQL_CTES}
SELECT vehicle_id, count(DISTINCT qr_code) AS codes,
       list_sort(list(DISTINCT qr_code) FILTER (WHERE qr_code IS NOT NULL)) AS qr_codes,
       bool_or(qr_code IS NULL) AS has_null_code
FROM stored_pickups WHERE vehicle_id IS NOT NULL
GROUP BY vehicle_id HAVING count(DISTINCT qr_code) >= 2"""


def latest_event_time(deployments: DataFrame, pickups: DataFrame, rides: DataFrame):
    """The latest time any stored row records: the 'now' of the delivered data."""
    times = (deployments.select(F.max("time_task_resolved").alias("t"))
             .unionByName(pickups.select(F.max("time_task_created").alias("t")))
             .unionByName(rides.select(F.max("time_ride_start").alias("t"))))
    return times.agg(F.max("t").alias("t")).first()["t"]


def open_cycle_age(cycles: DataFrame, as_of) -> DataFrame:
    """Open cycles (no pickup yet) with their codes and the hours the vehicle
    has stood on the street since deployment, as of ``as_of``; oldest first
    is what operators chase."""
    open_rows = cycles.where(F.col("time_pickup").isNull() & F.col("time_deployment").isNotNull())
    hours = ((F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("time_deployment"))
             / F.lit(3_600_000_000))
    return (open_rows.groupBy("deployment_task_id", "vehicle_id", "time_deployment")
                     .agg(F.array_sort(F.collect_set("qr_code")).alias("qr_codes"))
                     .select("deployment_task_id", "vehicle_id", "qr_codes", "time_deployment",
                             hours.alias("open_hours")))
OPEN_CYCLE_AGE_SQL = f"""WITH {MEMBERS_SQL_CTES},
as_of AS (SELECT max(t) AS t FROM (
  SELECT max(time_task_resolved) AS t FROM stored_deployments
  UNION ALL SELECT max(time_task_created) FROM stored_pickups
  UNION ALL SELECT max(time_ride_start) FROM stored_rides))
SELECT deployment_task_id, vehicle_id,
       coalesce(list_sort(list(DISTINCT qr_code) FILTER (WHERE qr_code IS NOT NULL)), [])
         AS qr_codes,
       time_deployment,
       (epoch_us((SELECT t FROM as_of)) - epoch_us(time_deployment)) / 3600000000.0 AS open_hours
FROM cycles WHERE time_pickup IS NULL AND time_deployment IS NOT NULL
GROUP BY deployment_task_id, vehicle_id, time_deployment"""

RESTATED_DAILY_REVENUE_SQL = f"""WITH {STORED_TABLES_SQL_CTES},
priced AS (
  SELECT ride_id, gross_amount AS restated FROM ride_feed WHERE gross_amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY
    CASE WHEN regexp_full_match(split_part(file_name, '/', 2), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
         THEN split_part(file_name, '/', 2) ELSE '' END DESC, file_name DESC, line_no DESC) = 1)
SELECT CAST(timezone('UTC', time_ride_start) AS DATE) AS day, count(*) AS rides,
       count(*) FILTER (WHERE gross_amount IS DISTINCT FROM restated) AS corrected,
       coalesce(sum(gross_amount), 0.0) AS stored_revenue, coalesce(sum(restated), 0.0) AS restated_revenue
FROM stored_rides LEFT JOIN priced USING (ride_id) WHERE time_ride_start IS NOT NULL GROUP BY 1"""

DOUBLE_BOOKED_RIDES_SQL = f"""WITH {STORED_TABLES_SQL_CTES},
timed AS (SELECT ride_id, vehicle_id, time_ride_start AS s, time_ride_end AS e FROM stored_rides
          WHERE vehicle_id IS NOT NULL AND time_ride_end > time_ride_start)
SELECT a.ride_id, a.vehicle_id, count(*) AS overlaps FROM timed a JOIN timed b
  ON a.vehicle_id = b.vehicle_id AND a.ride_id <> b.ride_id AND a.s < b.e AND b.s < a.e
GROUP BY ALL"""
