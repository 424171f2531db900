"""Deployment cycles: each deployment paired with its vehicle's next pickup.

A cycle runs from a deployment's resolved time to the created time of the
same vehicle's earliest strictly later pickup.  Pickups are not consumed, so
consecutive deployments may share one pickup (their cycles overlap); pickups
tied for earliest each give a row; and every deployment is fanned out over
every code its vehicle ever had, NULL included.  A deployment therefore
yields max(1, codes) x max(1, tied pickups) rows.  NULL vehicles and times
match nothing: such deployments give open cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside import schemas
from curbside.operators.asof import DEFAULT_BUCKET_SECONDS, next_later_time
from curbside.plans.stored import STORED_TABLES_SQL_CTES


def vehicle_qr_map(pickups: DataFrame) -> DataFrame:
    """Every distinct (vehicle_id, qr_code) of the pickups, NULLs included."""
    return pickups.select("vehicle_id", "qr_code").distinct()


def vehicle_codes(pickups: DataFrame) -> DataFrame:
    """Codes each non-NULL vehicle ever had (exact text, NULL included)."""
    return vehicle_qr_map(pickups).where(F.col("vehicle_id").isNotNull())


def deployments_with_qr(deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Every deployment with each code of its vehicle; one NULL-code row when
    the vehicle is NULL or has no pickup."""
    d = deployments.select("task_id", "vehicle_id", "time_task_resolved")
    return _attach_codes(d, vehicle_codes(pickups)).select(
        "task_id", "vehicle_id", "time_task_resolved", "qr_code")


def _attach_codes(rows: DataFrame, codes: DataFrame) -> DataFrame:
    # NULL vehicles never match and keep one row with a NULL code.  A heavy
    # NULL-key partition of this left join is split at run time by adaptive
    # execution's skew handling, like any other hot key.
    return rows.join(codes, "vehicle_id", "left")


def next_pickups(deployments: DataFrame, pickups: DataFrame,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each deployment with the vehicle's pickups at the earliest created time
    strictly after its resolved time (all ties), or one row with NULL pickup.

    Columns: deployment_task_id, vehicle_id, time_deployment, pickup_task_id,
    time_pickup.
    """
    d = deployments.select(
        F.col("task_id").alias("deployment_task_id"), "vehicle_id",
        F.col("time_task_resolved").alias("time_deployment"))
    timed = next_later_time(d, pickups, "vehicle_id", "time_deployment",
                            "time_task_created", "time_pickup", bucket_seconds)
    closers = (pickups.where(F.col("vehicle_id").isNotNull() & F.col("time_task_created").isNotNull())
                      .select("vehicle_id", F.col("time_task_created").alias("time_pickup"),
                              F.col("task_id").alias("pickup_task_id")))
    cols = ["deployment_task_id", "vehicle_id", "time_deployment", "pickup_task_id", "time_pickup"]
    # Deployments without a next pickup keep one row: their NULL time matches
    # nothing in the left join.
    return timed.join(closers, ["vehicle_id", "time_pickup"], "left").select(*cols)


def next_pickup_rank(deployments: DataFrame, pickups: DataFrame,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``next_pickups`` plus ``tied``: how many pickups share rank one."""
    pairs = next_pickups(deployments, pickups, bucket_seconds)
    return pairs.withColumn(
        "tied", F.count("pickup_task_id").over(Window.partitionBy("deployment_task_id")))


def deployment_cycles(deployments: DataFrame, pickups: DataFrame,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The cycles table: next pickups fanned out over the vehicle's codes.

    The codes are joined last so the fan-out does not multiply the pairing
    work.
    """
    pairs = next_pickups(deployments, pickups, bucket_seconds)
    return _attach_codes(pairs, vehicle_codes(pickups)).select(*schemas.CYCLE_COLUMNS)


def cycles_since(deployments: DataFrame, pickups: DataFrame, since,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Cycles whose deployment was resolved at or after ``since``.

    A deployment's cycle rows depend only on itself and its vehicle's
    pickups, so the deployments are filtered first and the as-of join runs
    on recent deployments only; closing pickups and codes still come from
    the full pickup history.  Rows with a NULL deployment time are excluded.
    """
    recent = deployments.where(F.col("time_task_resolved") >= F.lit(since).cast("timestamp"))
    return deployment_cycles(recent, pickups, bucket_seconds)


def cycles_for_qr(deployments: DataFrame, pickups: DataFrame, code: str,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """All cycle rows carrying exactly ``code`` (case and spaces count).

    Only vehicles that ever had the code can yield such rows, and a
    vehicle's cycles depend only on its own rows, so both inputs are cut
    down to those vehicles before the as-of join.
    """
    vehicles = (pickups.where(F.col("qr_code") == F.lit(code))
                       .where(F.col("vehicle_id").isNotNull())
                       .select("vehicle_id").distinct())
    d = deployments.join(vehicles, "vehicle_id", "left_semi")
    p = pickups.join(vehicles, "vehicle_id", "left_semi")
    return deployment_cycles(d, p, bucket_seconds).where(F.col("qr_code") == F.lit(code))


def cycle_windows(cycles: DataFrame) -> DataFrame:
    """Distinct cycle windows, codes ignored."""
    return cycles.select("deployment_task_id", "pickup_task_id", "vehicle_id",
                         "time_deployment", "time_pickup").distinct()


def overlapping_cycles(pairs: DataFrame) -> DataFrame:
    """Pickups that close two or more deployments (a pickup went unreported)."""
    return (pairs.where(F.col("pickup_task_id").isNotNull())
                 .groupBy("pickup_task_id")
                 .agg(F.first("vehicle_id").alias("vehicle_id"),
                      F.first("time_pickup").alias("time_pickup"),
                      F.countDistinct("deployment_task_id").alias("deployments"),
                      F.min("time_deployment").alias("earliest_deployment"))
                 .where(F.col("deployments") >= 2))


def pickup_ties(pairs: DataFrame) -> DataFrame:
    """Deployments closed by two or more pickups logged at the same instant."""
    return (pairs.where(F.col("pickup_task_id").isNotNull())
                 .groupBy("deployment_task_id")
                 .agg(F.first("vehicle_id").alias("vehicle_id"),
                      F.first("time_pickup").alias("time_pickup"),
                      F.count("*").alias("pickups"),
                      F.array_sort(F.collect_list("pickup_task_id")).alias("pickup_task_ids"))
                 .where(F.col("pickups") >= 2))


def unmatched_pickups(deployments: DataFrame, pickups: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pickups that close no deployment, with the first reason that applies:
    null_vehicle, null_time, no_prior_deployment, superseded."""
    closing = pairs.where(F.col("pickup_task_id").isNotNull()).select(
        F.col("pickup_task_id").alias("task_id")).distinct()
    idle = pickups.join(closing, "task_id", "left_anti")
    # A pickup has a deployment resolved strictly before it exactly when the
    # vehicle's earliest resolved time is before the pickup's created time,
    # so one row per vehicle answers it.
    earliest = (deployments.where(F.col("vehicle_id").isNotNull()
                                  & F.col("time_task_resolved").isNotNull())
                           .groupBy("vehicle_id")
                           .agg(F.min("time_task_resolved").alias("_first_deployed")))
    with_first = idle.join(earliest, "vehicle_id", "left")
    reason = (F.when(F.col("vehicle_id").isNull(), "null_vehicle")
               .when(F.col("time_task_created").isNull(), "null_time")
               .when(F.col("_first_deployed").isNull()
                     | (F.col("_first_deployed") >= F.col("time_task_created")),
                     "no_prior_deployment")
               .otherwise("superseded"))
    return with_first.select("task_id", "vehicle_id", "qr_code", "time_task_created",
                             reason.alias("reason"))


# The cycles stated in SQL (DuckDB dialect): the time of the next pickup of each
# deployment, all pickups at that time, and a row per code of the vehicle.  The
# Spark plan above is a sweep; the two share no logic, so the tests compare them.
CYCLES_SQL_CTES = STORED_TABLES_SQL_CTES + """,
next_time AS (
  SELECT d.task_id, min(p.time_task_created) AS t
  FROM stored_deployments d JOIN stored_pickups p
    ON p.vehicle_id = d.vehicle_id AND p.time_task_created > d.time_task_resolved
  GROUP BY d.task_id),
pairs AS (
  SELECT d.task_id AS deployment_task_id, d.vehicle_id, d.time_task_resolved AS time_deployment,
         p.task_id AS pickup_task_id, p.time_task_created AS time_pickup
  FROM stored_deployments d
  LEFT JOIN next_time n ON n.task_id = d.task_id
  LEFT JOIN stored_pickups p ON p.vehicle_id = d.vehicle_id AND p.time_task_created = n.t),
cycles AS (
  SELECT deployment_task_id, pickup_task_id, vehicle_id, codes.qr_code, time_deployment, time_pickup
  FROM pairs LEFT JOIN (SELECT DISTINCT vehicle_id, qr_code FROM stored_pickups) codes USING (vehicle_id))
"""

DEPLOYMENT_CYCLES_SQL = f"WITH {CYCLES_SQL_CTES} SELECT * FROM cycles"
VEHICLE_QR_MAP_SQL = f"WITH {STORED_TABLES_SQL_CTES} SELECT DISTINCT vehicle_id, qr_code FROM stored_pickups"
DEPLOYMENTS_WITH_QR_SQL = f"""WITH {STORED_TABLES_SQL_CTES},
codes AS (SELECT DISTINCT vehicle_id, qr_code FROM stored_pickups WHERE vehicle_id IS NOT NULL)
SELECT d.task_id, d.vehicle_id, d.time_task_resolved, c.qr_code
FROM stored_deployments d LEFT JOIN codes c ON c.vehicle_id = d.vehicle_id"""
NEXT_PICKUP_ASOF_SQL = f"WITH {CYCLES_SQL_CTES} SELECT * FROM pairs"
NEXT_PICKUP_RANK_SQL = f"""WITH {CYCLES_SQL_CTES}
SELECT *, count(pickup_task_id) OVER (PARTITION BY deployment_task_id) AS tied FROM pairs"""
OVERLAPPING_CYCLES_SQL = f"""WITH {CYCLES_SQL_CTES}
SELECT pickup_task_id, min(vehicle_id) AS vehicle_id, min(time_pickup) AS time_pickup,
       count(DISTINCT deployment_task_id) AS deployments,
       min(time_deployment) AS earliest_deployment
FROM pairs WHERE pickup_task_id IS NOT NULL
GROUP BY pickup_task_id HAVING count(DISTINCT deployment_task_id) >= 2"""
PICKUP_TIES_SQL = f"""WITH {CYCLES_SQL_CTES}
SELECT deployment_task_id, min(vehicle_id) AS vehicle_id, min(time_pickup) AS time_pickup,
       count(*) AS pickups, list_sort(list(pickup_task_id)) AS pickup_task_ids
FROM pairs WHERE pickup_task_id IS NOT NULL
GROUP BY deployment_task_id HAVING count(*) >= 2"""
UNMATCHED_PICKUPS_SQL = f"""WITH {CYCLES_SQL_CTES}
SELECT p.task_id, p.vehicle_id, p.qr_code, p.time_task_created,
  CASE WHEN p.vehicle_id IS NULL THEN 'null_vehicle'
       WHEN p.time_task_created IS NULL THEN 'null_time'
       WHEN NOT EXISTS (SELECT 1 FROM stored_deployments d
                        WHERE d.vehicle_id = p.vehicle_id
                          AND d.time_task_resolved < p.time_task_created)
         THEN 'no_prior_deployment'
       ELSE 'superseded' END AS reason
FROM stored_pickups p
WHERE p.task_id NOT IN (SELECT pickup_task_id FROM pairs WHERE pickup_task_id IS NOT NULL)"""
CYCLES_SINCE_DATE_SQL = f"""WITH {CYCLES_SQL_CTES}
SELECT * FROM cycles WHERE time_deployment >= TIMESTAMPTZ '2026-05-01 00:00:00+00'"""
CYCLES_FOR_QR_SQL = f"WITH {CYCLES_SQL_CTES} SELECT * FROM cycles WHERE qr_code = 'ZZ00000'"


def warehouse_gaps(deployments: DataFrame, pickups: DataFrame,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each pickup with the vehicle's next deployment strictly after it (the
    vehicle back on the street) and the idle hours in between; ties give a
    row each, and a pickup never followed by a deployment keeps one row with
    NULLs.  The same as-of sweep as the cycles, run from pickups forward."""
    p = pickups.select(F.col("task_id").alias("pickup_task_id"), "vehicle_id",
                       F.col("time_task_created").alias("time_pickup"))
    timed = next_later_time(p, deployments, "vehicle_id", "time_pickup",
                            "time_task_resolved", "time_redeployed", bucket_seconds)
    nexts = (deployments.where(F.col("vehicle_id").isNotNull()
                               & F.col("time_task_resolved").isNotNull())
                        .select("vehicle_id", F.col("time_task_resolved").alias("time_redeployed"),
                                F.col("task_id").alias("next_deployment_task_id")))
    hours = (F.unix_micros("time_redeployed") - F.unix_micros("time_pickup")) / F.lit(3_600_000_000)
    return (timed.join(nexts, ["vehicle_id", "time_redeployed"], "left")
                 .select("pickup_task_id", "vehicle_id", "time_pickup", "next_deployment_task_id",
                         "time_redeployed", hours.alias("idle_hours")))


WAREHOUSE_GAPS_SQL = f"""WITH {STORED_TABLES_SQL_CTES},
nxt AS (
  SELECT p.task_id, min(d.time_task_resolved) AS t
  FROM stored_pickups p JOIN stored_deployments d
    ON d.vehicle_id = p.vehicle_id AND d.time_task_resolved > p.time_task_created
  GROUP BY p.task_id)
SELECT p.task_id AS pickup_task_id, p.vehicle_id, p.time_task_created AS time_pickup,
       d.task_id AS next_deployment_task_id, d.time_task_resolved AS time_redeployed,
       (epoch_us(d.time_task_resolved) - epoch_us(p.time_task_created)) / 3600000000.0
         AS idle_hours
FROM stored_pickups p
LEFT JOIN nxt n ON n.task_id = p.task_id
LEFT JOIN stored_deployments d ON d.vehicle_id = p.vehicle_id AND d.time_task_resolved = n.t"""
