"""The vehicle report, for every QR code at once.

For a code, take its cycle rows newest first (a NULL deployment time counts
as newest) and keep ``n``.  The first is the latest cycle.  If its deployment
time is NULL the report cannot be built: status ``unresolved_deployment``.
Otherwise the candidate rides are those of the latest cycle's vehicle inside
its window; the ``n`` highest-revenue ones (NULL revenue counting highest)
are listed by start time, equal starts keeping revenue order.  With ``k``
rides, ``deployments`` lists up to ``n - k`` of the remaining kept cycles, so
a report holds at most ``n`` items, and at most ``n - 1`` when it has no
rides.  ``rides`` is absent (NULL) when ``k = 0``; ``deployments`` is absent
when ``k >= n``.

Everything is one distributed plan: a top-n window per code (with map-side
partial limits), a bucketed interval join by vehicle, a second top-n window
per code, and a grouping per code of at most ``n`` items each.  Nothing is
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside import schemas
from curbside.functions.render import iso_utc_text, point, with_float_text
from curbside.operators.interval import DEFAULT_BUCKET_SECONDS, events_in_windows
from curbside.plans.cycles import CYCLES_SQL_CTES

REPORT_SIZE = 5


def latest_n_cycles(cycles: DataFrame, n: int = REPORT_SIZE) -> DataFrame:
    """The ``n`` newest cycle rows of every non-NULL code, with ``position``.

    Ties on the deployment time are broken by deployment and pickup task id
    so reruns agree.
    """
    order = Window.partitionBy("qr_code").orderBy(
        F.col("time_deployment").desc_nulls_first(),
        F.col("deployment_task_id").asc_nulls_last(),
        F.col("pickup_task_id").asc_nulls_last())
    return (cycles.where(F.col("qr_code").isNotNull())
                  .withColumn("position", F.row_number().over(order))
                  .where(F.col("position") <= n)
                  .select("qr_code", "position", "deployment_task_id", "pickup_task_id",
                          "vehicle_id", "time_deployment", "time_pickup"))


def latest_cycle(kept: DataFrame) -> DataFrame:
    """Position 1 of ``latest_n_cycles``, with ``is_open``."""
    return (kept.where(F.col("position") == 1)
                .select("qr_code", "deployment_task_id", "pickup_task_id", "vehicle_id",
                        "time_deployment", "time_pickup",
                        F.col("time_pickup").isNull().alias("is_open")))


def candidate_rides(latest: DataFrame, rides: DataFrame,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Rides of each code's latest cycle: (qr_code, ride columns...)."""
    windows = latest.where(F.col("time_deployment").isNotNull()).select(
        "qr_code", "vehicle_id", "time_deployment", "time_pickup")
    return events_in_windows(windows, rides, "vehicle_id", "time_deployment", "time_pickup",
                             "time_ride_start", "time_ride_end", bucket_seconds)


def top_rides_by_revenue(candidates: DataFrame, n: int = REPORT_SIZE) -> DataFrame:
    """The ``n`` highest-revenue candidates per code, with ``revenue_rank``.

    NULL revenue ranks highest; ties are broken by ride_id.
    """
    order = Window.partitionBy("qr_code").orderBy(
        F.col("gross_amount").desc_nulls_first(), F.col("ride_id").asc())
    return (candidates.withColumn("revenue_rank", F.row_number().over(order))
                      .where(F.col("revenue_rank") <= n))


def top_rides_chronological(top: DataFrame) -> DataFrame:
    """Chosen rides by start time; equal starts keep revenue order."""
    order = Window.partitionBy("qr_code").orderBy(
        F.col("time_ride_start").asc_nulls_first(), F.col("revenue_rank").asc())
    return top.withColumn("position", F.row_number().over(order))


def with_ride_texts(rides: DataFrame) -> DataFrame:
    """Add the report's number texts of a ride: ``_revenue_text`` and
    ``_distance_text``."""
    return with_float_text(rides, {"_revenue_text": "gross_amount",
                                   "_distance_text": "distance"})


def ride_item() -> F.Column:
    """The report's ride item, from ride columns plus ``with_ride_texts``."""
    return F.struct(
        F.col("_revenue_text").alias("revenue"),
        F.col("_distance_text").alias("ride_distance"),
        iso_utc_text(F.col("time_ride_start")).alias("time_ride_start"),
        iso_utc_text(F.col("time_ride_end")).alias("time_ride_end"),
        point(F.col("start_lat"), F.col("start_lng")).alias("start_point"),
        point(F.col("end_lat"), F.col("end_lng")).alias("end_point"),
    )


def deployment_item() -> F.Column:
    """The report's deployment item from cycle columns."""
    return F.struct(
        F.col("deployment_task_id"), F.col("vehicle_id"),
        iso_utc_text(F.col("time_deployment")).alias("time_deployment"))


def ride_view(rides: DataFrame) -> DataFrame:
    """Every stored ride rendered as a report ride item, flattened."""
    return (with_ride_texts(rides).select("ride_id", ride_item().alias("item"))
            .select("ride_id", "item.*"))


def deployment_view(cycles: DataFrame) -> DataFrame:
    """Every cycle row rendered as a report deployment item, flattened."""
    return cycles.select(
        "deployment_task_id", "pickup_task_id", "qr_code", "vehicle_id",
        iso_utc_text(F.col("time_deployment")).alias("time_deployment"))


class ReportParts:
    """Intermediate tables of the report, shared by the report's sub-queries."""

    def __init__(self, cycles: DataFrame, rides: DataFrame, n: int = REPORT_SIZE,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS):
        self.n = n
        self.kept = latest_n_cycles(cycles, n)
        self.latest = latest_cycle(self.kept)
        self.top = top_rides_by_revenue(candidate_rides(self.latest, rides, bucket_seconds), n)
        self.chronological = top_rides_chronological(self.top)

    def ride_lists(self) -> DataFrame:
        """(qr_code, rides_count, rides) for codes with at least one ride."""
        return (with_ride_texts(self.chronological)
                .groupBy("qr_code")
                .agg(F.count("*").alias("rides_count"),
                     F.array_sort(F.collect_list(F.struct(
                         F.col("position"), ride_item().alias("item")))).alias("_items"))
                .select("qr_code", F.col("rides_count").cast("int").alias("rides_count"),
                        F.transform("_items", lambda x: x["item"]).alias("rides")))

    def remaining_lists(self) -> DataFrame:
        """(qr_code, remaining_cycles, _tail) with the kept rows after the first."""
        return (self.kept.where(F.col("position") > 1)
                .groupBy("qr_code")
                .agg(F.count("*").cast("int").alias("remaining_cycles"),
                     F.array_sort(F.collect_list(F.struct(
                         F.col("position"), deployment_item().alias("item")))).alias("_tail")))

    def assembled(self) -> DataFrame:
        """One row per code: status, k, remaining cycles, ride and tail lists."""
        heads = self.latest.select(
            "qr_code",
            F.when(F.col("time_deployment").isNull(), F.lit(schemas.STATUS_UNRESOLVED))
             .otherwise(F.lit(schemas.STATUS_OK)).alias("status"))
        return (heads.join(self.ride_lists(), "qr_code", "left")
                     .join(self.remaining_lists(), "qr_code", "left")
                     .withColumn("rides_count", F.coalesce("rides_count", F.lit(0)))
                     .withColumn("remaining_cycles", F.coalesce("remaining_cycles", F.lit(0))))

    def backfill(self) -> DataFrame:
        """Per ok code: rides_count, remaining_cycles, deployments_count."""
        n = self.n
        a = self.assembled().where(F.col("status") == schemas.STATUS_OK)
        count = F.when(F.col("rides_count") >= n, F.lit(None).cast("int")).otherwise(
            F.least(F.lit(n) - F.col("rides_count"), F.col("remaining_cycles")).cast("int"))
        return a.select("qr_code", "rides_count", "remaining_cycles", count.alias("deployments_count"))

    def report(self) -> DataFrame:
        """The vehicle report: qr_code, status, rides, deployments."""
        n = self.n
        a = self.assembled()
        ok = F.col("status") == schemas.STATUS_OK
        k = F.col("rides_count")
        tail = F.coalesce(F.col("_tail"), F.array().cast(
            "array<struct<position:int,item:struct<deployment_task_id:string,"
            "vehicle_id:string,time_deployment:string>>>"))
        free = F.lit(n) - k
        deployments = F.when(ok & (k < n), F.transform(
            F.filter(tail, lambda x: x["position"] <= free + 1), lambda x: x["item"]))
        rides = F.when(ok & (k > 0), F.col("rides"))
        return a.select("qr_code", "status", rides.alias("rides"),
                        deployments.alias("deployments"))


def vehicle_report(cycles: DataFrame, rides: DataFrame, n: int = REPORT_SIZE,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The report for every code that has cycles."""
    return ReportParts(cycles, rides, n, bucket_seconds).report()


def code_statuses(cycles: DataFrame) -> DataFrame:
    """(qr_code, status) of every code with cycles, without building the
    report: the status depends only on the latest cycle's deployment time."""
    return latest_cycle(latest_n_cycles(cycles, 1)).select(
        "qr_code",
        F.when(F.col("time_deployment").isNull(), F.lit(schemas.STATUS_UNRESOLVED))
         .otherwise(F.lit(schemas.STATUS_OK)).alias("status"))


def report_for_codes(report: DataFrame, codes: DataFrame) -> DataFrame:
    """Answer requested codes (column ``qr_code``, exact text) with their
    report row, or status ``not_found`` and no lists."""
    requested = codes.select("qr_code").distinct()
    joined = requested.join(report, "qr_code", "left")
    return joined.select(
        "qr_code",
        F.coalesce("status", F.lit(schemas.STATUS_NOT_FOUND)).alias("status"),
        "rides", "deployments")


def look_up_reports(cycles: DataFrame, rides: DataFrame, codes: Sequence[str],
                    n: int = REPORT_SIZE) -> DataFrame:
    """The reports of a few given codes (exact text), read from the stored tables.

    Only these codes' cycles are read, and only the rides of the vehicles in
    their latest cycles: at most one vehicle per code, so their ids pass through
    the driver and reach the scan of the rides as a filter.  Where the tables are
    laid out by code and by vehicle, a lookup opens a few files of each.  Codes
    without cycles get ``not_found``; a code given twice gives one row.
    """
    spark = cycles.sparkSession
    wanted = sorted(set(codes))
    mine = cycles.where(F.col("qr_code").isin(wanted))
    latest = latest_cycle(latest_n_cycles(mine, 1)).select("vehicle_id").distinct().collect()
    vehicles = [row.vehicle_id for row in latest if row.vehicle_id is not None]
    report = vehicle_report(mine, rides.where(F.col("vehicle_id").isin(vehicles)), n)
    return report_for_codes(report, spark.createDataFrame([(code,) for code in wanted], "qr_code string"))


def report_json(report: DataFrame) -> DataFrame:
    """qr_code, status and the JSON document the report endpoint returns.

    Keys are present only for lists that are present; NULL fields inside
    items are written as ``null``.  Codes without an ``ok`` status get no
    document.
    """
    opts = {"ignoreNullFields": "false"}
    rides_part = F.when(F.col("rides").isNotNull(), F.concat(
        F.lit('"rides":'), F.to_json(F.col("rides"), opts)))
    deps_part = F.when(F.col("deployments").isNotNull(), F.concat(
        F.lit('"deployments":'), F.to_json(F.col("deployments"), opts)))
    document = F.concat(F.lit("{"), F.concat_ws(",", rides_part, deps_part), F.lit("}"))
    return report.select(
        "qr_code", "status",
        F.when(F.col("status") == schemas.STATUS_OK, document).alias("document"))


def report_lines(documents: DataFrame) -> DataFrame:
    """The rows of ``report_json`` as one JSON object a line, which holds the
    document itself, not its text."""
    head = F.to_json(F.struct("qr_code", "status"), {"ignoreNullFields": "false"})
    return documents.select(F.concat(F.regexp_replace(head, r"\}$", ""), F.lit(',"document":'),
                                     F.coalesce("document", F.lit("null")), F.lit("}")).alias("value"))


def lookup_status(lookups: DataFrame, statuses: DataFrame) -> DataFrame:
    """Every logged request with the status its exact code text gets.

    ``statuses`` holds (qr_code, status), from ``code_statuses`` or a report.
    """
    statuses = statuses.select("qr_code", "status")
    return (lookups.select("lookup_id", "qr_code")
                   .join(statuses, "qr_code", "left")
                   .select("lookup_id", "qr_code",
                           F.coalesce("status", F.lit(schemas.STATUS_NOT_FOUND)).alias("status")))


# Report parts stated in SQL (DuckDB dialect) for the tests, with the same
# tie-breaks as above: cycles by deployment then pickup id, rides by ride_id.
REPORT_SQL_CTES = CYCLES_SQL_CTES + """,
kept AS (
  SELECT * FROM (
    SELECT qr_code, deployment_task_id, pickup_task_id, vehicle_id, time_deployment, time_pickup,
           row_number() OVER (PARTITION BY qr_code ORDER BY time_deployment DESC NULLS FIRST,
                              deployment_task_id ASC NULLS LAST,
                              pickup_task_id ASC NULLS LAST) AS position
    FROM cycles WHERE qr_code IS NOT NULL) WHERE position <= 5),
latest AS (SELECT * FROM kept WHERE position = 1),
candidates AS (
  SELECT l.qr_code, r.*
  FROM latest l JOIN stored_rides r ON r.vehicle_id = l.vehicle_id
  WHERE l.time_deployment IS NOT NULL AND (
    (l.time_pickup IS NOT NULL
     AND r.time_ride_start BETWEEN l.time_deployment AND l.time_pickup
     AND r.time_ride_end BETWEEN l.time_deployment AND l.time_pickup)
    OR (l.time_pickup IS NULL AND r.time_ride_start >= l.time_deployment))),
top_rides AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY qr_code
                                 ORDER BY gross_amount DESC NULLS FIRST, ride_id) AS revenue_rank
    FROM candidates) WHERE revenue_rank <= 5),
statuses AS (
  SELECT qr_code, CASE WHEN time_deployment IS NULL THEN 'unresolved_deployment' ELSE 'ok' END
         AS status
  FROM latest)
"""

LATEST_N_CYCLES_SQL = f"""WITH {REPORT_SQL_CTES}
SELECT qr_code, position, deployment_task_id, pickup_task_id, vehicle_id, time_deployment,
       time_pickup FROM kept"""
LATEST_CYCLE_SQL = f"""WITH {REPORT_SQL_CTES}
SELECT qr_code, deployment_task_id, pickup_task_id, vehicle_id, time_deployment, time_pickup,
       time_pickup IS NULL AS is_open FROM latest"""
TOP_RIDES_BY_REVENUE_SQL = f"""WITH {REPORT_SQL_CTES}
SELECT qr_code, revenue_rank, ride_id, gross_amount, time_ride_start, time_ride_end
FROM top_rides"""
TOP_RIDES_CHRONOLOGICAL_SQL = f"""WITH {REPORT_SQL_CTES}
SELECT qr_code,
       row_number() OVER (PARTITION BY qr_code ORDER BY time_ride_start, revenue_rank) AS position,
       ride_id, time_ride_start, gross_amount
FROM top_rides"""
DEPLOYMENT_BACKFILL_SQL = f"""WITH {REPORT_SQL_CTES},
k AS (SELECT qr_code, count(*) AS n FROM top_rides GROUP BY qr_code),
rest AS (SELECT qr_code, count(*) AS n FROM kept WHERE position > 1 GROUP BY qr_code)
SELECT s.qr_code, coalesce(k.n, 0) AS rides_count, coalesce(rest.n, 0) AS remaining_cycles,
       CASE WHEN coalesce(k.n, 0) >= 5 THEN NULL
            ELSE least(5 - coalesce(k.n, 0), coalesce(rest.n, 0)) END AS deployments_count
FROM statuses s LEFT JOIN k ON k.qr_code = s.qr_code LEFT JOIN rest ON rest.qr_code = s.qr_code
WHERE s.status = 'ok'"""
VEHICLE_LOOKUP_STATUS_SQL = f"""WITH {REPORT_SQL_CTES}
SELECT q.lookup_id, q.qr_code, coalesce(s.status, 'not_found') AS status
FROM qr_lookups q LEFT JOIN statuses s ON s.qr_code = q.qr_code"""


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Codes whose report differs between two reports: added, removed or
    changed (status, rides or deployments), with both statuses."""
    b = before.select("qr_code", F.struct("status", "rides", "deployments").alias("_before"))
    a = after.select("qr_code", F.struct("status", "rides", "deployments").alias("_after"))
    joined = b.join(a, "qr_code", "full_outer")
    change = (F.when(F.col("_before").isNull(), F.lit("added"))
               .when(F.col("_after").isNull(), F.lit("removed"))
               .when(~F.col("_before").eqNullSafe(F.col("_after")), F.lit("changed")))
    return (joined.select("qr_code", change.alias("change"),
                          F.col("_before.status").alias("status_before"),
                          F.col("_after.status").alias("status_after"))
                  .where(F.col("change").isNotNull()))
