"""Audits of the delivered feeds against the stored tables' key rules.

The stored tables keep the first delivered row per key.  These jobs show
what that rule did: which row won, how often a key was re-sent and in how
many differing versions, which files repeat keys or miss values, which
re-sent values were lost, and which rides arrived late.  Each is one or two
aggregations by key with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside import schemas


def delivery() -> F.Column:
    """Delivery order of a feed row: (file_name, line_no), names as bytes."""
    return F.struct(F.col("file_name"), F.col("line_no"))


def _value_tuple(columns: list[str]) -> F.Column:
    return F.struct(*[F.col(c) for c in columns])


def dedup_first_wins(ride_feed: DataFrame) -> DataFrame:
    """Per ride_id: the winning file and line, copies and differing versions."""
    values = [name for name, _ in schemas.RIDE_FIELDS]
    return (ride_feed.groupBy("ride_id")
                     .agg(F.min(delivery()).alias("_win"),
                          F.count("*").alias("copies"),
                          F.countDistinct(_value_tuple(values)).alias("versions"))
                     .select("ride_id", F.col("_win.file_name").alias("file_name"),
                             F.col("_win.line_no").alias("line_no"), "copies", "versions"))


FEED_KEYS = {
    "ride_feed": ("ride_id", [n for n, _ in schemas.RIDE_FIELDS]),
    "deployment_feed": ("task_id", [n for n, _ in schemas.DEPLOYMENT_FIELDS]),
    "pickup_feed": ("task_id", [n for n, _ in schemas.PICKUP_FIELDS]),
}
CHECKS = ("rows", "distinct_keys", "null_keys", "repeated_keys", "conflicting_keys")


def _key_checks(feed_name: str, feed: DataFrame) -> DataFrame:
    key, values = FEED_KEYS[feed_name]
    per_key = (feed.groupBy(key)
                   .agg(F.count("*").alias("_rows"),
                        F.countDistinct(_value_tuple(values)).alias("_versions")))
    k = F.col(key)
    totals = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
        F.count_if(k.isNotNull()).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("_rows"))), F.lit(0)).alias("null_keys"),
        F.count_if(k.isNotNull() & (F.col("_rows") > 1)).alias("repeated_keys"),
        F.count_if(k.isNotNull() & (F.col("_versions") > 1)).alias("conflicting_keys"))
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("violations"))
        for c in CHECKS]))
    return totals.select(F.lit(feed_name).alias("table_name"), stacked.alias("c")).select(
        "table_name", "c.check_name", "c.violations")


def constraint_audit(ride_feed: DataFrame, deployment_feed: DataFrame,
                     pickup_feed: DataFrame) -> DataFrame:
    """Rows, keys, NULL keys, repeated and conflicting keys per feed, and
    deployment task ids that also occur as pickup task ids."""
    parts = [_key_checks("ride_feed", ride_feed),
             _key_checks("deployment_feed", deployment_feed),
             _key_checks("pickup_feed", pickup_feed)]
    dep_keys = deployment_feed.where(F.col("task_id").isNotNull()).select("task_id").distinct()
    pick_keys = pickup_feed.where(F.col("task_id").isNotNull()).select("task_id").distinct()
    both = dep_keys.join(pick_keys, "task_id", "left_semi").agg(F.count("*").alias("violations"))
    parts.append(both.select(F.lit("deployment_feed").alias("table_name"),
                             F.lit("task_in_both").alias("check_name"),
                             F.col("violations").cast("long")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def conflicting_redeliveries(deployment_feed: DataFrame) -> DataFrame:
    """Deployment tasks delivered in differing versions: the kept first
    version against the last delivered one."""
    values = ["vehicle_id", "time_task_created", "time_task_resolved"]
    grouped = deployment_feed.groupBy("task_id").agg(
        F.countDistinct(_value_tuple(values)).alias("versions"),
        F.min_by(F.struct("file_name", "time_task_resolved"), delivery()).alias("_first"),
        F.max_by(F.struct("file_name", "time_task_resolved"), delivery()).alias("_last"),
        F.count("time_task_resolved").alias("_resolved_rows"))
    kept = F.col("_first.time_task_resolved")
    return (grouped.where(F.col("versions") > 1)
                   .select("task_id", "versions",
                           F.col("_first.file_name").alias("first_file"),
                           F.col("_last.file_name").alias("last_file"),
                           kept.alias("kept_resolved"),
                           F.col("_last.time_task_resolved").alias("last_resolved"),
                           (kept.isNull() & (F.col("_resolved_rows") > 0)).alias("resolved_lost")))


def delivery_date(file_name: F.Column) -> F.Column:
    """The date named by the second '/'-segment of a file name, or NULL."""
    segment = F.try_element_at(F.split(file_name, "/"), F.lit(2))
    return F.when(segment.rlike(r"^\d{4}-\d{2}-\d{2}$"), segment.try_cast("date"))


def late_arriving_rides(ride_feed: DataFrame) -> DataFrame:
    """Stored rides delivered more than one day after the UTC day they started."""
    first = (ride_feed.groupBy("ride_id")
                      .agg(F.min_by(F.struct("vehicle_id", "time_ride_start", "file_name"),
                                    delivery()).alias("_w"))
                      .select("ride_id", "_w.*"))
    late = F.datediff(delivery_date(F.col("file_name")), F.to_date("time_ride_start"))
    return (first.withColumn("lateness_days", late.cast("int"))
                 .where(F.col("lateness_days") > 1)
                 .select("ride_id", "vehicle_id", "time_ride_start", "file_name", "lateness_days"))


FEED_QUALITY = {
    "ride_feed": ("ride_id", "time_ride_start", "time_ride_end"),
    "deployment_feed": ("task_id", "time_task_created", "time_task_resolved"),
    "pickup_feed": ("task_id", "time_task_created", "time_task_resolved"),
}


def _file_quality(feed_name: str, feed: DataFrame) -> DataFrame:
    key, t1, t2 = FEED_QUALITY[feed_name]
    # A row repeats its key when the key was delivered at a strictly earlier
    # position; an exact copy of the first row at the same position does not.
    # The first position per key is aggregated (partially, before the
    # shuffle) and joined back, so a hot key can be split by the skew join.
    firsts = feed.groupBy(key).agg(F.min(delivery()).alias("_first"))
    ranked = feed.join(firsts, key, "left").withColumn(
        "_repeat", F.coalesce(delivery() > F.col("_first"), F.lit(False)))
    return (ranked.groupBy("file_name")
                  .agg(F.count("*").alias("rows"),
                       F.count_if(F.col("_repeat")).alias("repeated_key_rows"),
                       F.count_if(F.col("vehicle_id").isNull()).alias("null_vehicle"),
                       F.count_if(F.col(t1).isNull() | F.col(t2).isNull()).alias("null_time"))
                  .select(F.lit(feed_name).alias("feed"), "file_name", "rows",
                          "repeated_key_rows", "null_vehicle", "null_time"))


def feed_quality_by_file(ride_feed: DataFrame, deployment_feed: DataFrame,
                         pickup_feed: DataFrame) -> DataFrame:
    """Per feed and file: rows, rows repeating an earlier key, rows missing
    the vehicle, rows missing a time."""
    return (_file_quality("ride_feed", ride_feed)
            .unionByName(_file_quality("deployment_feed", deployment_feed))
            .unionByName(_file_quality("pickup_feed", pickup_feed)))


def unresolved_deployments(deployment_feed: DataFrame) -> DataFrame:
    """Stored deployments without a resolved time, and whether a later
    delivery had resolved them (a lost update under first-wins)."""
    grouped = deployment_feed.groupBy("task_id").agg(
        F.min_by(F.struct("vehicle_id", "time_task_created", "time_task_resolved"),
                 delivery()).alias("_w"),
        F.count("time_task_resolved").alias("_resolved_rows"))
    return (grouped.where(F.col("_w.time_task_resolved").isNull())
                   .select("task_id", F.col("_w.vehicle_id").alias("vehicle_id"),
                           F.col("_w.time_task_created").alias("time_task_created"),
                           (F.col("_resolved_rows") > 0).alias("resolved_later")))


def date_folder(file_name: F.Column) -> F.Column:
    """The text between the first and second '/' of a file name."""
    return F.try_element_at(F.split(file_name, "/"), F.lit(2))


def split_delivery(feed: DataFrame, day: str) -> tuple[DataFrame, DataFrame]:
    """(earlier, later) rows: date folder before ``day``, and the rest."""
    earlier = F.coalesce(date_folder(F.col("file_name")) < F.lit(day), F.lit(False))
    return feed.where(earlier), feed.where(~earlier)


# The audits stated in SQL (DuckDB dialect), for the tests.
DEDUP_FIRST_WINS_SQL = """
SELECT ride_id, first(file_name ORDER BY file_name, line_no) AS file_name,
       first(line_no ORDER BY file_name, line_no) AS line_no, count(*) AS copies,
       count(DISTINCT (ride_id, vehicle_id, time_ride_start, time_ride_end, start_lat, start_lng,
                       end_lat, end_lng, gross_amount)) AS versions
FROM ride_feed GROUP BY ride_id"""

CONSTRAINT_AUDIT_SQL = """
WITH per_key AS (
  SELECT 'ride_feed' AS t, ride_id AS k, count(*) AS n,
         count(DISTINCT (ride_id, vehicle_id, time_ride_start, time_ride_end, start_lat,
                         start_lng, end_lat, end_lng, gross_amount)) AS v
  FROM ride_feed GROUP BY ride_id
  UNION ALL
  SELECT 'deployment_feed', task_id, count(*),
         count(DISTINCT (task_id, vehicle_id, time_task_created, time_task_resolved))
  FROM deployment_feed GROUP BY task_id
  UNION ALL
  SELECT 'pickup_feed', task_id, count(*),
         count(DISTINCT (task_id, vehicle_id, qr_code, time_task_created, time_task_resolved))
  FROM pickup_feed GROUP BY task_id),
totals AS (
  SELECT t, sum(n) AS rows_, count(k) AS distinct_keys,
         coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) AS null_keys,
         count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS repeated_keys,
         count(*) FILTER (WHERE k IS NOT NULL AND v > 1) AS conflicting_keys
  FROM per_key GROUP BY t)
SELECT t AS table_name, 'rows' AS check_name, rows_ AS violations FROM totals
UNION ALL SELECT t, 'distinct_keys', distinct_keys FROM totals
UNION ALL SELECT t, 'null_keys', null_keys FROM totals
UNION ALL SELECT t, 'repeated_keys', repeated_keys FROM totals
UNION ALL SELECT t, 'conflicting_keys', conflicting_keys FROM totals
UNION ALL SELECT 'deployment_feed', 'task_in_both', count(DISTINCT task_id)
  FROM deployment_feed WHERE task_id IN (SELECT task_id FROM pickup_feed)"""

CONFLICTING_REDELIVERIES_SQL = """
SELECT task_id,
       count(DISTINCT (vehicle_id, time_task_created, time_task_resolved)) AS versions,
       first(file_name ORDER BY file_name, line_no) AS first_file,
       first(file_name ORDER BY file_name DESC, line_no DESC) AS last_file,
       first(time_task_resolved ORDER BY file_name, line_no) AS kept_resolved,
       first(time_task_resolved ORDER BY file_name DESC, line_no DESC) AS last_resolved,
       first(time_task_resolved ORDER BY file_name, line_no) IS NULL
         AND count(time_task_resolved) > 0 AS resolved_lost
FROM deployment_feed GROUP BY task_id
HAVING count(DISTINCT (vehicle_id, time_task_created, time_task_resolved)) > 1"""

LATE_ARRIVING_RIDES_SQL = """
WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY file_name, line_no)
                 AS rn FROM ride_feed) WHERE rn = 1),
dated AS (
  SELECT *, CASE WHEN regexp_matches(split_part(file_name, '/', 2), '^\\d{4}-\\d{2}-\\d{2}$')
                 THEN TRY_CAST(split_part(file_name, '/', 2) AS DATE) END AS delivery_date
  FROM first)
SELECT ride_id, vehicle_id, time_ride_start, file_name,
       CAST(delivery_date - CAST(timezone('UTC', time_ride_start) AS DATE) AS INTEGER)
         AS lateness_days
FROM dated
WHERE delivery_date - CAST(timezone('UTC', time_ride_start) AS DATE) > 1"""

FEED_QUALITY_BY_FILE_SQL = """
WITH r AS (
  SELECT 'ride_feed' AS feed, file_name, vehicle_id,
         time_ride_start IS NULL OR time_ride_end IS NULL AS missing_time,
         (file_name, line_no) > min((file_name, line_no)) OVER (PARTITION BY ride_id) AS rk
  FROM ride_feed
  UNION ALL
  SELECT 'deployment_feed', file_name, vehicle_id,
         time_task_created IS NULL OR time_task_resolved IS NULL,
         (file_name, line_no) > min((file_name, line_no)) OVER (PARTITION BY task_id)
  FROM deployment_feed
  UNION ALL
  SELECT 'pickup_feed', file_name, vehicle_id,
         time_task_created IS NULL OR time_task_resolved IS NULL,
         (file_name, line_no) > min((file_name, line_no)) OVER (PARTITION BY task_id)
  FROM pickup_feed)
SELECT feed, file_name, count(*) AS rows, count(*) FILTER (WHERE rk) AS repeated_key_rows,
       count(*) FILTER (WHERE vehicle_id IS NULL) AS null_vehicle,
       count(*) FILTER (WHERE missing_time) AS null_time
FROM r GROUP BY feed, file_name"""

UNRESOLVED_DEPLOYMENTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY file_name, line_no) AS rn,
         count(time_task_resolved) OVER (PARTITION BY task_id) AS resolved_rows
  FROM deployment_feed)
SELECT task_id, vehicle_id, time_task_created, resolved_rows > 0 AS resolved_later
FROM ranked WHERE rn = 1 AND time_task_resolved IS NULL"""

INSERT_IF_ABSENT_SQL = """
WITH tagged AS (
  SELECT *, coalesce(split_part(file_name, '/', 2) < '2026-05-01'
                     AND strpos(file_name, '/') > 0, false) AS earlier
  FROM deployment_feed),
stored AS (
  SELECT task_id FROM tagged WHERE earlier GROUP BY task_id),
staged AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY file_name, line_no)
                 AS rn FROM tagged WHERE NOT earlier) WHERE rn = 1)
SELECT task_id, vehicle_id, time_task_created, time_task_resolved, file_name, line_no
FROM staged WHERE task_id NOT IN (SELECT task_id FROM stored)"""
