"""Sketch-based fleet figures: distinct vehicles per day and quantiles.

These use Spark's mergeable sketches -- HyperLogLog++ for distinct counts
and the Greenwald-Khanna summary behind ``percentile_approx`` -- so each
task summarises its rows and only small sketches are shuffled, whatever the
data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; the stated
# tolerance is 5% per day.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: the rank error is at most N / accuracy.
QUANTILE_ACCURACY = 10_000
DISTANCE_QUANTILES = (0.5, 0.9, 0.99)
DURATION_QUANTILES = (0.5, 0.9)


def approx_distinct_vehicles_per_day(rides: DataFrame) -> DataFrame:
    """Per UTC day of ride start: estimated distinct vehicles."""
    return (rides.where(F.col("time_ride_start").isNotNull())
                 .groupBy(F.to_date("time_ride_start").alias("day"))
                 .agg(F.approx_count_distinct("vehicle_id", DISTINCT_RSD)
                       .cast("double").alias("vehicles_estimate")))


def _quantile_rows(values: DataFrame, col: str, qs: tuple[float, ...], out: str) -> DataFrame:
    est = values.where(F.col(col).isNotNull()).agg(
        F.percentile_approx(col, list(qs), QUANTILE_ACCURACY).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return (est.select(F.explode(pairs).alias("p"))
               .where(F.col("p.v").isNotNull())
               .select(F.col("p.q").cast("double").alias("q"),
                       F.col("p.v").cast("double").alias(out)))


def approx_ride_distance_quantiles(rides: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of ride distances (km)."""
    return _quantile_rows(rides, "distance", DISTANCE_QUANTILES, "distance_km")


def approx_cycle_duration_quantiles(cycles: DataFrame) -> DataFrame:
    """Median and 90th percentile of closed cycle durations (hours)."""
    windows = (cycles.where(F.col("time_pickup").isNotNull())
                     .select("deployment_task_id", "pickup_task_id", "time_deployment",
                             "time_pickup").distinct())
    hours = windows.select(((F.unix_micros("time_pickup") - F.unix_micros("time_deployment"))
                            / F.lit(3_600_000_000)).alias("hours"))
    return _quantile_rows(hours, "hours", DURATION_QUANTILES, "hours")
