"""How many other intervals of the same key each interval overlaps.

Listing the pairs would take the square of a busy key's intervals.  Counting
needs no pairs: of the intervals that start before mine ends, those that end by
the time mine starts are the only ones that miss it.  So

    overlaps = starts before my end - ends up to my start - 1 (myself).

Both are running counts over the starts and ends of a key in time order.  They
run within (key, time bucket) and are offset by the totals of earlier buckets,
so a key that holds a third of all rows is spread over its buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3_600


def count_overlaps(intervals: DataFrame, key: str, ident: str, start: str, end: str,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """(ident, key, overlaps) of every interval, whose ``ident`` must be unique.

    Intervals that only touch don't overlap, and equal ones do.  Those with a
    NULL key or time, or that end no later than they start, are left out.
    """
    sound = intervals.where(F.col(key).isNotNull() & (F.col(end) > F.col(start)))
    # At the same instant ends come before starts: an interval that ends there is
    # over, and one that starts there doesn't start before.
    edges = F.array(F.struct(F.col(end).alias("at"), F.lit(0).alias("starts")),
                    F.struct(F.col(start).alias("at"), F.lit(1).alias("starts")))
    bucket = F.floor(F.unix_micros("at") / (bucket_seconds * 1_000_000))
    rows = (sound.select(F.col(key).alias("key"), F.col(ident).alias("ident"), F.inline(edges))
                 .withColumn("bucket", bucket))
    counts = [F.sum("starts").alias("starts_seen"), F.sum(1 - F.col("starts")).alias("ends_seen")]
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("key", "bucket").agg(*counts)
                   .select("key", "bucket", F.sum("starts_seen").over(earlier).alias("starts_before"),
                           F.sum("ends_seen").over(earlier).alias("ends_before")))
    so_far = (Window.partitionBy("key", "bucket").orderBy("at", "starts")
                    .rowsBetween(Window.unboundedPreceding, -1))
    def before(counted, offset):
        return F.coalesce(F.sum(counted).over(so_far), F.lit(0)) + F.coalesce(offset, F.lit(0))
    seen = rows.join(offsets, ["key", "bucket"]).select(
        "key", "ident", F.when(F.col("starts") == 0, before(F.col("starts"), F.col("starts_before")))
        .otherwise(-before(1 - F.col("starts"), F.col("ends_before"))).alias("share"))
    return seen.groupBy(F.col("ident").alias(ident), F.col("key").alias(key)).agg(
        (F.sum("share") - 1).alias("overlaps"))
