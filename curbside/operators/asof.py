"""Forward as-of join: the next strictly later event of the same key.

Spark has no public as-of join.  Written as an equi join on the key plus
``right.t > left.t`` and a rank, it compares every left row with every right
row of its key, which is quadratic for a busy key.  Here it is a sweep
instead, and the sweep is split so that no key's whole history lands in one
task:

1. Every row gets a time bucket, ``floor(t / bucket_width)``.
2. Within each (key, bucket), left and right rows are sorted by time,
   newest first with left rows before right rows at equal times, and a
   running ``min`` over the right times seen so far gives each left row the
   smallest right time strictly after it *in its bucket*.
3. Per (key, bucket) the smallest right time is aggregated (map-side
   partial aggregation), and a running ``min`` over the buckets of a key,
   newest first, gives the smallest right time of any *later* bucket.  That
   table has at most one row per key and bucket with data, so its per-key
   groups are bounded by the time span, not by the data volume.
4. The answer is the in-bucket time, else the later-bucket time.

A key holding a third of all rows is thus spread over its buckets; the
bucket width (an hour by default) bounds the work of one task to one key's
events in one window of time.  Finer buckets cost only a larger carry
table, whose per-key groups still hold at most one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3_600


def _bucket(col: str, width_us: int):
    return F.floor(F.unix_micros(F.col(col)) / F.lit(width_us)).cast("long")


def next_later_time(left: DataFrame, right: DataFrame, by: str, left_on: str,
                    right_on: str, out: str,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: the smallest ``right[right_on]`` with the same non-NULL
    ``by`` that is strictly greater than ``left[left_on]``.

    Every left row is kept.  ``out`` is NULL when there is no such right row,
    and when the left key or time is NULL (NULLs match nothing).  Right rows
    with a NULL key or time are ignored.
    """
    width_us = int(bucket_seconds) * 1_000_000
    ts_type = dict(left.dtypes)[left_on]

    keyed = left.where(F.col(by).isNotNull() & F.col(left_on).isNotNull())
    unkeyed = (left.where(F.col(by).isNull() | F.col(left_on).isNull())
                   .withColumn(out, F.lit(None).cast(ts_type)))

    lrows = (keyed.withColumn("_asof_t", F.col(left_on))
                  .withColumn("_asof_bucket", _bucket(left_on, width_us))
                  .withColumn("_asof_kind", F.lit(0)))
    rrows = (right.where(F.col(by).isNotNull() & F.col(right_on).isNotNull())
                  .select(F.col(by), F.col(right_on).alias("_asof_t"))
                  .withColumn("_asof_bucket", _bucket("_asof_t", width_us))
                  .withColumn("_asof_kind", F.lit(1)))

    # 2. in-bucket sweep, newest first; left rows precede right rows at equal
    #    times so that an equal right time never counts (strictly later).
    sweep = Window.partitionBy(by, "_asof_bucket").orderBy(
        F.col("_asof_t").desc(), F.col("_asof_kind").asc()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (lrows.unionByName(rrows, allowMissingColumns=True)
                  .withColumn("_asof_local",
                              F.min(F.when(F.col("_asof_kind") == 1, F.col("_asof_t"))).over(sweep))
                  .where(F.col("_asof_kind") == 0))

    # 3. smallest right time of any later bucket of the same key.
    right_buckets = (rrows.groupBy(by, "_asof_bucket")
                          .agg(F.min("_asof_t").alias("_asof_bmin"))
                          .withColumn("_asof_kind", F.lit(1)))
    left_buckets = (lrows.select(by, "_asof_bucket").distinct()
                         .withColumn("_asof_kind", F.lit(0)))
    later = Window.partitionBy(by).orderBy(
        F.col("_asof_bucket").desc(), F.col("_asof_kind").asc()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carry = (left_buckets.unionByName(right_buckets, allowMissingColumns=True)
                         .withColumn("_asof_carry", F.min("_asof_bmin").over(later))
                         .where(F.col("_asof_kind") == 0)
                         .select(by, "_asof_bucket", "_asof_carry"))

    # 4. in-bucket answer first, else the later bucket's.
    matched = (local.join(carry, [by, "_asof_bucket"], "left")
                    .withColumn(out, F.coalesce("_asof_local", "_asof_carry"))
                    .select(*left.columns, out))
    return matched.unionByName(unkeyed)
