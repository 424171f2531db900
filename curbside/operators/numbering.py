"""Row numbers per key that do not put a whole key in one task.

``row_number()`` over ``partitionBy(key)`` sorts every row of a key in one
task; a key holding a third of the data then runs alone.  Here each key's
rows are cut into buckets that follow the order (for example, days of a
timestamp): rows are numbered within (key, bucket), and each bucket is
offset by the row count of the key's earlier buckets.  The per-bucket count
table has one row per key and bucket, so its per-key window is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_row_number(df: DataFrame, key: str, bucket: Column, order: Sequence[Column],
                        out: str = "seq") -> DataFrame:
    """Add ``out``: 1, 2, ... per ``key`` by ``order``.

    ``bucket`` must be monotone in ``order``: every row of a smaller bucket
    sorts before every row of a larger one.  Rows with a NULL key get NULL.
    """
    marked = df.withColumn("_rn_bucket", bucket.cast("long"))
    keyed = marked.where(F.col(key).isNotNull())
    counts = keyed.groupBy(key, "_rn_bucket").agg(F.count("*").alias("_rn_n"))
    before = Window.partitionBy(key).orderBy("_rn_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_rn_bucket",
                            F.coalesce(F.sum("_rn_n").over(before), F.lit(0)).alias("_rn_off"))
    local = keyed.withColumn("_rn_local", F.row_number().over(
        Window.partitionBy(key, "_rn_bucket").orderBy(*order)))
    numbered = (local.join(offsets, [key, "_rn_bucket"], "inner")
                     .withColumn(out, (F.col("_rn_off") + F.col("_rn_local")).cast("long"))
                     .drop("_rn_bucket", "_rn_off", "_rn_local"))
    unkeyed = (marked.where(F.col(key).isNull()).drop("_rn_bucket")
                     .withColumn(out, F.lit(None).cast("long")))
    return numbered.unionByName(unkeyed)
