"""First row per key: the insert-if-absent rule of the stored tables.

A stored table keeps, per key, the first delivered row: the one with the
smallest (file_name, line_no), names compared as bytes (Spark's default
binary string order).  Later rows with the key are ignored even when their
values differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELIVERY_ORDER = ("file_name", "line_no")


def first_per_key(df: DataFrame, key: str | Sequence[str],
                  order: Sequence[str | Column] = DELIVERY_ORDER) -> DataFrame:
    """Keep the first row of each key by ``order`` (ascending, NULLs first).

    ``row_number() == 1`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so repeated keys are cut down map-side; the ordering makes
    the winner deterministic, unlike ``dropDuplicates``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    return (df.withColumn("_first_rank", F.row_number().over(window))
              .where(F.col("_first_rank") == 1)
              .drop("_first_rank"))
