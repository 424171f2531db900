"""A numbered copy of a table in the shared folder.

Operators that decide about rows in several steps need a name for each row
that holds over all steps, even where ids are missing or repeated, and even
after an executor is lost and work is redone.  A staged table gives each row
a number and keeps it in Parquet in the shared folder.  The caller's columns
travel inside one struct, so they can have any names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.session import fresh_dir


#: Narrow rows (up to about 150 bytes each) are broadcast up to this many.
BROADCAST_ROWS = 200_000


def small(rows: DataFrame) -> DataFrame:
    """Broadcast ``rows`` if there are few; else Spark joins by shuffle."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def without_rows(store: DataFrame, dropped: DataFrame) -> DataFrame:
    """The staged documents but for the numbers in ``dropped``, with their own
    columns.  Few numbers are broadcast, so that no text is shuffled."""
    numbers = dropped.select("row").checkpoint()
    return store.join(small(numbers), "row", "left_anti").select("doc.*")


def stage(docs: DataFrame, name: str, keep: list[str] | None = None,
          **derived: Column) -> DataFrame:
    """Write ``docs`` once and read it back as (row, doc, *derived).

    ``row`` is a unique number, ``doc`` a struct of the columns in ``keep``
    (default: all), and ``derived`` are extra columns computed on the way.
    """
    path = fresh_dir(docs.sparkSession, name)
    kept = F.struct(*[docs[c] for c in (keep or docs.columns)])
    (docs.select(F.monotonically_increasing_id().alias("row"), kept.alias("doc"),
                 *[value.alias(column) for column, value in derived.items()])
         .write.parquet(path))
    return docs.sparkSession.read.parquet(path)
