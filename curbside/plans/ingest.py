"""Importing pending CSV objects into the stored tables.

Per feed, every visible object under the feed's prefix is read, in object
name order.  A file loads whole or not at all: the first object holding a
bad record is *rejected*, and it and every later object of the feed are not
loaded (*not_tried*).  Among the loaded records the first per key (object
order, then record order) wins, and keys already stored are skipped: a
stored row never changes.  Importing the same objects again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside import schemas
from curbside.operators.dedup import first_per_key
from curbside.plans.stored import ride_distance_km
from curbside.sources.csv_records import objects_under_prefix, scan_prefix, typed_records

FEED_ORDER = ("rides", "deployments", "pickups")


def feed_columns(feed: str) -> list[str]:
    return [name for name, _ in schemas.FEEDS[feed][2]]


def stored_columns(feed: str) -> list[str]:
    return schemas.RIDE_COLUMNS if feed == "rides" else feed_columns(feed)


def scan_feed(objects: DataFrame, feed: str, prefix: str | None = None) -> DataFrame:
    """Typed records of a feed's pending objects, with ``bad`` and ``reason``.
    ``prefix`` replaces the feed's usual name prefix."""
    usual, _, fields = schemas.FEEDS[feed]
    return typed_records(scan_prefix(objects, usual if prefix is None else prefix), fields)


def file_status(objects: DataFrame, feed: str, typed: DataFrame | None = None,
                prefix: str | None = None) -> DataFrame:
    """One row per visible object of the feed: records, bad_records,
    first_bad_record and status (loaded, rejected, not_tried).

    Empty and header-only objects count as loaded with zero records, unless
    they come after the first bad object.  ``typed`` may pass the feed's
    already parsed records (``scan_feed``) so they are not parsed again.
    """
    prefix = schemas.FEEDS[feed][0] if prefix is None else prefix
    names = objects_under_prefix(objects, prefix).select("object_name")
    typed = scan_feed(objects, feed, prefix) if typed is None else typed
    per_object = (typed.groupBy("object_name")
                       .agg(F.count("*").alias("records"),
                            F.count_if(F.col("bad")).alias("bad_records"),
                            F.min(F.when(F.col("bad"), F.col("record_no"))).alias("first_bad_record")))
    stats = (names.join(per_object, "object_name", "left")
                  .select("object_name",
                          F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                          F.coalesce("bad_records", F.lit(0)).cast("long").alias("bad_records"),
                          "first_bad_record"))
    # The feed's first bad object, by name: a minimum per feed (aggregated
    # partially per task) with at most one row, so broadcasting it is safe
    # and the per-object rows are never gathered in one task.
    keyed = stats.withColumn("feed", F.lit(feed))
    first_bad = (keyed.where(F.col("bad_records") > 0)
                      .groupBy("feed").agg(F.min("object_name").alias("_first_bad")))
    marked = keyed.join(F.broadcast(first_bad), "feed", "left")
    fb = F.col("_first_bad")
    status = (F.when(fb.isNull() | (F.col("object_name") < fb), F.lit("loaded"))
               .when(F.col("object_name") == fb, F.lit("rejected"))
               .otherwise(F.lit("not_tried")))
    return marked.select("feed", "object_name", status.alias("status"),
                         "records", "bad_records", "first_bad_record")


def validate_files(objects: DataFrame) -> DataFrame:
    """``file_status`` of all three feeds."""
    parts = [file_status(objects, feed) for feed in FEED_ORDER]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def bad_csv_records(objects: DataFrame) -> DataFrame:
    """Every bad record of every feed, with its reason and raw fields."""
    parts = []
    for feed in FEED_ORDER:
        typed = scan_feed(objects, feed)
        parts.append(typed.where(F.col("bad")).select(
            F.lit(feed).alias("feed"), "object_name", "record_no", "reason", "fields"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def loadable_records(objects: DataFrame, feed: str, typed: DataFrame | None = None) -> DataFrame:
    """Typed records of the objects an import loads (before the first bad one)."""
    typed = scan_feed(objects, feed) if typed is None else typed
    loaded = (file_status(objects, feed, typed).where(F.col("status") == "loaded")
              .select("object_name"))
    return typed.join(loaded, "object_name", "left_semi")


def staged_rows(objects: DataFrame, feed: str, typed: DataFrame | None = None) -> DataFrame:
    """The first loaded record per key, as stored-table rows."""
    key = schemas.FEEDS[feed][1]
    rows = first_per_key(loadable_records(objects, feed, typed), key, ("object_name", "record_no"))
    if feed == "rides":
        rows = ride_distance_km(rows)
    return rows.select(*stored_columns(feed))


def new_rows(objects: DataFrame, stored: DataFrame, feed: str) -> DataFrame:
    """Staged rows whose key is not stored yet (insert if absent)."""
    key = schemas.FEEDS[feed][1]
    return staged_rows(objects, feed).join(stored.select(key), key, "left_anti")


def rejected_object(objects: DataFrame, feed: str, typed: DataFrame | None = None) -> str | None:
    """Name of the feed's rejected object, or None (one tiny row)."""
    row = (file_status(objects, feed, typed).where(F.col("status") == "rejected")
           .select("object_name").first())
    return None if row is None else row["object_name"]
