"""Imports that remember every object, so that a feed can go on past a bad file.

Next to a stored table stand three more:

* the *ledger* (``._objects``): each object that was decided, ``loaded`` or
  ``set_aside``, with its upload time.  Later runs don't parse it again, unless
  it was uploaded anew;
* the *origins* (``._origins``): the object and record that each key came from;
* the objects *set aside* (``._set_aside``), whole, for whoever puts them right.

A run usually stops at the feed's first bad file, like any import.  That file
and those after it stay undecided, and the next run tries them again.  A run
that goes past bad files sets those aside and loads the rest.

All tables of a run are written under one version name: origins first, then the
rows, then the ledger.  Origins count only if their rows were completed, and
objects whose ledger entry is missing are read again, which adds no key twice.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import schemas
from curbside.operators.dedup import first_per_key
from curbside.plans import ingest
from curbside.plans.stored import ride_distance_km
from curbside.session import shared_dir
from curbside.sources import snapshots
from curbside.sources.csv_records import objects_under_prefix

log = logging.getLogger(__name__)

LEDGER = "object_name string, updated_at timestamp, outcome string, bad_records bigint"
ORIGINS = "key string, object_name string, updated_at timestamp, record_no bigint"
LOADED, SET_ASIDE = "loaded", "set_aside"


@dataclass
class LedgerRun:
    """``rejected``: the bad file that stopped the run.  ``decided``: the objects
    it settled.  ``origins``: where the keys that it stored came from."""

    feed: str
    rejected: str | None
    decided: DataFrame
    origins: DataFrame


def _beside(table_path: str, name: str) -> str:
    return f"{table_path.rstrip('/')}._{name}"


def _run_of(version: str) -> str:
    return version.rpartition("-")[0]


def ledger(spark: SparkSession, table_path: str) -> DataFrame:
    """Every object decided so far, with its outcome."""
    found = snapshots.read_stored(spark, _beside(table_path, "objects"))
    return spark.createDataFrame([], LEDGER) if found is None else found


def origins(spark: SparkSession, table_path: str) -> DataFrame:
    """The object and record of every key that a run with a ledger stored."""
    root = _beside(table_path, "origins")
    stored = {_run_of(name) for name in snapshots.complete_versions(spark, table_path)}
    names = [name for name in snapshots.complete_versions(spark, root) if _run_of(name) in stored]
    if not names:
        return spark.createDataFrame([], ORIGINS)
    return spark.read.schema(ORIGINS).parquet(*(f"{root}/{name}" for name in names))


def import_objects(spark: SparkSession, objects: DataFrame, table_path: str, feed: str,
                   prefix: str | None = None, past_bad_files: bool = False) -> LedgerRun:
    """Import the objects under ``prefix`` (the feed's own by default) that the
    ledger doesn't hold yet.

    The first record per key wins, by object name and record, and stored keys
    never change.  With ``past_bad_files``, objects that hold a bad record are
    set aside as a whole and all others are loaded.
    """
    shared_dir(spark)
    usual, key, _ = schemas.FEEDS[feed]
    prefix = usual if prefix is None else prefix
    known = ledger(spark, table_path).select("object_name", "updated_at")
    pending = objects_under_prefix(objects, prefix).join(known, ["object_name", "updated_at"], "left_anti")
    typed = ingest.scan_feed(pending, feed, prefix).checkpoint()
    status = (ingest.file_status(pending, feed, typed, prefix)
              .join(pending.select("object_name", "updated_at"), "object_name").checkpoint())
    rejected = None
    if past_bad_files:
        outcome = F.when(F.col("bad_records") > 0, SET_ASIDE).otherwise(LOADED)
        decided = status.withColumn("outcome", outcome)
    else:
        decided = status.where(F.col("status") == LOADED).withColumn("outcome", F.lit(LOADED))
        bad = status.where(F.col("status") == "rejected").first()
        if bad is not None:
            rejected = bad.object_name
            log.warning("import %s: stopped at bad file %s", feed, rejected)
    decided = decided.select("object_name", "updated_at", "outcome", "bad_records")
    loaded = decided.where(F.col("outcome") == LOADED).select("object_name", "updated_at")
    rows = first_per_key(typed.join(loaded, "object_name"), key, ("object_name", "record_no"))
    stored = snapshots.read_stored(spark, table_path)
    fresh = (rows if stored is None else rows.join(stored.select(key), key, "left_anti")).checkpoint()
    version = snapshots.version_for_run(uuid.uuid4().hex[:8])
    own = snapshots.publish_snapshot(fresh.select(F.col(key).alias("key"), "object_name", "updated_at", "record_no"),
                                     _beside(table_path, "origins"), version=version)
    complete = ride_distance_km(fresh) if feed == "rides" else fresh
    snapshots.publish_snapshot(complete.select(*ingest.stored_columns(feed)), table_path, version=version)
    if past_bad_files:
        aside = decided.where(F.col("outcome") == SET_ASIDE).select("object_name").checkpoint()
        for row in aside.toLocalIterator():
            log.warning("import %s: set aside %s", feed, row.object_name)
        snapshots.publish_snapshot(pending.join(aside, "object_name", "left_semi"),
                                   _beside(table_path, "set_aside"), version=version)
    snapshots.publish_snapshot(decided, _beside(table_path, "objects"), version=version)
    return LedgerRun(feed, rejected, decided, spark.read.schema(ORIGINS).parquet(own))


def object_outcomes(spark: SparkSession, table_path: str, feed: str) -> DataFrame:
    """Per decided object: its outcome, bad records and the keys it gave to the
    stored table (``added``) over all runs."""
    given = origins(spark, table_path).groupBy("object_name", "updated_at").agg(F.count("*").alias("added"))
    return (ledger(spark, table_path).join(given, ["object_name", "updated_at"], "left")
            .select(F.lit(feed).alias("feed"), "object_name", "outcome", "bad_records",
                    F.coalesce("added", F.lit(0)).cast("long").alias("added")))


def all_feeds(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
