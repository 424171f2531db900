"""Imports, the nightly refresh, and the incremental cycles refresh.

``import_feed`` appends the new keys of a feed's loadable objects to a
stored table.  ``nightly_refresh`` imports all three feeds, rebuilds and
publishes the cycles, and writes the report for every code; a bad file stops
only its own feed.  ``update_cycles`` brings a cycles snapshot up to date
after a new delivery by recomputing only the vehicles whose stored rows
changed: a vehicle's cycles depend on nothing but its own deployments and
pickups, so the result equals a full rebuild.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import schemas
from curbside.operators.dedup import first_per_key
from curbside.plans import cycles as cyc
from curbside.plans import ingest
from curbside.plans import report as rep
from curbside.session import shared_dir
from curbside.sources import snapshots

log = logging.getLogger(__name__)


@dataclass
class ImportResult:
    feed: str
    rejected: str | None
    appended: DataFrame
    table: DataFrame
    log_path: str | None = None


#: Reports look rides up by vehicle.  The time splits vehicles with very many rides.
STORED_ORDER = {"rides": ["vehicle_id", "time_ride_start"]}

RUN_LOG_SCHEMA = ("feed string, run_at timestamp, objects_loaded bigint, "
                  "rejected_object string, rows_appended bigint")


def run_log_path(table_path: str) -> str:
    """Where an import appends one row per run, next to the stored table."""
    return f"{table_path.rstrip('/')}._runs"


def import_feed(spark: SparkSession, objects: DataFrame, table_path: str, feed: str) -> ImportResult:
    """Import the feed's pending objects into the stored table at ``table_path``.

    Reports the rejected object (if any) and appends only keys not stored
    yet.  Running it again on the same objects appends nothing.
    """
    shared_dir(spark)
    key = schemas.FEEDS[feed][1]
    # Parse the feed's objects once; the file decisions and the staged rows
    # both read the parsed records.
    typed = ingest.scan_feed(objects, feed).checkpoint(eager=True)
    rejected = ingest.rejected_object(objects, feed, typed)
    if rejected is not None:
        log.warning("import %s: stopped at bad file %s", feed, rejected)
    appended = snapshots.append_if_absent(spark, ingest.staged_rows(objects, feed, typed),
                                          table_path, key)
    table = snapshots.read_stored(spark, table_path)
    # One row per run: how many objects loaded, which one stopped the feed,
    # how many rows were new.  The counts come from aggregates, not rows.
    loaded = (ingest.file_status(objects, feed, typed).where(F.col("status") == "loaded")
              .agg(F.count("*").alias("objects_loaded")))
    run = loaded.select(
        F.lit(feed).alias("feed"), F.current_timestamp().alias("run_at"),
        F.col("objects_loaded").cast("long"),
        F.lit(rejected).cast("string").alias("rejected_object"),
        F.lit(appended.count()).cast("long").alias("rows_appended"))
    log_path = run_log_path(table_path)
    run.write.mode("append").parquet(log_path)
    return ImportResult(feed, rejected, appended, table, log_path)


def ensure_stored_table(spark: SparkSession, rows: DataFrame, table_path: str,
                        order: list[str] | None = None) -> None:
    """Create a stored table from ``rows`` unless a complete one exists already,
    laid out in ``order`` if given."""
    if not snapshots.complete_versions(spark, table_path):
        snapshots.publish_snapshot(rows, table_path, sort_by=order, spread=order is not None)


@dataclass
class RefreshResult:
    imports: dict[str, ImportResult] = field(default_factory=dict)
    cycles_path: str | None = None
    report: DataFrame | None = None

    @property
    def rejected(self) -> dict[str, str | None]:
        return {feed: result.rejected for feed, result in self.imports.items()}


def nightly_refresh(spark: SparkSession, objects: DataFrame, stored_root: str,
                    n: int = rep.REPORT_SIZE) -> RefreshResult:
    """Import rides, deployments and pickups, publish new cycles, write the
    report for every code.

    Layout under ``stored_root``: ``rides``, ``deployments`` and ``pickups``
    (stored tables), ``deployment_cycles`` (snapshots) and
    ``vehicle_report`` (snapshots).  Every step is safe to rerun: imports
    add only new keys and the derived tables are published as new versions.
    """
    root = stored_root.rstrip("/")
    result = RefreshResult()
    for feed in ingest.FEED_ORDER:
        result.imports[feed] = import_feed(spark, objects, f"{root}/{feed}", feed)
    rides = result.imports["rides"].table
    cycles = rebuild_cycles(spark, root)
    result.cycles_path = snapshots.current_version(spark, f"{root}/deployment_cycles")
    report_root = f"{root}/vehicle_report"
    snapshots.publish_snapshot(rep.vehicle_report(cycles, rides, n), report_root)
    result.report = snapshots.read_snapshot(spark, report_root, schemas.REPORT)
    return result


def stored_table(spark: SparkSession, stored_root: str, feed: str) -> DataFrame:
    """A stored table that earlier imports left, or an error that says which is missing."""
    table = snapshots.read_stored(spark, f"{stored_root.rstrip('/')}/{feed}")
    if table is None:
        raise FileNotFoundError(f"no stored {feed} under {stored_root}: import them first")
    return table


def rebuild_cycles(spark: SparkSession, stored_root: str) -> DataFrame:
    """Replace the cycles table by one built from the stored deployments and
    pickups.  Nothing is imported, and the stored tables are only read."""
    cycles = cyc.deployment_cycles(stored_table(spark, stored_root, "deployments"),
                                   stored_table(spark, stored_root, "pickups"))
    cycles_root = f"{stored_root.rstrip('/')}/deployment_cycles"
    snapshots.publish_snapshot(cycles, cycles_root, with_id=True, spread=True,
                               sort_by=["qr_code", "time_deployment"])
    return snapshots.read_snapshot(spark, cycles_root, schemas.CYCLES_WITH_ID).drop("id")


def reports_from_stored(spark: SparkSession, stored_root: str, codes: Sequence[str]) -> DataFrame:
    """The reports of a few codes from the stored cycles and rides, as they are."""
    root = f"{stored_root.rstrip('/')}/deployment_cycles"
    cycles = snapshots.read_snapshot(spark, root, schemas.CYCLES_WITH_ID)
    if cycles is None:
        raise FileNotFoundError(f"no cycles under {stored_root}: build them first")
    return rep.look_up_reports(cycles.drop("id"), stored_table(spark, stored_root, "rides"), codes)


# ------------------------------------------------------------ incremental

def delivery_state(feed_rows: DataFrame, key: str) -> DataFrame:
    """The winning delivered row per key, keeping file_name and line_no so
    later deliveries can be merged by the same first-wins order."""
    return first_per_key(feed_rows, key)


@dataclass
class Merge:
    """A delivery merged into a delivery state.

    ``state``: winners after the delivery.  ``before`` and ``after``: the old
    and new winners of just the keys the delivery carried -- the only rows
    that can have changed.
    """

    state: DataFrame
    before: DataFrame
    after: DataFrame


def merge_delivery(state: DataFrame, new_rows: DataFrame, key: str) -> Merge:
    """Winning rows after adding a delivery: first per key by
    (file_name, line_no) over the old winners and the new rows.

    Only the keys present in the delivery are re-ranked; every other key
    keeps its row without being compared again.
    """
    rows = new_rows.select(*state.columns)
    keys = rows.select(key).distinct()
    before = state.join(keys, key, "left_semi")
    after = first_per_key(before.unionByName(rows), key)
    merged = state.join(keys, key, "left_anti").unionByName(after)
    return Merge(merged, before, after)


def changed_vehicles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Non-NULL vehicles with a stored row that appeared, vanished or changed."""
    diff = after.exceptAll(before).unionByName(before.exceptAll(after))
    return diff.where(F.col("vehicle_id").isNotNull()).select("vehicle_id").distinct()


def update_cycles(previous_cycles: DataFrame, deployments: Merge, pickups: Merge) -> DataFrame:
    """Cycles over the merged stored tables, reusing unaffected rows.

    Affected: vehicles whose stored deployments or pickups changed, and
    NULL-vehicle deployments that are new or changed.  Their rows are
    recomputed from the merged tables; every other row of
    ``previous_cycles`` is kept.
    """
    touched = changed_vehicles(deployments.before, deployments.after).unionByName(
        changed_vehicles(pickups.before, pickups.after)).distinct()
    dep_cols = schemas.DEPLOYMENT_COLUMNS

    def null_vehicle(df: DataFrame) -> DataFrame:
        return df.select(*dep_cols).where(F.col("vehicle_id").isNull())

    new_null = null_vehicle(deployments.after).exceptAll(null_vehicle(deployments.before))
    gone_null = null_vehicle(deployments.before).exceptAll(null_vehicle(deployments.after))
    null_ids = new_null.select("task_id").unionByName(gone_null.select("task_id")).distinct()

    kept = (previous_cycles.join(touched, "vehicle_id", "left_anti")
                           .join(null_ids.withColumnRenamed("task_id", "deployment_task_id"),
                                 "deployment_task_id", "left_anti"))
    dep_keyed = deployments.state.select(*dep_cols).join(touched, "vehicle_id", "left_semi")
    pick_keyed = (pickups.state.select(*schemas.PICKUP_COLUMNS)
                  .join(touched, "vehicle_id", "left_semi"))
    recomputed = cyc.deployment_cycles(dep_keyed.unionByName(new_null), pick_keyed)
    return kept.select(*schemas.CYCLE_COLUMNS).unionByName(recomputed)
