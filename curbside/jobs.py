"""The fleet jobs, each a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the delivered tables as Parquet datasets
(``ride_feed.parquet``, ``deployment_feed.parquet``, ``pickup_feed.parquet``,
``bucket_objects.parquet``, ``qr_lookups.parquet``).  Every job reads the
whole tables and returns a DataFrame; jobs that publish or append tables
write them under the session's shared folder (``spark.checkpoint.dir``) and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import schemas
from curbside.operators.dedup import first_per_key
from curbside.plans import approx, areas, audit, fleet, graph, ingest, ledger, lookups, pricing, refresh
from curbside.plans import cycles as cyc
from curbside.plans import report as rep
from curbside.plans import stored
from curbside.streaming import cycles as st_cycles
from curbside.streaming import imports as st_imports
from curbside.streaming import lookups as st_lookups
from curbside.session import fresh_dir, is_dir, shared_dir
from curbside.sources import snapshots
from curbside.sources.csv_records import scan_prefix as _scan_prefix
from curbside.sources.tables import FleetTables

log = logging.getLogger(__name__)

# Deliveries whose date folder sorts before this day form the "earlier"
# batch in the incremental jobs.
SPLIT_DAY = "2026-05-01"
# Default parameters of the parameterised jobs.
SINCE_DAY = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
FORECAST_DAY = dt.date(2026, 5, 25)
PLACEHOLDER_CODE = "ZZ00000"
REQUESTED_CODES = (PLACEHOLDER_CODE, "F9WW9AX", "M9KK8BL", "m9kk8bl", "AB12CDO")
# Folders, unlike the bare names that also match siblings such as rides_old/.
CONFIGURED_PREFIXES = {"rides": "rides/", "deployments": "deployments/", "pickups": "pickups/"}


# ---------------------------------------------------------------- stored tables

def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table in the shared folder and read it back."""
    out = f"{fresh_dir(spark, 'stored')}/{name}"
    df.write.parquet(out)
    return spark.read.schema(df.schema).parquet(out)


def _rides_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.stored_rides(FleetTables(spark, tables_dir).ride_feed)


def _pickups_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.stored_pickups(FleetTables(spark, tables_dir).pickup_feed)


def stored_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored rides table: first delivery per ride_id wins, plus
    distance (km)."""
    return _written(spark, _rides_plan(spark, tables_dir), "rides")


def stored_deployments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored deployments table: first delivery per task_id wins."""
    feed = FleetTables(spark, tables_dir).deployment_feed
    return _written(spark, stored.stored_deployments(feed), "deployments")


def stored_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored pickups table: first delivery per task_id wins; codes
    kept exactly."""
    return _written(spark, _pickups_plan(spark, tables_dir), "pickups")


def ride_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance (km) of every stored ride."""
    return stored.ride_distances(FleetTables(spark, tables_dir).ride_feed)


def _stored(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stored deployments and pickups, written once: the cycle plans read each
    several times."""
    return stored_deployments(spark, tables_dir), stored_pickups(spark, tables_dir)


# ---------------------------------------------------------------------- cycles

def _cycles_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    deployments, pickups = _stored(spark, tables_dir)
    return cyc.deployment_cycles(deployments, pickups)


def deployment_cycles(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Every stored deployment paired with its vehicle's next pickup,
    fanned out over the vehicle's codes; the cycles table at ``table_root`` is
    replaced as a whole by publishing a new snapshot, which is returned."""
    root = table_root or fresh_dir(spark, "deployment_cycles")
    snapshots.publish_snapshot(_cycles_plan(spark, tables_dir), root,
                               sort_by=["qr_code", "time_deployment"])
    return snapshots.read_snapshot(spark, root, schemas.CYCLES)


def vehicle_qr_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (vehicle_id, qr_code) pairs of stored pickups, NULLs included."""
    return cyc.vehicle_qr_map(_pickups_plan(spark, tables_dir))


def deployments_with_qr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored deployment with each code its vehicle ever had."""
    deployments, pickups = _stored(spark, tables_dir)
    return cyc.deployments_with_qr(deployments, pickups)


def next_pickup_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deployment with its vehicle's earliest strictly later pickups."""
    deployments, pickups = _stored(spark, tables_dir)
    return cyc.next_pickups(deployments, pickups)


def next_pickup_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``next_pickup_asof`` plus the number of pickups tied at rank one."""
    deployments, pickups = _stored(spark, tables_dir)
    return cyc.next_pickup_rank(deployments, pickups)


def overlapping_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups closing two or more deployments."""
    deployments, pickups = _stored(spark, tables_dir)
    return cyc.overlapping_cycles(cyc.next_pickups(deployments, pickups))


def pickup_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deployments closed by several pickups logged at the same instant."""
    deployments, pickups = _stored(spark, tables_dir)
    return cyc.pickup_ties(cyc.next_pickups(deployments, pickups))


def unmatched_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups closing no deployment, with the reason."""
    deployments, pickups = _stored(spark, tables_dir)
    return cyc.unmatched_pickups(deployments, pickups, cyc.next_pickups(deployments, pickups))


def cycles_since_date(spark: SparkSession, tables_dir: str, since=SINCE_DAY) -> DataFrame:
    """Cycles of deployments resolved at or after ``since`` (full pickup history)."""
    deployments, pickups = _stored(spark, tables_dir)
    return cyc.cycles_since(deployments, pickups, since)


def cycles_for_qr(spark: SparkSession, tables_dir: str, code: str = PLACEHOLDER_CODE) -> DataFrame:
    """All cycle rows carrying exactly ``code``."""
    deployments, pickups = _stored(spark, tables_dir)
    return cyc.cycles_for_qr(deployments, pickups, code)


def deployment_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cycle row rendered as a report deployment item."""
    return rep.deployment_view(_cycles_plan(spark, tables_dir))


def refresh_cycles(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Rebuild the cycles and publish them as a new snapshot with ids.

    Returns the published snapshot, read back.
    """
    root = table_root or fresh_dir(spark, "deployment_cycles")
    snapshots.publish_snapshot(_cycles_plan(spark, tables_dir), root, with_id=True,
                               sort_by=["qr_code", "time_deployment"])
    return snapshots.read_snapshot(spark, root, schemas.CYCLES_WITH_ID)


# ---------------------------------------------------------------------- report

def _published_cycles(spark: SparkSession, deployments: DataFrame, pickups: DataFrame) -> DataFrame:
    """Cycles as the report reads them: from a published snapshot, so the
    report's two branches (rides and backfill) do not recompute them."""
    root = fresh_dir(spark, "deployment_cycles")
    snapshots.publish_snapshot(cyc.deployment_cycles(deployments, pickups), root, with_id=True,
                               sort_by=["qr_code", "time_deployment"])
    return snapshots.read_snapshot(spark, root, schemas.CYCLES_WITH_ID).drop("id")


def _report_parts(spark: SparkSession, tables_dir: str) -> rep.ReportParts:
    deployments, pickups = _stored(spark, tables_dir)
    cycles = _published_cycles(spark, deployments, pickups)
    return rep.ReportParts(cycles, stored_rides(spark, tables_dir))


def vehicle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vehicle report of every code with cycles, written as a table."""
    report = _report_parts(spark, tables_dir).report()
    out = fresh_dir(spark, "vehicle_report")
    report.write.parquet(out)
    return spark.read.schema(schemas.REPORT).parquet(out)


def vehicle_report_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each code's report as the endpoint's JSON document, written as JSON Lines."""
    out = fresh_dir(spark, "vehicle_report_json")
    rep.report_lines(rep.report_json(vehicle_report(spark, tables_dir))).write.text(out)
    return spark.read.schema("qr_code string, status string, document string").json(out)


def latest_n_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five newest cycle rows of every code."""
    return rep.latest_n_cycles(_cycles_plan(spark, tables_dir))


def latest_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest cycle row of every code."""
    return rep.latest_cycle(rep.latest_n_cycles(_cycles_plan(spark, tables_dir)))


def top_rides_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest-revenue rides of each code's latest cycle."""
    top = _report_parts(spark, tables_dir).top
    return top.select("qr_code", "revenue_rank", "ride_id", "gross_amount",
                      "time_ride_start", "time_ride_end")


def top_rides_chronological(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen rides of each code in start-time order."""
    chrono = _report_parts(spark, tables_dir).chronological
    return chrono.select("qr_code", "position", "ride_id", "time_ride_start", "gross_amount")


def deployment_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ok code: rides, remaining cycles and padding deployments."""
    return _report_parts(spark, tables_dir).backfill()


def vehicle_report_for_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct requested code with its report, or not_found."""
    lookups = FleetTables(spark, tables_dir).qr_lookups
    return rep.report_for_codes(vehicle_report(spark, tables_dir), lookups)


def vehicle_report_for_codes(spark: SparkSession, tables_dir: str,
                             codes: Sequence[str] = REQUESTED_CODES) -> DataFrame:
    """The reports of a few given codes, or not_found.  The stored cycles and
    rides are laid out by code and by vehicle first; the request itself then
    reads a few files of each and rebuilds nothing."""
    root = fresh_dir(spark, "stored")
    for feed in ingest.FEED_ORDER:
        _stored_table_from_feed(spark, tables_dir, root, feed)
    refresh.rebuild_cycles(spark, root)
    return refresh.reports_from_stored(spark, root, codes)


def _code_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(qr_code, status) of every code with cycles; the status needs only the
    latest cycle, so no rides are read."""
    deployments, pickups = _stored(spark, tables_dir)
    return rep.code_statuses(cyc.deployment_cycles(deployments, pickups))


def vehicle_lookup_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged request with the status its code gets."""
    lookups = FleetTables(spark, tables_dir).qr_lookups
    return rep.lookup_status(lookups, _code_statuses(spark, tables_dir))


def ride_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored ride rendered as a report ride item."""
    return rep.ride_view(_rides_plan(spark, tables_dir))


# ---------------------------------------------------------------------- ingest

def scan_prefix(spark: SparkSession, tables_dir: str, prefix: str = "rides") -> DataFrame:
    """Raw CSV records of every pending object under ``prefix``."""
    return _scan_prefix(FleetTables(spark, tables_dir).bucket_objects, prefix).drop("unclosed")


def _scan_typed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    typed = ingest.scan_feed(FleetTables(spark, tables_dir).bucket_objects, feed)
    return typed.drop("reason", "fields")


def scan_rides_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending ride records typed by position, with the bad flag."""
    return _scan_typed(spark, tables_dir, "rides")


def scan_deployments_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending deployment records typed by position, with the bad flag."""
    return _scan_typed(spark, tables_dir, "deployments")


def scan_pickups_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending pickup records typed by position, with the bad flag."""
    return _scan_typed(spark, tables_dir, "pickups")


def validate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and pending object: loaded, rejected or not_tried; the
    rejected object of each feed is reported in the log."""
    status = ingest.validate_files(FleetTables(spark, tables_dir).bucket_objects).checkpoint(
        eager=True)
    for row in status.where(F.col("status") == "rejected").select("feed", "object_name").collect():
        log.warning("%s: %s would be rejected; later objects are not tried",
                    row.feed, row.object_name)
    return status


def bad_csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pending record that would fail its file, written apart."""
    bad = ingest.bad_csv_records(FleetTables(spark, tables_dir).bucket_objects)
    out = fresh_dir(spark, "quarantine")
    bad.write.parquet(out)
    return spark.read.parquet(out)


def _stored_table_from_feed(spark: SparkSession, tables_dir: str, root: str, feed: str) -> None:
    """Write a feed's stored table, as built from every delivered row, under
    ``root`` -- the state the pending objects are imported into."""
    t = FleetTables(spark, tables_dir)
    if feed == "rides":
        rows = stored.stored_rides(t.ride_feed)
    elif feed == "deployments":
        rows = stored.stored_deployments(t.deployment_feed)
    else:
        rows = stored.stored_pickups(t.pickup_feed)
    refresh.ensure_stored_table(spark, rows, f"{root}/{feed}", refresh.STORED_ORDER.get(feed))


def _import(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    root = fresh_dir(spark, "stored")
    _stored_table_from_feed(spark, tables_dir, root, feed)
    objects = FleetTables(spark, tables_dir).bucket_objects
    return refresh.import_feed(spark, objects, f"{root}/{feed}", feed).table


def import_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import pending ride objects into the stored rides table."""
    return _import(spark, tables_dir, "rides")


def import_deployments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import pending deployment objects into the stored deployments table."""
    return _import(spark, tables_dir, "deployments")


def import_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import pending pickup objects into the stored pickups table."""
    return _import(spark, tables_dir, "pickups")


def import_past_bad_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import all feeds up to their first bad file, then set the bad files aside
    and load those that waited behind them; per object its outcome and new keys."""
    root = fresh_dir(spark, "stored")
    objects = FleetTables(spark, tables_dir).bucket_objects
    outcomes = []
    for feed in ingest.FEED_ORDER:
        _stored_table_from_feed(spark, tables_dir, root, feed)
        for past_bad_files in (False, True):
            ledger.import_objects(spark, objects, f"{root}/{feed}", feed, past_bad_files=past_bad_files)
        outcomes.append(ledger.object_outcomes(spark, f"{root}/{feed}", feed))
    return ledger.all_feeds(outcomes)


def import_configured_folders(spark: SparkSession, tables_dir: str,
                              prefixes: dict[str, str] = CONFIGURED_PREFIXES) -> DataFrame:
    """Import all feeds from the given name prefixes; the object and record that
    each newly stored key came from."""
    root = fresh_dir(spark, "stored")
    objects = FleetTables(spark, tables_dir).bucket_objects
    found = []
    for feed, prefix in prefixes.items():
        _stored_table_from_feed(spark, tables_dir, root, feed)
        run = ledger.import_objects(spark, objects, f"{root}/{feed}", feed, prefix)
        found.append(run.origins.select(F.lit(feed).alias("feed"), "key", "object_name", "record_no"))
    return ledger.all_feeds(found)


def cycles_from_stored_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import deployments and pickups, then rebuild the cycles from what that
    left stored, as a later run would."""
    root = fresh_dir(spark, "stored")
    objects = FleetTables(spark, tables_dir).bucket_objects
    for feed in ("deployments", "pickups"):
        _stored_table_from_feed(spark, tables_dir, root, feed)
        refresh.import_feed(spark, objects, f"{root}/{feed}", feed)
    return refresh.rebuild_cycles(spark, root)


def import_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import all three feeds and return the run log each import appends:
    objects loaded, the object that stopped the feed, and rows appended."""
    root = fresh_dir(spark, "stored")
    for feed in ingest.FEED_ORDER:
        _stored_table_from_feed(spark, tables_dir, root, feed)
    objects = FleetTables(spark, tables_dir).bucket_objects
    paths = [refresh.import_feed(spark, objects, f"{root}/{feed}", feed).log_path
             for feed in ingest.FEED_ORDER]
    return spark.read.schema(refresh.RUN_LOG_SCHEMA).parquet(*paths)


def nightly_fleet_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import all feeds, publish new cycles and the report for every code."""
    root = fresh_dir(spark, "fleet")
    for feed in ingest.FEED_ORDER:
        _stored_table_from_feed(spark, tables_dir, root, feed)
    objects = FleetTables(spark, tables_dir).bucket_objects
    return refresh.nightly_refresh(spark, objects, root).report


def insert_if_absent(spark: SparkSession, tables_dir: str, split_day: str = SPLIT_DAY) -> DataFrame:
    """Append a later delivery of deployments to the stored earlier one;
    return the rows appended (first per key, keys not stored before)."""
    feed = FleetTables(spark, tables_dir).deployment_feed
    earlier, later = audit.split_delivery(feed, split_day)
    table = f"{fresh_dir(spark, 'stored')}/deployments"
    refresh.ensure_stored_table(spark, first_per_key(earlier, "task_id"), table)
    staged = first_per_key(later, "task_id")
    return snapshots.append_if_absent(spark, staged, table, "task_id").select(
        *schemas.DEPLOYMENT_COLUMNS, "file_name", "line_no")


def refresh_cycles_incremental(spark: SparkSession, tables_dir: str,
                               split_day: str = SPLIT_DAY) -> DataFrame:
    """Publish the cycles of the earlier delivery, then bring them up to date
    with the later delivery by recomputing only the changed vehicles."""
    t = FleetTables(spark, tables_dir)
    dep_old_rows, dep_new_rows = audit.split_delivery(t.deployment_feed, split_day)
    pick_old_rows, pick_new_rows = audit.split_delivery(t.pickup_feed, split_day)
    old_dep = refresh.delivery_state(dep_old_rows, "task_id").checkpoint(eager=True)
    old_pick = refresh.delivery_state(pick_old_rows, "task_id").checkpoint(eager=True)
    root = fresh_dir(spark, "deployment_cycles")
    snapshots.publish_snapshot(
        cyc.deployment_cycles(old_dep.select(*schemas.DEPLOYMENT_COLUMNS),
                              old_pick.select(*schemas.PICKUP_COLUMNS)), root)
    previous = snapshots.read_snapshot(spark, root, schemas.CYCLES)
    dep = refresh.merge_delivery(old_dep, dep_new_rows, "task_id")
    pick = refresh.merge_delivery(old_pick, pick_new_rows, "task_id")
    updated = refresh.update_cycles(previous, dep, pick)
    snapshots.publish_snapshot(updated, root, sort_by=["qr_code", "time_deployment"])
    return snapshots.read_snapshot(spark, root, schemas.CYCLES)


# ------------------------------------------------------------------- audits

def dedup_first_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ride key: the winning delivery, copies and differing versions."""
    return audit.dedup_first_wins(FleetTables(spark, tables_dir).ride_feed)


def constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-rule violations per feed."""
    t = FleetTables(spark, tables_dir)
    return audit.constraint_audit(t.ride_feed, t.deployment_feed, t.pickup_feed)


def conflicting_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deployment tasks re-sent with other values: kept versus last version."""
    return audit.conflicting_redeliveries(FleetTables(spark, tables_dir).deployment_feed)


def late_arriving_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides delivered more than a day after the day they started."""
    return audit.late_arriving_rides(FleetTables(spark, tables_dir).ride_feed)


def feed_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows, repeated keys, missing vehicles and times."""
    t = FleetTables(spark, tables_dir)
    return audit.feed_quality_by_file(t.ride_feed, t.deployment_feed, t.pickup_feed)


def unresolved_deployments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored deployments without resolved time; whether a later delivery had it."""
    return audit.unresolved_deployments(FleetTables(spark, tables_dir).deployment_feed)


# ------------------------------------------------------------------- fleet

def _members(spark: SparkSession, tables_dir: str,
             stored_tables: tuple[DataFrame, DataFrame] | None = None
             ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(cycles, rides, ride-in-window pairs), cycles read from a published
    snapshot so they are computed once."""
    deployments, pickups = stored_tables or _stored(spark, tables_dir)
    cycles = _published_cycles(spark, deployments, pickups)
    rides = stored_rides(spark, tables_dir)
    return cycles, rides, fleet.rides_in_cycle(cycles, rides)


def rides_in_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (cycle window, ride) pair with the ride inside the window."""
    return fleet.rides_in_cycle_view(_members(spark, tables_dir)[2])


def rides_in_closed_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides inside closed windows (bounds included)."""
    return fleet.rides_in_closed_cycle(_members(spark, tables_dir)[2])


def rides_in_open_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides starting at or after a deployment no pickup has closed."""
    return fleet.rides_in_open_cycle(_members(spark, tables_dir)[2])


def cycle_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cycle window: rides, revenue and kilometres inside it."""
    cycles, _, members = _members(spark, tables_dir)
    return fleet.cycle_revenue(cycles, members)


def rides_outside_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides in no cycle window of their vehicle."""
    _, rides, members = _members(spark, tables_dir)
    return fleet.rides_outside_cycles(rides, members)


def vehicle_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: deployments, closed cycles, street hours, rides, revenue."""
    deployments, pickups = _stored(spark, tables_dir)
    _, _, members = _members(spark, tables_dir, (deployments, pickups))
    return fleet.vehicle_utilisation(deployments, cyc.next_pickups(deployments, pickups), members)


def daily_fleet_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: rides, vehicles, revenue, kilometres, unpriced rides."""
    return fleet.daily_fleet_summary(_rides_plan(spark, tables_dir))


def restated_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: revenue as stored and as corrected by amounts re-sent later."""
    return fleet.restated_daily_revenue(FleetTables(spark, tables_dir).ride_feed)


def double_booked_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides that overlap other rides of the same vehicle, which one vehicle can't give."""
    return fleet.double_booked_rides(_rides_plan(spark, tables_dir))


def area_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and map area: rides that took vehicles away and that brought them."""
    return areas.area_flows(_rides_plan(spark, tables_dir))


def vehicle_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's last sighting, and whether it still stands on the street."""
    t = FleetTables(spark, tables_dir)
    return areas.vehicle_positions(_rides_plan(spark, tables_dir), stored.stored_deployments(t.deployment_feed),
                                   _pickups_plan(spark, tables_dir))


def area_demand_forecast(spark: SparkSession, tables_dir: str, first_day: dt.date = FORECAST_DAY) -> DataFrame:
    """Per map area and day of a week: the rides, and how many earlier rides foretold."""
    shared_dir(spark)
    return areas.area_demand_forecast(_rides_plan(spark, tables_dir), first_day)


def ride_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rides with missing or implausible values, with every flag."""
    return fleet.ride_anomalies(_rides_plan(spark, tables_dir))


def vehicle_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's deployments, pickups and rides in time order."""
    t = FleetTables(spark, tables_dir)
    deployments, pickups = _stored(spark, tables_dir)
    return fleet.vehicle_timeline(deployments, pickups, stored.stored_rides(t.ride_feed))


def qr_code_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and code: pickups, first and last seen."""
    return fleet.qr_code_history(_pickups_plan(spark, tables_dir))


def shared_qr_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes attached to more than one vehicle."""
    return fleet.shared_qr_codes(vehicle_qr_map(spark, tables_dir))


def vehicles_with_many_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles seen with more than one code text."""
    return fleet.vehicles_with_many_codes(vehicle_qr_map(spark, tables_dir))


def qr_vehicle_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles linked through shared codes, grouped into components."""
    return graph.qr_vehicle_components(_pickups_plan(spark, tables_dir))


def approx_distinct_vehicles_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vehicles with rides per UTC day."""
    return approx.approx_distinct_vehicles_per_day(_rides_plan(spark, tables_dir))


def approx_ride_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, p90 and p99 ride distance."""
    return approx.approx_ride_distance_quantiles(_rides_plan(spark, tables_dir))


def approx_cycle_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and p90 closed-cycle duration in hours."""
    return approx.approx_cycle_duration_quantiles(_cycles_plan(spark, tables_dir))


def ride_revenue_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price model on duration and distance; rides priced far off are flagged."""
    return pricing.ride_revenue_model(_rides_plan(spark, tables_dir))


# ------------------------------------------------------------------ lookups

def qr_lookup_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested code text: volume, clients, first/last request, status."""
    lookups_df = FleetTables(spark, tables_dir).qr_lookups
    return lookups.qr_lookup_traffic(lookups_df, _code_statuses(spark, tables_dir))


def lookup_near_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown requested codes and the reported codes they nearly match."""
    lookups_df = FleetTables(spark, tables_dir).qr_lookups
    return lookups.lookup_near_matches(lookups_df, _code_statuses(spark, tables_dir))


def approx_top_looked_up_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most requested code texts."""
    return lookups.top_looked_up_codes(FleetTables(spark, tables_dir).qr_lookups)


# ---------------------------------------------------------------- streaming

def _stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """(folder, glob) that streams exactly one delivered table."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if is_dir(spark, path):
        return path, "*.parquet"
    return tables_dir.rstrip("/"), f"{name}.parquet"


def _stream_import(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    root = fresh_dir(spark, "stream")
    _stored_table_from_feed(spark, tables_dir, root, feed)
    folder, glob = _stream_source(spark, tables_dir, "bucket_objects")
    query = st_imports.start_stream_import(
        spark, st_imports.object_stream(spark, folder, glob), f"{root}/{feed}", feed,
        f"{root}/_checkpoints/{feed}")
    query.awaitTermination()
    return snapshots.read_stored(spark, f"{root}/{feed}")


def stream_import_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ride objects into the stored rides table."""
    return _stream_import(spark, tables_dir, "rides")


def stream_import_deployments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream deployment objects into the stored deployments table."""
    return _stream_import(spark, tables_dir, "deployments")


def stream_import_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream pickup objects into the stored pickups table."""
    return _stream_import(spark, tables_dir, "pickups")


def stream_deployment_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the cycles while deployment and pickup rows stream in."""
    root = fresh_dir(spark, "stream_cycles")
    dep_folder, dep_glob = _stream_source(spark, tables_dir, "deployment_feed")
    pick_folder, pick_glob = _stream_source(spark, tables_dir, "pickup_feed")
    dep_rows = (spark.readStream.schema(st_cycles.DEPLOYMENT_STATE)
                     .option("pathGlobFilter", dep_glob).parquet(dep_folder))
    pick_rows = (spark.readStream.schema(st_cycles.PICKUP_STATE)
                      .option("pathGlobFilter", pick_glob).parquet(pick_folder))
    query = st_cycles.start_stream_cycles(
        spark, st_cycles.tagged_feed_stream(dep_rows, pick_rows), root,
        f"{root}/_checkpoints/cycles")
    query.awaitTermination()
    return st_cycles.current_cycles(spark, root)


def stream_lookup_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer each logged request with its code's status and report sizes."""
    sizes = st_lookups.report_sizes(vehicle_report(spark, tables_dir))
    root = fresh_dir(spark, "stream_lookups")
    folder, glob = _stream_source(spark, tables_dir, "qr_lookups")
    query = st_lookups.start_lookup_answers(
        st_lookups.lookup_stream(spark, folder, glob), sizes, f"{root}/answers",
        f"{root}/_checkpoints/answers")
    query.awaitTermination()
    return spark.read.schema(
        "lookup_id bigint, qr_code string, status string, rides_count int, "
        "deployments_count int").parquet(f"{root}/answers")


# ------------------------------------------------------- further fleet jobs

def open_cycle_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open cycles with the hours since deployment, as of the latest
    delivered event."""
    deployments, pickups = _stored(spark, tables_dir)
    as_of = fleet.latest_event_time(deployments, pickups, _rides_plan(spark, tables_dir))
    return fleet.open_cycle_age(cyc.deployment_cycles(deployments, pickups), as_of)


def _report_of(spark: SparkSession, ride_rows: DataFrame, deployment_rows: DataFrame,
               pickup_rows: DataFrame) -> DataFrame:
    deployments = stored.stored_deployments(deployment_rows).checkpoint(eager=True)
    pickups = stored.stored_pickups(pickup_rows).checkpoint(eager=True)
    rides = stored.stored_rides(ride_rows).checkpoint(eager=True)
    cycles = _published_cycles(spark, deployments, pickups)
    root = fresh_dir(spark, "vehicle_report")
    snapshots.publish_snapshot(rep.vehicle_report(cycles, rides), root)
    return snapshots.read_snapshot(spark, root, schemas.REPORT)


def vehicle_report_changes(spark: SparkSession, tables_dir: str,
                           split_day: str = SPLIT_DAY) -> DataFrame:
    """Codes whose report changed when the later delivery arrived: the report
    over the earlier delivery against the report over both."""
    shared_dir(spark)
    t = FleetTables(spark, tables_dir)
    ride_old, _ = audit.split_delivery(t.ride_feed, split_day)
    dep_old, _ = audit.split_delivery(t.deployment_feed, split_day)
    pick_old, _ = audit.split_delivery(t.pickup_feed, split_day)
    before = _report_of(spark, ride_old, dep_old, pick_old)
    after = _report_of(spark, t.ride_feed, t.deployment_feed, t.pickup_feed)
    return rep.report_changes(before, after)


def warehouse_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pickup with the vehicle's next deployment and the idle hours
    between: how long vehicles stay off the street."""
    deployments, pickups = _stored(spark, tables_dir)
    return cyc.warehouse_gaps(deployments, pickups)
