"""Each job against an independent SQL statement of the same result,
over the sf0.01 tables."""

from __future__ import annotations

import pytest

from curbside import jobs
from curbside.plans import areas, audit, cycles, fleet, lookups, report, stored
from helpers import assert_same_rows, duck

CASES = {
    "stored_rides": (jobs.stored_rides, stored.STORED_RIDES_SQL),
    "stored_deployments": (jobs.stored_deployments, stored.STORED_DEPLOYMENTS_SQL),
    "stored_pickups": (jobs.stored_pickups, stored.STORED_PICKUPS_SQL),
    "ride_distance": (jobs.ride_distance, stored.RIDE_DISTANCE_SQL),
    "deployment_cycles": (jobs.deployment_cycles, cycles.DEPLOYMENT_CYCLES_SQL),
    "vehicle_qr_map": (jobs.vehicle_qr_map, cycles.VEHICLE_QR_MAP_SQL),
    "deployments_with_qr": (jobs.deployments_with_qr, cycles.DEPLOYMENTS_WITH_QR_SQL),
    "next_pickup_asof": (jobs.next_pickup_asof, cycles.NEXT_PICKUP_ASOF_SQL),
    "next_pickup_rank": (jobs.next_pickup_rank, cycles.NEXT_PICKUP_RANK_SQL),
    "overlapping_cycles": (jobs.overlapping_cycles, cycles.OVERLAPPING_CYCLES_SQL),
    "pickup_ties": (jobs.pickup_ties, cycles.PICKUP_TIES_SQL),
    "unmatched_pickups": (jobs.unmatched_pickups, cycles.UNMATCHED_PICKUPS_SQL),
    "cycles_since_date": (jobs.cycles_since_date, cycles.CYCLES_SINCE_DATE_SQL),
    "cycles_for_qr": (jobs.cycles_for_qr, cycles.CYCLES_FOR_QR_SQL),
    "refresh_cycles_incremental": (jobs.refresh_cycles_incremental, cycles.DEPLOYMENT_CYCLES_SQL),
    "stream_deployment_cycles": (jobs.stream_deployment_cycles, cycles.DEPLOYMENT_CYCLES_SQL),
    "latest_n_cycles": (jobs.latest_n_cycles, report.LATEST_N_CYCLES_SQL),
    "latest_cycle": (jobs.latest_cycle, report.LATEST_CYCLE_SQL),
    "top_rides_by_revenue": (jobs.top_rides_by_revenue, report.TOP_RIDES_BY_REVENUE_SQL),
    "top_rides_chronological": (jobs.top_rides_chronological, report.TOP_RIDES_CHRONOLOGICAL_SQL),
    "deployment_backfill": (jobs.deployment_backfill, report.DEPLOYMENT_BACKFILL_SQL),
    "vehicle_lookup_status": (jobs.vehicle_lookup_status, report.VEHICLE_LOOKUP_STATUS_SQL),
    "dedup_first_wins": (jobs.dedup_first_wins, audit.DEDUP_FIRST_WINS_SQL),
    "constraint_audit": (jobs.constraint_audit, audit.CONSTRAINT_AUDIT_SQL),
    "conflicting_redeliveries": (jobs.conflicting_redeliveries, audit.CONFLICTING_REDELIVERIES_SQL),
    "late_arriving_rides": (jobs.late_arriving_rides, audit.LATE_ARRIVING_RIDES_SQL),
    "feed_quality_by_file": (jobs.feed_quality_by_file, audit.FEED_QUALITY_BY_FILE_SQL),
    "unresolved_deployments": (jobs.unresolved_deployments, audit.UNRESOLVED_DEPLOYMENTS_SQL),
    "insert_if_absent": (jobs.insert_if_absent, audit.INSERT_IF_ABSENT_SQL),
    "rides_in_cycle": (jobs.rides_in_cycle, fleet.RIDES_IN_CYCLE_SQL),
    "rides_in_closed_cycle": (jobs.rides_in_closed_cycle, fleet.RIDES_IN_CLOSED_CYCLE_SQL),
    "rides_in_open_cycle": (jobs.rides_in_open_cycle, fleet.RIDES_IN_OPEN_CYCLE_SQL),
    "cycle_revenue": (jobs.cycle_revenue, fleet.CYCLE_REVENUE_SQL),
    "rides_outside_cycles": (jobs.rides_outside_cycles, fleet.RIDES_OUTSIDE_CYCLES_SQL),
    "vehicle_utilisation": (jobs.vehicle_utilisation, fleet.VEHICLE_UTILISATION_SQL),
    "daily_fleet_summary": (jobs.daily_fleet_summary, fleet.DAILY_FLEET_SUMMARY_SQL),
    "ride_anomalies": (jobs.ride_anomalies, fleet.RIDE_ANOMALIES_SQL),
    "qr_code_history": (jobs.qr_code_history, fleet.QR_CODE_HISTORY_SQL),
    "shared_qr_codes": (jobs.shared_qr_codes, fleet.SHARED_QR_CODES_SQL),
    "vehicles_with_many_codes": (jobs.vehicles_with_many_codes, fleet.VEHICLES_WITH_MANY_CODES_SQL),
    "qr_lookup_traffic": (jobs.qr_lookup_traffic, lookups.QR_LOOKUP_TRAFFIC_SQL),
    "open_cycle_age": (jobs.open_cycle_age, fleet.OPEN_CYCLE_AGE_SQL),
    "warehouse_gaps": (jobs.warehouse_gaps, cycles.WAREHOUSE_GAPS_SQL),
    "restated_daily_revenue": (jobs.restated_daily_revenue, fleet.RESTATED_DAILY_REVENUE_SQL),
    "double_booked_rides": (jobs.double_booked_rides, fleet.DOUBLE_BOOKED_RIDES_SQL),
    "area_flows": (jobs.area_flows, areas.AREA_FLOWS_SQL),
    "vehicle_positions": (jobs.vehicle_positions, areas.VEHICLE_POSITIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


ODD_CASES = ("stored_rides", "deployment_cycles", "next_pickup_asof", "latest_n_cycles",
             "top_rides_by_revenue", "deployment_backfill", "rides_in_cycle",
             "feed_quality_by_file", "constraint_audit", "unmatched_pickups", "warehouse_gaps",
             "restated_daily_revenue", "double_booked_rides", "area_flows", "vehicle_positions")


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_sql_on_odd_tables(spark, odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), duck(odd), sql)
