"""Reports of given codes, overlaps, and the demand forecast."""

from __future__ import annotations

import datetime as dt
import json
import random

from curbside import jobs
from curbside.operators.overlap import count_overlaps
from curbside.plans import areas, refresh, report
from curbside.session import fresh_dir
from helpers import spark_rows


def test_reports_of_all_codes_equal_the_full_report(spark, sf0001):
    full = jobs.vehicle_report(spark, sf0001).cache()
    codes = [r.qr_code for r in full.collect()]
    assert spark_rows(jobs.vehicle_report_for_codes(spark, sf0001, codes + codes[:3])) == spark_rows(full)
    few = jobs.vehicle_report_for_codes(spark, sf0001, [codes[0], " no such code "]).collect()
    assert {r.qr_code: r.status for r in few}[" no such code "] == "not_found" and len(few) == 2


def test_lookup_filters_reach_both_scans(spark, sf0001, capsys):
    root = fresh_dir(spark, "test-lookup")
    for feed in ("rides", "deployments", "pickups"):
        jobs._stored_table_from_feed(spark, sf0001, root, feed)
    refresh.rebuild_cycles(spark, root)
    code = refresh.snapshots.read_snapshot(spark, f"{root}/deployment_cycles").where(
        "qr_code is not null and time_deployment is not null").first().qr_code
    refresh.reports_from_stored(spark, root, [code]).explain("formatted")
    filters = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line]
    assert any("qr_code" in line and code in line for line in filters)
    assert any("vehicle_id" in line and "VH-" in line for line in filters)
    assert all("qr_code" in line or "vehicle_id" in line for line in filters)


def test_overlaps_equal_all_pairs(spark):
    """Most rides belong to one vehicle, many times are equal, and some rides last for days."""
    chance = random.Random(4)
    start = dt.datetime(2026, 5, 1)
    rides = [(f"r{i}", chance.choice(["hot", "hot", "hot", "v", None]), start + dt.timedelta(minutes=(m := chance.randrange(6000))),
              start + dt.timedelta(minutes=m + chance.choice([-5, 0, 1, 10, 60, 3000]))) for i in range(400)]
    rides += [("no start", "hot", None, start), ("no end", "hot", start, None)]
    sound = [r for r in rides if r[1] and r[2] and r[3] and r[3] > r[2]]
    expected = {(a[0], a[1], sum(a[0] != b[0] and a[1] == b[1] and a[2] < b[3] and b[2] < a[3] for b in sound)) for a in sound}
    frame = spark.createDataFrame(rides, "ride_id string, vehicle_id string, s timestamp, e timestamp")
    found = {tuple(r) for r in count_overlaps(frame, "vehicle_id", "ride_id", "s", "e").collect()}
    assert found == expected and sum(r[2] for r in found) % 2 == 0


def _rides(spark, rows):
    return spark.createDataFrame(
        [(dt.datetime.combine(day, dt.time(12)), lat, lng) for day, lat, lng, n in rows for _ in range(n)],
        "time_ride_start timestamp, start_lat double, start_lng double")


def test_forecast_follows_weekdays_and_ignores_later_rides(spark):
    """A busy area with quiet Sundays, and one with a single old ride."""
    first = dt.date(2026, 5, 25)
    days = [first - dt.timedelta(d) for d in range(1, 57)]
    past = [(day, 48.15, 11.55, 2 if day.weekday() == 6 else 20) for day in days] + [(days[50], 48.35, 11.55, 1)]
    bad = [(days[0], 0.0, 0.0, 5), (days[0], 95.0, 1.0, 5), (days[0], None, 1.0, 5)]
    later = [(first, 48.15, 11.55, 7), (first, 10.0, 10.0, 3)]
    found = areas.area_demand_forecast(_rides(spark, past + bad + later), first).collect()
    busy = {r.day: r for r in found if r.lat_cell == 481}
    assert len(found) == 14 and busy[first].rides == 7 and busy[first + dt.timedelta(1)].rides == 0
    assert 17 < busy[first].forecast < 22 and busy[dt.date(2026, 5, 31)].forecast < 6
    assert all(0 <= r.forecast < 0.2 for r in found if r.lat_cell == 483)
    without = areas.area_demand_forecast(_rides(spark, past), first).collect()
    assert {(r.day, r.lat_cell): r.forecast for r in without} == {(r.day, r.lat_cell): r.forecast for r in found}


def test_forecast_is_no_worse_than_allowed(spark, sf001):
    """Against the mean of the four weeks before, with the rides counted here."""
    rides = jobs._rides_plan(spark, sf001)
    daily = areas.area_flows(rides, areas.DEMAND_CELLS_PER_DEGREE).where("departures > 0 and day between '2026-04-27' and '2026-05-24'")
    mean = {(r.lat_cell, r.lng_cell): r[2] / 28 for r in daily.groupBy("lat_cell", "lng_cell").sum("departures").collect()}
    found = jobs.area_demand_forecast(spark, sf001).collect()
    error = sum(abs(r.forecast - r.rides) for r in found) / len(found)
    usual = sum(abs(mean.get((r.lat_cell, r.lng_cell), 0) - r.rides) for r in found) / len(found)
    assert found and error <= 0.1 + 1.25 * usual


def test_a_ride_with_one_bad_end_counts_once(spark):
    noon = dt.datetime(2026, 5, 1, 12)
    rides = spark.createDataFrame([("r", None, noon, noon, 1.0, 1.0, 0.0, 0.0), ("s", "v", None, noon, 1.0, 1.0, 1.0, 1.0)],
                                  "ride_id string, vehicle_id string, time_ride_start timestamp, time_ride_end timestamp, "
                                  "start_lat double, start_lng double, end_lat double, end_lng double")
    assert [tuple(r) for r in areas.area_flows(rides).collect()] == [(noon.date(), 100, 100, 1, 1, 0)]


def test_report_documents_are_written_as_json_objects(spark, sf0001):
    report_rows = jobs.vehicle_report(spark, sf0001).cache()
    parse = lambda rows: {r.qr_code: (r.status, r.document and json.loads(r.document)) for r in rows.collect()}
    assert parse(jobs.vehicle_report_json(spark, sf0001)) == parse(report.report_json(report_rows))
    lines = [json.loads(r.value) for r in report.report_lines(report.report_json(report_rows)).collect()]
    assert len(lines) == report_rows.count() and {type(line["document"]) for line in lines} <= {dict, type(None)}
