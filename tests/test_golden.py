"""A small hand-built fleet whose cycles and reports were derived by hand.

The CSV files below are made up for the test.  They go through the real
ingest path (record splitting, typing, first-wins) before the cycles and
the report are built, so the whole chain is exercised.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from curbside.plans import cycles as cyc
from curbside.plans import ingest
from curbside.plans import report as rep

DEPLOYMENTS_CSV = """task_id,vehicle_id,time_task_created,time_task_resolved
D01,V1,2021-04-01 07:00:00,2021-04-01 08:00:00
D02,V1,2021-04-02 07:00:00,2021-04-02 08:00:00
D03,V2,2021-04-01 07:00:00,2021-04-01 08:00:00
D04,V2,2021-04-02 07:00:00,2021-04-02 08:00:00
D05,V2,2021-04-03 07:00:00,2021-04-03 08:00:00
D06,V2,2021-04-04 07:00:00,2021-04-04 08:00:00
D07,V2,2021-04-05 07:00:00,2021-04-05 08:00:00
D08,V2,2021-04-06 07:00:00,2021-04-06 08:00:00
D09,V3,2021-04-01 07:00:00,2021-04-01 08:00:00
D10,V4,2021-04-01 07:00:00,2021-04-01 08:00:00
D11,V5,2021-04-01 07:00:00,2021-04-01 08:00:00
D12,V6,2021-04-01 07:00:00,2021-04-01 08:00:00
D13,V6,2021-03-01 07:00:00,
D14,V7,2021-04-01 07:00:00,2021-04-01 08:00:00
D15,V8,2021-04-02 07:00:00,2021-04-02 08:00:00
D16,,2021-04-01 07:00:00,2021-04-01 08:00:00
"""

PICKUPS_CSV = """task_id,vehicle_id,qr_code,time_task_created,time_task_resolved
P01,V1,QA,2021-04-01 20:00:00,2021-04-01 21:00:00
P02,V1,QA,2021-04-02 20:00:00,2021-04-02 21:00:00
P03,V2,QB,2021-04-03 20:00:00,2021-04-03 21:00:00
P04,V3,QC,2021-04-01 20:00:00,2021-04-01 21:00:00
P05,V3,QD,2021-04-01 20:00:00,2021-04-01 21:00:00
P06,V5,QE,2021-04-01 08:00:00,2021-04-01 09:00:00
P07,V6,QF,2021-04-01 20:00:00,
P08,V7,QG,2021-04-01 20:00:00,2021-04-01 21:00:00
P09,V8,QG,2021-04-02 20:00:00,2021-04-02 21:00:00
P10,,QH,2021-04-01 20:00:00,2021-04-01 21:00:00
"""

RIDES_CSV = """ride_id,vehicle_id,time_ride_start,time_ride_end,start_lat,start_lng,end_lat,end_lng,gross_amount
X01,V1,2021-04-01 09:00:00,2021-04-01 09:10:00,0.0,0.0,0.0,1.0,99.0
X02,V1,2021-04-02 08:00:00,2021-04-02 08:10:00,52.37,4.89,52.38,4.91,5.0
X03,V1,2021-04-02 09:00:00,2021-04-02 09:10:00,0.0,179.5,0.0,-179.5,1.0
X04,V1,2021-04-02 10:00:00,2021-04-02 10:10:00,52.37,4.89,52.38,4.91,
X05,V1,2021-04-02 11:00:00,2021-04-02 11:10:00,52.37,4.89,,,7.5
X06,V1,2021-04-02 12:00:00,2021-04-02 12:10:00,52.37,4.89,52.37,4.89,2.25
X07,V1,2021-04-02 19:50:00,2021-04-02 20:00:00,52.37,4.89,52.38,4.91,3.0
X08,V1,2021-04-02 19:55:00,2021-04-02 20:05:00,0.0,0.0,0.0,180.0,50.0
X09,V1,2021-04-02 13:00:00,,52.37,4.89,52.38,4.91,60.0
X10,V2,2021-04-06 09:00:00,,52.37,4.89,52.38,4.91,4.0
X11,V2,2021-04-06 08:00:00,2021-04-06 08:10:00,52.37,4.89,52.38,4.91,2.0
X12,V7,2021-04-01 09:00:00,2021-04-01 09:10:00,52.37,4.89,52.38,4.91,8.0
"""

EXPECTED_CYCLES = {
    ("D01", "P01", "QA"), ("D02", "P02", "QA"),
    ("D03", "P03", "QB"), ("D04", "P03", "QB"), ("D05", "P03", "QB"),
    ("D06", None, "QB"), ("D07", None, "QB"), ("D08", None, "QB"),
    ("D09", "P04", "QC"), ("D09", "P05", "QC"), ("D09", "P04", "QD"), ("D09", "P05", "QD"),
    ("D10", None, None), ("D11", None, "QE"), ("D12", "P07", "QF"), ("D13", None, "QF"),
    ("D14", "P08", "QG"), ("D15", "P09", "QG"), ("D16", None, None),
}


@pytest.fixture(scope="module")
def fleet(spark):
    objects = spark.createDataFrame(
        [("deployments/2021-04-07/a.csv", DEPLOYMENTS_CSV),
         ("pickups/2021-04-07/a.csv", PICKUPS_CSV),
         ("rides/2021-04-07/a.csv", RIDES_CSV)],
        "object_name string, body string")
    deployments = ingest.staged_rows(objects, "deployments").cache()
    pickups = ingest.staged_rows(objects, "pickups").cache()
    rides = ingest.staged_rows(objects, "rides").cache()
    return deployments, pickups, rides


def test_all_files_load(spark, fleet):
    deployments, pickups, rides = fleet
    assert (deployments.count(), pickups.count(), rides.count()) == (16, 10, 12)


def test_cycles(fleet):
    deployments, pickups, _ = fleet
    rows = cyc.deployment_cycles(deployments, pickups).collect()
    got = {(r.deployment_task_id, r.pickup_task_id, r.qr_code) for r in rows}
    assert len(rows) == 19
    assert got == EXPECTED_CYCLES


def test_cycle_times(fleet):
    deployments, pickups, _ = fleet
    rows = {(r.deployment_task_id, r.pickup_task_id): r
            for r in cyc.deployment_cycles(deployments, pickups).collect()}
    d03 = rows[("D03", "P03")]
    assert d03.time_deployment.isoformat().startswith("2021-04-01T08:00")
    assert d03.time_pickup.isoformat().startswith("2021-04-03T20:00")
    assert rows[("D13", None)].time_deployment is None


def _reports(fleet, rides=None):
    deployments, pickups, stored_rides = fleet
    cycles = cyc.deployment_cycles(deployments, pickups)
    report = rep.vehicle_report(cycles, stored_rides if rides is None else rides)
    codes = report.sparkSession.createDataFrame(
        [(c,) for c in ("QA", "QB", "QC", "QD", "QE", "QF", "QG", "QH")], "qr_code string")
    return {r.qr_code: r for r in rep.report_for_codes(report, codes).collect()}


def _ride_ids(report_row, rides):
    by_start = {r.time_ride_start: r.ride_id
                for r in rides.select("ride_id", F.date_format("time_ride_start",
                                                               "yyyy-MM-dd'T'HH:mm:ss")
                                      .alias("time_ride_start")).collect()}
    return [by_start[item.time_ride_start[:19]] for item in report_row.rides]


def test_reports(fleet):
    reports = _reports(fleet)
    rides = fleet[2]
    qa = reports["QA"]
    assert qa.status == "ok" and qa.deployments is None
    assert _ride_ids(qa, rides) == ["X02", "X04", "X05", "X06", "X07"]
    qb = reports["QB"]
    assert _ride_ids(qb, rides) == ["X11", "X10"]
    assert [d.deployment_task_id for d in qb.deployments] == ["D07", "D06", "D05"]
    for code in ("QC", "QD"):
        assert reports[code].rides is None
        assert [d.deployment_task_id for d in reports[code].deployments] == ["D09"]
    assert reports["QE"].rides is None and reports["QE"].deployments == []
    assert reports["QF"].status == "unresolved_deployment"
    assert reports["QF"].rides is None and reports["QF"].deployments is None
    assert reports["QG"].rides is None
    assert [d.deployment_task_id for d in reports["QG"].deployments] == ["D14"]
    assert reports["QH"].status == "not_found"


def test_report_items(fleet):
    qa = _reports(fleet)["QA"]
    first = qa.rides[0]
    assert first.revenue == "5.0"
    assert first.time_ride_start == "2021-04-02T08:00:00+00:00"
    assert abs(float(first.ride_distance) - 1.754528) < 1e-6
    assert qa.rides[1].revenue is None
    assert qa.rides[2].ride_distance is None
    assert qa.rides[2].end_point.latitude is None and qa.rides[2].end_point is not None
    assert qa.rides[3].revenue == "2.25" and qa.rides[3].ride_distance == "0.0"
    qb = _reports(fleet)["QB"]
    assert qb.rides[1].time_ride_end is None
    assert qb.deployments[0].time_deployment == "2021-04-05T08:00:00+00:00"


def test_backfill_without_rides(spark, fleet):
    empty = fleet[2].limit(0)
    qb = _reports(fleet, rides=empty)["QB"]
    assert qb.rides is None
    assert [d.deployment_task_id for d in qb.deployments] == ["D07", "D06", "D05", "D04"]


def test_report_json(fleet):
    deployments, pickups, rides = fleet
    report = rep.vehicle_report(cyc.deployment_cycles(deployments, pickups), rides)
    docs = {r.qr_code: r for r in rep.report_json(report).collect()}
    qe = json.loads(docs["QE"].document)
    assert qe == {"deployments": []}
    qa = json.loads(docs["QA"].document)
    assert set(qa) == {"rides"} and qa["rides"][1]["revenue"] is None
    assert qa["rides"][0]["start_point"] == {"latitude": 52.37, "longitude": 4.89}
    assert docs["QF"].document is None


@pytest.mark.parametrize("ride,expected", [
    ("X01", 111.170929), ("X02", 1.754528), ("X03", 111.170929),
    ("X05", None), ("X06", 0.0), ("X08", 20010.767342)])
def test_distances(fleet, ride, expected):
    row = fleet[2].where(F.col("ride_id") == ride).first()
    if expected is None:
        assert row.distance is None
    else:
        assert abs(row.distance - expected) < 1e-6
