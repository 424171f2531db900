"""Jobs without a SQL statement, checked against brute force in Python,
stated error bounds, held-out accuracy, or other jobs they must agree with."""

from __future__ import annotations

import datetime as dt
import os
import random
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from curbside import jobs
from curbside.plans import pricing
from curbside.sources import snapshots


def _pd(sf, table):
    return pd.read_parquet(os.path.join(sf, f"{table}.parquet"))


def _first_rows(frame, key):
    frame = frame.assign(_f=frame.file_name.map(lambda s: s.encode()))
    return frame.sort_values(["_f", "line_no"]).drop_duplicates(key, keep="first")


def test_qr_vehicle_components(spark, sf001):
    pickups = _first_rows(_pd(sf001, "pickup_feed"), "task_id")
    vehicles = set(pickups.vehicle_id.dropna())
    parent = {v: v for v in vehicles}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    by_code = defaultdict(set)
    for v, c in zip(pickups.vehicle_id, pickups.qr_code):
        if v is not None and c is not None:
            by_code[c].add(v)
    for members in by_code.values():
        first, *rest = sorted(members)
        for other in rest:
            a, b = find(first), find(other)
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(set)
    for v in vehicles:
        groups[find(v)].add(v)
    got = {r.vehicle_id: r for r in jobs.qr_vehicle_components(spark, sf001).collect()}
    assert set(got) == vehicles
    for members in groups.values():
        label = min(members, key=lambda s: s.encode())
        codes = {c for c, vs in by_code.items() if vs & members}
        for v in members:
            assert (got[v].component, got[v].vehicles, got[v].codes) == (label, len(members), len(codes))


def test_vehicle_timeline_orders_each_vehicle(spark, sf001):
    rows = jobs.vehicle_timeline(spark, sf001).collect()
    per_vehicle = defaultdict(list)
    for r in rows:
        per_vehicle[r.vehicle_id].append(r)
    deployments = _first_rows(_pd(sf001, "deployment_feed"), "task_id")
    pickups = _first_rows(_pd(sf001, "pickup_feed"), "task_id")
    rides = _first_rows(_pd(sf001, "ride_feed"), "ride_id")
    expected = (deployments.vehicle_id.notna().sum() + pickups.vehicle_id.notna().sum()
                + rides.vehicle_id.notna().sum())
    assert len(rows) == expected
    assert len({(r.kind, r.ref_id) for r in rows}) == len(rows)
    for items in per_vehicle.values():
        items.sort(key=lambda r: r.seq)
        assert [r.seq for r in items] == list(range(1, len(items) + 1))
        times = [r.event_time for r in items]
        dated = [t for t in times if t is not None]
        assert dated == sorted(dated) and all(t is None for t in times[len(dated):])


def test_lookup_near_matches(spark, sf001):
    report_codes = {r.qr_code for r in jobs.vehicle_report(spark, sf001).collect()}
    requested = set(_pd(sf001, "qr_lookups").qr_code)

    def norm(text):
        return unicodedata.normalize("NFKC", text).strip().upper()

    want = {(t, c) for t in requested - report_codes for c in report_codes
            if t != c and norm(t) == norm(c)}
    got = {(r.qr_code, r.matched_code) for r in jobs.lookup_near_matches(spark, sf001).collect()}
    assert got == want and want


def test_approx_distinct_vehicles_within_five_percent(spark, sf001):
    rides = _first_rows(_pd(sf001, "ride_feed"), "ride_id").dropna(subset=["time_ride_start"])
    exact = rides.groupby(rides.time_ride_start.dt.tz_convert("UTC").dt.date).vehicle_id.nunique()
    got = {r.day: r.vehicles_estimate for r in jobs.approx_distinct_vehicles_per_day(spark, sf001).collect()}
    assert set(got) == set(exact.index)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(r - q * n) <= 0.01 * n for r in ranks)


def test_approx_ride_distance_quantiles(spark, sf001):
    distances = [r.distance for r in jobs.ride_distance(spark, sf001).collect() if r.distance is not None]
    rows = jobs.approx_ride_distance_quantiles(spark, sf001).collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99]
    for r in rows:
        assert _rank_ok(distances, r.distance_km, r.q)


def test_approx_cycle_duration_quantiles(spark, sf001):
    cycles = jobs.deployment_cycles(spark, sf001).where(F.col("time_pickup").isNotNull())
    windows = {(r.deployment_task_id, r.pickup_task_id, r.time_deployment, r.time_pickup)
               for r in cycles.collect()}
    hours = [(w[3] - w[2]).total_seconds() / 3600 for w in windows]
    for r in jobs.approx_cycle_duration_quantiles(spark, sf001).collect():
        assert any(abs(h - r.hours) < 1e-9 for h in hours)
        closest = min(hours, key=lambda h: abs(h - r.hours))
        assert _rank_ok(hours, closest, r.q)


def test_top_looked_up_codes(spark, sf001):
    counts = Counter(_pd(sf001, "qr_lookups").qr_code)
    n = sum(counts.values())
    rows = jobs.approx_top_looked_up_codes(spark, sf001).collect()
    assert len(rows) == 20
    twentieth = sorted(counts.values(), reverse=True)[19]
    for r in rows:
        assert abs(r.lookups_estimate - counts[r.qr_code]) <= 0.001 * n
        assert counts[r.qr_code] >= twentieth - 2 * 0.001 * n


def test_price_model_recovers_rates_on_held_out_rides(spark):
    # Synthetic rides made up for the test: 1.00 unlock, 0.25 per minute,
    # 0.10 per km, small noise, plus a few absurd prices to flag.
    rng = random.Random(1)
    rows = []
    for i in range(3000):
        minutes, km = rng.uniform(1, 40), rng.uniform(0.1, 8)
        amount = 1.0 + 0.25 * minutes + 0.10 * km + rng.gauss(0, 0.05)
        if i % 200 == 0:
            amount = 999.99
        rows.append((f"r{i}", minutes, km, amount))
    df = spark.createDataFrame(rows, "ride_id string, duration_min double, distance_km double, "
                                     "gross_amount double")
    train, test = df.where(F.col("ride_id").substr(-1, 1) != "7"), df.where(
        F.col("ride_id").substr(-1, 1) == "7")
    model = pricing.fit_price_model(train)
    scored = pricing.score_rides(test, model).collect()
    clean = [r for r in scored if r.gross_amount != 999.99]
    mae = sum(abs(r.residual) for r in clean) / len(clean)
    assert mae < 0.1
    assert all(r.flagged for r in scored if r.gross_amount == 999.99)
    assert sum(r.flagged for r in clean) <= 0.01 * len(clean)


def test_refresh_cycles_publishes_unique_ids(spark, sf001):
    published = jobs.refresh_cycles(spark, sf001)
    cycles = jobs.deployment_cycles(spark, sf001)
    assert published.select("id").distinct().count() == published.count()
    assert published.drop("id").exceptAll(cycles).count() == 0
    assert cycles.exceptAll(published.drop("id")).count() == 0


def test_snapshot_readers_skip_incomplete_versions(spark, tmp_path):
    root = str(tmp_path / "table")
    df = spark.createDataFrame([(1,)], "x int")
    snapshots.publish_snapshot(df, root)
    os.makedirs(os.path.join(root, "v=999999999999999-partial"))
    assert snapshots.read_snapshot(spark, root).collect()[0].x == 1


def test_report_for_lookups_and_stream_answers_agree(spark, sf001):
    report = {r.qr_code: r for r in jobs.vehicle_report(spark, sf001).collect()}
    lookups = _pd(sf001, "qr_lookups")
    answers = {r.lookup_id: r for r in jobs.stream_lookup_reports(spark, sf001).collect()}
    assert set(answers) == set(lookups.lookup_id)
    for lookup_id, code in zip(lookups.lookup_id, lookups.qr_code):
        row, answer = report.get(code), answers[lookup_id]
        if row is None:
            assert (answer.status, answer.rides_count, answer.deployments_count) == ("not_found", 0, 0)
        else:
            assert answer.status == row.status
            assert answer.rides_count == len(row.rides or [])
            assert answer.deployments_count == len(row.deployments or [])
    per_code = {r.qr_code: r for r in jobs.vehicle_report_for_lookups(spark, sf001).collect()}
    assert set(per_code) == set(lookups.qr_code)
    assert all(per_code[c].status == "not_found" for c in set(lookups.qr_code) - set(report))


@pytest.mark.parametrize("feed", ["rides", "deployments", "pickups"])
def test_stream_import_equals_batch_import(spark, sf001, feed):
    batch = getattr(jobs, f"import_{feed}")(spark, sf001)
    stream = getattr(jobs, f"stream_import_{feed}")(spark, sf001)
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0


def test_nightly_refresh_equals_report_over_imports(spark, sf001):
    from curbside.plans import cycles as cyc
    from curbside.plans import report as rep
    nightly = jobs.nightly_fleet_refresh(spark, sf001)
    rides = jobs.import_rides(spark, sf001)
    deployments = jobs.import_deployments(spark, sf001)
    pickups = jobs.import_pickups(spark, sf001)
    want = rep.vehicle_report(cyc.deployment_cycles(deployments, pickups), rides)
    assert nightly.exceptAll(want).count() == 0 and want.exceptAll(nightly).count() == 0


def test_ride_and_deployment_views(spark, sf001):
    rides = {r.ride_id: r for r in jobs.ride_view(spark, sf001).collect()}
    stored = {r.ride_id: r for r in jobs.stored_rides(spark, sf001).collect()}
    assert set(rides) == set(stored)
    for key, r in list(rides.items())[:500]:
        s = stored[key]
        assert r.revenue == (None if s.gross_amount is None else repr(s.gross_amount))
        assert r.ride_distance == (None if s.distance is None else repr(s.distance))
        assert r.start_point is not None and r.end_point is not None
        if s.time_ride_start is not None:
            parsed = dt.datetime.fromisoformat(r.time_ride_start)
            assert parsed.utcoffset() == dt.timedelta(0)
    views = jobs.deployment_view(spark, sf001).collect()
    assert all(v.time_deployment is None or v.time_deployment.endswith("+00:00") for v in views)


def test_report_changes(spark):
    schema = ("qr_code string, status string, rides array<string>, "
              "deployments array<string>")
    before = spark.createDataFrame([("A", "ok", ["r1"], None), ("B", "ok", None, []),
                                    ("C", "unresolved_deployment", None, None)], schema)
    after = spark.createDataFrame([("A", "ok", ["r1"], None), ("B", "ok", None, ["d1"]),
                                   ("D", "ok", None, [])], schema)
    from curbside.plans.report import report_changes
    got = {r.qr_code: (r.change, r.status_before, r.status_after)
           for r in report_changes(before, after).collect()}
    assert got == {"B": ("changed", "ok", "ok"), "C": ("removed", "unresolved_deployment", None),
                   "D": ("added", None, "ok")}


def test_vehicle_report_changes_against_two_reports(spark, sf001):
    from curbside.plans import audit, cycles as cyc, report as rep, stored
    from curbside.sources.tables import FleetTables
    t = FleetTables(spark, sf001)

    def report_of(rides, deployments, pickups):
        d, p = stored.stored_deployments(deployments), stored.stored_pickups(pickups)
        rows = rep.vehicle_report(cyc.deployment_cycles(d, p), stored.stored_rides(rides)).collect()
        return {r.qr_code: (r.status, r.rides, r.deployments) for r in rows}

    early = [audit.split_delivery(df, jobs.SPLIT_DAY)[0]
             for df in (t.ride_feed, t.deployment_feed, t.pickup_feed)]
    before = report_of(*early)
    after = report_of(t.ride_feed, t.deployment_feed, t.pickup_feed)
    want = {}
    for code in set(before) | set(after):
        if code not in before:
            want[code] = "added"
        elif code not in after:
            want[code] = "removed"
        elif before[code] != after[code]:
            want[code] = "changed"
    got = {r.qr_code: r.change for r in jobs.vehicle_report_changes(spark, sf001).collect()}
    assert got == want and want
