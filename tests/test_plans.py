"""Physical plans and laws of the cycle and report jobs."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from curbside import jobs
from curbside.plans import cycles as cyc
from curbside.plans import report as rep
from curbside.plans import stored
from curbside.sources.tables import FleetTables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _stored(spark, sf):
    t = FleetTables(spark, sf)
    return (stored.stored_deployments(t.deployment_feed), stored.stored_pickups(t.pickup_feed),
            stored.stored_rides(t.ride_feed))


def test_cycle_and_report_plans_have_no_pair_explosion_or_python(spark, sf0001):
    deployments, pickups, rides = _stored(spark, sf0001)
    cycles = cyc.deployment_cycles(deployments, pickups)
    for df in (cycles, rep.vehicle_report(cycles, rides)):
        plan = _plan(df)
        assert not any(word in plan for word in FORBIDDEN), plan


def test_dedup_is_cut_down_before_the_shuffle(spark, sf0001):
    plan = _plan(stored.stored_deployments(FleetTables(spark, sf0001).deployment_feed))
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = jobs.ride_distance(spark, sf0001)
    df.collect()
    scans = [line for line in _plan(df).splitlines() if "ReadSchema" in line or "FileScan" in line]
    text = " ".join(scans)
    assert "gross_amount" not in text and "time_ride_end" not in text


def test_each_deployment_fans_out_over_codes_and_ties(spark, sf001):
    deployments, pickups, _ = _stored(spark, sf001)
    rows = cyc.deployment_cycles(deployments, pickups).collect()
    pairs = cyc.next_pickups(deployments, pickups).collect()
    codes = defaultdict(set)
    for p in pickups.collect():
        if p.vehicle_id is not None:
            codes[p.vehicle_id].add(p.qr_code)
    ties = Counter(p.deployment_task_id for p in pairs if p.pickup_task_id is not None)
    per_deployment = Counter(r.deployment_task_id for r in rows)
    for d in deployments.collect():
        n_codes = len(codes.get(d.vehicle_id, ())) if d.vehicle_id is not None else 0
        assert per_deployment[d.task_id] == max(1, n_codes) * max(1, ties[d.task_id]), d.task_id


def test_bucket_width_does_not_change_cycles(spark, sf001):
    deployments, pickups, _ = _stored(spark, sf001)
    day = cyc.deployment_cycles(deployments, pickups)
    for width in (600, 30 * 86_400):
        other = cyc.deployment_cycles(deployments, pickups, bucket_seconds=width)
        assert day.exceptAll(other).count() == 0 and other.exceptAll(day).count() == 0


def test_repartitioned_input_gives_the_same_report(spark, sf001):
    deployments, pickups, rides = _stored(spark, sf001)
    base = rep.vehicle_report(cyc.deployment_cycles(deployments, pickups), rides)
    shuffled = rep.vehicle_report(
        cyc.deployment_cycles(deployments.repartition(7), pickups.repartition(3, "qr_code")),
        rides.repartition(5, "ride_id"))
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_report_holds_at_most_five_items(spark, sf001):
    report = jobs.vehicle_report(spark, sf001)
    sizes = report.select(
        F.coalesce(F.size("rides"), F.lit(0)).alias("k"),
        F.coalesce(F.size("deployments"), F.lit(0)).alias("d")).collect()
    assert all(r.k + r.d <= 5 and r.k <= 5 and (r.k > 0 or r.d <= 4) for r in sizes)


def test_filters_on_a_published_snapshot_reach_the_scan(spark, sf0001, tmp_path):
    from curbside import schemas
    from curbside.sources import snapshots
    deployments, pickups, _ = _stored(spark, sf0001)
    root = str(tmp_path / "cycles")
    snapshots.publish_snapshot(cyc.deployment_cycles(deployments, pickups), root,
                               sort_by=["qr_code", "time_deployment"])
    df = snapshots.read_snapshot(spark, root, schemas.CYCLES).where(F.col("qr_code") == "ZZ00000")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(qr_code), EqualTo(qr_code,ZZ00000)]" in plan
