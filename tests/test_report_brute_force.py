"""The whole vehicle report (sf0.01 and the odd tables) against a plain-Python assembly from
the SQL statement of the cycles and stored rides."""

from __future__ import annotations

import datetime as dt

import pytest

from curbside import jobs
from curbside.plans import cycles as cyc
from curbside.plans import stored
from helpers import duck

N = 5
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _utc(t):
    return None if t is None else t.astimezone(dt.timezone.utc)


def _iso(t):
    if t is None:
        return None
    t = _utc(t)
    frac = f".{t.microsecond:06d}" if t.microsecond else ""
    return t.strftime("%Y-%m-%dT%H:%M:%S") + frac + "+00:00"


def _desc_nulls_first(t):
    return (0, 0) if t is None else (1, -(t - EPOCH).total_seconds())


def _text(x):
    return None if x is None else repr(x)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_report_matches_python_assembly(spark, request, tables):
    sf001 = request.getfixturevalue(tables)
    con = duck(sf001)
    cycles = con.sql(cyc.DEPLOYMENT_CYCLES_SQL).fetchall()
    rides = con.sql(f"WITH {stored.STORED_TABLES_SQL_CTES} SELECT * FROM stored_rides").fetchall()
    by_code = {}
    for d, p, v, q, t0, t1 in cycles:
        if q is not None:
            by_code.setdefault(q, []).append((d, p, v, _utc(t0), _utc(t1)))
    rides_by_vehicle = {}
    for r in rides:
        rides_by_vehicle.setdefault(r[1], []).append(r)
    want = {}
    for code, rows in by_code.items():
        rows.sort(key=lambda c: (_desc_nulls_first(c[3]), c[0], (c[1] is None, c[1] or "")))
        kept = rows[:N]
        d, p, v, t0, t1 = kept[0]
        if t0 is None:
            want[code] = ("unresolved_deployment", None, None)
            continue
        cands = []
        for r in rides_by_vehicle.get(v, []):
            s, e = _utc(r[2]), _utc(r[3])
            if s is None:
                continue
            if t1 is not None:
                ok = e is not None and t0 <= s <= t1 and t0 <= e <= t1
            else:
                ok = s >= t0
            if ok:
                cands.append(r)
        cands.sort(key=lambda r: ((0, 0) if r[9] is None else (1, -r[9]), r[0]))
        top = cands[:N]
        chrono = sorted(enumerate(top), key=lambda ir: (_utc(ir[1][2]), ir[0]))
        ride_items = [(_text(r[9]), round(r[8], 6) if r[8] is not None else None,
                       _iso(r[2]), _iso(r[3]), (r[4], r[5]), (r[6], r[7])) for _, r in chrono]
        k = len(ride_items)
        deps = None if k >= N else [(c[0], c[2], _iso(c[3])) for c in kept[1:N - k + 1]]
        want[code] = ("ok", ride_items or None, deps)
    got = {}
    for row in jobs.vehicle_report(spark, sf001).collect():
        ride_items = None if row.rides is None else [
            (i.revenue, None if i.ride_distance is None else round(float(i.ride_distance), 6),
             i.time_ride_start, i.time_ride_end,
             (i.start_point.latitude, i.start_point.longitude),
             (i.end_point.latitude, i.end_point.longitude)) for i in row.rides]
        deps = None if row.deployments is None else [
            (i.deployment_task_id, i.vehicle_id, i.time_deployment) for i in row.deployments]
        got[row.qr_code] = (row.status, ride_items, deps)
    assert set(got) == set(want)
    for code in want:
        assert got[code] == want[code], code
