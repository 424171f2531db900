"""Operators against brute-force versions on small tables with odd rows:
NULL keys and times, ties, equal instants and busy keys."""

from __future__ import annotations

import datetime as dt
import random
import struct

from pyspark.sql import functions as F

from curbside.functions.render import iso_utc_text, with_float_text
from curbside.operators.asof import next_later_time
from curbside.operators.interval import (DEFAULT_BUCKET_SECONDS, FANOUT, _bucket_range,
                                         bucketed_windows, events_in_windows)
from curbside.operators.numbering import bucketed_row_number

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _t(minutes):
    return None if minutes is None else BASE + dt.timedelta(minutes=minutes)


def _random_events(rng, n, keys):
    rows = []
    for i in range(n):
        key = rng.choice(keys)
        minute = None if rng.random() < 0.08 else rng.randrange(0, 3 * 24 * 60, 7)
        rows.append((f"e{i:04d}", key, _t(minute)))
    return rows


def test_next_later_time_matches_brute_force(spark):
    rng = random.Random(7)
    keys = ["hot"] * 6 + ["a", "b", "c", None]
    left = _random_events(rng, 300, keys)
    right = _random_events(rng, 200, keys)
    ldf = spark.createDataFrame(left, "id string, k string, t timestamp")
    rdf = spark.createDataFrame(right, "rid string, k string, rt timestamp")
    # One-hour buckets so answers often come from a later bucket.
    got = {r.id: r.nxt for r in next_later_time(ldf, rdf, "k", "t", "rt", "nxt", 3600).collect()}
    for lid, k, t in left:
        later = [rt for _, rk, rt in right
                 if k is not None and t is not None and rk == k and rt is not None and rt > t]
        want = min(later) if later else None
        assert got[lid] == (want.replace(tzinfo=None) if want else None), lid
    assert len(got) == len(left)


def test_events_in_windows_matches_brute_force(spark):
    rng = random.Random(11)
    keys = ["hot"] * 5 + ["a", "b", None]
    windows = []
    for i in range(80):
        start = None if rng.random() < 0.05 else rng.randrange(0, 4000, 5)
        end = None if rng.random() < 0.3 or start is None else start + rng.randrange(0, 900, 5)
        windows.append((f"w{i:03d}", rng.choice(keys), _t(start), _t(end)))
    events = []
    for i in range(300):
        s = None if rng.random() < 0.05 else rng.randrange(0, 4500, 5)
        e = None if rng.random() < 0.1 or s is None else s + rng.randrange(-30, 120, 5)
        events.append((f"r{i:03d}", rng.choice(keys), _t(s), _t(e)))
    wdf = spark.createDataFrame(windows, "wid string, k string, s timestamp, e timestamp")
    edf = spark.createDataFrame(events, "rid string, k string, es timestamp, ee timestamp")
    got = sorted((r.wid, r.rid) for r in
                 events_in_windows(wdf, edf, "k", "s", "e", "es", "ee", 60).collect())
    assert got == _pairs_inside(windows, events)


def _pairs_inside(windows, events):
    want = []
    for wid, wk, s, e in windows:
        for rid, ek, es, ee in events:
            if wk is None or ek != wk or s is None or es is None:
                continue
            if e is not None:
                inside = ee is not None and s <= es <= e and s <= ee <= e
            else:
                inside = es >= s
            if inside:
                want.append((wid, rid))
    return sorted(want)


def test_far_future_times_take_few_buckets(spark):
    """One ride and one pickup dated 9999 neither lose pairs nor multiply rows."""
    far = dt.datetime(9999, 12, 30, tzinfo=dt.timezone.utc)
    windows = [("open", "v", _t(0), None), ("far", "v", _t(10), far), ("short", "v", _t(0), _t(90)),
               ("backwards", "v", _t(90), _t(0)), ("after", "v", far, None)]
    events = [("early", "v", _t(5), _t(6)), ("late", "v", _t(60), _t(80)), ("far", "v", far, far),
              ("year", "v", _t(600_000), _t(600_030)), ("before", "v", _t(-9_000_000), _t(5))]
    wdf = spark.createDataFrame(windows, "wid string, k string, s timestamp, e timestamp")
    edf = spark.createDataFrame(events, "rid string, k string, es timestamp, ee timestamp")
    got = events_in_windows(wdf, edf, "k", "s", "e", "es", "ee")
    assert sorted((r.wid, r.rid) for r in got.collect()) == _pairs_inside(windows, events)
    width_us = DEFAULT_BUCKET_SECONDS * 1_000_000
    first, last = _bucket_range(edf, "es", width_us)
    per_window = bucketed_windows(wdf, "s", "e", first, last, width_us).groupBy("wid").count()
    assert all(r["count"] <= 5 * 2 * FANOUT for r in per_window.collect())


def test_windows_without_events(spark):
    wdf = spark.createDataFrame([("w", "v", _t(0), None)], "wid string, k string, s timestamp, e timestamp")
    edf = spark.createDataFrame([], "rid string, k string, es timestamp, ee timestamp")
    assert events_in_windows(wdf, edf, "k", "s", "e", "es", "ee").count() == 0


def test_bucketed_row_number_is_a_dense_order(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["hot", "hot", "x", None]), _t(None if rng.random() < 0.1
                                                     else rng.randrange(0, 10000)), f"id{i}")
            for i in range(400)]
    df = spark.createDataFrame(rows, "k string, t timestamp, id string")
    t = F.col("t")
    bucket = F.when(t.isNull(), F.lit(1 << 40)).otherwise(
        F.floor(F.unix_micros(t) / F.lit(3_600_000_000)))
    out = bucketed_row_number(df, "k", bucket, [t.asc_nulls_last(), F.col("id")]).collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r.k, []).append(r)
    for key, items in by_key.items():
        if key is None:
            assert all(r.seq is None for r in items)
            continue
        items.sort(key=lambda r: r.seq)
        assert [r.seq for r in items] == list(range(1, len(items) + 1))
        times = [r.t for r in items]
        dated = [x for x in times if x is not None]
        assert dated == sorted(dated)
        assert times[len(dated):] == [None] * (len(times) - len(dated))


def test_shortest_float_text_matches_python(spark):
    rng = random.Random(5)
    values = [0.0, -0.0, 1.0, 2.25, 0.1 + 0.2, 5e-4, 1e-5, 1e-4, 1e16, 1.5e16, 9999999999999998.0,
              1e15, 123456789.125, -7.5, 999.99, 20010.767342, 1.754528, 5e-324, 1.7976931348623157e308,
              111.17092928, 0.001, 100.0, 1e22, 12345678901234567890.0]
    for _ in range(400):
        values.append(struct.unpack("d", struct.pack("Q", rng.getrandbits(64)))[0])
        values.append(round(rng.uniform(-1000, 1000), rng.randrange(0, 8)))
    values = [v for v in values if v == v and abs(v) != float("inf")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = {r.i: r.s for r in with_float_text(df, {"s": "v"}).collect()}
    for i, v in enumerate(values):
        assert got[i] == repr(v), (v, got[i])


def test_float_text_keeps_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert with_float_text(df, {"s": "v"}).first().s is None


def test_iso_utc_text(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 5, 30, 16, 51, 7, tzinfo=dt.timezone.utc),),
         (dt.datetime(2026, 5, 30, 16, 51, 7, 120, tzinfo=dt.timezone.utc),),
         (None,)], "t timestamp")
    got = [r.s for r in df.select(iso_utc_text(F.col("t")).alias("s")).collect()]
    assert got == ["2026-05-30T16:51:07+00:00", "2026-05-30T16:51:07.000120+00:00", None]
