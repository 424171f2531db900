"""The CSV scan, file validation and imports against a plain-Python version
of the same rules, over the pending objects of the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pandas as pd
import pytest

from curbside import jobs

TIME_RE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?"
                     r"(Z| UTC|[+-]\d{2}(?::\d{2})?)?$")
NUMBER_RE = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
FEEDS = {
    "rides": ("rides", ["s", "s", "t", "t", "d", "d", "d", "d", "d"]),
    "deployments": ("deployments", ["s", "s", "t", "t"]),
    "pickups": ("pickups", ["s", "s", "s", "t", "t"]),
}


def split_records(body: str) -> list[list[str | None]]:
    """A character-by-character CSV reader for the dialect."""
    records, fields, buf = [], [], []
    quoted = in_quotes = started = False
    i = 0
    while i < len(body):
        c = body[i]
        if in_quotes:
            if c == '"':
                if i + 1 < len(body) and body[i + 1] == '"':
                    buf.append('"')
                    i += 2
                    continue
                in_quotes = False
            else:
                buf.append(c)
            i += 1
            continue
        if c == '"' and not buf and not quoted:
            in_quotes = quoted = started = True
        elif c == ",":
            fields.append("".join(buf) if quoted or buf else None)
            buf, quoted, started = [], False, True
        elif c in "\r\n":
            if started or buf:
                fields.append("".join(buf) if quoted or buf else None)
                records.append(fields)
            fields, buf, quoted, started = [], [], False, False
        else:
            buf.append(c)
            started = True
        i += 1
    if started or buf:
        fields.append("".join(buf) if quoted or buf else None)
        records.append(fields)
    return records


def parse_time(text):
    m = TIME_RE.match(text)
    if not m:
        return "bad"
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s),
                            int((frac or ".0")[1:7].ljust(6, "0")))
    except ValueError:
        return "bad"
    if zone and zone not in ("Z", " UTC"):
        sign = 1 if zone[0] == "+" else -1
        hours, _, minutes = zone[1:].partition(":")
        value -= sign * dt.timedelta(hours=int(hours), minutes=int(minutes or 0))
    return value


def typed(fields, kinds):
    values, bad = [], False
    for idx, kind in enumerate(kinds):
        raw = fields[idx] if idx < len(fields) else None
        if raw is None or kind == "s":
            values.append(raw)
            continue
        value = parse_time(raw) if kind == "t" else (float(raw) if NUMBER_RE.match(raw) else "bad")
        if value == "bad":
            bad, value = True, None
        values.append(value)
    bad = bad or len(fields) != len(kinds) or fields[0] is None
    return values, bad


def visible(name, prefix):
    return name.startswith(prefix) and not re.match(r"^[_.]", name.rsplit("/", 1)[-1])


def expected_scan(objects, feed):
    prefix, kinds = FEEDS[feed]
    out = []
    for name, body in sorted(objects):
        if not visible(name, prefix):
            continue
        for no, fields in enumerate(split_records(body)[1:], start=1):
            values, bad = typed(fields, kinds)
            out.append((name, no, values, bad))
    return out


def haversine_km(a, b, c, d):
    if None in (a, b, c, d):
        return None
    p1, p2 = math.radians(a), math.radians(c)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2)
    return 2 * 3958.747716 * math.asin(min(1.0, math.sqrt(h))) * 1.609


def expected_import(objects, feed_rows, feed):
    scanned = expected_scan(objects, feed)
    bad_objects = sorted({name for name, _, _, bad in scanned if bad})
    first_bad = bad_objects[0] if bad_objects else None
    stored = {}
    for row in sorted(feed_rows, key=lambda r: (r[-2].encode(), r[-1])):
        stored.setdefault(row[0], row[:-2])
    for name, _, values, _ in scanned:
        if first_bad is not None and name >= first_bad:
            continue
        if values[0] not in stored:
            stored[values[0]] = tuple(values)
    return stored, first_bad


@pytest.fixture(scope="module")
def pending(sf001):
    objs = pd.read_parquet(os.path.join(sf001, "bucket_objects.parquet"))
    return list(zip(objs.object_name, objs.body))


def _ts(value):
    if value is None:
        return None
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


@pytest.mark.parametrize("feed", sorted(FEEDS))
def test_scan_matches(spark, sf001, pending, feed):
    job = {"rides": jobs.scan_rides_csv, "deployments": jobs.scan_deployments_csv,
           "pickups": jobs.scan_pickups_csv}[feed]
    got = {(r[0], r[1]): (tuple(_ts(v) if isinstance(v, dt.datetime) else v for v in r[2:-1]), r[-1])
           for r in job(spark, sf001).collect()}
    want = {(name, no): (tuple(values), bad) for name, no, values, bad in expected_scan(pending, feed)}
    assert got == want


@pytest.mark.parametrize("feed", sorted(FEEDS))
def test_validate_files_matches(spark, sf001, pending, feed):
    scanned = expected_scan(pending, feed)
    bad_names = sorted({n for n, _, _, bad in scanned if bad})
    status = {r.object_name: r.status for r in jobs.validate_files(spark, sf001).collect()
              if r.feed == feed}
    names = sorted(n for n, _ in pending if visible(n, FEEDS[feed][0]))
    assert sorted(status) == names
    for name in names:
        want = ("loaded" if not bad_names or name < bad_names[0]
                else "rejected" if name == bad_names[0] else "not_tried")
        assert status[name] == want, name


@pytest.mark.parametrize("feed,table", [("deployments", "deployment_feed"),
                                        ("pickups", "pickup_feed"), ("rides", "ride_feed")])
def test_import_matches(spark, sf001, pending, feed, table):
    frame = pd.read_parquet(os.path.join(sf001, f"{table}.parquet"))
    rows = [tuple(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else
                  (_ts(v) if isinstance(v, pd.Timestamp) else v) for v in rec)
            for rec in frame.itertuples(index=False)]
    want, _ = expected_import(pending, rows, feed)
    job = {"rides": jobs.import_rides, "deployments": jobs.import_deployments,
           "pickups": jobs.import_pickups}[feed]
    got = {}
    for r in job(spark, sf001).collect():
        values = [_ts(v) if isinstance(v, dt.datetime) else v for v in r]
        if feed == "rides":
            distance = values.pop(8)
            want_distance = haversine_km(*values[4:8])
            assert (distance is None) == (want_distance is None)
            if distance is not None:
                assert abs(distance - want_distance) < 1e-6
        got[values[0]] = tuple(values)
    assert set(got) == set(want)
    for key, values in want.items():
        assert got[key] == tuple(values), key


def test_bad_csv_records_match(spark, sf001, pending):
    want = {}
    for feed, (prefix, kinds) in FEEDS.items():
        for name, body in sorted(pending):
            if not visible(name, prefix):
                continue
            for no, fields in enumerate(split_records(body)[1:], start=1):
                _, bad = typed(fields, kinds)
                if not bad:
                    continue
                reason = ("field_count" if len(fields) != len(kinds)
                          else "null_key" if fields[0] is None else "bad_value")
                want[(feed, name, no)] = (reason, fields)
    got = {(r.feed, r.object_name, r.record_no): (r.reason, list(r.fields))
           for r in jobs.bad_csv_records(spark, sf001).collect()}
    assert got == want and want
