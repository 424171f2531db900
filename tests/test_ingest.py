"""CSV ingest: the dialect, bad files, first-wins, replays and streams.

All objects are small bodies made up for the test, including deliberately
broken files.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from curbside.plans import ingest, refresh
from curbside.session import fresh_dir
from curbside.sources.csv_records import read_objects, scan_prefix
from curbside.sources.snapshots import VERSION_PREFIX, append_if_absent, read_stored
from curbside.streaming import imports as st_imports

DEP_HEADER = "task_id,vehicle_id,time_task_created,time_task_resolved\n"


def objects(spark, items):
    return spark.createDataFrame(items, "object_name string, body string")


def test_quoting_and_nulls(spark):
    body = ('a,b,c\n'
            'k1,,x\n'
            'k2,"",x\n'
            'k3,"p ""q""",x\n'
            'k4,"two\nlines, and a comma",x\n'
            '\n'
            'k5,end,\n')
    rows = scan_prefix(objects(spark, [("rides/a.csv", body)]), "rides").orderBy("record_no").collect()
    fields = [r.fields for r in rows]
    assert [r.record_no for r in rows] == [1, 2, 3, 4, 5]
    assert fields[0] == ["k1", None, "x"]
    assert fields[1] == ["k2", "", "x"]
    assert fields[2] == ["k3", 'p "q"', "x"]
    assert fields[3] == ["k4", "two\nlines, and a comma", "x"]
    assert fields[4] == ["k5", "end", None]


def test_prefix_matching(spark):
    objs = objects(spark, [
        ("rides/a.csv", "h\nx\n"), ("rides/sub/b.txt", "h\ny\n"), ("rides_old/c.csv", "h\nz\n"),
        ("rides.csv", "h\nw\n"), ("rides/_SUCCESS", "h\nq\n"), ("rides/.a.csv.crc", "h\nq\n"),
        ("pickups/a.csv", "h\nq\n")])
    names = {r.object_name for r in scan_prefix(objs, "rides").collect()}
    assert names == {"rides/a.csv", "rides/sub/b.txt", "rides_old/c.csv", "rides.csv"}


def test_zones_give_one_instant(spark):
    body = DEP_HEADER + "\n".join([
        "t1,v,2026-05-30 20:51:07+02,2026-05-30T18:51:07Z",
        "t2,v,2026-05-30 18:51:07 UTC,2026-05-30 18:51:07",
        "t3,v,2026-05-30 18:51:07.000000+00:00,2026-05-30 20:51:07+02:00"]) + "\n"
    typed = ingest.scan_feed(objects(spark, [("deployments/a.csv", body)]), "deployments")
    rows = typed.collect()
    assert not any(r.bad for r in rows)
    instants = {r.time_task_created for r in rows} | {r.time_task_resolved for r in rows}
    assert len(instants) == 1


def test_header_is_ignored_binding_is_positional(spark):
    body = "time_task_resolved,time_task_created,vehicle_id,task_id\nt1,v1,2026-05-01 10:00:00,\n"
    row = ingest.scan_feed(objects(spark, [("deployments/a.csv", body)]), "deployments").first()
    assert (row.task_id, row.vehicle_id, row.time_task_resolved) == ("t1", "v1", None)


@pytest.mark.parametrize("line,reason", [
    (",v,2026-05-01 10:00:00,", "null_key"),
    ("t1,v,oops,", "bad_value"),
    ('t1,v,"",', "bad_value"),
    ("t1,v,2026-05-01", "field_count"),
    ("t1,v,2026-05-01 10:00:00,,extra", "field_count"),
    ("t1,v,2026-02-30 10:00:00,", "bad_value"),
    ('t1,"v1,2026-05-01 10:00:00,', "field_count"),
    ('t1,v,,"2026-05-01 10:00:00', "bad_value"),
])
def test_kinds_of_bad_record(spark, line, reason):
    body = DEP_HEADER + line + "\n"
    row = ingest.scan_feed(objects(spark, [("deployments/a.csv", body)]), "deployments").first()
    assert row.bad and row.reason == reason


def test_unclosed_quote_takes_the_rest_and_rejects_the_file(spark):
    header = "task_id,vehicle_id,qr_code,time_task_created,time_task_resolved\n"
    body = header + 't1,v,q,,\n\nt2,"say ""x"", y,\nt3,v,q,,\n'
    rows = scan_prefix(objects(spark, [("pickups/a.csv", body)]), "pickups").orderBy("record_no").collect()
    assert [r.fields for r in rows] == [["t1", "v", "q", None, None],
                                        ["t2", 'say "x", y,\nt3,v,q,,\n']]
    assert [r.unclosed for r in rows] == [False, True]
    assert ingest.rejected_object(objects(spark, [("pickups/a.csv", body)]), "pickups") == "pickups/a.csv"


def test_bad_number(spark):
    header = "ride_id,vehicle_id,s,e,a,b,c,d,amount\n"
    good = "r1,v,,,1e-3,2.5,-3,.5,\n"
    bad = 'r2,v,,,1,2,3,4,""\n'
    rows = {r.ride_id: r for r in ingest.scan_feed(
        objects(spark, [("rides/a.csv", header + good + bad)]), "rides").collect()}
    assert not rows["r1"].bad and rows["r1"].start_lat == 0.001 and rows["r1"].end_lng == 0.5
    assert rows["r2"].bad


def test_bad_file_in_the_middle(spark):
    objs = objects(spark, [
        ("deployments/a.csv", DEP_HEADER + "t1,v,2026-05-01 10:00:00,\n"),
        ("deployments/b.csv", DEP_HEADER + "t2,v,never,\n"),
        ("deployments/c.csv", DEP_HEADER + "t3,v,2026-05-01 10:00:00,\n"),
        ("deployments/d.csv", ""),
        ("deployments/0-empty.csv", ""),
        ("deployments/0-header.csv", DEP_HEADER)])
    status = {r.object_name: r.status for r in ingest.validate_files(objs).collect()
              if r.feed == "deployments"}
    assert status == {"deployments/0-empty.csv": "loaded", "deployments/0-header.csv": "loaded",
                      "deployments/a.csv": "loaded", "deployments/b.csv": "rejected",
                      "deployments/c.csv": "not_tried", "deployments/d.csv": "not_tried"}
    staged = [r.task_id for r in ingest.staged_rows(objs, "deployments").collect()]
    assert staged == ["t1"]
    assert ingest.rejected_object(objs, "deployments") == "deployments/b.csv"


def test_first_row_wins_within_and_across_files(spark):
    objs = objects(spark, [
        ("deployments/a.csv", DEP_HEADER + "t1,first,,\nt2,x,,\nt3,y,,\nt1,second,,\n"),
        ("deployments/b.csv", DEP_HEADER + "t2,later,,\n")])
    got = {r.task_id: r.vehicle_id for r in ingest.staged_rows(objs, "deployments").collect()}
    assert got == {"t1": "first", "t2": "x", "t3": "y"}


def test_import_twice_adds_nothing_and_never_updates(spark):
    table = f"{fresh_dir(spark, 'test-stored')}/deployments"
    first = objects(spark, [("deployments/a.csv", DEP_HEADER + "t1,v1,,\nt2,v2,,\n")])
    result = refresh.import_feed(spark, first, table, "deployments")
    assert result.appended.count() == 2
    again = refresh.import_feed(spark, first, table, "deployments")
    assert again.appended.count() == 0
    changed = objects(spark, [("deployments/b.csv",
                               DEP_HEADER + "t1,other,,2026-05-01 10:00:00\nt9,v9,,\n")])
    third = refresh.import_feed(spark, changed, table, "deployments")
    rows = {r.task_id: r for r in third.table.collect()}
    assert set(rows) == {"t1", "t2", "t9"}
    assert rows["t1"].vehicle_id == "v1" and rows["t1"].time_task_resolved is None


def test_read_objects_from_files(spark):
    root = tempfile.mkdtemp(prefix="bucket-")
    layout = {"rides/2026-06-01/a.csv": "h\nx,1\n", "rides_old/b.csv": "h\ny,2\n",
              "pickups/c.csv": "h\nz,3\n"}
    for name, body in layout.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as handle:
            handle.write(body)
    got = {r.object_name: r.body for r in read_objects(spark, root, "rides").collect()}
    assert got == {"rides/2026-06-01/a.csv": "h\nx,1\n", "rides_old/b.csv": "h\ny,2\n"}
    assert read_objects(spark, os.path.join(root, "missing")).count() == 0


def test_read_objects_finds_every_name(spark, tmp_path):
    """Relative roots, spaces, glob characters and folders Spark would skip."""
    names = ["rides/b c.csv", "rides/_late/x.csv", "rides/_late/.deep/y+z.csv", "rides/a%20b.csv",
             "rides/[1]{2}.csv", "rides/_k=1/w.csv", "rides-é.csv", "rides/n/_m/o/p.csv"]
    root = tmp_path / "my bucket [a]"
    for name in [*names, "pickups/c.csv"]:
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"h\n{name}\n", encoding="utf-8")
    absolute = {r.object_name: r.body for r in read_objects(spark, str(root), "rides").collect()}
    assert absolute == {name: f"h\n{name}\n" for name in names}
    assert read_objects(spark, f"file://{root}/").count() == len(names) + 1
    relative = os.path.relpath(root, os.getcwd())
    assert {r.object_name for r in read_objects(spark, relative, "rides").collect()} == set(names)


@pytest.mark.parametrize("committed", [False, True])
def test_a_stopped_first_write_is_repeated_whole(spark, tmp_path, committed):
    """The first append stops before any file, or after some were committed."""
    table = tmp_path / "deployments"
    rows = spark.createDataFrame([("t1", "v1"), ("t2", "v2")], "task_id string, vehicle_id string")
    stopped = table / f"{VERSION_PREFIX}000000000000001-stopped"
    stopped.mkdir(parents=True)
    if committed:
        rows.limit(1).coalesce(1).write.mode("append").parquet(str(stopped))
        (stopped / "_SUCCESS").unlink()
    assert read_stored(spark, str(table)) is None
    refresh.ensure_stored_table(spark, rows.limit(1), str(table))
    for _ in range(2):
        append_if_absent(spark, rows, str(table), "task_id")
    assert sorted(r.task_id for r in read_stored(spark, str(table)).collect()) == ["t1", "t2"]


def test_stream_import_equals_batch_and_survives_restart(spark):
    folder = tempfile.mkdtemp(prefix="objects-")
    rows = [("deployments/a.csv", dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc),
             DEP_HEADER + "t1,v1,,\nt2,v2,,\n"),
            ("deployments/b.csv", dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc),
             DEP_HEADER + "t3,v3,bad time,\n"),
            ("deployments/c.csv", dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc),
             DEP_HEADER + "t4,v4,,\n")]
    spark.createDataFrame(rows, st_imports.OBJECT_SCHEMA).write.parquet(f"{folder}/objects")
    root = fresh_dir(spark, "test-stream")
    table, checkpoint = f"{root}/deployments", f"{root}/_checkpoint"
    for _ in range(2):
        stream = st_imports.object_stream(spark, f"{folder}/objects", "*.parquet")
        st_imports.start_stream_import(spark, stream, table, "deployments",
                                       checkpoint).awaitTermination()
    got = sorted(r.task_id for r in read_stored(spark, table).collect())
    assert got == ["t1", "t2"]
    assert st_imports.rejected_file(spark, table) == "deployments/b.csv"


def test_bucket_objects_of_the_odd_tables(spark, odd):
    objs = spark.read.parquet(f"{odd}/bucket_objects.parquet")
    status = ingest.validate_files(objs)
    per_feed = {r.feed: r.n for r in status.where(F.col("status") == "rejected")
                .groupBy("feed").agg(F.count("*").alias("n")).collect()}
    assert all(n <= 1 for n in per_feed.values())


def _csv_field(value):
    """Write one field: NULL as nothing, others quoted when they need it."""
    if value is None:
        return ""
    if value == "" or any(c in value for c in ',"\n\r') or value.startswith('"'):
        return '"' + value.replace('"', '""') + '"'
    return value


def test_csv_records_round_trip_random_fields(spark):
    import random
    rng = random.Random(17)
    alphabet = ['a', 'b', 'Z', '0', ' ', ',', '"', '\n', 'é', '-', ':', '.']
    objects_, expected = [], {}
    for o in range(60):
        records = []
        for _ in range(rng.randrange(0, 8)):
            width = rng.randrange(1, 7)
            fields = []
            for _ in range(width):
                roll = rng.random()
                if roll < 0.15:
                    fields.append(None)
                elif roll < 0.25:
                    fields.append("")
                else:
                    fields.append("".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 9))))
            if width == 1 and fields[0] is None:
                fields[0] = "x"  # a lone empty field is a blank line, which is no record
            records.append(fields)
        ending = rng.choice(["\n", "\r\n"])
        body = "h1,h2" + ending + "".join(",".join(_csv_field(f) for f in rec) + ending
                                           for rec in records)
        name = f"rides/obj-{o:03d}.csv"
        objects_.append((name, body))
        expected[name] = records
    got = {}
    for r in scan_prefix(objects(spark, objects_), "rides").collect():
        got.setdefault(r.object_name, {})[r.record_no] = list(r.fields)
    for name, records in expected.items():
        rows = got.get(name, {})
        assert [rows[i] for i in sorted(rows)] == records, name


def test_import_run_log(spark):
    table = f"{fresh_dir(spark, 'test-runlog')}/deployments"
    objs = objects(spark, [
        ("deployments/a.csv", DEP_HEADER + "t1,v1,,\nt2,v2,,\n"),
        ("deployments/b.csv", DEP_HEADER + "t3,v3,never,\n"),
        ("deployments/c.csv", DEP_HEADER + "t4,v4,,\n")])
    first = refresh.import_feed(spark, objs, table, "deployments")
    refresh.import_feed(spark, objs, table, "deployments")
    runs = spark.read.schema(refresh.RUN_LOG_SCHEMA).parquet(first.log_path) \
        .orderBy("run_at", "rows_appended").collect()
    assert [(r.feed, r.objects_loaded, r.rejected_object) for r in runs] == \
        [("deployments", 1, "deployments/b.csv")] * 2
    assert sorted(r.rows_appended for r in runs) == [0, 2]
