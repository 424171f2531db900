"""Imports that remember objects, on made-up deployment files."""

from __future__ import annotations

import datetime as dt

import pytest

from curbside import jobs
from curbside.plans import ingest, ledger, refresh
from curbside.session import fresh_dir
from curbside.sources import snapshots
from curbside.sources.tables import FleetTables
from helpers import spark_rows

DAY = dt.datetime(2026, 6, 1)
HEADER = "task_id,vehicle_id,created,resolved\n"
FILES = [("deployments/a.csv", "t1,v1,,\nt2,v2,,\n"), ("deployments/b.csv", "t3,v3,,\nt4,v4,not a time,\n"),
         ("deployments/c.csv", "t2,other,,\nt5,v5,,\nt5,again,,\n"), ("deployments/d.csv", ""),
         ("deployments_old/e.csv", "t6,v6,,\n")]


def objects(spark, files, day=DAY):
    return spark.createDataFrame([(name, day, HEADER + body) for name, body in files],
                                 "object_name string, updated_at timestamp, body string")


@pytest.fixture
def table(spark):
    return f"{fresh_dir(spark, 'test-ledger')}/deployments"


def stored(spark, table):
    return {r.task_id: r.vehicle_id for r in snapshots.read_stored(spark, table).collect()}


def outcomes(spark, table):
    return {r.object_name: (r.outcome, r.bad_records, r.added)
            for r in ledger.object_outcomes(spark, table, "deployments").collect()}


def test_bad_file_is_set_aside_and_the_rest_loaded(spark, table):
    pending = objects(spark, FILES)
    first = ledger.import_objects(spark, pending, table, "deployments")
    assert first.rejected == "deployments/b.csv" and stored(spark, table) == {"t1": "v1", "t2": "v2"}
    ledger.import_objects(spark, pending, table, "deployments", past_bad_files=True)
    assert stored(spark, table) == {"t1": "v1", "t2": "v2", "t5": "v5", "t6": "v6"}
    assert outcomes(spark, table) == {
        "deployments/a.csv": ("loaded", 0, 2), "deployments/b.csv": ("set_aside", 1, 0),
        "deployments/c.csv": ("loaded", 0, 1), "deployments/d.csv": ("loaded", 0, 0),
        "deployments_old/e.csv": ("loaded", 0, 1)}
    aside = snapshots.read_stored(spark, f"{table}._set_aside").collect()
    assert [(r.object_name, r.body) for r in aside] == [("deployments/b.csv", HEADER + FILES[1][1])]


def test_settled_objects_are_not_read_again_unless_replaced(spark, table):
    ledger.import_objects(spark, objects(spark, FILES), table, "deployments", past_bad_files=True)
    again = ledger.import_objects(spark, objects(spark, FILES), table, "deployments", past_bad_files=True)
    assert again.decided.count() == again.origins.count() == 0
    mended = objects(spark, [("deployments/b.csv", "t3,v3,,\nt4,v4,,\n")], DAY + dt.timedelta(1))
    third = ledger.import_objects(spark, mended.union(objects(spark, FILES[:1])), table, "deployments")
    assert [r.object_name for r in third.decided.collect()] == ["deployments/b.csv"]
    assert sorted(r.key for r in third.origins.collect()) == ["t3", "t4"]


@pytest.mark.parametrize("stop_at", ["", "._objects"])
def test_stopped_run_is_repeated_without_adding_twice(spark, table, monkeypatch, stop_at):
    """The run ends before the rows are written, or after them but before the ledger is."""
    publish = snapshots.publish_snapshot

    def failing(rows, root, **options):
        if root == table + stop_at:
            raise OSError("stopped")
        return publish(rows, root, **options)

    monkeypatch.setattr(snapshots, "publish_snapshot", failing)
    with pytest.raises(OSError):
        ledger.import_objects(spark, objects(spark, FILES[2:]), table, "deployments")
    monkeypatch.undo()
    ledger.import_objects(spark, objects(spark, FILES[2:]), table, "deployments")
    assert stored(spark, table) == {"t2": "other", "t5": "v5", "t6": "v6"}
    assert sorted(r.key for r in ledger.origins(spark, table).collect()) == ["t2", "t5", "t6"]
    assert sum(added for _, _, added in outcomes(spark, table).values()) == 3


def test_prefix_and_origin_of_each_key(spark, table):
    run = ledger.import_objects(spark, objects(spark, FILES), table, "deployments", "deployments_")
    assert [(r.key, r.object_name, r.record_no) for r in run.origins.collect()] == [("t6", "deployments_old/e.csv", 1)]


def test_default_prefixes_store_what_the_imports_store(spark, sf0001):
    for feed, job in (("rides", jobs.import_rides), ("pickups", jobs.import_pickups)):
        path = f"{fresh_dir(spark, 'test-ledger')}/{feed}"
        jobs._stored_table_from_feed(spark, sf0001, path.rpartition("/")[0], feed)
        ledger.import_objects(spark, FleetTables(spark, sf0001).bucket_objects, path, feed)
        assert spark_rows(snapshots.read_stored(spark, path)) == spark_rows(job(spark, sf0001))


def test_jobs_keep_to_the_ledger_rules(spark, sf0001):
    """Set-aside files as if never delivered: what the good ones alone would add."""
    found = jobs.import_past_bad_files(spark, sf0001).collect()
    assert {r.outcome for r in found} == {"loaded", "set_aside"}
    assert all((r.outcome == "set_aside") == (r.bad_records > 0) and not (r.bad_records and r.added) for r in found)
    pending = FleetTables(spark, sf0001).bucket_objects
    good = pending.where(~pending.object_name.isin([r.object_name for r in found if r.bad_records]))
    for feed, make in (("rides", jobs.stored_rides), ("deployments", jobs.stored_deployments)):
        expected = ingest.new_rows(good, make(spark, sf0001), feed).count()
        assert sum(r.added for r in found if r.feed == feed) == expected > 0
    keys = jobs.import_configured_folders(spark, sf0001).collect()
    assert keys and all(r.object_name.startswith(r.feed + "/") for r in keys)


def test_rebuild_needs_stored_tables(spark, sf0001):
    with pytest.raises(FileNotFoundError, match="import them first"):
        refresh.rebuild_cycles(spark, fresh_dir(spark, "test-ledger"))
    imported = jobs.cycles_from_stored_tables(spark, sf0001).select("deployment_task_id").distinct()
    assert spark_rows(imported) == spark_rows(
        jobs.import_deployments(spark, sf0001).selectExpr("task_id as deployment_task_id"))
