"""Streams fed in many small micro-batches reach the batch results."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

import pytest

from curbside import jobs
from curbside.session import fresh_dir
from curbside.streaming import cycles as st_cycles
from curbside.sources.parts import PartedTables
from curbside.sources.tables import FleetTables


def _write_split(df, folder, parts):
    """Write ``df`` as ``parts`` files, one per hash slice of the file name,
    so rows of one file arrive together but files arrive out of order."""
    slice_no = F.pmod(F.xxhash64("file_name"), F.lit(parts))
    for i in range(parts):
        df.where(slice_no == i).coalesce(1).write.mode("append").parquet(folder)


def test_cycles_stream_in_many_batches_equals_full_rebuild(spark, sf0001):
    t = FleetTables(spark, sf0001)
    base = tempfile.mkdtemp(prefix="feeds-")
    _write_split(t.deployment_feed, f"{base}/deployments", 4)
    _write_split(t.pickup_feed, f"{base}/pickups", 4)
    root = fresh_dir(spark, "test-stream-cycles")
    checkpoint = f"{root}/_checkpoint"

    def run():
        dep = (spark.readStream.schema(st_cycles.DEPLOYMENT_STATE)
               .option("maxFilesPerTrigger", 1).parquet(f"{base}/deployments"))
        pick = (spark.readStream.schema(st_cycles.PICKUP_STATE)
                .option("maxFilesPerTrigger", 1).parquet(f"{base}/pickups"))
        query = st_cycles.start_stream_cycles(
            spark, st_cycles.tagged_feed_stream(dep, pick), root, checkpoint)
        query.awaitTermination()
        return query

    query = run()
    assert query.lastProgress is not None
    got = st_cycles.current_cycles(spark, root)
    want = jobs.deployment_cycles(spark, sf0001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    run()  # a restart finds nothing new and leaves the cycles as they are
    again = st_cycles.current_cycles(spark, root)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0


def _tagged(spark, deployments, pickups=()):
    """Rows of made-up tasks: (task, vehicle, resolved or created day of June, line)."""
    rows = [("deployments", t, v, None, None, f"2026-06-{d:02d}", "a", n) for t, v, d, n in deployments]
    rows += [("pickups", t, v, "C" + v, f"2026-06-{d:02d}", None, "a", n) for t, v, d, n in pickups]
    return spark.createDataFrame(rows, "feed string, task_id string, vehicle_id string, qr_code string, created string, "
                                       "resolved string, file_name string, line_no long").selectExpr(
        "feed", "task_id", "vehicle_id", "qr_code", "timestamp(created) time_task_created",
        "timestamp(resolved) time_task_resolved", "file_name", "line_no")


def _pairs(spark, root):
    return sorted((r.deployment_task_id, r.vehicle_id, r.pickup_task_id) for r in st_cycles.current_cycles(spark, root).collect())


def test_a_batch_rewrites_only_the_parts_of_its_vehicles(spark, monkeypatch):
    root = fresh_dir(spark, "test-stream-parts")
    many = [(f"d{i}", f"v{i}", 1, i) for i in range(40)]
    st_cycles.cycles_micro_batch(spark, _tagged(spark, many), 0, root)
    first = PartedTables(spark, root).folders
    pickup = _tagged(spark, many[:5], [("p7", "v7", 2, 1)])  # five repeated keys and one new row
    publish = PartedTables.publish
    monkeypatch.setattr(PartedTables, "publish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):  # stopped after the parts, before the manifest
        st_cycles.cycles_micro_batch(spark, pickup, 1, root)
    assert PartedTables(spark, root).folders == first and ("d7", "v7", None) in _pairs(spark, root)
    monkeypatch.setattr(PartedTables, "publish", publish)
    for _ in range(2):  # replayed
        st_cycles.cycles_micro_batch(spark, pickup, 1, root)
    second = PartedTables(spark, root).folders
    assert sum(second["deployment_cycles"][p] != f for p, f in first["deployment_cycles"].items()) == 1
    assert second["deployments"] == first["deployments"] and len(second["pickups"]) == 1
    assert _pairs(spark, root) == sorted((t, v, "p7" if v == "v7" else None) for t, v, _, _ in many)
    st_cycles.cycles_micro_batch(spark, _tagged(spark, many), 2, root)  # nothing new
    assert PartedTables(spark, root).folders == second


def test_an_earlier_row_moves_a_task_to_another_vehicle(spark):
    root = fresh_dir(spark, "test-stream-parts")
    st_cycles.cycles_micro_batch(spark, _tagged(spark, [("d", "old", 1, 5)]), 0, root)
    st_cycles.cycles_micro_batch(spark, _tagged(spark, [("d", "new", 1, 2)]), 1, root)
    assert _pairs(spark, root) == [("d", "new", None)]
