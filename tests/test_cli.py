"""The command line on a small bucket folder of made-up CSV files."""

from __future__ import annotations

import json
import os

from curbside.__main__ import main
from curbside.session import fresh_dir
from curbside.sources.snapshots import read_stored

HEADER = "task_id,vehicle_id,time_task_created,time_task_resolved\n"


def _write(root, name, body):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(body)


def test_import_command_stops_at_bad_file(spark, tmp_path, capsys):
    bucket = str(tmp_path / "bucket")
    _write(bucket, "deployments/2026-06-01/a.csv", HEADER + "t1,v1,2026-06-01 10:00:00,\n")
    _write(bucket, "deployments/2026-06-01/b.csv", HEADER + "t2,v2,later,\n")
    _write(bucket, "deployments/2026-06-01/_SUCCESS", "")
    stored = fresh_dir(spark, "test-cli")
    code = main(["import", "deployments", "--bucket", bucket, "--stored", stored])
    out = capsys.readouterr().out
    assert code == 1 and '"rejected": "deployments/2026-06-01/b.csv"' in out
    rows = read_stored(spark, f"{stored}/deployments").collect()
    assert [r.task_id for r in rows] == ["t1"]


def test_cycles_and_report_from_stored_tables(spark, tmp_path, capsys):
    bucket, stored = str(tmp_path / "bucket"), fresh_dir(spark, "test-cli")
    _write(bucket, "drops/a.csv", HEADER + "t1,v1,2026-06-01 09:00:00,2026-06-01 10:00:00\n")
    _write(bucket, "drops/b.csv", HEADER + "t2,v1,later,\n")
    _write(bucket, "pickups/a.csv", "task_id,vehicle_id,qr_code,time_task_created,time_task_resolved\n"
                                    "p1,v1,CODE1,2026-06-02 10:00:00,\n")
    _write(bucket, "rides/a.csv", "ride_id,vehicle_id,start,end,a,b,c,d,amount\n"
                                  "r1,v1,2026-06-01 11:00:00,2026-06-01 12:00:00,1,1,1,1,2.5\n")
    places = ["--bucket", bucket, "--stored", stored]
    assert main(["import", "deployments", "--prefix", "drops/", "--past-bad-files", *places]) == 0
    assert main(["import", "pickups", *places]) == main(["import", "rides", *places]) == 0
    assert main(["cycles", "--stored", stored]) == 0
    capsys.readouterr()
    assert main(["report", "CODE1", "code1", "--stored", stored]) == 0
    found = {row["qr_code"]: row for row in map(json.loads, capsys.readouterr().out.splitlines())}
    assert [ride["revenue"] for ride in found["CODE1"]["report"]["rides"]] == ["2.5"]
    assert found["code1"] == {"qr_code": "code1", "status": "not_found", "report": None}
