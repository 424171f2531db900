"""Command line: run the fleet jobs from ``spark-submit`` or ``python -m``.

    python -m curbside import rides --bucket s3a://fleet/bucket --stored s3a://fleet/stored
    python -m curbside nightly --bucket s3a://fleet/bucket --stored s3a://fleet/stored
    python -m curbside cycles --stored s3a://fleet/stored
    python -m curbside report F9WW9AX M9KK8BL --stored s3a://fleet/stored
    python -m curbside run vehicle_report --tables s3a://fleet/delivered --out s3a://fleet/out/report

``import`` reads the objects under the bucket folder that earlier imports haven't
settled and appends new keys of one feed to its stored table.  ``--prefix`` names
the feed's folder, and ``--past-bad-files`` sets bad files aside and goes on.
``nightly`` imports all feeds, publishes new cycles and the report; ``cycles``
only rebuilds the cycles from what is stored; ``report`` prints the reports of the
given codes as JSON; ``run`` writes any job of ``curbside.jobs`` as Parquet.
"""

from __future__ import annotations

import argparse
import json
import sys

from curbside import jobs
from curbside.plans import ingest, ledger, refresh
from curbside.plans.report import report_json
from curbside.session import build_session
from curbside.sources.csv_records import read_objects


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="curbside", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    imp = sub.add_parser("import", help="import one feed from the bucket folder")
    imp.add_argument("feed", choices=ingest.FEED_ORDER)
    imp.add_argument("--bucket", required=True)
    imp.add_argument("--stored", required=True)
    imp.add_argument("--prefix", help="name prefix of the feed's objects (default: the feed's name)")
    imp.add_argument("--past-bad-files", action="store_true", help="set bad files aside and load the rest")
    nightly = sub.add_parser("nightly", help="import all feeds, publish cycles and the report")
    nightly.add_argument("--bucket", required=True)
    nightly.add_argument("--stored", required=True)
    rebuild = sub.add_parser("cycles", help="rebuild the cycles from the stored tables")
    rebuild.add_argument("--stored", required=True)
    report = sub.add_parser("report", help="print the reports of a few codes")
    report.add_argument("codes", nargs="+")
    report.add_argument("--stored", required=True)
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "import":
        prefix = args.feed if args.prefix is None else args.prefix
        result = ledger.import_objects(spark, read_objects(spark, args.bucket, prefix),
                                       f"{args.stored.rstrip('/')}/{args.feed}", args.feed, prefix,
                                       args.past_bad_files)
        aside = result.decided.where(result.decided.outcome == ledger.SET_ASIDE).count()
        print(json.dumps({"feed": args.feed, "rejected": result.rejected, "set_aside": aside,
                          "appended": result.origins.count()}))
        return 1 if result.rejected else 0
    if args.command == "nightly":
        result = refresh.nightly_refresh(spark, read_objects(spark, args.bucket), args.stored)
        print(json.dumps({"rejected": result.rejected, "cycles": result.cycles_path}))
        return 1 if any(result.rejected.values()) else 0
    if args.command == "cycles":
        print(json.dumps({"cycles": refresh.rebuild_cycles(spark, args.stored).count()}))
        return 0
    if args.command == "report":
        for row in report_json(refresh.reports_from_stored(spark, args.stored, args.codes)).collect():
            print(json.dumps({"qr_code": row.qr_code, "status": row.status,
                              "report": row.document and json.loads(row.document)}))
        return 0
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job}")
    job(spark, args.tables).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
