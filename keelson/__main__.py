"""Run one job from the command line:

    python -m keelson task_report s3://bucket/tables --output s3://bucket/reports/2026-07-01
    python -m keelson table_sync /tables --set keys='["region", "id"]' --set dry_run=true
    spark-submit --py-files keelson.zip keelson/__main__.py task_report s3://bucket/tables

The job reads the named tables under the given folder. Jobs that write their
own table (merges, reports, quarantines, streams) do so under the session's
``spark.checkpoint.dir``; ``--output`` additionally writes the job's result to
a new Parquet folder (an existing folder is refused). ``--set`` gives a job's
own parameters, as JSON values or plain text.
"""

from __future__ import annotations

import argparse
import json
import sys

from keelson.jobs import JOBS
from keelson.session import build_session
from keelson.sources.sinks import write_table


def parameter(text: str) -> tuple[str, object]:
    """Name and value of ``name=value``."""
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"not of the form name=value: {text}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keelson", description="Run one keelson job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_root", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="new folder for the job's result")
    parser.add_argument("--set", dest="parameters", metavar="NAME=VALUE", type=parameter,
                        action="append", default=[], help="a parameter of the job")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"keelson-{args.job}")
    result = JOBS[args.job](spark, args.tables_root, **dict(args.parameters))
    if args.output:
        write_table(result, args.output)
    else:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
