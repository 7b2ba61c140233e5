"""Command line: run one or more table jobs from their config files.

    python -m tableload /configs/finhub/raw/gl_entries.json [more.json ...]

Each config runs in turn in one Spark session; one JSON line per config
reports its outcome (the error kind on failure).  The exit status is 1 when
any job failed.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from tableload.errors import LoadError
from tableload.plans.job import run_job
from tableload.session import apply_recommended


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tableload", description=__doc__.splitlines()[0])
    parser.add_argument("configs", nargs="+", help="job config files (JSON)")
    parser.add_argument("--initial-mark", help="mark to start from when the log is empty")
    parser.add_argument("--repair-skipped", action="store_true",
                        help="load unlogged deliveries at or below the mark")
    parser.add_argument("--keep-source-file", action="store_true",
                        help="keep the delivery name in the target (restart-safe)")
    args = parser.parse_args(argv)
    spark = apply_recommended(SparkSession.builder.appName("tableload")).getOrCreate()
    failed = False
    for path in args.configs:
        try:
            res = run_job(
                spark,
                path,
                initial_mark=args.initial_mark,
                repair_skipped=args.repair_skipped,
                keep_source_file=args.keep_source_file,
            )
            out = {"config": path, "status": "succeeded", **res.as_row()}
        except LoadError as exc:
            failed = True
            out = {"config": path, "status": "failed", "error": exc.kind, "message": str(exc)}
        print(json.dumps(out, default=str))
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
