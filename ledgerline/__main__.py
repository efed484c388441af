"""Run one job over a table folder and write its result.

    python -m ledgerline JOB TABLE_FOLDER OUTPUT_PATH [--format parquet|csv|json] [--partitions N]
    python -m ledgerline --list

The session comes from ``spark-submit`` (or a local one); the result is
written by the executors, never collected to the driver.
"""

from __future__ import annotations

import argparse
import sys

from .plans.catalog import JOBS
from .session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--partitions", type=int, default=None, help="spark.sql.shuffle.partitions")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.folder or not args.output:
        parser.error("give a known job, a table folder and an output path")
    spark = build_session(app_name=f"ledgerline-{args.job}", shuffle_partitions=args.partitions)
    result = JOBS[args.job](spark, args.folder)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
