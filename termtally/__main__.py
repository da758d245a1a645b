"""Command line: run one job over a data folder and save its result.

    python -m termtally JOB DATA_DIR OUTPUT [--format parquet|csv|json]

JOB is a job name such as ``most_popular_course`` (``--list`` shows them).
Settings such as ``spark.checkpoint.dir`` come from spark-submit or
``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import sys

from termtally.jobs import JOBS
from termtally.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="termtally", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(app_name=f"termtally-{args.job}")
    result = JOBS[args.job](spark, args.data_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
