"""Command line: run one named job over a folder of tables and write its result.

    python -m reelroute list
    python -m reelroute run market_structure --tables /data/tables --out /data/out/routes
    python -m reelroute run clean_films --files /data/exports --out /data/out/films --format own
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from reelroute.jobs import JOBS, OWN_FORMATS
from reelroute.session import local_session, new_folder, temporary_folders
from reelroute.sources.files import write_csv
from reelroute.sources.imports import import_files


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelroute")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding one <name>.parquet per table")
    source.add_argument("--files", help="folder holding a folder of raw CSV, text or JSON files per table")
    run.add_argument("--out", required=True, help="output folder (must not exist)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "own"], help="own: the job's own file format")
    run.add_argument("--cores", default=None, help="run locally on this many cores (* for all); default: the configured master")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.format == "own" and args.job not in OWN_FORMATS:
        parser.error(f"only these jobs have a format of their own: {', '.join(OWN_FORMATS)}")
    owned = SparkSession.getActiveSession() is None
    spark = local_session(args.cores)
    with temporary_folders(spark):
        tables = args.tables
        if args.files:
            tables = new_folder(spark, "tables")
            import_files(spark, args.files, tables)
        if args.format == "own":
            OWN_FORMATS[args.job](spark, tables, args.out)
        elif args.format == "csv":
            write_csv(JOBS[args.job](spark, tables), args.out)
        else:
            JOBS[args.job](spark, tables).write.parquet(args.out)
    if owned:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
