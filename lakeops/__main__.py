"""Command line: run one job over a folder of tables and save or show its result.

    python -m lakeops JOB TABLES_FOLDER [--out PATH] [--format parquet|csv] [--show N]
    python -m lakeops --list

Submit it with spark-submit on a cluster; the session comes from the environment.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _jobs() -> dict:
    from lakeops.plans import stream_jobs, table_jobs, warehouse_jobs

    found = {}
    for module in (warehouse_jobs, table_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "folder"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakeops", description="Run a lakeops job over a folder of tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"lakeops-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.folder)
    if args.out:
        writer = result.write.mode("error")
        if args.format == "csv":
            writer.option("header", True).option("escape", '"').csv(args.out)
        else:
            writer.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
