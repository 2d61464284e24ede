"""Command line: run one job over a data folder of Parquet tables.

    python -m tollgate list
    python -m tollgate run vendor_market_share /data/warehouse [--output /data/out/share] [--master local[8]]
    python -m tollgate explain vendor_market_share /data/warehouse

Without ``--output`` the first rows are printed; with it the result is written as
Parquet (replacing that folder). ``explain`` prints the formatted physical plan:
the filters pushed into each scan, the columns read and every shuffle.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tollgate.plans import sequence_jobs, relational_reports, table_jobs, trip_reports

JOB_MODULES = (trip_reports, relational_reports, sequence_jobs, table_jobs)


def available_jobs() -> dict:
    """Public functions of the job modules that take (spark, data_dir)."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run ``list`` or ``run``; returns the exit status."""
    parser = argparse.ArgumentParser(prog="tollgate")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--output")
    run.add_argument("--master")
    explain = sub.add_parser("explain")
    explain.add_argument("job")
    explain.add_argument("data_dir")
    explain.add_argument("--master")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            print(name)
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m tollgate list'", file=sys.stderr)
        return 2
    from tollgate.session import build_session

    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.command == "explain":
        result.explain("formatted")
        return 0
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
