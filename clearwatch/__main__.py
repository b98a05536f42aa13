"""Command line: run one job over a folder of stored tables.

    python -m clearwatch JOB DATA_DIR [--output PATH] [--show N]

Without ``--output`` the first rows are printed; with it the result is
written as Parquet. ``python -m clearwatch --list`` names every job.
Writing jobs need ``spark.checkpoint.dir`` set to a folder shared by the
cluster (for example with ``--conf`` in ``spark-submit``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clearwatch.jobs import alerts, annual, fires, gold, streams, warehouse

MODULES = [alerts, annual, fires, warehouse, gold, streams]


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clearwatch", description="Run a clearwatch job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job or missing DATA_DIR: {args.job}")
    from clearwatch.session import build_session

    spark = build_session(f"clearwatch-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
