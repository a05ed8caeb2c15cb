"""Run a named job from the command line.

    python -m tillroll kpis /data/retail
    python -m tillroll rfm_scores /data/retail --out /data/out/rfm_scores
    python -m tillroll --list

With ``--out`` the result is written as Parquet (replacing an earlier
result); otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll import jobs
from tillroll.session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description="Run a tillroll job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the submitter's")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        for name in sorted(registry):
            print(name)
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    spark = build_session(f"tillroll-{args.job}", args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
