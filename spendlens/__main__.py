"""Run one spendlens job from the command line.

    python -m spendlens list
    python -m spendlens monthly_department_spend /data/spend --show 20
    python -m spendlens top_spenders_by_benefit /data/spend --out /data/out/top --format csv
"""

from __future__ import annotations

import argparse
import inspect
import sys

from spendlens import jobs
from spendlens.session import build_session
from spendlens.sources.files import write_csv


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spendlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables as Parquet")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir: {args.job}")
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out and args.format == "csv":
        print(f"{write_csv(result, args.out)} rows written to {args.out}")
    elif args.out:
        result.write.mode("overwrite").parquet(args.out)
        print(f"written to {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
