"""Run one job from the command line.

    python -m starmart <job> <raw_dir> [--show N] [--out PATH]
    spark-submit --py-files starmart.zip -m starmart refresh_warehouse /data/raw

The job name is any function of :mod:`starmart.jobs` that takes (spark, raw_dir); ``list``
prints them. The result is shown (``--show``, default 20 rows) or written as Parquet to
``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from starmart import jobs


def job_names() -> list[str]:
    """Functions of :mod:`starmart.jobs` whose first two parameters are (spark, raw_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "raw_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("raw_dir", nargs="?", help="folder of the raw exports")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.raw_dir:
        parser.error(f"unknown job {args.job!r} or missing raw_dir; try 'list'")
    spark = spark or SparkSession.builder.appName(f"starmart {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.raw_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
