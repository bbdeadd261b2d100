"""Run one job from the command line.

    python -m tidemark JOB DATA_DIR [--out FOLDER] [--show N]

JOB is the name of a function in one of the job modules
(``tidemark.plans.bronze_jobs``, ``silver_jobs``, ``gold_jobs``,
``check_jobs``), e.g. ``agg_daily_revenue`` or ``orders_silver_merge``.
The result is written as Parquet to ``--out`` and/or printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tidemark.plans import bronze_jobs, check_jobs, gold_jobs, silver_jobs

MODULES = (bronze_jobs, silver_jobs, gold_jobs, check_jobs)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
