"""Run one job from the command line.

    python -m vacancyscope skill_stat_report /data/tables --show 50
    python -m vacancyscope load_all_runs /data/tables --output /data/out/snapshots
    python -m vacancyscope compute_stat_by_name /data/tables --set name=scheduleWordCount --run nightly

Run it with spark-submit or anywhere a Spark session can be created; the
session's own settings (master, checkpoint folder, shuffle partitions) apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from vacancyscope import workspace
from vacancyscope.plans import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vacancyscope", description="Run a vacancy analytics job.")
    parser.add_argument("job", choices=job_names(), help="job to run")
    parser.add_argument("tables_dir", help="folder holding vacancies, loads, search_pages and details")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="settings",
                        help="a parameter of the job, such as load_id=7; whole numbers are read as numbers")
    parser.add_argument("--store", help="folder for the tables that the job stores")
    parser.add_argument("--run", help="name of the run; runs of one name replace each other's tables and resume streams")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    settings = {name: int(value) if value.lstrip("-").isdigit() else value
                for name, _, value in (setting.partition("=") for setting in args.settings)}
    unknown = settings.keys() - (inspect.signature(job).parameters.keys() - {"spark", "tables_dir"})
    if unknown:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"vacancyscope-{args.job}").getOrCreate()
    for key, value in ((workspace.STORE_CONF, args.store), (workspace.RUN_CONF, args.run)):
        if value:
            spark.conf.set(key, value)
    result = job(spark, args.tables_dir, **settings)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
