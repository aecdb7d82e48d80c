"""Run one job over a folder of feed tables.

    spark-submit --py-files dispensa.zip -m dispensa top_categories /data/feed --out /data/reports/top
    python -m dispensa monthly_trend /data/feed --show 20
    python -m dispensa scheduled_refresh /data/feed --set state=/data/published

The session comes from the environment (spark-submit or the local default); jobs
that publish write under its `spark.checkpoint.dir`.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from dispensa.plans import jobs


def job_names() -> list[str]:
    """Public jobs of `dispensa.plans.jobs` that take (spark, folder)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"] and name not in ("cleaned", "fact", "dimension", "feed"):
            names.append(name)
    return sorted(names)


def job_options(job: Callable, settings: list[str]) -> dict[str, str | int | float]:
    """Further arguments of a job from NAME=VALUE texts; numbers where the job's default is one."""
    known, options = inspect.signature(job).parameters, {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in list(known)[2:]:
            raise ValueError(f"{job.__name__} has no option {name!r}; it has {list(known)[2:]}")
        default = known[name].default
        options[name] = type(default)(value) if isinstance(default, (int, float)) else value
    return options


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dispensa", description="Run one dispensa job over a folder of feed tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding raw_*.parquet, export_files, outlets and atc_categories")
    parser.add_argument("--out", help="write the result here as Parquet (replacing what is there)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an option of the job, such as question=top_categories or state=/data/published")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    try:
        options = job_options(job, args.set)
    except ValueError as wrong:
        parser.error(str(wrong))

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"dispensa-{args.job}").getOrCreate()
    result = job(spark, args.folder, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
