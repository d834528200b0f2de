"""Command-line runner for the ready-made jobs.

    python -m starmetrics list
    python -m starmetrics run customer_report --data /data/gold --out /data/out/customer_report --format parquet
    python -m starmetrics explain customer_report --data /data/gold

``run`` writes the job's result with executors (Parquet, CSV or the no-op sink
for timing); nothing is collected to the driver. Jobs that keep state need
``spark.checkpoint.dir`` to name a shared folder (``--checkpoint-dir`` sets it
when the cluster configuration does not).
"""

from __future__ import annotations

import argparse
import inspect
import sys
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmetrics.plans import analysis_jobs, dashboard_jobs, insight_jobs, learn_jobs, load_jobs, quality_jobs, repair_jobs, snapshot_jobs, timeline_jobs
from starmetrics.session import build_session

JOB_MODULES = [analysis_jobs, dashboard_jobs, quality_jobs, load_jobs, snapshot_jobs, learn_jobs, insight_jobs, repair_jobs, timeline_jobs]


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``<name>_job(spark, data_dir)`` function of the job modules, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.endswith("_job") and fn.__module__ == module.__name__:
                jobs[attr[: -len("_job")]] = fn
    return jobs


def describe(name: str) -> str:
    """First docstring line of the job, or of the operator of the same name behind it."""
    from starmetrics.operators import approx, comparison, explore, insights, learn, quality, reports, segments, timelines, trends

    fn = available_jobs()[name]
    for module in (trends, comparison, segments, reports, explore, quality, approx, learn, insights, timelines):
        op = getattr(module, name, None)
        if callable(op) and op.__doc__:
            return op.__doc__.strip().splitlines()[0]
    return fn.__doc__.strip().splitlines()[0] if fn.__doc__ else ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmetrics", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    for name in ("run", "explain"):
        cmd = sub.add_parser(name, help=f"{name} one job")
        cmd.add_argument("job")
        cmd.add_argument("--data", required=True, help="folder holding the tables as <name>.parquet")
        cmd.add_argument("--master", default=None)
        cmd.add_argument("--checkpoint-dir", default=None)
        if name == "run":
            cmd.add_argument("--out", default=None, help="output folder (not needed for --format noop)")
            cmd.add_argument("--format", default="parquet", choices=["parquet", "csv", "noop"])
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        width = max(len(n) for n in jobs)
        print("\n".join(f"{n:<{width}}  {describe(n)}" for n in sorted(jobs)))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'starmetrics list'")
    spark = build_session(args.master)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    df = jobs[args.job](spark, args.data)
    if args.command == "explain":
        df.explain("formatted")
        return 0
    start = time.perf_counter()
    writer = df.write.mode("overwrite")
    if args.format == "noop":
        writer.format("noop").save()
    elif args.out is None:
        parser.error("--out is required unless --format noop")
    elif args.format == "csv":
        writer.option("header", "true").option("ignoreLeadingWhiteSpace", "false").option(
            "ignoreTrailingWhiteSpace", "false"
        ).csv(args.out)
    else:
        writer.parquet(args.out)
    print(f"{args.job}: {time.perf_counter() - start:.3f} s", file=sys.stderr)
    return 0


if __name__ == "__main__":
    sys.exit(main())
