"""Run one job from the command line and write its result as Parquet.

    python -m tessera <job> <input folder> <output folder> [--master local[8]] [--location <folder>]

The input folder holds the job's tables as ``<table>.parquet``. ``python -m tessera list``
prints the job names. Jobs that keep tables replace or extend those in ``--location``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from tessera import jobs
from tessera.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters) in (["spark", "folder"], ["spark", "folder", "location"])
                  and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame))


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera")
    parser.add_argument("job")
    parser.add_argument("input", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--location", default=None, help="where a job that keeps tables finds and leaves them")
    args = parser.parse_args()
    if args.job == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:30} {doc[0] if doc else ''}")
        return
    if args.job not in job_names() or not args.input or not args.output:
        parser.error("give a job name (see 'list'), an input folder and an output folder")
    job = getattr(jobs, args.job)
    if args.location and "location" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no tables")
    kept = {"location": args.location} if args.location else {}
    spark = build_session(f"tessera-{args.job}", master=args.master)
    job(spark, args.input, **kept).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
