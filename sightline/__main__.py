"""Command line: run one job and store or show its result.

    python -m sightline <job> --data-dir DIR [--start D] [--end D] [--run-date D]
                        [--out-dir DIR] [--output PATH] [--master URL]

``--output`` writes the result as Parquet, partitioned by ``submission_date`` when the
result has that column; without it the first rows are shown. ``python -m sightline
--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from sightline.jobs import accounts, activity, desktop, loads, mobile, reports, stateful, store
from sightline.streaming import jobs as streaming

MODULES = (loads, accounts, desktop, mobile, activity, reports, store, stateful, streaming)


def available_jobs() -> dict:
    """Public functions of the job modules that take ``(spark, data_dir)``."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m sightline", description="Run one sightline job.")
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("--list", action="store_true", help="print the available jobs")
    parser.add_argument("--data-dir", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("--start", type=_date)
    parser.add_argument("--end", type=_date)
    parser.add_argument("--run-date", type=_date)
    parser.add_argument("--out-dir", help="folder for the tables a storing job keeps (resumable)")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master; default from the environment")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see --list", file=sys.stderr)
        return 2
    if not args.data_dir:
        print("--data-dir is required", file=sys.stderr)
        return 2
    from sightline.session import build_session

    fn = jobs[args.job]
    accepted = inspect.signature(fn).parameters
    kwargs = {
        key: value
        for key, value in (("start", args.start), ("end", args.end), ("run_date", args.run_date), ("out_dir", args.out_dir))
        if value is not None and key in accepted
    }
    spark = build_session(args.master)
    result = fn(spark, args.data_dir, **kwargs)
    if args.output:
        writer = result.write.mode("overwrite")
        if "submission_date" in result.columns:
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy("submission_date")
        writer.parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
