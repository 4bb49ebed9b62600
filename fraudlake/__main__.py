"""Run one job from the command line.

    python -m fraudlake JOB FOLDER [--master local[8]] [--show 20] [--out PATH]

JOB is a function of ``fraudlake.plans.jobs`` (``python -m fraudlake --list``
names them); FOLDER holds the input tables.  The result is shown, or written
as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from fraudlake.plans import jobs
from fraudlake.session import build_session


def available() -> dict:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            out[name] = fn
    return out


def main() -> None:
    parser = argparse.ArgumentParser(prog="fraudlake")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    runnable = available()
    if args.list or not args.job:
        print("\n".join(sorted(runnable)))
        return
    if args.job not in runnable or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = build_session(args.master)
    result = runnable[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
