"""Command line: run one job over a folder of landed tables and write its result.

    python -m threadscope JOB TABLES_FOLDER OUTPUT_FOLDER [--format parquet]
        [--master local[8]] [--checkpoint-dir SHARED_FOLDER]
    python -m threadscope --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import listing_jobs, log_jobs, publish_jobs, state_jobs
from .session import build_session
from .streaming import jobs as stream_jobs

MODULES = (log_jobs, listing_jobs, publish_jobs, state_jobs, stream_jobs)


def available_jobs() -> dict:
    """Every public (spark, folder) job function of the job modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith(("_", "start_")):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="threadscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.tables and args.output):
        parser.error("TABLES_FOLDER and OUTPUT_FOLDER are required")
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, conf=conf)
    jobs[args.job](spark, args.tables).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
