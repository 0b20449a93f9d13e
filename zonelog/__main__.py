"""Run one job from the command line.

    python -m zonelog JOB DATA_DIR [--out DIR] [--show N] [--master URL]

DATA_DIR holds the stored tables (``<name>.parquet``). Jobs that write
reports or archives get ``--out`` as their output folder; other jobs write
their result there as Parquet when ``--out`` is given.
"""

from __future__ import annotations

import argparse
import inspect

from zonelog.plans import alias_jobs, dns_jobs, dump_jobs, graph_jobs, log_jobs, stream_jobs
from zonelog.session import build_session

MODULES = [dns_jobs, dump_jobs, alias_jobs, graph_jobs, log_jobs, stream_jobs]
OUTPUT_PARAMS = ("output_dir", "archive_dir")


def find_job(name: str):
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == mod.__name__:
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="zonelog", description=__doc__.split("\n")[0])
    p.add_argument("job")
    p.add_argument("data_dir")
    p.add_argument("--out")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--master")
    args = p.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(args.master)
    params = inspect.signature(job).parameters
    kwargs = {k: args.out for k in OUTPUT_PARAMS if k in params and args.out}
    df = job(spark, args.data_dir, **kwargs)
    if args.out and not kwargs:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
