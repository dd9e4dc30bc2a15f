"""Run one job over a data folder and save or show its result.

    python -m tripwash plans.green_clean:green_clean_batch /data/2029-12 --out /data/out/clean
    python -m tripwash plans.green_reports:top_routes /data/2029-12 --show 10

The job is named by its module under ``tripwash`` and its function, which
takes ``(spark, base_dir)`` and returns a DataFrame.  Under spark-submit the
session comes from the submit settings; ``--master`` is for local runs.
"""

from __future__ import annotations

import argparse
import importlib

from tripwash.session import build_session


def resolve(job: str):
    module_name, _, function = job.partition(":")
    if not function:
        raise SystemExit("name the job as <module>:<function>, e.g. plans.green_reports:top_routes")
    module = importlib.import_module(f"tripwash.{module_name}")
    return getattr(module, function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tripwash", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>:<function>, e.g. plans.green_clean:green_clean_batch")
    parser.add_argument("base_dir", help="folder holding the <table>.parquet datasets")
    parser.add_argument("--out", help="write the result here (parquet unless --csv)")
    parser.add_argument("--csv", action="store_true", help="write CSV with a header instead of parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    result = resolve(args.job)(spark, args.base_dir)
    if args.out:
        if args.csv:
            from tripwash.sources.files import write_csv
            write_csv(result, args.out)
        else:
            result.write.parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
