"""Run one job over a folder of input tables from the command line.

    python -m tidemark gold_price_deviations /data/quotes --show 20
    python -m tidemark daily_refresh /data/quotes --output /data/reports/deviations
    python -m tidemark daily_refresh /data/today --lakehouse prod

The session is taken from ``spark-submit`` or created locally; the shared
folder for tables and checkpoints is ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tidemark import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", help="also write the result as Parquet to this folder")
    parser.add_argument("--lakehouse", help="carry on with the tables stored under this name (daily_refresh)")
    parser.add_argument("--create", action="store_true", help="allow a first run of --lakehouse, which finds no tables yet")
    args = parser.parse_args(argv)
    settings = {"lakehouse": args.lakehouse, "create": args.create} if args.lakehouse else {}
    if not settings.keys() <= inspect.signature(known[args.job]).parameters.keys():
        parser.error(f"{args.job} keeps no lakehouse")

    spark = SparkSession.builder.appName(f"tidemark-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = known[args.job](spark, args.folder, **settings)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
