"""Run one query or job over a data folder: ``python -m tallyspark NAME DATA_DIR [--output PATH]``.

Also usable as the main file of ``spark-submit``. Without ``--output`` the first rows are shown;
with it, the result is written as Parquet to a path that must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tallyspark.plans import jobs, log_queries, maintenance, store_queries, stream_queries

MODULES = (log_queries, store_queries, jobs, maintenance, stream_queries)


def runnable() -> dict:
    """Every query and job that takes ``(spark, data_dir)``, by name."""
    found = {}
    for module in MODULES:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is not None and code.co_varnames[: code.co_argcount][:2] == ("spark", "data_dir"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = runnable()
    parser = argparse.ArgumentParser(prog="tallyspark", description=__doc__.splitlines()[0])
    parser.add_argument("name", choices=sorted(available), metavar="NAME", help="query or job to run")
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tallyspark-{args.name}").getOrCreate()
    result = available[args.name](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
