"""Run one job over a folder of tables and write its result as Parquet.

    python -m aqueduct aqueduct.plans.books:run_sales_by_title /data/tables /data/out/sales \
        [--master local[8]] [--shuffle-partitions 200] [--format parquet|csv]

The job is named as ``module:function``; every ``run_*`` function of ``aqueduct.plans`` and
``aqueduct.streaming.jobs`` takes a session and the tables folder.
"""

from __future__ import annotations

import argparse
import importlib

from aqueduct.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m aqueduct", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module:function, for example aqueduct.plans.air:run_profile")
    parser.add_argument("tables", help="folder holding one <table>.parquet per input table")
    parser.add_argument("output", help="folder to write the result to (replaced)")
    parser.add_argument("--master", default=None)
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(module_name), function_name)
    spark = build_session(args.master, app_name=function_name,
                          shuffle_partitions=args.shuffle_partitions)
    result = job(spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
