"""Run one job from the command line.

    python -m ledgerpanel panel.build_panel /data/tables --show 20
    python -m ledgerpanel panel.build_panel /data/tables --sort ticker,-date --offset 100 --show 20
    python -m ledgerpanel standardize.standardize_income_statement /data/tables --output /data/out/is

The job is ``<plans module>.<function>``; its result is shown, or written as
Parquet to a new ``--output`` folder (an existing folder is never replaced).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from ledgerpanel.operators.cleaning import slice_rows, sort_order
from ledgerpanel.session import ensure_checkpoint_dir


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerpanel", description="Run one ledgerpanel job.")
    parser.add_argument("job", help="plans module and function, e.g. panel.build_panel")
    parser.add_argument("data_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output folder is given")
    parser.add_argument("--sort", help="columns to sort the printed rows by, with - before those that fall, e.g. --sort=-date,ticker")
    parser.add_argument("--offset", type=int, default=0, help="sorted rows to skip before printing")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    if not module_name:
        parser.error("job must be <module>.<function>")
    job = getattr(importlib.import_module(f"ledgerpanel.plans.{module_name}"), func_name)

    spark = SparkSession.builder.appName(f"ledgerpanel {args.job}").getOrCreate()
    ensure_checkpoint_dir(spark)
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
        return
    if args.sort:
        names = args.sort.split(",")
        order = sort_order([n.lstrip("-") for n in names], [not n.startswith("-") for n in names])
        result = slice_rows(result, order, args.offset, args.show)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
