"""Run one job from the command line and write its result as Parquet.

    python -m kestrel text.word_count /data/tables /data/out/words --mode overwrite
    spark-submit --py-files kestrel.zip kestrel/__main__.py retail.purchase_ranking /data/tables /data/out/ranking

JOB names a function ``<module>.<function>`` of ``kestrel.plans`` taking
``(spark, tables_dir)``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m kestrel", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function in kestrel.plans, e.g. retail.invoice_totals")
    parser.add_argument("tables_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="folder for the result, written as Parquet")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    if not module_name:
        parser.error("JOB must look like module.function")
    job = getattr(importlib.import_module(f"kestrel.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"kestrel {args.job}").getOrCreate()
    job(spark, args.tables_dir).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
