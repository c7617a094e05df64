"""Run one job over a folder of tables and write its result.

    python -m lectern watch_next.recommend /data/talks /data/out/recommend
    python -m lectern serving.serve_talks_by_tag /data/talks /data/out/pages --format json

The job is named as ``<module>.<function>`` of ``lectern.plans``; the
source folder holds one ``<table>.parquet`` per input table.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark import SparkConf
from pyspark.sql import SparkSession

from lectern.session import local_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="lectern", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> in lectern.plans, e.g. watch_next.recommend")
    parser.add_argument("source_dir", help="folder with the input tables")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    parser.add_argument("--mode", default="errorifexists", help="save mode")
    parser.add_argument("--cores", default="*", help="local cores when no cluster master is configured")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"lectern.plans.{module_name}"), function_name)
    if SparkConf().contains("spark.master"):  # submitted to a cluster
        spark = SparkSession.builder.appName(f"lectern {args.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    else:
        spark = local_session(app=f"lectern {args.job}", cores=args.cores)
    job(spark, args.source_dir).write.mode(args.mode).format(args.format).save(args.output)


if __name__ == "__main__":
    main()
