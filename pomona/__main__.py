"""Run one job from the command line and write its result as Parquet.

    python -m pomona pomona.plans.listing.folder_inventory_job /data/tables /out/inventory

The job is any function taking (spark, data_dir) and returning a DataFrame.
The session comes from the usual ``spark-submit`` settings; set
``spark.checkpoint.dir`` to a shared folder.
"""

import argparse
import importlib

from pyspark.sql import SparkSession


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m pomona")
    parser.add_argument("job", help="dotted path of a (spark, data_dir) -> DataFrame function")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("output", help="where to write the result as Parquet")
    args = parser.parse_args()
    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(module), name)
    spark = SparkSession.builder.getOrCreate()
    job(spark, args.data_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
