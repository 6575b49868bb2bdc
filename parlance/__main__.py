"""Run one job over a folder of tables and write its result.

    python -m parlance messages.message_dedup --tables /data/tables --out /data/out/dedup

The job is named as ``<plans module>.<function>``; every such function takes
``(spark, tables_dir)`` and returns a DataFrame, which is written as Parquet
(or any format Spark writes, with ``--format``).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from parlance.session import RECOMMENDED_CONF, build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="parlance", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<plans module>.<function>, e.g. messages.message_dedup")
    parser.add_argument("--tables", required=True, help="folder with one Parquet dataset per table")
    parser.add_argument("--out", required=True, help="output path")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    func = getattr(importlib.import_module(f"parlance.plans.{module_name}"), func_name)
    spark = _session(args.master)
    func(spark, args.tables).write.mode("overwrite").format(args.format).save(args.out)


def _session(master: str | None) -> SparkSession:
    """A session for the given master, or the one spark-submit configured."""
    if master:
        return build_session(master)
    builder = SparkSession.builder.appName("parlance")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


if __name__ == "__main__":
    main()
