"""Versioned table replacement through the catalog.

A new version of a table is written to its own folder; the catalog entry
is then pointed at it in one metastore operation, so readers of the table
name see either the old or the new contents, never a partial write.  Old
version folders are left in place for readers still using them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def replace_table_contents(df: DataFrame, table: str, base_dir: str) -> str:
    """Write ``df`` as a new version under ``base_dir`` and point ``table`` at it.

    Returns the new version's folder.  The table is created on first use.
    """
    spark: SparkSession = df.sparkSession
    version = f"{base_dir.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {_quote(table)} USING parquet LOCATION '{version}'")
    return version
