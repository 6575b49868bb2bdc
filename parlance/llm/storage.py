"""Tables that a job writes for itself, to read an expensive result more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parlance.session import new_work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it as read from there.

    Cuts the lineage: a lost executor costs a re-read of these files, not the
    steps before them.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
