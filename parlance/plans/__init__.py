"""Jobs over a folder of project tables.

Each public job takes ``(spark, tables_dir)`` and returns the DataFrame it
computes; the ``tables_dir`` folder holds one Parquet dataset per table name.
"""
