"""Jobs: compositions of operators over the landed tables of one folder.

Each job function takes ``(spark, root, ...)`` where ``root`` holds one Parquet file per
landed table, and returns a DataFrame; the ``run_*`` functions also write stage tables.
"""
