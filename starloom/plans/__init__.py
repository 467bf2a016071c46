"""Jobs: each binds operators to a folder of stored tables and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds one Parquet
table per name (``order_lines.parquet``, ``completions.parquet``, ...).
"""
