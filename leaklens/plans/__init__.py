"""Ready-made jobs: each reads a data folder and runs one analysis.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the stored
tables as ``<name>.parquet``, and returns a lazy DataFrame.
"""
