"""End-to-end queries and jobs.

Query functions take ``(spark, data_dir)``, where ``data_dir`` holds the raw tables as
``<name>.parquet``, and return a lazy DataFrame. Jobs take explicit input paths and a
warehouse root, and write tables.
"""
