"""End-to-end jobs.  Each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` holds the landed tables as ``<name>.parquet``.  Jobs that write
outputs put them in a new folder under the session's shared work folder
(``spark.checkpoint.dir``).
"""
