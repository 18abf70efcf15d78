"""Jobs: each reads its input tables from a folder and returns a DataFrame.

Every job takes ``(spark, folder)`` where ``folder`` holds the landed and
mart tables as ``<name>.parquet``. Jobs that write also take their target
location, defaulting to a folder under the catalog's warehouse.
"""
