"""Runnable jobs: each reads its tables from a source folder and returns a DataFrame.

Every function here takes ``(spark, source_dir)``, reads the tables it
needs from ``source_dir`` (one ``<name>.parquet`` per table) and returns
the lazily planned result; nothing is collected to the driver.
"""
