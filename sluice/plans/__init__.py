"""The store's jobs.  Each ``*_job(spark, tables_dir)`` reads the named Parquet tables
from ``tables_dir`` and returns its result as a DataFrame; the functions they call
take DataFrames and can be reused on any source."""
