"""End-to-end jobs over a folder of input tables.

Each public function takes ``(spark, tables_dir)``, reads the Parquet tables it
needs from that folder and returns the job's result as a DataFrame. The
parameters of a run (categories, periods, run dates) are keyword arguments
with the defaults the daily and backfill runs use.
"""
