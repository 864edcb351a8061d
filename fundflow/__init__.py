"""fundflow: Spark-native analytics over a daily per-user fund ledger.

The library turns a money-market fund ledger (one row per user and day with
purchases, redemptions and balance), user profiles, the fund's daily yield and
interbank rates into reports, cleaned tables, feature frames and forecasts.

Every public function maps DataFrames to DataFrames and is planned by Spark's
optimizer; the ``*_job(spark, folder)`` functions in :mod:`fundflow.plans`
read the input tables from a folder of Parquet files and run one job.
"""

__version__ = "0.1.0"
