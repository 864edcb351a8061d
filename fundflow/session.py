"""Spark settings the jobs are designed for, and a session builder for local use.

On a cluster, pass these settings to ``spark-submit`` (or merge them into the
cluster's defaults) rather than building a session here:

* adaptive execution re-plans each stage from measured sizes: it coalesces
  small shuffle partitions, broadcasts a join side once it is measured to
  be small, and splits a skewed partition of a sort-merge join (one account
  may hold a large share of all ledger rows);
* dates are computed in UTC so that day boundaries never move;
* Arrow moves data between the JVM and the few pandas steps in batches.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str = "local[*]", app: str = "fundflow", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED` settings, the UI off, and ``conf`` on top."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = {**RECOMMENDED, "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": str(shuffle_partitions)}
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_package(spark: SparkSession, folder: str) -> str:
    """Zip this package into ``folder`` and add it to every executor's Python path.

    Only steps on Arrow batches, such as the heavy-hitter sketch, run Python
    on executors; clusters that do not install
    the package on their nodes call this once per session. Returns the zip's path.
    """
    import os
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.join(folder, "fundflow-package")
    archive = shutil.make_archive(base, "zip", root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    spark.sparkContext.addPyFile(archive)
    return archive
