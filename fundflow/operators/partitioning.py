"""Partitioning helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def pin(df: DataFrame) -> DataFrame:
    """Compute a small frame once and reuse it for the rest of the job.

    Meant for results bounded by the calendar or the number of series (daily
    features, model inputs) that several later steps read. With a checkpoint
    folder configured on the session (``spark.checkpoint.dir``, a shared
    folder on a cluster), the frame is checkpointed eagerly: written there
    and read back with its lineage cut, so a lost executor costs nothing.
    Without one, it is persisted and recomputed from lineage if lost.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
    if sc.getCheckpointDir() is not None:
        return df.checkpoint(eager=True)
    return df.persist()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new path for files that the driver and all executors share, under ``spark.checkpoint.dir``.

    Only a session in local mode may leave that setting out.
    """
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not shared and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{(shared or tempfile.mkdtemp(prefix='fundflow-')).rstrip('/')}/{name}-{uuid.uuid4().hex}"
