"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected with, ``label``, from links ``a`` and ``b``.

    Each round gives every node the smallest label among its neighbours' and
    then that label's own label, so labels travel twice as far each time. Only
    the count of changes comes to the driver. No links, no rows.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("label")))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select("node", "label", F.least("label", "near").alias("lower"))
        of_label = labels.select(F.col("node").alias("at"), F.col("label").alias("further"))
        moved = stored(
            lower.join(of_label, F.col("lower") == F.col("at")).select("node", F.col("label").alias("old"), F.col("further").alias("label"))
        )
        labels = moved.select("node", "label")
        if moved.where("old != label").isEmpty():
            return labels
