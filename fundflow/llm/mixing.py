"""Mix sources to target sizes by Pareto order sampling.

A mix takes some words from every source. A source's target is its share of
the whole mix by weight, but never more than ``most`` times the source. Each
document first gets the whole copies that its source's ratio of target to size
makes certain. The rest of the target is a sample without replacement: a
document is ranked by its random odds ``u / (1 - u)`` divided by its inclusion
odds ``p / (1 - p)``, where ``p`` is what remains of the ratio, and the lowest
ranks are taken until the target is filled.

Everything is DataFrame expressions. Ranks are first counted in narrow bins
per source, so only the documents of the one bin in which a source's target is
reached are ever sorted together, however large the source is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fundflow.llm.columns import uniform, words_of
from fundflow.llm.storage import read_table, stored, whole_row

#: Bins of ranks per source.
BINS = 1 << 14
#: How often a source's draw goes on after a document that did not fit.
FILLS = 3
#: Up to so many sources, tables with a row for each are sent to all tasks, which leaves a source's documents where they are.
FEW_SOURCES = 100_000


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row (``source``, ``source_size``) per source.

    Sources in the order of their names, null last, get the weights in turn.
    Together the targets are ``share`` times all sizes (``share`` may not
    exceed ``most``). A source that would get over ``most`` times its size
    stops there, and the others share the excess by weight.

    The others' level is the largest that any set of stopped sources implies,
    taken in the order in which sources stop. The table has one row per
    source, which a single task can order.
    """
    everything = W.partitionBy()
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        ((F.row_number().over(W.orderBy(F.col("source").isNull(), "source")) - 1) % len(weights) + 1).cast("int"),
    )
    stops = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = stops.rowsBetween(W.unboundedPreceding, -1)
    level = (F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(
        stops.rowsBetween(0, W.unboundedFollowing)
    )
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def _take_more(rows: DataFrame, few: bool) -> DataFrame:
    """Draw further documents of each source in rank order while they fit, passing over any larger than the room left.

    Bins of ranks are summed first, so only the documents of the bin in which
    the room ends are put in order.
    """
    per_source = F.broadcast if few else (lambda table: table)
    left = F.first("rest") - F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0))
    room = rows.groupBy(F.col("source").alias("of")).agg(left.alias("room"))
    fits = F.col("rank").isNotNull() & ~F.col("drawn") & (F.col("size") <= F.col("room"))
    open_rows = rows.join(per_source(room), F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("fits", fits)
    edges = (
        open_rows.where("fits")
        .groupBy("source", "bin")
        .agg(F.sum("size").alias("in_bin"), F.first("room").alias("room"))
        .withColumn("upto", F.sum("in_bin").over(W.partitionBy("source").orderBy("bin")))
        .where("upto > room")
        .groupBy(F.col("source").alias("of"))
        .agg(F.min(F.struct("bin", (F.col("upto") - F.col("in_bin")).alias("before"))).alias("edge"))
        .select("of", F.col("edge.bin").alias("edge"), F.col("edge.before").alias("before"))
    )
    placed = open_rows.join(per_source(edges), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    order = W.partitionBy("source").orderBy("rank", "doc_id", "text_hash", "size").rowsBetween(W.unboundedPreceding, 0)
    at_edge = F.col("fits") & F.coalesce(F.col("bin") == F.col("edge"), F.lit(False))
    below = F.col("fits") & (F.col("edge").isNull() | (F.col("bin") < F.col("edge")))
    return (
        placed.where(at_edge)
        .withColumn("drawn", F.sum("size").over(order) + F.col("before") <= F.col("room"))
        .unionByName(placed.where(~at_edge).withColumn("drawn", F.col("drawn") | below))
        .drop("room", "fits", "edge", "before")
    )


def mixed_sizes(
    documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 7
) -> DataFrame:
    """How many copies of each document the mix takes.

    ``documents`` has ``doc_id``, ``source`` and ``text``; other columns are
    ignored. Returns ``doc_id``, ``text_hash``, ``size`` in words (0 for null),
    ``source_size``, ``target``, ``copies`` and ``taken`` words, one row per
    document. The same rows and seed give the same mix. A null source is a
    source of its own. Rows that repeat a document are drawn separately but
    share its random number; documents without words get their certain copies
    only. An empty table gives an empty result.

    Documents are drawn in rank order. One that no longer fits into its
    source's target is passed over, and smaller ones after it are still drawn.
    In the end, the document that fits the remaining gap best closes it.
    """
    sized = stored(
        documents.select(
            "doc_id", "source", F.xxhash64("text").alias("text_hash"), F.size(words_of(F.col("text"))).cast("long").alias("size")
        )
    )
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = stored(
        source_targets(sums, weights, share, most)
        .withColumn("certain", F.floor(ratio))
        .withColumn("chance", ratio - F.col("certain"))
        .withColumn("rest", F.col("target") - F.col("certain") * F.col("source_size"))
        .withColumnRenamed("source", "of")
    )
    u = uniform("doc_id", "text_hash", seed=seed)
    odds = (u / (1 - u)) / (F.col("chance") / (1 - F.col("chance")))
    ranked = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("rank", F.when((F.col("chance") > 0) & (F.col("size") > 0), odds))
        .withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * BINS))
        .withColumn("drawn", F.lit(False))
    )
    drawn, few = ranked, targets.count() <= FEW_SOURCES
    for _ in range(FILLS):
        drawn = stored(_take_more(drawn, few))
    gaps = (
        drawn.groupBy(F.col("source").alias("of"))
        .agg((F.first("rest") - F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0))).alias("gap"))
    )
    key = F.struct("rank", "doc_id", "text_hash", "size")
    closing = (
        drawn.where("NOT drawn AND rank IS NOT NULL")
        .join(gaps, F.col("source").eqNullSafe(F.col("of")))
        .where(F.abs(F.col("size") - F.col("gap")) < F.abs("gap"))
        .groupBy("of")
        .agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")).alias("left"), key.alias("key"))).alias("best"))
        .select("of", F.col("best.key").alias("closes"))
    )
    extra = F.col("drawn") | F.coalesce(F.struct("rank", "doc_id", "text_hash", "size") == F.col("closes"), F.lit(False))
    copies = (F.col("certain") + F.when(extra, 1).otherwise(0)).cast("long")
    return drawn.join(closing, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "text_hash", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``documents``, with all its columns, as often as the mix takes it."""
    copies = mixed_sizes(documents, **options).where("copies > 0").groupBy(
        F.col("doc_id").alias("of"), F.col("text_hash").alias("with")
    ).agg(F.max("copies").alias("copies"))
    rows = whole_row(documents, "doc_id", "text").select("row", "doc_id", F.xxhash64("text").alias("text_hash"))
    return (
        rows.join(copies, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("with")))
        .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
        .select("row.*")
    )


def mix_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of 150 % of all sizes takes from every document."""
    return mixed_sizes(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )
