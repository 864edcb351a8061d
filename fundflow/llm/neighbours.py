"""Approximate nearest neighbours by inner product, with one graph per shard.

Equal vectors are indexed once. The distinct vectors are dealt into shards of
bounded size, and each shard becomes one table row: its vectors and a
navigable small-world graph as flat arrays. A search goes through every shard,
and the shards' results are merged.

The largest inner product is not a distance, so each vector gets one more
component that makes all vectors of a shard equally long. Queries have 0
there, which leaves their inner products as they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fundflow.llm import graphs
from fundflow.llm.storage import read_table, stored

#: Distinct vectors per shard, and queries that search a shard in one task.
SHARD, QUERIES = 8192, 16384


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def distinct_vectors(vectors: DataFrame, ids: int) -> DataFrame:
    """``vector`` and its ``ids`` smallest ids in order, from ``vec_id`` and ``vector``."""
    order = W.partitionBy("vector").orderBy("vec_id")
    return (
        vectors.withColumn("n", F.row_number().over(order))
        .where(F.col("n") <= ids)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _index_shard(shard: pa.Table) -> pa.Table:
    vectors = _matrix(shard["vector"])
    order = np.lexsort(vectors.T[:4])
    order = order[np.random.default_rng(1).permutation(len(order))]
    vectors = vectors[order]
    lengths = (vectors**2).sum(axis=1)
    level = np.sqrt(np.maximum(lengths.max() - lengths, 0))
    points = np.concatenate([vectors, level[:, None]], axis=1)
    layers = graphs.build((points / np.sqrt(lengths.max())).astype(np.float32))
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "size": pa.array([len(vectors)], pa.int64()),
            "vectors": pa.array([vectors.tobytes()], pa.binary()),
            "level": pa.array([level.tobytes()], pa.binary()),
            "ids": pa.array([shard["ids"].combine_chunks().take(pa.array(order)).to_pylist()], pa.list_(pa.list_(pa.int64()))),
            "links": pa.array([[links.tobytes() for links in layers]], pa.list_(pa.binary())),
        }
    )


def build_index(vectors: DataFrame, ids: int) -> DataFrame:
    """One row per shard: vectors, ids and links as flat arrays. ``vectors`` has ``vec_id`` and ``vector``."""
    distinct = stored(distinct_vectors(vectors, ids))
    shards = max(1, -(-distinct.count() // SHARD))
    schema = "shard int, size bigint, vectors binary, level binary, ids array<array<bigint>>, links array<binary>"
    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    return stored(dealt.groupBy("shard").applyInArrow(_index_shard, schema))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = 128) -> DataFrame:
    """The ``k`` nearest vectors of each query by inner product.

    Both tables have ``vec_id`` and ``embedding``, an array of numbers of one
    length; other columns are ignored. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``. Equal scores are ranked by ``vec_id``. A vector
    is never its own neighbour. Vectors that are null, zero, or hold null or
    non-finite components take no part, as queries either. Rows that repeat an
    id count as one vector each. ``beam`` trades speed for recall.
    """
    # Adding 0 makes a negative zero positive, so that equal vectors are equal.
    clean = lambda df: df.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("vector")
    )
    index = build_index(clean(vectors), k + 1)
    asked = stored(clean(queries))
    parts = max(1, -(-asked.count() // QUERIES))

    def look_up(shard: pa.Table, asked: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not shard.num_rows or not asked.num_rows:
            return schema.empty_table()
        row = shard.slice(0, 1).to_pylist()[0]
        size = row["size"]
        stored_vectors = np.frombuffer(row["vectors"]).reshape(size, -1)
        points = np.concatenate([stored_vectors, np.frombuffer(row["level"])[:, None]], axis=1).astype(np.float32)
        layers = [np.frombuffer(b, np.int32).reshape(-1, graphs.NARROW if n else graphs.WIDE) for n, b in enumerate(row["links"])]
        wanted, query_ids = _matrix(asked["vector"]), asked["vec_id"].to_numpy()
        out = []
        found = graphs.search(points, layers, np.pad(wanted, ((0, 0), (0, 1))).astype(np.float32), min(beam, max(size, 1)))
        for query, vector, places in zip(query_ids, wanted, found):
            places = places[places >= 0]
            scores = (stored_vectors[places] * vector).sum(axis=1)
            rows = [(-s, i) for s, p in zip(scores, places) for i in row["ids"][p] if i != query]
            out += [(query, i, -s) for s, i in sorted(rows)[:k]]
        return pa.table(dict(zip(schema.names, zip(*out))), schema) if out else schema.empty_table()

    per_part = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    numbers = [row.shard for row in index.select("shard").collect()] or [0]
    per_shard = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn(
        "shard", F.explode(F.array(*[F.lit(n) for n in numbers]))
    )
    found = (
        per_part.groupBy("shard", "part")
        .cogroup(per_shard.groupBy("shard", "part"))
        .applyInArrow(look_up, "query_id bigint, vec_id bigint, score double")
    )
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all other embeddings for every embedding whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest(embeddings, embeddings.where(F.col("vec_id") % 20 == 0))
