"""Group near-copies of documents with b-bit MinHash.

A document is the set of its distinct five-word shingles. Documents with equal
sets form a class, and only classes are compared. The smallest values of a
class's shingles under 128 hash functions give 32 band keys, and two low bits
of each value make up a signature of four numbers. Classes that share a band
key are candidates; the share of equal bit pairs, corrected for pairs that are
equal by chance, estimates their similarity; and the full sets confirm it.

A band key can be shared by very many classes. In up to three rounds, each is
compared with only two others of its band, which connects nearly all of a group
of copies; later rounds read only the bands that are not yet one group. What is
still apart is then compared with each other; that join tests the full sets
itself, so only links leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm.components import components
from fundflow.llm.storage import read_table, stored
from fundflow.llm.words import blocks, mixed, window_hashes, word_hashes

SHINGLE = 5
HASHES, BANDS = 128, 32
#: Bit pairs that agree by chance, and the low bits of 64-bit numbers' pairs.
CHANCE, LOW_BITS = 0.25, 0x5555555555555555
#: The estimate may fall this far below the limit: five standard errors.
SLACK = 0.23
#: Bits of ids that are flipped to choose whom to compare with, per round.
FLIPS = (0, 0x5A5A5A5A5A5A5A5A, 0x3C3C96963C3C9696)
#: Bytes of text that are hashed at a time.
BLOCK = 1 << 22
_RANDOM = mixed(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).astype(np.uint32)
_FLIP, _FACTOR = _RANDOM[:HASHES], _RANDOM[HASHES:] | np.uint32(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a column, A-Z counting as a-z.

    A text with one to four words has one shingle, all its words; one without
    words has none.
    """
    words, offsets = word_hashes(column, lower=True)
    shingles = window_hashes(words, SHINGLE)
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= SHINGLE:
            yield np.unique(shingles[start : end - SHINGLE + 1])
        else:
            yield window_hashes(words[start:end], end - start) + np.uint64(end - start) if end > start else words[:0]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each hash function."""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(low, ((short[at : at + 1024, None] ^ _FLIP) * _FACTOR).min(axis=0), out=low)
    return low


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band = np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    places = np.arange(HASHES // 4, dtype=np.uint64) * np.uint64(2)
    for batch in blocks(batches, "text", BLOCK):
        sizes, firsts, seconds, keys, signatures = [], [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            firsts.append(int(shingles.sum(dtype=np.uint64).astype(np.int64)))
            seconds.append(int(mixed(shingles).sum(dtype=np.uint64).astype(np.int64)))
            low = minima(shingles).astype(np.uint64)
            quads = window_hashes(low, HASHES // BANDS)[:: HASHES // BANDS]
            # A window's hash depends on its own values only, so equal quads give equal keys.
            keys.append(mixed(quads + band).astype(np.int64))
            signatures.append(((low & np.uint64(3)).reshape(4, -1) << places).sum(axis=1, dtype=np.uint64).astype(np.int64))
        longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, firsts, seconds)), pa.array(keys, longs), pa.array(signatures, longs)],
            names=["doc_id", "n_shingles", "key1", "key2", "bands", "signature"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text", BLOCK):
        found = pa.array([s.astype(np.int64) for s in shingle_sets(batch.column("text"))], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], names=["id", "shingles"])


def estimated_similarity(one: str, other: str) -> Column:
    """Similarity of two signature columns: equal bit pairs, less those equal by chance."""
    different = F.lit(0)
    for k in range(4):
        x = F.get(one, F.lit(k)).bitwiseXOR(F.get(other, F.lit(k)))
        different = different + F.bit_count(x.bitwiseOR(F.shiftright(x, 1)).bitwiseAND(F.lit(LOW_BITS)))
    return (1 - different / HASHES - CHANCE) / (1 - CHANCE)


def _similar(one: str, other: str, percent: int) -> Column:
    """Whether two columns of full sets are similar enough."""
    shared = F.size(F.array_intersect(one, other))
    return 100 * shared >= percent * (F.size(one) + F.size(other) - shared)


def _apart(banded: DataFrame) -> DataFrame:
    """The rows ``band``, ``id``, ``label`` of the bands that hold several labels."""
    split = banded.groupBy("band").agg(F.min("label").alias("first"), F.max("label").alias("last")).where("first != last")
    return stored(banded.join(split.select("band"), "band").select("band", "id", "label"))


def _with_two_others(apart: DataFrame, flip: int) -> DataFrame:
    """Pairs ``a``, ``b`` of every id with two of its band, if their labels, ``one`` and ``two``, differ.

    The two have the smallest and largest id after some bits are flipped, so
    other flips choose others, and most bands of a group choose the same.
    """
    flipped = F.col("id").bitwiseXOR(F.lit(flip))
    ends = apart.groupBy("band").agg(F.min(flipped).alias("low"), F.max(flipped).alias("high"))
    labels = apart.select(F.col("id").alias("other"), F.col("label").alias("of_other")).distinct()
    return (
        apart.join(ends, "band")
        .select("id", "label", F.explode(F.array(*[F.col(c).bitwiseXOR(F.lit(flip)) for c in ("low", "high")])).alias("other"))
        .distinct()
        .join(labels, "other")
        .where("label != of_other")
        .select(
            F.least("id", "other").alias("a"),
            F.greatest("id", "other").alias("b"),
            F.least("label", "of_other").alias("one"),
            F.greatest("label", "of_other").alias("two"),
        )
        .distinct()
    )


def _merged(rows: DataFrame, merge: DataFrame) -> DataFrame:
    """``rows`` with each ``label`` replaced by the smallest one that it is linked with."""
    joined = rows.join(merge.toDF("node", "smallest"), F.col("label") == F.col("node"), "left")
    return joined.withColumn("label", F.coalesce("smallest", "label")).select(*rows.columns)


def near_copies(documents: DataFrame, percent: int = 75) -> DataFrame:
    """The group of near-copies that each document belongs to.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Two
    documents are linked when the shingles they share are at least ``percent``
    per cent of those of either. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to, one row per row of
    ``documents``. Documents without words are linked with nothing. Rows that
    share an id are one document; a null id is linked with nothing.
    """
    least = percent / 100 - SLACK
    sketches = stored(
        documents.select("doc_id", "text").mapInArrow(
            _sketch, "doc_id bigint, n_shingles bigint, key1 bigint, key2 bigint, bands array<bigint>, signature array<bigint>"
        )
    )
    same = ["n_shingles", "key1", "key2"]
    classes = stored(
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
    )
    labels = classes.select("id", F.col("id").alias("label"))
    apart = _apart(classes.select("id", F.col("id").alias("label"), F.explode("bands").alias("band")))
    met = apart.select(F.col("id").alias("doc_id")).distinct()
    sets = stored(documents.select("doc_id", "text").join(met, "doc_id").mapInArrow(_sets, "id bigint, shingles array<bigint>"))
    merges = []
    for flip in FLIPS:
        found = stored(
            _with_two_others(apart, flip)
            .join(classes.select(F.col("id").alias("a"), F.col("signature").alias("of_a")), "a")
            .join(classes.select(F.col("id").alias("b"), F.col("signature").alias("of_b")), "b")
            .where(estimated_similarity("of_a", "of_b") >= least)
            .select("a", "b", "one", "two")
            .join(sets.toDF("a", "set_a"), "a")
            .join(sets.toDF("b", "set_b"), "b")
            .where(_similar("set_a", "set_b", percent))
            .select(F.col("one").alias("a"), F.col("two").alias("b"))
        )
        if found.isEmpty():
            break
        merges.append(components(found))
        apart = _apart(_merged(apart, merges[-1]))
    earlier = F.slice("bands", F.lit(1), F.array_position("bands", F.col("band")).cast("int") - 1)
    sketched = classes.select("id", "signature", "bands").join(sets, "id")
    rest = apart.join(sketched, "id").withColumn("earlier", earlier).drop("bands")
    other = rest.toDF(*[f"{c}_2" for c in rest.columns])
    more = stored(
        rest.join(
            other,
            (F.col("band") == F.col("band_2"))
            & (F.col("label") < F.col("label_2"))
            & (estimated_similarity("signature", "signature_2") >= least)
            # Two classes are compared in the first band that they share.
            & ~F.arrays_overlap("earlier", "earlier_2")
            & _similar("shingles", "shingles_2", percent),
        ).select(F.col("label").alias("a"), F.col("label_2").alias("b"))
    )
    for merge in [*merges, components(more)]:
        labels = _merged(labels, merge)
    of_class = classes.select(*same, "id").join(labels, "id").drop("id")
    return sketches.select("doc_id", *same).join(of_class, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "doc_id")).alias("component_id")
    )


def distinct_documents(documents: DataFrame, percent: int = 75) -> DataFrame:
    """One document of each group of near-copies, the one with the smallest id, with all its columns.

    Of rows that share an id one stays. Rows with a null id all stay.
    """
    kept = near_copies(documents, percent).where("doc_id = component_id").select("doc_id").distinct()
    return (
        documents.join(kept, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .unionByName(documents.where("doc_id IS NULL"))
    )


def group_near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups of all documents; the document with the smallest id of each is kept."""
    return near_copies(read_table(spark, folder, "documents")).withColumn("kept", F.col("doc_id") == F.col("component_id"))
