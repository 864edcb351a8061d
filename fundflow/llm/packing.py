"""Pack tokenized documents into training sequences as a cutting-stock problem.

A document's tokens are cut into full sequences and a shorter last piece. How
to combine the last pieces is a cutting-stock problem on their lengths: a
pattern is a set of lengths that fits a sequence, and a linear program chooses
how often to use each pattern so that padding is least. Patterns are generated
as needed: the program's prices for the lengths make the best new pattern an
unbounded knapsack, solved by dynamic programming. The rounded patterns are
then given to the pieces by their rank among those of equal length.

Only the histogram of lengths, at most one count per length and group, comes
to the driver. Tokens stay on the executors.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundflow.llm.storage import read_table, stored
from fundflow.llm.tokenizing import byte_encoder

#: Follows every document.
END = 0
#: Last pieces are counted by their length in units of so many tokens, rounded up.
UNIT = 4
#: Pieces of equal length are ranked in so many groups, none of which gathers too many.
GROUPS = 64


def _priciest_fills(prices: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For every fill from 0 to ``size``, the highest total price of lengths with that sum, and the last length used."""
    best = np.full(size + 1, -np.inf)
    best[0] = 0
    last = np.zeros(size + 1, int)
    for fill in range(1, size + 1):
        totals = best[fill - 1 :: -1] + prices[1 : fill + 1]
        last[fill] = totals.argmax() + 1
        best[fill] = totals[last[fill] - 1]
    return best, last


def _first_patterns(counts: np.ndarray, size: int) -> list[list[int]]:
    """A pattern per length to start from: two lengths that fill a sequence, and what one of them has over, alone."""
    patterns = []
    for length in np.flatnonzero(counts):
        other = size - length
        pairs = 0 < other != length and counts[other]
        fewer = pairs and (counts[length], length) < (counts[other], other)
        patterns.append([length, other] if fewer else [length] * (size // length))
    return patterns


def first_fit(counts: np.ndarray, size: int) -> list[np.ndarray]:
    """Patterns for a few remaining pieces: each takes the longest length left that still fits, again and again."""
    left, patterns = counts.copy(), []
    while left.any():
        room, lengths = size, []
        while room > 0 and (fitting := np.flatnonzero(left[: room + 1])).size:
            lengths.append(int(fitting[-1]))
            left[lengths[-1]] -= 1
            room -= lengths[-1]
        patterns.append(np.array(lengths))
    return patterns


def cutting_patterns(
    counts: np.ndarray, size: int, gap: float = 0.001, rounds: int = 3000
) -> list[tuple[np.ndarray, int]]:
    """Patterns of lengths and how often to use each, so that every piece is placed once.

    ``counts[l]`` is the number of pieces of length ``l``, from 1 to ``size``.
    Column generation on the linear program for the fewest sequences: a
    revised simplex step brings in the pattern with the most to gain, until
    the bound that the prices give is within ``gap`` of the solution or after
    ``rounds`` steps. Uses are rounded down, and the few pieces left are
    packed by :func:`first_fit`.
    """
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return []
    row = np.full(size + 1, -1)
    row[lengths] = np.arange(len(lengths))
    need = counts[lengths].astype(float)
    columns = [np.array(p) for p in _first_patterns(counts, size)]
    counted = lambda pattern: np.bincount(row[pattern], minlength=len(lengths)).astype(float)
    inverse = np.diag([1 / np.count_nonzero(c == n) for c, n in zip(columns, lengths)])
    for k, (_, *others) in enumerate(columns):
        if others and others[0] != lengths[k]:
            inverse[row[others[0]], k] = -inverse[row[others[0]], row[others[0]]]
    # Sums of products by einsum: threads of a linear-algebra library can hang in a Spark driver.
    times_vector = lambda vector: np.einsum("ij,j->i", inverse, vector)
    uses = times_vector(need)
    for _ in range(rounds):
        prices = np.full(size + 1, -np.inf)
        prices[lengths] = inverse.sum(axis=0)
        best, last = _priciest_fills(prices, size)
        fill = int(best.argmax())
        # Prices divided by the best pattern's worth bound the optimum from below.
        if best[fill] <= 1 + gap:
            break
        new = []
        while fill > 0:
            new.append(last[fill])
            fill -= last[fill]
        direction = times_vector(counted(new))
        rising = direction > 1e-9
        steps = np.where(rising, uses / np.where(rising, direction, 1), np.inf)
        out = int(steps.argmin())
        uses = np.maximum(uses - steps[out] * direction, 0)
        uses[out] = steps[out]
        inverse[out] /= direction[out]
        direction[out] = 0
        inverse -= np.outer(direction, inverse[out])
        columns[out] = np.array(new)
    chosen, left = [], counts.copy()
    for pattern, times in zip(columns, np.floor(uses + 1e-6).astype(int)):
        has = np.bincount(pattern, minlength=size + 1)
        times = min(times, int((left[has > 0] // has[has > 0]).min()))
        if times > 0:
            chosen.append((pattern, times))
            left -= times * has
    return chosen + [(pattern, 1) for pattern in first_fit(left, size)]


def placements(counts: np.ndarray, size: int) -> pd.DataFrame:
    """Where the pieces of each length go, as ranges of their ranks.

    Each row gives the pieces of length ``tail`` with ranks ``low`` to
    ``high`` (exclusive) a pattern: ``each`` of them per sequence, from
    sequence ``first`` and place ``place`` in it on.
    """
    taken, sequence, rows = np.zeros(size + 1, np.int64), 0, []
    for pattern, times in cutting_patterns(counts, size):
        place = 0
        for length, each in zip(*np.unique(pattern, return_counts=True)):
            rows.append((length, taken[length], taken[length] + each * times, each, sequence, place))
            taken[length] += each * times
            place += each
        sequence += times
    return pd.DataFrame(rows, columns=["tail", "low", "high", "each", "first", "place"]).astype("int64")


def tokenized(documents: DataFrame, folder: str, size: int) -> DataFrame:
    """``doc_id``, ``doc_tokens`` and ``crcs``, the CRC-32 of the ids of each of the document's pieces."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = byte_encoder(folder, special=True)
        for batch in batches:
            tokens, crcs = [], []
            for text in batch.column("text"):
                ids = encoded(text.as_py() or "")
                data = memoryview(np.array([*ids, END], "<u4").tobytes())
                tokens.append(len(ids) + 1)
                crcs.append([zlib.crc32(data[i : i + 4 * size]) for i in range(0, len(data), 4 * size)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(tokens, pa.int64()), pa.array(crcs, pa.list_(pa.int64()))],
                names=["doc_id", "doc_tokens", "crcs"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, doc_tokens bigint, crcs array<bigint>")


def packed(documents: DataFrame, tokenizers: str, size: int = 1024) -> DataFrame:
    """Every piece of every document and its place in a sequence.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizers`` is the folder with the vocabulary, on every executor. A
    document is its text's ids and :data:`END`; a null or empty text is
    :data:`END` alone. Returns ``doc_id``, ``start``, ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset``. Sequences are filled from
    offset 0 without gaps. Repeated rows are packed once each.
    """
    spark = documents.sparkSession
    pieces = stored(tokenized(documents, tokenizers, size)).withColumns(
        {
            "full": F.floor(F.col("doc_tokens") / size),
            "tail": F.ceil(F.col("doc_tokens") % size / UNIT),
            "part": F.pmod(F.xxhash64("doc_id", "doc_tokens", "crcs"), F.lit(GROUPS)),
        }
    )
    # At most one row per length and group, and one per length and pattern.
    counts = pieces.groupBy("tail", "part").agg(F.count("*").alias("n"), F.sum("full").alias("full")).toPandas()
    counts = counts.astype("int64").sort_values(["tail", "part"])
    histogram = np.bincount(counts["tail"], weights=counts["n"], minlength=size // UNIT + 1).astype(np.int64)
    histogram[0] = 0
    places = placements(histogram, size // UNIT)
    n_patterns = int((places["first"] + (places["high"] - places["low"]) // places["each"]).max()) if len(places) else 0
    starts = counts[["tail", "part"]].assign(
        rank_from=counts.groupby("tail")["n"].cumsum() - counts["n"],
        full_from=counts["full"].cumsum() - counts["full"] + n_patterns,
    )
    bounded = lambda table: F.broadcast(
        spark.createDataFrame(table, T.StructType([T.StructField(c, T.LongType()) for c in table.columns]))
    )
    order = W.partitionBy("tail", "part").orderBy("doc_id", "doc_tokens", "crcs")
    ranked = (
        pieces.withColumn("nth", F.row_number().over(order) - 1)
        .withColumn("before", F.sum("full").over(order.rowsBetween(W.unboundedPreceding, 0)) - F.col("full"))
        .join(bounded(starts), ["tail", "part"])
        .withColumn("rank", F.col("rank_from") + F.col("nth"))
    )
    whole = ranked.select(
        "doc_id", "doc_tokens", (F.col("full_from") + F.col("before")).alias("first"),
        F.posexplode(F.slice("crcs", F.lit(1), F.col("full").cast("int"))).alias("k", "ids_crc32"),
    ).select(
        "doc_id",
        (F.col("k") * F.lit(size).cast("long")).alias("start"),
        F.lit(size).cast("long").alias("length"),
        "ids_crc32",
        "doc_tokens",
        (F.col("first") + F.col("k")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    nth = F.col("rank") - F.col("low")
    in_sequence = W.partitionBy("sequence_id").orderBy("place").rowsBetween(W.unboundedPreceding, 0)
    ends = (
        ranked.join(
            bounded(places.rename(columns={"tail": "of"})),
            (F.col("tail") == F.col("of")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")),
        )
        .select(
            "doc_id",
            (F.col("full") * size).alias("start"),
            (F.col("doc_tokens") % size).alias("length"),
            F.element_at("crcs", -1).alias("ids_crc32"),
            "doc_tokens",
            (F.col("first") + F.floor(nth / F.col("each"))).alias("sequence_id"),
            (F.col("place") + nth % F.col("each")).alias("place"),
        )
        .withColumn("offset", F.sum("length").over(in_sequence) - F.col("length"))
        .drop("place")
    )
    return whole.unionByName(ends)


def pack_documents_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of 1024 tokens; ``tokenizers`` defaults to ``TOKENIZER_DIR``."""
    return packed(read_table(spark, folder, "documents"), tokenizers or os.environ["TOKENIZER_DIR"])
