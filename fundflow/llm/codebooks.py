"""Compress vectors to a few bytes with a codebook for each of their parts.

Codebooks are learned by k-means on integers, so results are exact and equal on
every cluster. Most distances are never computed: each part keeps its closest
entries in order, with lower bounds on their distances and one more bound for
all other entries. When the entries move, bounds move with them, and only where
they leave a doubt are distances worked out again, as integers. How many
entries a part keeps follows from how many were in doubt the round before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm.storage import read_table, stored

#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Squared distances fit 64-bit integers for scaled components below this, in parts of up to 256 components.
LARGEST = 1 << 22
#: Bounds are widened by this share against rounding.
SLACK = 1e-6
#: Numbers in an array of differences; sets how many vectors are worked on at a time.
DIFFERENCES = 1 << 21
#: Entries that each part keeps at first, and the share of parts whose doubts those kept later are to cover.
KEEP, COVERED = 32, 0.95


@dataclass
class Bounds:
    """For n parts, their closest entries in order, and lower bounds on the distances to them.

    The last column of ``lower`` is the bound for all entries not kept.
    """

    near: np.ndarray
    lower: np.ndarray


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all parts (rows) to all entries (columns)."""
    if max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)) ** 2 * parts.shape[1] < 1 << 50:
        # Floating-point products are exact at this size, and far faster than those of integers.
        parts, entries = parts.astype(float), entries.astype(float)
    found = (parts**2).sum(axis=1)[:, None] - 2 * (parts @ entries.T) + (entries**2).sum(axis=1)
    return found.astype(np.int64)


def _rounded_down(distance: np.ndarray) -> np.ndarray:
    return np.maximum(distance * (1 - SLACK), 0).astype(np.float32)


def searched(parts: np.ndarray, entries: np.ndarray, keep: int) -> tuple[Bounds, np.ndarray]:
    """Bounds from the distances to all entries, and the least squared distances."""
    size = len(entries)
    # Distance and index in one number: equal distances rank by index.
    ranked = squared_distances(parts, entries) * size + np.arange(size)
    if keep < size:
        ranked.partition(keep, axis=1)
    kept, rest = np.sort(ranked[:, :keep], axis=1), ranked[:, keep : keep + 1] // size
    outer = np.sqrt(rest) if rest.shape[1] else np.full((len(parts), 1), np.inf)
    lower = np.concatenate([np.sqrt(kept // size), outer], axis=1)
    return Bounds((kept % size).astype(np.int32), _rounded_down(lower)), kept[:, 0] // size


def followed(parts: np.ndarray, entries: np.ndarray, old: Bounds, moved: np.ndarray, keep: int) -> tuple[Bounds, np.ndarray, np.ndarray]:
    """Bounds after each entry ``moved`` by so much, the least squared distances, and how many entries were in doubt."""
    near = old.near[:, :keep].copy()
    outer = old.lower[:, near.shape[1] :].min(axis=1, keepdims=True) - moved.max(initial=0)
    lower = np.concatenate([old.lower[:, : near.shape[1]] - moved[near], outer], axis=1)
    lower = _rounded_down(np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1])
    least = ((parts - entries[near[:, 0]]) ** 2).sum(axis=1)
    doubtful = np.maximum((lower <= (np.sqrt(least) * (1 + SLACK))[:, None]).sum(axis=1), 1)
    lower[:, 0] = np.where(doubtful == 1, _rounded_down(np.sqrt(least)), lower[:, 0])
    width = 2
    while width // 2 < near.shape[1]:
        some = np.flatnonzero((doubtful > width // 2) & (doubtful <= min(width, near.shape[1])))
        tried = near[some, :width].astype(np.int64)
        exact = ((parts[some, None] - entries[tried]) ** 2).sum(axis=2)
        order = np.lexsort((tried, exact))
        exact = np.take_along_axis(exact, order, axis=1)
        near[some, :width], least[some] = np.take_along_axis(tried, order, axis=1), exact[:, 0]
        lower[some, : tried.shape[1]] = _rounded_down(np.sqrt(exact))
        width *= 2
    lost = np.flatnonzero(doubtful > near.shape[1])
    if len(lost):
        found, least[lost] = searched(parts[lost], entries, near.shape[1])
        near[lost], lower[lost] = found.near, found.lower
    return Bounds(near, lower), least, doubtful


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _rows(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


def scaled(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as integers; all must have ``width`` components of moderate size."""
    if (column.value_lengths().to_numpy(zero_copy_only=False) != width).any():
        raise ValueError("vectors differ in length")
    whole = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    if np.abs(whole).max(initial=0) >= LARGEST:
        raise ValueError(f"a component is beyond {LARGEST // SCALE}")
    return whole.astype(np.int32).reshape(len(column), width)


def _sums(part: int, codes: np.ndarray, parts: np.ndarray, doubtful: np.ndarray, into: np.ndarray) -> None:
    """Add to every entry its parts' number and components, and to the j-th how many parts had j + 1 entries in doubt."""
    order = np.argsort(codes, kind="stable")
    found, first = np.unique(codes[order], return_index=True)
    into[part, found, 2:] += np.add.reduceat(parts[order], first, axis=0)
    into[part, :, 0] += np.bincount(codes, minlength=into.shape[1])
    into[part, :, 1] += np.bincount(np.minimum(doubtful, into.shape[1]) - 1, minlength=into.shape[1])


def _assign(codebooks: np.ndarray, moved: np.ndarray | None, kept: int, keep: int):
    """Find each part's nearest entry; ``moved`` is how far entries went since the last time, none the first time."""
    parts, size, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, size, width + 2), np.int64)
        step = max(1, DIFFERENCES // (max(keep, width) * width))
        for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
            n = batch.num_rows
            vectors = scaled(batch["embedding"], parts * width) if moved is None else _rows(batch["vector"], np.int32, parts * width)
            split = vectors.reshape(n, parts, width).astype(np.int64)
            near, lower = np.zeros((n, parts, keep), np.int32), np.zeros((n, parts, keep + 1), np.float32)
            error = np.zeros(n, np.int64)
            if moved is not None:
                old_near, old_lower = _rows(batch["near"], np.uint8, parts, kept), _rows(batch["lower"], np.float32, parts, kept + 1)
            for p in range(parts):
                if moved is None:
                    (found, least), doubtful = searched(split[:, p], codebooks[p], keep), np.full(n, keep)
                else:
                    old = Bounds(old_near[:, p].astype(np.int32), old_lower[:, p])
                    found, least, doubtful = followed(split[:, p], codebooks[p], old, moved[p], keep)
                near[:, p], lower[:, p] = found.near, found.lower
                error += least
                _sums(p, found.near[:, 0], split[:, p], doubtful, sums)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row"], _binary(vectors), _binary(near.astype(np.uint8)), _binary(lower), _binary(near[:, :, 0].astype(np.uint8)),
                    pa.array(error), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.list_(pa.int64())),
                ],
                names=NAMES,
            )
            row = batch["row"].type
        if sums[:, :, 0].any():
            n = parts * size
            yield pa.RecordBatch.from_arrays(
                [
                    pa.nulls(n, row), *[pa.nulls(n, pa.binary())] * 4, pa.nulls(n, pa.int64()),
                    pa.array(np.repeat(np.arange(parts, dtype=np.int32), size)), pa.array(np.tile(np.arange(size, dtype=np.int32), parts)),
                    pa.array(list(sums.reshape(n, -1)), pa.list_(pa.int64())),
                ],
                names=NAMES,
            )

    return run


NAMES = ["row", "vector", "near", "lower", "code", "error", "part", "entry", "sums"]


def _added_up(coded: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The tasks' sums per part position and entry, added up by Spark: one row for each entry comes to the driver."""
    parts, size, width = codebooks.shape
    sums = coded.where("part IS NOT NULL").groupBy("part", "entry").agg(*[F.sum(F.get("sums", F.lit(i))) for i in range(width + 2)])
    out = np.zeros((parts, size, width + 2), np.int64)
    for part, entry, *values in sums.collect():
        out[part, entry] = values
    return out


def compressed(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Every vector as one entry index for each of its parts, and the codebooks.

    ``vectors`` has ``vec_id`` and ``embedding``, of equal length and divisible
    into ``parts``; components count as ``floor(1024 * x)``. Vectors that are
    null or hold null or non-finite components are left out. Codebooks start
    as the vectors of the ``entries`` smallest ids (at most 256; null ids
    last, equal ids by vector) and are refined in ``rounds``. Nearest means the
    smallest squared distance, ties going to the lower index.

    The DataFrame has ``row`` (all columns but the vector), ``code`` (a byte
    for each part) and ``error`` (the sum of the squared distances). Repeated
    rows count each time. The codebooks are an integer array by part, entry
    and component; without vectors it has no entries.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    row = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != "embedding"]).alias("row")
    usable = vectors.where(F.coalesce(F.forall("embedding", number), F.lit(False))).select(row, "embedding")
    first = usable.orderBy(F.asc_nulls_last("row.vec_id"), "embedding").limit(entries).select("embedding").toArrow()["embedding"]
    state = f"row {usable.schema['row'].dataType.simpleString()}, vector binary, near binary, lower binary, code binary, error bigint"
    state += ", part int, entry int, sums array<bigint>"
    if not len(first):
        return usable.select("row", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    width = len(first[0])
    if width % parts:
        raise ValueError(f"{width} components cannot be cut into {parts} equal parts")
    start = scaled(first.combine_chunks(), width).reshape(-1, parts, width // parts)
    codebooks = np.ascontiguousarray(start.swapaxes(0, 1)).astype(np.int64)
    keep = kept = min(KEEP, codebooks.shape[1])
    moved = None
    for _ in range(rounds):
        usable = stored(usable.mapInArrow(_assign(codebooks, moved, kept, keep), state).drop("code", "error"))
        sums, kept = _added_up(usable, codebooks), keep
        n, doubts = sums[:, :, :1], sums[:, :, 1].sum(axis=0)
        new = np.where(n > 0, sums[:, :, 2:] // np.maximum(n, 1), codebooks)
        moved, codebooks = np.sqrt(((new - codebooks) ** 2).sum(axis=2)) * (1 + SLACK), new
        # Keep as many entries as would have settled most parts, but never more than before.
        keep = min(kept, 1 + int(np.searchsorted(np.cumsum(doubts), COVERED * doubts.sum())))
        usable = usable.where("part IS NULL")
    coded = usable.mapInArrow(_assign(codebooks, moved, kept, keep), state)
    return stored(coded.where("part IS NULL").select("row", "code", "error")), codebooks


def compress_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with each label's total error and a digest of the codebooks."""
    coded, codebooks = compressed(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    rows = coded.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error")
    totals = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return rows.join(totals, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
