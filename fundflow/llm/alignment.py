"""Align the tokens of two tokenizers and count which ids stand for the same text.

Both tokenizers cut the same bytes, so two tokens are linked where their byte
ranges overlap, and where both end a token, a group of linked tokens ends. The
first pass over the documents tokenizes them and lists each block's pairs of
linked ids. All distinct pairs then get consecutive numbers from a minimal
perfect hash function, so counts are dense vectors that add up in a tree. The
second pass aligns the stored ids again and looks its pairs up; the key kept
beside each count shows that a pair is really the one counted.

The numbered pairs go to every task. Their number is checked first: beyond
``PAIRS``, they are divided by ranges of first ids, one pass for each range.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm.perfect_hash import PerfectHash
from fundflow.llm.storage import read_table, stored
from fundflow.llm.tokenizing import Strings, byte_encoder, byte_tokens, piece_encoder, piece_tokens
from fundflow.llm.words import blocks

#: Bytes of text in a block.
BLOCK = 1 << 22
#: Pairs that tasks hold at a time, 13 bytes each.
PAIRS = 1 << 23
#: Counts in a segment of the dense vector, and segments that one task adds up.
SEGMENT, FAN_IN = 1 << 17, 32


@lru_cache(maxsize=1)
def vocabularies(folder: str) -> tuple[Strings, Strings]:
    return Strings(byte_tokens(folder)), Strings(piece_tokens(folder))


@dataclass
class Links:
    """The linked tokens of several documents, in order of where the links end.

    ``cut_a`` and ``cut_b`` say for every byte (from 1) whether a token ends
    after it, ``a`` and ``b`` number the tokens of each link, and ``starts``
    are the first links of the documents, with the number of all at the end.
    """

    cut_a: np.ndarray
    cut_b: np.ndarray
    a: np.ndarray
    b: np.ndarray
    starts: np.ndarray


def linked(ends_a: np.ndarray, ends_b: np.ndarray, document_ends: np.ndarray) -> Links:
    """Links from where the tokens of both kinds and the documents end, counted in bytes."""
    size = int(document_ends[-1]) + 1 if len(document_ends) else 1
    cut_a, cut_b = np.zeros(size, bool), np.zeros(size, bool)
    cut_a[ends_a], cut_b[ends_b] = True, True
    ends = np.flatnonzero(cut_a | cut_b)
    starts = np.searchsorted(ends, np.append(0, document_ends), "right")
    return Links(cut_a, cut_b, np.cumsum(cut_a)[ends - 1], np.cumsum(cut_b)[ends - 1], starts)


def _tokenize(folder: str):
    """Blocks of documents as ids, each followed by the block's pairs of linked ids and their numbers of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pieces, (of_a, of_b) = byte_encoder(folder), piece_encoder(folder), vocabularies(folder)
        for batch in blocks(batches, "text", BLOCK):
            ids_a, ids_b = [], []
            for text in batch["text"].to_pylist():
                a = np.array(encode(f" {text}") if text else [], np.uint16)
                b = np.array(pieces.encode(text, num_threads=1) if text else [], np.uint16)
                whole = f" {text}".encode() if text else b""
                same = of_a.joined(a)[0] == whole == of_b.joined(b)[0]
                ids_a.append(a if same else a[:0])
                ids_b.append(b if same else b[:0])
            a, b, links = _realigned(ids_a, ids_b, of_a, of_b)
            pairs = a[links.a].astype(np.int64) * len(of_b.lengths) + b[links.b]
            in_document = np.repeat(np.arange(len(ids_a)), np.diff(links.starts)) << 32 | pairs
            pairs, documents = np.unique(np.unique(in_document) & 0xFFFFFFFF, return_counts=True)
            packed = lambda some: pa.array([*[x.tobytes() for x in some], None], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([batch["doc_id"], pa.nulls(1, batch["doc_id"].type)]), packed(ids_a), packed(ids_b),
                    pa.array([None] * len(ids_a) + [pairs.astype(np.int32)], pa.list_(pa.int32())),
                    pa.array([None] * len(ids_a) + [documents.astype(np.int32)], pa.list_(pa.int32())),
                ],
                names=["doc_id", "a", "b", "pairs", "documents"],
            )

    return run


def _realigned(ids_a: list[np.ndarray], ids_b: list[np.ndarray], of_a: Strings, of_b: Strings) -> tuple[np.ndarray, np.ndarray, Links]:
    a, b = np.concatenate([*ids_a, np.zeros(0, np.uint16)]), np.concatenate([*ids_b, np.zeros(0, np.uint16)])
    ends_a, ends_b = np.cumsum(of_a.lengths[a]), np.cumsum(of_b.lengths[b])
    last = np.cumsum([len(x) for x in ids_a], dtype=np.int64)
    return a, b, linked(ends_a, ends_b, np.append(0, ends_a)[last])


def _dense(number: PerfectHash, size: int, low: int, high: int):
    """The counts of pairs from ``low`` to ``high`` as segments of a dense vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            pairs, documents = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("pairs", "documents"))
            inside = (pairs >= low) & (pairs < high)
            np.add.at(total, number(pairs[inside]), documents[inside])
        parts = [total[at : at + SEGMENT].tobytes() for at in range(0, size, SEGMENT)]
        task = np.full(len(parts), TaskContext.get().partitionId())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array(task), pa.array(parts, pa.binary())], names=["segment", "task", "counts"])

    return run


def _add(group: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(part, np.int64) for part in group["counts"].to_pylist())
    return pa.table({"segment": group["segment"][:1], "task": group["task"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


@dataclass
class Counted:
    """Pairs in the order of their numbers, in how many documents each is linked, and whether that is most for its first id."""

    number: PerfectHash
    pairs: np.ndarray
    documents: np.ndarray
    best: np.ndarray

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.pairs):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        at = self.number(pairs)
        known = self.pairs[at] == pairs
        return np.where(known, self.documents[at], 0), known & self.best[at]


def counted_pairs(listed: DataFrame, pairs: np.ndarray, second: int, low: int, high: int) -> Counted:
    """Count the given distinct pairs, which lie from ``low`` to ``high``, over all blocks."""
    number = PerfectHash(pairs)
    in_order = np.zeros(len(pairs), np.int32)
    in_order[number(pairs)] = pairs
    # Fewer tasks than blocks, so that dense vectors take no more room than the lists they come from.
    rows = listed.agg(F.sum(F.size("pairs"))).first()[0] or 0
    tasks = 1 + rows // max(len(pairs), 1)
    sums = listed.coalesce(tasks).mapInArrow(_dense(number, len(pairs), low, high), "segment bigint, task bigint, counts binary")
    while tasks > 1:
        tasks = -(-tasks // FAN_IN)
        sums = sums.withColumn("task", F.col("task") % tasks).groupBy("segment", "task").applyInArrow(_add, sums.schema)
    documents = np.frombuffer(b"".join(r.counts for r in sorted(sums.collect(), key=lambda r: r.segment)), np.int64)
    most = np.zeros(int(in_order.max(initial=0)) // second + 1, np.int64)
    np.maximum.at(most, in_order // second, documents)
    return Counted(number, in_order, documents, documents == most[in_order // second])


def _look_up(table, folder: str, report: bool):
    """Add the counts of the documents' links; with ``report``, also describe the groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_a, of_b = vocabularies(folder)
        for batch in (b.slice(at, 512) for b in batches for at in range(0, b.num_rows, 512)):
            ids_a, ids_b = ([np.frombuffer(x, np.uint16) for x in batch[c].to_pylist()] for c in ("a", "b"))
            a, b, links = _realigned(ids_a, ids_b, of_a, of_b)
            documents, best = table.value.look_up(a[links.a].astype(np.int64) * len(of_b.lengths) + b[links.b])
            per_text = lambda values: np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[links.starts])
            columns = {"doc_id": batch["doc_id"], "a": batch["a"], "b": batch["b"]}
            columns |= {"n_best": batch["n_best"].to_numpy() + per_text(best), "count_sum": batch["count_sum"].to_numpy() + per_text(documents)}
            if report:
                n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in (ids_a, ids_b))
                both = links.cut_a & links.cut_b
                columns |= {"n_a": n_a, "n_b": n_b, "n_groups": per_text(both[links.cut_a | links.cut_b]), "n_links": np.diff(links.starts)}
                columns["groups"] = _described(a, b, np.cumsum(n_a + n_b), links.cut_a, links.cut_b)
            yield pa.RecordBatch.from_pydict({k: v if isinstance(v, (pa.Array, list)) else pa.array(v) for k, v in columns.items()})

    return run


@lru_cache(maxsize=1)
def _decimals() -> Strings:
    """Every id four times, followed by a comma, a bar, a semicolon, and nothing."""
    return Strings([b"%d%s" % (i, end) for i in range(1 << 16) for end in (b",", b"|", b";", b"")])


def _described(a: np.ndarray, b: np.ndarray, last: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> list[str]:
    """Each document's groups as text, such as ``1,2|7;3|8``; ``last`` counts the tokens of both kinds up to each document's end."""
    both = cut_a & cut_b
    upto_a, upto_b, group = np.cumsum(cut_a), np.cumsum(cut_b), np.cumsum(both)
    ends_a, ends_b, ends = np.flatnonzero(cut_a), np.flatnonzero(cut_b), np.flatnonzero(both)
    out = np.zeros(len(a) + len(b), np.int64)
    # A group's first ids come after all second ids of earlier groups, its second ids after its own first ones.
    out[np.arange(len(a)) + np.append(0, upto_b[ends])[group[ends_a - 1]]] = a.astype(np.int64) * 4 + both[ends_a]
    out[np.arange(len(b)) + upto_a[ends][group[ends_b - 1]]] = b.astype(np.int64) * 4 + 2 * both[ends_b]
    filled = np.diff(last, prepend=0) > 0
    out[last[filled] - 1] += 1
    text, ends = _decimals().joined(out)
    stops = np.append(0, ends)[np.append(0, last)]
    return [text[start:stop].decode() for start, stop in zip(stops[:-1], stops[1:])]


def aligned(documents: DataFrame, tokenizers: str) -> DataFrame:
    """Every document's aligned tokens, with how common its links are in the corpus.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizers`` is the folder with both vocabularies, on every executor. The
    byte-level tokenizer (first ids) reads the text after a space, as the
    other one (second ids) puts it there itself. A text that is null or
    empty, or whose tokens of either kind do not spell it exactly, has no
    tokens. Returns ``doc_id``, the numbers ``n_a`` and ``n_b`` of tokens,
    ``n_groups`` and ``n_links``, ``n_best`` (links that no link of the same
    first id is more common than), ``count_sum`` (over the links, in how many
    documents the pair is linked) and ``groups`` as text. A repeated row is a
    document of its own.
    """
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()
    ids = f"doc_id {kind}, a binary, b binary"
    found = stored(documents.select("doc_id", "text").mapInArrow(_tokenize(tokenizers), f"{ids}, pairs array<int>, documents array<int>"))
    listed = found.where("pairs IS NOT NULL").select("pairs", "documents")
    second = len(piece_tokens(tokenizers))
    distinct = stored(listed.select(F.explode("pairs").alias("pair")).distinct())
    # At most one row per first id.
    sizes = sorted(distinct.groupBy(F.floor(F.col("pair") / second)).count().collect())
    bounds, inside = [0], 0
    for first, n in sizes:
        if inside + n > PAIRS:
            bounds, inside = [*bounds, first * second], 0
        inside += n
    bounds.append(1 << 31)
    rows = found.where("a IS NOT NULL").select("doc_id", "a", "b", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    sums = f"{ids}, n_best bigint, count_sum bigint"
    for low, high in zip(bounds[:-1], bounds[1:]):
        pairs = distinct.where((F.col("pair") >= low) & (F.col("pair") < high)).toArrow()["pair"].to_numpy().astype(np.int64)
        table = spark.sparkContext.broadcast(counted_pairs(listed, pairs, second, low, high))
        if high < bounds[-1]:
            rows = stored(rows.mapInArrow(_look_up(table, tokenizers, False), sums))
    report = f"{sums}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string"
    return rows.mapInArrow(_look_up(table, tokenizers, True), report).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"
    )


def align_tokenizers_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment figures of all documents, with a digest of their groups; ``tokenizers`` defaults to ``TOKENIZER_DIR``."""
    found = aligned(read_table(spark, folder, "documents"), tokenizers or os.environ["TOKENIZER_DIR"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
