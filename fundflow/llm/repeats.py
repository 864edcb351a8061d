"""Remove passages that occur earlier, in the same document or in another.

A window is 20 consecutive words. Each window gets an anchor by recompression
(see :mod:`fundflow.llm.recompression`): equal windows have equal anchors, and
neighbouring windows mostly share one. Windows travel in groups, one row per
anchor and place with a 48-bit print per window, to the task that sees all
places of their anchor. There, windows of equal anchor and print are one
passage, and all but the earliest are repeats.

Repeats within a block of documents are found before anything is sent, so a
passage that very many documents share leaves a block once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundflow.llm.recompression import window_anchors
from fundflow.llm.storage import read_table, whole_row
from fundflow.llm.words import blocks, mixed, window_hashes, word_hashes

WIDTH = 20
#: Bytes of text in a block, and windows compared at a time.
BLOCK, TOGETHER = 1 << 23, 1 << 20
#: Bytes of a window's print.
PRINT = 6
PLACED = "anchor bigint, doc_id bigint, start bigint, count bigint, prints binary"


def _stretches(*same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where entries that are equal in all arrays begin, and how many follow each other."""
    n = len(same[0])
    first = np.ones(n, bool)
    if n:
        first[1:] = np.any([a[1:] != a[:-1] for a in same], axis=0)
    at = np.flatnonzero(first)
    return at, np.diff(np.append(at, n))


def _later(prints: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows have the print of a window with a smaller document or an earlier start."""
    order = np.argsort(prints)
    at, times = _stretches(prints[order])
    several = order[np.repeat(times > 1, times)]
    several = several[np.lexsort((start[several], doc[several], prints[several]))]
    at, times = _stretches(prints[several])
    first = np.repeat(several[at], times)
    later = np.zeros(len(prints), bool)
    later[several] = (doc[several] != doc[first]) | (start[several] != start[first])
    return later


def _rows(anchor, doc, start, count, prints) -> pa.RecordBatch:
    columns = [pa.array(x.astype(np.int64)) for x in (anchor, doc, start, count)]
    return pa.RecordBatch.from_arrays([*columns, prints], names=["anchor", "doc_id", "start", "count", "prints"])


def _repeats(doc: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Repeated windows as stretches of starts, without prints."""
    at, count = _stretches(doc, start - np.arange(len(start)))
    return _rows(mixed(doc[at].astype(np.uint64)), doc[at], start[at], count, pa.nulls(len(at), pa.binary()))


def _place_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the prints of windows that follow each other and share an anchor; repeats in a block without."""
    for batch in blocks(batches, "text", BLOCK):
        ids = batch.column("doc_id").to_numpy()
        words, offsets = word_hashes(batch.column("text"))
        text = np.repeat(np.arange(len(ids)), np.diff(offsets))
        start = np.arange(len(words)) - offsets[text]
        inside = np.flatnonzero((start <= np.diff(offsets)[text] - WIDTH))
        if not len(inside):
            continue
        prints, anchors = window_hashes(words, WIDTH)[inside], window_anchors(words, text, WIDTH)[inside]
        text, start = text[inside], start[inside]
        later = _later(prints, ids[text], start)
        if later.any():
            yield _repeats(ids[text[later]], start[later])
        prints, anchors, text, start = (x[~later] for x in (prints, anchors, text, start))
        at, count = _stretches(anchors, text, start - np.arange(len(start)))
        packed = np.ascontiguousarray(prints.view(np.uint8).reshape(-1, 8)[:, :PRINT])
        ends = np.append(at, len(prints)).astype(np.int32) * PRINT
        binary = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(packed)])
        yield _rows(anchors[at], ids[text[at]], start[at], count, binary)


def _compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """The repeats among all places of some anchors, and those already known."""
    known = table.filter(pc.is_null(table["prints"]))
    yield from known.select(["doc_id", "start", "count"]).to_batches()
    table = table.filter(pc.is_valid(table["prints"])).combine_chunks()
    if not table.num_rows:
        return
    anchor, doc, start, count = (table[c].to_numpy() for c in ("anchor", "doc_id", "start", "count"))
    data = np.frombuffer(b"".join(table["prints"].to_pylist()), np.uint8).reshape(-1, PRINT)
    prints = np.zeros((len(data), 8), np.uint8)
    prints[:, :PRINT] = data
    row = np.repeat(np.arange(len(count)), count)
    place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    later = _later(mixed(prints.view(np.uint64).ravel() + mixed(anchor.astype(np.uint64))[row]), doc[row], place)
    if later.any():
        yield _repeats(doc[row[later]], place[later]).select(["doc_id", "start", "count"])


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted rows, some anchors at a time; an anchor's rows are never divided."""
    waiting, windows = [], 0
    for batch in batches:
        waiting.append(batch)
        windows += pc.sum(batch.column("count")).as_py() or 0
        if windows < TOGETHER:
            continue
        table = pa.Table.from_batches(waiting)
        anchors = table["anchor"].to_numpy()
        whole = int(np.searchsorted(anchors, anchors[-1]))
        yield from _compare(table.slice(0, whole))
        waiting = table.slice(whole).to_batches()
        windows = pc.sum(table.slice(whole)["count"]).as_py() or 0
    if waiting:
        yield from _compare(pa.Table.from_batches(waiting))


def kept_text(text: str | None, repeats: list[dict] | None) -> tuple[str, int, int]:
    """The words that no repeated window covers, joined by spaces; the number of all words and of those removed."""
    words = (text or "").encode().split()
    if not repeats:
        return b" ".join(words).decode(), len(words), 0
    change = np.zeros(len(words) + 1, np.int64)
    for r in repeats:
        change[r["start"]] += 1
        change[r["start"] + r["count"] + WIDTH - 1] -= 1
    free = np.cumsum(change[:-1]) == 0
    return b" ".join([w for w, f in zip(words, free) if f]).decode(), len(words), int((~free).sum())


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text", BLOCK):
        found = [kept_text(t.as_py(), r.as_py()) for t, r in zip(batch.column("text"), batch.column("repeats"))]
        kept, words, removed = zip(*found)
        columns = [batch.column("row"), pa.array(kept, pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["row", "kept_text", "n_words", "n_removed"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """Every row of ``documents`` as ``row``, with its text less the repeated passages.

    A word goes if a window of 20 words that covers it also starts earlier: in
    a document with a smaller ``doc_id``, or before it in the same one. Windows
    are judged on the texts as given. ``kept_text`` has the other words, joined
    by single spaces; ``n_words`` and ``n_removed`` count words. Null texts
    have none. Rows that share an id count as one place, so none of them is a
    repeat of another; rows with a null id are neither searched nor changed.
    """
    placed = documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(_place_windows, PLACED)
    repeats = (
        placed.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_find_repeats, "doc_id bigint, start bigint, count bigint")
        .groupBy(F.col("doc_id").alias("of"))
        .agg(F.collect_list(F.struct("start", "count")).alias("repeats"))
    )
    rows = whole_row(documents, "doc_id", "text")
    schema = T.StructType(
        [
            rows.schema["row"],
            T.StructField("kept_text", T.StringType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
        ]
    )
    return rows.join(repeats, F.col("doc_id") == F.col("of"), "left").select("row", "text", "repeats").mapInArrow(_remove, schema)


def remove_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words and removed words of all documents, with a digest of the text that stays."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeats(documents).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
