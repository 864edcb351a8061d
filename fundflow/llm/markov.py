"""Score texts with a hidden Markov language model.

A hidden state emits a class of words, and the class emits the word by its
share of the class. A common word has a class of its own; other words share
one by their endings. The likelihood of a text is then its likelihood under
word frequencies alone, times what the sequence of classes gains through the
states.

Word counts cover every training text. A block of texts asks for the counts of
its distinct words only, and gets them back in one piece, so neither tokens
nor the vocabulary are ever joined row by row or sent to all tasks. Baum-Welch
counts are added up across partitions in a tree of groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm.columns import in_fold
from fundflow.llm.hidden_states import Model, expected_counts, log_likelihoods
from fundflow.llm.storage import read_table, stored
from fundflow.llm.words import blocks, mixed, word_hashes

#: Stands for the end of a text.
END = np.uint64(0x5851F42D4C957F2D)
#: Added to every word's count.
SMOOTHING = 0.1
#: Classes of common words and of endings, and the share of all tokens that makes a word common.
COMMON, ENDINGS, COMMON_SHARE = 8192, 4096, 1e-4
#: Bytes of text in a block.
BLOCK = 1 << 24
#: Rows of sums that one task adds up.
FAN_IN = 32


def _packed(*arrays: np.ndarray) -> list[pa.Array]:
    return [pa.array([a.tobytes()], pa.binary()) for a in arrays]


def _count_words(buckets: int):
    """Blocks of texts as places in the block's sorted distinct words, and those words with their training counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for n, batch in enumerate(blocks(batches, "text", BLOCK)):
            words, offsets, data, first, last = word_hashes(batch.column("text"), lower=True, spans=True)
            small = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
            ending = np.zeros(len(words), np.uint64)
            for k in range(3):
                # The word's own last three bytes, or fewer.
                ending = (ending << np.uint64(8)) + np.where(last - first > k, small[np.maximum(last - 1 - k, first)], np.uint64(0))
            tokens = np.insert(words, offsets[1:], END)
            ending = np.insert(mixed(ending) % np.uint64(ENDINGS), offsets[1:], 0).astype(np.uint16)
            offsets = offsets + np.arange(len(offsets))
            distinct, first, place = np.unique(tokens, return_index=True, return_inverse=True)
            trains = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            counts = np.bincount(place, np.repeat(trains, np.diff(offsets)), len(distinct)).astype(np.int64)
            bucket = ((distinct >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            names = ["block", "bucket", "doc_id", "held_out", "n_tokens", "words", "counts", "endings"]
            for b in np.unique(bucket):
                s = slice(*np.searchsorted(bucket, [b, b + 1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part + n]), pa.array([b]), pa.nulls(1, pa.int64()), pa.nulls(1, pa.bool_()), pa.nulls(1, pa.int64()),
                        *_packed(distinct[s], counts[s], ending[first][s]),
                    ],
                    names=names,
                )
            size, place = len(batch), place.astype(np.int32)
            texts = pa.array([place[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(size, part + n)), pa.nulls(size, pa.int64()), batch.column("doc_id"), batch.column("held_out"),
                    pa.array(np.diff(offsets)), texts, pa.nulls(size, pa.binary()), pa.nulls(size, pa.binary()),
                ],
                names=names,
            )

    return run


COUNTED = "block bigint, bucket bigint, doc_id bigint, held_out boolean, n_tokens bigint, words binary, counts binary, endings binary"


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _answer(trained: int):
    """For the words of one bucket: every block's counts and classes, and a row with the classes' totals."""

    def run(asked: pa.Table) -> pa.Table:
        sizes = np.array([len(b) // 8 for b in asked["words"].to_pylist()])
        words, place = np.unique(_joined(asked["words"], np.uint64), return_inverse=True)
        counts = np.zeros(len(words), np.int64)
        np.add.at(counts, place, _joined(asked["counts"], np.int64))
        endings = np.zeros(len(words), np.uint16)
        endings[place] = _joined(asked["endings"], np.uint16)
        common = counts >= max(COMMON_SHARE * trained, 2)
        classes = np.where(common, words % np.uint64(COMMON), COMMON + endings.astype(np.uint64)).astype(np.uint16)
        known = counts > 0
        totals = [np.bincount(classes[known], w, COMMON + ENDINGS) for w in (counts[known], None)]
        cuts = np.cumsum(sizes)[:-1]
        return pa.table(
            {
                "block": pa.concat_arrays([asked["block"].combine_chunks(), pa.nulls(1, pa.int64())]),
                "bucket": pa.concat_arrays([asked["bucket"].combine_chunks(), asked["bucket"].combine_chunks()[:1]]),
                "counts": pa.array([c.tobytes() for c in np.split(counts[place], cuts)] + [None], pa.binary()),
                "classes": pa.array([c.tobytes() for c in np.split(classes[place], cuts)] + [None], pa.binary()),
                "totals": pa.array([None] * len(sizes) + [np.concatenate(totals).astype(float).tobytes()], pa.binary()),
            }
        )

    return run


def _add(group: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(b, float) for b in group["totals"].to_pylist())
    return pa.table({"id": group["id"][:1], "totals": pa.array([total.tobytes()], pa.binary())})


def added_up(rows: DataFrame, column: str, size: int) -> np.ndarray:
    """The sum of packed arrays of ``size`` numbers, ``FAN_IN`` rows at a time until few are left."""
    left = stored(rows.select(F.monotonically_increasing_id().alias("id"), F.col(column).alias("totals")))
    n = left.count()
    while n > FAN_IN:
        groups = -(-n // FAN_IN)
        left = stored(left.withColumn("id", F.pmod(F.xxhash64("id"), F.lit(groups))).groupBy("id").applyInArrow(_add, "id bigint, totals binary"))
        n = min(left.count(), groups - 1)
    return sum((np.frombuffer(r.totals, float) for r in left.select("totals").collect()), np.zeros(size))


def _code(trained: int, vocabulary: int, mass: np.ndarray):
    """Put a block's texts and the answers to it together: score under word frequencies, and the row of classes."""
    every = trained + SMOOTHING * (vocabulary + 1)
    log_mass = np.log10(mass)

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket")
        counts, classes = _joined(answers["counts"], np.int64), _joined(answers["classes"], np.uint16)
        place = _joined(texts["words"], np.int32)
        starts = np.cumsum(texts["n_tokens"].to_numpy()) - texts["n_tokens"].to_numpy()
        word_score = np.log10((counts + SMOOTHING) / every)
        per_text = lambda values: np.add.reduceat(values[place], starts)
        coded, ends = classes[place], np.append(starts[1:], len(place))
        return texts.select(["doc_id", "held_out", "n_tokens"]).append_column(
            "n_known", pa.array(per_text((counts > 0).astype(np.int64)))
        ).append_column("base_score", pa.array(per_text(word_score))).append_column(
            "in_class", pa.array(per_text(word_score - log_mass[classes]))
        ).append_column("classes", pa.array([coded[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()))

    return run


CODED = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, in_class double, classes binary"


def _train(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            lengths = batch.column("n_tokens").to_numpy()
            classes = np.frombuffer(b"".join(batch.column("classes").to_pylist()), np.uint16)
            total = total + expected_counts(classes, np.cumsum(lengths) - lengths, lengths, model)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays(_packed(total), names=["totals"])

    return run


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("n_tokens").to_numpy()
            classes = np.frombuffer(b"".join(batch.column("classes").to_pylist()), np.uint16)
            gained = log_likelihoods(classes, np.cumsum(lengths) - lengths, lengths, model)
            columns = {c: batch.column(c) for c in ("doc_id", "held_out", "n_tokens", "n_known", "base_score")}
            yield pa.RecordBatch.from_pydict(columns | {"score": pa.array(batch.column("in_class").to_numpy() + gained)})

    return run


def scored(documents: DataFrame, held_out: Column, states: int = 8, rounds: tuple[int, ...] = (1,) * 10) -> DataFrame:
    """Log probability of every text under a model of the texts that are not held out.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    A-Z count as a-z, and the end of a text is a token. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (by smoothed word frequencies alone) and
    ``score`` (by the model), both as base-10 logarithms. A null text is
    empty. Repeated rows count and are scored each time.

    Each of ``rounds`` trains on one in so many of the training texts, by
    default on all. A round without texts leaves the model as it is.
    """
    texts = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counted = stored(texts.mapInArrow(_count_words(1 + size // BLOCK), COUNTED))
    rows = counted.where("bucket IS NULL")
    trained = rows.where("NOT held_out").agg(F.sum("n_tokens")).first()[0] or 0
    answers = stored(
        counted.where("bucket IS NOT NULL")
        .select("block", "bucket", "words", "counts", "endings")
        .groupBy("bucket")
        .applyInArrow(_answer(trained), "block bigint, bucket bigint, counts binary, classes binary, totals binary")
    )
    classes = COMMON + ENDINGS
    tokens, words = np.split(added_up(answers.where("totals IS NOT NULL"), "totals", 2 * classes), 2)
    # Each class also holds the unseen words that would fall into it, as one more word.
    vocabulary = int(words.sum())
    mass = (tokens + SMOOTHING * (words + 1)) / (trained + SMOOTHING * (vocabulary + 1))
    coded = stored(
        rows.select("block", "doc_id", "held_out", "n_tokens", "words")
        .groupBy("block")
        .cogroup(answers.where("totals IS NULL").select("block", "bucket", "counts", "classes").groupBy("block"))
        .applyInArrow(_code(trained, vocabulary, mass), CODED)
    )
    share = mass / mass.sum()
    model = Model.initial(states, share)
    for one_in in rounds:
        part = coded.where(~F.col("held_out") & (F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0)).select("n_tokens", "classes")
        counts = added_up(part.mapInArrow(_train(model), "totals binary"), "totals", states + states**2 + states * classes)
        model = Model.from_counts(counts, states, share) if counts.any() else model
    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    return coded.mapInArrow(_score(model), schema).withColumn("train_tokens", F.lit(trained).cast("long"))


def score_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a tenth of them never trains the model."""
    return scored(read_table(spark, folder, "documents"), in_fold("doc_id", 10)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
