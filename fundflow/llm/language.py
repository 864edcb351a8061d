"""Tell a text's language by how well each language's dictionary compresses it.

For each language, some labelled texts are joined into a raw-content zstandard
dictionary. A text is cut into short blocks, each block is compressed with
every dictionary, and the language whose dictionary leaves the fewest bytes
over all blocks wins. Short blocks keep the text from becoming its own
dictionary. A narrow margin between the best two languages means that the
text is in neither, or in both, and the text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundflow.llm.columns import in_fold
from fundflow.llm.storage import read_table, whole_row

UNKNOWN = "und"
#: Parts in which a language's hashes are ranked before they meet.
SPREAD = 16
#: Bytes compressed at a time.
BLOCK = 1500
#: Matches from four bytes on, so that common syllables count.
SETTINGS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 4,
    "search_log": 3,
    "window_log": 17,
    "hash_log": 16,
    "chain_log": 16,
    "target_length": 32,
    "write_content_size": False,
    "write_checksum": False,
    "write_dict_id": False,
}
#: Small letters stay, capitals become small, other ASCII becomes a space.
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def language_dictionaries(
    labelled: DataFrame, texts: int = 200, chars: int = 500, least_chars: int = 20
) -> dict[str, bytes]:
    """A dictionary per language from ``text`` and ``lang`` of labelled rows.

    It holds ``chars`` characters from the middle of ``texts`` texts per
    language at most, those with the smallest hash: a bounded sample that does
    not depend on how the table is stored. Equal pieces count once, so copies
    of one text do not crowd out others. Texts under ``least_chars`` characters
    teach little and serve only languages that have no longer ones. Rows
    without text or language are left out. Only this sample comes to the driver.

    Hashes alone decide how far each language's sample reaches, so no other
    text is moved. They are first ranked in ``SPREAD`` parts per language, so a
    language with most of the rows is divided over that many groups, each of
    which passes on ``texts`` hashes at most.
    """
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - chars) / 2).cast("int") + 1)
    pieces = (
        labelled.where("text IS NOT NULL AND lang IS NOT NULL")
        .select("lang", (F.length("text") < least_chars).alias("short"), F.substring(F.col("text"), middle, F.lit(chars)).alias("text"))
        .withColumn("text_hash", F.xxhash64("text"))
    )
    order = W.orderBy("short", "text_hash")
    part = F.pmod("text_hash", F.lit(SPREAD))
    reach = (
        pieces.select(F.col("lang").alias("of"), "short", "text_hash")
        .distinct()
        .withColumn("n", F.row_number().over(order.partitionBy("of", part)))
        .where(F.col("n") <= texts)
        .withColumn("n", F.row_number().over(order.partitionBy("of")))
        .where(F.col("n") <= texts)
        .groupBy("of", F.col("short").alias("only_short"))
        .agg(F.max("text_hash").alias("last"))
        .groupBy("of")
        .agg(F.min("only_short").alias("only_short"), F.min_by("last", "only_short").alias("last"))
    )
    # One row per language.
    sample = (
        pieces.join(F.broadcast(reach), (F.col("lang") == F.col("of")) & (F.col("short") == F.col("only_short")) & (F.col("text_hash") <= F.col("last")))
        .select("lang", "text")
        .distinct()
        .groupBy("lang")
        .agg(F.array_join(F.sort_array(F.collect_list("text")), "\n").alias("text"))
    )
    return {row.lang: row.text.encode() for row in sample.collect()}


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[zstandard.ZstdCompressor]:
    settings = zstandard.ZstdCompressionParameters(**SETTINGS)
    made = []
    for _, content in dictionaries:
        d = zstandard.ZstdCompressionDict(content.translate(LETTERS), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        d.precompute_compress(compression_params=settings)
        made.append(zstandard.ZstdCompressor(dict_data=d, compression_params=settings))
    return made


def compressed_sizes(text: str, dictionaries: tuple[tuple[str, bytes], ...]) -> np.ndarray:
    """Compressed bytes of the whole text under each dictionary."""
    data = memoryview(text.encode().translate(LETTERS))
    pieces = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
    return np.array([sum(len(c.compress(p)) for p in pieces) for c in _compressors(dictionaries)], float)


def predict(text: str | None, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float]:
    """The language and by what share its size is below the runner-up's.

    ``und`` and 0 without a letter; ties go to the first name. With a single
    language the share is 1.
    """
    if not text or not dictionaries or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    sizes = compressed_sizes(text, dictionaries)
    best = int(sizes.argmin())
    others = np.delete(sizes, best)
    return dictionaries[best][0], float(1 - sizes[best] / others.min()) if len(others) else 1.0


def with_language(documents: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.01) -> DataFrame:
    """Every row of ``documents`` as ``row``, with ``lang_pred``, ``score`` and ``accepted``.

    Only ``text`` is read. ``score`` is the margin to the runner-up, from 0 to
    1. ``accepted`` is false for texts without a letter and for margins below
    ``least_margin``. The dictionaries are of bounded size and travel with the
    tasks.
    """
    known = tuple(sorted(dictionaries.items()))

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [predict(t.as_py(), known) for t in batch.column("text")]
            columns = [
                batch.column("row"),
                pa.array([x[0] for x in found], pa.string()),
                pa.array([x[1] for x in found], pa.float64()),
                pa.array([x[0] != UNKNOWN and x[1] >= least_margin for x in found], pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "lang_pred", "score", "accepted"])

    rows = whole_row(documents, "text")
    schema = T.StructType(
        [
            rows.schema["row"],
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("accepted", T.BooleanType()),
        ]
    )
    return rows.mapInArrow(tell, schema)


def detect_language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all documents; a fifth of them never teaches the dictionaries."""
    documents = read_table(spark, folder, "documents")
    learned = language_dictionaries(documents.where(~in_fold("doc_id", 5)))
    return with_language(documents.select("doc_id", "text"), learned).select(
        "row.doc_id", in_fold("row.doc_id", 5).alias("held_out"), "lang_pred", "score", "accepted"
    )
