"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, written as a Parquet table, and
applies one operator of ``fundflow.llm``. All but the last return documents
with their original columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm.language import language_dictionaries, with_language
from fundflow.llm.mixing import mixed_documents
from fundflow.llm.near_copies import distinct_documents
from fundflow.llm.packing import packed
from fundflow.llm.private import with_personal_data
from fundflow.llm.storage import read_table, stored


def _with(rows: DataFrame, columns: list[str], **new: Column) -> DataFrame:
    """The original ``columns`` of ``row``, some of them replaced by ``new`` ones."""
    return rows.select(*[new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in columns])


def keep_clear_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told; a missing ``lang`` is filled in."""
    told = with_language(docs, language_dictionaries(docs)).where("accepted")
    return _with(told, docs.columns, lang=F.coalesce("row.lang", "lang_pred"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return distinct_documents(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    return _with(with_personal_data(docs), docs.columns, text=F.col("clean"), n_chars=F.length("clean").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target sizes: documents go, stay, or appear twice."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in sequences of 1024 tokens."""
    return packed(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", keep_clear_language),
    ("near copies", keep_one_copy),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
