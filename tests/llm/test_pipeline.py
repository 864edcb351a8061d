"""The stages of the corpus pipeline: each keeps the documents' columns and makes its decisions count."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from fundflow.llm.near_copies import near_copies


@pytest.fixture(scope="module")
def docs(documents):
    """The documents with columns that clash with those of the operators, and one with a made-up address."""
    own = documents.withColumns({"n_chars": F.length("text").cast("long"), "lang_pred": F.lit("own"), "clean": F.lit("own")})
    mail = F.when(F.col("doc_id") == 1, F.concat("text", F.lit(" jane@example.com"))).otherwise(F.col("text"))
    return own.withColumn("text", mail)


def test_stages_keep_columns_and_take_effect(spark, docs, texts):
    told = pipeline.keep_clear_language(spark, docs, "")
    kept = {r.doc_id: r for r in told.collect()}
    assert told.columns == docs.columns and len(kept) < len(texts) and all(r.lang for r in kept.values())
    assert all(i in kept for i, t in texts.items() if i < 150 and len(t) > 300)
    single = pipeline.keep_one_copy(spark, docs, "")
    groups = near_copies(docs)
    assert single.columns == docs.columns and single.count() == groups.select("component_id").distinct().count() < len(texts)
    clean = pipeline.redact_personal_data(spark, docs, "")
    rows = {r.doc_id: r for r in clean.collect()}
    assert clean.columns == docs.columns and rows[1].text.endswith(" [email]") and rows[1].n_chars == len(rows[1].text)
    assert all(rows[i].text == t for i, t in texts.items() if i != 1) and rows[2].clean == "own"
    mixed = pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2


def test_pipeline_packs_what_the_stages_keep(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = pipeline.run(spark, str(tmp_path)).collect()
    assert rows and [re.sub("[^a-z]", "", name) for name, _ in pipeline.STAGES] == ["language", "nearcopies", "personaldata", "sourcemix", "packing"]
    fill = {}
    for r in rows:
        fill[r.sequence_id] = fill.get(r.sequence_id, 0) + r.length
    assert max(fill.values()) <= 1024
