"""Vector search and compression against full searches, with equal, zero and broken vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from fundflow.llm import codebooks
from fundflow.llm.neighbours import nearest


def test_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((600, 12)) * rng.uniform(0.5, 2, (600, 1))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (1003, [None] + [1.0] * 11), (1004, [float("inf")] * 12)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = {}
    for r in nearest(df, df.where("vec_id % 20 = 0"), k=10).sort("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 600, 20))
    hits = 0
    for query, got in found.items():
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(600), -scores.round(9))) if i != query][:10]
        hits += len({i for i, _ in got} & set(order))
        assert np.allclose([s for _, s in got], [scores[i] for i, _ in got]) and len(got) == 10
    assert hits >= 0.95 * 10 * len(found)
    assert nearest(df.where("false"), df).count() == 0


def plain_codebooks(vectors, entries, rounds):
    """k-means on the integer parts with every distance worked out; entries, codes and errors."""
    parts = np.floor(vectors * 1024).astype(np.int64).reshape(len(vectors), 4, -1).swapaxes(0, 1)
    books = parts[:, :entries].copy()
    nearest_entry = lambda p: ((parts[p][:, None] - books[p]) ** 2).sum(axis=2)
    for _ in range(rounds):
        for p in range(4):
            of = nearest_entry(p).argmin(axis=1)
            for e in set(of):
                books[p, e] = parts[p][of == e].sum(axis=0) // (of == e).sum()
    far = [nearest_entry(p) for p in range(4)]
    return books, np.array([d.argmin(axis=1) for d in far]).T, sum(d.min(axis=1) for d in far)


@pytest.mark.parametrize("entries, keep", [(256, 32), (40, 3), (5, 32)])
def test_codebooks_equal_those_of_a_full_search(spark, monkeypatch, entries, keep):
    monkeypatch.setattr(codebooks, "KEEP", keep)
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((30, 8))[rng.integers(0, 30, 900)] + rng.standard_normal((900, 8)) / 5).round(2)
    vectors[300:360] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(-1, None, "x"), (-2, [None] * 8, "x"), (-3, [float("nan")] * 8, None), (-4, [float("-inf")] * 8, "x")]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, code string").repartition(5)
    coded, books = codebooks.compressed(df, entries=entries)
    want, codes, errors = plain_codebooks(vectors, entries, 4)
    assert (books == want).all()
    got = {r.row.vec_id: (list(r.code), r.error) for r in coded.collect()}
    assert got == {i: (c.tolist(), e) for i, (c, e) in enumerate(zip(codes, errors))}


def test_codebooks_of_few_and_of_no_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    coded, books = codebooks.compressed(spark.createDataFrame([(7, [1.0] * 4), (7, [1.0] * 4), (None, [2.0] * 4)], schema))
    assert sorted(r.code for r in coded.collect()) == [bytes(4), bytes(4), bytes([2] * 4)] and books.shape == (4, 3, 1)
    coded, books = codebooks.compressed(spark.createDataFrame([], schema))
    assert coded.count() == 0 and books.size == 0


def test_vector_codes_carry_label_errors_and_a_digest(spark, tmp_path):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((400, 8)).astype(np.float32)
    labels = [None if i % 3 == 0 else i % 3 for i in range(400)]
    df = spark.createDataFrame([(i, v.tolist(), k) for i, (v, k) in enumerate(zip(vectors, labels))], "vec_id bigint, embedding array<float>, label int")
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    books, codes, errors = plain_codebooks(vectors.astype(float), 256, 4)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    total = {k: sum(int(e) for e, of in zip(errors, labels) if of == k) for k in set(labels)}
    want = {(i, bytes(c.tolist()).hex(), int(e), total[k], digest) for i, (c, e, k) in enumerate(zip(codes, errors, labels))}
    assert {tuple(r) for r in codebooks.compress_vectors_job(spark, str(tmp_path)).collect()} == want
