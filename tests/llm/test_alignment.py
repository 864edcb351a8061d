"""Aligned tokenizers against a walk over both token lists, and the hash function behind the counts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from fundflow.llm import alignment
from fundflow.llm.perfect_hash import PerfectHash
from fundflow.llm.tokenizing import byte_tokens, piece_encoder, piece_tokens


@pytest.mark.parametrize("size", [0, 1, 63, 5000])
def test_keys_get_consecutive_numbers(size):
    keys = np.random.default_rng(size).choice(1 << 31, size, replace=False)
    assert sorted(PerfectHash(keys)(keys)) == list(range(size))


def walked(text, encoding, folder):
    """Ids of both tokenizers, linked pairs and groups of one text, token by token."""
    a = encoding.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = piece_encoder(folder).encode(text) if text else []
    parts_a, parts_b = [byte_tokens(folder)[i] for i in a], [piece_tokens(folder)[i] for i in b]
    if not text or b"".join(parts_a) != f" {text}".encode() or b"".join(parts_b) != f" {text}".encode():
        return [], [], [], []
    owner_a = [i for i, part in enumerate(parts_a) for _ in part]
    owner_b = [i for i, part in enumerate(parts_b) for _ in part]
    places = list(dict.fromkeys(zip(owner_a, owner_b)))
    groups, start = [], (0, 0)
    for end in range(1, len(owner_a) + 1):
        if end == len(owner_a) or (owner_a[end] != owner_a[end - 1] and owner_b[end] != owner_b[end - 1]):
            stop = (owner_a[end - 1] + 1, owner_b[end - 1] + 1)
            groups.append("|".join(",".join(map(str, ids[s:e])) for ids, s, e in zip((a, b), start, stop)))
            start = stop
    return a, b, [(a[i], b[j]) for i, j in places], groups


@pytest.mark.parametrize("held", [1 << 23, 900])
def test_alignment_equals_a_walk_over_all_tokens(spark, texts, tokenizers, monkeypatch, tmp_path, held):
    monkeypatch.setattr(alignment, "PAIRS", held)
    odd = {-1: "a mark ▁ of its own", -2: "<s> not special <|endoftext|></s>", -3: " ", -4: "\x00\r\n\t é ﬁ 语", -5: "x", -6: "  two  spaces "}
    texts = texts | odd
    rows = [(d, t, "clash") for d, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, groups string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    encoding = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    encoding.encode_special_tokens = True
    found = {d: walked(t, encoding, tokenizers) for d, t in texts.items()}
    common = Counter(link for _, _, links, _ in found.values() for link in set(links))
    most = Counter()
    for (a, _), n in common.items():
        most[a] = max(most[a], n)
    want = {
        (
            d, len(a), len(b), len(groups), len(links), sum(common[k] == most[k[0]] for k in links), sum(common[k] for k in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for d, (a, b, links, groups) in found.items()
    }
    got = alignment.align_tokenizers_job(spark, str(tmp_path), tokenizers).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(texts)
    assert not found[-1][0] and found[-2][0] and found[-4][0]


def test_alignment_of_no_documents(nothing, tokenizers):
    assert alignment.aligned(nothing, tokenizers).count() == 0
