"""Small documents, made up for the tests: copies, near copies, shared passages, nulls and odd characters."""

from __future__ import annotations

import os
import random

import pytest

WORDS = {
    "en": "the of and to in is that with house river green winter often nothing between morning".split(),
    "de": "der die und das nicht mit ist von haus fluss gestern zwischen morgen immer werden schnee".split(),
}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "en", "."]) for _ in range(n))


def made_up_documents() -> list[tuple]:
    rng = random.Random(4)
    rows = []
    for i in range(120):
        lang = "en" if i % 3 else "de"
        rows.append((i, sentence(rng, lang, rng.choice([3, 30, 90, 400])), lang, f"host{i % 4}"))
    passage = sentence(rng, "en", 40)
    for i in range(120, 150):
        base = rows[2 + i % 3][1].split()
        if i % 2:
            base[len(base) // 2] = "changed"
        rows.append((i, " ".join(base) + (f"\n{passage}" if i % 5 == 0 else ""), "en", "host0"))
    odd = [None, "", " \t\r\n", "one", "a a a a a " * 30, "É ü x y\x85z " * 12, "x" * 5000]
    rows += [(150 + k, text, None, None if k % 2 else "host9") for k, text in enumerate(odd)]
    return rows


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return {row[0]: row[1] for row in made_up_documents()}


@pytest.fixture(scope="session")
def documents(spark):
    """The documents, with columns whose names the operators also use inside."""
    schema = "doc_id bigint, text string, lang string, source string, row string, rank int, label string"
    rows = [(*r, "own", 1, "own") for r in made_up_documents()]
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.where("false")


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
