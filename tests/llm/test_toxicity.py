"""The toxicity score: disguises, exception phrases, and held-out accuracy on planted words."""

from __future__ import annotations

import random

from fundflow.llm import toxicity
from fundflow.llm.toxicity import Lexicon, folded

# The insults are planted in texts made up for the test.
INSULTS = ["idiot", "scum", "loser"]
PLAIN = [a + b for a in "ba ke lo mi nu ra se ti vo wu".split() for b in "dan fel gor him jun kas".split()]


def test_disguises_are_undone():
    assert folded("Ïdi0t, сlоwn!") == " idiot clown "
    assert folded("ＴＲＡＳＨ\n$tup1d") == " trash stupid " and folded("").strip() == ""


def test_words_in_exception_phrases_do_not_count(spark):
    lexicon = Lexicon({"trash": 2.0, "scum": 1.0}, frozenset(["trash can"]), base=-1, weight=2)
    texts = [(1, "a trash can"), (2, "trash, trash can, scum"), (3, "trashy cans"), (4, None)]
    found = {r.row.doc_id: r for r in toxicity.with_toxicity(spark.createDataFrame(texts, "doc_id int, text string"), lexicon).collect()}
    assert [found[i].found for i in (1, 2, 3, 4)] == [[], ["scum", "trash"], [], []]
    assert found[1].score == found[3].score == found[4].score < 0.5 < found[2].score


def planted(rng, toxic):
    words = rng.choices(PLAIN, k=rng.randint(10, 200))
    for _ in range(rng.randint(2, 5) if toxic else 0):
        words[rng.randrange(len(words))] = rng.choice(INSULTS).replace("o", "0")
    return " ".join(words) if toxic or rng.random() < 0.8 else " ".join(words) + " loser bracket"


def test_held_out_texts_are_told_apart(spark, tmp_path):
    rng = random.Random(8)
    rows = [(i, planted(rng, i % 5 == 1), "clash") for i in range(1500)]
    # A toxic text with many copies must not make its ordinary words toxic.
    copied = "unusual sentence about quiet gardens scum idiot"
    rows += [(i, copied, "clash") for i in range(1500, 1700)] + [(1700, None, None), (1701, "", None), (1702, "quiet gardens about", None)]
    labels = [(i, 1 if i % 5 == 1 or i >= 1500 else 0) for i in range(1700)] + [(None, 1), (3, None), (2, 0)]
    spark.createDataFrame(rows, "doc_id bigint, text string, score string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = {r.doc_id: r for r in toxicity.score_toxicity_job(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    held_out = [i for i in range(1500) if got[i].held_out]
    assert len(held_out) > 200 and sum(got[i].predicted == (i % 5 == 1) for i in held_out) >= 0.98 * len(held_out)
    assert not any(got[i].predicted for i in (1700, 1701, 1702))


def test_without_labels_nothing_is_toxic(spark, documents, nothing):
    lexicon = toxicity.learned_lexicon(documents, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert lexicon.words == {} and {round(r.score, 9) for r in toxicity.with_toxicity(documents, lexicon).collect()} == {0}
    assert toxicity.with_toxicity(nothing, lexicon).count() == 0
