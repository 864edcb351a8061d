"""Score the toxicity of texts with a weighted lexicon learned from labelled ones.

Disguises are undone first: accents, letters of other alphabets that look
Latin, and digits or signs in place of letters. An Aho-Corasick automaton then
finds the lexicon's words and its exception phrases in one pass over the text;
a word inside an exception phrase does not count. The words' weights are added
up, and a logistic curve over this sum and the length of the text gives the
score.

A word earns its weight by the different contexts it has in toxic and in other
texts, so copies of one text, however many, count as one.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm.columns import in_fold, uniform
from fundflow.llm.storage import read_table, stored, whole_row

#: Letters that look like the Latin ones below them.
LOOKALIKES = (
    "авеёкмнорстухіјѕԁԛԝαβγεηικνορτυχωµ"
    "abeekmhopctyxijsdqwabyenikvoptuxwu"
)
#: Digits and signs used for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
#: Labelled texts that the lexicon and the curve are learned from, at most about so many of each label.
LEARNED_FROM = 20_000
#: Words and exception phrases in a lexicon, at most.
LEXICON = 5_000
#: A word's least weight, and the least weight in terms of its standard error.
STRONG, SURE = 1.0, 3.0


def _fold_table() -> dict[int, str]:
    """What each character becomes: small Latin letters for all that look like them, a space for other signs."""
    half = len(LOOKALIKES) // 2
    alike = dict(zip(LOOKALIKES[:half], LOOKALIKES[half:])) | SUBSTITUTES
    table = {}
    for code in range(0x10000):
        plain = unicodedata.normalize("NFKD", chr(code)).lower()
        plain = "".join(alike.get(c, c) for c in plain if not unicodedata.combining(c))
        kept = "".join(c if c.isalnum() else " " for c in plain)
        if kept != chr(code):
            table[code] = kept
    return table


FOLD = _fold_table()
SPACES = re.compile(" +")


def folded(text: str) -> str:
    """The words of a text without disguises, each between single spaces."""
    return SPACES.sub(" ", f" {text.translate(FOLD)} ")


@dataclass
class Lexicon:
    """Weights of words, exception phrases, and the curve: score = 1 / (1 + exp(-(base + weight * x + length * y)))."""

    words: dict[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    base: float = -700.0
    weight: float = 0.0
    length: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        """Finds words and phrases with the spaces around them."""
        found = ahocorasick.Automaton()
        for word, weight in self.words.items():
            found.add_word(f" {word} ", (len(word), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase), None))
        if len(found):
            found.make_automaton()
        return found

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.base + features @ np.array([self.weight, self.length]), -700, 700)))


def matched(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, float]]:
    """The lexicon's words in a folded text with their weights, without those inside an exception phrase."""
    hits, spared = [], []
    for end, (size, weight) in automaton.iter(text) if len(automaton) else ():
        (spared if weight is None else hits).append((end - size, end, weight))
    return [(text[a:b], w) for a, b, w in hits if not any(start <= a and b <= end for start, end, _ in spared)]


def features(text: str, found: list[tuple[str, float]]) -> tuple[float, float]:
    """The logarithms of 1 + the found words' weights and of 1 + the number of all words."""
    return np.log1p(sum(weight for _, weight in found)), np.log1p(text.count(" ") - 1)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [folded(text or "") for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["toxic"], batch["share"], pa.array(texts, pa.string())], names=["toxic", "share", "text"])


def _log_odds(toxic: Column, other: Column, n_toxic: int, n_other: int) -> tuple[Column, Column]:
    """How much more often something occurs in toxic texts than in others, as a logarithm, and its standard error."""
    odds = F.log((toxic + 0.5) / (n_toxic + 1)) - F.log((other + 0.5) / (n_other + 1))
    return odds, F.sqrt(1 / (toxic + 0.5) + 1 / (other + 0.5))


def _weighed(rows: DataFrame, key: str, n_toxic: int, n_other: int) -> DataFrame:
    """``key`` with its log odds and their standard error, from one row per occurrence that counts."""
    counts = rows.groupBy(key).agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other"))
    odds, error = _log_odds(F.col("toxic"), F.col("other"), n_toxic, n_other)
    return counts.select(key, odds.alias("odds"), (odds / error).alias("sure"), "other")


def _curve(x: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression with a slight penalty, by Newton's method: base and a factor for each feature."""
    x, w = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        slope = x.T @ (weight * (toxic - p)) - 0.01 * w
        step = np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 0.01 * np.eye(len(w)), slope)
        w = w + step / max(1, np.abs(step).max())
    return w


def learned_lexicon(documents: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn from ``documents`` (``doc_id``, ``text``) and their ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    About :data:`LEARNED_FROM` texts of each label are used, chosen by a hash of
    their ids. Ids and labels that are null are ignored, and an id with
    several labels counts as toxic if one of them says so. Without labelled
    texts the lexicon is empty and all its scores are 0.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    n = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic"), min(1.0, LEARNED_FROM / n.get(True, 1))).otherwise(min(1.0, LEARNED_FROM / n.get(False, 1)))
    # The chosen ids are bounded by LEARNED_FROM, whatever the size of the corpus.
    chosen = known.withColumn("share", share).where(uniform("doc_id", seed=12) < F.col("share"))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "share", "text")
    texts = stored(texts.mapInArrow(_fold, "toxic boolean, share double, text string"))
    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n_toxic, n_other = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic + n_other:
        return Lexicon()
    words = F.split(F.trim("text"), " ")
    sure = (F.col("odds") >= STRONG) & (F.col("sure") >= SURE)
    per_text = texts.select("toxic", F.explode(F.array_distinct(words)).alias("word")).where("word != ''")
    candidates = _weighed(per_text, "word", n_toxic, n_other).where(sure).orderBy(F.desc("sure"), "word").limit(LEXICON)
    around = lambda word, i: F.struct(word.alias("word"), F.get("words", i - 1).alias("before"), F.get("words", i + 1).alias("after"))
    contexts = stored(
        texts.select("toxic", words.alias("words"))
        .select("toxic", F.inline(F.transform("words", around)))
        .join(F.broadcast(candidates.select("word")), "word", "left_semi")
        .distinct()
    )
    weights = _weighed(contexts, "word", n_toxic, n_other).where(sure).select("word", "odds").collect()
    phrases = contexts.join(F.broadcast(candidates.select("word")), "word", "left_semi").select(
        "toxic", F.explode(F.array(F.concat_ws(" ", "before", "word"), F.concat_ws(" ", "word", "after"))).alias("phrase")
    )
    harmless = _weighed(phrases, "phrase", n_toxic, n_other).where("odds <= 0 AND other >= 5 AND phrase LIKE '% %'")
    spared = harmless.orderBy("odds", "phrase").limit(LEXICON).collect()
    lexicon = Lexicon({r.word: r.odds for r in weights}, frozenset(r.phrase for r in spared))
    rows = texts.mapInArrow(_measure(lexicon), "toxic boolean, share double, found double, length double").toPandas()
    curve = _curve(rows[["found", "length"]].to_numpy(), rows["toxic"].to_numpy(float), 1 / rows["share"].to_numpy())
    lexicon.base, lexicon.weight, lexicon.length = map(float, curve)
    return lexicon


def _measure(lexicon: Lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found, length = np.array([features(t, matched(t, automaton)) for t in batch["text"].to_pylist()]).reshape(-1, 2).T
            yield pa.RecordBatch.from_pydict({"toxic": batch["toxic"], "share": batch["share"], "found": pa.array(found), "length": pa.array(length)})

    return run


def with_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``row`` (all columns of the documents), ``score`` from 0 to 1, and ``found``, the lexicon's words in the text.

    Only ``text`` is read. A null text counts as empty, and an empty one is
    scored by its length alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            texts = [folded(text or "") for text in batch["text"].to_pylist()]
            found = [matched(text, automaton) for text in texts]
            scores = lexicon.scores(np.array([features(t, f) for t, f in zip(texts, found)]).reshape(-1, 2))
            words = pa.array([sorted({word.strip() for word, _ in f}) for f in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(scores), words], names=["row", "score", "found"])

    rows = whole_row(documents, "text")
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, score double, found array<string>")


def score_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; the labels of a fifth of them are never learned from."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    lexicon = learned_lexicon(documents, labels.where(~in_fold("doc_id", 5)))
    return with_toxicity(documents.select("doc_id", "text"), lexicon).select(
        "row.doc_id",
        in_fold("row.doc_id", 5).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
