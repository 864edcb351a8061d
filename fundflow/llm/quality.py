"""Quality rules for documents, with verdicts on whole hosts.

A document fails by itself when it is very short or repeats itself. Weaker
signs (many symbols, repeated lines, fragments for words) say little about one
document, but documents of one host tend to share their faults. So the share of
documents that break a rule is taken per host, for every rule. Small hosts tell
little: their rate is shrunk towards the rate of all hosts with a beta prior
that is fitted to the hosts themselves. A host with a high shrunk rate for any
rule is rejected with all its documents.

Everything is DataFrame expressions; every text is parsed once, in its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm.columns import words_of
from fundflow.llm.storage import read_table, stored
from fundflow.operators.evaluation import evaluate_once

#: Words in a window that counts as repeated when it is found again.
WINDOW = 5
#: What a document can break. The first two reject it by itself, all count towards its host. Words have no greatest
#: length, since some scripts put no spaces between them.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "fragments": "word_chars < 3 * n_words",
}


def text_measures(documents: DataFrame) -> DataFrame:
    """``documents`` with ``text`` replaced by the measures of its rules.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the
    characters of ``#*$%&|<>``; ``n_lines``, the lines with a word, and
    ``n_dup_lines``, those of them that equal an earlier line; ``n_repeat_words``, the words in windows of five
    that the text has at least twice. All are 0 for a null or empty text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parsed = evaluate_once(
        documents.withColumn("text", text), ["*"], {"words": words_of(F.col("text")), "lines": lines}
    )
    measured = evaluate_once(
        parsed,
        ["*"],
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long"),
            "n_lines": F.size("lines").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "hashes": F.transform("words", lambda w: F.xxhash64(w)),
        },
    ).drop("text", "words", "lines")
    starts = F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(0), (F.col("n_words") - WINDOW).cast("int")))
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))
    windowed = evaluate_once(measured, ["*"], {"windows": windows}).drop("hashes")
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    ordered = evaluate_once(
        windowed,
        ["*"],
        {"ordered": F.when(repeats, F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))},
    ).drop("windows")
    again = F.filter(
        F.transform(
            "ordered",
            lambda x, j: F.when(
                (F.get("ordered", j + 1)["w"] == x["w"]) | ((j > 0) & (F.get("ordered", F.greatest(j - 1, F.lit(0)))["w"] == x["w"])),
                x["i"],
            ),
        ),
        lambda i: i.isNotNull(),
    )
    covered = F.aggregate(
        F.sort_array(again),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(a["upto"], i)).alias("n"), (i + WINDOW).alias("upto")),
        lambda a: a["n"],
    )
    return ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("ordered")


def host_verdicts(pages: DataFrame, reject_rate: float = 0.8) -> DataFrame:
    """``host``, its highest shrunk ``fail_rate`` and ``rejected``.

    ``pages`` has ``host`` and a boolean column for each rule, true where the
    page breaks it. Each rule has a prior of its own, with the mean of the
    hosts' rates and the strength at which a beta distribution has their
    variance (at least one page's worth).
    """
    rules = [c for c in pages.columns if c != "host"]
    hosts = pages.groupBy("host").agg(F.count("*").alias("n"), *[F.count_if(c).alias(c) for c in rules])

    def fitted(rule: str) -> Column:
        mean, spread = F.avg(F.col(rule) / F.col("n")), F.var_pop(F.col(rule) / F.col("n"))
        strength = F.greatest(F.lit(1.0), mean * (1 - mean) / F.greatest(spread, F.lit(1e-6)) - 1)
        return F.struct(mean.alias("mean"), strength.alias("strength")).alias(rule)

    prior = hosts.agg(F.struct(*[fitted(c) for c in rules]).alias("prior"))

    def shrunk(rule: str) -> Column:
        mean, strength = F.col(f"prior.{rule}.mean"), F.col(f"prior.{rule}.strength")
        return (F.col(rule) + mean * strength) / (F.col("n") + strength)

    # The prior is a single row. The null only gives the function two arguments when there is one rule.
    rate = F.greatest(*[shrunk(c) for c in rules], F.lit(None).cast("double"))
    return hosts.join(F.broadcast(prior), F.lit(True)).select(
        "host", rate.alias("fail_rate"), (rate >= reject_rate).alias("rejected")
    )


def judged_documents(documents: DataFrame, reject_rate: float = 0.8) -> DataFrame:
    """Measures and verdict of every document.

    ``documents`` has ``doc_id``, ``source`` (the host) and ``text``; other
    columns are ignored. Returns one row per row of ``documents`` with
    ``doc_id``, the measures of :func:`text_measures`, ``base_failed`` (under
    ten words, or over a fifth of the words repeated), the host's highest
    ``fail_rate`` of all :data:`RULES`, and ``kept``: neither the document nor its host is
    rejected. A null source is a host of its own.
    """
    measured = stored(
        text_measures(documents.select("doc_id", F.col("source").alias("host"), "text")).withColumn(
            "base_failed", F.expr(f"{RULES['few_words']} OR {RULES['repeated_words']}")
        )
    )
    hosts = host_verdicts(measured.select("host", *[F.expr(rule).alias(name) for name, rule in RULES.items()]), reject_rate)
    return (
        measured.join(hosts.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of")), "left")
        .withColumn("kept", ~F.col("base_failed") & ~F.col("rejected"))
        .drop("of", "rejected", "host")
    )


def judge_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return judged_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "fail_rate"
    )
