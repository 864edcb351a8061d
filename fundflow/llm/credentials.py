"""Find credentials in documents, including those that only show in parts.

Three patterns tell a secret by themselves: an assignment to a name such as
``token``, a cloud access key, and a long hexadecimal string. An account name,
an opaque string or an address of a service alone is no secret; such weak
parts are reported only where complementary parts stand close together, as in
a sign-in block. Parts of one text are linked by an interval join.

Everything is DataFrame expressions. A cheap test leaves most texts out before
any pattern runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fundflow.llm.storage import read_table, stored
from fundflow.operators.evaluation import evaluate_once

#: Assigned names; letters in either case.
NAMES = ("password", "passwd", "secret", "token", "api_?key")
ASSIGN = rf"""(?i:({"|".join(NAMES)}))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
#: Parts that tell nothing alone: who signs in, an opaque string, and where.
IDENTIFIER = r"""(?i:\b(?:user_?name|user|login|account|client_?id|access_?key_?id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@+/_.-]{3,}"""
OPAQUE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])[A-Za-z0-9+/_=-]{20,}+"
ENDPOINT = r"""(?i:\b(?:https?|ftp|sftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|redis|mongodb|amqp|s3)://[^\s"'<>]+|\b(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[a-z0-9.-]{3,})"""

#: Kind, pattern, and the part that it plays in a sign-in. In the order of the report.
KINDS = (
    ("assign", ASSIGN, "secret"),
    ("access", ACCESS, "identifier"),
    ("hex", HEX, "secret"),
    ("identifier", IDENTIFIER, "identifier"),
    ("opaque", OPAQUE, "secret"),
    ("endpoint", ENDPOINT, "endpoint"),
)
STRONG = 3
#: Characters between parts that still belong together.
SCOPE = 200


def _found(text: Column, order: int, pattern: str) -> Column:
    """All matches of a pattern: the text before each, and its length, in characters.

    Splitting at the matches gives the texts between them, so positions follow
    from lengths alone.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if pattern == ASSIGN else matches
    return F.transform(
        F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(matches)).alias("gap"), matches.alias("match"), value.alias("value")),
        lambda x, i: F.struct(
            F.lit(order).alias("kind"),
            i.alias("i"),
            F.length(x["gap"]).cast("long").alias("gap"),
            F.length(x["match"]).cast("long").alias("length"),
            (F.length(x["value"]) >= (6 if pattern == ASSIGN else 0)).alias("valid"),
        ),
    )


def _worth_reading(text: Column) -> Column:
    """Whether a text can have a strong match, or weak parts that complement each other."""
    small = F.lower(text)
    named = F.lit(False)
    for name in ("password", "passwd", "secret", "token", "apikey", "api_key"):
        named = named | small.contains(name)
    return named | text.contains("AKIA") | text.rlike("[0-9a-f]{24}") | text.rlike(r"[A-Za-z0-9+/_=-]{20}")


def credential_parts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``kind`` (its place in :data:`KINDS`), ``start`` and ``end`` of every part found."""
    texts = (
        documents.where(_worth_reading(F.col("text")))
        .select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        .dropDuplicates(["doc_id", "text_hash"])
    )
    found = F.flatten(F.array(*[_found(F.col("text"), k, pattern) for k, (_, pattern, _) in enumerate(KINDS)]))
    parts = evaluate_once(texts, ["*"], {"parts": found}).select("doc_id", "text_hash", F.inline("parts"))
    upto = W.partitionBy("doc_id", "text_hash", "kind").orderBy("i").rowsBetween(W.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(upto)
    return (
        parts.withColumn("end", end)
        .where("valid")
        .select("doc_id", "text_hash", "kind", (F.col("end") - F.col("length")).alias("start"), "end")
    )


def linked_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak parts that have a complementary part within ``scope`` characters.

    An interval join: parts meet in stretches of ``scope`` characters. A weak
    part is in the stretches of its start and of its end, as a partner may
    follow a long one; its partners are in all of theirs and the two beside
    them. A secret needs an identifier or an endpoint, and either of those
    needs a secret.
    """
    role = F.element_at(F.array(*[F.lit(r) for *_, r in KINDS]), F.col("kind") + 1)
    first, last = F.floor(F.col("start") / scope), F.floor(F.col("end") / scope)
    near = parts.select(
        F.col("doc_id").alias("of"),
        F.col("text_hash").alias("with"),
        role.alias("other"),
        F.col("start").alias("from"),
        F.col("end").alias("to"),
        F.explode(F.sequence(first - 1, last + 1)).alias("near"),
    )
    ends = F.explode(F.array_distinct(F.array(first, last)))
    weak = parts.where(F.col("kind") >= STRONG).withColumn("role", role).withColumn("stretch", ends)
    return weak.join(
        near,
        F.col("doc_id").eqNullSafe(F.col("of"))
        & (F.col("text_hash") == F.col("with"))
        & (F.col("stretch") == F.col("near"))
        & ((F.col("role") == "secret") != (F.col("other") == "secret"))
        & (F.greatest("start", "from") - F.least("end", "to") <= scope)
        & ((F.col("end") <= F.col("from")) | (F.col("to") <= F.col("start"))),
        "left_semi",
    ).select(*parts.columns).distinct()


def found_credentials(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """All credentials of every document.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per row of ``documents``: ``doc_id`` and ``found``, an
    array of (``start``, ``kind``, ``end``) in that order, where ``kind`` is a
    place in :data:`KINDS`, ``start`` counts characters from 0 and ``end`` is
    exclusive. It is empty for null texts. Repeated rows get equal results.
    """
    parts = stored(credential_parts(documents))
    reported = parts.where(F.col("kind") < STRONG).unionByName(linked_parts(parts, scope))
    by_text = reported.groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("with")).agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("found")
    )
    return (
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"))
        .join(by_text, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("with")), "left")
        .select("doc_id", F.coalesce("found", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")).alias("found"))
    )


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(name) for name, *_ in KINDS])
    return F.array_join(
        F.transform(found, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ","
    )


def find_credentials_job(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of all documents: counts, a digest of the strong matches, and all spans."""
    found = found_credentials(read_table(spark, folder, "documents"))
    count = lambda k: F.size(F.filter("found", lambda x: x["kind"] == k)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{KINDS[k][0]}") for k in range(STRONG)],
        F.sha2(listed(F.filter("found", lambda x: x["kind"] < STRONG)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
