"""Find personal data by expanding anchors.

One pass of an Aho-Corasick automaton over a text finds the few places where
personal data can be: at-signs, digits, plus signs, schemes and words such as
``iban``. From each anchor, a small parser for its kind finds the boundaries
in the surrounding characters and checks them. Text without anchors, nearly
all of it, is never looked at by a pattern.

Email addresses, IP addresses, card numbers and phone numbers are always
reported. Account numbers, profile addresses and street addresses are found by
cue words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundflow.llm.storage import read_table, whole_row

#: Kinds in the order of the report; the first four need no cue word.
KINDS = ("email", "ip", "card", "phone", "account", "profile", "address")
ALWAYS = 4

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
QUAD = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
DIGITS = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Cue words before an account number, in small letters.
ACCOUNT_CUES = ("iban", "account", "acct", "ssn", "social security", "passport", "routing", "sort code", "tax id")
ACCOUNT = re.compile(r"(?:[\x20_-]?(?:number|no|id|nr))?\.?[\x20]?[:#=]?[\x20]?")
#: An international number may have spaces; its check digits tell where it ends.
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:[\x20-]?[A-Z0-9]){11,30}")
#: Other numbers have 6 to 17 digits, up to 3 letters before them, and hyphens at most.
NUMBER = re.compile(r"[A-Z]{0,3}[0-9](?:-?[0-9]){5,16}(?![A-Za-z0-9])")
PROFILE = re.compile(r"://[A-Za-z0-9.-]+/(?:in|u|user|users|profile|people|@)/?[A-Za-z0-9._~@-]+")
#: Street words that follow a house number and a name.
STREETS = ("street", "avenue", "road", "boulevard", "lane", "drive")
STREET = re.compile(r"(?<![0-9A-Za-z])[0-9]{1,5}[A-Za-z]?(?:\x20[A-Z][A-Za-z'.-]*){1,4}\Z")
#: Longest stretch before a street word that can be its number and name.
REACH = 80


def luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _stretch(text: str, at: int, alphabet: str) -> tuple[int, int]:
    """The longest stretch around ``at`` that only has characters of ``alphabet``."""
    lo = hi = at
    while lo and text[lo - 1] in alphabet:
        lo -= 1
    while hi < len(text) and text[hi] in alphabet:
        hi += 1
    return lo, hi


#: A parser gets the text, the anchor's last character and where its kind may
#: start. It returns spans with their validity, and up to where it has read.
Read = tuple[list[tuple[int, int, bool]], int]


def _emails(text: str, at: int, free: int) -> Read:
    lo = at
    while lo > free and LOCAL.match(text[lo - 1]):
        lo -= 1
    domain = DOMAIN.match(text, at + 1) if lo < at else None
    return ([(lo, domain.end(), True)], domain.end()) if domain else ([], free)


def _quads(text: str, at: int, free: int) -> Read:
    lo, hi = _stretch(text, at, "0123456789.")
    octet = lambda part: len(part := part.lstrip("0")) <= 3 and int(part or 0) <= 255
    return [(*m.span(), all(map(octet, m[0].split(".")))) for m in QUAD.finditer(text, lo, hi)], hi


def _cards(text: str, at: int, free: int) -> Read:
    lo, hi = _stretch(text, at, "0123456789 -")
    found = []
    for m in DIGITS.finditer(text, lo, hi):
        digits = m[0].replace(" ", "").replace("-", "")
        found.append((*m.span(), 14 <= len(digits) <= 19 and luhn(digits)))
    return found, hi


def _phones(text: str, at: int, free: int) -> Read:
    m = PHONE.match(text, at)
    return ([(*m.span(), 10 <= sum(map(str.isdigit, m[0])) <= 15)], m.end()) if m else ([], free)


def iban_end(text: str, at: int) -> int:
    """Where the longest international account number from ``at`` on ends whose check digits fit, or -1."""
    m = IBAN.match(text, at)
    for end in range(m.end(), at + 14, -1) if m else ():
        if not text[end : end + 1].isalnum() and text[end - 1].isalnum():
            signs = text[at:end].replace(" ", "").replace("-", "")
            if len(signs) >= 15 and int("".join(str(int(c, 36)) for c in signs[4:] + signs[:4])) % 97 == 1:
                return end
    return -1


def _accounts(text: str, at: int, free: int) -> Read:
    start = ACCOUNT.match(text, at + 1).end()
    end = iban_end(text, start)
    if end < 0:
        m = NUMBER.match(text, start)
        end = m.end() if m else -1
    return ([(start, end, True)], end) if end > 0 else ([], free)


def _profiles(text: str, at: int, free: int) -> Read:
    m = PROFILE.match(text, at - 2)
    lo = at - 2
    while lo > free and text[lo - 1].isascii() and text[lo - 1].isalpha():
        lo -= 1
    return ([(lo, m.end(), lo < at - 2)], m.end()) if m else ([], free)


def _addresses(text: str, at: int, free: int) -> Read:
    word = at
    while word > free and text[word - 1].isalpha():
        word -= 1
    low = max(free, word - REACH)
    m = None if text[at + 1 : at + 2].isalnum() else STREET.search(text[low:word].rstrip(" "))
    return ([(low + m.start(), at + 1, True)], at + 1) if m else ([], free)


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found: dict[str, list[tuple[int, Callable]]] = {"@": [(0, _emails)], "+": [(3, _phones)], "://": [(5, _profiles)]}
    found |= {d: [(1, _quads), (2, _cards)] for d in "0123456789"}
    for cues, kind, parser in ((ACCOUNT_CUES, 4, _accounts), (STREETS, 6, _addresses)):
        for cue in cues:
            found |= {form: [(kind, parser)] for form in (cue, cue.capitalize(), cue.upper())}
    automaton = ahocorasick.Automaton()
    for anchor, parsers in found.items():
        automaton.add_word(anchor, parsers)
    automaton.make_automaton()
    return automaton


def personal_spans(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all personal data in a text, in that order.

    Spans of one kind never overlap: what a kind's parser has read, valid or
    not, is not read again for it. Null and empty texts have none.
    """
    if not text:
        return []
    spans = []
    free = [0] * len(KINDS)
    for at, parsers in _automaton().iter(text):
        for kind, parser in parsers:
            if at >= free[kind]:
                found, free[kind] = parser(text, at, free[kind])
                spans += [(start, kind, end) for start, end, valid in found if valid]
    return sorted(spans)


def redacted(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    if not spans:
        return text
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))


def with_personal_data(documents: DataFrame) -> DataFrame:
    """Every row of ``documents`` as ``row``, with ``found`` spans and the ``clean`` text.

    ``found`` is an array of (``start``, ``kind``, ``end``): ``kind`` is a
    place in :data:`KINDS`, positions count characters, ``end`` is exclusive.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            spans = [personal_spans(t) for t in texts]
            named = [[dict(zip(("start", "kind", "end"), s)) for s in found] for found in spans]
            clean = pa.array([redacted(t, s) for t, s in zip(texts, spans)], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(named, SPANS), clean], names=["row", "found", "clean"]
            )

    rows = whole_row(documents, "text")
    found = T.StructField("found", T._parse_datatype_string("array<struct<start:bigint,kind:int,end:bigint>>"))
    return rows.mapInArrow(find, T.StructType([rows.schema["row"], found, T.StructField("clean", T.StringType())]))


def find_personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of all documents: counts, a digest of the kinds that need no cue, and all spans."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    names = F.array(*[F.lit(name) for name in KINDS])
    listed = lambda found: F.array_join(
        F.transform(found, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ","
    )
    return with_personal_data(documents).select(
        "row.doc_id",
        *[F.size(F.filter("found", lambda x: x["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}") for k in range(ALWAYS)],
        F.sha2(listed(F.filter("found", lambda x: x["kind"] < ALWAYS)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
