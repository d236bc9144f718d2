"""Search for credentials in documents."""

from __future__ import annotations

import re
import zlib
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.llm.texts import LOWER, add_columns, documents, result, with_ids

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = KINDS[:3]

#: What begins each kind, in lower case. Long hexadecimal runs have no keyword.
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}
PATTERNS = {
    "assign": re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "github": re.compile(r"(gh[pousr]_)([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
    "npm": re.compile(r"(npm_)([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
}
HEX = re.compile(r"[0-9a-f]{24,}")
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum_holds(token: str) -> bool:
    """Such tokens end with the CRC32 of what comes before, as six base-62 digits."""
    value = 0
    for digit in token[-6:]:
        value = value * 62 + DIGITS.index(digit)
    return value == zlib.crc32(token[:-6].encode())


ACCEPTED = {
    "assign": lambda match: len(match[2]) >= 6,
    "access": lambda match: len(match[0]) >= 20,
    "github": lambda match: checksum_holds(match[2]),
    "npm": lambda match: checksum_holds(match[2]),
}


@cache
def keyword_automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each secret, by start. Patterns are tried only where a keyword was found."""
    spans = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    ends = dict.fromkeys(KEYWORDS, 0)
    lowered = text.encode("utf-8", "replace").translate(LOWER).decode()
    for last, (kind, length) in keyword_automaton().iter(lowered):
        start = last - length + 1
        if start >= ends[kind] and (match := PATTERNS[kind].match(text, start)):
            ends[kind] = match.end()
            if ACCEPTED[kind](match):
                spans.append((start, match.end(), kind))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """The documents with `secrets`: kind, start and end (code points, end exclusive) of each credential.

    Finds values assigned to names such as password or token, access key ids, long hexadecimal strings, and
    GitHub and npm tokens whose embedded checksum holds. Spans of one kind never overlap. Null and empty texts
    have none; repeated rows are searched each on its own.
    """

    def search(text: bytes):
        whole = text.decode("utf-8", "replace")
        return [{"kind": k, "start": a, "end": b} for a, b, k in secret_spans(whole)], whole

    schema = "secrets array<struct<kind:string,start:long,end:long>>, text string"
    return result(add_columns(with_ids(docs, carry=True), search, ["text"], schema), "secrets", "text")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: secrets of the basic kinds, a digest of their spans, and all spans."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return find_secrets(documents(spark, folder)).select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(joined(of(*BASE_KINDS)), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
    )
