"""Secret scans: credentials in text, found near keywords and checked where they carry a checksum.

One pass of an Aho-Corasick automaton finds the keywords. A regular expression runs only
at those places, anchored there. Tokens with a built-in checksum count only if it is right.
"""

from __future__ import annotations

import re
import zlib

import ahocorasick
from pyspark.sql import DataFrame, SparkSession, functions as F

from contrail.llm.common import text_function
from contrail.sources.tables import read_table

#: Kinds of secret, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")

# Keyword (in lower case) -> kind. Keywords of "assign" match in either case.
_KEYWORDS = {"password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "api_key": "assign", "apikey": "assign",
             "akia": "access", "ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github", "npm_": "npm"}
_PATTERNS = {
    "assign": re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE),
    "access": re.compile(rb"AKIA[A-Z0-9]+"),
    "hex": re.compile(rb"[0-9a-f]+"),
    "github": re.compile(rb"gh[pousr]_([A-Za-z0-9]+)"),
    "npm": re.compile(rb"npm_([A-Za-z0-9]+)"),
}
_LEAST = {"assign": 6, "access": 20, "hex": 24}
_HEX = bytes(ord("h") if chr(b) in "0123456789abcdef" else ord(" ") for b in range(256))
_HEX_RUN = b"h" * _LEAST["hex"]
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def has_checksum(body: bytes) -> bool:
    """Whether 36 characters end in the base-62 CRC-32 of the 30 before."""
    if len(body) != 36:
        return False
    number, digits = zlib.crc32(body[:30]), ""
    for _ in range(6):
        number, digit = divmod(number, 62)
        digits = _BASE62[digit] + digits
    return body[30:] == digits.encode()


def _counts(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= _LEAST[kind]
    return len(match[0]) >= _LEAST[kind] if kind in _LEAST else has_checksum(match[1])


def _scanner():
    """A function from UTF-8 text to its secrets as (kind, start, end) in bytes."""
    keywords = ahocorasick.Automaton()
    for word, kind in _KEYWORDS.items():
        keywords.add_word(word, (kind, len(word)))
    keywords.make_automaton()

    def scan(text: bytes) -> list[tuple[str, int, int]]:
        places = {kind: [] for kind in KINDS}
        for last, (kind, size) in keywords.iter(text.lower().decode("latin-1")):
            places[kind].append(last + 1 - size)
        found = []
        for kind, starts in places.items():
            end = 0
            for start in sorted(starts):
                if start >= end and (match := _PATTERNS[kind].match(text, start)):
                    end = match.end()
                    if _counts(kind, match):
                        found.append((kind, start, end))
        digits, at = text.translate(_HEX), 0
        while (at := digits.find(_HEX_RUN, at)) >= 0:
            end = _PATTERNS["hex"].match(text, at).end()
            found.append(("hex", at, end))
            at = end
        return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))
    return scan


def _located():
    scan = _scanner()

    def spans(text):
        out, at, chars = [], 0, 0
        for kind, start, end in scan(text) if text else []:
            chars += len(text[at:start].decode())  # secrets are ASCII, so both ends are whole characters
            at = start
            out.append({"kind": kind, "start": chars, "end": chars + end - start})
        return out
    return spans


def _redacted(mark: bytes):
    def make():
        scan = _scanner()

        def redact(text):
            if text is None:
                return None
            out, at = [], 0
            for _, start, end in scan(text):
                if start >= at:
                    out += [text[at:start], mark]
                at = max(at, end)
            return (b"".join(out) + text[at:]).decode()
        return redact
    return make


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with an array column ``secrets`` of (kind, start, end), in code
    points with the end exclusive (it replaces a column of that name).

    Matches of one kind do not overlap, those of different kinds may. A match that is too
    short or fails its checksum is dropped, but still uses up its text. NULL and empty
    texts have no secrets.
    """
    return docs.withColumn("secrets", text_function(_located, "array<struct<kind:string,start:long,end:long>>")(F.col(text_col).cast("binary")))


def redact_secrets(docs: DataFrame, mark: str = "[secret]", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with every secret in the text replaced by ``mark``; overlapping
    secrets share one mark. NULL stays NULL."""
    return docs.withColumn(text_col, text_function(_redacted(mark.encode()), "string")(F.col(text_col).cast("binary")))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its secrets: counts by kind, where they are, and a digest of
    the kinds that have no checksum."""
    found = find_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    named = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    plain = F.filter("secrets", lambda s: s.kind.isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(named(plain), 256).alias("base_sha256"), named(F.col("secrets")).alias("spans"))
