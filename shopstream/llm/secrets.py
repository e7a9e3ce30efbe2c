"""Secrets in text: pattern candidates, and encoded keys and signed tokens confirmed by their structure."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import small_batches, strings

#: Kinds in the order in which spans of equal start are listed. The first three are plain patterns.
KINDS = ("assign", "access", "hex", "signed_token", "private_key", "encoded_key")
REDACTED = "[REDACTED]"

_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(r"[A-Za-z0-9+/=_.-]{24,}")
_ENCODED = re.compile(r"[A-Za-z0-9+/_-]{32,}={0,2}")
#: Three parts of a dotted text; every part is tried as the first.
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(?=(([A-Za-z0-9_-]{8,}+)\.[A-Za-z0-9_-]{4,}+\.[A-Za-z0-9_-]*+))")
_PEM = re.compile(r"-----BEGIN ((?:[A-Z0-9]+ ){0,3}PRIVATE KEY)-----((?:[^-]|-(?!----))*)-----END \1-----")
#: Line breaks as string literals write them, and what else stands around the lines of a key there.
_ESCAPED_BREAK = re.compile(r"\\+[rn]")
_QUOTING = re.compile(r"[\s\\\"',]+")
#: Headers of an encrypted key, also where its lines were joined by blanks, and any other header line.
_ENCRYPTED = re.compile(r"Proc-Type:\s*4,\s*ENCRYPTED\s+DEK-Info:\s*[A-Za-z0-9-]+(?:,[0-9A-Fa-f]+)?(?!\S)")
_HEADER = re.compile(r"^[^\S\n]*[\"']?[A-Za-z][A-Za-z0-9-]*:.*$", re.MULTILINE)


def decode(text: str) -> bytes:
    """Bytes of a hex or base64 text, standard or URL-safe; empty if it is neither."""
    if len(text) % 2 == 0 and re.fullmatch(r"[0-9a-fA-F]+", text):
        return bytes.fromhex(text)
    plain = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def member(data: bytes, at: int) -> tuple[int, int]:
    """Where the content of the DER member at a position starts and ends; (-1, -1) without a whole length."""
    if at + 2 > len(data):
        return -1, -1
    size, start = data[at + 1], at + 2
    if size & 0x80:
        n = size & 0x7F
        if not 0 < n <= 4 or start + n > len(data):
            return -1, -1
        size, start = int.from_bytes(data[start : start + n], "big"), start + n
    return start, start + size


def nested_lengths_hold(data: bytes) -> bool:
    """Whether data is one DER sequence whose members fill it exactly and start with an integer or a sequence."""
    at, end = member(data, 0)
    if at < 0 or end != len(data) or data[at : at + 1] not in (b"\x02", b"\x30"):
        return False
    members = 0
    while 0 <= at < end:
        _, at = member(data, at)
        members += 1
    return at == end and members >= 2


def begins_key(head: bytes, size: int) -> bool:
    """Whether the first bytes of ``size`` bytes are those of a DER key or an SSH key, whose fields are each preceded by
    their length."""
    if size < 16:
        return False
    named = int.from_bytes(head[:4], "big")
    return (head.startswith(b"openssh-k") or head[:1] == b"\x30" and member(head, 0)[1] == size
            or 7 <= named <= 40 and named + 8 < size and head[4:].startswith((b"ssh-", b"ecdsa-")))


def is_key(data: bytes) -> bool:
    """Whether decoded bytes are a DER key or an SSH key."""
    return begins_key(data[:18], len(data)) and (data[:1] != b"\x30" or nested_lengths_hold(data))


def encoded_keys(text: str, a: int, b: int) -> Iterator[tuple[int, int]]:
    """Encoded keys in a part of a text. A slash is a digit of base64 but also ends a folder's name, so a key may start
    after any; the length in its first bytes tells where, so the rest is not decoded again for each slash."""
    for m in _ENCODED.finditer(text, a, b):
        start, end = m.span()
        size = len(m[0].rstrip("="))
        found = is_key(decode(m[0]))
        while not found and (slash := text.find("/", start, end - 24)) >= 0:
            size -= slash + 1 - start
            start = slash + 1
            head = decode(text[start : start + 24])
            found = (begins_key(head, size * 3 // 4) or begins_key(head, size // 2)) and is_key(decode(text[start:end]))
        if found:
            yield start, end


def is_private_key(body: str) -> bool:
    """Whether what stands between the marks of a private key is one: bare, with headers, or in a string literal.

    An encrypted body has no structure to check, so its headers decide.
    """
    bare, encrypted = _ENCRYPTED.subn("\n", _ESCAPED_BREAK.sub("\n", body))
    data = decode(_QUOTING.sub("", _HEADER.sub("", bare)))
    return len(data) >= 16 if encrypted else is_key(data)


def is_signed_header(text: str) -> bool:
    """Whether text decodes to the JSON header of a signed token."""
    try:
        header = json.loads(decode(text))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, kind and end of each finding; positions are characters, the end exclusive."""
    low = text.lower()
    if any(k in low for k in _KEYWORDS):
        yield from ((m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6)
    if "AKIA" in text:
        yield from ((m.start(), 1, m.end()) for m in _ACCESS.finditer(text))
    if "-----BEGIN " in text:
        yield from ((m.start(), 4, m.end()) for m in _PEM.finditer(text) if is_private_key(m[2]))
    for run in _LONG.finditer(text):
        a, b = run.span()
        yield from ((m.start(), 2, m.end()) for m in _HEX.finditer(text, a, b))
        if "." in run[0]:
            yield from ((m.start(), 3, m.end(1)) for m in _SIGNED.finditer(text, a, b) if is_signed_header(m[2]))
        yield from ((start, 5, end) for start, end in encoded_keys(text, a, b))


SPANS = "array<struct<start:long,kind:int,end:long>>"
_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))


def find_secrets(text: Column) -> Column:
    """Spans of secrets in a text column, by start and then kind (an index of ``KINDS``); none for null and empty."""
    def find(column: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("start", "kind", "end"), s, strict=True)) for s in sorted(set(spans(t)))]
                         for t in strings(column)], type=_ARROW)

    find.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(find, SPANS)(text)


def redact(text: str) -> str:
    """Text with each finding, or run of overlapping ones, replaced by one marker."""
    out, at = [], 0
    for start, _, end in sorted(spans(text)):
        if start >= at:
            out += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def redact_secrets(text: Column) -> Column:
    """Text column without its secrets. Null stays null, and text without findings stays as it is."""
    def clean(column: pa.Array) -> pa.Array:
        return pa.array([t and redact(t) for t in column.to_pylist()], type=pa.string())

    clean.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(clean, "string")(text)


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts of the plain patterns, their digest, and all spans as text."""
    small_batches(spark)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kinds = F.array(*map(F.lit, KINDS))

    def joined(found: Column) -> Column:
        def one(s: Column) -> Column:
            return F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])

        return F.array_join(F.transform(found, one), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return docs.select("doc_id", find_secrets(F.col("text")).alias("found")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(joined(F.filter("found", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )
