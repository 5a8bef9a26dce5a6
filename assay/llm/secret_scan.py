"""Secrets in texts: assigned credentials, access keys, hex keys, encoded keys and signed tokens.

Patterns alone flag any long random string. Longer encoded strings are therefore decoded and
reported only if their content has the structure of a key or a token.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.texts import text_slices
from assay.sources import read_raw


class Span(NamedTuple):
    start: int
    kind: str
    end: int


ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGNED_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
BASE_KINDS = ("assign", "access", "hex")
# The first line of encoded data; the letter of an escape such as \n before it is no part of it.
ENCODED = re.compile(r"(?!(?<=\\)[nrt])[A-Za-z0-9+/_-]{40,}")
ENCODED_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
# Lines may be indented, and in quoted strings their breaks are written as \n or \r\n.
LINE_BREAK = re.compile(r"(?:[ \t]*(?:\r?\n|(?:\\r)?\\n))+[ \t]*(?!-----)")
SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
# A whole run of such characters before a dot; a search never starts inside a run.
TOKEN_HEAD = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]++(?=\.)")
HEX_KEY = re.compile(r"(?:[0-9a-f]{2}){24,}|(?:[0-9A-F]{2}){24,}")
OPENSSH = b"openssh-key-v1\0"
# No key is longer: one of 16,384 bits takes about 12,000 bytes.
KEY_BYTES = 1 << 16
# Enough for the names of the cipher and the function and for its options.
HEADER_BYTES = 768


def nested_lengths_fit(data: bytes) -> bool:
    """Whether ``data`` is one DER sequence whose inner elements fill it exactly, as in key files.

    The first element must be an integer (a version) or another sequence, and there must be at
    least two.
    """
    def element(at: int) -> tuple[int, int, int] | None:
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width], "big"), at + width
        return (tag, at, at + size) if at + size <= len(data) else None

    outer = element(0)
    if outer is None or outer[0] != 0x30 or outer[2] != len(data):
        return False
    at, tags = outer[1], []
    while at < outer[2]:
        inner = element(at)
        if inner is None:
            return False
        tags.append(inner[0])
        at = inner[2]
    return len(tags) >= 2 and tags[0] in (0x02, 0x30)


def key_lengths_fit(data: bytes) -> bool:
    """Whether ``data`` is an OpenSSH key: its magic, then length-prefixed cipher, function and options."""
    if not data.startswith(OPENSSH):
        return False
    at = len(OPENSSH)
    for _ in range(3):
        size = int.from_bytes(data[at:at + 4], "big")
        if at + 4 + size > len(data):
            return False
        at += 4 + size
    return at + 4 <= len(data)


def openssh_length(data: bytes) -> int:
    """Bytes of the OpenSSH key that ``data`` starts with; all of them if its lengths don't fit."""
    at, left = len(OPENSSH), 3
    while left:
        at, left = at + 4 + int.from_bytes(data[at:at + 4], "big"), left - 1
        if at + 4 > len(data):
            return len(data)
    # The number of public keys, these keys, and the private part.
    left, at = int.from_bytes(data[at:at + 4], "big") + 1, at + 4
    while left:
        if at + 4 > len(data):
            return len(data)
        at, left = at + 4 + int.from_bytes(data[at:at + 4], "big"), left - 1
    return min(at, len(data))


def is_key(data: bytes) -> bool:
    return nested_lengths_fit(data) or key_lengths_fit(data)


def decode64(text: str) -> bytes:
    """Standard or URL-safe base64, with or without line breaks and padding; empty if it is neither."""
    text = "".join(text.split()).rstrip("=").translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def encoded_lines(text: str, at: int, size: int) -> tuple[str, int]:
    """The encoded characters of ``size`` bytes from ``at`` on, without line breaks, and where they end."""
    left, parts = -(-size * 4 // 3), []
    while line := ENCODED_LINE.match(text, at, min(len(text), at + left)):
        parts.append(line[0])
        left, end = left - len(line[0]), line.end()
        gap = LINE_BREAK.match(text, end) if left else None
        if gap is None:
            break
        at = gap.end()
    return "".join(parts), end


def encoded_key_end(text: str, start: int) -> int | None:
    """Where the encoded key that starts at ``start`` ends, as its own lengths say; None if there is none."""
    head = decode64(text[start:start + 40])
    if head.startswith(OPENSSH):
        # The lengths at the start rule most false ones out before the rest is decoded.
        for size in (HEADER_BYTES, KEY_BYTES):
            codes, _ = encoded_lines(text, start, size)
            data = decode64(codes[:len(codes) - (len(codes) % 4 == 1)])
            if not key_lengths_fit(data):
                return None
        size = openssh_length(data)
    elif head[0] == 0x30:
        width = head[1] & 0x7F if head[1] & 0x80 else 0
        size = 2 + width + int.from_bytes(head[2:2 + width] if width else head[1:2], "big")
    else:
        return None
    if size > KEY_BYTES:
        return None
    codes, end = encoded_lines(text, start, size)
    if re.match(r"[A-Za-z0-9+/_]", text[end:end + 1]) or len(codes) < 40 or not is_key(decode64(codes)):
        return None
    return end + len(text[end:end + 2]) - len(text[end:end + 2].lstrip("="))


def encoded_keys(text: str) -> Iterator[Span]:
    """Keys in base64, in one piece or in lines."""
    at = 0
    while line := ENCODED.search(text, at):
        end = encoded_key_end(text, line.start())
        if end is not None:
            yield Span(line.start(), "key64", end)
        at = end or line.end()


def is_signed_token(text: str) -> bool:
    """Whether the first part decodes to a JSON header that names a signing algorithm."""
    try:
        header = json.loads(decode64(text.split(".")[0]))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def signed_tokens(text: str) -> Iterator[Span]:
    """Tokens of three parts whose first one is a signing header."""
    after = 0
    for run in TOKEN_HEAD.finditer(text):
        at = text.find("eyJ", max(run.start(), after), run.end())
        token = SIGNED.match(text, at) if at >= 0 else None
        if token:
            after = token.end()
            if is_signed_token(token[0]):
                yield Span(at, "jwt", after)


def base_spans(text: str) -> list[Span]:
    """Matches of the three plain patterns, each kind leftmost and without overlaps."""
    spans, lowered = [], text.lower()
    if any(hint in lowered for hint in ASSIGNED_HINTS):
        spans += [Span(m.start(), "assign", m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [Span(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    spans += [Span(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    return spans


def confirmed_spans(text: str) -> list[Span]:
    """Encoded keys (``key64``, ``keyhex``) and signed tokens (``jwt``) whose structure holds."""
    spans = list(encoded_keys(text))
    spans += [Span(m.start(), "keyhex", m.end()) for m in HEX_KEY.finditer(text) if is_key(bytes.fromhex(m[0]))]
    if "eyJ" in text:
        spans += signed_tokens(text)
    return spans


def in_order(spans: list[Span]) -> list[Span]:
    """By start, then base kinds as listed, then the others by name."""
    rank = {kind: i for i, kind in enumerate(BASE_KINDS)}
    return sorted(spans, key=lambda s: (s.start, rank.get(s.kind, len(rank)), s.kind, s.end))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs`` (``doc_id``, ``text``).

    ``spans`` is an array of (kind, start, end) in code points, end exclusive, ordered by start;
    it is empty for texts without secrets and for null texts.
    """
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in text_slices(batches):
            texts = batch.column("text").fill_null("").to_numpy(zero_copy_only=False)
            found = [[s._asdict() for s in in_order(base_spans(t) + confirmed_spans(t))] for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        scan, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")


def run_find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts of the plain kinds, a digest of their spans, and all spans."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return find_secrets(read_raw(spark, data_dir, "documents")).select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
