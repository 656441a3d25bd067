"""Secrets in texts: patterns first, then proof by structure.

Three patterns report whatever looks like a secret. Runs of base64 or hex and signed tokens
are reported only if their decoded bytes have the structure of a key: nested lengths that
fit to the byte, or a token header that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"
#: Kinds in report order: by pattern, then by structure.
PATTERN_KINDS = ("assign", "access", "hex")
STRUCTURE_KINDS = ("der_key", "ssh_key", "signed_token")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_ARMOUR = re.compile(r"-----BEGIN [A-Z0-9 ]+-----([A-Za-z0-9+/=\s]+)-----END [A-Z0-9 ]+-----")
_ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
_SSH_MAGIC = b"openssh-key-v1\0"


def _decode(run: str) -> Iterator[bytes]:
    """The bytes that a run of hex or base64 digits may stand for."""
    if len(run) % 2 == 0 and re.fullmatch(r"[0-9a-fA-F]+", run):
        yield bytes.fromhex(run)
    digits = run.rstrip("=").translate({45: "+", 95: "/"})
    if len(digits) % 4 != 1:
        try:
            yield base64.b64decode(digits + "=" * (-len(digits) % 4), validate=True)
        except binascii.Error:
            return


def _der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents that fill ``data`` exactly, or None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size > 127:
            width = size - 128
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def is_der_key(data: bytes) -> bool:
    """One ASN.1 sequence to the last byte, of an integer or a sequence and at least one more item."""
    outer = _der_items(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    inner = _der_items(outer[0][1])
    return (bool(inner) and len(inner) > 1 and inner[0][0] in (2, 0x30) and len(outer[0][1]) >= 24
            and all(tag != 0x30 or _der_items(content) is not None for tag, content in inner))


def is_ssh_key(data: bytes) -> bool:
    """Length-prefixed fields to the last byte, the first naming a key type; or a private key's magic."""
    if data.startswith(_SSH_MAGIC):
        return True
    fields, at = [], 0
    while at + 4 <= len(data):
        size = int.from_bytes(data[at:at + 4], "big")
        fields.append(data[at + 4:at + 4 + size])
        at += 4 + size
    return at == len(data) and len(fields) > 1 and fields[0].startswith((b"ssh-", b"ecdsa-", b"sk-"))


def is_token_header(run: str) -> bool:
    """A JSON object that names its signing algorithm."""
    try:
        header = json.loads(base64.urlsafe_b64decode(run + "=" * (-len(run) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of every secret, by start, then by kind as listed."""
    if not text:
        return []
    found = {("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12}
    found |= {("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18}
    found |= {("hex", *m.span()) for m in _HEX.finditer(text)}
    candidates = [(m.span(), "".join(m[1].split())) for m in _ARMOUR.finditer(text)]
    candidates += [(m.span(), m[0]) for m in _ENCODED.finditer(text)]
    for span, run in candidates:
        for data in _decode(run):
            found |= {(kind, *span) for kind, test in (("der_key", is_der_key), ("ssh_key", is_ssh_key)) if test(data)}
    found |= {("signed_token", *m.span()) for m in _SIGNED.finditer(text) if is_token_header(m[1])}
    order = (*PATTERN_KINDS, *STRUCTURE_KINDS).index
    return sorted(found, key=lambda x: (x[1], order(x[0]), x[2]))


def _cover(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with every stretch of secrets replaced by one mark."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if spans else text


def scan(table: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``, the spans found in ``text``, to every row; none for null or empty texts."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(x)] for x in texts],
                         dtype=object)

    return table.withColumn("secrets", spans(F.col(text).cast("string")))


def redact(table: DataFrame, text: str = "text") -> DataFrame:
    """Replace the secrets in ``text`` by ``[secret]``; every row stays, texts without secrets as they are."""

    @F.pandas_udf("string")
    def covered(texts: pd.Series) -> pd.Series:
        return pd.Series([_cover(x, find_secrets(x)) for x in texts], dtype=object)

    return table.withColumn(text, covered(F.col(text).cast("string")))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of the pattern spans, and all spans as text."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    line = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return scan(documents).select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(line(of(*PATTERN_KINDS)), 256).alias("base_sha256"), line(F.col("secrets")).alias("spans"))
