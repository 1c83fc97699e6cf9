"""Secrets in texts: known patterns, and encoded keys and tokens confirmed by their structure.

Patterns find assignments to names like ``password``, access key ids and long hex strings.
Long base64 and hex runs that no pattern names are decoded, and reported only when the bytes
parse as a key or a signed token: nested DER lengths that fill the whole value, the length-
prefixed fields of an SSH key, or a token header that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from railyard.llm.common import table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
# One of these stands in every assignment.
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
# A token: three encoded parts, the first of which starts like a JSON object.
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])e[wy][A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
# A long encoded run and the lines below it that hold nothing else, as in PEM bodies.
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}(?:\r?\n[A-Za-z0-9+/]+(?==*\r?(?:\n|\Z)))*={0,2}")

KINDS = ("assign", "access", "hex", "der_key", "ssh_key", "signed_token")


def _unbase64(text: str) -> bytes | None:
    plain = text.translate({45: "+", 95: "/", 10: None, 13: None}).rstrip("=")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return None


def _der_fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tagged values that fill ``data`` exactly, or None if the lengths do not add up."""
    fields, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size == 0x80:
            return None
        if size > 0x80:
            width = size & 0x7F
            size, at = int.from_bytes(data[at : at + width]), at + width
        if at + size > len(data):
            return None
        fields.append((tag, data[at : at + size]))
        at += size
    return fields


def is_der_key(data: bytes) -> bool:
    """Whether the bytes are one DER sequence shaped like a private or public key.

    A key starts with its version number (RSA, EC and PKCS#8 private keys) or with an
    algorithm sequence that begins with an object identifier, and a value follows.
    """
    outer = _der_fields(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    inner = _der_fields(outer[0][1])
    if not inner or len(inner) < 2:
        return False
    (tag, value), (follows, body) = inner[:2]
    if tag == 0x02 and len(value) == 1:
        return follows in (0x02, 0x04) and len(body) >= 16 or follows == 0x30 and bool(_der_fields(body))
    algorithm = _der_fields(value) if tag == 0x30 else None
    return bool(algorithm) and algorithm[0][0] == 0x06 and follows == 0x03


def is_ssh_key(data: bytes) -> bool:
    """Whether the bytes are an OpenSSH private key, or public key fields that fill them."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    fields, at = [], 0
    while at + 4 <= len(data):
        size = int.from_bytes(data[at : at + 4])
        fields.append(data[at + 4 : at + 4 + size])
        at += 4 + size
    return at == len(data) and len(fields) >= 2 and re.match(rb"(ssh|ecdsa|sk)-[a-z0-9@.-]+$", fields[0]) is not None


def is_signed_token(text: str) -> bool:
    """Whether the text has three parts, a JSON header naming an algorithm and a JSON body."""
    parts = text.split(".")
    if len(parts) != 3:
        return False
    try:
        header, claims = (json.loads(_unbase64(part) or b"") for part in parts[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def key_kind(run: str) -> str | None:
    """What key an encoded run decodes to, or None if it has no known structure."""
    decoded = [_unbase64(run)]
    if re.fullmatch(r"(?:[0-9a-fA-F]{2})+", run):
        decoded.append(bytes.fromhex(run))
    for data in filter(None, decoded):
        if is_der_key(data):
            return "der_key"
        if is_ssh_key(data):
            return "ssh_key"
    return None


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all secrets of a text, by start, then in the order of KINDS.

    Positions count code points; the end is exclusive. Spans of different kinds may overlap.
    A null text has none.
    """
    text = text or ""
    spans = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    spans += [(*m.span(), "signed_token") for m in TOKEN.finditer(text) if is_signed_token(m[0])]
    for m in ENCODED.finditer(text):
        for run in dict.fromkeys((m[0], m[0].splitlines()[0])):
            if kind := key_kind(run):
                spans.append((m.start(), m.start() + len(run), kind))
                break
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


SPANS = "array<struct<start:int,end:int,kind:string>>"


def secret_spans(text):
    """Column of the secrets of a text column; see :func:`find_secrets`."""

    @pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("start", "end", "kind"), s)) for s in find_secrets(t)] for t in texts], dtype=object)

    return spans(text)


def redact(text: str | None) -> str | None:
    """The text with every secret replaced by its kind in brackets; overlapping ones by one mark."""
    parts, done = [], 0
    for start, end, kind in find_secrets(text):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return text if not parts else "".join(parts) + text[done:]


def redact_secrets(documents: DataFrame) -> DataFrame:
    """All documents with the secrets in ``text`` replaced; ``n_chars`` follows the new length.

    Null texts stay null. Documents without secrets are unchanged.
    """

    @pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(redact)

    clean = documents.withColumn("text", redacted("text"))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.length("text").cast(kind))
    return clean.select(documents.columns)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """``(doc_id, secrets)`` of every row; ``secrets`` is an array of start, end and kind.

    One row per input row; null and empty texts have an empty array. Other columns are
    ignored.
    """
    return documents.select("doc_id", secret_spans(F.col("text")).alias("secrets"))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document of the corpus: counts per pattern, all spans, and their digest."""
    found = scan_secrets(table(spark, root, "documents"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    patterns = F.filter("secrets", lambda s: s.kind.isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(patterns), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )
