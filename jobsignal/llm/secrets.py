"""Secrets in texts: patterns, and candidates whose inner structure holds."""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# Only candidates: what they decode to decides.
# In JSON, settings and source code, line breaks (and slashes) of a key are escaped, once or more.
PEM = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----((?:[A-Za-z0-9+/=\s]++|\\++[nr/\s])++)-----END \1-----")
ESCAPES = re.compile(r"\\+[nr]?")
SIGNED = re.compile(r"(?<![\w-])(eyJ[\w-]+)\.([\w-]+)\.([\w-]+)", re.A)
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}={0,2}")
KINDS = ["assign", "access", "hex", "pem", "signed", "key"]


def decoded(text: str) -> bytes:
    """Base64 in either alphabet, with or without padding; empty if it is none."""
    text = "".join(text.split()).rstrip("=").translate({45: 43, 95: 47})
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def der_values(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER values that fill ``data`` exactly, else None."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            size = length & 0x7F
            if not 0 < size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at : at + size]), at + size
        if at + length > len(data):
            return None
        out.append((tag, data[at : at + length]))
        at += length
    return out


def is_private_key(data: bytes) -> bool:
    """A DER private key (a sequence that begins with a small version number
    and whose other lengths fit), or an OpenSSH one."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, derivation and its options
            at += 4 + int.from_bytes(data[at : at + 4])
        return at + 4 <= len(data) and 0 < int.from_bytes(data[at : at + 4]) < 100
    outer = der_values(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = der_values(outer[0][1])
    return bool(inner) and len(inner) >= 3 and inner[0][0] == 2 and len(inner[0][1]) == 1 and inner[0][1][0] <= 3 and {t for t, _ in inner[1:]} & {0x02, 0x04} != set()


def is_signed_token(header: str, payload: str) -> bool:
    """The header names an algorithm and the payload is an object."""
    try:
        first, second = (json.loads(decoded(x)) for x in (header, payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(first, dict) and isinstance(first.get("alg"), str) and isinstance(second, dict)


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans as (start, index in ``KINDS``, kind:start:end), ordered; ends are exclusive."""
    found = [(0, m) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(1, m) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(2, m) for m in HEX.finditer(text)]
    if "-----BEGIN" in text:
        found += [(3, m) for m in PEM.finditer(text) if is_private_key(decoded(ESCAPES.sub("", m[2])))]
    if "eyJ" in text:
        found += [(4, m) for m in SIGNED.finditer(text) if is_signed_token(m[1], m[2])]
    for m in ENCODED.finditer(text):
        if is_private_key(decoded(m[0])) or re.fullmatch(r"(?:[0-9a-fA-F]{2})+", m[0]) and is_private_key(bytes.fromhex(m[0])):
            found.append((5, m))
    return sorted((m.start(), kind, f"{KINDS[kind]}:{m.start()}:{m.end()}") for kind, m in found)


COLUMNS = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` of every row of ``docs`` and the secrets in its whole text.

    ``assign``, ``access`` and ``hex`` spans follow from patterns.  ``pem``,
    ``signed`` and ``key`` spans are reported only if the candidate decodes to
    a private key or a signed token whose parts are consistent.  Null and
    empty texts have none.
    """

    @F.pandas_udf(COLUMNS)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = find_secrets(text or "")
            base = [s for _, kind, s in spans if kind < 3]
            counts = [sum(kind == k for _, kind, _ in spans) for k in range(3)]
            rows.append((*counts, hashlib.sha256(",".join(base).encode()).hexdigest(), ",".join(s for _, _, s in spans)))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in COLUMNS.split(", ")])

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")
