"""Secrets in texts: credentials by their form, and keys and signed tokens by the structure of what they encode.

A long run of base64 or hexadecimal characters is reported as a key or token only if its decoded bytes parse: nested lengths
of a DER key must add up, an OpenSSH key must open as such, and a signed token's header must be JSON that names
its algorithm.  Runs that merely look random are not reported for that, nor are public keys.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "der_key", "ssh_key", "signed_token")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: The end of a line and the next one's indent.  In JSON and in source code, the end of a line is written as an escape.
BREAK = r"(?:(?:\\r)?\\n|\r?\n)[\x20\t]*"
#: A short last line can belong to the block or be the next word of the text.
ENCODED = re.compile(
    r"(?:(?<![A-Za-z0-9+/_\\-])|(?<=\\n))[A-Za-z0-9+/_-]{16,}(?:\.[A-Za-z0-9_-]+){0,2}"
    rf"(?:{BREAK}[A-Za-z0-9+/]{{16,}})*(?P<last>{BREAK}[A-Za-z0-9+/]{{1,15}}(?![A-Za-z0-9+/_-]))?=*"
)


def _der_lengths_fit(data: bytes, depth: int = 0) -> bool:
    """Whether the bytes are DER elements end to end, constructed ones holding such elements again."""
    at = 0
    while at < len(data):
        if at + 2 > len(data) or depth > 8:
            return False
        tag, length, at = data[at], data[at + 1], at + 2
        if length > 0x80:
            more = length - 0x80
            length, at = int.from_bytes(data[at : at + more]), at + more
        elif length == 0x80:
            return False
        if at + length > len(data) or tag & 0x20 and not _der_lengths_fit(data[at : at + length], depth + 1):
            return False
        at += length
    return True


def _is_der_key(data: bytes) -> bool:
    """A private key of 32 bytes or more: a SEQUENCE over all bytes that opens with a version number, or an encrypted one.

    An encrypted key is an algorithm and an OCTET STRING.  A public key has a BIT STRING there and is no secret.
    """
    if len(data) < 32 or data[0] != 0x30 or not _der_lengths_fit(data):
        return False
    inner = 2 + (data[1] - 0x80 if data[1] > 0x80 else 0)
    if data[inner : inner + 2] == b"\x02\x01":
        return True
    return data[inner] == 0x30 and data[inner + 1] < 0x80 and data[inner + 2 + data[inner + 1] :][:1] == b"\x04"


def _is_ssh_key(data: bytes) -> bool:
    """An OpenSSH private key."""
    return data.startswith(b"openssh-key-v1\0")


def _decoded(text: str) -> bytes:
    text = re.sub(BREAK, "", text).rstrip("=").translate({45: 43, 95: 47})
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4))
    except binascii.Error:
        return b""


def _is_signed_token(text: str) -> bool:
    parts = text.split(".")
    if len(parts) != 3 or not text.startswith("ey"):
        return False
    try:
        header = json.loads(_decoded(parts[0]))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _key_kinds(found: str) -> list[str]:
    forms = [_decoded(found)]
    if re.fullmatch(r"[0-9a-fA-F]+", found) and len(found) % 2 == 0:
        forms.append(bytes.fromhex(found))
    return ["der_key" if _is_der_key(data) else "ssh_key" for data in forms if _is_der_key(data) or _is_ssh_key(data)]


def structural_spans(text: str) -> Iterator[tuple[int, str, int]]:
    """(start, kind, end) of encoded keys and signed tokens."""
    for m in ENCODED.finditer(text):
        ends = [m.end()] if m["last"] is None else [m.end(), m.start("last")]
        if "." in m[0]:
            if _is_signed_token(text[m.start() : ends[-1]]):
                yield m.start(), "signed_token", ends[-1]
            continue
        for end in ends:
            kinds = _key_kinds(text[m.start() : end])
            yield from ((m.start(), kind, end) for kind in kinds)
            if kinds:
                break


def form_spans(text: str) -> Iterator[tuple[int, str, int]]:
    """(start, kind, end) of assigned passwords and tokens, access keys and long hexadecimal numbers."""
    lower = text.lower()
    if any(word in lower for word in ("passw", "secret", "token", "api")):
        yield from ((m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8)
    if "AKIA" in text:
        yield from ((m.start(), "access", m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16)
    yield from ((m.start(), "hex", m.end()) for m in HEX.finditer(text))


def _listed(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in sorted(spans, key=lambda s: (s[0], KINDS.index(s[1]))))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_assign, n_access, n_hex, base_sha256, spans) of every row.

    ``spans`` lists kind:start:end of all finds in order of start, in code points with the end excluded, joined by
    commas; ``base_sha256`` is the hash of that list without the structural kinds.  NULL and empty texts have no
    finds.  Repeated rows are searched each for itself.  Other columns are not read.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                base = list(form_spans(text))
                kinds = [kind for _, kind, _ in base]
                rows.append((
                    *(kinds.count(kind) for kind in KINDS[:3]), hashlib.sha256(_listed(base).encode()).hexdigest(),
                    _listed(base + list(structural_spans(text))),
                ))
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[k] for r in rows], t) for k, t in enumerate(types))],
                [id_column, "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(
        search, f"{id_column} {id_type}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    return find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
