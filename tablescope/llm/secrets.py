"""Secrets in texts, confirmed by the structure of what they encode.

Plain patterns find assignments of passwords and tokens, access key ids and long hexadecimal
runs. Beyond them, base64 and hexadecimal candidates are decoded and reported only if the
bytes parse as a key: nested ASN.1 lengths that fit exactly, the length-prefixed fields of an
SSH key, or the header of a signed web token.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.common import read
from tablescope.llm.tokens import small_groups

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
PLAIN = ("assign", "access", "hex")
KINDS = (*PLAIN, "token", "key", "ssh")
SIGNED = re.compile(r"(?<![\w-])(eyJ[\w-]{8,})\.[\w-]{4,}\.[\w-]*", re.ASCII)
# Lines of an encoded key may be indented, and their breaks escaped, as in YAML and JSON.
BREAK = re.compile(r"[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*")
ENCODED = re.compile(rf"(?<!\\(?=[nrt]))[A-Za-z0-9+/]{{40,}}(?:{BREAK.pattern}[A-Za-z0-9+/]{{40,}})*(?:{BREAK.pattern}[A-Za-z0-9+/]+)?={{0,2}}")
KEY_HEAD = re.compile("M|AAAA|b3Blbn|30|0000|6[Ff]70")  # how the bytes that a key begins with are written
PRIVATE = b"openssh-key-v1\0"
LARGEST = 1 << 16  # bytes of a key; the longest in use have a fifth of that


def is_asn1_key(data: bytes) -> bool:
    """Whether ``data`` is one ASN.1 sequence whose members' lengths fit it exactly, an integer or sequence first."""

    def member(at: int) -> tuple[int, int]:
        length, start = data[at + 1], at + 2
        if length > 128:
            start += length - 128
            length = int.from_bytes(data[at + 2 : start], "big")
        return start, start + length

    try:
        at, end = member(0)
        if data[0] != 0x30 or end != len(data) or data[at] not in (0x02, 0x30):
            return False
        count = 0
        while at < end:
            at, count = member(at)[1], count + 1
        return at == end and count > 1
    except IndexError:
        return False


def is_ssh_key(data: bytes) -> bool:
    """Whether ``data`` is an OpenSSH private key, or a public one whose field lengths fit it exactly."""
    if data.startswith(PRIVATE):
        return True
    at, fields = 0, []
    while at + 4 <= len(data):
        length = int.from_bytes(data[at : at + 4], "big")
        fields.append(data[at + 4 : at + 4 + length])
        at += 4 + length
    return at == len(data) and len(fields) > 1 and fields[0].startswith((b"ssh-", b"ecdsa-"))


def is_token_header(text: str) -> bool:
    """Whether ``text`` is the base64url form of a JSON object that names a signing algorithm."""
    try:
        header = json.loads(base64.urlsafe_b64decode(text + "=" * (-len(text) % 4)))
    except (ValueError, RecursionError):  # not JSON, or nested beyond any real header
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _from_hex(text: str) -> bytes:
    digits = len(re.match("[0-9A-Fa-f]*", text)[0])
    return bytes.fromhex(text[: digits - digits % 2])


def _from_base64(text: str) -> bytes:
    whole = text[: len(text) - (len(text) % 4 == 1)]
    return base64.b64decode(whole + "=" * (-len(whole) % 4))


def _asn1_size(data: bytes) -> int:
    """Bytes of the ASN.1 value that ``data`` begins with, by its own header; 0 for a length of over four bytes."""
    more = max(0, data[1] - 128)
    if more > 4:
        return 0
    return 2 + more + (int.from_bytes(data[2 : 2 + more], "big") if more else data[1])


def _ssh_sizes(data: bytes) -> Iterator[int]:
    """Places where a length-prefixed field of an SSH key ends, after the first one."""
    at, fields = (len(PRIVATE), 0) if data.startswith(PRIVATE) else (0, 3)
    while at + 4 <= len(data):
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        fields += 1
        if fields == 3:  # a private key has the number of its keys here
            at += 4
        elif fields > 4:
            yield at


def _key_at(lines: list[str], first: int) -> tuple[int, str] | None:
    """The line after the key that begins with line ``first``, and the key's kind.

    What follows a key may look like one more line of it, so the key ends where the lengths
    inside it say, which has to be the end of a line.
    """
    for decode, digits, size in ((_from_hex, 2, 1), (_from_base64, 4, 3)):
        head = decode(lines[first][:120])
        is_asn1, is_private = head[:1] == b"\x30", head.startswith(PRIVATE)
        if len(head) < 16 or not (is_asn1 or is_private or head[4:].startswith((b"ssh-", b"ecdsa-"))):
            continue
        sizes = [_asn1_size(head)] if is_asn1 else [LARGEST >> 6, LARGEST >> 3, LARGEST]  # read on only where a key needs it
        for most in sizes if sizes[0] <= LARGEST else []:
            last, length, ends = first, 0, {}
            while last < len(lines) and length * size // digits < most:
                length, last = length + len(lines[last]), last + 1
                if length % digits != 1:
                    ends[length * size // digits] = last
            data = decode("".join(lines[first:last]))
            for end in [most] if is_asn1 else _ssh_sizes(data):
                if end in ends and (is_asn1_key if is_asn1 else is_ssh_key)(data[:end]):
                    return ends[end], "key" if is_asn1 else "ssh"
            if last == len(lines):
                break
        if is_private:  # cut short, but still a secret
            return last, "ssh"
    return None


def _encoded_keys(text: str) -> Iterator[tuple[int, int, str]]:
    for m in ENCODED.finditer(text):
        breaks = [b.span() for b in BREAK.finditer(text, *m.span())]
        starts, ends = [m.start(), *(b for _, b in breaks)], [*(a for a, _ in breaks), m.end()]
        lines = [text[a:b].rstrip("=") for a, b in zip(starts, ends, strict=True)]
        k = 0
        while k < len(lines):
            found = _key_at(lines, k) if len(lines[k]) >= 40 and KEY_HEAD.match(lines[k]) else None
            if found:
                yield starts[k], ends[found[0] - 1], found[1]
            k = found[0] if found else k + 1


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """All secrets of a text as (start, end, kind), in code points, ordered by start and kind."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12] if "=" in text or ":" in text else []
    found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    found += [(*m.span(), "token") for m in SIGNED.finditer(text) if is_token_header(m[1])]
    found += _encoded_keys(text)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and ``spans``, an array of (start, end, kind).

    A null or empty text has no spans. Repeated rows are searched each by itself.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_groups(batches, "text"):
            rows = [[dict(zip(("start", "end", "kind"), s, strict=True)) for s in find_spans(t or "")] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(span))], names=["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<start: long, end: long, kind: string>>"
    return docs.selectExpr("cast(doc_id AS bigint) AS doc_id", "text").mapInArrow(search, schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of plain ones, a digest of their places, and all spans."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    plain = F.filter("spans", lambda s: s["kind"].isin(*PLAIN))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(read(spark, folder, "documents")).select(
        "doc_id", *map(number, PLAIN), F.sha2(joined(plain).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )
