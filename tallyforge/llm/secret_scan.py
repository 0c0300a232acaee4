"""Secrets in texts: keys, tokens and passwords, with their places.

Three patterns find assigned credentials, access key ids and long hexadecimal
strings. Other secrets have no fixed spelling, only a structure: candidates in
base64 or hexadecimal are decoded and reported only if the bytes parse as a key
encoding (nested DER lengths that add up, an OpenSSH key header) or if a signed
token's header is a JSON object that names its algorithm. A key in base64 may be
wrapped, indented or written with escaped line breaks; the lengths in its bytes
tell where it ends.

Places are code points, the end exclusive.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in report order. The first three are reported by their pattern alone.
KINDS = ("assign", "access", "hex", "signed_token", "der_key", "ssh_key")
PATTERN_KINDS = KINDS[:3]
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                      r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
# A text without any of these, in lower case, has no assigned credential, and one
# without a run of so many characters has no other secret.
NAMES = ("passw", "secret", "token", "apikey", "api_key")
SHORTEST_UNASSIGNED = 16
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")
# The first characters of a DER sequence and of SSH_MAGIC in base64. The n of an
# escaped line break isn't part of the key behind it.
KEY_START = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))(?:M[A-P]|b3BlbnNzaC1rZXktdjEA)"
                       r"(?=[A-Za-z0-9+/_-]{14})")
# Characters of a key and what may stand between them: white space, escaped or not,
# and the backslash of an escaped slash.
KEY_PART = re.compile(r"([A-Za-z0-9+/_-]+)(?:\s|\\+[nrt]|\\+(?=/))*")
KEY_LINES = re.compile(r"[A-Za-z0-9+/]+(?:\s*?(?:\n|\\n)[\x20\t]*[A-Za-z0-9+/]+)*")
PADDING = re.compile("={0,2}")
# Private keys in use have some 30 to 14,000 bytes.
SHORTEST_KEY, LONGEST_KEY = 30, 20_000
MIXED_HEX = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{64,}(?![0-9A-Fa-f])")
SSH_MAGIC = b"openssh-key-v1\0"
# A private key is a sequence that starts with its version, an integer of one byte. An
# encrypted one has the algorithm, a sequence, and then an octet string. Certificates and
# public keys, which are no secrets, start otherwise. Other parts are further integers,
# sequences, object ids, bit strings, nulls and tagged values.
SEQUENCE, INTEGER, OCTETS = 0x30, 0x02, 0x04
DER_PARTS = frozenset((INTEGER, SEQUENCE, OCTETS, 0x06, 0x03, 0x05, 0xA0, 0xA1))


def der_value(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the value at ``at``; None if its length doesn't fit."""
    if at + 2 > len(data):
        return None
    length, start = data[at + 1], at + 2
    if length & 0x80:
        size = length & 0x7F
        if not 1 <= size <= 4 or start + size > len(data):
            return None
        length, start = int.from_bytes(data[start:start + size], "big"), start + size
    return (data[at], start, start + length) if start + length <= len(data) else None


def is_der_key(data: bytes) -> bool:
    """One sequence that fills ``data`` and has the parts of a private key, whose lengths
    add up to it, one of them with 16 bytes or more."""
    outer = der_value(data, 0)
    if not outer or outer[0] != SEQUENCE or outer[2] != len(data):
        return False
    at, parts = outer[1], []
    while at < outer[2]:
        part = der_value(data, at)
        if not part or part[0] not in DER_PARTS:
            return False
        parts.append((part[0], part[2] - part[1]))
        at = part[2]
    plain = parts[0] == (INTEGER, 1) and len(parts) > 1
    encrypted = [tag for tag, _ in parts] == [SEQUENCE, OCTETS]
    return (plain or encrypted) and max(size for _, size in parts) >= 16


def key_kind(data: bytes) -> str | None:
    if data.startswith(SSH_MAGIC):
        return "ssh_key"
    return "der_key" if is_der_key(data) else None


def decode_base64(text: str) -> bytes:
    """The bytes of standard or URL-safe base64, padded or not; empty if it is neither."""
    text = re.sub(r"\s", "", text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def key_part(text: str, start: int, count: int) -> tuple[bytes, int]:
    """Up to ``count`` base64 characters from ``start``, decoded, and the place behind them."""
    parts, at, end = [], start, start
    while count > 0 and (part := KEY_PART.match(text, at)):
        parts.append(part[1][:count])
        count -= len(parts[-1])
        at, end = part.end(), part.start() + len(parts[-1])
    chars = "".join(parts)
    return decode_base64(chars[:-1] if len(chars) % 4 == 1 else chars), end


def ssh_key_size(data: bytes) -> int | None:
    """The size of the OpenSSH key that ``data`` starts with; None if it is cut off."""
    def number() -> int:
        return int.from_bytes(data[at:at + 4], "big")

    at = len(SSH_MAGIC)
    for _ in range(3):  # cipher, key derivation and its options
        at += 4 + number()
    strings = number() + 1  # public keys, then the private part
    at += 4
    while strings and at + 4 <= len(data):
        at, strings = at + 4 + number(), strings - 1
    return None if strings or at > len(data) else at


def key_at(text: str, start: int) -> tuple[str, int] | None:
    """Kind and end of the key whose base64 starts at ``start``; None if there is none."""
    if text[start] == "M":
        head, _ = key_part(text, start, 8)
        size = 2 + (head[1] & 0x7F if head[1] & 0x80 else 0) if len(head) == 6 else 0
        if not 2 <= size <= 6:
            return None
        size += int.from_bytes(head[2:size], "big") if size > 2 else head[1]
        if not SHORTEST_KEY <= size <= min(LONGEST_KEY, len(text) - start):
            return None
        data, end = key_part(text, start, -(-4 * size // 3))
        kind = "der_key" if is_der_key(data[:size]) else None
    else:
        data, end = key_part(text, start, 4 * LONGEST_KEY // 3)
        kind = "ssh_key" if data.startswith(SSH_MAGIC) else None
        if size := ssh_key_size(data):
            _, end = key_part(text, start, -(-4 * size // 3))
        else:
            end = KEY_LINES.match(text, start).end()
    return (kind, PADDING.match(text, end).end()) if kind else None


def is_token_header(part: str) -> bool:
    try:
        header = json.loads(decode_base64(part))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, by start and then kind."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    if max(map(len, text.split()), default=0) >= SHORTEST_UNASSIGNED:
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
        found += [("signed_token", *m.span()) for m in SIGNED_TOKEN.finditer(text)
                  if is_token_header(m[1])]
        at = 0
        while m := KEY_START.search(text, at):
            kind, at = key_at(text, m.start()) or (None, m.end())
            if kind:
                found.append((kind, m.start(), at))
        for m in MIXED_HEX.finditer(text):
            if len(m[0]) % 2 == 0 and (kind := key_kind(bytes.fromhex(m[0]))):
                found.append((kind, *m.span()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def redact(text: str, found: list[tuple[str, int, int]], mark: str = "[secret]") -> str:
    """``text`` with every run of overlapping spans replaced by ``mark``."""
    parts, at = [], 0
    for _, start, end in found:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


# A value after an equals sign or a quote is one; in prose it is if no word looks like it.
SET_VALUE = re.compile(r"""[^=:]*["']?\x20*(?:=|[:=]\x20*["'])""")
NO_WORD = re.compile(r"[0-9+/_=]|[a-z][A-Z]|[A-Z]{2}|[.-][A-Za-z]")


def is_credential(text: str, kind: str, start: int, end: int) -> bool:
    """False for an assigned value that is a plain word of prose, as in "the secret: friendship"."""
    if kind != "assign" or SET_VALUE.match(text, start, end):
        return True
    return bool(NO_WORD.search(text, text.index(":", start) + 1, end))


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def secret_spans(text: Column) -> Column:
    """An array of (kind, start, end) for a text column; empty for a null text."""
    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), span)) for span in find_secrets(t or "")]
                         for t in texts.to_pylist()], type=pa.list_(SPAN))
    return scan(text)


def redacted_text(text: Column) -> Column:
    """The text with its secrets replaced by a mark; null stays null.

    Plain words after a name like "secret:" stay.
    """
    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([t and redact(t, [span for span in find_secrets(t) if is_credential(t, *span)])
                         for t in texts.to_pylist()], pa.string())
    return clean(text)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) scanned: doc_id and its secrets in ``spans``."""
    return docs.select("doc_id", secret_spans(F.col("text")).alias("spans"))
