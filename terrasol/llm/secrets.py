"""Secrets in whole texts: patterns, and encoded keys and tokens confirmed by their structure.

Assigned passwords, access key ids and hex strings are found by pattern alone.  Long base64 and hex
strings are candidates only: they are decoded, and reported if the bytes parse as a private key (nested
lengths that add up), if they are a key file that holds such a key in base64 itself, or if a dotted triple starts
with the header of a signed token.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasol.llm.batches import bound_batches

KINDS = ("assign", "access", "hex", "key", "token")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
MIN_ASSIGNED = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")

# The shortest private key encodings take about this many characters.
MIN_ENCODED = 40
# Their first line may be this short.
MIN_LINE = 16
# Encoded keys of several lines may be indented, or stand in a quoted string with escaped line ends.
LINE_END = r"(?:\r?\n|(?:\\+r)?\\+n)(?:[\x20\t]|\\+t)*"
BETWEEN_LINES = re.compile(LINE_END)
# The letter of an escaped line end or tab belongs to no candidate; one may start right after it.
START = r"(?:(?<![A-Za-z0-9+/_-])(?!(?<=\\)[nrt])|(?<=\\[nrt]))"
BASE64 = re.compile(r"%s[A-Za-z0-9+/_-]{%d,}(?:%s[A-Za-z0-9+/_-]+)*={0,2}" % (START, MIN_LINE, LINE_END))
# Base64 of a whole key file, which starts with five hyphens and BEGIN.
KEY_FILE_HEAD = "LS0tLS1CRUdJT"
KEY_FILE = re.compile(r"%s%s[A-Za-z0-9+/_-]+(?:%s[A-Za-z0-9+/_-]+)*={0,2}" % (START, KEY_FILE_HEAD, LINE_END))
KEY_FILE_END = re.compile(rb"-----END [A-Z0-9 ]+-----")
ANY_HEX = re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-f]{2}){%d,}(?![0-9A-Za-z])" % MIN_ENCODED, re.IGNORECASE | re.ASCII)
# Base64 of a brace and a quotation mark, or of a brace and white space.
HEADER_STARTS = ("eyJ", "eyA", "ewo", "ew0", "ewk")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])((?:eyJ|eyA|ewo|ew0|ewk)[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
OPENSSH = b"openssh-key-v1\0"
# What tells an OpenSSH key stands within so many characters.
OPENSSH_HEAD = 4096


def decode64(text: str) -> bytes:
    """Bytes of standard or URL-safe base64, without an incomplete last group; empty if it isn't base64."""
    plain = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    plain = plain[: len(plain) - (len(plain) % 4 == 1)]
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4))
    except binascii.Error:
        return b""


def der_elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the DER elements that make up ``data`` exactly; else None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4:
                return None
            size, at = int.from_bytes(data[at : at + width]), at + width
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def outer_sequence(data: bytes) -> bytes | None:
    """Content of the DER sequence that ``data`` starts with; what follows it is ignored."""
    if len(data) < 2 or data[0] != SEQUENCE:
        return None
    width = data[1] & 0x7F if data[1] & 0x80 else 0
    size = int.from_bytes(data[2 : 2 + width]) if width else data[1]
    end = 2 + width + size
    return data[2 + width : end] if width <= 4 and end <= len(data) else None


def is_openssh_key(data: bytes) -> bool:
    if not data.startswith(OPENSSH):
        return False
    at = len(OPENSSH)
    for _ in range(3):  # cipher, key derivation and its options
        at += 4 + int.from_bytes(data[at : at + 4])
    return at + 4 <= len(data) and 1 <= int.from_bytes(data[at : at + 4]) <= 16


def is_private_key(data: bytes) -> bool:
    """True for the binary forms of private keys: PKCS #1, SEC 1, PKCS #8 plain or encrypted, and OpenSSH."""
    if is_openssh_key(data):
        return True
    body = outer_sequence(data)
    parts = der_elements(body) if body else None
    if not parts:
        return False
    tags = [tag for tag, _ in parts]
    if tags[0] == INTEGER and len(parts[0][1]) == 1:
        if len(tags) >= 6 and set(tags[:6]) == {INTEGER}:
            return True
        if tags[1:2] == [OCTETS]:
            return len(parts[1][1]) >= 16
        tags, parts = tags[1:], parts[1:]
    inner = der_elements(parts[0][1]) if tags[:2] == [SEQUENCE, OCTETS] else None
    return bool(inner) and inner[0][0] == OBJECT_ID


def encoded_size(head: bytes) -> int:
    """Base64 characters of the key that may start with these bytes; 0 if none does."""
    if OPENSSH.startswith(head):
        return OPENSSH_HEAD
    if len(head) < 6 or head[0] != SEQUENCE:
        return 0
    width = head[1] & 0x7F if head[1] & 0x80 else 0
    size = int.from_bytes(head[2 : 2 + width]) if width else head[1]
    return -(-4 * (2 + width + size) // 3) if width <= 4 else 0


def line_bounds(text: str, start: int, end: int) -> tuple[list[int], list[int]]:
    """Where the lines of a candidate start and end."""
    breaks = [(m.start(), m.end()) for m in BETWEEN_LINES.finditer(text, start, end)]
    return [start, *(after for _, after in breaks)], [*(before for before, _ in breaks), end]


def key_spans(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Private keys in joined lines of base64; each starts with a line, the first or a later one, and ends before the next key."""
    starts, ends = line_bounds(text, start, end)
    plain = "".join(text[i:j] for i, j in zip(starts, ends))
    keys, offset, free = [], 0, 0
    for line, (i, j) in enumerate(zip(starts, ends)):
        size = encoded_size(decode64(plain[offset : offset + 8])) if offset >= free else 0
        if size and is_private_key(decode64(plain[offset : offset + size])):
            keys.append(line)
            free = offset + (size if plain[offset] == "M" else 1)
        offset += j - i
    return [(starts[line], ends[after - 1]) for line, after in zip(keys, [*keys[1:], len(ends)])]


def key_file_end(text: str, start: int, end: int) -> int | None:
    """Where the last line of a base64-encoded key file ends; None if the file holds no private key."""
    starts, ends = line_bounds(text, start, end)
    data = decode64("".join(text[i:j] for i, j in zip(starts, ends)))
    last = KEY_FILE_END.search(data)
    inner = data[: last.end() if last else len(data)].decode("latin-1")
    if not any(key_spans(inner, *m.span()) for m in BASE64.finditer(inner)):
        return None
    left = -(-4 * len(inner) // 3)
    for i, j in zip(starts, ends):
        left -= j - i
        if left <= 0:
            return j
    return end


def is_token_header(text: str) -> bool:
    try:
        header = json.loads(decode64(text))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (position in KINDS) and end of all secrets, in this order; positions count code points."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    longest = max(map(len, text.split()), default=0)
    if longest >= MIN_LINE:
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        found += [(start, 3, end) for m in BASE64.finditer(text) if m.end() - m.start() >= MIN_ENCODED for start, end in key_spans(text, *m.span())]
    if KEY_FILE_HEAD in text:
        found += [(m.start(), 3, end) for m in KEY_FILE.finditer(text) if (end := key_file_end(text, *m.span()))]
    if longest >= MIN_ENCODED:
        found += [(m.start(), 3, m.end()) for m in ANY_HEX.finditer(text) if is_private_key(bytes.fromhex(m[0]))]
    if any(start in text for start in HEADER_STARTS):
        found += [(m.start(), 4, m.end()) for m in SIGNED.finditer(text) if is_token_header(m[1]) and decode64(m[2])]
    return sorted(found)


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def secret_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_secrets(text.as_py() or "")] for text in texts], SPANS)


def scan_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add all secrets of every whole text, by start and then kind; none for NULL and empty texts.

    Ends are exclusive.  Spans of different kinds may overlap.  A column named ``into`` is replaced.
    """
    bound_batches(docs.sparkSession)
    return docs.withColumn(into, F.arrow_udf(secret_spans, "array<struct<kind: string, start: bigint, end: bigint>>")(F.col(text)))
