"""Secret scans on keys and tokens made up for the tests: random bytes in the shape of real encodings."""

from __future__ import annotations

import base64
import json
import random

from terrasol.llm.secrets import find_secrets, is_private_key, scan_secrets

draw = random.Random(5)


def der(tag, body):
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + size + body


def number(size):
    return der(2, b"\x01" + draw.randbytes(size - 1))


# Made up: no such keys exist.
RSA = der(0x30, der(2, b"\0") + b"".join(number(n) for n in (128, 3, 128, 64, 64, 64, 64, 64)))
EC = der(0x30, der(2, b"\x01") + der(4, draw.randbytes(32)))
PKCS8 = der(0x30, der(2, b"\0") + der(0x30, der(6, b"\x2a\x86\x48") + der(5, b"")) + der(4, RSA))
SSH = b"openssh-key-v1\0" + b"".join(len(x).to_bytes(4) + x for x in (b"none", b"none", b"")) + (1).to_bytes(4) + draw.randbytes(80)


def encode(data, width=64):
    text = base64.b64encode(data).decode()
    return "\n".join(text[i : i + width] for i in range(0, len(text), width))


def token(header):
    part = lambda data: base64.urlsafe_b64encode(data).decode().rstrip("=")
    return ".".join([part(json.dumps(header).encode()), part(b'{"sub": "nobody"}'), part(draw.randbytes(32))])


def kinds(text):
    return [kind for _, kind, _ in find_secrets(text)]


def test_private_keys_are_confirmed_by_structure():
    for data in (RSA, EC, PKCS8, SSH):
        assert is_private_key(data)
        assert not is_private_key(data[:20])
        text = f"-----BEGIN PRIVATE KEY-----\n{encode(data)}\n-----END PRIVATE KEY-----\nwords after it"
        start, kind, end = next(found for found in find_secrets(text) if found[1] == 3)
        assert text[start:end].startswith(encode(data)[:40])
    assert 3 in kinds("key = " + RSA.hex())


def test_keys_of_indented_and_escaped_lines():
    for data in (RSA, EC, PKCS8, SSH):
        lines = encode(data).split("\n")
        for end in ("\n", "\n    ", "\r\n\t", "\\n", "\\r\\n", "\\\\n"):
            text = end.join(["key: -----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----", "words"])
            (start, end_of_key), = [(start, stop) for start, kind, stop in find_secrets(text) if kind == 3]
            assert start == text.index(lines[0])
            assert end_of_key >= text.index(lines[-1]) + len(lines[-1].rstrip("="))


def test_keys_after_other_long_lines():
    one, other = encode(RSA, 10_000).rstrip("="), encode(PKCS8, 10_000).rstrip("=")
    text = "\n  ".join(["keys:", "-" * 60, one, other, "x" * 50])
    assert [start for start, kind, _ in find_secrets(text) if kind == 3] == [text.index(one), text.index(other)]


def test_keys_of_short_lines():
    for data in (RSA, EC, PKCS8, SSH):
        for width in (16, 32, 40):
            lines = encode(data, width).split("\n")
            for end in ("\n", "\n    ", "\\n"):
                text = end.join(["key: -----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----", "words"])
                (start, stop), = [(start, stop) for start, kind, stop in find_secrets(text) if kind == 3]
                assert start == text.index(lines[0]) and stop >= text.index(lines[-1])


def test_key_files_in_base64():
    for data in (RSA, EC, PKCS8, SSH):
        file = f"-----BEGIN PRIVATE KEY-----\n{encode(data)}\n-----END PRIVATE KEY-----\n".encode()
        for width in (76, 100_000):
            lines = encode(file, width)
            text = f"data:\n  tls.key: {lines}\nkind\n"
            (start, stop), = [(start, stop) for start, kind, stop in find_secrets(text) if kind == 3]
            assert start == text.index(lines) and stop - start in range(len(lines) - 4, len(lines) + 1)
    public = f"-----BEGIN CERTIFICATE-----\n{encode(draw.randbytes(500))}\n-----END CERTIFICATE-----\n".encode()
    assert kinds(encode(public, 76)) == []


def test_token_headers_with_white_space():
    part = lambda data: base64.urlsafe_b64encode(data).decode().rstrip("=")
    for space in (b" ", b"\n", b"\r\n", b"\t", b"\n  "):
        header = b"{" + space + b'"alg": "HS256"}'
        assert 4 in kinds(f"x {part(header)}.{part(b'{}')}.{part(draw.randbytes(32))}")


def test_look_alikes_are_not_reported():
    assert kinds(encode(draw.randbytes(600))) == []
    assert kinds(base64.b64encode(b"\x30\x82\x02\x00" + draw.randbytes(100)).decode()) == []
    assert 4 in kinds("x " + token({"alg": "HS256", "typ": "JWT"}) + " y")
    assert kinds("x " + token({"typ": "JWT"}) + " y") == []


def test_patterns_and_positions():
    text = "é PassWord: 'abcdefghijkl' token=short api_key==0123456789abcdef0123 AKIA" + "A" * 14 + " AKIAABC"
    assert [(text[start:end], kind) for start, kind, end in find_secrets(text)] == [
        ("PassWord: 'abcdefghijkl", 0),
        ("api_key==0123456789abcdef0123", 0),
        ("0123456789abcdef0123", 2),
        ("AKIA" + "A" * 14, 1),
    ]
    assert kinds("paſſword=abcdefghijklmnop") == []


def test_operator_handles_odd_rows(odd_documents):
    assert scan_secrets(odd_documents.limit(0)).count() == 0
    assert {len(r.secrets) for r in scan_secrets(odd_documents.withColumnRenamed("lang", "secrets")).collect()} <= {0, 1}
