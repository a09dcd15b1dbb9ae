"""Credentials inside encoded layers.  All credentials are made up for these tests."""

import base64
import gzip
import random
import re
import time
import zlib

import pytest

from eventlens.llm import secrets

SECRET = "password=hunter2hunter2"


def b64(data) -> str:
    return base64.b64encode(data.encode() if isinstance(data, str) else data).decode()


def encoded_parts(text: str) -> set[str]:
    return {text[a:b] for a, kind, b in secrets.find_secrets(text)[1] if kind == "encoded-assign"}


@pytest.mark.parametrize("before", ["", "a/", "ab/", "abc/", "x-", "id_", "https://h.io/", "https://h.io/v1/keys/", "Xy"])
@pytest.mark.parametrize("pack", [str.encode, lambda t: gzip.compress(t.encode()), lambda t: zlib.compress(t.encode())])
def test_encoded_secrets_behind_other_characters(before, pack):
    for after in ("", "-x", "/tail and more"):
        text = f"see {before}{b64(pack(SECRET))}{after}"
        assert encoded_parts(text), text
        assert b64(pack(SECRET)).rstrip("=")[4:-4] not in secrets.redact(text)


def test_every_gzip_member_is_read():
    members = gzip.compress(b"nothing in here") + gzip.compress(b"and " + SECRET.encode()) + gzip.compress(b"end")
    assert encoded_parts(f"x {b64(members)} y") == {b64(members).rstrip("=")}
    cut = gzip.compress(SECRET.encode() + random.Random(1).randbytes(900))[:-300]
    assert encoded_parts(b64(cut))


def test_layers_larger_than_a_piece(monkeypatch):
    monkeypatch.setattr(secrets, "PIECE_BYTES", 150_000)
    monkeypatch.setattr(secrets, "OVERLAP_BYTES", 1_000)
    filler = b"all quiet here\n" * (secrets.PIECE_BYTES // 15)
    for gap in (0, 7, 20):      # the secret before, on and after the border of the first piece
        inner = (filler + b"." * gap)[10:] + SECRET.encode() + b"\n" + filler
        assert len(encoded_parts(b64(gzip.compress(inner, 1)))) == 1


def plain_unescape(text: str) -> str:
    """One escape after the other until none is left."""
    while m := re.search(r"%([0-9A-Fa-f]{2})|\\u([0-9A-Fa-f]{4})", text):
        text = text[:m.start()] + chr(int(m[1] or m[2], 16)) + text[m.end():]
    return text


def test_escapes_are_undone_to_the_last():
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choice(["%", "%25", "\\", "\\u00", "u", "5c", "25", "4", "1", "%4", "z", "%5Cu0041", "é"])
                       for _ in range(rng.randrange(1, 14)))
        got = next(secrets._unescaped(text), None)
        assert (got[0] if got else text) == plain_unescape(text), text
        if got:     # decoding the source of each character gives that character
            assert all(plain_unescape(text[slice(*got[1](i, i + 1))]) == c for i, c in enumerate(got[0]))


def test_secrets_under_random_chains_of_encodings():
    rng = random.Random(7)
    escape = lambda sign, width: lambda t: "".join(f"{sign}{ord(c):0{width}x}" if rng.random() < 0.6 else c for c in t)
    ways = [b64, lambda t: b64(gzip.compress(t.encode())), lambda t: base64.urlsafe_b64encode(t.encode()).decode(),
            escape("%", 2), escape("\\u", 4)]
    for _ in range(300):
        text = f"the {SECRET} is"
        for way in rng.choices(ways, k=rng.randrange(1, 5)):
            text = "k " + way(text) + " end"
        found = [k for spans in secrets.find_secrets(text) for _, k, _ in spans]
        assert any(k.endswith("assign") for k in found), text


@pytest.mark.parametrize("text", [
    "%" + "25" * 30_000 + "41" * 20_000, "\\" + "u005c" * 20_000 + "u0041", "%" * 100_000, "V" * 100_000,
    "%41" * 33_000, "a\n" * 50_000, "deadbeef" * 12_000, b64("x" * 70_000), b64(b"x\x9c" * 37_000)])
def test_long_texts_full_of_layers_end_soon(text):
    start = time.process_time()
    secrets.find_secrets(text)
    assert time.process_time() - start < 8
