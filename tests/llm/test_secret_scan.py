"""Test secret scanning against reference regexes and synthetic keys.

All keys, tokens and passwords are synthetic, built from random bytes. None is a real credential.
"""

import base64
import hashlib
import random
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panhouse.llm.key_formats import detect_private_key_kind
from panhouse.llm.queries import read_corpus_table, secrets_report
from panhouse.llm.secret_scan import find_confirmed_spans, find_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_edge_case_documents

random_bytes = random.Random(0).randbytes

REFERENCE_RULES = {
    "assign": (
        "(?ai)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_der(tag, *parts):
    content = b"".join(parts)
    size = len(content).to_bytes(2).lstrip(b"\0")
    length = (
        bytes([len(content)]) if len(content) < 128 else bytes([128 + len(size)]) + size
    )
    return bytes([tag]) + length + content


def encode_length_prefixed(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def b64(data):
    return base64.b64encode(data).decode()


def armoured(data, line_end="\n"):
    label = "MADE UP KEY"
    lines = [
        f"-----BEGIN {label}-----",
        *textwrap.wrap(b64(data), 64),
        f"-----END {label}-----",
    ]
    return line_end.join(lines)


def make_jwt(header, signature_bytes):
    parts = (header.encode(), b'{"sub":"nobody"}', random_bytes(signature_bytes))
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ED25519_ALGORITHM_ID = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
KEYS = {
    "rsa": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(129)) for _ in range(8)),
    ),
    "dsa": encode_der(
        0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(40)) for _ in range(5))
    ),
    "ec": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "pkcs": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ED25519_ALGORITHM_ID,
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "openssh": b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_length_prefixed(random_bytes(51), random_bytes(144)),
    "openpgp": b"\x94\x58\x04" + random_bytes(87) + b"\xcd\x06nobody",
}
KEY_ENCODERS = [
    b64,
    bytes.hex,
    armoured,
    lambda key: armoured(key, r"\n"),
    lambda key: b64(armoured(key).encode()),
    lambda key: "\r\n  ".join(textwrap.wrap(b64(key), 44)),
]


@pytest.mark.parametrize("write", KEY_ENCODERS)
@pytest.mark.parametrize("kind", KEYS)
def test_detects_key_only_when_length_fields_are_valid(kind, write):
    encoded = write(KEYS[kind])
    spans = find_confirmed_spans(f"é😀 {encoded}\nand so on")
    assert [span[:3] for span in spans] == [(kind, 3, 3 + len(encoded))]
    for corrupted in (KEYS[kind][:-1], KEYS[kind] + b"\1"):
        assert not list(find_confirmed_spans(b64(corrupted)))


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        (
            "see.the_long_word_here."
            + make_jwt('{"alg":"HS256","typ":"JWT"}', 32)
            + ".",
            ["jwt"],
        ),
        (make_jwt('{ "alg": "RS256" }', 256), ["jwt"]),
        (make_jwt('{"alg":"HS256"}', 40), []),
        (make_jwt('{"alg":["HS256"]}', 32), []),
        (make_jwt("no header at all", 32), []),
        ("Authorization: Basic " + b64(b"nobody:not-real"), ["login"]),
        ("Basic understanding", []),
        (
            armoured(
                encode_der(0x30, ED25519_ALGORITHM_ID, encode_der(3, random_bytes(33)))
            ),
            [],
        ),
        (b64(random_bytes(300_000)), []),
        ("-----BEGIN X-----" * 20_000, []),
    ],
    ids=range(10),
)
def test_detects_jwts_and_basic_auth_without_false_positives(spark, text, kinds):
    (row,) = find_secrets(make_documents(spark, [text])).collect()
    assert [span.kind for span in row.spans if not span.is_base] == kinds


@settings(max_examples=1000)
@given(st.sampled_from(list(KEYS.values())), st.integers(0, 60), st.binary(max_size=6))
def test_corrupted_keys_do_not_crash_parsers(key, offset, patch):
    assert detect_private_key_kind(
        key[:offset] + patch + key[offset + len(patch) :]
    ) in (None, *KEYS)


def test_base_spans_match_reference_regexes(spark):
    fragments = [
        *"=: \"'\n😀",
        "ToKen",
        "toKen",
        "api_key",
        "AKIA",
        "A1B2C3D",
        "0a1b2c3d",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(3000)]
    for row in find_secrets(make_documents(spark, texts)).collect():
        assert [span[:3] for span in row.spans if span.is_base] == find_reference_spans(
            row.text
        )


def test_handles_edge_case_rows(spark):
    rows = find_secrets(make_edge_case_documents(spark)).collect()
    assert [(row.doc_id, row.text, row.spans) for row in rows] == [
        (*row, []) for row in EDGE_CASE_ROWS
    ]
    assert find_secrets(make_documents(spark, [])).isEmpty()


def test_query_reports_base_spans(spark, season_dir):
    expected = []
    for doc in read_corpus_table(spark, season_dir, "documents").collect():
        spans = find_reference_spans(doc.text)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        expected.append(
            (
                doc.doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert sorted(secrets_report(spark, season_dir).collect()) == sorted(expected)
