"""Tests for secret scanning. All credentials are fake and grant no access."""

import base64
import hashlib
import random
import re
import zlib

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_documents_df
from wirelake.llm.secret_scan import (
    BASE58,
    BASE62,
    BASE_DETECTORS,
    BECH32,
    CHECKED_DETECTORS,
    Scanner,
    scan_secrets,
)

SECRET_NAME_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
# (secret kind, regex, capture group to check, minimum length of that group)
RULES = [
    (
        "assign",
        SECRET_NAME_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def spans_without_a_prefilter(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number, alphabet, width):
    base = len(alphabet)
    return "".join(
        alphabet[number // base**exponent % base] for exponent in reversed(range(width))
    )


def test_prefilter_has_no_false_negatives(spark):
    rng = random.Random(0)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "secret",
        "toKen",
        "AKIA",
        "akia",
        "ABCDEFG",
        "é",
    ]
    parts += [
        "=",
        " = ",
        ":",
        '"',
        " ",
        "\n",
        "deadbeef",
        "0123456",
        "x",
        "\U0001f600",
        "İ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "f" * 100_000,
        *("".join(rng.choices(parts, k=60)) for _ in range(3000)),
    ]
    results = collect_by_id(
        scan_secrets(make_documents_df(spark, enumerate(texts)), BASE_DETECTORS)
    )
    assert len({span.kind for row in results.values() for span in row.secrets}) == len(
        RULES
    )
    for doc_id, text in enumerate(texts):
        assert list(map(tuple, results[doc_id].secrets)) == spans_without_a_prefilter(
            text
        )


def test_match_below_min_length_still_suppresses_overlapping_matches():
    assert Scanner(BASE_DETECTORS).spans("token=secret: not-a-real-one") == []
    assert Scanner(BASE_DETECTORS).spans("token secret: not-a-real-one") == [
        ("assign", 6, 28)
    ]


def test_detects_only_tokens_with_valid_checksums():
    body = "madeup" * 5
    body_with_checksum = body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)
    wallet_key = bytes.fromhex("0488ade4") + bytes(74)
    wallet_key += hashlib.sha256(hashlib.sha256(wallet_key).digest()).digest()[:4]
    # 32 bytes of 0x42, with their Bech32 checksum.
    age_key = encode_base_n(int.from_bytes(b"\x42" * 32) << 4, BECH32, 52) + "4egaex"
    secrets = {
        "github": f"ghp_{body_with_checksum}",
        "npm": f"npm_{body_with_checksum}",
        "age": f"age-secret-key-1{age_key}".upper(),
        "wallet": encode_base_n(int.from_bytes(wallet_key), BASE58, 111),
    }
    scanner = Scanner(CHECKED_DETECTORS)
    for kind, secret in secrets.items():
        assert scanner.spans(f"é {secret}.") == [(kind, 2, 2 + len(secret))]
        assert scanner.spans(f"{secret[:20]}7{secret[21:]}") == []


def test_pem_block_must_match_declared_der_length():
    def make_pem_block(data):
        format_boundary = "-----{} PRIVATE KEY-----".format
        return f"{format_boundary('BEGIN')}\n{base64.encodebytes(data).decode()}{format_boundary('END')}"

    der_bytes = b"\x30\x82\x01\x00" + bytes(256)
    scanner = Scanner(CHECKED_DETECTORS)
    assert scanner.spans(make_pem_block(der_bytes)) == [
        ("pem", 0, len(make_pem_block(der_bytes)))
    ]
    assert (
        scanner.spans(make_pem_block(der_bytes[:-3]) + make_pem_block(b"your key here"))
        == []
    )
