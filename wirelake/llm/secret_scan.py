"""Scan texts for credentials.

An Aho-Corasick automaton finds the keywords that secrets start with. A detector's regular
expression runs only at those positions, anchored at the keyword, and each match is then validated.
Validation uses the embedded checksum where the format has one, to avoid false positives.
"""

import base64
import binascii
import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from wirelake.llm.chunks import Columns, map_texts

# Encoding alphabets, and the generator of the Bech32 checksum (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Translation tables applied before keyword search. Hex strings have no fixed prefix, so they are
# matched as runs of zeros.
LOWERCASE_TABLE = bytes(range(256)).lower()
HEX_TO_ZERO_TABLE = bytes.maketrans(b"123456789abcdef", b"0" * 15)

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


@dataclass(frozen=True)
class Detector:
    """Detects one kind of secret. Matches of `pattern` must start with one of the ASCII `keywords`."""

    kind: str
    keywords: Sequence[str]
    pattern: re.Pattern[str]
    is_valid: Callable[[re.Match[str]], bool]
    reading: bytes = LOWERCASE_TABLE


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _has_crc32(match: re.Match[str]) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(match["check"], BASE62)


def _has_base58_check(match: re.Match[str]) -> bool:
    data = _decode_base_n(match[0], BASE58).to_bytes(82)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def _has_bech32_check(match: re.Match[str]) -> bool:
    prefix, _, digits = match[0].lower().rpartition("1")
    expanded_prefix = [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
    ]
    remainder = 1
    for value in (*expanded_prefix, *map(BECH32.index, digits)):
        top_bits = remainder >> 25
        remainder = (remainder & (2**25 - 1)) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (top_bits >> bit & 1)
    return remainder == 1


def _is_valid_pem_key(match: re.Match[str]) -> bool:
    """Check that a PEM body is an OpenSSH key or a DER sequence whose length matches its header."""
    try:
        data = base64.b64decode(match["body"])
    except binascii.Error:
        return False
    if len(data) < 32 or data[0] != 0x30:
        return data.startswith(b"openssh-key-v1")
    if data[1] < 0x80:
        return len(data) == 2 + data[1]
    header_length = 2 + data[1] - 0x80
    return len(data) == header_length + int.from_bytes(data[2:header_length])


# Secrets without a checksum: values assigned to sensitive names, access key ids and long hex strings.
BASE_DETECTORS = (
    Detector(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        lambda match: len(match[2]) >= 12,
    ),
    Detector(
        "access",
        ("AKIA",),
        re.compile("AKIA[A-Z0-9]+"),
        lambda match: len(match[0]) >= 18,
    ),
    Detector(
        "hex",
        ("0" * 16,),
        re.compile("[0-9a-f]+"),
        lambda match: len(match[0]) >= 16,
        HEX_TO_ZERO_TABLE,
    ),
)

_CRC32_TOKEN = "(?P<body>[A-Za-z0-9]{30})(?P<check>[A-Za-z0-9]{6})"

# Published formats with an embedded checksum or length field.
CHECKED_DETECTORS = (
    Detector(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile(f"gh[pousr]_{_CRC32_TOKEN}"),
        _has_crc32,
    ),
    Detector("npm", ("npm_",), re.compile(f"npm_{_CRC32_TOKEN}"), _has_crc32),
    Detector(
        "age",
        ("AGE-SECRET-KEY-1",),
        re.compile(f"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}"),
        _has_bech32_check,
    ),
    Detector(
        "wallet",
        ("xprv", "yprv", "zprv"),
        re.compile(f"[xyz]prv[{BASE58}]{{107}}"),
        _has_base58_check,
    ),
    Detector(
        "pem",
        ("-----BEGIN ",),
        re.compile(
            r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----"
            r"(?P<body>[A-Za-z0-9+/=\s]++)-----END \1-----",
            re.ASCII,
        ),
        _is_valid_pem_key,
    ),
)


class Scanner:
    """Runs detectors over a text, using one keyword automaton per translation table."""

    def __init__(self, detectors: Sequence[Detector]) -> None:
        self._detectors = detectors
        self._automata = defaultdict(ahocorasick.Automaton)
        for detector_idx, detector in enumerate(detectors):
            automaton = self._automata[detector.reading]
            for keyword in detector.keywords:
                normalized = keyword.encode().translate(detector.reading).decode()
                automaton.add_word(
                    normalized,
                    [*automaton.get(normalized, []), (detector_idx, len(keyword))],
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        valid_spans = []
        last_match_end = [0] * len(self._detectors)
        for start, detector_idx in sorted(self._keyword_hits(text)):
            detector = self._detectors[detector_idx]
            if start >= last_match_end[detector_idx] and (
                match := detector.pattern.match(text, start)
            ):
                last_match_end[detector_idx] = match.end()
                if detector.is_valid(match):
                    valid_spans.append((detector.kind, *match.span()))
        return valid_spans

    def _keyword_hits(self, text: str) -> Iterator[tuple[int, int]]:
        # Encode one byte per code point so that byte offsets match offsets in the original text.
        ascii_bytes = text.encode("ascii", "replace")
        for table, automaton in self._automata.items():
            for end_idx, entries in automaton.iter(
                ascii_bytes.translate(table).decode()
            ):
                yield from (
                    (end_idx + 1 - length, detector_idx)
                    for detector_idx, length in entries
                )


def scan_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = BASE_DETECTORS + CHECKED_DETECTORS
) -> DataFrame:
    """Return each document's `secrets`, a possibly empty array of (`kind`, `start`, `end`) spans.

    A span covers the full match, in code points, with an exclusive end. Each detector takes the
    leftmost non-overlapping matches and drops those that fail validation. Spans of different kinds
    may overlap. They are sorted by start, then by detector order. Secret values are never output.
    """
    scanner = Scanner(detectors)

    def scan(texts: pa.Array) -> Columns:
        return {
            "secrets": pa.array(
                map(scanner.spans, texts.to_pylist()), pa.list_(_SPAN_TYPE)
            )
        }

    return map_texts(
        docs, scan, "secrets array<struct<kind: string, start: long, end: long>>"
    )
