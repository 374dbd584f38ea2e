"""All keys, tokens and passwords in this module are synthetic test data, not real credentials."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.key_formats import match_private_key
from skyledger.llm.secret_scan import find_secrets, redact_secrets, scan
from tests.llm.corpus import (
    run_duckdb_query,
    make_documents_df,
    values,
    with_conflicting_columns,
)

RANDOM_BYTES = random.Random(0).randbytes(64)


def encode_der(tag, *parts):
    content = b"".join(parts)
    length_bytes = len(content).to_bytes(2).lstrip(b"\0")
    length_field = (
        bytes([len(content)])
        if len(content) < 128
        else bytes([128 + len(length_bytes)]) + length_bytes
    )
    return bytes([tag]) + length_field + content


def integers(*numbers):
    return b"".join(encode_der(2, n.to_bytes(n.bit_length() // 8 + 1)) for n in numbers)


def encode_algorithm_identifier(oid_hex):
    return encode_der(0x30, encode_der(6, bytes.fromhex(oid_hex)))


def encode_ssh_strings(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def b64(data):
    return base64.b64encode(data).decode()


def encode_pem(label, data):
    lines = textwrap.wrap(b64(data), 64)
    return "\n".join([f"-----BEGIN {label}-----", *lines, f"-----END {label}-----"])


def encode_jwt(header, signature):
    parts = json.dumps(header).encode(), b'{"sub":"1"}', signature
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P, Q = 2**521 - 1, 2**607 - 1
RSA_PRIVATE_KEY = encode_der(0x30, integers(0, P * Q, 65537, 5, P, Q, 7, 11, 13))
SSH_PUBLIC_KEY = encode_ssh_strings(b"ssh-ed25519", RANDOM_BYTES[:32])
KEYS = [
    ("pkcs1", RSA_PRIVATE_KEY),
    (
        "pkcs8",
        encode_der(
            0x30,
            integers(0),
            encode_algorithm_identifier("2a864886f70d010101"),
            encode_der(4, RSA_PRIVATE_KEY),
        ),
    ),
    (
        "pkcs8",
        encode_der(
            0x30,
            integers(0),
            encode_algorithm_identifier("2b6570"),
            encode_der(4, encode_der(4, RANDOM_BYTES[:32])),
        ),
    ),
    (
        "pkcs8-encrypted",
        encode_der(
            0x30,
            encode_algorithm_identifier("2a864886f70d01050d"),
            encode_der(4, RANDOM_BYTES),
        ),
    ),
    (
        "sec1",
        encode_der(
            0x30,
            integers(1),
            encode_der(4, RANDOM_BYTES[:32]),
            encode_der(0xA0, encode_der(6, b"\x2b\x81\x04\0\x0a")),
        ),
    ),
    ("dsa", encode_der(0x30, integers(0, 2 * P + 1, P, 2, 3, 4))),
    (
        "openssh",
        b"openssh-key-v1\0"
        + encode_ssh_strings(b"none", b"none", b"")
        + (1).to_bytes(4)
        + encode_ssh_strings(
            SSH_PUBLIC_KEY,
            b"samesame"
            + SSH_PUBLIC_KEY
            + encode_ssh_strings(RANDOM_BYTES, b"")
            + b"\1\2\3\4\5",
        ),
    ),
]
KEY_ENCODERS = [
    b64,
    lambda key: key.hex().upper(),
    lambda key: key.hex(":"),
    lambda key: "\n  ".join(textwrap.wrap(b64(key), 64)),
    lambda key: encode_pem("PRIVATE KEY", key),
    lambda key: encode_pem("PRIVATE KEY", key).replace("\n", r"\n"),
    lambda key: b64(encode_pem("PRIVATE KEY", key).encode()),
]
NON_SECRET_SAMPLES = [
    b64(RANDOM_BYTES),
    encode_pem("RSA PRIVATE KEY", RANDOM_BYTES),
    encode_pem("RSA PRIVATE KEY", RSA_PRIVATE_KEY[:-3]),
    encode_pem("RSA PUBLIC KEY", encode_der(0x30, integers(P * Q, 65537))),
    b64(encode_der(0x30, integers(0, P * Q + 2, 65537, 5, P, Q, 7, 11, 13))),
    b64(
        encode_der(
            0x30,
            integers(0),
            encode_algorithm_identifier("2b6570"),
            encode_der(4, encode_der(4, RANDOM_BYTES[:31])),
        )
    ),
    b64(SSH_PUBLIC_KEY),
    encode_jwt({"alg": "HS256"}, RANDOM_BYTES[:40]),
    encode_jwt({"alg": "none"}, RANDOM_BYTES[:32]),
    encode_jwt({"alg": ["HS256"]}, RANDOM_BYTES[:32]),
    encode_jwt({"typ": "JWT"}, RANDOM_BYTES[:32]),
]


def test_detects_valid_keys_and_tokens_in_every_encoding(spark):
    cases = [
        ("private_key", format_name, encode(key))
        for format_name, key in KEYS
        for encode in KEY_ENCODERS
    ]
    cases += [
        ("signed_token", "HS256", encode_jwt({"alg": "HS256"}, RANDOM_BYTES[:32]))
    ]
    cases += [("signed_token", "RS256", encode_jwt({"alg": "RS256"}, RANDOM_BYTES * 4))]
    docs = make_documents_df(
        spark,
        [f"😀 is {secret}\nand so on" for _, _, secret in cases] + NON_SECRET_SAMPLES,
    )
    expected = [
        [(kind, 5, 5 + len(secret), format_name)] for kind, format_name, secret in cases
    ]
    findings = [
        [f for f in row if f.kind != "hex"]
        for row in values(docs, find_secrets("text"))
    ]
    assert findings == expected + [[]] * len(NON_SECRET_SAMPLES)


def test_detects_keys_on_consecutive_lines_separately():
    first = b64(KEYS[2][1])
    second = b64(RSA_PRIVATE_KEY)
    findings = scan(f"{first}\n{second}")
    assert [(finding.start, finding.format) for finding in findings] == [
        (0, "pkcs8"),
        (65, "pkcs1"),
    ]


@pytest.mark.parametrize("gap", ["\n", "\r\n  ", r"\n", " ", ""])
@pytest.mark.parametrize("spell", [bytes.hex, *KEY_ENCODERS[1:3]])
def test_detects_hex_keys_after_other_keys_and_public_data(spell, gap):
    public_keys = [
        (None, SSH_PUBLIC_KEY),
        (None, encode_der(0x30, integers(P * Q, 65537))),
    ]
    text, expected = "", []
    for format_name, data in (public_keys + KEYS) * 2:
        if format_name:
            expected.append(
                ("private_key", len(text), len(text + spell(data)), format_name)
            )
        text += spell(data) + gap
    assert [finding for finding in scan(text) if finding.kind != "hex"] == expected


@settings(deadline=None, max_examples=500)
@given(
    st.sampled_from(KEYS), st.integers(0, 60), st.binary(max_size=3), st.integers(0, 3)
)
def test_corrupted_keys_do_not_crash_parser(key, offset, inserted_bytes, removed_count):
    corrupted_key = key[1][:offset] + inserted_bytes + key[1][offset + removed_count :]
    key_match = match_private_key(corrupted_key)
    assert key_match is None or key_match[1] <= len(corrupted_key)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("é API_key\" = 'abcd-efg'", [("assign", 2, 22)]),
        ("password=short", []),
        ("token=secret: abcdefgh", []),
        ("ſecret=abcdefgh", []),
        ("AKIA" + "Z" * 11 + " AKIA" + "Z" * 12, [("access", 16, 32)]),
        ("token:" + "a1" * 16, [("assign", 0, 38), ("hex", 6, 38)]),
        ("a" * 31, []),
    ],
)
def test_scan_matches_secret_patterns(text, expected):
    assert [finding[:3] for finding in scan(text)] == expected


def test_redaction_changes_only_secrets(spark):
    long_text = (
        "word " * 500_000 + "-----BEGIN PRIVATE KEY-----" * 2000 + " " + "eyJ" * 100_000
    )
    cases = [
        f"a token={'f' * 40} b {b64(RSA_PRIVATE_KEY)} c",
        None,
        "",
        "clean",
        f"{long_text} passwd:12345678",
    ]
    docs = with_conflicting_columns(make_documents_df(spark, cases * 2))
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    expected = ["a [SECRET] b [SECRET] c", None, "", "clean", f"{long_text} [SECRET]"]
    assert values(redacted_df, "text") == expected * 2
    assert not redact_secrets(make_documents_df(spark, [])).collect()


def test_report_matches_regex_reference(spark, data_root):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    expected = []
    for doc_id, text in run_duckdb_query(
        data_root / "sf0.01", "SELECT doc_id, text FROM documents ORDER BY 1"
    ):
        findings = [
            (match.start(), kind, match.end())
            for kind, pattern, group, min_length in patterns
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        findings.sort(key=lambda span: span[0])
        spans = ",".join(f"{kind}:{start}:{end}" for start, kind, end in findings)
        counts = [spans.count(kind) for kind, *_ in patterns]
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert (
        sorted(queries.document_secrets(spark, str(data_root / "sf0.01")).collect())
        == expected
    )
