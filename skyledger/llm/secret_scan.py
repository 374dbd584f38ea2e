"""Detect and redact credentials in text.

Three kinds are detected by regex alone: ``assign`` (a value assigned to a name such as password),
``access`` (an access key id) and ``hex`` (a long hexadecimal string). Two more are reported only
after structural validation: ``private_key``, in base64 or hex, with or without PEM armour, and
``signed_token``. Look-alikes, public keys and certificates are decoded but not reported as keys.

Null and empty texts have no findings, and redaction preserves nulls. Texts are scanned in linear
time without truncation. Duplicate rows are processed independently.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from skyledger.llm.batches import to_list_array, map_texts
from skyledger.llm.key_formats import (
    decode_base64,
    find_private_keys,
    match_private_key,
    detect_jwt_algorithm,
)

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token")
PLACEHOLDER = "[SECRET]"

_SECRET_NAME_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]"""
_ASSIGNMENT = re.compile(
    _SECRET_NAME_PATTERN + r""" *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{12,}")
_HEX = re.compile("[0-9a-f]{32,}")

# A line break and its indentation, either literal or escaped as in a quoted string.
_LINE_BREAK = r"[ \t]*+(?:\r?\n|(?:\\r)?\\n)[ \t]*+"
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_HEX_BYTE_PATTERN = "[0-9A-Fa-f]{2}"
_BASE64_RUN = re.compile(rf"{_BASE64_CHAR}{{32,}}+(?:{_LINE_BREAK}{_BASE64_CHAR}++)*+")
# The first byte of a DER sequence or an OpenSSH key.
_FIRST_HEX_BYTE_PATTERN = "(?:30|6[Ff])"
_HEX_RUN = re.compile(
    rf"(?<![0-9A-Fa-f]){_HEX_BYTE_PATTERN}(?:[: ]?(?:{_LINE_BREAK})?{_HEX_BYTE_PATTERN}){{24,}}+"
)
_BASE64_LINE = re.compile(rf"(?:(?<=\\)[nr])?+({_BASE64_CHAR}++)")
_HEX_BYTE = re.compile(_HEX_BYTE_PATTERN)
_PADDING = re.compile("={0,2}")
_PEM_HEADER = r"-----BEGIN [A-Z0-9 ]{0,20}PRIVATE KEY-----"
_PEM_FOOTER = r"-----END [A-Z0-9 ]{0,20}PRIVATE KEY-----"
_PEM_BLOCK = re.compile(
    rf"{_PEM_HEADER}((?:[\sA-Za-z0-9+/=]|\\[nr])*+){_PEM_FOOTER}", re.ASCII
)
_WHITESPACE = re.compile(r"\s|\\[nr]")
_SIGNED_TOKEN = re.compile(
    r"(?<![\w-])(?=(e[wy][\w-]{10,}+)\.([\w-]*+)\.([\w-]{43,}+))", re.ASCII
)
# The base64 prefix of a DER sequence or an OpenSSH key.
_KEY_PREFIX = re.compile("M[A-I]|b3BlbnNzaC1r")
# Enough base64 characters for the largest key in use (16,384-bit RSA), with headroom.
_MAX_KEY_CHARS = 1 << 14
# Matches every text that has a finding, with few false positives.
_PREFILTER_PATTERN = "|".join(
    [
        _SECRET_NAME_PATTERN,
        _ACCESS_KEY.pattern,
        _PEM_HEADER,
        f"{_BASE64_CHAR}{{32}}",
        rf"{_FIRST_HEX_BYTE_PATTERN}([:\s\\nr]*{_HEX_BYTE_PATTERN}){{8}}",
    ]
)

_FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long, format: string>>"
_FINDING_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "format": pa.string()}
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    format: str | None = None


def find_secrets(text: Column | str) -> Column:
    """Return an array of findings (kind, start, end, format), sorted by start, then ``KINDS`` order.

    Offsets are in code points and ``end`` is exclusive. ``format`` is the validated key encoding or
    signature algorithm. Findings of different kinds may overlap.
    """
    return map_texts(text, _find_secrets_in_batch, _FINDINGS_SCHEMA)


def redact_secrets(docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Replace secrets in the ``text`` column with ``placeholder``, merging overlapping findings."""
    redacted_text = map_texts("text", partial(_redact_batch, placeholder), "string")
    return docs.withColumn("text", coalesce(redacted_text, "text"))


def scan(text: str) -> list[Finding]:
    """Return the findings in a single text."""
    assignments = (
        m for m in _ASSIGNMENT.finditer(text) if len(m[1]) >= _MIN_ASSIGNED_LENGTH
    )
    match_iters = (assignments, _ACCESS_KEY.finditer(text), _HEX.finditer(text))
    findings = [
        Finding(kind, *m.span())
        for kind, matches in zip(PATTERN_KINDS, match_iters)
        for m in matches
    ]
    findings += _drop_nested_findings(
        [*_find_pem_keys(text), *_find_base64_keys(text), *_find_hex_keys(text)]
    )
    findings += _drop_nested_findings(list(_find_signed_tokens(text)))
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def _find_pem_keys(text: str) -> Iterator[Finding]:
    for block in _PEM_BLOCK.finditer(text):
        if key := match_private_key(decode_base64(_WHITESPACE.sub("", block[1]))):
            yield Finding("private_key", *block.span(), key[0])


def _find_base64_keys(text: str) -> Iterator[Finding]:
    """Find keys that start on any line of a base64 run, as well as base64-encoded PEM keys."""
    for run in _BASE64_RUN.finditer(text):
        lines = list(_BASE64_LINE.finditer(text, *run.span()))
        encoded = "".join(line[1] for line in lines)
        line_ends = np.cumsum([len(line[1]) for line in lines])
        decoded = decode_base64(encoded).decode("latin-1")
        keys = [
            (lines[0], 0, pem_key.format, pem_key.end)
            for pem_key in _find_pem_keys(decoded)
        ][-1:]
        for line, offset in zip(lines, [0, *line_ends]):
            if _KEY_PREFIX.match(line[1]):
                if key := match_private_key(
                    decode_base64(encoded[offset : offset + _MAX_KEY_CHARS])
                ):
                    keys.append((line, offset, *key))
        for line, offset, key_format, num_bytes in keys:
            encoded_end = offset + (4 * num_bytes + 2) // 3
            line_idx = np.searchsorted(line_ends, encoded_end)
            end = lines[line_idx].end() - int(line_ends[line_idx] - encoded_end)
            yield Finding(
                "private_key",
                line.start(1),
                _PADDING.match(text, end).end(),
                key_format,
            )


def _find_hex_keys(text: str) -> Iterator[Finding]:
    for run in _HEX_RUN.finditer(text):
        if keys := list(
            find_private_keys(bytes.fromhex("".join(_HEX_BYTE.findall(run[0]))))
        ):
            offsets = [
                hex_byte.start() for hex_byte in _HEX_BYTE.finditer(text, *run.span())
            ]
            for key_format, start, end in keys:
                yield Finding(
                    "private_key", offsets[start], offsets[end - 1] + 2, key_format
                )


def _find_signed_tokens(text: str) -> Iterator[Finding]:
    for token in _SIGNED_TOKEN.finditer(text):
        if algorithm := detect_jwt_algorithm(*token.groups()):
            yield Finding("signed_token", token.start(), token.end(3), algorithm)


def _drop_nested_findings(findings: list[Finding]) -> Iterator[Finding]:
    max_end = 0
    for finding in sorted(findings, key=lambda finding: (finding.start, -finding.end)):
        if finding.end > max_end:
            yield finding
            max_end = finding.end


def _scan_candidates(texts: pa.Array) -> Iterator[tuple[int, str, list[Finding]]]:
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    )
    for row, text in zip(
        candidate_rows.to_pylist(), texts.take(candidate_rows).to_pylist()
    ):
        if findings := scan(text):
            yield row, text, findings


def _find_secrets_in_batch(texts: pa.Array) -> pa.Array:
    row_indices, all_findings = [], []
    for row, _, findings in _scan_candidates(texts):
        row_indices += [row] * len(findings)
        all_findings += findings
    return to_list_array(
        pa.array(all_findings, _FINDING_TYPE), np.array(row_indices), len(texts)
    )


def _redact_batch(placeholder: str, texts: pa.Array) -> pa.Array:
    """Redact a batch of texts. Unchanged texts return null to avoid sending them back to the JVM."""
    redacted = [None] * len(texts)
    for row, text, findings in _scan_candidates(texts):
        parts, cursor = [], 0
        for finding in findings:
            if finding.start >= cursor:
                parts += [text[cursor : finding.start], placeholder]
            cursor = max(cursor, finding.end)
        redacted[row] = "".join(parts) + text[cursor:]
    return pa.array(redacted, pa.string())
