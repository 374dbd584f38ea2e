"""Detect private keys and signed JWTs by validating the structure of decoded candidates."""

import base64
import binascii
import json
import re
from collections.abc import Iterator

# ASN.1 tags and the DER-encoded OIDs of key and encryption algorithms.
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
_RSA_OID = bytes.fromhex("2a864886f70d010101")
_RSA_PSS_OID = bytes.fromhex("2a864886f70d01010a")
_DSA_OID = bytes.fromhex("2a8648ce380401")
_EC_OID = bytes.fromhex("2a8648ce3d0201")
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
# Key lengths in bytes for X25519, X448, Ed25519 and Ed448.
_RAW_KEY_BYTES = {
    bytes.fromhex("2b656e"): 32,
    bytes.fromhex("2b656f"): 56,
    bytes.fromhex("2b6570"): 32,
    bytes.fromhex("2b6571"): 57,
}
_CURVE_KEY_BYTES = range(20, 73)

_OPENSSH_MAGIC = b"openssh-key-v1\0"
_OPENSSH_KEY_TYPES = (b"ssh-", b"ecdsa-", b"sk-")

# A DER key is a SEQUENCE that starts with a version (0 or 1) or an AlgorithmIdentifier.
_DER_LENGTH_PATTERN = rb"(?:[\x00-\x7f]|\x81.|\x82..|\x83...|\x84....)"
_KEY_PREFIX_PATTERN = re.compile(
    rb"\x30%b(?:\x02\x01[\x00\x01]|\x30%b\x06)|%b"
    % (_DER_LENGTH_PATTERN, _DER_LENGTH_PATTERN, _OPENSSH_MAGIC),
    re.DOTALL,
)

# Valid signature lengths in bytes for each JSON Web Signature (JWS) algorithm.
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(128, 1025)
    ),
}
_MAX_NESTING = 16

Element = tuple[int, "bytes | list[Element]"]


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not, ignoring an incomplete final byte."""
    unpadded = text.rstrip("=")
    unpadded = unpadded[:-1] if len(unpadded) % 4 == 1 else unpadded
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), b"-_", validate=True
        )
    except binascii.Error:
        return b""


def match_private_key(data: bytes, start: int = 0) -> tuple[str, int] | None:
    """Return the format and end offset of the private key at ``start`` in ``data``, if any.

    Returns None for public keys, certificates and keys with an invalid length at any depth.
    """
    try:
        if data.startswith(_OPENSSH_MAGIC, start):
            return _match_openssh_key(data, start)
        if data.startswith(bytes([_SEQUENCE]), start):
            (_, fields), end = _parse_der_element(data, start, depth=0)
            if key_format := _detect_der_key_format(fields):
                return key_format, end
    except ValueError:
        pass
    return None


def find_private_keys(data: bytes) -> Iterator[tuple[str, int, int]]:
    """Yield (format, start, end) for each private key found at any offset in ``data``."""
    offset = 0
    while prefix_match := _KEY_PREFIX_PATTERN.search(data, offset):
        offset = prefix_match.start() + 1
        if key_match := match_private_key(data, prefix_match.start()):
            key_format, offset = key_match
            yield key_format, prefix_match.start(), offset


def detect_jwt_algorithm(header: str, payload: str, signature: str) -> str | None:
    """Return the algorithm in the JWT header if the signature length is valid for it."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return None
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    if not isinstance(algorithm, str) or len(payload) % 4 == 1:
        return None
    has_valid_length = len(decode_base64(signature)) in _SIGNATURE_BYTES.get(
        algorithm, ()
    )
    return algorithm if has_valid_length else None


def _parse_der_element(data: bytes, offset: int, depth: int) -> tuple[Element, int]:
    """Return the element at ``offset`` and its end. Children must fill their parent exactly."""
    if offset + 2 > len(data) or depth > _MAX_NESTING:
        raise ValueError("cut or too deeply nested")
    tag = data[offset]
    length = data[offset + 1]
    offset = offset + 2
    if length & 0x80:
        length_bytes = data[offset : offset + (length & 0x7F)]
        length, offset = int.from_bytes(length_bytes), offset + (length & 0x7F)
        if length < 0x80 or not length_bytes[0]:
            raise ValueError("not the shortest form of a length")
    if offset + length > len(data):
        raise ValueError("longer than what holds it")
    content = data[offset : offset + length]
    is_constructed = tag & 0x20
    value = list(_parse_der_elements(content, depth + 1)) if is_constructed else content
    return (tag, value), offset + length


def _parse_der_elements(data: bytes, depth: int = 0) -> Iterator[Element]:
    offset = 0
    while offset < len(data):
        element, offset = _parse_der_element(data, offset, depth)
        yield element


def _detect_der_key_format(fields: list[Element]) -> str | None:
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS] and values[0] in (b"\0", b"\1"):
        return "pkcs8" if _wraps_key(_get_algorithm_oid(values[1]), values[2]) else None
    if tags == [_SEQUENCE, _OCTETS] and _get_algorithm_oid(values[0]).startswith(
        _PBE_OID_PREFIXES
    ):
        return "pkcs8-encrypted"
    return _detect_traditional_key_format(fields)


def _detect_traditional_key_format(fields: list[Element]) -> str | None:
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    if tags[:9] == [_INTEGER] * 9 and values[0] in (b"\0", b"\1"):
        modulus, p, q = (int.from_bytes(values[index]) for index in (1, 4, 5))
        return "pkcs1" if min(modulus, p, q) > 1 and modulus % (p * q) == 0 else None
    if tags == [_INTEGER] * 6 and values[0] == b"\0":
        p = int.from_bytes(values[1])
        q = int.from_bytes(values[2])
        return "dsa" if p > q > 1 and p % q == 1 else None
    if tags[:2] == [_INTEGER, _OCTETS] and values[0] == b"\1":
        return "sec1" if len(values[1]) in _CURVE_KEY_BYTES else None
    return None


def _get_algorithm_oid(identifier: list[Element]) -> bytes:
    return identifier[0][1] if identifier and identifier[0][0] == _OID else b""


def _wraps_key(algorithm_oid: bytes, key_data: bytes) -> bool:
    """Return whether ``key_data`` is exactly one key of the type given by ``algorithm_oid``."""
    [(tag, value)] = _parse_der_elements(key_data)
    if algorithm_oid in _RAW_KEY_BYTES:
        return tag == _OCTETS and len(value) == _RAW_KEY_BYTES[algorithm_oid]
    if algorithm_oid == _DSA_OID:
        return tag == _INTEGER
    expected_format = {_RSA_OID: "pkcs1", _RSA_PSS_OID: "pkcs1", _EC_OID: "sec1"}.get(
        algorithm_oid
    )
    return (
        bool(expected_format)
        and tag == _SEQUENCE
        and _detect_traditional_key_format(value) == expected_format
    )


def _match_openssh_key(data: bytes, start: int) -> tuple[str, int] | None:
    cipher, offset = _read_ssh_string(data, start + len(_OPENSSH_MAGIC))
    _kdf_name, offset = _read_ssh_string(data, offset)
    _kdf_options, offset = _read_ssh_string(data, offset)
    num_keys = int.from_bytes(data[offset : offset + 4])
    public_blob, offset = _read_ssh_string(data, offset + 4)
    private_blob, offset = _read_ssh_string(data, offset)
    key_type, _ = _read_ssh_string(public_blob, 0)
    if (
        num_keys != 1
        or not key_type.startswith(_OPENSSH_KEY_TYPES)
        or not private_blob
        or len(private_blob) % 8
    ):
        return None
    if cipher != b"none":
        return "openssh-encrypted", offset
    is_valid = (
        private_blob[:4] == private_blob[4:8]
        and _read_ssh_string(private_blob, 8)[0] == key_type
    )
    return ("openssh", offset) if is_valid else None


def _read_ssh_string(data: bytes, offset: int) -> tuple[bytes, int]:
    end = offset + 4 + int.from_bytes(data[offset : offset + 4])
    if end > len(data):
        raise ValueError("longer than what holds it")
    return data[offset + 4 : end], end
