"""Structural validation that distinguishes private keys and signed tokens from random text."""

import base64
import json
import re

# DER tags
INTEGER = 0x02
OCTETS = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
CONSTRUCTED = 0x20
MAX_NESTING = 16

OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid JWT signature lengths in bytes, by algorithm. An RSA signature is as long as its key.
SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **{
        f"{scheme}{bits}": range(128, 1025)
        for scheme in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}

# Matches whitespace, including escaped line breaks in string literals.
_WHITESPACE_PATTERN = re.compile(r"\s+|\\[rn]")


def decode_base64(text: str) -> bytes:
    """Decode base64 that may be wrapped, URL-safe or unpadded. Return empty bytes if invalid."""
    encoded = _WHITESPACE_PATTERN.sub("", text).rstrip("=")
    try:
        return base64.b64decode(
            encoded + "=" * (-len(encoded) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""


def detect_private_key_format(data: bytes) -> str | None:
    """Return the format if the data is exactly one private key, else None (e.g. a public key)."""
    try:
        if data.startswith(OPENSSH_MAGIC):
            return _detect_openssh_format(data.removeprefix(OPENSSH_MAGIC))
        return _detect_der_format(data) if data[:1] == bytes([SEQUENCE]) else None
    except ValueError:
        return None


def is_signed_jwt(token: str) -> bool:
    """Check that the header names a known signing algorithm and the signature length matches it."""
    header, _, signature = map(decode_base64, token.split("."))
    try:
        return len(signature) in SIGNATURE_BYTES[json.loads(header)["alg"]]
    except (ValueError, LookupError, TypeError, RecursionError):
        return False


def _detect_der_format(data: bytes) -> str | None:
    [(_, fields)] = _parse_der_fields(data)
    tags = [tag for tag, _ in fields]
    has_version = fields[:1] in ([(INTEGER, b"\0")], [(INTEGER, b"\1")])
    if has_version and tags[:9] == [INTEGER] * 9:
        return "rsa_key"
    if has_version and tags == [INTEGER] * 6:
        return "dsa_key"
    if has_version and tags[1:2] == [OCTETS]:
        return "ec_key"
    if (
        has_version
        and tags[1:3] == [SEQUENCE, OCTETS]
        and _is_algorithm_identifier(fields[1][1])
    ):
        return "pkcs8_key"
    if tags == [SEQUENCE, OCTETS] and [tag for tag, _ in fields[0][1]] == [
        OBJECT_ID,
        SEQUENCE,
    ]:
        return "encrypted_key"
    return None


def _is_algorithm_identifier(fields: list) -> bool:
    return bool(fields) and fields[0][0] == OBJECT_ID


def _parse_der_fields(data: bytes, depth: int = 0) -> list[tuple[int, bytes | list]]:
    """Parse DER into (tag, bytes or nested fields) pairs. Lengths must be exact at every level."""
    fields, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length & 0x80:
            length_octets = length & 0x7F
            length = int.from_bytes(data[offset : offset + length_octets])
            offset = offset + length_octets
        if offset + length > len(data) or depth > MAX_NESTING:
            raise ValueError("a field does not fit into its parent")
        content = data[offset : offset + length]
        fields.append(
            (
                tag,
                _parse_der_fields(content, depth + 1) if tag & CONSTRUCTED else content,
            )
        )
        offset += length
    return fields


def _detect_openssh_format(data: bytes) -> str | None:
    """Check for three header fields, exactly one public/private key pair and an optional auth tag."""
    for _ in range(3):
        _, data = _read_length_prefixed(data)
    key_count, (public_key, remaining) = int.from_bytes(
        data[:4]
    ), _read_length_prefixed(data[4:])
    (algorithm, _), (private_key, auth_tag) = _read_length_prefixed(
        public_key
    ), _read_length_prefixed(remaining)
    return (
        "openssh_key"
        if key_count == 1 and algorithm and private_key and len(auth_tag) in (0, 16)
        else None
    )


def _read_length_prefixed(data: bytes) -> tuple[bytes, bytes]:
    end = 4 + int.from_bytes(data[:4])
    if end > len(data):
        raise ValueError("a string does not fit into its parent")
    return data[4:end], data[end:]
