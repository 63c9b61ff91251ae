"""Detect and redact credentials.

Three base patterns flag anything that looks like a password assignment, an access key or a long hex
string. Encoded data is reported only after structural validation: candidates are decoded from
base64 or hex and must parse as a private key or a signed token. Certificates, public keys and other
encoded data are therefore left intact. No shuffle is required.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from tillhouse.llm.blocks import apply_block_udf
from tillhouse.llm.key_formats import (
    decode_base64,
    is_signed_jwt,
    detect_private_key_format,
)
from tillhouse.llm.texts import text_or_empty

PLACEHOLDER = "[REDACTED]"

_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = (
    rf"""(?ai:{_SECRET_NAME_PATTERN})["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)"""
)

# Maps each base kind, in reporting order, to its regex and the minimum length of its "value" group.
BASE_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN), 6),
    "access": (re.compile("(?P<value>AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("(?P<value>[0-9a-f]{24,})"), 24),
}

_PEM_PATTERN = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----([A-Za-z0-9+/=\s\\]++)-----END \1-----"
)
_ENCRYPTED_PEM_PATTERN = re.compile(
    r"-----BEGIN ([A-Z]+ PRIVATE KEY)-----\s++Proc-Type: 4,ENCRYPTED\s++"
    r"DEK-Info: [A-Z0-9-]+-CBC,((?:[0-9A-Fa-f]{16})++)\s([A-Za-z0-9+/=\s]++)-----END \1-----"
)
_JWT_PATTERN = re.compile(r"(?a)(?<![\w-])(?=(e[wy][\w-]++\.[\w-]*+\.[\w-]++))")
_HEX_PATTERN = re.compile("[0-9A-Fa-f]{64,}")
_BASE64_PATTERN = re.compile("[A-Za-z0-9+/_-]{40,}={0,2}")
_WRAPPED_BASE64_PATTERN = re.compile(
    r"(?<![A-Za-z0-9+/])([A-Za-z0-9+/]{60,}+(?:\r?\n[A-Za-z0-9+/]{60,}+)*+={0,2})"
    r"(?:\r?\n[A-Za-z0-9+/]++={0,2})?"
)
# Every secret matches this pattern, so one linear-time RE2 pass rules out most documents.
_PREFILTER_PATTERN = (
    f"(?i:{_SECRET_NAME_PATTERN})|AKIA|-----BEGIN|[A-Za-z0-9+/_-]{{24}}"
)

SECRETS_SCHEMA = (
    "array<struct<kind string, start bigint, end bigint, value_start bigint>>"
)


class Secret(NamedTuple):
    """A finding spanning code points ``start`` to ``end``. Its name precedes ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` column listing each :class:`Secret` found in the text.

    Findings are sorted by start offset, with base kinds first on ties. Findings of different kinds
    may overlap. Null or empty text has no findings.
    """
    return docs.withColumn(
        "secrets", apply_block_udf(_scan_block, SECRETS_SCHEMA, text_or_empty())
    )


def redact_secrets(docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Replace each secret value in ``text`` with ``placeholder``, merging overlapping spans.

    All rows and columns are preserved. Text without secrets, including null, is unchanged. If an
    ``n_chars`` column exists, it is recomputed for the redacted rows.
    """

    def redact_block(texts: list[str]) -> list[str | None]:
        scanned = zip(texts, _scan_block(texts))
        return [
            _redact(text, secrets, placeholder) if secrets else None
            for text, secrets in scanned
        ]

    redacted = apply_block_udf(redact_block, "string", text_or_empty())
    updates = {"text": redacted, "n_chars": length(redacted)}
    return docs.withColumns(
        {
            name: coalesce(value, name)
            for name, value in updates.items()
            if name in docs.columns
        }
    )


def find_secrets(text: str) -> list[Secret]:
    """Return the base pattern matches and validated secrets in ``text``, sorted by start offset."""
    base_findings = [
        Secret(kind, *match.span(), match.start("value"))
        for kind, (pattern, min_length) in BASE_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match["value"]) >= min_length
    ]
    validated, max_end = [], 0
    for kind, start, end in sorted(
        _find_validated_secrets(text), key=lambda finding: (finding[1], -finding[2])
    ):
        if end > max_end:
            validated.append(Secret(kind, start, end, start))
            max_end = end
    return sorted(base_findings + validated, key=lambda secret: secret.start)


def _scan_block(texts: list[str]) -> list[list[Secret]]:
    candidate_mask = pc.match_substring_regex(
        pa.array(texts, pa.large_string()), _PREFILTER_PATTERN
    ).to_pylist()
    return [
        find_secrets(text) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def _find_validated_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    for match in _JWT_PATTERN.finditer(text):
        if is_signed_jwt(match[1]):
            yield "signed_token", *match.span(1)
    for match in _ENCRYPTED_PEM_PATTERN.finditer(text):
        # Ciphertext is opaque, so only check that its length is a multiple of the block (IV) size.
        if (data := decode_base64(match[3])) and len(data) % len(
            bytes.fromhex(match[2])
        ) == 0:
            yield "encrypted_key", *match.span()
    for data, span in _decode_candidates(text):
        if kind := detect_private_key_format(data):
            yield kind, *span
        elif (
            data
            and data.isascii()
            and (nested := next(_find_validated_secrets(data.decode()), None))
        ):
            yield nested[0], *span


def _decode_candidates(text: str) -> Iterator[tuple[bytes, tuple[int, int]]]:
    """Yield the decoded bytes and span of each PEM, base64 or hex candidate."""
    for match in _PEM_PATTERN.finditer(text):
        yield decode_base64(match[2]), match.span()
    for match in _BASE64_PATTERN.finditer(text):
        yield decode_base64(match[0]), match.span()
    for match in _WRAPPED_BASE64_PATTERN.finditer(text):
        # The trailing segment may be the last base64 line or an unrelated word, so try both.
        for group in (0, 1):
            if "\n" in match[group]:
                yield decode_base64(match[group]), match.span(group)
    for match in _HEX_PATTERN.finditer(text):
        if len(match[0]) % 2 == 0:
            yield bytes.fromhex(match[0]), match.span()


def _redact(text: str, secrets: list[Secret], placeholder: str) -> str:
    parts, max_end = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start >= max_end:
            parts += [text[max_end:start], placeholder]
        max_end = max(max_end, end)
    return "".join([*parts, text[max_end:]])
