"""All credentials here are synthetic: the keys are structurally valid but contain random bytes."""

import base64
import json
import random
import re
from hashlib import sha256

import pytest

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillhouse.llm.jobs import secret_report
from tillhouse.llm.secret_scan import find_secrets, redact_secrets, scan_secrets

random_bytes = random.Random(1).randbytes

SECRET_NAME_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
REFERENCE_PATTERNS = {
    "assign": (
        SECRET_NAME_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def encode_der(tag, *parts):
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def encode_length_prefixed(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def armoured(data, label="PRIVATE KEY"):
    return f"-----BEGIN {label}-----\n{base64.encodebytes(data).decode()}-----END {label}-----"


def make_jwt(header, signature_length):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_length),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def find_validated_secrets(text):
    findings = find_secrets(text)
    return [
        (kind, text[start:end])
        for kind, start, end, _ in findings
        if kind not in REFERENCE_PATTERNS
    ]


ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(6, b"+ep"))
SSH_KEY_FIELDS = encode_length_prefixed(
    encode_length_prefixed(b"ssh-ed25519", random_bytes(32)), random_bytes(136)
)
PRIVATE_KEYS = {
    "rsa_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(129)) for _ in range(8)),
    ),
    "dsa_key": encode_der(
        0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(64)) for _ in range(5))
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ALGORITHM_IDENTIFIER,
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, random_bytes(9)), ALGORITHM_IDENTIFIER),
        encode_der(4, random_bytes(200)),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + b"\0\0\0\1"
    + SSH_KEY_FIELDS,
}


@pytest.mark.parametrize("kind", PRIVATE_KEYS)
def test_detects_private_key_in_every_encoding_unless_truncated(kind):
    def generate_encodings(data):
        yield armoured(data)
        yield armoured(data).replace("\n", "\\n")
        yield armoured(data).replace("\n", "\r\n    ")
        yield base64.b64encode(data).decode()
        yield base64.urlsafe_b64encode(data).decode().rstrip("=")
        yield base64.encodebytes(data).decode().strip()
        yield base64.b64encode(armoured(data).encode()).decode()
        yield data.hex().upper()

    for text in generate_encodings(PRIVATE_KEYS[kind]):
        assert find_validated_secrets(f"é😀 key: {text}\nmore text") == [(kind, text)]
    for text in generate_encodings(PRIVATE_KEYS[kind][:-3]):
        assert find_validated_secrets(text) == []


def test_encrypted_pem_key_requires_complete_cipher_blocks():
    headers = f"\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{random_bytes(16).hex().upper()}\n\n"
    complete, truncated = (
        armoured(random_bytes(n), "RSA PRIVATE KEY").replace("\n", headers, 1)
        for n in (96, 90)
    )
    assert find_validated_secrets(f"{complete} {truncated}") == [
        ("encrypted_key", complete)
    ]


def test_jwt_signature_length_must_match_header_algorithm():
    for token in (
        make_jwt({"alg": "HS256", "typ": "JWT"}, 32),
        make_jwt({"alg": "RS256"}, 256),
    ):
        assert find_validated_secrets(f"Bearer eye.{token}. Next") == [
            ("signed_token", token)
        ]
    for header in ({"alg": "HS384"}, {"alg": "none"}, {"alg": []}, {"a": 1}):
        assert find_validated_secrets(make_jwt(header, 32)) == []


def test_ignores_public_keys_and_other_encoded_data():
    public_key = encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(3, random_bytes(33)))
    nested_der = b""
    for _ in range(2000):
        nested_der = encode_der(0x30, nested_der)
    blobs = [
        public_key,
        nested_der,
        generate_text(1, 80).encode(),
        *(b"0" + random_bytes(n) for n in range(30, 400)),
    ]
    assert find_validated_secrets("\n\n".join(map(armoured, blobs))) == []


def test_report_base_findings_match_reference_patterns(spark, tmp_path):
    rng = random.Random(4)
    fragments = [*" \n=:'\"é😀", "Token", "API_KEY", "paſſwd", "toKen", "secret"]
    fragments += ["AKIA", "Q7" * 7, "c0ffee" * 2]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    rows = [
        *enumerate(texts),
        (600, f"{generate_text(1, 200_000)} password=hunter22"),
        *make_edge_case_rows(),
    ]
    rows += [
        (601, "eyJ" * 100_000),
        (602, "-----BEGIN A-----" * 20_000),
        (603, "a" * 500_000),
    ]
    add_conflicting_columns(create_documents_df(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    expected = []
    for doc_id, text in rows:
        findings = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
                REFERENCE_PATTERNS.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = [
            sum(pattern_index == i for _, pattern_index, _ in findings)
            for i in range(3)
        ]
        spans = ",".join(span for *_, span in findings)
        expected.append((doc_id, *counts, sha256(spans.encode()).hexdigest(), spans))
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
    assert_same_rows(secret_report(spark, str(tmp_path)).collect(), expected)


def test_redacts_all_secrets_and_preserves_other_data(spark):
    before = f'é token = "{"ab12" * 10}" and {armoured(PRIVATE_KEYS["ec_key"])} AKIA{"Z" * 16}.'
    after = 'é token = "[REDACTED]" and [REDACTED] [REDACTED].'
    redacted_df = redact_secrets(
        add_conflicting_columns(
            create_documents_df(spark, [(1, before), *make_edge_case_rows()])
        )
    )
    expected_df = add_conflicting_columns(
        create_documents_df(spark, [(1, after), *make_edge_case_rows()])
    )
    assert redacted_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        redacted_df
    ) == collect_sorted_rows(expected_df)
    assert scan_secrets(redacted_df).filter("size(secrets) > 0").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(scan_secrets(create_documents_df(spark, []))).collect() == []
