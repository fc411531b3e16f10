"""Tests for secret and PII detection. All keys, tokens, passwords, numbers and addresses are synthetic."""

import base64
import hashlib
import json
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_no_python_in_plan,
    collect_by_doc_id,
    make_edge_case_docs,
    table,
)
from ticketloom.llm import queries
from ticketloom.llm.boosting import fit_boosted_trees, margin_sql, predict_margins
from ticketloom.llm.pii import PiiModel, find_pii
from ticketloom.llm.pii_candidates import STRICT_KINDS
from ticketloom.llm.pii_examples import generate_synthetic_examples
from ticketloom.llm.secret_scan import PLAINTEXT_KINDS, confirm, find_secrets
from ticketloom.llm.spans import redact
from ticketloom.sources.tables import create_local_df


def digits(match: re.Match) -> list[int]:
    return [int(char) for char in reversed(match[0]) if char.isdigit()]


def passes_luhn(reversed_digits: list[int]) -> bool:
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    ) % 10 == 0


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(float(part) <= 255 for part in match[0].split(".")),
    ),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(digits(match)) <= 19 and passes_luhn(digits(match)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 10 <= len(digits(match)) <= 15),
}
# Prefilter: without it, the reference regexes take quadratic time to fail on long runs of letters or digits.
REQUIRED_CHARS = {"email": "@", "ip": "."}


def assert_report_matches_regex(report, texts: dict[int, str], rules: dict) -> None:
    """Assert that the report's counts, digests and spans match those of the reference regexes."""
    actual = collect_by_doc_id(
        report, *(f"n_{kind}" for kind in rules), "base_sha256", "spans"
    )
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, is_valid)) in enumerate(rules.items())
            if REQUIRED_CHARS.get(kind, "") in text
            for match in re.finditer(pattern, text)
            if is_valid(match)
        )
        expected_spans = [span for _, _, span in spans]
        counts = [
            sum(span.startswith(kind) for span in expected_spans) for kind in rules
        ]
        assert actual[doc_id][:-1] == (
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        ), text
        assert [
            span
            for span in actual[doc_id][-1].split(",")
            if span.split(":")[0] in rules
        ] == expected_spans


def make_fuzz_texts(fragments: list[str], count: int) -> dict[int, str]:
    rng = random.Random(1)
    return {
        100 + i: "".join(rng.choices(fragments, k=rng.randrange(16)))
        for i in range(count)
    }


def encode_der(tag: int, *contents: bytes) -> bytes:
    body = b"".join(contents)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def integers(*values: int) -> bytes:
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    )


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def armoured(label: str, data: bytes) -> str:
    return f"-----BEGIN {label}-----\n{base64.encodebytes(data).decode()}-----END {label}-----"


def web_token(header: dict, *sizes: int) -> str:
    parts = [json.dumps(header).encode(), *(b"\xfb" * size for size in sizes)]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_length_prefixed(*strings: bytes) -> bytes:
    return b"".join(len(string).to_bytes(4) + string for string in strings)


P, Q = 2**521 - 1, 2**607 - 1
RSA = encode_der(0x30, integers(0, P * Q, 65537, 5, P, Q, 6, 7, 8))
ED25519 = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
PKCS8 = encode_der(
    0x30, integers(0), ED25519, encode_der(4, encode_der(4, b"\x99" * 32))
)
OPENSSH = (
    b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_length_prefixed(b"\x88" * 51, b"\x99" * 136)
)
SECRETS = {
    armoured("RSA PRIVATE KEY", RSA): "private_key",
    armoured("PRIVATE KEY", PKCS8).replace("\n", "\\n"): "private_key",
    armoured("OPENSSH PRIVATE KEY", OPENSSH): "private_key",
    b64(encode_der(0x30, integers(1), encode_der(4, b"\x99" * 32))): "private_key",
    PKCS8.hex().upper(): "private_key",
    web_token({"alg": "HS256", "typ": "JWT"}, 20, 32): "web_token",
    web_token({"alg": "dir", "enc": "A256GCM"}, 0, 12, 40, 16): "web_token",
    b64(b64(b'{"password": "not-a-real-one"}').encode()): "wrapped_secret",
}
NON_SECRETS = [
    armoured("PUBLIC KEY", encode_der(0x30, ED25519, encode_der(3, b"\x99" * 33))),
    armoured("RSA PRIVATE KEY", RSA[:-3]),
    armoured("RSA PRIVATE KEY", b"paste your key here"),
    b64(encode_der(0x30, integers(0, P * Q + 2, 65537, 5, P, Q, 6, 7, 8))),
    web_token({"alg": "HS256", "typ": "JWT"}, 20, 31),
    web_token({"typ": "JWT", "kid": "1"}, 20, 32),
    b64(b"just some harmless words in base64"),
    "Basic understanding",
]


@pytest.fixture(scope="module")
def model(spark) -> PiiModel:
    return PiiModel.fit(generate_synthetic_examples(spark))


def test_sample_document_reports_match_regex(spark, data_dir, given_texts):
    assert_report_matches_regex(
        queries.secret_report(spark, data_dir), given_texts, SECRET_RULES
    )
    report = queries.personal_data_report(spark, data_dir)
    assert_no_python_in_plan(report)
    assert_report_matches_regex(report, given_texts, PII_RULES)


def test_detects_secrets_in_edge_case_rows(spark, odd_texts, no_docs):
    fragments = [
        "Token",
        "api_KEY",
        "paſſwd",
        "secret",
        "=",
        ":",
        " ",
        '"',
        "abcdef01" * 2,
    ]
    fragments += ["AKIA", "ABC123", "x", "😀", "\x01"]
    texts = (
        odd_texts
        | {50: "password=" + "a" * 200_000, 51: "token=12345678 " * 20_000}
        | make_fuzz_texts(fragments, 3000)
    )
    docs = make_edge_case_docs(spark, texts)
    assert_report_matches_regex(
        queries.span_report(docs, find_secrets(docs), PLAINTEXT_KINDS),
        texts,
        SECRET_RULES,
    )
    assert find_secrets(no_docs).isEmpty()


def test_detects_pii_in_edge_case_rows(spark, model, odd_texts, no_docs):
    fragments = [
        "a",
        "@",
        "b.c",
        ".",
        "+",
        "-",
        " ",
        "(",
        "_",
        "0",
        "1.",
        "0255.",
        "256",
        "4242",
        "42424242",
        "😀",
        "\x01",
    ]
    texts = (
        odd_texts
        | {50: "1 " * 100_000, 51: "7" * 200_000, 52: "a@b" + ".c" * 50_000}
        | make_fuzz_texts(fragments, 4000)
    )
    docs = make_edge_case_docs(spark, texts)
    assert_report_matches_regex(
        queries.span_report(docs, find_pii(docs, model), STRICT_KINDS), texts, PII_RULES
    )
    assert find_pii(no_docs, model).isEmpty()


def test_reports_only_structurally_valid_secrets(spark):
    texts = dict(
        enumerate(
            f"é😀 <{value}> z"
            for value in [*SECRETS, *NON_SECRETS, f"Basic {b64(b'ann:pw')}"]
        )
    )
    expected = (
        [f"[{kind.upper()}]" for kind in SECRETS.values()]
        + NON_SECRETS
        + ["Basic [BASIC_AUTH]"]
    )
    docs = table(spark, texts)
    assert collect_by_doc_id(redact(docs, find_secrets(docs)), "text") == dict(
        enumerate(f"é😀 <{value}> z" for value in expected)
    )


def test_corrupted_keys_do_not_raise():
    rng = random.Random(2)
    for _ in range(5000):
        data = bytearray(rng.choice([RSA, PKCS8, OPENSSH, b"\x30\x80" * 40]))
        data[rng.randrange(min(len(data), 30))] = rng.randrange(256)
        assert confirm(
            "base64", b64(data[: rng.choice([len(data), rng.randrange(40)])])
        ) in (None, "private_key")


def test_classifies_ambiguous_spans_by_context(spark, model):
    cases = {
        "Please call 202-555-0143 today": "Please call [LOCAL_PHONE] today",
        "Your order 202-555-0143 has left": None,
        "She was born on 04/07/1985.": "She was born on [BIRTH_DATE].",
        "The meeting of 04/07/1985 at 10:30:15 was short": None,
        "Ask ann [at] example [dot] org": "Ask [SPELLED_EMAIL]",
        "Ring +1 (202) 555-0143 or ann@example.org": "Ring [PHONE] or [EMAIL]",
        "Pay 4242 4242 4242 4242 12/31": "Pay [CARD_LIKE] 12/31",
        "To DE89 3704 0044 0532 0130 00 from 2001:db8::1f": "To [IBAN] from [IPV6]",
    }
    docs = table(spark, dict(enumerate(cases)))
    redacted = collect_by_doc_id(redact(docs, find_pii(docs, model)), "text")
    assert redacted == dict(
        enumerate(after or before for before, after in cases.items())
    )


def test_scores_are_accurate_and_calibrated_on_unseen_examples(spark, model):
    examples = generate_synthetic_examples(spark, 2000, seed=9)
    pii_ids = {row.doc_id for row in examples.filter(F.size("spans") > 0).collect()}
    spans = find_pii(examples, model).collect()
    flagged_ids = {span.doc_id for span in spans}
    assert len(flagged_ids & pii_ids) >= 0.97 * len(pii_ids) and len(
        flagged_ids - pii_ids
    ) <= 0.03 * len(flagged_ids)
    mean_probability, precision = np.mean(
        [(span.probability, span.doc_id in pii_ids) for span in spans], axis=0
    )
    assert mean_probability == pytest.approx(precision, abs=0.03)


def test_sql_margins_match_tree_predictions(spark):
    features = np.random.default_rng(3).integers(6, size=(300, 2))
    labels = ((features[:, 0] > 1) ^ (features[:, 1] > 3)).astype(int)
    trees = fit_boosted_trees(features, labels, trees=8)
    features_df = create_local_df(spark, features.tolist(), {"a": "int", "b": "int"})
    margins = np.array(
        features_df.selectExpr(margin_sql(trees, ["a", "b"])).collect()
    ).ravel()
    assert (
        np.allclose(margins, predict_margins(trees, features))
        and ((margins > 0) == labels).all()
    )
