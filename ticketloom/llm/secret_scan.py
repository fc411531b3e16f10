"""Detect credentials in text: plaintext ones by regex, and encoded ones by decoding and validating their structure."""

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, length, regexp_replace, when

from ticketloom.llm.documents import texts
from ticketloom.llm.key_formats import decode_base64, is_private_key, is_jwt
from ticketloom.llm.spans import SpanPattern, find_candidate_spans

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
MIN_ASSIGNED_CHARS = 8
BASE64 = "[A-Za-z0-9+/_-]"
URL_SAFE = "[A-Za-z0-9_-]"
LONG_BASE64_RUN = f"(?<!{BASE64}){BASE64}{{20}}"
MAX_DECODE_DEPTH = 3

PLAINTEXT_PATTERNS = (
    SpanPattern("assign", f"{ASSIGNMENT}[A-Za-z0-9+/_.=-]++", "[:=]"),
    SpanPattern("access", "AKIA[A-Z0-9]{12,}+", "AKIA"),
    SpanPattern("hex", "(?<![0-9a-f])[0-9a-f]{32,}+", LONG_BASE64_RUN),
)
ENCODED_PATTERNS = (
    SpanPattern(
        "armoured",
        "-----BEGIN [A-Z0-9 ]++-----(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]++-----",
        "-----BEGIN ",
    ),
    SpanPattern(
        "dotted",
        rf"(?<!{URL_SAFE})e[wy]{URL_SAFE}{{14,}}+(?:\.{URL_SAFE}*+\.{URL_SAFE}++){{1,2}}",
        LONG_BASE64_RUN,
    ),
    SpanPattern("basic", f"(?<=Basic ){BASE64}{{6,}}+={{0,2}}", "Basic "),
    SpanPattern("base64", f"(?<!{BASE64}){BASE64}{{20,}}+={{0,2}}", LONG_BASE64_RUN),
    SpanPattern(
        "base64_lines",
        rf"(?<!{BASE64})(?:{BASE64}{{60,}}+\r?\n(?={BASE64}))++{BASE64}++={{0,2}}",
        LONG_BASE64_RUN,
    ),
    SpanPattern("base16", "(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){16,}+", LONG_BASE64_RUN),
)
PLAINTEXT_KINDS = [span_pattern.kind for span_pattern in PLAINTEXT_PATTERNS]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, kind, start, end`` for every detected secret. Use ``spans.redact`` to redact them.

    Three kinds are detected by regex: ``assign`` (a password, token or key assigned a value of 8 or more characters),
    ``access`` (a cloud access key id) and ``hex`` (32 or more lowercase hex digits). Any other base64 or hex is
    decoded and reported only if it validates as a ``private_key``, a ``web_token``, ``basic_auth`` credentials, or
    text containing a nested secret (``wrapped_secret``). This excludes certificates, public keys and images.

    Regexes run in the JVM, and only their matches are sent to Python. Spans of different kinds may overlap. Null and
    empty texts have no spans, long texts are not truncated, and empty input returns no rows. Rows with a null id are
    dropped, ids are deduplicated, and extra columns are ignored.
    """

    @arrow_udf("string")
    def confirm_udf(candidate_kinds: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(
            map(confirm, candidate_kinds.to_pylist(), values.to_pylist()), pa.string()
        )

    assigned_value = regexp_replace("value", f"^{ASSIGNMENT}", "")
    candidates = find_candidate_spans(
        texts(docs), PLAINTEXT_PATTERNS + ENCODED_PATTERNS
    )
    candidates = candidates.filter(
        (col("kind") != "assign") | (length(assigned_value) >= MIN_ASSIGNED_CHARS)
    )
    plaintext_kind = when(col("kind").isin(PLAINTEXT_KINDS), col("kind"))
    # Mark the UDF nondeterministic so it runs once per row; Spark would otherwise re-evaluate it for the filter.
    kind = coalesce(plaintext_kind, confirm_udf.asNondeterministic()("kind", "value"))
    return candidates.select("doc_id", kind.alias("kind"), "start", "end").filter(
        "kind IS NOT NULL"
    )


def confirm(shape: str, value: str, wrappings: int = 0) -> str | None:
    """Decode a match of the pattern kind ``shape`` and return its secret kind, or None if it is not a secret."""
    match shape:
        case "dotted":
            return "web_token" if is_jwt(value) else None
        case "basic":
            return (
                "basic_auth"
                if re.fullmatch(rb"[!-9;-~]+:[ -~]+", decode_base64(value))
                else None
            )
        case "armoured":
            return "private_key" if _is_armoured_key(value) else None
        case "base64" | "base64_lines":
            decoded = decode_base64(value)
        case "base16":
            decoded = bytes.fromhex(value)
        case _:
            return None
    if is_private_key(decoded):
        return "private_key"
    is_nested = (
        wrappings < MAX_DECODE_DEPTH
        and decoded.isascii()
        and _contains_secret(decoded.decode(), wrappings + 1)
    )
    return "wrapped_secret" if is_nested else None


def _is_armoured_key(pem_block: str) -> bool:
    _, header, body, footer, _ = pem_block.split("-----")
    if not header.endswith("PRIVATE KEY") or header.removeprefix(
        "BEGIN"
    ) != footer.removeprefix("END"):
        return False
    # Legacy PEM encryption hides the key structure, so we can only check for a whole number of cipher blocks.
    if dek_info := re.search(r"DEK-Info: [\w-]+,[0-9A-Fa-f]+", body):
        size = len(decode_base64(body[dek_info.end() :]))
        return size >= 48 and size % 8 == 0
    return is_private_key(decode_base64(body))


def _contains_secret(text: str, wrappings: int) -> bool:
    if re.search(
        f"{ASSIGNMENT}[A-Za-z0-9+/_.=-]{{{MIN_ASSIGNED_CHARS}}}|{PLAINTEXT_PATTERNS[1].pattern}",
        text,
    ):
        return True
    return any(
        confirm(kind, value, wrappings)
        for kind, pattern, _ in ENCODED_PATTERNS
        for value in re.findall(pattern, text)
    )
