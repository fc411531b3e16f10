"""Spans that may be personal data, and the features by which they are judged. All of it is SQL."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, regexp_replace

from ticketloom.llm.spans import SpanPattern, find_candidate_spans

DIGIT = "[0-9]"
EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
AT = r"(?: ?[\[(]at[\])] ?| at )"
DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
GROUPED_NUMBER = r"(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])\d{2,8}(?:[ .-]\d{2,8}){0,3}"
STREET_SUFFIXES = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Way"

# A match of one of these that is well formed needs no further evidence.
STRICT_PATTERNS = (
    SpanPattern(
        "email",
        rf"(?:\G|(?<!{EMAIL_LOCAL_CHAR})){EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    SpanPattern("ip", r"(?<!\d)\d++(?:\.\d++){3}", DIGIT),
    SpanPattern("card", r"\d(?:[ -]?\d)++", DIGIT),
    SpanPattern("phone", r"\+\d[ ().0-9-]+\d", DIGIT),
)
# These catch far more than personal data, and the model decides.
LOOSE_PATTERNS = (
    SpanPattern(
        "spelled_email",
        rf"(?i)(?<![\w.+-])[\w.+-]++{AT}[\w-]++(?:{DOT}[\w-]++)++",
        r"(?i)at[\])]|dot[ \])]",
    ),
    SpanPattern(
        "ipv6", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])", ":"
    ),
    SpanPattern("card_like", r"(?<!\d)\d{4}([ .-]?)\d{4}\1\d{4}\1\d{4}(?!\d)", DIGIT),
    SpanPattern(
        "local_phone", rf"(?<![\w+])(?:\d{{10,11}}(?!\d)|{GROUPED_NUMBER})", DIGIT
    ),
    SpanPattern("national_id", r"(?<![\w-])\d{3}([ -]?)\d{2}\1\d{4}(?!\d)", DIGIT),
    SpanPattern(
        "iban",
        r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3}(?!\w))?",
        DIGIT,
    ),
    SpanPattern(
        "birth_date",
        r"(?<!\d)(?:\d{1,2}[./-]\d{1,2}[./-]\d{4}|\d{4}-\d{2}-\d{2})(?!\d)",
        DIGIT,
    ),
    SpanPattern(
        "address",
        rf"(?<!\w)\d{{1,5}} (?:[A-Z][a-z]++ ){{1,3}}(?:{STREET_SUFFIXES})(?!\w)",
        DIGIT,
    ),
)
STRICT_KINDS = [generator.kind for generator in STRICT_PATTERNS]
KINDS = [generator.kind for generator in STRICT_PATTERNS + LOOSE_PATTERNS]
# Annotations name what a span is. Where a generator has a name of its own, this is what it looks for.
CANONICAL_KINDS = {
    "spelled_email": "email",
    "ipv6": "ip",
    "card_like": "card",
    "local_phone": "phone",
}

# Words that announce personal data of each sort, and words that announce other numbers.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|reach|courriel|correo",
    "ip": "ip|host|client|logged|connected",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "call|phone|tel|telephone|mobile|cell|fax|reach|telefon|téléphone|teléfono",
    "national_id": "ssn|social security|taxpayer|national id",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren|naissance|nacimiento",
    "address": "lives?|address|home|resides|deliver",
}
NON_PII_KEYWORDS = "order|invoice|serial|sku|isbn|tracking|ticket|part|model|version|build|ref|total|batch|pages|score"

LUHN_SQL = """aggregate(
    transform(split(reverse(digits), ''),
        (digit, at) -> IF(at % 2 = 0, digit, translate(digit, '123456789', '246813579'))),
    0, (total, digit) -> total + int(digit)) % 10 = 0"""
MOD_97_SQL = """aggregate(
    split(replace(substr(value, 5), ' ') || left(value, 4), ''),
    0, (rest, sign) -> (rest * IF(sign > '9', 100, 10) + int(conv(sign, 36, 10))) % 97) = 1"""
VALIDATION_SQL_BY_KIND = {
    "email": "true",
    "ip": "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    "card": f"IF(length(digits) BETWEEN 14 AND 19, {LUHN_SQL}, false)",
    "phone": "length(digits) BETWEEN 10 AND 15",
    "spelled_email": "lower(value) RLIKE '[^a-z](com|org|net|edu|gov|info|io|de|fr|es|uk)$'",
    "ipv6": "contains(value, '::') OR regexp_count(value, ':') = 7",
    "card_like": LUHN_SQL,
    "local_phone": "value RLIKE '^[(]?[2-9][0-9]{2}[ ).-]+[0-9]{3}[ .-][0-9]{4}$' OR digits RLIKE '^0[0-9]{9,10}$'",
    "national_id": "value RLIKE '^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)'",
    "iban": MOD_97_SQL,
    "birth_date": "value RLIKE '^(19|20)..-|(19|20)..$'",
    "address": "true",
}


def _case_by_kind(expressions: dict[str, str]) -> str:
    return f"""CASE kind {" ".join(f"WHEN '{kind}' THEN {sql}" for kind, sql in expressions.items())} END"""


def _preceded_by_keyword(words: str) -> str:
    """SQL: whether one of the words comes shortly before the span, with no other number between."""
    return rf"lower(before) RLIKE r'(?<!\p{{L}})({words})(?!\p{{L}})[^0-9]{{0,24}}$'"


FEATURES = {
    "well_formed": _case_by_kind(VALIDATION_SQL_BY_KIND),
    "n_chars": "least(length(value), 64)",
    "n_digits": "least(length(digits), 32)",
    "n_groups": "least(regexp_count(value, '[A-Za-z0-9]+'), 16)",
    "has_bracket": "value RLIKE r'[(\\[]'",
    "has_dash": "contains(value, '-')",
    "has_dot": "contains(value, '.')",
    "has_space": "contains(value, ' ')",
    "own_cue": _case_by_kind(
        {
            kind: _preceded_by_keyword(
                CONTEXT_KEYWORDS[CANONICAL_KINDS.get(kind, kind)]
            )
            for kind in KINDS
        }
    ),
    "other_cue": _preceded_by_keyword(NON_PII_KEYWORDS),
    "joined_before": "before RLIKE '[A-Za-z0-9][./-]?$|[#$€£]$'",
    "joined_after": "after RLIKE '^[./-]?[A-Za-z0-9]'",
    "unit_after": "lower(after) RLIKE '^ ?(%|€|(usd|eur|km|kg|bytes|units|items|people)(?![a-z]))'",
} | {f"is_{kind}": f"kind = '{kind}'" for kind in KINDS}


def candidates(rows: DataFrame) -> DataFrame:
    """``doc_id, kind, start, end`` and the integer ``FEATURES`` for the overlapping matches of all generators."""
    spans = find_candidate_spans(rows, STRICT_PATTERNS + LOOSE_PATTERNS).withColumn(
        "digits", regexp_replace("value", "[^0-9]+", "")
    )
    features = (expr(sql).cast("int").alias(name) for name, sql in FEATURES.items())
    return spans.select("doc_id", "kind", "start", "end", *features)
