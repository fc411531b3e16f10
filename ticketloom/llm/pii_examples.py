"""Generate annotated sentences to bootstrap a PII model without a labeled corpus. All values are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from ticketloom.sources.tables import create_literal_df

# Template placeholders: # = digit, N = digit 2-9, X = hex digit, W = word, C = capitalized word, D = day or month.
# Each kind maps to (templates that are always PII, templates that are PII only after a context prefix, prefixes).
PII_TEMPLATES = {
    "email": (
        [
            "W.W@W.com",
            "W##@W.example.org",
            "W [at] W [dot] com",
            "W.W(at)W.de",
            "W at W dot org",
            "W[at]W[dot]net",
        ],
        ["W at W dot W"],
        ["write to", "e-mail:", "contact", "you can reach me:"],
    ),
    "ip": (
        [
            "1##.N#.1##.N",
            "N#.1##.N.1##",
            "2001:db8:XXXX:XXX:X:XXXX:XX:XXXX",
            "2a0X:XXXX::XXX:XXXX",
            "fe80::XXXX",
        ],
        [],
        ["logged in from", "client", "her IP is", "host"],
    ),
    "card": (
        [
            "4##############L",
            "5### #### #### ###L",
            "4###-####-####-###L",
            "4###.####.####.###L",
        ],
        ["4### #### #### ####", "5###############"],
        ["card number", "paid by Visa", "my credit card is", "Karte"],
    ),
    "phone": (
        [
            "+1 (N##) 555-####",
            "+44 20 7946 0###",
            "(N##) 555-####",
            "N##-555-####",
            "N##.555.####",
            "0N ## ## ## ##",
        ],
        ["N##555####", "555-####", "0N# ######", "0N##/######", "N## ### ###"],
        ["call me on", "phone:", "his mobile is", "Tel.", "teléfono"],
    ),
    "national_id": (
        ["4##-N#-N###", "1##-N#-N###"],
        ["3##N#N###", "5## N# N###"],
        ["SSN", "social security number"],
    ),
    "iban": (
        [
            "DEKK #### #### #### #### ##",
            "FRKK#######################",
            "ESKK ####################",
        ],
        [],
        ["IBAN"],
    ),
    "birth_date": (
        [],
        ["D/D/19##", "D.D.19##", "19##-D-D", "D-D-200#"],
        ["born on", "date of birth:", "geboren am"],
    ),
    "address": (
        ["N# C Street", "N## C C Avenue", "N C Road", "N### C St"],
        [],
        ["she lives at", "home address:"],
    ),
}
# Negative examples: templates that are never PII, templates that are non-PII only after a prefix, and those prefixes.
NON_PII_TEMPLATES = [
    "D/D/20##",
    "D.D.19##",
    "20##-D-D",
    "19##-19##",
    "D:D:D",
    "XX:XX:XX:XX:XX:XX",
    "N#.##",
    "$N##.##",
    "N# ### ###",
    "N##-###",
    "N#",
    "N###",
    "N########",
    "N#########",
    "N###############",
    "#### #### #### ####",
    "978-#-###-#####-#",
    "3##.N.4##.N",
    "N#.#.N####.N##",
    "AB## #### #### ####",
    "W at W dot W",
    "N## ### ### people",
    "N#-##-##",
    "555-####",
    "W-N##-555-####-W",
    "N##.###.###.###.###",
    "N#.###### N#.######",
]
HARD_NEGATIVE_TEMPLATES = [
    "N##-555-####",
    "4##-N#-N###",
    "N##.555.####",
    "0N ## ## ## ##",
]
NON_PII_PREFIXES = [
    "order",
    "invoice no.",
    "serial number",
    "part",
    "tracking code",
    "ref:",
    "batch",
    "model",
]
FILLER_WORDS = "the of and we it was then see for with that on after about please note new also there der la que".split()
EXAMPLE_TYPES = {
    "doc_id": "bigint",
    "text": "string",
    "spans": "array<struct<kind:string,start:bigint,end:bigint>>",
}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``doc_id, text, spans`` rows. About half contain one PII value and the rest a similar non-PII value."""
    rng = random.Random(seed)
    return create_literal_df(
        spark,
        ((doc_id, *_generate_sentence(rng)) for doc_id in range(count)),
        EXAMPLE_TYPES,
    )


def _generate_sentence(rng: random.Random) -> tuple[str, list[dict]]:
    kind = rng.choice(list(PII_TEMPLATES)) if rng.random() < 0.5 else None
    standalone_templates, contextual_templates, prefixes = (
        PII_TEMPLATES[kind]
        if kind
        else (NON_PII_TEMPLATES, HARD_NEGATIVE_TEMPLATES, NON_PII_PREFIXES)
    )
    template = rng.choice(standalone_templates + contextual_templates)
    prefix = (
        [rng.choice(prefixes)]
        if template in contextual_templates or rng.random() < 0.3
        else []
    )
    left_context = "".join(
        f"{word} " for word in rng.choices(FILLER_WORDS, k=rng.randrange(6)) + prefix
    )
    value = _fill_template(template, rng)
    text = (
        left_context
        + value
        + rng.choice(["", ".", ","])
        + "".join(f" {word}" for word in rng.choices(FILLER_WORDS, k=3))
    )
    return text, (
        [{"kind": kind, "start": len(left_context), "end": len(left_context + value)}]
        if kind
        else []
    )


def _fill_template(template: str, rng: random.Random) -> str:
    """Fill placeholders with random values. A trailing L becomes the Luhn check digit, and KK the IBAN check digits."""

    def generate_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice(string.digits[2:]),
        "X": lambda: rng.choice("0123456789abcdef"),
        "W": generate_word,
        "C": lambda: generate_word().capitalize(),
        "D": lambda: f"{rng.randint(1, 12):02}",
    }
    value = re.sub("[#NXWC]|D(?!E)", lambda match: generators[match[0]](), template)
    if template.endswith("L"):
        digits = [int(digit) for digit in reversed(re.findall(r"\d", value))]
        luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[0::2]) + sum(
            digits[1::2]
        )
        return value[:-1] + str(-luhn_sum % 10)
    if "KK" in template:
        numeric_iban = "".join(
            str(int(char, 36)) for char in value[4:].replace(" ", "") + value[:2] + "00"
        )
        return value.replace("KK", f"{98 - int(numeric_iban) % 97:02}")
    return value
