"""Words, tokens and keys of texts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collate,
    conv,
    is_valid_utf8,
    length,
    lit,
    md5,
    octet_length,
    rlike,
    rtrim,
    sha2,
    split,
    substring,
    unhex,
    when,
)

# Unicode white space and the four separator controls, as in Python's ``str.split``.
WHITE_SPACE = r"(?U)[\s\x1c-\x1f]"
# The classifier's tokens end at ASCII white space only.
TOKEN_SEPARATORS = " \t\n\x0b\f\r"


def lower(text: Column | str) -> Column:
    """Lower-case by Unicode rules. Plain ``lower`` follows the locale of the machine it runs on."""
    return F.lower(collate(text, "UNICODE")).cast("string")


def lower_unless_ascii(text: Column | str) -> Column:
    """``lower`` for a text on its way to Arrow, whose ``ascii_lower`` finishes plain ASCII texts far faster."""
    text = col(text) if isinstance(text, str) else text
    is_ascii = (length(text) == octet_length(text)) & is_valid_utf8(text)
    return when(is_ascii, text).otherwise(lower(text))


def null_to_empty(text: Column | str) -> Column:
    """The text, with null read as empty text."""
    return coalesce(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Whether the text is empty or only white space; null for null."""
    return rlike(text, lit(rf"\A{WHITE_SPACE}*+\z"))


def words(text: Column | str) -> Column:
    """The lower-cased, non-empty pieces between white space, in order. Punctuation stays attached."""
    return array_remove(split(lower(text), f"{WHITE_SPACE}+"), "")


def distinct_words(text: Column | str) -> Column:
    """The distinct words of a text."""
    return array_distinct(words(text))


def tokens(text: Column) -> Column:
    """The classifier's tokens: what MLlib's ``Tokenizer`` gives, as an expression that accepts null.

    Every single separator splits, so leading and repeated separators give empty tokens. Trailing ones do not.
    """
    trimmed = rtrim(text, lit(TOKEN_SEPARATORS))
    only_separators = (trimmed == "") & (text != "")
    return when(only_separators, array().cast("array<string>")).otherwise(
        split(lower(trimmed), r"\s")
    )


def text_key(text: Column | str) -> Column:
    """A 16-byte digest that stands in for a text of any length in joins and shuffles."""
    return unhex(substring(sha2(text, 256), 1, 32))


def md5_bucket(text: Column, buckets: int) -> Column:
    """The first 32 bits of the text's MD5 modulo ``buckets``, which any other system can reproduce."""
    return (conv(substring(md5(text), 1, 8), 16, 10).cast("bigint") % buckets).cast(
        "int"
    )
