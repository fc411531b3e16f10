"""DuckDB equivalents of the text expressions, used in the reference queries that jobs are tested against."""

WHITE_SPACE = r"[\pZ\t-\r\x1c-\x1f\x85]"


def lower(text: str) -> str:
    """Return SQL for Unicode lowercasing. DuckDB's per-character mapping misses the dotted I and the final sigma."""
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def words(text: str) -> str:
    """Return SQL that splits text on whitespace into non-empty lowercase words."""
    return f"list_filter(regexp_split_to_array({lower(text)}, '{WHITE_SPACE}+'), lambda word: word <> '')"


def is_blank(text: str) -> str:
    """Return SQL that checks whether the text is empty or whitespace-only."""
    return f"regexp_full_match({text}, '{WHITE_SPACE}*')"


def md5_bucket(text: str, num_buckets: int) -> str:
    """Return SQL for the first 32 bits of the text's MD5 modulo ``num_buckets``."""
    return f"(('0x' || left(md5({text}), 8))::BIGINT % {num_buckets})::INT"


def word_weights(query: str, dim: int = 768) -> str:
    """Return SQL for the hashed word vectors of a query's ``text`` column, as ``text, slot, weight`` rows."""
    return f"""
    SELECT text, slot, count(*) / sqrt(sum(count(*) * count(*)) OVER (PARTITION BY text)) AS weight
    FROM (
        SELECT text, {md5_bucket("word", dim)} AS slot
        FROM (SELECT text, unnest({words("text")}) AS word FROM (SELECT DISTINCT text FROM ({query}))))
    GROUP BY text, slot"""
