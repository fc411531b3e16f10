"""Find and remove benchmark passages in training text. Everything runs in the JVM."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    substr,
    transform,
    when,
    xxhash64,
)

from ticketloom.llm.documents import (
    ascii_lower,
    texts,
    text_or_empty,
    exclude_documents,
)
from ticketloom.operators.joins import BROADCAST_BYTES, measure_table_bytes
from ticketloom.sources.workspace import materialize_and_clean_up, materialize

# ASCII characters other than letters and digits separate words.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD_PATTERN = f"[^{SEPARATORS}]++"
WINDOW_WORDS = 10


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Flag every document word that is covered by a matching benchmark window (word n-gram).

    ``benchmark`` has columns ``item_id, text``. A window is ``window_words`` consecutive words of an item, or the
    whole item if it is shorter. Matching ignores ASCII case and punctuation. Returns one row per document with
    ``doc_id, n_words``, the sorted 1-based positions ``hit_words``, and the matched ``item_ids`` as sorted strings.

    The windows are broadcast as a hash set, so only matches are shuffled, not the corpus. If the set's measured
    size exceeds ``broadcast_bytes``, it is sharded and the corpus is scanned once per shard.

    Null and empty texts have no words, and long texts are not truncated. An item with a null id still matches but
    is not listed; duplicate items count once. An empty benchmark matches nothing, and an empty corpus returns no
    rows. Documents with a null id are dropped, duplicate ids count once, and other columns are ignored.
    """
    windows = materialize(_windows(benchmark, window_words), "benchmark-windows")
    widths = sorted(
        width for (width,) in windows.select(size("window")).distinct().collect()
    ) or [window_words]
    tokenized_docs = texts(docs).select(
        "doc_id", _extract_words(col("text")).alias("words")
    )
    n_shards = measure_table_bytes(windows) // broadcast_bytes + 1
    shard_matches = [
        materialize(
            _find_window_matches(
                tokenized_docs,
                windows.filter(pmod("hash", lit(n_shards)) == shard),
                widths,
            ),
            "benchmark-hits",
        )
        for shard in range(n_shards)
    ]
    hit_positions = sequence("start", col("start") + col("width") - 1)
    return (
        reduce(DataFrame.union, shard_matches)
        .groupBy("doc_id", "n_words")
        .agg(
            _sorted_union(collect_list(hit_positions)).alias("hit_words"),
            _sorted_union(collect_set("items")).alias("item_ids"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""

    def find_contaminated_ids() -> DataFrame:
        return (
            find_contamination(docs, benchmark, **options)
            .filter(size("hit_words") > 0)
            .select("doc_id")
        )

    return exclude_documents(
        docs,
        materialize_and_clean_up(
            docs.sparkSession, find_contaminated_ids, "contaminated"
        ),
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Remove matched words and their trailing separators from each text. Returns ``doc_id, text, n_removed``."""
    matches = (
        find_contamination(docs, benchmark, **options)
        .filter(size("hit_words") > 0)
        .select("doc_id", "hit_words")
    )
    # Prepend a dummy word so that piece 0 holds any separators before the first real word.
    pieces = regexp_extract_all(
        concat(lit("x "), "text"), lit(f"{WORD_PATTERN}[{SEPARATORS}]*+"), 0
    )
    annotated_docs = (
        texts(docs)
        .join(matches, "doc_id", "left")
        .withColumn("pieces", when(isnotnull("hit_words"), pieces))
    )
    clean_positions = array_except(
        sequence(lit(0), array_size("pieces") - 1), "hit_words"
    )
    cleaned_text = substr(
        array_join(transform(clean_positions, lambda i: get("pieces", i)), ""), lit(3)
    )
    n_removed = coalesce(array_size("hit_words"), lit(0))
    return annotated_docs.select(
        "doc_id",
        coalesce(cleaned_text, "text").alias("text"),
        n_removed.alias("n_removed"),
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0)


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``window, items, hash`` for each distinct benchmark window."""
    items = benchmark.select(
        col("item_id").cast("string"), _extract_words(text_or_empty()).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, window_words))
    return (
        items.filter(size("words") > 0)
        .select("item_id", explode(windows).alias("window"))
        .groupBy("window")
        .agg(sort_array(collect_set("item_id")).alias("items"))
        .withColumn("hash", xxhash64("window"))
    )


def _find_window_matches(
    tokenized_docs: DataFrame, windows: DataFrame, widths: list[int]
) -> DataFrame:
    """Return one row per verified match. Each document's first position is always kept, with a null width if unmatched."""
    probe_window = F.slice("words", col("start"), col("probe_width"))
    probes = (
        tokenized_docs.withColumn(
            "start", explode_outer(sequence(lit(1), greatest(size("words"), lit(1))))
        )
        .withColumn("probe_width", explode_outer(lit(widths)))
        .withColumn("hash", xxhash64(probe_window))
    )
    verified_width = when(
        isnotnull("window") & (probe_window == col("window")), size("window")
    ).alias("width")
    return (
        probes.join(broadcast(windows), "hash", "left")
        .select(
            "doc_id",
            size("words").cast("long").alias("n_words"),
            "start",
            verified_width,
            "items",
        )
        .filter("start = 1 OR width IS NOT NULL")
        .withColumn("items", when(isnotnull("width"), col("items")))
    )


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(arrays)))
