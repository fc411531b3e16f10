"""Test that batched embedding follows the same rules as per-text embedding. All texts are synthetic."""

import hashlib
import math
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import transform

from ticketloom.functions import vectors
from ticketloom.functions.text import md5_bucket, null_to_empty, words
from ticketloom.sources.tables import create_local_df


def test_vectors_match_tokenization_and_hashing_expressions(spark):
    texts = [
        None,
        "",
        " \t",
        "ΟΔΟΣ İ Straße 🙂",
        " a A  b ",
        *(f"X{chr(code)}y x" for code in range(0x3100)),
    ]
    invalid_utf8_df = spark.sql("SELECT string(unhex('41802042')) AS text")
    texts_df = create_local_df(spark, zip(texts), {"text": "string"}).union(
        invalid_utf8_df
    )
    buckets_col = transform(
        words(null_to_empty("text")), lambda word: md5_bucket(word, 768)
    )
    for vector, buckets in texts_df.select(
        vectors.hashed_word_vector("text", 768), buckets_col
    ).collect():
        counts = Counter(sorted(buckets))
        norm = math.sqrt(sum(count**2 for count in counts.values()))
        assert tuple(vector) == (
            768,
            list(counts),
            [count / norm for count in counts.values()],
        )


def test_each_distinct_word_is_hashed_once_per_batch(monkeypatch):
    hashed_words = []

    def spy_md5(word, **kwargs):
        hashed_words.append(word)
        return hashlib.md5(word, **kwargs)

    monkeypatch.setattr(vectors, "md5", spy_md5)
    assert len(vectors._word_vectors(pa.array(["feeder jam jam"] * 100), 8)) == 100
    assert hashed_words == [b"feeder", b"jam"]
