"""Fitted encoders scale their partition count with the input size. All texts are synthetic."""

from ticketloom import concurrency
from ticketloom.functions.text import text_key
from ticketloom.operators.word_encoders import fit_rare_words


def test_embedding_partition_count_scales_with_text_size(spark, monkeypatch):
    chunks = spark.range(400).selectExpr(
        "concat(repeat('card jam ', 20), id) AS chunk_text"
    )
    encoder = fit_rare_words(chunks)
    monkeypatch.setattr(concurrency, "TASK_BYTES", 100_000)
    vectors = encoder.vectors(
        chunks.select(text_key("chunk_text"), "chunk_text").toDF("_text_key", "text")
    )
    assert vectors.rdd.getNumPartitions() > 20
    assert vectors.filter("size(vector.slots) = 3").count() == 400
