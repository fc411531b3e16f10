"""Column expressions for sparse and dense vectors.

A *vector* is a struct of ``dim``, ``slots`` and ``weights``. A sparse vector stores the indices of its non-zero
entries in ``slots``, in ascending order. A dense vector has null ``slots`` and one weight per dimension.
"""

import math
from collections.abc import Callable
from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    concat,
    get,
    isnull,
    lit,
    lpad,
    sqrt,
    struct,
    transform,
    unhex,
    unwrap_udt,
    when,
    xxhash64,
)

from ticketloom.functions.matrices import blocks, to_lists
from ticketloom.functions.text import lower_unless_ascii, null_to_empty

SPARSE_VECTOR = "dim int, slots array<int>, weights array<double>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``. Inside a lambda it would be re-evaluated per element."""
    return transform(array(value), body)[0]


def norm(weights: Column | str) -> Column:
    """Compute the L2 norm of an array in double precision."""
    return sqrt(aggregate(weights, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def l2_normalise(weights: Column) -> Column:
    """Scale an array of non-zero weights to unit L2 norm."""
    return _let(
        norm(weights), lambda l2_norm: transform(weights, lambda x: x / l2_norm)
    )


def hashed_word_vector(text: Column | str, dim: int) -> Column:
    """Return L2-normalised word counts hashed into ``dim`` buckets, or the zero vector if there are no words.

    Tokenisation matches ``text.words`` and hashing matches ``text.md5_bucket``. The UDF hashes each distinct word
    once per block of texts, whereas a column expression would hash every occurrence.
    """

    @arrow_udf(SPARSE_VECTOR)
    def vectorise(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_word_vectors(texts[block], dim) for block in blocks(len(texts))]
        )

    return vectorise(lower_unless_ascii(null_to_empty(text)))


def _word_vectors(texts: pa.Array, dim: int) -> pa.StructArray:
    tokens = pc.utf8_split_whitespace(pc.ascii_lower(texts))
    words = tokens.flatten().dictionary_encode()
    vocab = words.dictionary.cast(pa.large_binary()).to_pylist()
    slots = [
        (
            int.from_bytes(md5(word, usedforsecurity=False).digest()[:4]) % dim
            if word
            else -1
        )
        for word in vocab
    ]
    slots = np.array(slots, np.int64).take(words.indices.to_numpy())
    packed_keys = (tokens.value_parent_indices().to_numpy() << 32) + slots
    packed_keys, counts = np.unique(packed_keys[slots >= 0], return_counts=True)
    rows = packed_keys >> 32
    lengths = np.bincount(rows, minlength=len(texts))
    weights = counts / np.sqrt(np.bincount(rows, counts**2))[rows]
    fields = (
        np.full(len(texts), dim, np.int32),
        to_lists(packed_keys.astype(np.int32), lengths),
        to_lists(weights, lengths),
    )
    return pa.StructArray.from_arrays(fields, ["dim", "slots", "weights"])


def dense_vector(embedding: Column, dim: Column) -> Column:
    """Wrap an array of ``dim`` numbers in a dense vector struct."""
    return struct(
        dim.alias("dim"),
        lit(None).cast("array<int>").alias("slots"),
        embedding.alias("weights"),
    )


def vector_key(space: Column | str, vector: Column | str) -> Column:
    """Hash a vector and its embedding space to a compact 128-bit key for joins and shuffles."""
    return unhex(
        concat(
            *(
                lpad(F.hex(xxhash64(lit(salt), space, vector)), 16, "0")
                for salt in (0, 1)
            )
        )
    )


def embedding_validation_error(
    embedder: str = "embedder", dim: str = "dim", embedding: str = "embedding"
) -> Column:
    """Return the reason an external encoder's embedding is invalid for search, or null if it is valid."""
    actual_dim = coalesce(array_size(embedding), lit(0))
    # ``arrays_overlap`` returns null rather than false if the embedding has a null element.
    has_non_finite = arrays_overlap(
        embedding, lit([math.nan, math.inf, -math.inf]).cast("array<float>")
    )
    return (
        when(isnull(embedder), "no_embedder")
        .when(actual_dim == 0, "no_vector")
        .when(~actual_dim.eqNullSafe(col(dim)), "wrong_width")
        .when(coalesce(has_non_finite, lit(True)), "not_finite")
    )


def nonzero_weights(
    vector: Column, slots: str = "slots", weights: str = "weights"
) -> Column:
    """Return the non-zero entries of a sparse or dense vector as an array of ``(slot, weight)`` structs."""

    def to_entries(bound_vector: Column) -> Column:
        def to_entry(weight: Column, index: Column) -> Column:
            slot = coalesce(get(bound_vector[slots], index), index)
            return struct(slot.alias("slot"), weight.cast("double").alias("weight"))

        return transform(bound_vector[weights], to_entry)

    return F.filter(_let(vector, to_entries), lambda entry: entry["weight"] != 0)


def nonzero_features(features: Column | str) -> Column:
    """Apply ``nonzero_weights`` to an MLlib vector without densifying it."""
    return nonzero_weights(unwrap_udt(features), "indices", "values")
