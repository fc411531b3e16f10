"""Vectorised classifier term counts for Arrow batches, equivalent to ``HashingTF`` over ``text.tokens``."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketloom.functions.text import TOKEN_SEPARATORS

HASH_SEED = 42


def term_counts(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed term frequencies as row, bucket and count arrays, sorted by bucket and then row.

    ``texts`` must be the output of ``lower_unless_ascii``. Null texts produce no terms.
    """
    texts = pc.ascii_lower(texts.cast(pa.large_string()))
    trimmed = pc.ascii_rtrim(texts, TOKEN_SEPARATORS)
    only_separators = pc.and_(pc.equal(trimmed, ""), pc.not_equal(texts, ""))
    normalised = pc.replace_substring_regex(
        trimmed, f"[{TOKEN_SEPARATORS.replace(' ', '')}]", " "
    )
    tokens = pc.split_pattern(pc.if_else(only_separators, None, normalised), " ")
    terms = tokens.flatten().dictionary_encode()
    buckets = (_hashes(terms.dictionary).astype(np.int64) % num_buckets).take(
        terms.indices.to_numpy()
    )
    packed_keys, counts = np.unique(
        (buckets << 32) + tokens.value_parent_indices().to_numpy(), return_counts=True
    )
    return packed_keys & (2**32 - 1), packed_keys >> 32, counts.astype(np.float64)


def _hashes(terms: pa.Array) -> np.ndarray:
    """Compute the signed 32-bit MurmurHash3 of each term. Spark SQL's ``hash`` handles tail bytes differently."""
    terms, lengths = terms.cast(pa.large_binary()), pc.binary_length(terms).to_numpy()
    padding = pc.binary_repeat(pa.scalar(b"\0", terms.type), 4 - lengths % 4)
    padded = pc.binary_join_element_wise(terms, padding, pa.scalar(b"", terms.type))
    num_blocks = lengths // 4
    tails = (num_blocks + 1).cumsum() - 1
    blocks = np.frombuffer(padded.buffers()[2] or b"", "<u4", (num_blocks + 1).sum())
    blocks = _rotate_left(blocks * 0xCC9E2D51, 15) * 0x1B873593
    hashes = np.full(len(terms), HASH_SEED, np.uint32)
    starts = tails - num_blocks
    active = np.arange(len(terms))
    for block_index in range(num_blocks.max(initial=0)):
        active = active[num_blocks[active] > block_index]
        hashes[active] = (
            _rotate_left(hashes[active] ^ blocks[starts[active] + block_index], 13) * 5
            + 0xE6546B64
        )
    hashes ^= blocks[tails] ^ lengths.astype(np.uint32)
    hashes = (hashes ^ hashes >> 16) * 0x85EBCA6B
    hashes = (hashes ^ hashes >> 13) * 0xC2B2AE35
    return (hashes ^ hashes >> 16).view(np.int32)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 32 - bits
