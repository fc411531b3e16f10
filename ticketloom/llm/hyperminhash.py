"""Shingle sets and their HyperMinHash sketches (Yu and Weber, 2017)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

from ticketloom.llm.arrays import mix64

REGISTER_BYTES = 2
FRACTION_BITS = 53
# Minima below 2**-LEVELS of a bucket's range require billions of shingles and are negligible in the collision count.
LEVELS = 28


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles. A shorter text is one shingle.

    The text is ASCII-lowercased and split on ASCII whitespace.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - width + 1, 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = (shingles ^ (shingles >> 29)) * 0x9E3779B97F4A7C15 + word_hashes[
            offset : offset + n_shingles
        ]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


@dataclass(frozen=True)
class HyperMinHash:
    """Builds sketches that store the minimum hash of each of ``2**bucket_bits`` buckets as a 16-bit float.

    A register holds the hash's leading-zero count and the ``mantissa_bits`` bits after its first set bit. This uses
    a quarter of the space of plain MinHash, at the cost of a few random collisions, which the estimate corrects for.
    """

    bucket_bits: int = 8
    mantissa_bits: int = 10

    def __post_init__(self):
        if not (3 <= self.bucket_bits <= 11 and 0 <= self.mantissa_bits <= 10):
            raise ValueError(
                "a sketch has 3 to 11 bucket bits and at most 10 mantissa bits"
            )

    @property
    def buckets(self) -> int:
        """The number of registers in a sketch."""
        return 2**self.bucket_bits

    def sketch(self, shingles: np.ndarray) -> bytes:
        """Return the sketch of a non-empty sorted set: its registers, followed by a bitmap of occupied buckets.

        Densification (Shrivastava, 2017) fills each empty bucket from an occupied one, using the same probe order
        for all sets, so that the LSH bands of short texts are as selective as those of long texts.
        """
        bucket_ids = (shingles >> (64 - self.bucket_bits)).astype(np.intp)
        is_bucket_min = np.concatenate([[True], bucket_ids[1:] != bucket_ids[:-1]])
        remaining_bits = (shingles[is_bucket_min] << self.bucket_bits) >> (
            64 - FRACTION_BITS
        )
        fraction, exponent = np.frexp(remaining_bits.astype(np.float64))
        mantissa = (fraction * 2 ** (self.mantissa_bits + 1)).astype(
            np.int32
        ) % 2**self.mantissa_bits
        registers = (
            (FRACTION_BITS - exponent) << self.mantissa_bits | mantissa
        ).astype("<u2")
        occupied = np.zeros(self.buckets, bool)
        occupied[bucket_ids] = True
        return (
            registers[self._donor_ranks[:, occupied].argmin(axis=1)].tobytes()
            + np.packbits(occupied).tobytes()
        )

    def unpack(self, sketches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Decode sketches into registers and occupancy masks, with one row per sketch."""
        raw = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
        bitmap_offset = REGISTER_BYTES * self.buckets
        return np.ascontiguousarray(raw[:, :bitmap_offset]).view("<u2"), np.unpackbits(
            raw[:, bitmap_offset:], axis=1
        ).view(bool)

    def expected_collisions(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the expected number of register collisions between disjoint sets of the given sizes.

        A bucket's minimum is exponentially distributed. Between 2**-k and 2**(1 - k), a register cannot distinguish
        values that lie within 2**-(k + mantissa_bits) of each other.
        """
        rate = size / self.buckets
        other_rates = other_sizes[:, None] / self.buckets
        lower_bounds = 0.5 ** np.arange(1, LEVELS + 1)
        joint_survival = np.exp(-(rate + other_rates) * lower_bounds)
        per_level = (
            rate
            * other_rates
            / (rate + other_rates)
            * (joint_survival - joint_survival**2)
            * lower_bounds
        )
        return self.buckets * per_level.sum(axis=1) / 2**self.mantissa_bits

    def jaccard(
        self,
        n_matches: np.ndarray,
        n_compared: np.ndarray,
        size: int,
        other_sizes: np.ndarray,
    ) -> np.ndarray:
        """Estimate Jaccard similarity from matches among the registers either set occupies, corrected for collisions."""
        collisions = self.expected_collisions(size, other_sizes)
        return (n_matches - collisions) / (n_compared - collisions)

    @cached_property
    def _donor_ranks(self) -> np.ndarray:
        """Densification probe order: each bucket has a fixed random ranking of all buckets, with itself first."""
        keys = mix64(np.arange(1, self.buckets**2 + 1, dtype=np.uint64)).reshape(
            self.buckets, -1
        )
        np.fill_diagonal(keys, 0)
        return keys.argsort(axis=1).argsort(axis=1).astype(np.uint16)
