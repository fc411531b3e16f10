"""Dictionary-encode the words in a batch of texts so that features are computed once per distinct word."""

import numpy as np
import pyarrow as pa

from ticketloom.llm.arrays import (
    from_offsets,
    mix64,
    offsets_and_bytes,
    ranges,
    lengths_to_offsets,
)

CODE_BYTES = 4
HASH_BASE = 0x9E3779B97F4A7C15
BOUNDARY = ord(" ")


class TokenizedTexts:
    """A batch of texts tokenized into words, defined as lowercased runs of letters.

    ``tokens`` holds the vocabulary index of every word occurrence, in text order, and ``per_text`` holds each text's
    word count. The hash methods return one value, or one run of values, per distinct word; hashes are stable across
    batches. For hashing, each word is padded with a boundary marker at both ends.
    """

    def __init__(self, texts: list[str]):
        lowercased = [text.lower() for text in texts]
        code_points = np.frombuffer(
            " ".join([*lowercased, ""]).encode("utf-32-le"), "<u4"
        )
        is_letter = np.strings.isalpha(
            np.arange(code_points.max(initial=0) + 1, dtype="<u4").view("<U1")
        )[code_points]
        word_boundaries = np.flatnonzero(np.diff(is_letter, prepend=False))
        starts = word_boundaries[0::2]
        ends = word_boundaries[1::2]
        self.per_text = np.diff(
            np.searchsorted(
                starts, lengths_to_offsets([len(text) + 1 for text in lowercased])
            )
        )
        words = from_offsets(
            pa.large_binary(),
            CODE_BYTES * lengths_to_offsets(ends - starts),
            code_points[is_letter],
        )
        encoded_words = words.dictionary_encode()
        self.tokens = encoded_words.indices.to_numpy()
        self._distinct = encoded_words.dictionary

        offsets, word_bytes = offsets_and_bytes(self._distinct)
        self.lengths = np.diff(offsets) // CODE_BYTES
        padded_offsets = lengths_to_offsets(self.lengths + 2)
        self._starts = padded_offsets[:-1]
        self._ends = padded_offsets[1:]
        self._marked = np.full(padded_offsets[-1], BOUNDARY, np.uint64)
        self._marked[ranges(self._starts + 1, self.lengths)] = word_bytes.view("<u4")
        # A substring's polynomial hash is the difference of two prefix sums, scaled by a power of the base's inverse.
        powers = np.cumprod(np.full(padded_offsets[-1], HASH_BASE, np.uint64))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self._marked * powers)]
        )
        self._inverse_powers = np.cumprod(
            np.full(padded_offsets[-1], pow(HASH_BASE, -1, 2**64), np.uint64)
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def strings(self) -> list[str]:
        """Return the distinct words."""
        return [word.decode("utf-32-le") for word in self._distinct.to_pylist()]

    def whole(self) -> np.ndarray:
        """Return the hash of each full word."""
        return self._hashes(self._starts, self._ends)

    def prefixes(self, length: int) -> np.ndarray:
        """Return the hash of each word's first ``length`` letters, or of the full word if it is shorter."""
        return self._hashes(
            self._starts, np.minimum(self._starts + length + 1, self._ends)
        )

    def suffixes(self, length: int) -> np.ndarray:
        """Return the hash of each word's last ``length`` letters, or of the full word if it is shorter."""
        return self._hashes(
            np.maximum(self._ends - length - 1, self._starts), self._ends
        )

    def letter_grams(self) -> list[np.ndarray]:
        """Return each letter's unigram, bigram (with the next character) and trigram (with both neighbours) hashes."""
        positions = ranges(self._starts + 1, self.lengths)
        unigrams = (self._marked[positions] + 1) * HASH_BASE
        bigrams = (unigrams + self._marked[positions + 1]) * HASH_BASE
        return [unigrams, bigrams, (bigrams + self._marked[positions - 1]) * HASH_BASE]

    def _hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )
