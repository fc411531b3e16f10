"""Simple, unoptimized reference implementations of the jobs' computations."""

import hashlib
import re
from collections import Counter

import numpy as np


def tokens(text: str | None) -> list[str]:
    parts = re.split(r"[ \t\n\x0b\f\r]", ("Unknown" if text is None else text).lower())
    while text != "" and parts and not parts[-1]:
        parts.pop()
    return parts


def term_bucket(token: str) -> int:
    """Return the token's signed 32-bit MurmurHash3 (seed 42) modulo 1,000."""
    mask = 0xFFFFFFFF

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> 32 - bits) & mask

    data, state = token.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 & mask, 15)
            * 0x1B873593
            & mask
        )
        if len(block) == 4:
            state = rotate_left(state, 13) * 5 + 0xE6546B64 & mask
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & mask
    return (state - (state >> 31 << 32)) % 1000


def distinct_by_frequency(values: list[str]) -> list[str]:
    counts = Counter(values)
    return sorted(counts, key=lambda value: (-counts[value], value))


def chunks(
    text: str,
    chunk_size: int,
    overlap: int,
    separators: tuple[str, ...] = ("\n\n", "\n", " "),
) -> list[str]:
    """Recursively chunk ``text``, adding one split at a time to an explicit buffer."""
    while separators and separators[0] not in text:
        separators = separators[1:]
    offsets = [
        match.start()
        for match in re.finditer(separators[0] if separators else "", text)
    ]
    splits = [
        text[start:stop] for start, stop in zip([0, *offsets], [*offsets, len(text)])
    ]
    result, buffer = [], []
    for split in splits:
        if separators and len(split) >= chunk_size:
            result += [
                "".join(buffer),
                *chunks(split, chunk_size, overlap, separators[1:]),
            ]
            buffer = []
            continue
        if len("".join(buffer) + split) > chunk_size:
            result.append("".join(buffer))
            while len("".join(buffer)) > min(overlap, chunk_size - len(split)):
                del buffer[0]
        buffer.append(split)
    return [chunk.strip() for chunk in [*result, "".join(buffer)] if chunk.strip()]


def word_vectors(texts: list[str], dim: int = 768) -> np.ndarray:
    matrix = np.zeros((len(texts), dim))
    for row, text in zip(matrix, texts):
        for word in text.lower().split():
            row[int(hashlib.md5(word.encode()).hexdigest()[:8], 16) % dim] += 1
        row /= np.linalg.norm(row) or 1
    return matrix


def nearest(query: np.ndarray, items: np.ndarray, k: int) -> list[tuple[int, float]]:
    """Return (row index, squared distance) for the ``k`` nearest items, breaking ties by lowest index."""
    distances = np.floor(((items - query) ** 2).sum(axis=1) * 1e9 + 0.5) / 1e9
    return [
        (int(i), float(distances[i])) for i in np.argsort(distances, kind="stable")[:k]
    ]


def weighted_f1(labels: np.ndarray, predictions: np.ndarray) -> float:
    score = 0.0
    for label in set(labels):
        actual = labels == label
        predicted = predictions == label
        score += (
            actual.mean()
            * 2
            * (actual & predicted).sum()
            / (actual.sum() + predicted.sum())
        )
    return score
