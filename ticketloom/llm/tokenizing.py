"""Encode full texts to token ids that exactly match the output of a public tokenizer's own library."""

import hashlib
import json
import os
import re
import struct
from collections.abc import Callable
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from ticketloom.llm.arrays import from_offsets, offsets_and_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
ID_BYTES = 4
MAX_CACHE_ENTRIES = 750_000
MAX_CACHED_PIECE_CHARS = 64
# ASCII characters that end a word. Digits, "_" and "|" are excluded because special tokens may contain them.
WORD_DELIMITERS = b" \t\r\n!\"#$%&'()*+,-./:;<=>?@[\\]^`{}~"
# Tokenizer pipeline steps known not to depend on context across the split points used by ``WordTokenCache``.
WORD_SAFE_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)

EncodeFn = Callable[[pa.Array], pa.LargeBinaryArray]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, name)


class TokenizerFile:
    """A ``tokenizers`` (.json) or SentencePiece (.model) file. It is broadcast, so executors need no local copy.

    ``digest`` depends on both the file contents and the library version.
    """

    def __init__(self, spark: SparkSession, path: str):
        if Path(path).suffix not in LIBRARIES:
            raise ValueError(
                f"a tokenizer file ends in {' or '.join(LIBRARIES)}, unlike {path}"
            )
        self.library = LIBRARIES[Path(path).suffix]
        content = Path(path).read_bytes()
        self.digest = hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + content
        ).hexdigest()
        self._content = spark.sparkContext.broadcast(content)

    def open(self) -> EncodeFn:
        """Return an encoder from texts to little-endian 32-bit ids, without special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=self._content.value)
            return _make_per_text_encoder(processor.encode)
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self._content.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if _supports_word_caching(json.loads(self._content.value)):
            return WordTokenCache(tokenizer).encode
        return _make_per_text_encoder(
            lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        )


class WordTokenCache:
    """A per-task cache of token ids by word. Most words repeat, so this is several times faster than the library.

    Texts are split only at the tokenizer's own word boundaries. On a cache miss, alphabetic words go directly to the
    library's BPE model, and all other pieces go through the full pipeline.
    """

    def __init__(self, tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._known = {}
        # Map each Latin, Greek and Cyrillic letter to its pre-tokenized form in the middle of a word.
        pre_tokens = {
            code: self._pre_tokens(f"a{chr(code)}a")
            for code in range(0x530)
            if chr(code).isalpha()
        }
        self._spelling = {
            code: words[0][1:-1]
            for code, words in pre_tokens.items()
            if len(words) == 1
        }
        letters = "".join(map(chr, self._spelling))
        self._spelling[ord(" ")] = self._pre_tokens(" a")[0][:-1]
        self._is_word = re.compile(f" ?[{letters}]+").fullmatch
        # Lookup table for whether a pair of UTF-8 bytes ends with one of those letters.
        self._ends_letter = np.zeros((256, 256), bool)
        for *lead_bytes, last_byte in map(str.encode, letters):
            self._ends_letter[lead_bytes or slice(None), last_byte] = True

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Encode each text by concatenating the token ids of its pieces."""
        text_offsets, data = offsets_and_bytes(texts)
        split_offsets = self._cuts(data, text_offsets)
        pieces = from_offsets(
            pa.large_string(), split_offsets, data
        ).dictionary_encode()
        if len(self._known) > MAX_CACHE_ENTRIES:
            self._known.clear()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, distinct_pieces))
        encoded = [
            self._learn(piece) if ids is None else ids
            for piece, ids in zip(distinct_pieces, encoded)
        ]
        offsets, ids = offsets_and_bytes(
            pa.array(encoded, pa.large_binary()).take(pieces.indices)
        )
        return from_offsets(
            pa.large_binary(),
            offsets[np.searchsorted(split_offsets, text_offsets)],
            ids,
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find splits between texts, after words or single newlines, and before spaces that follow visible text."""
        positions = np.flatnonzero(np.isin(np.arange(256), list(WORD_DELIMITERS))[data])
        padded = np.pad(data, 2)
        prev2, prev1, current, next1, next2 = (
            padded[positions + shift] for shift in range(5)
        )
        after_letter = self._ends_letter[prev2, prev1]
        after_visible = after_letter | ((prev1 > ord(" ")) & (prev1 <= ord("~")))
        before_letter = self._ends_letter[current, next1] | (
            (next2 > 127) & self._ends_letter[next1, next2]
        )
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        is_split[positions[after_letter | (after_visible & (current == ord(" ")))]] = (
            True
        )
        is_split[
            positions[after_visible & before_letter & (current == ord("\n"))] + 1
        ] = True
        return np.flatnonzero(is_split)

    def _learn(self, piece: str) -> bytes:
        if self._is_word(piece):
            ids = _pack_ids(
                [
                    token.id
                    for token in self._model.tokenize(piece.translate(self._spelling))
                ]
            )
        else:
            ids = _pack_ids(self._tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= MAX_CACHED_PIECE_CHARS:
            self._known[piece] = ids
        return ids

    def _pre_tokens(self, text: str) -> list[str]:
        if self._tokenizer.normalizer is not None:
            text = self._tokenizer.normalizer.normalize_str(text)
        return [
            word for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _make_per_text_encoder(encode_text: Callable[[str], list[int]]) -> EncodeFn:
    return lambda texts: pa.array(
        [_pack_ids(encode_text(text)) for text in texts.to_pylist()], pa.large_binary()
    )


def _supports_word_caching(config: dict) -> bool:
    """Return whether splitting at word boundaries is guaranteed to preserve token ids for this tokenizer config."""

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(name) == value for name, value in spec.items())
            for spec in specs
        )

    stages = [
        config[name] for name in ("normalizer", "pre_tokenizer") if config.get(name)
    ]
    steps = [
        step
        for stage in stages
        for step in stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    ]
    return (
        config["model"].get("type") == "BPE"
        and not config["model"].get("dropout")
        and sum(matches_any(step, WORD_PRE_TOKENIZERS) for step in steps) == 1
        and all(
            matches_any(step, WORD_SAFE_NORMALISERS + WORD_PRE_TOKENIZERS)
            for step in steps
        )
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config.get("added_tokens", [])
        )
    )
