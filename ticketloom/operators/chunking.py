"""Split documents at paragraph, line and word boundaries into chunks that are small enough to embed."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode
from pyspark.sql.types import ArrayType, StringType

# Separators in order of preference: paragraph, line, word.
SEPARATORS = ("\n\n", "\n", " ")
# Flush buffered chunks to Spark once their source documents total this many characters.
CHARS_PER_BATCH = 2**18


@dataclass(frozen=True)
class Chunking:
    """Maximum chunk ``size`` and maximum ``overlap`` with the previous chunk, both in code points."""

    size: int = 500
    overlap: int = 50

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                f"the overlap must be from 0 to below the chunk size, not {self.overlap} of {self.size}"
            )

    def split(self, text: str) -> list[str]:
        """Split text into ordered chunks, stripping surrounding whitespace and dropping empty chunks."""
        return [
            stripped
            for chunk in self._chunks(text, SEPARATORS)
            if (stripped := chunk.strip())
        ]

    def _chunks(self, text: str, separators: Sequence[str]) -> Iterator[str]:
        """Split before each occurrence of the preferred separator, merge short segments and recurse on long ones."""
        found_separators = [separator for separator in separators if separator in text]
        if not found_separators:
            yield from self._windows(text, range(len(text) + 1))
            return
        head, *rest = text.split(found_separators[0])
        segments = [head, *(found_separators[0] + segment for segment in rest)]
        for is_short, group in groupby(
            segments, key=lambda segment: len(segment) < self.size
        ):
            if is_short:
                group = list(group)
                yield from self._windows(
                    "".join(group), [0, *accumulate(map(len, group))]
                )
            else:
                for segment in group:
                    yield from self._chunks(segment, found_separators[1:])

    def _windows(self, text: str, offsets: Sequence[int]) -> Iterator[str]:
        """Yield the longest windows aligned to ``offsets`` that cover the text, each ending after the previous one."""
        start = 0
        while len(text) - start > self.size:
            end_idx = bisect_right(offsets, start + self.size) - 1
            yield text[start : offsets[end_idx]]
            start = offsets[
                bisect_left(
                    offsets,
                    max(
                        offsets[end_idx] - self.overlap,
                        offsets[end_idx + 1] - self.size,
                    ),
                )
            ]
        yield text[start:]


def split_batches(
    batches: Iterable[pa.Array], settings: Chunking
) -> Iterator[pa.Array]:
    """Yield a list of chunks per text, keeping output batches small regardless of the input batch size."""
    for texts in batches:
        chunk_lists, buffered_chars = [], 0
        for row_number, value in enumerate(texts, 1):
            text = value.as_py() or ""
            chunk_lists.append(settings.split(text))
            buffered_chars += len(text)
            if buffered_chars >= CHARS_PER_BATCH or row_number == len(texts):
                yield pa.array(chunk_lists, pa.list_(pa.string()))
                chunk_lists, buffered_chars = [], 0


def chunk_documents(
    documents_df: DataFrame, settings: Chunking = Chunking()
) -> DataFrame:
    """Explode ``text`` into one row per chunk, with the other columns, a zero-based ``chunk_no`` and ``chunk_text``.

    Each chunk's start depends on the previous chunk's end, so this uses a Python UDF rather than a column expression.
    """

    @arrow_udf(ArrayType(StringType()))
    def split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return split_batches(batches, settings)

    return documents_df.select(
        "*", posexplode(split("text")).alias("chunk_no", "chunk_text")
    ).drop("text")
