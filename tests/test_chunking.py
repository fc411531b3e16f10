import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import brute_force
from ticketloom.operators.chunking import CHARS_PER_BATCH, Chunking, split_batches

texts = st.lists(
    st.sampled_from(["a", "bb", "😀ccc", "d" * 11, " ", "\n", "\n\n", "\t"]),
    max_size=60,
).map("".join)


@pytest.mark.parametrize(
    "text, size, overlap, expected",
    [
        ("aaa bbb ccc ddd", 10, 4, ["aaa bbb", "bbb ccc", "ccc ddd"]),
        ("aaa bbb ccc ddd", 10, 3, ["aaa bbb", "ccc ddd"]),
        ("abcdefghijkl", 5, 2, ["abcde", "defgh", "ghijk", "jkl"]),
        ("aa\n\nbbb ccc ddd\n\nee", 10, 0, ["aa", "bbb ccc", "ddd", "ee"]),
        (" \n\n\t", 500, 50, []),
    ],
)
def test_split_returns_expected_chunks(text, size, overlap, expected):
    assert Chunking(size, overlap).split(text) == expected


def test_packs_whole_paragraphs_into_chunks():
    text = "\n\n".join("x" * length for length in (57, 158, 229, 283, 283, 188)) + "\n"
    assert [len(chunk) for chunk in Chunking().split(text)] == [448, 283, 473]


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(texts, st.integers(1, 25), st.integers(0, 24))
def test_chunks_match_reference_and_preserve_content(text, size, overlap):
    chunks = Chunking(size, overlap % size).split(text)
    assert chunks == brute_force.chunks(text, size, overlap % size)
    assert all(len(chunk) <= size and chunk in text for chunk in chunks)
    assert "".join("".join(Chunking(size, 0).split(text)).split()) == "".join(
        text.split()
    )


def test_large_input_batch_is_split_into_smaller_batches():
    documents = [None, "", *(f"{i} " * 500 for i in range(1000))]
    batches = list(
        split_batches([pa.array(documents), pa.array([], pa.string())], Chunking())
    )
    assert (
        max(batch.nbytes for batch in batches)
        < 2 * CHARS_PER_BATCH
        < sum(batch.nbytes for batch in batches) / 3
    )
    assert pa.concat_arrays(batches).to_pylist() == [
        Chunking().split(text or "") for text in documents
    ]


def test_overlap_must_be_smaller_than_chunk_size():
    with pytest.raises(ValueError, match="overlap"):
        Chunking(50, 50)
