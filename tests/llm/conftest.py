import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import make_edge_case_docs, random_text, table


@pytest.fixture(scope="session")
def given_texts(data_dir) -> dict[int, str]:
    """Sample document texts keyed by ``doc_id``."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str]:
    """Synthetic edge cases by ``doc_id``: empty, blank, no letters, very long, no spaces, duplicate, and non-BMP."""
    rng = random.Random(1)
    sentence = random_text(rng, 30)
    texts = ["", "", " \t\r\n", "12 + 30 = 42", random_text(rng, 60_000), "ab" * 30_000]
    return dict(
        enumerate(
            [*texts, sentence, sentence, sentence.upper(), "😀 É\0é \x01 İ ǅ ß 字"],
            start=-2,
        )
    )


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts) -> DataFrame:
    """``odd_texts`` with a null text, a null ID, duplicate rows and IDs, and column names the operators also use."""
    return make_edge_case_docs(spark, odd_texts)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return table(spark, {})
