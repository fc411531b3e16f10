import random

import pytest

import corpus_pipeline
from tests.llm.corpus import collect_by_doc_id, random_text, table
from ticketloom.sources.tables import create_local_df
from ticketloom.sources.workspace import materialize

BENCHMARK_QUESTION = random_text(random.Random(0), 14, "abcdefgh")


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = create_local_df(
        spark, [(1, BENCHMARK_QUESTION)], {"item_id": "bigint", "text": "string"}
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def get_dropped_ids_by_stage(spark, docs, data_dir: str) -> list[set[int]]:
    dropped_ids = []
    columns = docs.columns
    ids = {row.doc_id for row in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.columns == columns
        dropped_ids.append(ids - (ids := set(collect_by_doc_id(docs, "text"))))
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    } == ids
    return dropped_ids


def test_each_stage_drops_only_expected_documents(spark, folder):
    rng = random.Random(1)
    langs = dict(enumerate(["abcdefgh", "stuvwxyz"] * 40))
    texts = {
        doc_id: random_text(rng, 100, alphabet) for doc_id, alphabet in langs.items()
    }
    texts |= {
        100: "12 34",
        101: f"{texts[0]} {texts[1]}",
        102: texts[2].upper(),
        103: f"{texts[3]} zzz",
    }
    texts |= {104: f"{random_text(rng, 50, 'abcdefgh')} {BENCHMARK_QUESTION}"}
    assert get_dropped_ids_by_stage(spark, table(spark, texts, langs), folder) == [
        {100, 101},
        {2},
        {103},
        {104},
    ]


def test_handles_edge_case_rows(spark, odd_docs, folder):
    assert get_dropped_ids_by_stage(spark, odd_docs, folder) == [
        {None, -2, -1, 0, 1},
        {4, 5},
        set(),
        set(),
    ]


def test_handles_empty_input(spark, no_docs, folder):
    no_docs.write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
