from dataclasses import replace

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.awkward_rows import FILES, DST_GAP_TIMESTAMP
from tests.support.tables import (
    assert_matches_sql,
    assert_rows_equal,
    read_rows,
    collect_dicts,
    count_shuffled_rows,
    collect_tuples,
    write_table,
)
from ticketloom.operators import retrieval
from ticketloom.operators.chunking import Chunking
from ticketloom.operators.encoders import (
    EmbeddingError,
    HashedWords,
    ModelEncoder,
    embed,
)
from ticketloom.operators.knowledge import EncoderMismatchError, KnowledgeIndex
from ticketloom.operators.retrieval import contexts
from ticketloom.operators.search import neighbours
from ticketloom.operators.word_encoders import fit_associated_words, fit_rare_words
from ticketloom.plans import knowledge_sql
from ticketloom.plans.knowledge import index_folder
from ticketloom.plans.retrieval import kb_index_hosted_encoder, request_text_embedding
from ticketloom.retries import RetryPolicy
from ticketloom.schemas import TABLE_TYPES
from ticketloom.sources.markdown import read_documents
from ticketloom.sources.tables import create_local_df


def make_fake_encoder(log_path: str) -> ModelEncoder:
    """Return a fake hosted encoder that counts the letters a, b and c and logs every text it encodes."""

    def encode(texts: list[str]) -> list[list[int]]:
        if "broken" in texts:
            raise ConnectionError("the encoder is down")
        with open(log_path, "a") as log_file:
            log_file.write("".join(f"{text!a}\n" for text in texts))
        return [[text.count(letter) for letter in "abc"] for text in texts]

    return ModelEncoder(
        "letters", 3, lambda: encode, batch_size=2, max_tasks=2, retries=RetryPolicy(1)
    )


def documents(spark, **texts: str):
    rows = [(f"{name}.md", text) for name, text in texts.items()]
    return create_local_df(spark, rows, {"source": "string", "text": "string"})


@pytest.fixture
def folder(tmp_path) -> str:
    write_table(
        tmp_path,
        "kb_files",
        [{"source": source, "text": text} for source, text in FILES.items()],
    )
    for source, text in FILES.items():
        path = tmp_path / ".knowledge base" / source
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((text or "").encode())
    return f"{tmp_path}/.knowledge base"


def test_read_documents_loads_non_hidden_markdown_files(spark, folder, tmp_path):
    documents_df = read_documents(spark, folder).drop("n_chars")
    assert_matches_sql(
        documents_df, tmp_path, knowledge_sql.documents_sql(knowledge_sql.FILES)
    )


def test_rebuild_overwrites_previous_index(spark, folder, tmp_path):
    KnowledgeIndex.build(
        documents(spark, gone="old text"),
        f"{tmp_path}/out/knowledge_index",
        HashedWords(16),
    )
    index_df = index_folder(spark, folder, f"{tmp_path}/out")
    assert_matches_sql(
        index_df.drop("embedder", "dim"),
        tmp_path,
        knowledge_sql.embedded_chunks_sql(knowledge_sql.FILES),
    )
    assert set(collect_tuples(index_df.select("embedder", "dim"))) == {
        ("hashed-words", 768)
    }
    for mismatched_encoder in (HashedWords(16), HashedWords(name="other")):
        with pytest.raises(EncoderMismatchError):
            KnowledgeIndex.open(
                spark, f"{tmp_path}/out/knowledge_index", mismatched_encoder
            )


def test_refresh_embeds_only_new_edits_and_recovers_from_failure(spark, tmp_path):
    log_path = tmp_path / "sent"
    encoder = make_fake_encoder(str(log_path))
    index_path = f"{tmp_path}/index"
    KnowledgeIndex.build(
        documents(spark, kept="aaa aaa", edited="bbb"),
        index_path,
        encoder,
        Chunking(6, 0),
    )
    index = KnowledgeIndex.open(spark, index_path, encoder)

    def upsert_document(edit_id: int, text: str) -> None:
        index.apply_edits(
            create_local_df(
                spark,
                [(edit_id, "edited.md", DST_GAP_TIMESTAMP, "put", text)],
                TABLE_TYPES["kb_edits"],
            )
        )

    with pytest.raises(Exception, match="the encoder is down"):
        upsert_document(3, "broken")
    assert sorted(collect_tuples(index.chunks().select("chunk_text"))) == [
        ("aaa",),
        ("aaa",),
        ("bbb",),
    ]
    for edit_id, text in ((2, "ccc abc"), (2, "ccc abc"), (1, "late")):
        upsert_document(edit_id, text)
    assert sorted(log_path.read_text().split()) == ["'aaa'", "'abc'", "'bbb'", "'ccc'"]
    edited_df = (
        index.chunks()
        .filter("source = 'edited.md'")
        .select("chunk_no", "vector.weights", "edit_id")
    )
    assert_rows_equal(edited_df, [(0, [0.0, 0.0, 3.0], 2), (1, [1.0, 1.0, 1.0], 2)])


def test_search_and_embedding_use_custom_encoder(spark, tmp_path):
    write_table(
        tmp_path,
        "kb_files",
        [{"source": f"{text}.md", "text": text} for text in ("aaaa", "ab", "cc")],
    )
    texts = ["ba", "ba", " ", "", None]
    write_table(
        tmp_path,
        "triage_requests",
        [{"request_id": i, "short_description": t} for i, t in enumerate(texts)],
    )
    encoder = make_fake_encoder(f"{tmp_path}/sent")
    hits_df = kb_index_hosted_encoder(spark, str(tmp_path), encoder=encoder).filter(
        "hit_rank = 1"
    )
    expected = [(0, "ab.md", 0.0), (1, "ab.md", 0.0), (2, "ab.md", 2.0)]
    assert_rows_equal(hits_df.select("request_id", "source", "distance"), expected)
    vectors_df = request_text_embedding(spark, str(tmp_path), encoder)
    assert_rows_equal(
        vectors_df,
        [(request_id, slot, 1.0) for request_id in (0, 1) for slot in (0, 1)],
    )


def test_offline_encoder_supports_custom_dimension(spark):
    vectors_df = embed(
        documents(spark, one="The the THE card vault atm"),
        "text",
        HashedWords(5),
        "source",
    )
    (expected,) = brute_force.word_vectors(["the the the card vault atm"], 5)
    assert_rows_equal(
        vectors_df.select("vector.*"),
        [(5, np.flatnonzero(expected).tolist(), expected[expected > 0].tolist())],
    )


def test_fitted_encoder_retrieves_chunk_without_word_overlap(spark, tmp_path):
    corpus_df = documents(
        spark,
        a="atm cashpoint jam",
        b="cashpoint dispenser",
        c="atm dispenser",
        d="loan mortgage",
        e="loan rate",
    )
    chunks_df = corpus_df.withColumnRenamed("text", "chunk_text")
    encoder = fit_associated_words(chunks_df)
    assert fit_associated_words(chunks_df.coalesce(1)).name == encoder.name
    index = KnowledgeIndex.build(
        documents(spark, first="mortgage", second="dispenser"), str(tmp_path), encoder
    )
    contexts_df = contexts(
        documents(spark, one="Jam!", two="rate"), "text", index.chunks(), encoder, k=1
    )
    assert_rows_equal(contexts_df, [("Jam!", "dispenser"), ("rate", "mortgage")])


def test_fitted_encoder_retrieves_documents_from_request_category(spark, data_dir):
    category_dirs = {
        row["request_id"]: (row["category"] or "").lower().replace(" ", "-")
        for row in read_rows(data_dir, "triage_requests")
    }
    hits = collect_dicts(kb_index_hosted_encoder(spark, data_dir))
    assert (
        np.mean(
            [
                hit["source"].split("/")[0] == category_dirs[hit["request_id"]]
                for hit in hits
            ]
        )
        > 0.4
    )


def test_saved_encoder_retrieves_rare_words_and_codes_in_new_session(spark, tmp_path):
    texts = {
        f"d{i}": " ".join(f"the w{i}x{j}" for j in range(30)) + f" code F{i}-215."
        for i in range(400)
    }
    corpus_df = documents(spark, **texts)
    chunks_df = corpus_df.withColumnRenamed("text", "chunk_text")
    KnowledgeIndex.build(corpus_df, str(tmp_path), fit_associated_words(chunks_df))

    new_session = spark.newSession()
    index = KnowledgeIndex.open(new_session, str(tmp_path), encoder=None)
    assert index.encoder.dim > 12_000
    queries_df = documents(new_session, one="The code is (f399-215)!", two="the w98x29")
    contexts_df = contexts(queries_df, "text", index.chunks(), index.encoder, k=1)
    assert_rows_equal(
        contexts_df.select("context"), [(texts["d399"],), (texts["d98"],)]
    )
    with pytest.raises(EncoderMismatchError):
        KnowledgeIndex.open(
            spark,
            str(tmp_path),
            replace(fit_rare_words(chunks_df), dim=index.encoder.dim),
        )


def test_encoder_supports_separate_query_mode(spark, tmp_path):
    encoder = replace(
        make_fake_encoder(f"{tmp_path}/sent"),
        connect_questions=lambda: lambda texts: [[0, 0, 2]],
    )
    index = KnowledgeIndex.build(
        documents(spark, one="aa", two="cc"), f"{tmp_path}/index", encoder
    )
    assert_rows_equal(
        contexts(documents(spark, asked="aa"), "text", index.chunks(), encoder, k=1),
        [("aa", "cc")],
    )


def test_migration_embeds_each_text_once_and_commits_only_when_complete(
    spark, tmp_path
):
    log_path = tmp_path / "sent"
    index_path = f"{tmp_path}/index"
    index = KnowledgeIndex.build(
        documents(spark, a="aa", copy="aa", b="bb", c="cc", d="broken", e="gone"),
        index_path,
    )
    index.apply_edits(
        create_local_df(
            spark,
            [(2, "e.md", DST_GAP_TIMESTAMP, "delete", None)],
            TABLE_TYPES["kb_edits"],
        )
    )
    failing_encoder = replace(
        make_fake_encoder(str(log_path)), max_tasks=1, texts_per_task=3
    )
    with pytest.raises(EmbeddingError, match="1 texts"):
        index.migrate(failing_encoder)
    assert index.chunks().count() == 5 and sorted(log_path.read_text().split()) == [
        "'aa'",
        "'bb'",
        "'cc'",
    ]
    assert_rows_equal(
        index.paid_vectors(failing_encoder).failures(),
        [("broken", "ConnectionError('the encoder is down')", 1)],
    )

    migrated = index.migrate(
        replace(failing_encoder, connect=lambda: lambda texts: [[9, 9, 9]])
    )
    head = migrated.table.log.head()
    migrated.apply_edits(
        create_local_df(
            spark,
            [(1, "e.md", DST_GAP_TIMESTAMP, "put", "late")],
            TABLE_TYPES["kb_edits"],
        )
    )
    assert migrated.migrate(failing_encoder).table.log.head() == head
    expected = {"aa": [2, 0, 0], "bb": [0, 2, 0], "cc": [0, 0, 2], "broken": [9, 9, 9]}
    assert (
        dict(collect_tuples(migrated.chunks().select("chunk_text", "vector.weights")))
        == expected
    )
    with pytest.raises(EncoderMismatchError):
        index.chunks()


def test_small_query_batch_reflects_edits_without_shuffling_or_copying_index(
    spark, tmp_path, monkeypatch, unassisted_joins
):
    index = KnowledgeIndex.build(
        documents(spark, **{f"d{i}": f"text {i}" for i in range(3000)}), str(tmp_path)
    )
    index.apply_edits(
        create_local_df(
            spark,
            [(1, "d5.md", DST_GAP_TIMESTAMP, "put", "feeder jams")],
            TABLE_TYPES["kb_edits"],
        )
    )
    shuffle_and_write_counts = []

    def spy_materialize(df, purpose, original=retrieval.materialize):
        shuffle_and_write_counts.extend([count_shuffled_rows(df), df.count()])
        return original(df, purpose)

    for module in (retrieval, neighbours):
        monkeypatch.setattr(module, "materialize", spy_materialize)
    contexts_df = contexts(
        documents(spark, asked="the feeder jams"),
        "text",
        index.chunks(),
        index.encoder,
        k=1,
    )
    assert sum(shuffle_and_write_counts) + count_shuffled_rows(contexts_df) < 100
    assert_rows_equal(contexts_df, [("the feeder jams", "feeder jams")])
