"""End-to-end tests for the corpus pipeline, and empty-input tests for every query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import make_arrow_table, make_df, collect_tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    sample,
    with_conflicting_columns,
)
from tickflow.llm import queries
from tickflow.sources.tables import table_path
from tickflow.sources.workspace import materialize_to_parquet

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "pages": PAGES_SCHEMA,
    "embeddings": "vec_id long, embedding array<float>, label int",
}


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-corpus"))
    for name, schema in SCHEMAS.items():
        pq.write_table(make_arrow_table([], schema), table_path(folder, name))
    return folder


def test_empty_tables_produce_empty_results(spark, empty_folder):
    all_queries = [
        corpus_pipeline.run,
        queries.document_languages,
        queries.token_round_trip,
        queries.page_texts,
        queries.personal_data,
        queries.archived_pages,
        queries.similar_documents,
        queries.packed_documents,
        queries.document_likelihoods,
        queries.similar_embeddings,
        queries.nearest_embeddings,
    ]
    with ThreadPoolExecutor(6) as pool:
        assert not any(
            pool.map(lambda query: query(spark, empty_folder).collect(), all_queries)
        )


def test_applies_each_stage_and_preserves_clean_documents(spark):
    rows = sample("documents")
    long_id, long_text, lang, *_ = max(rows, key=lambda row: len(row[1]))
    # The email address is synthetic.
    extra_texts = {
        1000: long_text,
        1001: f"{long_text} more",
        1002: "123 456",
        1003: "the of and a@mail.test",
    }
    extra_rows = [(n, text, None, None, None) for n, text in extra_texts.items()]
    extra_rows += [
        (2000 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = make_df(
        spark,
        [*rows, *extra_rows, rows[1], (None, long_text, lang, None, 0)],
        DOCUMENTS_SCHEMA,
    )
    docs = with_conflicting_columns(
        docs, "row", "key", "score", "spans", "piece", "a.b"
    )

    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize_to_parquet(stage(spark, docs, ""), name)
        assert docs.dtypes == input_docs.dtypes
        stage_outputs.append({row[0]: row[:5] for row in collect_tuples(docs)})
    identified, deduplicated, redacted = stage_outputs
    assert {row[0] for row in rows} <= identified.keys()
    assert identified.keys().isdisjoint({1002, 2000, 2001})
    assert deduplicated.keys() & {long_id, 1000, 1001, None} == {long_id}
    assert redacted.keys() == deduplicated.keys() and docs.count() == len(redacted)
    assert redacted[1003] == (1003, "the of and [EMAIL]", None, None, 18)
    assert all(
        row == deduplicated[n] for n, row in redacted.items() if "[" not in row[1]
    )

    pieces = corpus_pipeline.pack_sequences(spark, docs, "")
    first_pieces = collect_tuples(pieces.where("piece = 0").select("doc_id"))
    assert sorted(doc_id for (doc_id,) in first_pieces) == sorted(redacted)
