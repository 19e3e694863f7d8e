"""Test the pipeline end to end and every query on empty tables. Toxic and low-quality texts are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from edgewise.llm import queries
from edgewise.llm.pieces import Vocabulary, decode_pieces
from edgewise.plans.scratch import store
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    create_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows

CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(120)} | {
    120: LONG_TEXT,
    None: generate_text(121, 150),
}
TOXIC_DOCS = {
    doc_id: generate_text(doc_id, 150).replace(".", " grolfer.", 5)
    for doc_id in range(200, 230)
}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 150).replace(" ", "$$$ ")
    for doc_id in range(300, 320)
}
LOW_QUALITY_DOCS |= {320: None, 321: "", 322: "Hi."}
DUPLICATE_DOCS = {
    400: CLEAN_DOCS[0],
    401: CLEAN_DOCS[0].replace(" ", "  "),
    402: LONG_TEXT + " The end.",
}


def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    texts = CLEAN_DOCS | TOXIC_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS
    values = [
        (doc_id, text, None, (None, "a", "b")[(doc_id or 0) % 3])
        for doc_id, text in texts.items()
    ]
    values += [values[1], values[1]]
    labels = [
        (doc_id, int(doc_id not in LOW_QUALITY_DOCS), int(doc_id in TOXIC_DOCS))
        for doc_id in texts
        if (doc_id or 0) % 2
    ]
    corpus = write_corpus(tmp_path, documents=values, labels=labels)
    outputs = [with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, values))]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(store(stage(spark, outputs[-1], corpus)).rows)
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])

    _, high_quality, non_toxic, deduplicated, mixed, encoded = (
        Counter(row[0] for row in rows(docs[["doc_id"]])) for docs in outputs
    )
    assert high_quality == Counter([*CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_DOCS, 1, 1])
    assert non_toxic == Counter([*CLEAN_DOCS, *DUPLICATE_DOCS, 1, 1])
    assert deduplicated == Counter(list(CLEAN_DOCS))
    assert mixed.keys() <= deduplicated.keys() and max(mixed.values()) == 3
    assert encoded == mixed
    decoded_df = outputs[-1].select(
        "doc_id", decode_pieces(col("piece_ids"), Vocabulary())
    )
    assert all(text == CLEAN_DOCS[doc_id] for doc_id, text in rows(decoded_df))


def test_pipeline_runs_end_to_end_on_typical_documents(spark, small_dir):
    result = corpus_pipeline.run(spark, small_dir)
    assert "text" not in result.columns
    assert rows(
        result.selectExpr("count(DISTINCT doc_id) > 50", "every(lossless)")
    ) == [(True, True)]


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_scores,
        queries.piece_encodings,
        queries.url_verdicts,
        queries.document_languages,
        queries.near_duplicates,
        queries.source_mixture,
        queries.language_model_scores,
        queries.nearest_embeddings,
        queries.quality_verdicts,
        corpus_pipeline.run,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert rows(query(spark, write_corpus(tmp_path))) == []
