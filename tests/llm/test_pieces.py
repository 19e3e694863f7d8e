"""Test BPE-dropout tokenization against the SentencePiece library and check lossless round trips."""

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from edgewise.llm import pieces
from edgewise.llm.pieces import (
    DEFAULT_MODEL,
    Vocabulary,
    decode_pieces,
    encode_documents,
)
from edgewise.llm.queries import piece_encodings
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df,
    read_records,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows

SHORT_TEXTS = EDGE_CASE_TEXTS[1:-1]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def encode(vocabulary, texts, dropout, key=0):
    return vocabulary.encode(
        pa.array(texts, pa.string()), np.full(len(texts), key), dropout
    ).to_pylist()


def test_ids_match_sentencepiece_without_dropout(vocabulary, library, small_dir):
    texts = [doc["text"] for doc in read_records(small_dir, "documents")] + [
        text for text in SHORT_TEXTS if "▁" not in text
    ]
    assert encode(vocabulary, texts, 0) == library.encode(texts)


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" aeth▁\n=")), st.sampled_from([0, 0.1, 0.6, 1]))
def test_arbitrary_text_round_trips(vocabulary, library, texts, dropout):
    encoded = encode(vocabulary, texts, dropout)
    assert [library.decode(ids) for ids in encoded] == texts
    assert vocabulary.decode(pa.array(encoded, pa.list_(pa.int32()))).to_pylist() == [
        text.encode() for text in texts
    ]


@pytest.mark.parametrize("dropout", [0, 0.1, 0.5])
def test_heap_merging_matches_lockstep_merging(
    vocabulary, small_dir, monkeypatch, dropout
):
    texts = [
        doc["text"] for doc in read_records(small_dir, "documents")[:5]
    ] + SHORT_TEXTS
    monkeypatch.setattr(pieces, "LONGEST_LOCKSTEP_RUN", 10_000)
    lockstep_ids = encode(vocabulary, texts, dropout, key=-7)
    monkeypatch.setattr(pieces, "LONGEST_LOCKSTEP_RUN", 1)
    assert encode(vocabulary, texts, dropout, key=-7) == lockstep_ids


def test_ids_are_independent_of_merge_batch_size(vocabulary, monkeypatch):
    expected = encode(vocabulary, SHORT_TEXTS, 0.3)
    monkeypatch.setattr(pieces, "RUNS_AT_ONCE", 3)
    assert encode(vocabulary, SHORT_TEXTS, 0.3) == expected


def test_merges_are_dropped_at_the_given_rate(vocabulary):
    word_count = 20_000
    for dropout in (0, 0.1, 0.5, 1):
        (ids,) = encode(vocabulary, [" ".join("a" * word_count)], dropout)
        assert len(ids) / word_count - 1 == pytest.approx(dropout, abs=0.01)


def test_segmentation_depends_on_key_but_not_on_other_texts_in_batch(vocabulary):
    text = "internationalization of unquestionably straightforward segmentations"
    assert (
        len({tuple(encode(vocabulary, [text], 0.3, key << 40)[0]) for key in range(20)})
        >= 18
    )
    assert (
        encode(vocabulary, ["before", text], 0.3)[1]
        == encode(vocabulary, [text], 0.3)[0]
    )


def test_edge_case_rows_round_trip_through_spark(spark, vocabulary):
    values = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id at all"),
        (None, "no id at all"),
    ]
    docs = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, values))
    encoded_df = encode_documents(docs, vocabulary, dropout=0.5)
    assert encoded_df.columns == [*docs.columns, "n_pieces", "lossless"]
    assert get_physical_plan(encoded_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(encoded_df)
    actual = encoded_df.withColumn(
        "decoded", decode_pieces(col("piece_ids"), vocabulary)
    ).collect()
    assert all(
        row.decoded == row.text
        and row.lossless
        and row.n_pieces == len(row.piece_ids or [])
        for row in actual
    )
    assert [row.piece_ids for row in actual[:2]] == [None, []]
    assert actual[-1].piece_ids == actual[-2].piece_ids


def test_decoding_skips_control_and_invalid_ids(spark, vocabulary, library):
    ids = [
        1,
        *library.encode("fine"),
        None,
        -5,
        10**6,
        library.piece_to_id("<0xFF>"),
        2,
    ]
    assert rows(spark.range(1).select(decode_pieces(lit(ids), vocabulary))) == [
        ("fine\ufffd",)
    ]


def test_sentencepiece_decodes_every_encoded_document(spark, library, small_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_records(small_dir, "documents")}
    assert {
        doc_id: library.decode(ids)
        for doc_id, ids, _, _ in rows(piece_encodings(spark, small_dir))
    } == texts
