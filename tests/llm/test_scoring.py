"""Test the context-mixing language model and compare the unigram baseline with SQL."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from edgewise.llm import context_mixing
from edgewise.llm.context_mixing import ContextMixer, fit_context_mixer
from edgewise.llm.queries import UNIGRAM_SCORES_SQL, language_model_scores
from edgewise.llm.unigrams import unigram_scores
from edgewise.plans.skew import SHARD
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    create_df,
    generate_text,
    read_records,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import get_physical_plan, rows


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_mixer(
        with_conflicting_columns(
            documents(spark, [None, *(generate_text(seed, 200) for seed in range(60))])
        )
    )


def collect_score_bits(spark, model, texts, field="bits_per_byte", **options):
    return [
        bits
        for _, bits in rows(
            documents(spark, texts).select(
                "doc_id", model.score("text", **options)[field]
            )
        )
    ]


def test_next_byte_probabilities_sum_to_one(model):
    for context in (b"\xff\xff\xff\xff", b"kato", b"\x00\x01zq"):
        ngrams = np.array(
            [int.from_bytes(context + bytes([byte])) for byte in range(256)]
        )
        probabilities = 1 / (1 + np.exp(model._doubts(ngrams).sum(axis=2)))
        assert probabilities.prod(axis=1).sum() == pytest.approx(1, abs=1e-4)


def test_counts_all_ngrams_across_slices(monkeypatch):
    monkeypatch.setattr(context_mixing, "SLICE_BYTES", 64)
    texts = ["", "A", "ÉÉ aa", generate_text(1, 100), "aaaaaaaaaaaa"]
    expected = {}
    actual = {}
    for text in texts:
        padded = b"\xff" * 4 + text.encode().lower() + b"\xff"
        for ngram in (
            int.from_bytes(padded[start : start + 5])
            for start in range(len(padded) - 4)
        ):
            expected[ngram] = expected.get(ngram, 0) + 1
    for batch in context_mixing._count_ngrams(pa.record_batch({"text": texts})):
        for ngram, count in zip(*batch.to_pydict().values()):
            actual[ngram] = actual.get(ngram, 0) + count
    assert actual == expected


def test_in_domain_text_compresses_well_and_trained_weights_beat_averaging(
    spark, model
):
    unseen_text = generate_text(1000, 400)
    shuffled_text = "".join(random.Random(0).sample(unseen_text, len(unseen_text)))
    unseen_bits, shuffled_bits = collect_score_bits(
        spark, model, [unseen_text, shuffled_text]
    )
    assert unseen_bits < 1.8 and shuffled_bits > 5
    untrained_layers = (
        layer.merged(layer.summary()) for layer in context_mixing._untrained_layers()
    )
    averaging_model = ContextMixer(model.counters, *untrained_layers)
    assert (
        unseen_bits
        < collect_score_bits(spark, averaging_model, [unseen_text], adaptation_rate=0)[
            0
        ]
    )


def test_weights_adapt_within_a_text_but_not_across_texts(spark, model):
    out_of_domain = generate_text(1, 3000, "kam tor mil rent so bad")
    (fixed,), (adaptive,) = collect_score_bits(
        spark, model, [out_of_domain], adaptation_rate=0
    ), collect_score_bits(spark, model, [out_of_domain])
    assert adaptive < fixed - 0.1
    assert collect_score_bits(
        spark, model, [generate_text(2, 50), out_of_domain, out_of_domain]
    )[1:] == pytest.approx([adaptive, adaptive], rel=1e-6)


def test_code_length_is_unchanged_when_text_spans_multiple_slices(model, monkeypatch):
    texts = pa.array([generate_text(3, 2000)])
    expected = model._code_lengths(texts, 1e-3)
    monkeypatch.setattr(
        context_mixing, "SLICE_BYTES", 2 * context_mixing.ADAPTATION_BYTES
    )
    assert model._code_lengths(texts, 1e-3) == pytest.approx(expected, rel=1e-5)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    assert collect_score_bits(
        spark, fit_context_mixer(documents(spark, [])), [None, "añ"], "bits"
    ) == pytest.approx([8, 32])


def test_scores_typical_and_edge_case_documents(spark, small_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(doc["text"] for doc in read_records(small_dir, "documents")),
    ]
    corpus = write_corpus(tmp_path, documents=list(enumerate(texts)))
    ids = range(len(texts))
    folds = pa.table(
        {
            "doc_id": ids,
            "held_out": [zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in ids],
        }
    )
    result = language_model_scores(spark, corpus)
    assert_matches_sql(result, corpus, UNIGRAM_SCORES_SQL, folds=folds)
    actual = rows(result.select("doc_id", "score", "bits"))
    assert all(
        -math.inf < score < 0 and score == pytest.approx(-bits * math.log10(2))
        for _, score, bits in actual
    )
    assert actual[0][1:] == actual[1][1:]


@pytest.mark.parametrize("common_bytes", [0, 15])
def test_unigram_scores_match_expected_regardless_of_broadcast_size(
    spark, common_bytes
):
    docs = with_conflicting_columns(
        create_df(
            spark, DOCUMENTS_SCHEMA, [(1, "A b new"), (1, "A b new"), (None, None)]
        )
    )
    scored_df = unigram_scores(
        docs, documents(spark, ["a a A b", None]), common_bytes=common_bytes
    )
    assert set(scored_df.columns) == {
        *docs.columns,
        "n_known",
        "train_tokens",
        "base_score",
    } - {"text"}
    duplicate_row = (
        1,
        4,
        3,
        6,
        pytest.approx(math.log10(3.1 * 1.1 * 0.1 * 2.1 / 6.4**4)),
    )
    expected = [
        duplicate_row,
        duplicate_row,
        (None, 1, 1, 6, pytest.approx(math.log10(2.1 / 6.4))),
    ]
    assert (
        rows(
            scored_df.select(
                "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
            )
        )
        == expected
    )


def test_salts_word_that_is_skewed_only_in_scored_texts(spark, as_if_large):
    docs = documents(spark, [f"b b unseen only{i}" for i in range(60)])
    scored_df = unigram_scores(
        docs, documents(spark, ["a a A b", None]), common_bytes=15
    )
    assert SHARD in get_physical_plan(scored_df)
    score = pytest.approx(math.log10(1.1**2 * 0.1**2 * 2.1 / 6.4**5))
    assert rows(scored_df.select("doc_id", "n_tokens", "n_known", "base_score")) == [
        (i, 5, 3, score) for i in range(60)
    ]
