"""Test quality metrics and the conditional random field (CRF) against brute force. Low-quality texts are synthetic."""

import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from edgewise.llm.quality import (
    PRIOR_WEIGHTS,
    LineModel,
    strip_boilerplate,
    fit_crf,
    fit_line_model,
    compute_marginals,
    viterbi,
)
from edgewise.llm.queries import quality_verdicts
from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_text,
    read_records,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows

MENU = "Home | News | Shop | Log in"


def reference_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    failed = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def score_label_sequences(emissions, transitions) -> dict:
    return {
        labels: np.dot(emissions, labels)
        + sum(transitions[label_pair] for label_pair in pairwise(labels))
        for labels in product((0, 1), repeat=len(emissions))
    }


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "é ", "A ", "\n", "<"], [30, 9, 1, 4, 1], k=size))
        for size in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, "x " * 8, "x " * 8, "x " * 9]
    docs = with_conflicting_columns(documents(spark, texts))
    assessed_df = docs.select("doc_id", LineModel().assess("text").alias("found"))
    actual = [row.found for row in sorted(assessed_df.collect())]
    assert [row[:6] for row in actual] == [reference_counts(text) for text in texts]
    assert [len(row.content_lines) for row in actual] == [
        (text or "").count("\n") + 1 for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in actual)


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=2 + seed % 6)
    transitions = rng.normal(size=(2, 2))
    scores = score_label_sequences(emissions, transitions)
    assert tuple(viterbi(emissions.tolist(), transitions)) == max(
        scores, key=scores.get
    )
    probabilities = np.exp(list(scores.values())) / np.exp(list(scores.values())).sum()
    transition_counts = [
        np.bincount([2 * a + b for a, b in pairwise(labels)], minlength=4)
        for labels in scores
    ]
    marginals, transition_expectations = compute_marginals(
        emissions[:, None], transitions
    )
    assert marginals.ravel() == pytest.approx(probabilities @ list(scores))
    assert transition_expectations.ravel() == pytest.approx(
        probabilities @ transition_counts
    )


def test_viterbi_smooths_ambiguous_lines_and_labels_ties_as_content():
    transitions = LineModel().transitions
    assert viterbi([5, -1, 5, -5, 1, -5], transitions) == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]
    assert viterbi([0, 0], transitions) == [True, True]


def test_crf_learns_informative_feature_and_transitions():
    rng = np.random.default_rng(0)
    is_content = np.repeat(rng.random((60, 4)) < 0.5, 8, axis=1)
    features = np.zeros((*is_content.shape, len(PRIOR_WEIGHTS)))
    features[..., 0], features[..., 4] = 1, is_content + rng.normal(
        0, 0.6, is_content.shape
    )
    model = fit_crf(features, is_content)
    decoded = [
        viterbi((sequence @ model.weights).tolist(), model.transitions)
        for sequence in features
    ]
    assert (
        np.mean(decoded == is_content)
        > np.mean((features[..., 4] > 0.5) == is_content) + 0.1
    )


def test_keeps_documents_by_content_ratio_and_strips_boilerplate(spark):
    article = generate_text(1, 72)
    menus = "\n".join(
        f"{MENU} | Page {i} | Top {i}".replace("News", f"News {i}") for i in range(9)
    )
    texts = [
        f"{MENU}\n\n{article}\n*** $$$ ###",
        f"{menus}\n{generate_text(2, 12)}",
        None,
    ]
    assessment = LineModel().assess("text")
    cleaned = strip_boilerplate("text", assessment["content_lines"])
    result = documents(spark, texts).select(
        "doc_id", assessment["base_failed"], assessment["kept"], cleaned
    )
    assert rows(result) == [
        (0, False, True, article),
        (1, False, False, generate_text(2, 12)),
        (2, True, False, None),
    ]


def test_single_class_labels_fall_back_to_prior_weights(spark):
    labels = create_df(
        spark, LABELS_SCHEMA, [(0, 1), (0, 1), (1, None), (None, 0), (2, 0), (3, 0)]
    )
    docs = with_conflicting_columns(
        documents(spark, [generate_text(1, 3000), generate_text(2, 50), None, ""])
    )
    assert np.array_equal(
        fit_line_model(docs, with_conflicting_columns(labels)).weights,
        LineModel().weights,
    )


def test_verdicts_match_held_out_labels(spark, medium_dir):
    docs, labels = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    assessment = (
        fit_line_model(docs, labels.filter("doc_id % 2 = 0"))
        .assess("text")
        .alias("found")
    )
    held_out_rows = (
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .select("quality", assessment)
        .collect()
    )
    is_correct = [
        row.quality == row.found.kept
        for row in held_out_rows
        if not row.found.base_failed
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 100


def test_query_computes_counts_for_all_documents_in_one_pass(spark, small_dir):
    result = quality_verdicts(spark, small_dir)
    expected = sorted(
        (doc["doc_id"], *reference_counts(doc["text"]))
        for doc in read_records(small_dir, "documents")
    )
    assert [row[:7] for row in rows(result)] == expected
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)
