"""Test toxicity scoring with positive-unlabelled learning. The toxic words are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from edgewise.llm import toxicity
from edgewise.llm.queries import toxicity_scores
from edgewise.llm.toxicity import fit_toxicity
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_text,
    read_records,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows


def inject_toxic_words(
    text: str, seed: int, endings: tuple[str, ...] = ("er", "ing", "ish", "s", "y")
) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(3 + len(words) // 50):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(("grolf", "Snazzh")) + rng.choice(endings),
        )
    return " ".join(words)


TEXTS = [
    (
        inject_toxic_words(generate_text(doc_id, 80), doc_id)
        if doc_id % 5 == 0
        else generate_text(doc_id, 80)
    )
    for doc_id in range(500)
]


@pytest.fixture(scope="module")
def model(spark):
    """Fit on a corpus with 20% toxic texts, a third of them labelled, plus nulls, duplicates and unmatched label IDs."""
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [*enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[1]), (900, None), (901, "")],
    )
    positive_labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id,) for doc_id in [*range(0, 500, 15), 0, 0, None, 900, 12345]],
    )
    return fit_toxicity(
        with_conflicting_columns(docs),
        with_conflicting_columns(positive_labels),
        prior=0.2,
    )


def collect_scores(spark, model, texts):
    return [
        score
        for _, score in rows(
            documents(spark, texts).select("doc_id", model.score("text"))
        )
    ]


def test_detects_unlabelled_toxic_texts(spark, model):
    assert [score >= 0.3 for score in collect_scores(spark, model, TEXTS)] == [
        doc_id % 5 == 0 for doc_id in range(500)
    ]


def test_detects_toxic_stems_in_unseen_words_and_at_end_of_long_text(spark, model):
    unseen_text = inject_toxic_words(
        generate_text(1000, 80), 1, endings=("omatic", "ette")
    )
    toxic_suffix_text = (
        LONG_TEXT + " " + inject_toxic_words(generate_text(1001, 20_000), 2)
    )
    assert [
        score >= 0.3
        for score in collect_scores(
            spark, model, [unseen_text, toxic_suffix_text, LONG_TEXT]
        )
    ] == [True, True, False]


def test_finds_all_feature_match_positions_in_long_text():
    word_hash = toxicity._hash_words(pa.array(["ka"]))[0]
    _, positions, _, word_counts = toxicity._find_feature_matches(
        pa.array([LONG_TEXT]), word_hash
    )
    words = np.array(LONG_TEXT.lower().replace(".", "").split())
    assert (positions.tolist(), word_counts.tolist()) == (
        np.flatnonzero(words == "ka").tolist(),
        [len(words)],
    )


def test_edge_case_texts_score_low_and_null_is_treated_as_empty(spark, model):
    scores = collect_scores(spark, model, EDGE_CASE_TEXTS)
    assert all(0 <= score < 0.3 for score in scores)
    assert scores[0] == scores[1] == min(scores)


def test_classifies_held_out_documents(spark, medium_dir):
    labels_by_id = {
        label["doc_id"]: label["toxic"] for label in read_records(medium_dir, "labels")
    }
    result = rows(toxicity_scores(spark, medium_dir))
    assert len(result) == len(read_records(medium_dir, "documents"))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, _, _ in result
    )
    assert all(predicted == (score >= 0.3) for _, _, score, predicted in result)
    outcomes = [
        (labels_by_id[doc_id], predicted)
        for doc_id, held_out, _, predicted in result
        if held_out and doc_id in labels_by_id
    ]
    assert outcomes.count((1, 1)) >= 2 * outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.03 * len(outcomes)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = [
        (doc_id, 1, int(doc_id % 5 == 0))
        for doc_id in range(100)
        if zlib.crc32(b"%d" % doc_id) % 4 == 2
    ]
    corpus = write_corpus(
        tmp_path,
        documents=[*enumerate(TEXTS[:100]), (None, None)],
        labels=[*labels, (1, 1, None)],
    )
    assert [row[2:] for row in rows(toxicity_scores(spark, corpus))] == [(0.0, 0)] * 101


def test_rejects_out_of_range_prior(spark):
    with pytest.raises(ValueError, match="prior"):
        fit_toxicity(documents(spark, []), documents(spark, []), prior=1.5)
