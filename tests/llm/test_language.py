"""Tests for language identification with hyperdimensional language profiles."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from edgewise.llm import language
from edgewise.llm.language import fit_language_profiles
from edgewise.llm.queries import document_languages
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_text,
    read_records,
    with_conflicting_columns,
)
from tests.support import rows

# The first two languages use the same letters, so only letter order distinguishes them.
SYLLABLES = {
    "abc": "abc def ghi",
    "cba": "cba fed ihg",
    "el": "κα το μι ρεν",
    "hi": "कि मा रे सो",
    "zz": "ka to mi",
}
TRAINING_ROWS = [
    (seed, generate_text(seed, 60, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for seed in range(8)
]


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [(None, None, "abc"), (1, "unlabelled", None), (2, "123", "digits")]
    return fit_language_profiles(
        with_conflicting_columns(
            create_df(spark, DOCUMENTS_SCHEMA, TRAINING_ROWS + invalid_rows)
        )
    )


def predict_languages(spark, profiles, texts):
    predictions = documents(spark, texts).select(
        "doc_id", profiles.identify("text").alias("found")
    )
    return [row[1:] for row in rows(predictions.select("doc_id", "found.*"))]


def test_identifies_short_unseen_texts_across_scripts(spark, profiles):
    assert profiles.languages == tuple(SYLLABLES)
    texts = [
        generate_text(99, 6, syllables).upper() for syllables in SYLLABLES.values()
    ]
    assert [lang for lang, _ in predict_languages(spark, profiles, texts)] == list(
        SYLLABLES
    )


def test_handles_edge_case_texts(spark, profiles):
    mixed_language_text = generate_text(1, 300, SYLLABLES["el"]) + generate_text(
        2, 90_000, SYLLABLES["abc"]
    )
    texts = [*EDGE_CASE_TEXTS, "\u0301", mixed_language_text]
    predictions = predict_languages(spark, profiles, texts)
    assert [lang == "und" for lang, _ in predictions] == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]
    assert all(
        0 <= score <= 1 and (lang != "und" or score == 0) for lang, score in predictions
    )
    assert predictions[-1][0] == "abc"


def test_cosine_similarity_approximates_exact_trigram_similarity(profiles):
    texts = [generate_text(1, 200), generate_text(2, 200, "ka to mi zu fe")]
    trigrams, row_indices = language._extract_trigrams(pa.array(texts))
    exact_weights = np.sqrt(
        [
            [
                np.sum(trigrams[row_indices == row] == trigram)
                for trigram in np.unique(trigrams)
            ]
            for row in (0, 1)
        ]
    )
    first, second = language._l2_normalize(profiles._vectors(pa.array(texts)))
    assert first @ second == pytest.approx(
        np.dot(*language._l2_normalize(exact_weights)), abs=0.06
    )


def test_profiles_are_partition_independent_and_ties_resolve_to_first_language(
    spark, profiles
):
    training_df = create_df(spark, DOCUMENTS_SCHEMA, TRAINING_ROWS)
    duplicate_lang_df = training_df.filter("lang = 'zz'").withColumn("lang", lit("zzz"))
    refitted = fit_language_profiles(
        training_df.union(duplicate_lang_df).repartition(5)
    )
    assert np.array_equal(refitted.prototypes[:-1], profiles.prototypes)
    assert (
        predict_languages(spark, refitted, [generate_text(5, 20, SYLLABLES["zz"])])[0][
            0
        ]
        == "zz"
    )


def test_predicts_undetermined_without_labelled_training_data(spark):
    assert predict_languages(
        spark, fit_language_profiles(documents(spark, ["no language"])), ["some words"]
    ) == [("und", 0.0)]


def test_held_out_accuracy(spark, medium_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_records(medium_dir, "documents")
    }
    correct = [
        labels[doc_id] == lang
        for doc_id, held_out, lang, _ in rows(document_languages(spark, medium_dir))
        if held_out
    ]
    assert sum(correct) >= 0.98 * len(correct) > 100
