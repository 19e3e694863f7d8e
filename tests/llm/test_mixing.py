"""Test hash-threshold source mixing against a reference that sorts and redistributes the budget."""

from collections import Counter
from itertools import accumulate

import pytest

from edgewise.llm.mixing import cyclic_weights, plan_mixture
from edgewise.llm.queries import DOCUMENT_SIZES_SQL, source_mixture
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import get_physical_plan, rows

# Sorted by code point, nulls last. Source "a" is tiny but has the highest weight; "empty" has no words.
SOURCE_SIZES = {
    "": 150,
    "B": 700,
    "a": 3,
    "empty": 0,
    "\uff21": 60,
    "\U0001f600": 100,
    None: 200,
}
DOCUMENT_ROWS = [
    (1000 * source_index + doc_index, "word " * (1 + doc_index * 7 % 40), None, source)
    for source_index, (source, size) in enumerate(SOURCE_SIZES.items())
    for doc_index in range(size)
] + [
    (None, "no id", None, "B"),
    (-1, None, None, "empty"),
    (-2, "", None, "empty"),
    (-3, None, None, "B"),
]


def reference_targets(sizes: dict, share: float) -> dict:
    weights = {source: 1 + i % 3 for i, source in enumerate(sizes)}
    targets = {}
    while True:
        words_per_weight = (share * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, DOCUMENT_ROWS))


@pytest.fixture(scope="module")
def weights(docs):
    return cyclic_weights(docs, (1, 2, 3))


@pytest.fixture(scope="module")
def mixture(docs, weights):
    return plan_mixture(docs, weights, bucket_bits=4)


def test_histogram_refinement_matches_sort_based_selection(mixture):
    report = mixture.report().collect()
    sorted_docs = sorted(mixture.sizes.rows.collect(), key=lambda row: row.draw)
    sizes = {
        source: sum(row.size for row in sorted_docs if row.source == source)
        for source in SOURCE_SIZES
    }
    for source, target in reference_targets(sizes, 1.0).items():
        source_rows = [row for row in report if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        cumulative_sizes = [
            0,
            *accumulate([row.size for row in sorted_docs if row.source == source] * 3),
        ]
        assert sum(row.taken for row in source_rows) == min(
            cumulative_sizes, key=lambda word_count: abs(word_count - target)
        )
    assert len(report) == len(DOCUMENT_ROWS) and all(
        row.taken == row.copies * row.size <= 3 * row.size for row in report
    )


def test_mixed_corpus_matches_reported_copy_counts(docs, mixture):
    mixed_df = mixture.documents()
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == +Counter(
        dict(rows(mixture.report()["doc_id", "copies"]))
    )
    assert not any(
        operator in get_physical_plan(mixed_df)
        for operator in ("Python", "Arrow", "Sort", "hashpartitioning")
    )


def test_smaller_budget_selects_subset_of_larger_budget(docs, weights, mixture):
    smaller = dict(
        rows(
            plan_mixture(docs.repartition(3), weights, share=0.4).report()[
                "doc_id", "copies"
            ]
        )
    )
    larger = dict(rows(mixture.report()["doc_id", "copies"]))
    assert smaller != larger and all(
        copies <= larger[doc_id] for doc_id, copies in smaller.items()
    )


def test_samples_duplicate_rows_together_and_excludes_unweighted_sources(spark):
    values = [(doc_id, "a b", None, "x") for doc_id in range(10)] * 2 + [
        (20, "c " * 40, None, "y")
    ]
    weights = spark.sql(
        "VALUES ('x', 1), ('x', 1), ('y', NULL), ('absent', 5) AS given(source, weight)"
    )
    mixed_df = plan_mixture(
        create_df(spark, DOCUMENTS_SCHEMA, values), weights, share=0.25
    ).documents()
    assert sorted(Counter(rows(mixed_df["doc_id", "source"])).values()) == [2] * 5


def test_document_sizes_match_sql_for_edge_case_texts(spark, tmp_path):
    corpus = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None, f"s{doc_id % 3}")
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ],
    )
    assert_matches_sql(source_mixture(spark, corpus), corpus, DOCUMENT_SIZES_SQL)
