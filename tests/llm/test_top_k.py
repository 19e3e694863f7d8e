"""Test columnar branch-and-bound top-k search against brute-force pairwise scoring."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from edgewise.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from edgewise.llm.top_k import ColumnStore, top_inner_products
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    assert_matches_sql,
    create_df,
    read_records,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows

INTEGER_EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.int64())}
)


@pytest.mark.parametrize("spread", [2, 50, 10**8])
def test_bounds_prune_most_candidates_and_preserve_top_k(monkeypatch, spread):
    vectors = np.random.default_rng(0).integers(-spread, spread, (4000, 21))
    ids = np.arange(4000)
    column_store = ColumnStore(ids, vectors)
    scored_counts = []
    original_exact = column_store._exact
    monkeypatch.setattr(
        column_store,
        "_exact",
        lambda *args: scored_counts.append(len(args[-1])) or original_exact(*args),
    )
    query_ids, match_ids, products = column_store.best(ids[:20], vectors[:20], 5)
    for query_id, scores in enumerate(vectors[:20] @ vectors.T):
        top_ids = [
            row for row in np.argsort(-scores, kind="stable") if row != query_id
        ][:5]
        assert (
            match_ids[query_ids == query_id].tolist(),
            products[query_ids == query_id].tolist(),
        ) == (top_ids, scores[top_ids].tolist())
    assert sum(scored_counts) < 0.02 * 20 * 4000


def test_nearest_embeddings_match_sql_for_typical_and_edge_case_vectors(
    spark, small_dir, tmp_path
):
    values = [
        (row["vec_id"], row["embedding"])
        for row in read_records(small_dir, "embeddings")
    ]
    first_vector = values[0][1]
    values += [(1000 + i, first_vector) for i in range(60)] + [
        (-20, [0.0] * 64),
        (None, first_vector),
        (2000, None),
    ]
    values += [
        (3000 + 20 * i, [invalid_value, *first_vector[1:]])
        for i, invalid_value in enumerate([None, np.nan, np.inf, -np.inf])
    ]
    corpus = write_corpus(tmp_path, embeddings=values)
    assert_matches_sql(
        nearest_embeddings(spark, corpus), corpus, NEAREST_EMBEDDINGS_SQL
    )


def test_ranks_float_vectors_across_multiple_blocks(spark):
    vectors = np.random.default_rng(1).normal(size=(150, 10)).astype(np.float32)
    embeddings = create_df(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist())))
    scores = vectors.astype(np.float64) @ vectors.T - np.diag([np.inf] * 150)
    top_ids = np.argsort(-scores, axis=1)[:, :3]
    expected = [
        (query_id, rank + 1, top_ids[query_id, rank])
        for query_id in range(150)
        for rank in range(3)
    ]
    assert (
        rows(
            top_inner_products(embeddings, embeddings, k=3, block_components=400).drop(
                "score"
            )
        )
        == expected
    )


def test_handles_duplicates_ragged_vectors_and_fewer_than_k_candidates(spark):
    values = [(1, [1, 2]), (1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [-1, -1, 9])]
    embeddings = with_conflicting_columns(
        create_df(spark, INTEGER_EMBEDDINGS_SCHEMA, values)
    )
    result = top_inner_products(embeddings.filter("vec_id = 1"), embeddings, k=10)
    assert rows(result) == [(1, 1, 2, 3), (1, 2, 2, 3), (1, 3, 3, 0), (1, 4, 4, -3)]


def test_raises_on_integer_score_overflow(spark):
    embeddings = create_df(
        spark, INTEGER_EMBEDDINGS_SCHEMA, [(1, [2**40]), (2, [2**40])]
    )
    with pytest.raises(PythonException, match="does not fit"):
        top_inner_products(embeddings, embeddings).collect()
