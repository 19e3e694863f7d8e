"""Exact top-k search by inner product, with branch and bound over columns (de Vries et al., 2002).

Queries and candidates are partitioned into bounded-size blocks, and each block pair is processed as one cogroup,
with the candidates in columnar layout. Scores are accumulated a few dimensions at a time. A candidate is pruned
once its Cauchy-Schwarz upper bound falls below the query's k-th best score.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from edgewise.plans.ordering import top_n_per_group
from edgewise.plans.scratch import store
from edgewise.plans.shipping import ship_library
from edgewise.plans.skew import get_shuffle_partitions

BLOCK_COMPONENTS = 1 << 21
EXACT_COMPONENTS = 1 << 15
DIMENSION_BLOCKS = 8
TILE_QUERIES = 64
CANDIDATE_BATCH_SIZE = 2_048
COMPACTION_THRESHOLD = 0.05
ROUNDING_MARGIN = 1e-9


def quantize(vector: Column, scale: float) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``, or to null if it is null or non-finite."""
    return transform(
        vector, lambda x: when(_is_finite(x), floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. If both hold integers, scores are
    exact ``bigint`` values and overflow raises an error; otherwise they are doubles. Ties go to the smaller id,
    and candidates with the query's id are excluded. A block holds about ``block_components`` values.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Duplicate candidates are ranked separately. Duplicate queries are deduplicated, and different
    vectors with the same query id share one ranking. An empty input produces an empty result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    dtype = (
        "bigint"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    stored_queries, stored_candidates = (
        store(_prepare_vectors(df, dtype), width=F.max(size("vector")))
        for df in (queries, candidates)
    )
    num_dims = max(
        stored_queries.metrics["width"] or 1, stored_candidates.metrics["width"] or 1
    )
    block_rows = max(1, block_components // max(num_dims, k))
    query_blocks = max(1, ceil(stored_queries.count / block_rows))
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = max(
        ceil(stored_candidates.count / block_rows), ceil(parallelism / query_blocks)
    )
    num_partitions = min(
        query_blocks * candidate_blocks, get_shuffle_partitions(queries)
    )

    def partition_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ) -> DataFrame:
        blocks_df = df.withColumn(
            block_col, pmod(xxhash64("id", "vector"), lit(num_blocks))
        )
        blocks_df = blocks_df.withColumn(
            other_col, explode(sequence(lit(0).cast("long"), lit(num_other_blocks - 1)))
        )
        pair_id = col("query_block") * candidate_blocks + col("candidate_block")
        partition_id = (pair_id % num_partitions).cast("int").alias("task")
        return blocks_df.select(
            partition_id, pair_id.alias("cell"), "id", "vector", "copies"
        ).repartitionById(num_partitions, "task")

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block_pair(query_table, candidate_table, num_dims, k)

    ship_library(queries.sparkSession)
    left = partition_by_block_pair(
        stored_queries.rows,
        "query_block",
        query_blocks,
        "candidate_block",
        candidate_blocks,
    )
    right = partition_by_block_pair(
        stored_candidates.rows,
        "candidate_block",
        candidate_blocks,
        "query_block",
        query_blocks,
    )
    block_pairs = left.groupBy("task", "cell").cogroup(right.groupBy("task", "cell"))
    local_top_k = block_pairs.applyInArrow(
        search, f"query_id bigint, vec_id bigint, score {dtype}"
    )
    global_top_k = top_n_per_group(
        local_top_k, ["query_id"], [desc("score"), "vec_id"], k
    )
    return global_top_k.select(
        "query_id", col("place").alias("rank"), "vec_id", "score"
    )


def _is_finite(component: Column) -> Column:
    return coalesce(F.abs(component.cast("double")) < float("inf"), lit(False))


def _prepare_vectors(df: DataFrame, dtype: str) -> DataFrame:
    """Drop invalid rows and collapse duplicates into a ``copies`` count, so that they cannot skew a block."""
    typed_df = df.selectExpr(
        "CAST(vec_id AS bigint) AS id", f"CAST(embedding AS array<{dtype}>) AS vector"
    )
    valid_df = typed_df.filter(col("id").isNotNull() & forall("vector", _is_finite))
    return valid_df.groupBy("id", "vector").agg(count("*").alias("copies"))


def _to_matrix(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    components = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), num_dims), components.dtype)
    matrix[np.arange(num_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        components
    )
    return matrix


def _search_block_pair(
    query_table: pa.Table, candidate_table: pa.Table, num_dims: int, k: int
) -> pa.Table:
    candidate_table = candidate_table.sort_by("id")
    ids = candidate_table["id"].to_numpy()
    copies = np.minimum(candidate_table["copies"].to_numpy(), k)
    column_store = ColumnStore(ids, _to_matrix(candidate_table["vector"], num_dims))
    query_ids = query_table["id"].to_numpy()
    queries = _to_matrix(query_table["vector"], num_dims)
    tables = []
    for tile in np.array_split(
        np.arange(len(queries)), 1 + len(queries) // TILE_QUERIES
    ):
        query_idx, row_idx, scores = column_store.best(
            query_ids[tile], queries[tile], k
        )
        top_idx = np.repeat(np.arange(len(row_idx)), copies[row_idx])
        top_idx = top_idx[_positions_within_groups(query_idx[top_idx]) < k]
        result = {
            "query_id": query_ids[tile][query_idx[top_idx]],
            "vec_id": ids[row_idx[top_idx]],
            "score": scores[top_idx],
        }
        tables.append(pa.table(result))
    return pa.concat_tables(tables)


class ColumnStore:
    """Vectors ordered by ``ids``, stored as blocks of dimensions with the residual norm after each block.

    Dimensions with the largest sum of squares come first, since they tighten the bounds most.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        columns = vectors.T.astype(np.float64)
        order = np.argsort(-np.square(columns).sum(axis=1), kind="stable")
        self._dimensions = np.array_split(order, min(DIMENSION_BLOCKS, len(order)))
        self._lengths, self._steps = _build_bound_blocks(columns, self._dimensions)
        for block in self._steps:
            block[-1] *= -1

    def best(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, row indices and exact scores of each query's top ``k``, highest score first.

        Candidates are scanned in growing batches, each pruned against the k-th best score so far.
        """
        norms, query_blocks = _build_bound_blocks(
            queries.T.astype(np.float64), self._dimensions
        )
        # Later rows lose ties, so integer scores must be strictly higher to qualify.
        margins = 0.5 * (
            queries.dtype.kind == "i"
        ) - ROUNDING_MARGIN * norms * self._lengths.max(initial=0)
        thresholds = np.full(len(queries), -np.inf)
        top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, queries.dtype)
        batch = slice(0, k)
        while batch.start < len(self._ids):
            query_idx, row_idx = self._contenders(
                query_blocks,
                np.outer(norms, self._lengths[batch]) - thresholds[:, None],
                batch,
            )
            is_not_self = self._ids[row_idx] != ids[query_idx]
            query_idx = query_idx[is_not_self]
            row_idx = row_idx[is_not_self]
            query_idx, row_idx, scores = map(
                np.concatenate,
                zip(
                    top_k,
                    (query_idx, row_idx, self._exact(queries, query_idx, row_idx)),
                ),
            )
            order = np.lexsort((row_idx, -scores, query_idx))
            ranks = _positions_within_groups(query_idx[order])
            top_idx = order[ranks < k]
            kth_idx = order[ranks == k - 1]
            top_k = query_idx[top_idx], row_idx[top_idx], scores[top_idx]
            thresholds[query_idx[kth_idx]] = (
                scores[kth_idx] + margins[query_idx[kth_idx]]
            )
            batch = slice(
                batch.stop, batch.stop + min(batch.stop, CANDIDATE_BATCH_SIZE)
            )
        return top_k

    def _contenders(
        self, query_blocks: list[np.ndarray], slack: np.ndarray, batch: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and row indices of the pairs in ``batch`` that are not pruned.

        A pair is pruned when its ``slack`` (upper bound minus the query's threshold) turns negative. Dense matrix
        products are used while many pairs remain; after that, the remaining pairs are compacted into index arrays.
        """
        blocks = zip(query_blocks, self._steps)
        for query_block, candidate_block in blocks:
            slack += query_block.T @ candidate_block[:, batch]
            if np.count_nonzero(slack >= 0) <= COMPACTION_THRESHOLD * slack.size:
                break
        active_idx = np.flatnonzero(slack >= 0)
        query_idx, row_idx = np.divmod(active_idx, slack.shape[1])
        row_idx, slack = row_idx + batch.start, slack.take(active_idx)
        for query_block, candidate_block in blocks:
            slack += np.einsum(
                "ij,ij->j",
                query_block.take(query_idx, axis=1),
                candidate_block.take(row_idx, axis=1),
            )
            query_idx, row_idx, slack = (
                values.compress(slack >= 0) for values in (query_idx, row_idx, slack)
            )
        return query_idx, row_idx

    def _exact(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        scores = []
        for chunk in np.array_split(
            np.arange(len(row_idx)),
            1 + len(row_idx) * queries.shape[1] // EXACT_COMPONENTS,
        ):
            left = queries[query_idx[chunk]]
            right = self._vectors[row_idx[chunk]]
            if (
                left.dtype.kind == "i"
                and (
                    np.abs(np.einsum("ij,ij->i", left, right, dtype=float)) >= 2.0**63
                ).any()
            ):
                raise OverflowError("an inner product does not fit in 64 bits")
            scores.append((left * right).sum(axis=1))
        return np.concatenate(scores)


def _build_bound_blocks(
    columns: np.ndarray, dim_blocks: list[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the vector norms and the blocks, each with two extra rows: the residual norms after and before it.

    With the last row negated on one side, the product of two such blocks is the change in the upper bound: it
    adds the block's partial inner product and tightens the bound on the remaining dimensions.
    """
    squared_norms = np.array(
        [np.square(columns[dims]).sum(axis=0) for dims in dim_blocks]
    )
    residual_norms = np.sqrt(
        [*np.cumsum(squared_norms[::-1], axis=0)[::-1], np.zeros(columns.shape[1])]
    )
    blocks = (
        np.vstack([columns[dims], residual_norms[i + 1], residual_norms[i]])
        for i, dims in enumerate(dim_blocks)
    )
    return residual_norms[0], [np.ascontiguousarray(block) for block in blocks]


def _positions_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its group of equal values. ``groups`` must be sorted."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)
