"""Each user's followees or followers as ordered, comma-separated lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    col,
    collect_list,
    count,
    sort_array,
    struct,
)

from edgewise.functions.numbers import integer_divide
from edgewise.operators.edges import drop_null_edges, chunk_edge_copies, simple_edges
from edgewise.plans.ordering import with_row_number
from edgewise.plans.scratch import store
from edgewise.plans.skew import HotKeys, get_skew_threshold


def _concat_sorted_ids(id_col: str) -> Column:
    return array_join(sort_array(collect_list(id_col)).cast("array<string>"), ",")


def _concat_sorted_chunks(sort_col: str, text: Column) -> Column:
    return array_join(
        sort_array(collect_list(struct(sort_col, text.alias("text"))))["text"], ","
    )


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return each ``src`` with its ``followees`` count and full ascending list ``nbrs``, including duplicates.

    Lists for hot keys are sorted and serialized in bounded chunks across many tasks. Only the serialized
    chunks are shuffled to a single task and concatenated into the output row.
    """
    edges = drop_null_edges(edges)
    hot_keys = HotKeys.from_counts(edges.groupBy("src").count(), "src", col("count"))
    non_skewed = edges.filter(~hot_keys.contains("src")).groupBy("src")
    lists = non_skewed.agg(
        count("*").alias("followees"), _concat_sorted_ids("dst").alias("nbrs")
    )
    return (
        lists.union(_build_long_adjacency_lists(edges.filter(hot_keys.contains("src"))))
        if hot_keys.shards
        else lists
    )


def _build_long_adjacency_lists(edges: DataFrame) -> DataFrame:
    numbered = with_row_number(
        store(chunk_edge_copies(edges)), ["src"], ["dst", "bundle"], "position"
    )
    chunk_text = array_join(
        array_repeat(col("dst").cast("string"), col("copies").cast("int")), ","
    )
    return (
        numbered.groupBy(
            "src",
            integer_divide(col("position"), get_skew_threshold(edges)).alias("run"),
        )
        .agg(
            F.sum("copies").alias("followees"),
            _concat_sorted_chunks("position", chunk_text).alias("nbrs"),
        )
        .groupBy("src")
        .agg(
            F.sum("followees").alias("followees"),
            _concat_sorted_chunks("run", col("nbrs")).alias("nbrs"),
        )
    )


def follower_list_pages(edges: DataFrame, page_size: int = 500) -> DataFrame:
    """Paginate each user's distinct followers in ascending order, excluding self-follows. Pages start at 1."""
    numbered = with_row_number(store(simple_edges(edges)), ["dst"], ["src"], "position")
    page = integer_divide(col("position") - 1, page_size) + 1
    return numbered.groupBy(col("dst").alias("user_id"), page.alias("page_no")).agg(
        count("*").alias("followers"),
        _concat_sorted_ids("src").alias("follower_ids"),
    )
