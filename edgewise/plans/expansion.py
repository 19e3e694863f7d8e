"""Explode arbitrarily large counts into rows without skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from edgewise.plans.skew import get_skew_threshold, get_shuffle_partitions


def repeat_rows(df: DataFrame, repeat_count: Column, index_col: str) -> DataFrame:
    """Emit each row ``repeat_count`` times, numbering the copies from 1 in ``index_col``.

    Large counts are first split into chunks, which are repartitioned across tasks.
    """
    chunk_size = get_skew_threshold(df)
    chunks = (
        df.withColumn("_times", repeat_count.cast("long"))
        .filter("_times > 0")
        .withColumn("_first", expr(f"explode(sequence(1L, _times, {chunk_size}L))"))
        .repartition(get_shuffle_partitions(df), *df.columns, "_first")
    )
    copy_index = expr(
        f"explode(sequence(_first, least(_first + {chunk_size - 1}, _times)))"
    )
    return chunks.select(*df.columns, copy_index.alias(index_col))
