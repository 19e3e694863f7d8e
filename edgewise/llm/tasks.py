"""Run NumPy code inside Spark tasks, slicing Arrow batches to bound memory usage."""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from edgewise.plans.shipping import ship_library

SLICE_BYTES = 1 << 19
ROW_BYTES = 16
WHITE_SPACE = re.compile(rb"\s")


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most ``size`` bytes. An oversized text gets its own slice."""
    byte_offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(texts).to_numpy() + ROW_BYTES, dtype=np.int64)]
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(byte_offsets, byte_offsets[start] + size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a single text into chunks that end at the first whitespace after ``size`` bytes.

    An array that does not hold exactly one text is yielded unchanged.
    """
    if len(texts) != 1:
        yield texts
        return
    content = texts[0].as_buffer().to_pybytes()
    start = 0
    while boundary := WHITE_SPACE.search(content, start + size):
        yield pa.array([content[start : boundary.start()]], pa.string())
        start = boundary.start()
    yield pa.array([content[start:]], pa.string())


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF, passing one Arrow array per input column."""

    def udf_wrapper(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    ship_library(SparkSession.active())
    return arrow_udf(udf_wrapper, return_type)(*columns)


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column,
    size: int = SLICE_BYTES,
) -> Column:
    """Like ``apply_arrow_udf``, but call ``func`` once per slice of the sanitized texts."""

    def apply_to_slices(texts: pa.Array, *extras: pa.Array) -> pa.Array:
        results = [
            func(texts[span], *(extra[span] for extra in extras))
            for span in iter_text_slices(texts, size)
        ]
        return pa.concat_arrays(results)

    return apply_arrow_udf(
        apply_to_slices, return_type, sanitize_text(text), *extra_cols
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over the Arrow record batches of ``df``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (result for batch in batches for result in func(batch)), schema
    )


def sum_vectors(df: DataFrame, key: str) -> DataFrame:
    """Sum the equal-length double arrays in ``vector`` element-wise per ``key``, one batch at a time."""

    def sum_group(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            batch["vector"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch({key: pa.array(group_key), "vector": [total]})

    ship_library(df.sparkSession)
    return df.groupBy(key).applyInArrow(sum_group, df.select(key, "vector").schema)
