"""Look up a small key set in a large table, at a cost that scales with the keys rather than the table size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from edgewise.plans.scratch import Stored, store
from edgewise.plans.strategies import hint_build_side

PUSHED_KEYS = 128
KEY_BYTES = 32
MAX_PARTS = 8


def filter_by_keys(df: DataFrame, lookup_keys: Stored, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose ``on`` columns match a row of ``lookup_keys`` (a semi join).

    ``df`` is not shuffled unless the keys exceed the broadcast limit. Small key sets are also pushed down to the
    scan, which skips files and pages without a match when the data is sorted by the first key column.
    """
    if lookup_keys.count <= PUSHED_KEYS:
        values = {
            value for (value,) in lookup_keys.rows.select(on[0]).dropna().collect()
        }
        df = df.filter(_equals_any(on[0], sorted(values)))
    keys = hint_build_side(
        lookup_keys.rows.select(*on),
        "broadcast",
        lookup_keys.count * len(on) * KEY_BYTES,
    )
    return df.join(keys, list(on), "semi").select(*df.columns)


def _equals_any(name: str, values: list) -> Column:
    """Build a balanced ``OR`` of equalities. Parquet tests each branch, but reduces a long ``IN`` list to its range."""
    if len(values) < 2:
        return col(name).isin(values)
    return _equals_any(name, values[::2]) | _equals_any(name, values[1::2])


def select_parts_to_compact(sizes: Sequence[int]) -> slice:
    """Select the newest parts, stopping at one larger than their combined size to limit write amplification."""
    start = len(sizes) - 2
    while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
        start -= 1
    return slice(start, None)


class AppendOnlyState:
    """The finalized rows of an iterative algorithm. Each iteration appends a part instead of rewriting the state."""

    def __init__(self, *parts: Stored):
        self.parts = list(parts)

    @property
    def rows(self) -> DataFrame:
        return _read_parts(self.parts)

    def append(self, part: Stored) -> None:
        if len(self.parts) >= MAX_PARTS:
            to_compact = select_parts_to_compact(
                [existing.count for existing in self.parts]
            )
            obsolete, self.parts[to_compact] = AppendOnlyState(
                *self.parts[to_compact]
            ), [store(_read_parts(self.parts[to_compact]))]
            obsolete.release()
        self.parts.append(part)

    def release(self) -> None:
        for part in self.parts:
            part.release()


def _read_parts(parts: Sequence[Stored]) -> DataFrame:
    first_df = parts[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(str(part.folder) for part in parts)
    )
