"""Named queries over a data folder, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``edgewise.sources.tables`` lists the tables. Queries whose job writes files or tables write them to the
session's scratch folder, then read the output back and return it.

Where a query can be expressed in SQL, a ``<QUERY>_SQL`` constant next to it holds a DuckDB reference
implementation, written for clarity rather than performance. The tests compare the two results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from edgewise.queries import (
    edges,
    followers,
    history,
    streams,
    text,
    triangles,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    text,
    edges,
    followers,
    triangles,
    history,
    streams,
)


def named_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
