"""Helpers to build inputs and compare results."""

import sys
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from edgewise.queries import named_queries
from edgewise.sources.paths import StoragePath
from edgewise.sources.tables import SCHEMAS
from tests.made_up import to_arrow_table


def create_edges_df(spark: SparkSession, edges: str | list[tuple]) -> DataFrame:
    """Create an edge DataFrame from (src, dst) pairs or a string such as ``"1,2 2,3"``."""
    if isinstance(edges, str):
        edges = [tuple(map(int, token.split(","))) for token in edges.split()]
    return create_table_df(spark, "follow_edges", edges)


def create_table_df(
    spark: SparkSession, table_name: str, records: list[tuple]
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table_name, records))


def read_stored_rows(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples with naive UTC timestamps. Floats are excluded from the sort key."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    records = [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    ]
    return sorted(
        records,
        key=lambda row: [
            (value is None, value) for value in row if not isinstance(value, float)
        ],
    )


def get_reference_sql(query_name: str) -> str | None:
    return getattr(
        sys.modules[named_queries()[query_name].__module__],
        f"{query_name.upper()}_SQL",
        None,
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    actual = rows(df)
    assert len(actual) == expected.num_rows
    for row, sql_row in zip(actual, rows(expected)):
        assert row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in sql_row
        )


def write_files(directory: Path, files: dict[str, list[str]]) -> str:
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def list_part_files(path: Path | str) -> list[Path]:
    return sorted(Path(path).glob("part-*"))


def read_output_lines(path: Path | str) -> list[str]:
    return sorted(
        line
        for part in list_part_files(path)
        for line in part.read_text(encoding="utf-8").split("\n")[:-1]
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class Interrupted(Exception):
    """Raised to simulate a killed or crashed job."""


@contextmanager
def interrupted_commit(number: int = 1, published: bool = False) -> Iterator[None]:
    """Fail the ``number``-th commit just before its manifest is published, or just after if ``published``."""
    original_move = StoragePath.move_to
    call_counter = count(1)

    def failing_move(source: StoragePath, target: StoragePath) -> None:
        should_fail = next(call_counter) == number
        if published or not should_fail:
            original_move(source, target)
        if should_fail:
            raise Interrupted

    with patch.object(StoragePath, "move_to", failing_move):
        yield
