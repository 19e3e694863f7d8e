"""Test data and helpers for the corpus tests. All texts here are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import rows

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": LABELS_SCHEMA,
    "pages": PAGES_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score held_out kept size taken key draw row identity fingerprint count copies word number words weight "
    "piece_ids n_tokens host path rule verdict address tags id vector first content body level position"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka to mi ren sol ba du lin"
) -> str:
    """Generate sentences of random synthetic words, up to three sentences per line."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


LONG_TEXT = generate_text(-1, 180_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "a",
    "12345 ... !!!",
    "  two   Spaces\u00a0no-break\u2003em\x1cseparator\x85next  ",
    "\x00nul\x00 \ufeffmark \ufffd",
    "İstanbul ǅ ẞ ÉCOLE école e\u0301",
    "日本語のテキスト 한국어 हिन्दी 🧬👩‍👩‍👧",
    "line\r\nline\r\nline\n\n\nline",
    "▁literal ▁▁ <s> </s> <unk> <0x41>",
    "=" * 500 + " " * 300 + "ab" * 400,
    LONG_TEXT,
]


def table(schema: pa.Schema, values: list[tuple]) -> pa.Table:
    """Build an Arrow table from row tuples, filling missing trailing fields with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in values], schema
    )


def create_df(spark: SparkSession, schema: pa.Schema, values: list[tuple]) -> DataFrame:
    return spark.createDataFrame(table(schema, values)).coalesce(2)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    conflicting_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(
        conflicting_columns
        | {"dotted.name": lit(1), "a map": create_map(lit(1), lit(2))}
    )


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_matches_sql(
    result: DataFrame, data_dir: str, query: str, **views: pa.Table
) -> None:
    """Assert that ``result`` matches a DuckDB query, comparing only the columns that the query returns."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, view in views.items():
            connection.register(name, view)
        expected = connection.sql(query).to_arrow_table()
    assert rows(result.select(expected.column_names)) == [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in rows(expected)
    ]
