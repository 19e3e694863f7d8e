"""Schemas and readers for the Parquet tables in a follower-graph data folder."""

from pyspark.sql import DataFrame, SparkSession

from edgewise.sources.text import UNLIMITED_FILE_AGE_OPTIONS

LINES_SCHEMA = "line_id bigint, file_name string, line string"
EVENTS_SCHEMA = "event_id bigint, src bigint, dst bigint, kind string, event_time timestamp, received_at timestamp"

SCHEMAS = {
    "follow_edges": "src bigint, dst bigint",
    "edge_lines": LINES_SCHEMA,
    "follower_lines": LINES_SCHEMA,
    "follow_events": EVENTS_SCHEMA,
    "accounts": "user_id bigint, handle string, country string, created_at timestamp",
    "spam_labels": "user_id bigint, is_spam boolean",
    "featured_accounts": "user_id bigint, topic string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "follow_edges")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "follow_events")


def stream_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read follow events from a folder of Parquet files as a streaming DataFrame."""
    return (
        spark.readStream.schema(EVENTS_SCHEMA)
        .options(**UNLIMITED_FILE_AGE_OPTIONS)
        .parquet(folder)
    )
