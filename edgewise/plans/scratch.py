"""Intermediate results as Parquet tables in the shared folder named by ``spark.checkpoint.dir``.

A written table cuts lineage and survives the loss of any executor. Unlike an RDD checkpoint it is
columnar, and it gives the planner true sizes to choose the next join by. Each application works in
a folder of its own, which is removed when the application ends.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from edgewise.sources.paths import TemporaryFolder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_job_folder: ContextVar[str | None] = ContextVar("job_scratch_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to the system temp folder in local mode only."""
    if folder := _checkpoint_folder(spark):
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{Path(tempfile.gettempdir()).resolve()}"


def _checkpoint_folder(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder."""
    parent = shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _application_folders:
        root = TemporaryFolder(spark, parent, "edgewise")
        root.remove_at_exit()
        _application_folders[cache_key] = str(root)
    return _application_folders[cache_key]


def allocate_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """A path that does not exist yet and lives as long as the enclosing scope or the application."""
    folder = TemporaryFolder(
        spark, _job_folder.get() or get_application_folder(spark), purpose
    )
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit. Write any results out before the block ends."""
    folders: list[TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def job_scope(spark: SparkSession, output_folder: str) -> Iterator[None]:
    """Open a scratch scope that uses a folder next to the job's shared output if no checkpoint folder is set."""
    with ExitStack() as cleanup:
        if not _checkpoint_folder(spark):
            folder = TemporaryFolder.beside(spark, output_folder, "scratch")
            cleanup.callback(folder.remove)
            cleanup.callback(_job_folder.reset, _job_folder.set(str(folder)))
        with scratch_scope():
            yield


@dataclass(frozen=True)
class Stored:
    """A materialized scratch table, with the row count and metrics observed during the write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]
    folder: TemporaryFolder

    def in_session(self, spark: SparkSession) -> "Stored":
        """Read this table with another session's config, e.g. to use adaptive query execution outside a stream."""
        df = spark.read.schema(self.rows.schema).parquet(str(self.folder))
        return Stored(df, self.count, self.metrics, self.folder)

    def viewed(self, *expressions: str) -> "Stored":
        """Return a projection of this table, backed by the same files."""
        return Stored(
            self.rows.selectExpr(*expressions), self.count, self.metrics, self.folder
        )

    def release(self) -> None:
        self.folder.remove()

    def replace(self, df: DataFrame, **metrics: Column) -> "Stored":
        """Materialize the next iteration's state, then delete this table."""
        next_table = store(df, **metrics)
        self.release()
        return next_table


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files when it ends, so they do not accumulate across iterations."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def store(df: DataFrame, **metrics: Column) -> Stored:
    """Write ``df`` to a scratch table, computing the aggregates in ``metrics`` in the same pass."""
    spark = df.sparkSession
    folder = allocate_scratch_folder(spark, "table")
    observation = Observation()
    metric_cols = [column.alias(name) for name, column in metrics.items()]
    with _shuffle_cleanup(spark):
        df.observe(
            observation, F.count("*").alias("_count"), *metric_cols
        ).write.parquet(str(folder))
    observed_metrics = dict(observation.get)
    stored_df = spark.read.schema(df.schema).parquet(str(folder))
    return Stored(stored_df, observed_metrics.pop("_count"), observed_metrics, folder)
