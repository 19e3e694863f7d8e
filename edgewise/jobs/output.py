"""Manage the two outputs of a job that validates its input: the result and the rejected records."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from edgewise.plans.scratch import job_scope
from edgewise.sources.sinks import OutputFolder, published_together

MAX_ERROR_EXAMPLES = 3


class InvalidInputError(ValueError):
    """Raised when a job encounters invalid records in strict mode."""


def default_rejects_folder(output_folder: str) -> str:
    return f"{output_folder.rstrip('/')}-rejected"


class JobOutput:
    """A job's ``result`` folder and its Parquet table of rejected records, which defaults to a sibling folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        strict: bool = False,
        replace: bool = False,
        rejects_folder: str | None = None,
    ):
        self.result = OutputFolder(spark, folder, replace)
        self._rejects = OutputFolder(
            spark, rejects_folder or default_rejects_folder(folder), replace
        )
        self._spark = spark
        self._folder = folder
        self._strict = strict

    @contextmanager
    def running(self) -> Iterator[None]:
        """Provide scratch space while the job runs and publish both outputs when it completes."""
        with job_scope(self._spark, self._folder), published_together(
            self._rejects, self.result
        ):
            yield

    def set_aside(self, rejected_df: DataFrame, invalid_count: int) -> None:
        """Quarantine the rejected records. In strict mode, raise before writing anything if there are any."""
        if self._strict and invalid_count:
            examples = "; ".join(
                str(row.asDict()) for row in rejected_df.take(MAX_ERROR_EXAMPLES)
            )
            raise InvalidInputError(
                f"{invalid_count} invalid record(s), such as {examples}"
            )
        self._rejects.write_table(rejected_df)
