"""Incrementally load text files into an edge table, ingesting each file exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, explode, expr, lit, split

from edgewise.operators.parsing import (
    get_valid_records,
    parse_edge_lines,
    get_rejected_records,
)
from edgewise.sources.paths import StoragePath
from edgewise.sources.text import read_lines
from edgewise.sources.versioned import Table, VersionedTables

RECORDS = Table(
    "records", "file_name string, src bigint, dst bigint, line string, reason string"
)
FILES = Table("files", "entry string")


class EdgeTable:
    """Typed edges, quarantined lines and the names of the loaded files, committed atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._tables = VersionedTables(spark, folder)

    def load(self, input_folder: str, files_per_commit: int = 10_000) -> list[str]:
        """Load the files not yet ingested, identified by name, and return their names.

        An interrupted load keeps its committed batches, and the next load resumes from there.
        """
        all_files = StoragePath(self._spark, input_folder).names(required=True)
        loaded_files = []
        for start in range(0, len(all_files), files_per_commit):
            batch = all_files[start : start + files_per_commit]
            batch_df = self._spark.range(1).select(
                explode(split(lit("/".join(batch)), "/")).alias("entry")
            )
            with self._tables.commit() as txn:
                already_loaded = txn.read(FILES).join(
                    broadcast(batch_df), "entry", "semi"
                )
                new_files = sorted(
                    set(batch) - {row.entry for row in already_loaded.collect()}
                )
                if new_files:
                    parsed = parse_edge_lines(
                        read_lines(self._spark, input_folder, new_files)
                    )
                    txn.write(
                        RECORDS,
                        parsed.withColumn(
                            "line", expr("IF(reason IS NULL, NULL, line)")
                        ),
                    )
                    txn.write(FILES, batch_df.join(already_loaded, "entry", "anti"))
            loaded_files += new_files
        return loaded_files

    def edges(self) -> DataFrame:
        """Return ``file_name``, ``src`` and ``dst`` for every valid line."""
        return get_valid_records(self._tables.read(RECORDS)).drop("line")

    def quarantine(self) -> DataFrame:
        """Return ``file_name``, ``line`` and ``reason`` for every invalid line."""
        return get_rejected_records(self._tables.read(RECORDS))
