"""Distribute this library to the executors, for the few operators that run Python inside tasks."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import edgewise
from edgewise.plans.scratch import get_application_folder
from edgewise.sources.paths import StoragePath

_shipped_application_ids: set[str] = set()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was already distributed as an archive."""
    with _shipping_lock:
        _add_library_archive(spark)


def _add_library_archive(spark: SparkSession) -> None:
    sc = spark.sparkContext
    package_dir = Path(edgewise.__file__).parent
    if sc.applicationId in _shipped_application_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = (
        StoragePath(spark, get_application_folder(spark)) / "edgewise-tasks.zip"
    )
    archive_path.write_bytes(buffer.getvalue())
    sc.addPyFile(str(archive_path))
    _shipped_application_ids.add(sc.applicationId)
