"""Spark session setup and the shared directory where jobs store intermediate tables."""

import functools
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tablewright.errors import ConfigError
from tablewright.files import copy_from_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2000 partitions Spark otherwise reports average block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Every batch runs the same plans, so a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_ship_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Any other session also works."""
    builder = SparkSession.builder.appName("tablewright")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory that all executors can access and that survives executor loss."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.startswith("local"):
        return f"file:{_local_temp_folder().name}"
    raise ConfigError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def share_local_files(spark: SparkSession, path: Path) -> str:
    """Copy a local file or directory to a unique path in the shared directory and return it."""
    destination = (
        f"{shared_folder(spark)}/tablewright/files_{uuid.uuid4().hex}/{path.name}"
    )
    copy_from_local(spark, path, destination)
    return destination


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage.

    Spark deletes the files once they are no longer referenced if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors without installing it there."""
    with _ship_lock:
        _ship_once(spark.sparkContext)


@functools.cache
def _ship_once(context: SparkContext) -> None:
    """Zip the package for Spark to distribute to all executors, including later replacements."""
    package = Path(__file__).parent
    path = Path(SparkFiles.getRootDirectory()) / f"tablewright_{uuid.uuid4().hex}.zip"
    with zipfile.ZipFile(path, "w", strict_timestamps=False) as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    context.addPyFile(str(path))


@functools.cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="tablewright-", ignore_cleanup_errors=True
    )
