"""File operations that Spark does not expose, for any Hadoop-compatible file system.

These helpers never delete or overwrite files.
"""

import functools
import posixpath
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession

_MOVES_PER_BATCH = 64
_MOVE_THREADS = 16


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so it can be stored and resolved elsewhere."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def copy_from_local(spark: SparkSession, source: Path, target: str) -> None:
    """Copy a local file or directory from the driver to a target path that does not exist yet."""
    file_system, target_path = get_filesystem_and_path(spark, target)
    file_system.copyFromLocalFile(
        False, False, _to_hadoop_path(spark, str(source.resolve())), target_path
    )


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """List the relative paths of the data files in ``folder`` and its partition directories."""
    file_system, hadoop_path = get_filesystem_and_path(spark, folder)
    relative_paths = []
    for entry in file_system.listStatus(hadoop_path):
        name = entry.getPath().getName()
        if entry.isDirectory() and "=" in name:
            relative_paths += [
                f"{name}/{subpath}" for subpath in list_files(spark, f"{folder}/{name}")
            ]
        elif not name.startswith(("_", ".")):
            relative_paths.append(name)
    return relative_paths


def move_files(
    spark: SparkSession,
    names: Sequence[str],
    source: str,
    target: str,
    prefix: str = "",
) -> None:
    """Move files to ``target``, keeping relative paths and prepending ``prefix`` to file names.

    Each move is atomic. Batches run in parallel, and no move is still in progress on return.
    """
    file_system, _ = get_filesystem_and_path(spark, source)
    for folder in {posixpath.dirname(name) for name in names}:
        file_system.mkdirs(_to_hadoop_path(spark, f"{target}/{folder}"))

    def move_batch(batch: Sequence[str]) -> None:
        for name in batch:
            folder, filename = posixpath.split(name)
            destination = _to_hadoop_path(
                spark, posixpath.join(target, folder, prefix + filename)
            )
            rename(file_system, _to_hadoop_path(spark, f"{source}/{name}"), destination)

    batches = [
        names[i : i + _MOVES_PER_BATCH] for i in range(0, len(names), _MOVES_PER_BATCH)
    ]
    with ThreadPoolExecutor(_MOVE_THREADS) as pool:
        pending_results = pool.map(move_batch, batches[1:])
        move_batch(names[:_MOVES_PER_BATCH])
        list(pending_results)


def rename(file_system: JavaObject, source: JavaObject, target: JavaObject) -> None:
    """Rename a path and raise on failure, since Hadoop signals most failures by returning false."""
    if not file_system.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _to_hadoop_path(spark, path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def _to_hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return _get_path_class(spark.sparkContext)(path)


@functools.cache
def _get_path_class(context: SparkContext) -> JavaClass:
    return getattr(context._jvm, "org.apache.hadoop.fs.Path")
