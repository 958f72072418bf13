"""Path utilities for Hadoop-compatible file systems."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the path or glob."""
    file_system, path = resolve_path(spark, pattern)
    return bool(file_system.globStatus(path))


def glob_paths(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Return the paths that match the glob, keyed by basename."""
    file_system, path = resolve_path(spark, pattern)
    matches = [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]
    return {match.rpartition("/")[2]: match for match in matches}


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted file paths that match the glob, excluding directories."""
    file_system, path = resolve_path(spark, pattern)
    statuses = file_system.globStatus(path) or ()
    return sorted(status.getPath().toString() for status in statuses if status.isFile())


def sizes(spark: SparkSession, pattern: str) -> list[int]:
    """Return the size in bytes of each file that matches the glob."""
    file_system, path = resolve_path(spark, pattern)
    return [status.getLen() for status in file_system.globStatus(path) or ()]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a new path via a temporary file, so the target appears only when complete."""
    temp_path = f"{target}.unfinished"
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *resolve_path(spark, source),
        *resolve_path(spark, temp_path),
        False,
        spark._jsc.hadoopConfiguration(),
    )
    move(spark, temp_path, target)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. The target must not already exist."""
    file_system, path = resolve_path(spark, target)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(
        resolve_path(spark, source)[1], path
    ):
        raise OSError(f"Could not move {source} to {target}.")
