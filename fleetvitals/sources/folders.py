"""Path and directory utilities for any Hadoop-compatible filesystem."""

import os
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path for `path`, or None if it is not on a locally mounted filesystem."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        fs.makeQualified(hadoop_path).toUri().getPath()
        if fs.getUri().getScheme() == "file"
        else None
    )


def _glob(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def exists(spark: SparkSession, pattern: str) -> bool:
    return len(_glob(spark, pattern)) > 0


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ValueError if `path` does not exist, for example because of a typo."""
    if not exists(spark, as_pattern(path)):
        raise ValueError(f"{path} does not exist")


def as_pattern(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches `path` literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def existing_paths(spark: SparkSession, folder: str, names: Sequence[str]) -> list[str]:
    """Return the paths of the `names` that exist in `folder`, without listing it. Remote checks run in parallel."""
    if local_path := mounted_path(spark, folder):
        return [
            f"{folder}/{name}"
            for name in names
            if os.path.exists(f"{local_path}/{name}")
        ]
    fs, hadoop_path = resolve_hadoop_path(spark, folder)

    def find_existing(batch: Sequence[str]) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in batch
            if fs.exists(hadoop_path.suffix(f"/{name}"))
        ]

    with ThreadPoolExecutor(32) as pool:
        return [
            path
            for paths in pool.map(find_existing, batched(names, 128))
            for path in paths
        ]


def glob(spark: SparkSession, pattern: str) -> list[str]:
    return [match.getPath().toString() for match in _glob(spark, pattern)]


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Recursively check whether `folder` contains any file Spark would read, stopping at the first match."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)

    def search(directory: JavaObject) -> bool:
        entries = (
            entry
            for entry in fs.listStatus(directory)
            if not entry.getPath().getName().startswith((".", "_"))
        )
        return any(entry.isFile() or search(entry.getPath()) for entry in entries)

    return fs.exists(hadoop_path) and search(hadoop_path)
