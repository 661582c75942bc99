"""Small-file utilities built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

from __future__ import annotations

import json
from collections.abc import Iterable
from hashlib import sha256

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession

# Write option that controls whether a _SUCCESS file is created when a job commits.
SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def get_fs_and_path(
    spark: SparkSession | SparkContext, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, since the catalog would resolve a relative path against its own directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def compute_listing_digest(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash the path, size and modification time of every file at or under ``paths``, skipping missing paths."""
    entries = []
    for path in paths:
        fs, hadoop_path = get_fs_and_path(spark, path)
        statuses = fs.listFiles(hadoop_path, True) if fs.exists(hadoop_path) else None
        while statuses and statuses.hasNext():
            status = statuses.next()
            entries.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
    return sha256(json.dumps(sorted(entries)).encode()).hexdigest()


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Couldn't move {source} to {target}.")


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file. Return an empty dict if it is missing or malformed, such as after a partial write."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()
