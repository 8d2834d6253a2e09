"""File-system checks through Hadoop's FileSystem API, so that paths on
HDFS, object stores and local disks behave the same."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path, URL-encoded as `DataFrame.inputFiles` gives paths."""
    fs, hadoop_path = _fs_and_path(spark, path)
    return normalize_uri(fs.makeQualified(hadoop_path).toUri().toString())


def normalize_uri(uri: str) -> str:
    """Spell `file:///x` and `file:/x` alike and drop a trailing slash."""
    if uri.startswith("file:///"):
        uri = "file:/" + uri[len("file:///"):]
    return uri.rstrip("/") or uri


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs_and_path(spark, path)
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs_and_path(spark, path)
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file, or leave it as it is."""
    fs, hadoop_path = _fs_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, sorted; none if there is no such folder."""
    fs, hadoop_path = _fs_and_path(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def newest(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """The highest number that names a file in `folder`, below `before` if given."""
    numbers = [int(name) for name in children(spark, folder) if name.isdigit()]
    return max((n for n in numbers if before is None or n < before), default=None)


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that readers see whole or not at all; replaces an earlier one."""
    fs, hadoop_path = _fs_and_path(spark, path)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    out = fs.create(draft, True)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(draft, hadoop_path):
        fs.delete(hadoop_path, False)
        fs.rename(draft, hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _fs_and_path(spark, path)
    source = fs.open(hadoop_path)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when `path` holds a finished Spark write (its `_SUCCESS` marker)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, hadoop_path = _fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        fs.delete(hadoop_path, True)


def is_inside(child: str, parent: str) -> bool:
    """True when the qualified path `child` equals or lies below `parent`."""
    child, parent = normalize_uri(child), normalize_uri(parent)
    return child == parent or child.startswith(parent + "/")
