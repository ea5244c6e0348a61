"""File system operations that the DataFrame API does not provide.

They use the Hadoop FileSystem API, so they access the same storage with the same credentials as Spark.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``(FileSystem, Path)`` pair for a path or URI."""
    # Looking up the fully qualified class name takes one Py4J call instead of one per package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def glob_directories(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted directory paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in fs.globStatus(hadoop_path) or ()
        if status.isDirectory()
    )


def find_last_sequence_number(
    spark: SparkSession, directory: str, format_name: Callable[[int], str]
) -> int:
    """Return the highest sequence number in a directory, or 0 if none. Entries must be numbered from 1 without gaps.

    Uses exponential search instead of listing the directory: about 40 existence checks for a million entries.
    """
    fs, hadoop_path = get_fs_and_path(spark, directory)

    def is_missing(number: int) -> bool:
        return not fs.exists(hadoop_path.suffix(f"/{format_name(number)}"))

    low, high = 0, 1
    while not is_missing(high):
        low, high = high, 2 * high
    return low + bisect_left(range(low + 1, high), True, key=is_missing)


def size_in_bytes(spark: SparkSession, directory: str) -> int:
    fs, hadoop_path = get_fs_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob characters in a literal path, since Spark's readers treat every path as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def depth(spark: SparkSession, directory: str) -> int:
    """Return the number of components in a directory's absolute path."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    return fs.makeQualified(hadoop_path).depth()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as required by executors."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def try_create_directory(
    spark: SparkSession, directory: str, file_name: str, content: bytes
) -> bool:
    """Atomically create ``directory`` with the given file, unless it exists. Return whether this call created it.

    A rename never overwrites a non-empty directory, so exactly one concurrent caller succeeds. This requires
    storage with atomic renames, such as HDFS or a POSIX file system.
    """
    token = f"_draft-{uuid.uuid4().hex}"
    staging_dir = f"{directory.rpartition('/')[0]}/{token}"
    write_bytes(spark, f"{staging_dir}/{file_name}", content)
    write_bytes(spark, f"{staging_dir}/{token}.owner", b"")
    fs, source = get_fs_and_path(spark, staging_dir)
    target = get_fs_and_path(spark, directory)[1]
    if fs.exists(target) or not fs.rename(source, target):
        fs.delete(source, True)
    return fs.exists(get_fs_and_path(spark, f"{directory}/{token}.owner")[1])


def list_file_metadata(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Return the path, size and modification time (epoch milliseconds) of each file that matches a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    files = (status for status in fs.globStatus(hadoop_path) or () if status.isFile())
    return [
        (file.getPath().toString(), file.getLen(), file.getModificationTime())
        for file in files
    ]
