"""List, read and validate gzip files on the executors through Arrow.

Spark's file sources ignore hidden and zero-byte files, and fail the whole scan on the first corrupt file.
"""

from __future__ import annotations

import codecs
import gzip
import zlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scholarflow import filesystem
from scholarflow.operators.joins import get_shuffle_partitions
from scholarflow.tasks import Columns, list_files, map_batches, open_file

_BYTES_PER_READ = 4 << 20


class NoBytes(EOFError):
    """Raised for a zero-byte file. Even an empty gzip file has a header, so this indicates a failed download."""

    def __init__(self, message: str = "the file has 0 bytes"):
        super().__init__(message)


_FILE_READ_ERRORS = (
    EOFError,
    zlib.error,
    gzip.BadGzipFile,
    FileNotFoundError,
    PermissionError,
)


def list_files_in_folders(
    spark: SparkSession, root: str, folders: Sequence[str]
) -> DataFrame:
    """List ``folders`` under ``root`` non-recursively as ``(path, size, modified)``, with times in epoch millis."""

    def list_folder(location: str, folder: str) -> Iterator[Columns]:
        files = list_files(location)
        yield {
            "path": [f"{folder}/{file.base_name}" for file in files],
            "size": [file.size for file in files],
            "modified": [file.mtime_ns // 1_000_000 for file in files],
        }

    n_tasks = spark.sparkContext.defaultParallelism
    return _map_paths(
        spark,
        root,
        folders,
        n_tasks,
        list_folder,
        "path string, size bigint, modified bigint",
    )


def read_lines_by_path(
    spark: SparkSession, root: str, paths: Sequence[str]
) -> DataFrame:
    """Read files under ``root`` as ``(path, line, damage)``, using the same line separators as Spark.

    Each file is read once, in order. If a file cannot be fully decompressed, the lines read so far are followed by
    one row with the error in ``damage``.
    """

    def read_file(location: str, path: str) -> Iterator[Columns]:
        try:
            for lines in _iter_line_batches(location):
                yield {"path": pa.repeat(path, len(lines)), "line": lines}
        except _FILE_READ_ERRORS as error:
            yield {"path": [path], "damage": [_format_error(error)]}

    n_tasks = 2 * spark.sparkContext.defaultParallelism
    lines_df = _map_paths(
        spark,
        root,
        paths,
        n_tasks,
        read_file,
        "path string, line binary, damage string",
    )
    return lines_df.withColumn("line", col("line").cast("string"))


def inspect_files(root: str, files_df: DataFrame) -> DataFrame:
    """Decompress each ``path`` and return its line count in ``n_lines``, or the read error in ``damage``.

    Lines that are empty or contain only spaces are not counted.
    """
    root = filesystem.qualify_path(files_df.sparkSession, root)

    def count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            try:
                n_lines = sum(
                    bool(line.strip(b" "))
                    for lines in _iter_line_batches(f"{root}/{path}")
                    for line in lines
                )
                yield {"path": [path], "n_lines": [n_lines]}
            except _FILE_READ_ERRORS as error:
                yield {"path": [path], "damage": [_format_error(error)]}

    # Set the partition count explicitly: path rows are tiny, but each one is expensive to process.
    paths_df = files_df.select("path").repartition(
        get_shuffle_partitions(files_df), "path"
    )
    return map_batches(
        paths_df, count_lines, "path string, n_lines bigint, damage string"
    )


def find_empty_files(
    spark: SparkSession, root: str, paths: Sequence[str]
) -> dict[str, str]:
    """Map each zero-byte file in ``paths`` to an error message."""
    return {
        path: _format_error(NoBytes())
        for path in paths
        if not filesystem.size_in_bytes(spark, f"{root}/{path}")
    }


def _iter_line_batches(location: str) -> Iterator[list[bytes]]:
    with open_file(location) as stream, gzip.GzipFile(
        fileobj=stream, mode="rb"
    ) as gzip_file:
        if not stream.peek(1):
            raise NoBytes
        block = gzip_file.read(_BYTES_PER_READ).removeprefix(codecs.BOM_UTF8)
        while block:
            yield (block + gzip_file.readline()).splitlines()
            block = gzip_file.read(_BYTES_PER_READ)


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _map_paths(
    spark: SparkSession,
    root: str,
    paths: Sequence[str],
    n_tasks: int,
    process_path: Callable[[str, str], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    root = filesystem.qualify_path(spark, root)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                yield from process_path(f"{root}/{paths[index]}", paths[index])

    return map_batches(
        spark.range(0, len(paths), 1, max(min(len(paths), n_tasks), 1)),
        process_partition,
        schema,
    )
