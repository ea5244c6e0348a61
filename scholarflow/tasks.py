"""Helpers for Python code in Spark tasks: Arrow batch processing, and file I/O for formats without a connector."""

from __future__ import annotations

import io
import posixpath
import re
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from urllib.parse import quote
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scholarflow import filesystem
from scholarflow.scratch import create_app_scratch_folder

type Columns = Mapping[str, object]

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch sent to Python has several off-heap copies, in buffers that grow by doubling. Each batch includes
# the row that exceeds this limit, so the limit leaves headroom below 8 MiB.
ARROW_BATCH_BYTES = 7 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so tasks can import it without installing it."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files(__package__), __package__
        ):
            archive.writestr(name, source)
    path = f"{create_app_scratch_folder(spark, 'code')}/{__package__}-{uuid.uuid4().hex}.zip"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.qualify_path(spark, path))
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition. It yields columns by name; omitted columns are null.

    The batch size defaults to ``ARROW_BATCH_BYTES`` if the session has not set one. Larger rows are not split.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, str(ARROW_BATCH_BYTES))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if n_rows := len(next(iter(columns.values()))):
                arrays = [
                    _to_arrow_array(columns.get(field.name), field.type, n_rows)
                    for field in arrow_schema
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def rows_to_columns(rows: list[dict]) -> Columns:
    """Convert a non-empty list of rows with the same keys to the columnar format used by ``map_batches``."""
    return {name: [row[name] for row in rows] for name in rows[0]}


def open_file(path: str) -> io.BufferedReader:
    """Open a file for random access on any filesystem Arrow supports (local or mounted, HDFS, S3, GCS, Azure)."""
    arrow_fs, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(arrow_fs.open_input_file(fs_path), 1 << 18)


def list_files(folder: str) -> list[fs.FileInfo]:
    """List the files in a folder non-recursively, including hidden and empty files."""
    arrow_fs, fs_path = _resolve_filesystem(folder)
    return [
        entry
        for entry in arrow_fs.get_file_info(
            fs.FileSelector(fs_path, allow_not_found=True)
        )
        if entry.is_file
    ]


def arrow_reaches(folder: str) -> bool:
    """Return whether Arrow has the filesystem driver and credentials to access an existing folder."""
    try:
        arrow_fs, fs_path = _resolve_filesystem(folder)
        return arrow_fs.get_file_info(fs_path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it when complete, so failed or retried tasks are safe."""
    arrow_fs, fs_path = _resolve_filesystem(path)
    folder = posixpath.dirname(fs_path)
    arrow_fs.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    arrow_fs.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop path string, which is not percent-encoded."""
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", path, re.DOTALL):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def _to_arrow_array(values: object, data_type: pa.DataType, n_rows: int) -> pa.Array:
    if values is None:
        return pa.nulls(n_rows, data_type)
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
