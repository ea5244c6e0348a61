"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing is kept on an executor's own disk alone, so losing an executor costs only its running tasks.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from scholarflow import filesystem
from scholarflow.session import changed_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A step's shuffle files are no longer needed once its output is materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="scholarflow-")
        _delete_on_exit(spark, folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary folder under the shared folder and delete it when the context exits."""
    folder = new_scratch_path(spark, label)
    fs, path = filesystem.get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)


def materialize_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. ``folder`` must not already exist."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        filesystem.escape_glob(folder)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. The files are deleted when the application exits.

    Unlike a checkpoint, a Parquet table supports column pruning in later steps and gives the planner
    accurate size statistics, which determine whether it can be broadcast.
    """
    folder = new_scratch_path(rows.sparkSession, "step")
    materialized_df = materialize_parquet(rows, folder)
    _delete_on_exit(rows.sparkSession, folder)
    return materialized_df


class IntermediateTables:
    """Manages a job's intermediate tables, limiting disk usage to unreleased tables plus one step's shuffle files."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._tables: list[tuple[DataFrame, str]] = []

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame and truncate its lineage. The table is kept until it is released or the job ends."""
        folder = f"{self._folder}/{uuid.uuid4().hex}"
        with changed_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            materialized_df = materialize_parquet(rows, folder)
        self._tables.append((materialized_df, folder))
        return materialized_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``, ignoring any others. Later steps must not read a deleted table."""
        for materialized_df, folder in self._tables:
            if any(materialized_df is table for table in tables):
                fs, path = filesystem.get_fs_and_path(self._spark, folder)
                fs.delete(path, True)

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize a result that outlives the job and is kept until the application exits."""
        with changed_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            return materialize(rows)


@contextmanager
def job_steps(spark: SparkSession, label: str) -> Iterator[IntermediateTables]:
    """Yield a manager for a job's intermediate tables and delete them all when the context exits."""
    with temporary_folder(spark, label) as folder:
        yield IntermediateTables(spark, folder)


def create_app_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder under the shared folder and register it for deletion on application exit."""
    folder = new_scratch_path(spark, label)
    fs, path = filesystem.get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    _delete_on_exit(spark, folder)
    return folder


def _delete_on_exit(spark: SparkSession, scratch_folder: str) -> None:
    fs, path = filesystem.get_fs_and_path(spark, scratch_folder)
    fs.deleteOnExit(path)
