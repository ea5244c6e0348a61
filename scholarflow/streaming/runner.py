"""Run a stream over the available data and stop. Schedule each job according to its tables' freshness needs."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scholarflow.operators.columns import create_empty_df
from scholarflow.session import changed_settings
from scholarflow.sinks.datasets import Dataset
from scholarflow.sinks.manifests import ConcurrentWrite
from scholarflow.sources.snapshot import create_file_stream_reader

# RocksDB keeps state on disk rather than on the heap; changelog checkpointing uploads only each batch's changes.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Maximum attempts per micro-batch when its commit conflicts with a concurrent writer.
MAX_ATTEMPTS = 5


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in ``source_dir``. By default, the schema is inferred from the existing files."""
    reader = create_file_stream_reader(spark).schema(
        schema or spark.read.parquet(source_dir).schema
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(source_dir)


def run_available_batches(
    stream_df: DataFrame,
    target: Dataset,
    job_name: str,
    apply_batch: Callable[[DataFrame], None],
) -> None:
    """Call ``apply_batch`` on each unprocessed micro-batch and return when all are done.

    The checkpoint is stored inside the target dataset, under the job name, so it always stays with the data. An
    interrupted batch is replayed, so ``apply_batch`` must be idempotent. If no data has
    arrived yet, the target is created from an empty batch.

    On a commit conflict, the batch is retried on top of the other writer's result, so several streams and a
    compaction can share one dataset. After ``MAX_ATTEMPTS`` conflicts, the run fails and the next replays the batch.
    """

    def apply_with_retry(batch_df: DataFrame) -> None:
        for _ in range(MAX_ATTEMPTS - 1):
            with suppress(ConcurrentWrite):
                return apply_batch(batch_df)
        return apply_batch(batch_df)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: apply_with_retry(batch_df))
        .option("checkpointLocation", f"{target.folder}/_streams/{job_name}")
        .trigger(availableNow=True)
    )
    with changed_settings(stream_df.sparkSession, STATE_STORE_CONFIG):
        query = writer.start()
    query.awaitTermination()
    if not target.exists():
        apply_with_retry(create_empty_df(target.spark, stream_df.schema))
