"""Export cleaned records as JSON lines that are ready for bulk loading into a search index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    from_json,
    json_object_keys,
    lit,
    md5,
    sort_array,
    when,
)

from scholarflow import filesystem
from scholarflow.operators.documents import to_documents
from scholarflow.sinks.datasets import Dataset

# The size of one bulk request.
DOCUMENTS_PER_FILE = 1_000


class ExportConflictError(RuntimeError):
    """The export folder contains documents that do not match the records being exported."""


def export_documents(
    records_df: DataFrame,
    output_dir: str,
    index_name: str,
    per_file: int = DOCUMENTS_PER_FILE,
) -> str:
    """Write one sparse document per record, tagged with ``_index`` and ``_id``, to ``<output_dir>/<index_name>``.

    The export is idempotent: only missing documents are appended, so it can be rerun or resumed without
    creating duplicates.

    Returns:
        The path of the export folder.

    Raises:
        ExportConflictError: If records changed since the last export. Export to a new folder instead.
    """
    spark = records_df.sparkSession
    folder = f"{output_dir}/{index_name}"
    tagged_df = records_df.withColumns({"_index": lit(index_name), "_id": col("id")})
    documents_df = to_documents(tagged_df).select("document")
    if filesystem.exists(spark, filesystem.escape_glob(folder)):
        digest = md5("document")
        exported_df = read_export(spark, folder).select(digest.alias("exported"))
        if not exported_df.subtract(documents_df.select(digest)).isEmpty():
            raise ExportConflictError(f"{folder} holds an export of other records")
        documents_df = documents_df.join(
            exported_df, digest == col("exported"), "left_anti"
        )
    documents_df.write.mode("append").option("maxRecordsPerFile", per_file).text(folder)
    return folder


def export_changes(
    dataset: Dataset, output_dir: str, since: int, exclude_columns: Sequence[str] = ()
) -> str:
    """Export the changes after state ``since`` as an incremental search index update, and return the folder.

    Upserts are exported as in ``export_documents``, without ``exclude_columns``. A delete produces a document with only
    its id and ``_op_type`` set to ``delete``. The folder is ``<output_dir>/changes_<since>_<last_write>/<dataset>``.
    """
    last_write = dataset.last_write()
    changes_df = dataset.changes(since, last_write).withColumn(
        "_op_type", when(col("_deleted"), "delete")
    )
    return export_documents(
        changes_df.drop("_deleted", "_write", *exclude_columns),
        f"{output_dir}/changes_{since}_{last_write}",
        dataset.name,
    )


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(index_name, doc_id, members, document)`` for each document in an export folder."""
    metadata = from_json("value", "_index string, _id string")
    return spark.read.text(filesystem.escape_glob(folder)).select(
        metadata["_index"].alias("index_name"),
        metadata["_id"].alias("doc_id"),
        array_join(sort_array(json_object_keys("value")), ",").alias("members"),
        col("value").alias("document"),
    )
