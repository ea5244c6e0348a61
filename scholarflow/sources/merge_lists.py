"""Read a snapshot's merge lists: gzip CSV files at ``merged_ids/<entity>/<name>.gz``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    from_csv,
    get,
    min_by,
    split,
)

from scholarflow.entities import ENTITIES, Entity
from scholarflow.functions.arrays import evaluate_once
from scholarflow.operators.joins import join_skewed
from scholarflow.operators.merges import filter_valid_merges
from scholarflow.operators.parsing import is_blank
from scholarflow.scratch import materialize
from scholarflow.sources.gzip_files import NoBytes
from scholarflow.sources.snapshot import list_gzip_files, read_listed_files

MERGE_FOLDER = "merged_ids"


def get_merge_folders(entities: Sequence[Entity]) -> list[str]:
    return [
        f"{MERGE_FOLDER}/{entity.name}" for entity in entities if entity.has_merge_list
    ]


def scan_merge_lists(
    spark: SparkSession,
    root: str,
    entities: Sequence[Entity] = ENTITIES,
    columns: Sequence[str] = ("id",),
) -> DataFrame:
    """Read the raw rows of the entities' merge lists as ``(entity, path, *columns)``.

    Columns are resolved by name from each file's header. Spark's CSV reader would apply one file's column order
    to all files and read the wrong ids where headers differ. Missing values or columns are null, and a missing
    folder yields no rows. A corrupt or zero-byte file raises an error.
    """
    sizes = dict(
        list_gzip_files(spark, root, get_merge_folders(entities))
        .select("path", "size")
        .collect()
    )
    if empty_files := sorted(path for path, size in sizes.items() if not size):
        raise NoBytes(f"the merge list {empty_files[0]} has 0 bytes")
    lines_df = read_listed_files(spark, root, sizes)
    header_aggs = [
        F.min("serial").alias("start"),
        min_by("line", "serial").alias("header"),
    ]
    headers_df = materialize(lines_df.groupBy("path").agg(*header_aggs))
    n_cols = headers_df.agg(F.max(F.size(split("header", ",")))).first()[0] or 1

    indices = array(
        *[
            array_position(_parse_csv_line("header", n_cols), name).cast("int") - 1
            for name in columns
        ]
    )
    parsed_df = (
        join_skewed(
            lines_df,
            headers_df.select("path", "start", indices.alias("places")),
            "path",
        )
        .filter((col("serial") > col("start")) & ~is_blank(col("line")))
        .withColumn("cells", _parse_csv_line("line", n_cols))
    )
    return parsed_df.select(
        split("path", "/")[1].alias("entity"),
        "path",
        *[
            get("cells", col("places")[index]).alias(name)
            for index, name in enumerate(columns)
        ],
    )


def count_merged_ids(merges_df: DataFrame) -> DataFrame:
    """Count the rows (``n_rows``) and files (``n_files``) for each valid ``(entity, id)`` in scanned merge lists."""
    return (
        filter_valid_merges(merges_df)
        .groupBy("entity", "id")
        .agg(count("*").alias("n_rows"), count_distinct("path").alias("n_files"))
    )


def _parse_csv_line(line_col: str, n_cols: int) -> Column:
    names = [f"cell_{index}" for index in range(n_cols)]
    row = from_csv(
        line_col, ", ".join(f"{name} string" for name in names), {"escape": '"'}
    )
    return evaluate_once(row, lambda parsed: array(*[parsed[name] for name in names]))
