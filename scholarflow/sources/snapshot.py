"""Read a snapshot folder: gzip JSON Lines files at ``<entity>/<folder>/<name>.gz``, at exactly that depth.

Paths in the returned DataFrames are relative to the snapshot root. Spark's file sources ignore files whose names start
with ``.`` or ``_``. In a snapshot these are regular data files, so they are read separately.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    convert_timezone,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    substring_index,
    timestamp_millis,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from scholarflow import filesystem
from scholarflow.entities import ENTITIES, Entity
from scholarflow.operators.cleaning import clean
from scholarflow.operators.columns import create_literal_df, create_empty_df
from scholarflow.operators.joins import get_shuffle_partitions, union_all
from scholarflow.operators.nested import prune_schema
from scholarflow.operators.parsing import (
    is_blank,
    get_member_if_type,
    parse_records,
    parse_valid_records,
)
from scholarflow.session import changed_settings
from scholarflow.sources.gzip_files import list_files_in_folders, read_lines_by_path
from scholarflow.tasks import arrow_reaches

# Below this file size, repartitioning the lines is never worth the shuffle.
MIN_BYTES_TO_SPREAD = 1 << 20

GZIP_PATH = r"\A[^/]+/[^/]+/[^/]+\.gz\z"

# Override the session config: silently skipping corrupt or missing files would let a load mark them complete.
_SKIP_NOTHING = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def filter_data_files(
    df: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Keep rows whose ``path`` is a data file of one of the entities, and derive ``entity`` from the path."""
    tagged_df = df.withColumn("entity", substring_index("path", "/", 1))
    return tagged_df.filter(
        col("path").rlike(GZIP_PATH)
        & col("entity").isin([entity.name for entity in entities])
    )


def list_data_files(
    spark: SparkSession, root: str, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return ``(path, size, modified)`` for every data file without opening it. Timestamps are in UTC."""
    return list_gzip_files(spark, root, [f"{entity.name}/*" for entity in entities])


def list_gzip_files(
    spark: SparkSession, root: str, folders: Sequence[str]
) -> DataFrame:
    """Return ``(path, size, modified)`` for the gzip files directly in ``folders``, given as two-level glob patterns.

    Zero-byte and hidden files are included. Listing runs on the executors unless the filesystem is only accessible
    through Hadoop.
    """
    patterns = [f"{filesystem.escape_glob(root)}/{folder}" for folder in folders]
    if arrow_reaches(filesystem.qualify_path(spark, root)):
        dirs = [
            _path_suffix(path, 2)
            for pattern in patterns
            for path in filesystem.glob_directories(spark, pattern)
        ]
        files_df = list_files_in_folders(spark, root, dirs)
    else:
        metadata = (
            file
            for pattern in patterns
            for file in filesystem.list_file_metadata(spark, f"{pattern}/*.gz")
        )
        rows = [
            (_path_suffix(path, 3), size, modified) for path, size, modified in metadata
        ]
        files_df = create_literal_df(
            spark, "path string, size bigint, modified bigint", rows
        )
    modified = convert_timezone(None, lit("UTC"), timestamp_millis("modified"))
    return files_df.filter(col("path").rlike(GZIP_PATH)).withColumn(
        "modified", modified
    )


def relative_path(spark: SparkSession, root: str) -> Column:
    """Return each row's source file path relative to ``root``, for a scan of files under ``root``."""
    encoded_path = regexp_replace("_metadata.file_path", r"^[^/]*(//[^/]*)?", "")
    encoded_relative_path = regexp_replace(
        encoded_path, f"^(/[^/]+){{{filesystem.depth(spark, root)}}}/", ""
    )
    return url_decode(replace(encoded_relative_path, lit("+"), lit("%2B")))


def add_serial_column(lines_df: DataFrame) -> DataFrame:
    """Add a ``serial`` sequence number to lines read directly from a gzip file scan.

    Gzip is not splittable, so each file is read in order by one task and its lines get consecutive numbers.
    """
    return lines_df.withColumn("serial", monotonically_increasing_id())


def read_lines(root: str, files_df: DataFrame) -> DataFrame:
    """Read the listed files as ``(path, line, serial)``. As in any Spark scan, the paths are held on the driver."""
    return read_listed_files(
        files_df.sparkSession, root, dict(files_df.select("path", "size").collect())
    )


def read_listed_files(
    spark: SparkSession, root: str, sizes: Mapping[str, int]
) -> DataFrame:
    """Return ``(path, line, serial)`` for exactly the files in ``sizes``, which maps paths to sizes in bytes.

    A corrupt file fails the job that reads it.
    """
    read_error = raise_error(concat_ws(": ", "path", "damage"))
    lines_df = read_noting_damage(spark, root, sizes, guarded=False)
    return lines_df.withColumn(
        "line", when(isnull("damage"), col("line")).otherwise(read_error)
    ).drop("damage")


def read_noting_damage(
    spark: SparkSession, root: str, sizes: Mapping[str, int], guarded: bool
) -> DataFrame:
    """Read files like ``read_listed_files``, keeping the ``damage`` error column from ``read_lines_by_path``.

    If ``guarded``, all files are read with ``read_lines_by_path``. Otherwise only hidden files are, and the rest use
    Spark's text source, which fails on corrupt files.

    Decompression is several times cheaper than parsing, so the lines of a file much larger than the per-core average
    are repartitioned to avoid skew. All other files are parsed without a shuffle.
    """
    skew_threshold = max(
        2 * sum(sizes.values()) / spark.sparkContext.defaultParallelism,
        MIN_BYTES_TO_SPREAD,
    )

    groups: dict[tuple[bool, bool], list[str]] = {(False, False): []}
    for path, size in sorted(sizes.items()):
        groups.setdefault(
            (guarded or _is_hidden(path), size > skew_threshold), []
        ).append(path)

    def scan_group(use_arrow: bool, oversized: bool, paths: list[str]) -> DataFrame:
        df = add_serial_column(
            read_lines_by_path(spark, root, paths)
            if use_arrow
            else _scan_text_files(spark, root, paths)
        )
        # Each scan numbers its lines from 0, so add a per-group offset to keep serials unique.
        df = df.withColumn(
            "serial", col("serial") + (oversized << 62) + (use_arrow << 61)
        )
        return df.repartition(get_shuffle_partitions(df), "serial") if oversized else df

    return union_all(scan_group(*flags, paths) for flags, paths in groups.items())


def sample_lines(
    spark: SparkSession, root: str, sizes: Mapping[str, int], n_lines: int
) -> DataFrame:
    """Sample up to ``n_lines`` ``line`` rows from the start of the largest non-hidden file. The result may be empty."""
    largest_path = max(
        (path for path in sizes if not _is_hidden(path)), key=sizes.get, default=None
    )
    pattern = filesystem.escape_glob(f"{root}/{largest_path}")
    if largest_path is None or not filesystem.exists(spark, pattern):
        return create_empty_df(spark, "line string")
    return (
        spark.read.option("ignoreCorruptFiles", True)
        .text(pattern)
        .toDF("line")
        .coalesce(1)
        .limit(n_lines)
    )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that does not skip old files, since mirrors preserve the source's modification times."""
    return spark.readStream.option("maxFileAge", "36500d")


def scan_snapshot(
    spark: SparkSession, root: str, entity: Entity, schema: StructType | None = None
) -> DataFrame:
    """Read an entity's raw records as ``(entity, path, line, record)``, skipping blank lines.

    ``record`` is a struct parsed with ``schema`` (by default the entity's), or null if the line is malformed.
    """
    return _scan_records(spark, root, [entity], schema or entity.schema)


def scan_cleaned(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    """Read and clean the entity's well-formed records. Fields dropped by cleaning are never parsed."""
    lines_df = read_lines(root, list_data_files(spark, root, [entity]))
    return clean(
        parse_valid_records(lines_df, prune_schema(entity.schema, entity.drop)), entity
    )


def build_snapshot_inventory(
    spark: SparkSession, root: str, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return ``(entity, path, malformed, id, display_name, updated_date)`` for each non-blank snapshot line.

    Values are not cleaned, and are null unless the JSON value is a string or, for ``id``, an integer.
    """
    columns = [
        col("record").isNull().alias("malformed"),
        get_member_if_type("id", "string", "long"),
        get_member_if_type("display_name", "string"),
        get_member_if_type("updated_date", "string"),
    ]
    read_schema = StructType.fromDDL(
        "id string, display_name string, updated_date string"
    )
    return _scan_records(spark, root, entities, read_schema).select(
        "entity", "path", *columns
    )


def _scan_records(
    spark: SparkSession, root: str, entities: Sequence[Entity], schema: StructType
) -> DataFrame:
    lines_df = filter_data_files(
        read_lines(root, list_data_files(spark, root, entities)), entities
    )
    return parse_records(lines_df.filter(~is_blank(col("line"))), schema).select(
        "entity", "path", "line", "record"
    )


def _path_suffix(path: str, n_segments: int) -> str:
    return "/".join(path.split("/")[-n_segments:])


def _is_hidden(path: str) -> bool:
    return path.rpartition("/")[2].startswith((".", "_"))


def _scan_text_files(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    if not paths:
        return create_empty_df(spark, "path string, line string, damage string")
    # Cap listing parallelism: by default, Spark launches one task per input path just to get its size.
    with changed_settings(
        spark, {_LISTING_TASKS: str(spark.sparkContext.defaultParallelism)}
    ):
        df = spark.read.options(**_SKIP_NOTHING).text(
            [filesystem.escape_glob(f"{root}/{path}") for path in paths]
        )
    return df.select(
        relative_path(spark, root), "value", lit(None).cast("string")
    ).toDF("path", "line", "damage")
