"""Validate the lines of a snapshot and audit their outcomes.

Each line gets the first outcome that applies: ``blank``; ``malformed`` (not exactly one JSON object);
``no_id``; ``merged``; ``bad_type`` (a value does not match its declared type); otherwise ``loaded``.
Arguments named ``validated`` hold validated lines with the ``is_merged`` column added by ``flag_merged``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, size, when
from pyspark.sql.types import ArrayType, DataType, StructType

from scholarflow.concurrency import run_concurrently
from scholarflow.entities import ENTITIES, Entity
from scholarflow.functions.identifiers import short_id
from scholarflow.functions.typed import strict_cast
from scholarflow.operators.columns import create_literal_df
from scholarflow.operators.conform import find_type_mismatches
from scholarflow.operators.joins import join_skewed
from scholarflow.operators.nested import FieldPath, is_multi_valued, steps_of
from scholarflow.operators.parsing import is_blank, parse_records
from scholarflow.sinks.store import Store

BLANK = "blank"
MALFORMED = "malformed"
NO_ID = "no_id"
MERGED = "merged"
BAD_TYPE = "bad_type"
LOADED = "loaded"
REJECT_REASONS = (MALFORMED, NO_ID, BAD_TYPE)


def validate_lines(
    lines: DataFrame,
    entities: Sequence[Entity] = ENTITIES,
    schema: StructType | None = None,
) -> DataFrame:
    """Add ``record``, its short ``id``, ``misfits`` (type mismatches) and ``fault`` to ``(entity, line)`` rows.

    ``fault`` is null for a valid line. Without a ``schema``, only the fields needed for validation are parsed,
    so lines of all entities can be validated in one pass.
    """
    schema = schema or validation_schema(entities)
    record = col("record")
    mismatches = [
        when(col("entity") == e.name, find_type_mismatches(schema, e.types, record))
        for e in entities
    ]
    error_reason = (
        when(record.isNull(), when(is_blank(col("line")), BLANK).otherwise(MALFORMED))
        .when(col("id").isNull(), NO_ID)
        .when(size("misfits") > 0, BAD_TYPE)
    )
    return (
        parse_records(lines, schema)
        .withColumns({"id": short_id(record["id"]), "misfits": coalesce(*mismatches)})
        .withColumn("fault", error_reason)
    )


def validation_schema(entities: Sequence[Entity]) -> StructType:
    """Merge the entities' schemas and prune them to ``id`` and the fields with declared types."""

    def prune(types: list[DataType], paths: list[FieldPath]) -> DataType:
        if isinstance(types[0], ArrayType):
            return ArrayType(prune([dtype.elementType for dtype in types], paths))
        if not isinstance(types[0], StructType):
            return types[0]
        pruned = StructType()
        for name in dict.fromkeys(path[0] for path in paths):
            subpaths = [path[1:] for path in paths if path[0] == name]
            pruned.add(
                name,
                prune(
                    [dtype[name].dataType for dtype in types if name in dtype.names],
                    subpaths,
                ),
            )
        return pruned

    paths = [steps_of(path) for entity in entities for path in ("id", *entity.types)]
    return prune([entity.schema for entity in entities], paths)


def parse_typed_values(
    lines: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Parse each line that is a JSON object into its typed, single-valued declared fields and ``misfits``.

    The new columns replace ``line`` and are named after the last segment of their paths. A column is null if
    the value cannot be cast or the line's entity does not declare the field.
    """
    schema = validation_schema(entities)
    declared_types = {
        path: type_name
        for entity in entities
        for path, type_name in entity.types.items()
    }
    typed_columns = [
        when(
            col("entity").isin(
                [entity.name for entity in entities if path in entity.types]
            ),
            strict_cast(col(f"record.{path}"), type_name),
        ).alias(steps_of(path)[-1])
        for path, type_name in declared_types.items()
        if not is_multi_valued(schema, path)
    ]
    parsed = validate_lines(lines, entities, schema).filter(col("record").isNotNull())
    return parsed.select(
        *[name for name in lines.columns if name != "line"], *typed_columns, "misfits"
    )


def with_outcome(validated: DataFrame) -> DataFrame:
    """Drop blank lines and add ``outcome``, which also takes the merge lists into account."""
    outcome = when(col("is_merged"), MERGED).otherwise(coalesce("fault", lit(LOADED)))
    return validated.filter(~col("fault").eqNullSafe(BLANK)).withColumn(
        "outcome", outcome
    )


def find_rejects(validated: DataFrame) -> DataFrame:
    """Return ``(path, line_no, entity, reason, record)`` for each rejected line, preserving its raw text.

    Lines read from files have a ``serial`` instead of a ``line_no``, so their line numbers are derived here.
    """
    invalid = validated.filter(col("fault").isin(*REJECT_REASONS))
    if "line_no" not in validated.columns:
        file_offsets = validated.groupBy("path").agg(F.min("serial").alias("start"))
        invalid = join_skewed(invalid, file_offsets, "path").withColumn(
            "line_no", col("serial") - col("start") + 1
        )
    return (
        with_outcome(invalid)
        .filter(col("outcome") != MERGED)
        .select(
            "path",
            "line_no",
            "entity",
            col("outcome").alias("reason"),
            col("line").alias("record"),
        )
    )


def audit_files(files: DataFrame, validated: DataFrame) -> DataFrame:
    """Add line counts per outcome and a ``finished`` flag to each row of ``files``.

    A file is finished if none of its lines were rejected, so an empty file counts as finished.
    """
    outcomes = (MALFORMED, NO_ID, MERGED, BAD_TYPE, LOADED)
    counts = (
        with_outcome(validated.select("path", "fault", "is_merged"))
        .groupBy("path")
        .agg(
            count("*").alias("n_records"),
            *[count_if(col("outcome") == name).alias(f"n_{name}") for name in outcomes],
        )
    )
    audited = files.join(counts, "path", "left").fillna(0, counts.columns[1:])
    return audited.withColumn(
        "finished", sum(col(f"n_{reason}") for reason in REJECT_REASONS) == 0
    )


def write_rejects_and_audit(
    store: Store,
    files: DataFrame,
    validated: DataFrame,
    unreadable: Mapping[str, str] | None = None,
) -> None:
    """Write the rejects and audit rows of ``(entity, path, size, modified)`` files, then mark the finished files.

    Both overwrite the results of any earlier read of the same files. ``unreadable`` files are recorded with their
    reason, audited as unfinished, and keep their earlier rejects. Call this only after the files' records are written,
    because a file marked finished is not read again.
    """
    is_readable = ~col("path").isin(list(unreadable or ()))
    readable_paths = files.filter(is_readable).select("path")
    if store.unreadable.exists():
        recovered = store.unreadable.read().join(readable_paths, "path", "left_semi")
        if not recovered.isEmpty():
            store.unreadable.delete(recovered)
    if unreadable:
        store.unreadable.upsert(
            create_literal_df(
                store.spark, "path string, reason string", unreadable.items()
            )
        )
    run_concurrently(
        store.spark,
        lambda: store.rejects.upsert(find_rejects(validated), replacing=readable_paths),
        lambda: store.audit.upsert(
            audit_files(files, validated).withColumn(
                "finished", col("finished") & is_readable
            )
        ),
    )
    finished = (
        store.audit.read().filter("finished").join(readable_paths, "path", "left_semi")
    )
    store.ledger.mark_finished(finished.withColumn("version", lit(store.version)))
