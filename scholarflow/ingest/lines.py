"""Parse one batch of snapshot files and write its records. Shared by batch and streaming loads."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from scholarflow.concurrency import run_concurrently
from scholarflow.entities import Entity
from scholarflow.ingest import open_schema as open_schemas
from scholarflow.ingest.open_schema import RESIDUAL, widen_records, widened_columns
from scholarflow.ingest.screening import REJECT_REASONS, validate_lines
from scholarflow.ingest.shapes import OpenSchema
from scholarflow.operators.cleaning import clean
from scholarflow.operators.columns import create_literal_df, with_column_once
from scholarflow.operators.conform import apply_types, get_compatible_types
from scholarflow.operators.joins import join_skewed, union_all
from scholarflow.operators.merges import flag_merged
from scholarflow.operators.nested import prune_schema
from scholarflow.operators.parsing import IRREGULAR
from scholarflow.scratch import materialize_parquet
from scholarflow.search.indexing import with_folded_keys
from scholarflow.session import changed_settings
from scholarflow.sinks.store import Store
from scholarflow.sources import snapshot
from scholarflow.sources.gzip_files import find_empty_files

Cleaner = Callable[[DataFrame, Entity], DataFrame]

# Stored with every record: its source file, a hash of its line, and the JSON fields not recoverable from its columns.
LINEAGE = ("_path", "_digest", RESIDUAL)
_BOOKKEEPING = ("_serial", "_fault", "_line")

# Fault codes for rows the first pass defers: a line that may widen the schema, and a marker for a corrupt file.
_ASIDE, _DAMAGE = "aside", "damage"
# Spark's error conditions for a file that is missing or cannot be fully read.
_READ_FAILURES = ("PATH_NOT_FOUND", "FAILED_READ_FILE")
# For smaller batches, deferring every line to the second pass is cheaper than sampling the schema first.
MIN_BYTES_TO_LOOK_AHEAD = 4 << 20
# Opening a file costs about as much as parsing a few KiB of gzip. With Spark's default of 4 MiB a task gets at most
# 32 files, however small, and every downstream step inherits the resulting task count and writes that many files.
_PACK_SMALL_FILES = {"spark.sql.files.openCostInBytes": str(8 << 10)}


class LoadResult(NamedTuple):
    """``judged`` holds ``(entity, id, path, digest, serial, fault, line, is_merged)`` for the lines of all readable
    files; only invalid lines retain their text. ``unreadable`` maps each unreadable file to its failure reason.
    """

    judged: DataFrame
    unreadable: dict[str, str]


class _ParseResult(NamedTuple):
    schema: OpenSchema
    records: DataFrame
    judged: DataFrame


@dataclass(frozen=True)
class LoadContext:
    """Target store and options for loading the files under ``root``. ``merged`` is a ``merged_id_set``.

    Spark's text scan fails on the first corrupt file. A ``guarded`` load decompresses files itself and records
    corruption as it reads, so every file is read once. Other loads fall back to this mode only after a read failure.
    """

    store: Store
    root: str
    merged: DataFrame
    open_schema: bool = True
    cleaner: Cleaner = clean
    guarded: bool = False

    def write_files(
        self, entity: Entity, sizes: Mapping[str, int], scratch_dir: str
    ) -> LoadResult:
        """Write the valid records from the files in ``sizes`` (path to size in bytes) to the entity's dataset.

        Lines are read, parsed and cleaned once, without a shuffle. With an open schema, the few that introduce a new
        field or type are deferred and parsed after schema inference. Merged, duplicate and already stored lines are
        identified on a narrow table of ids in ``scratch_dir``. These conflicts are materialized so that Spark
        has size statistics for them: if they are small enough to broadcast, the full records are never shuffled.
        """
        spark = self.store.spark
        with ExitStack() as cleanup:
            parsed = self._first_pass(entity, sizes, scratch_dir, cleanup)
            n_deferred, unreadable = self._held_back(parsed.judged, sizes)
            parsed = parsed._replace(
                records=parsed.records.filter(~col("_path").isin(list(unreadable))),
                judged=parsed.judged.filter(~col("path").isin(list(unreadable))),
            )
            if n_deferred:
                parsed = self._second_pass(parsed, n_deferred, scratch_dir, cleanup)

            records = parsed.records.filter(isnull("_fault"))
            valid_lines = parsed.judged.filter(isnull("fault"))
            state = self._make_room(records, parsed.schema)
            paths = create_literal_df(
                spark,
                "path string",
                [(path,) for path in sizes if path not in unreadable],
            )
            _, conflicts = run_concurrently(
                spark,
                lambda: self._note_sources(valid_lines, paths, entity),
                lambda: materialize_parquet(
                    self._exceptions(valid_lines, entity, state),
                    f"{scratch_dir}/exceptions",
                ),
            )
            self._write(records, valid_lines, conflicts, entity, state)
        return LoadResult(parsed.judged, unreadable)

    def _first_pass(
        self,
        entity: Entity,
        sizes: Mapping[str, int],
        scratch_dir: str,
        cleanup: ExitStack,
    ) -> _ParseResult:
        schema = self._expected_schema(entity, sizes)

        def read_and_parse(guarded: bool) -> _ParseResult:
            lines = snapshot.read_noting_damage(
                self.store.spark, self.root, sizes, guarded
            )
            with changed_settings(self.store.spark, _PACK_SMALL_FILES):
                return self._parse(
                    lines,
                    schema,
                    f"{scratch_dir}/{'guarded' if guarded else 'plain'}",
                    cleanup,
                    final=False,
                )

        try:
            return read_and_parse(self.guarded)
        except (Py4JJavaError, PySparkException) as error:
            if self.guarded or not any(
                failure in str(error) for failure in _READ_FAILURES
            ):
                raise
        return read_and_parse(True)

    def _expected_schema(self, entity: Entity, sizes: Mapping[str, int]) -> OpenSchema:
        """Return the known schema, sampling the first lines to pick up fields the source now adds to every line."""
        if not self.open_schema:
            return OpenSchema(entity)
        schema = open_schemas.get_known_schema(entity, self.store.fields(entity))
        if sum(sizes.values()) < MIN_BYTES_TO_LOOK_AHEAD:
            return schema
        sample = snapshot.sample_lines(
            self.store.spark, self.root, sizes, open_schemas.SEED_LINES
        )
        drifted = sample.filter(
            schema.may_widen(schema.residual(col("line")))
        ).withColumn("entity", lit(entity.name))
        if drifted.isEmpty():
            return schema
        return open_schemas.infer_schema(
            drifted, entity, self.store.fields(entity), n_lines=open_schemas.SEED_LINES
        )

    def _held_back(
        self, judged: DataFrame, sizes: Mapping[str, int]
    ) -> tuple[int, dict[str, str]]:
        """Return the number of deferred lines and the failure reason for each unreadable file."""
        fault = col("fault")
        per_file = judged.groupBy("path").agg(
            count_if(fault == _ASIDE), F.max(when(fault == _DAMAGE, col("line")))
        )
        file_stats = {
            path: (n_deferred, reason)
            for path, n_deferred, reason in per_file.collect()
        }
        unreadable = {
            path: reason for path, (_, reason) in file_stats.items() if reason
        }
        unreadable |= find_empty_files(
            self.store.spark, self.root, sorted(sizes.keys() - file_stats.keys())
        )
        return (
            sum(n_deferred for n_deferred, reason in file_stats.values() if not reason),
            unreadable,
        )

    def _second_pass(
        self, first: _ParseResult, n_deferred: int, scratch_dir: str, cleanup: ExitStack
    ) -> _ParseResult:
        entity = first.schema.entity
        is_deferred = col("fault").eqNullSafe(_ASIDE)
        deferred_lines = first.judged.filter(is_deferred).select(
            "entity", "path", "line", "serial"
        )
        schema = open_schemas.infer_schema(
            deferred_lines, entity, self.store.fields(entity), n_lines=n_deferred
        )
        second = self._parse(
            deferred_lines, schema, f"{scratch_dir}/aside", cleanup, final=True
        )
        widened_records = self._widened(first.records, second.records, schema)
        records = second.records.unionByName(widened_records, allowMissingColumns=True)
        return _ParseResult(
            schema,
            records,
            second.judged.unionByName(first.judged.filter(~is_deferred)),
        )

    def _parse(
        self,
        lines: DataFrame,
        schema: OpenSchema,
        output_dir: str,
        cleanup: ExitStack,
        final: bool,
    ) -> _ParseResult:
        """Parse lines. Unless ``final``, defer corrupt-file markers and schema-widening lines, keeping their text."""
        entity, line = schema.entity, col("line")
        defer_reason = deferred_text = lit(None).cast("string")
        if self.open_schema:
            lines = with_column_once(lines, "residual", schema.regular_residual(line))
        if not final:
            may_widen = (
                schema.may_widen(col("residual")) if self.open_schema else lit(False)
            )
            defer_reason = when(col("damage").isNotNull(), _DAMAGE).when(
                may_widen, _ASIDE
            )
            deferred_text = coalesce("damage", line)
        is_deferred = col("held").isNotNull()
        flagged_lines = with_column_once(lines, "held", defer_reason).withColumns(
            {
                "entity": lit(entity.name),
                "text": when(is_deferred, deferred_text),
                "line": when(is_deferred, "").otherwise(line),
            }
        )

        parse_schema = (
            prune_schema(schema.struct, entity.drop)
            if self.cleaner is clean
            else schema.struct
        )
        regular_residual = col("residual") if self.open_schema else None
        residual = when(col(IRREGULAR), schema.residual(line)).otherwise(
            regular_residual
        )
        raw_records = validate_lines(flagged_lines, [entity], parse_schema).select(
            "record.*",
            col("path").alias("_path"),
            xxhash64("line").alias("_digest"),
            residual.alias(RESIDUAL),
            col("serial").alias("_serial"),
            coalesce("held", "fault").alias("_fault"),
            coalesce("text", when(col("fault").isin(*REJECT_REASONS), line)).alias(
                "_line"
            ),
        )
        records = self._to_stored(raw_records, entity).persist(StorageLevel.DISK_ONLY)
        cleanup.callback(records.unpersist)
        return _ParseResult(schema, records, self._judged(records, entity, output_dir))

    def _to_stored(self, raw_records: DataFrame, entity: Entity) -> DataFrame:
        return with_folded_keys(
            apply_types(self.cleaner(raw_records, entity), entity.types), entity
        )

    def _widened(
        self, records: DataFrame, like: DataFrame, schema: OpenSchema
    ) -> DataFrame:
        to_stored = partial(self._to_stored, entity=schema.entity)
        return widen_records(
            records, widened_columns(records, like.schema), schema, to_stored
        )

    def _judged(self, records: DataFrame, entity: Entity, output_dir: str) -> DataFrame:
        """Materialize the narrow line status table. Only ids are joined with the merged id set, which may be huge."""
        metadata_cols = [
            col(name).alias(name[1:]) for name in ("_path", "_digest", *_BOOKKEEPING)
        ]
        line_status = records.select(
            lit(entity.name).alias("entity"), "id", *metadata_cols
        )
        merged_ids = self.merged.filter(col("entity") == entity.name)
        matched_ids = materialize_parquet(
            join_skewed(line_status.select("id"), merged_ids, "id").distinct(),
            f"{output_dir}-merged",
        )
        return materialize_parquet(flag_merged(line_status, matched_ids), output_dir)

    def _make_room(self, records: DataFrame, schema: OpenSchema) -> int:
        """Rewrite stored records if the new ones widen a column type. Return the resulting dataset version."""
        entity = schema.entity
        dataset = self.store.records(schema.entity)
        if not (state := dataset.last_write()) or not self.open_schema:
            return state
        stored = dataset.read(state)
        if get_compatible_types(stored.schema, entity.types) != entity.types:
            raise TypeError(f"{dataset.folder} was written without the declared types")
        if not widened_columns(stored, records.schema):
            return state
        has_residual = col(RESIDUAL).isNotNull() if RESIDUAL in stored.columns else None
        dataset.retype(
            partial(self._widened, like=records, schema=schema),
            also=has_residual,
            based_on=state,
        )
        return state + 1

    def _note_sources(
        self, valid_lines: DataFrame, paths: DataFrame, entity: Entity
    ) -> None:
        sources = self.store.sources(entity)
        source_rows = valid_lines.select("path", "serial", "id")
        if (
            sources.exists()
            and not sources.read().join(paths, "path", "left_semi").isEmpty()
        ):
            sources.upsert(source_rows, replacing=paths)
        else:
            sources.insert(source_rows)

    def _exceptions(
        self, valid_lines: DataFrame, entity: Entity, state: int
    ) -> DataFrame:
        """Return ``(_serial, superseded)`` for the valid lines that are either skipped or replace a stored record."""
        id_stats = valid_lines.groupBy("id").agg(
            count("*").alias("n"), F.max(struct("path", "serial")).alias("last")
        )
        duplicates = join_skewed(
            valid_lines, id_stats.filter(col("n") > 1), "id"
        ).filter(col("serial") != col("last.serial"))
        conflict_dfs = [
            df.select("serial", lit(True).alias("loses"))
            for df in (duplicates, valid_lines.filter("is_merged"))
        ]
        if state:
            stored = self.store.records(entity).read(state)
            lineage_cols = [
                (col(name) if name in stored.columns else lit(None)).alias(name)
                for name in LINEAGE
            ]
            is_unchanged = (col("_path") == col("path")) & (
                col("_digest") == col("digest")
            )
            # A stored record without a path came from an update, which is newer than any snapshot file.
            is_superseded = (
                isnull("_path") | (col("_path") > col("path")) | is_unchanged
            )
            already_stored = join_skewed(
                valid_lines, stored.select("id", *lineage_cols), "id"
            )
            conflict_dfs.append(
                already_stored.select("serial", is_superseded.alias("loses"))
            )
        by_line = union_all(conflict_dfs).groupBy(col("serial").alias("_serial"))
        return by_line.agg(bool_or("loses").alias("superseded"))

    def _write(
        self,
        records: DataFrame,
        valid_lines: DataFrame,
        conflicts: DataFrame,
        entity: Entity,
        state: int,
    ) -> None:
        """Insert new ``records`` and upsert those that replace stored ones. ``valid_lines`` is their status table."""
        dataset = self.store.records(entity)
        replacements = conflicts.filter(~col("superseded"))
        has_replacements = state and not replacements.isEmpty()
        if (
            not state
            or not valid_lines.join(
                conflicts, col("serial") == col("_serial"), "left_anti"
            ).isEmpty()
        ):
            dataset.insert(
                records.join(conflicts, "_serial", "left_anti").drop(*_BOOKKEEPING),
                based_on=state,
            )
            state += 1
        if has_replacements:
            dataset.upsert(
                records.join(replacements, "_serial", "left_semi").drop(*_BOOKKEEPING),
                based_on=state,
            )
