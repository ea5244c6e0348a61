"""Repair conversations for chat training: an optional system turn, then alternating user and assistant turns.

Spark classifies each row by role and fault and encodes it as one symbol. Only these symbols are sent to Python, where
:mod:`scholarflow.llm.edit_lattice` chooses the edits. Spark then applies the edits to the texts.

The unit of work is a *segment* of bounded size. Most conversations fit in one segment, and their texts are shuffled
once. Longer ones are split using a distributed sort. Each segment computes its minimum cost for every pair of entry
and exit states, and the same shortest-path search over those costs determines the states at the segment boundaries.
The result does not depend on where a conversation is split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    floor,
    get,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_subtract,
    upper,
    when,
)

from scholarflow.llm.edit_lattice import (
    END,
    OPENING,
    OTHER_ROLE,
    STATES,
    UNUSABLE,
    USER,
    EditCosts,
    Edge,
    cheapest_edits,
    find_min_cost_path,
)
from scholarflow.operators.joins import join_skewed
from scholarflow.operators.ranking import with_prefix_sum
from scholarflow.scratch import IntermediateTables, job_steps
from scholarflow.tasks import Columns, map_batches, ship_package

FAULTS = ("blank", "duplicate", "truncated")
# Per-row overhead counted towards the segment size, in addition to the role and text.
ROW_BYTES = 256

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SORT_COLUMNS = ("turn", "role", "text")
_PLAN_SCHEMA = "struct<audit string, cost long, steps array<struct<edit string, source int, role string>>>"


@dataclass(frozen=True)
class RepairResult:
    """Repaired conversations. ``segments`` is materialized, so each derived view only needs to scan it."""

    segments: DataFrame

    def turns(self) -> DataFrame:
        """Return ``(conv_id, position, role, text, edit, turn)``; ``turn`` is the original number, null if inserted."""
        preceding = (
            Window.partitionBy("conv_id")
            .orderBy("segment")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        split_segments = self.segments.filter(~col("whole"))
        offsets = split_segments.select(
            "conv_id", "segment", F.sum("n_turns").over(preceding).alias("start")
        )
        exploded = self.segments.join(offsets, ["conv_id", "segment"], "left").select(
            "*", posexplode("repaired")
        )
        return exploded.select(
            "conv_id",
            (coalesce("start", lit(0)) + col("pos")).alias("position"),
            "col.*",
        )

    def report(self, expected: DataFrame | None = None) -> DataFrame:
        """Return ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256)`` per conversation.

        ``gaps`` counts the missing turn numbers between the minimum and the maximum, and is null on long overflow.
        ``illegal`` counts invalid role transitions between adjacent rows. ``audit`` lists the one-letter code of every
        edit in order, and ``repaired_sha256`` is the digest of the repaired ``role:text`` lines. A ``conv_id`` in
        ``expected`` that had no rows gets zero counts, an empty audit and the digest of the empty string.
        """
        metric_cols = (*FAULTS, "illegal", "cost")
        turn_range = try_subtract(F.max("last_turn"), F.min("first_turn"))
        audits = sort_array(collect_list(struct("segment", "audit")))
        summary = self.segments.groupBy("conv_id").agg(
            when(F.sum("n_numbers") > 0, turn_range - (F.sum("n_numbers") - 1))
            .otherwise(0)
            .alias("gaps"),
            *(F.sum(name).alias(name) for name in metric_cols),
            array_join(audits["audit"], "").alias("audit"),
        )
        report_df = summary.join(self._digests(), "conv_id")
        if expected is None:
            return report_df
        ids = expected.select(col("conv_id").cast("long")).dropna().distinct()
        zeros = dict.fromkeys(("gaps", *metric_cols), lit(0).cast("long"))
        defaults = {**zeros, "audit": lit(""), "repaired_sha256": sha2(lit(""), 256)}
        return report_df.unionByName(
            ids.join(self.segments, "conv_id", "left_anti").withColumns(defaults)
        )

    def _digests(self) -> DataFrame:
        """Hash each conversation. SHA-256 is sequential, so a split conversation is streamed through a single task."""
        lines = array_join(
            transform("repaired", lambda row: concat_ws(":", row["role"], row["text"])),
            "\n",
        )
        unsplit = self.segments.filter("whole").select(
            "conv_id", sha2(lines, 256).alias("repaired_sha256")
        )
        split = self.segments.filter(~col("whole")).select(
            "conv_id", "segment", lines.cast("binary").alias("lines")
        )
        ordered = split.repartition("conv_id").sortWithinPartitions(
            "conv_id", "segment"
        )
        return unsplit.unionByName(
            map_batches(
                ordered, _stream_digests, "conv_id long, repaired_sha256 string"
            )
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_bytes: int = 1 << 20
) -> RepairResult:
    """Repair the conversations in a ``(conv_id, turn, role, text)`` table using minimum-cost edits.

    A row can be kept (K), relabelled as user or assistant (R) or deleted (D), and an empty user or assistant row can
    be inserted (I). Cost ties are broken by the audit string in ASCII order. Roles are identified by their first
    letter. Each row gets the first fault that applies: ``blank`` if it contains only ASCII whitespace, ``duplicate``
    if an earlier row has the same role and text, and ``truncated`` if it does not end in ``.``, ``!`` or ``?``. Blank
    and duplicate rows are always deleted, including exact copies of an input row.

    Rows are ordered by ``turn`` with nulls first, then by role and text. A null role or text is treated as empty, and
    rows with a null ``conv_id`` are dropped. Long texts and conversations are never truncated; ``segment_bytes`` only
    affects the execution plan. Empty input gives empty results, and other columns are ignored.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(
        *(col(name).cast("long") for name in ("conv_id", "turn")),
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ),
    ).filter(col("conv_id").isNotNull())
    row_size = octet_length("text").cast("long") + octet_length("role") + ROW_BYTES
    with job_steps(turns.sparkSession, "conversations") as scratch:
        conv_sizes = rows.groupBy("conv_id").agg(F.sum(row_size).alias("size"))
        long_ids = scratch.store(
            conv_sizes.filter(col("size") > segment_bytes).select("conv_id")
        )
        segments = _whole(rows.join(long_ids, "conv_id", "left_anti"))
        if not long_ids.isEmpty():
            long_rows = join_skewed(rows, long_ids, "conv_id", "left_semi").withColumn(
                "size", row_size
            )
            segments = segments.unionByName(
                _resolve_segment_boundaries(
                    _split_into_segments(long_rows, segment_bytes, scratch),
                    costs,
                    scratch,
                )
            )
        return RepairResult(scratch.result(_repair_segments(segments, costs)))


def _whole(rows: DataFrame) -> DataFrame:
    """Collect each conversation into a single segment."""
    occurrence = row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    flagged = rows.repartition("conv_id").withColumns(
        {"repeated": occurrence > 1, "segment": lit(0).cast("long")}
    )
    return _collect_segment_rows(flagged).withColumns(
        {
            "whole": lit(True),
            "symbols": concat("symbols", lit(END)),
            "previous": lit(None).cast("struct<turn long, initial string>"),
            "entry": lit(OPENING),
            "leaving": lit(OPENING),
        }
    )


def _split_into_segments(
    rows: DataFrame, segment_bytes: int, scratch: IntermediateTables
) -> DataFrame:
    """Split long conversations into materialized segments. Neither the sort nor duplicate detection has a hot key."""
    numbered = scratch.store(rows.withColumn("serial", monotonically_increasing_id()))
    with_offsets = with_prefix_sum(
        numbered, ["conv_id", *_SORT_COLUMNS, "serial"], "size", "offset", scratch.store
    )
    with_offsets = scratch.store(
        with_offsets.withColumn("content", concat(sha2("role", 256), sha2("text", 256)))
    )
    scratch.release(numbered)
    occurrences = with_offsets.groupBy("conv_id", "content").agg(
        F.min("offset").alias("first"), count("*").alias("n")
    )
    joined = join_skewed(
        with_offsets,
        scratch.store(occurrences.filter(col("n") > 1)),
        ["conv_id", "content"],
        "left",
    )
    is_duplicate = coalesce(col("offset") > col("first"), lit(False))
    segment = floor(col("offset") / segment_bytes)
    return scratch.store(
        _collect_segment_rows(
            joined.withColumns({"repeated": is_duplicate, "segment": segment})
        )
    )


def _collect_segment_rows(rows: DataFrame) -> DataFrame:
    """Return ``(conv_id, segment, rows, symbols)``, with each segment's rows sorted and labelled with their faults."""
    last_char = substring(rtrim("text", lit(_WHITE_SPACE)), -1, 1)
    fault = (
        when(last_char == "", "blank")
        .when(col("repeated"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    initial = substring("role", 1, 1)
    role_code = when(initial.isin(*"sua"), initial).otherwise(OTHER_ROLE)
    row_struct = struct(
        *_SORT_COLUMNS, "repeated", role_code.alias("initial"), fault.alias("fault")
    )

    def to_symbol(row: Column) -> Column:
        valid_case = when(row["fault"].isNull(), row["initial"])
        return valid_case.when(
            row["fault"] == "truncated", upper(row["initial"])
        ).otherwise(UNUSABLE)

    grouped = rows.groupBy("conv_id", "segment").agg(
        sort_array(collect_list(row_struct)).alias("rows")
    )
    return grouped.withColumn("symbols", array_join(transform("rows", to_symbol), ""))


def _resolve_segment_boundaries(
    segments: DataFrame, costs: EditCosts, scratch: IntermediateTables
) -> DataFrame:
    """Add each segment's preceding row and its entry and exit states in the optimal repair."""
    conv_window = Window.partitionBy("conv_id").orderBy("segment")
    last_row = struct(
        *(element_at(f"rows.{name}", -1).alias(name) for name in ("turn", "initial"))
    )
    end_marker = when(lead("segment").over(conv_window).isNull(), END).otherwise("")
    summaries = segments.select(
        "conv_id", "segment", "symbols", last_row.alias("last_row")
    )
    boundary_cols = {
        "symbols": concat("symbols", end_marker),
        "previous": lag("last_row").over(conv_window),
    }
    summaries = scratch.store(summaries.withColumns(boundary_cols).drop("last_row"))

    @arrow_udf("array<struct<label int, before int, after int, cost long>>")
    def find_paths(all_symbols: pa.Array) -> pa.Array:
        return pa.array(
            [_best_segment_paths(symbols, costs) for symbols in all_symbols.to_pylist()]
        )

    repartitioned = summaries.repartition(
        summaries.sparkSession.sparkContext.defaultParallelism, "conv_id", "segment"
    )
    paths = scratch.store(
        repartitioned.select("conv_id", "segment", find_paths("symbols").alias("ways"))
    )
    sorted_paths = paths.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    states = map_batches(
        sorted_paths,
        _compute_boundary_states,
        "conv_id long, segment long, entry int, leaving int",
    )
    boundaries = scratch.store(summaries.join(states, ["conv_id", "segment"]))
    return (
        segments.drop("symbols")
        .join(boundaries, ["conv_id", "segment"])
        .withColumn("whole", lit(False))
    )


def _repair_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each segment's repaired rows, audit string and counts."""

    @arrow_udf(_PLAN_SCHEMA)
    def plan_edits(
        symbols: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        search_args = zip(
            symbols.to_pylist(), entry_states.to_pylist(), exit_states.to_pylist()
        )
        return pa.array(
            [_build_repair_plan(cheapest_edits(*args, costs)) for args in search_args],
            _plan_arrow_type(),
        )

    def apply_edit(step: Column) -> Column:
        source = get("rows", step["source"])
        role = coalesce(step["role"], source["role"])
        text = coalesce(source["text"], lit(""))
        fields = {
            "role": role,
            "text": text,
            "edit": step["edit"],
            "turn": source["turn"],
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def get_previous(index: Column, field: str) -> Column:
        return when(index > 0, get("rows", index - 1)[field]).otherwise(
            col("previous")[field]
        )

    def is_illegal_transition(row: Column, index: Column) -> Column:
        return ~concat(get_previous(index, "initial"), row["initial"]).isin(
            "su", "ua", "au"
        )

    def has_new_turn_number(row: Column, index: Column) -> Column:
        return row["turn"].isNotNull() & ~row["turn"].eqNullSafe(
            get_previous(index, "turn")
        )

    def count_faults(fault: str) -> Column:
        return size(F.filter("rows", lambda row: row["fault"] == fault)).alias(fault)

    return segments.withColumn(
        "plan", plan_edits("symbols", "entry", "leaving")
    ).select(
        "conv_id",
        "segment",
        "whole",
        transform("plan.steps", apply_edit).alias("repaired"),
        size("plan.steps").alias("n_turns"),
        "plan.audit",
        "plan.cost",
        *map(count_faults, FAULTS),
        size(F.filter("rows", is_illegal_transition)).alias("illegal"),
        size(F.filter("rows", has_new_turn_number)).alias("n_numbers"),
        array_min("rows.turn").alias("first_turn"),
        array_max("rows.turn").alias("last_turn"),
    )


def _build_repair_plan(edits: tuple[Edge, ...]) -> dict:
    """Return the audit string, the total cost, and an ``(edit, source index, new role)`` step per output row."""
    steps, source_index = [], 0
    for edit in edits:
        if edit.label in ("K", "R", "I"):
            role = (
                None
                if edit.label == "K"
                else "user" if edit.after == USER else "assistant"
            )
            steps.append((edit.label, source_index if edit.advance else None, role))
        source_index += edit.advance
    return {
        "audit": _format_audit(edits),
        "cost": sum(edit.cost for edit in edits),
        "steps": steps,
    }


def _plan_arrow_type() -> pa.DataType:
    step_type = pa.struct(
        {"edit": pa.string(), "source": pa.int32(), "role": pa.string()}
    )
    return pa.struct(
        {"audit": pa.string(), "cost": pa.int64(), "steps": pa.list_(step_type)}
    )


def _format_audit(edits: tuple[Edge, ...]) -> str:
    return "".join(edit.label for edit in edits)


def _best_segment_paths(symbols: str, costs: EditCosts) -> list[dict]:
    """Return the best path for each state pair, labelled with its audit's sort rank, which is enough to break ties."""
    results = (
        (cheapest_edits(symbols, *states, costs), states)
        for states in product(STATES, STATES)
    )
    paths = sorted(
        (_format_audit(edits), *states, sum(edit.cost for edit in edits))
        for edits, states in results
        if edits
    )
    return [
        dict(zip(Edge._fields, (rank, *path[1:]))) for rank, path in enumerate(paths)
    ]


def _compute_boundary_states(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for conv_id, segments in _group_by_conversation(batches):
        segment_ids, layers = zip(
            *(
                (row["segment"], [Edge(**path) for path in row["ways"]])
                for row in segments
            )
        )
        _, entries, exits, _, _ = zip(*find_min_cost_path(layers, OPENING, OPENING))
        yield {
            "conv_id": [conv_id] * len(segment_ids),
            "segment": segment_ids,
            "entry": entries,
            "leaving": exits,
        }


def _stream_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for conv_id, segments in _group_by_conversation(batches):
        digest = hashlib.sha256()
        for index, lines in enumerate(row["lines"] for row in segments if row["lines"]):
            digest.update(b"\n" + lines if index else lines)
        yield {"conv_id": [conv_id], "repaired_sha256": [digest.hexdigest()]}


def _group_by_conversation(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[dict]]]:
    return groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    )
