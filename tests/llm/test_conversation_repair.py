"""Tests for conversation repair. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, translate

from scholarflow.llm import queries
from scholarflow.llm.conversation_repair import ROW_BYTES, repair_conversations
from scholarflow.llm.edit_lattice import (
    END,
    OPENING,
    SYSTEM,
    USER,
    EditCosts,
    cheapest_edits,
)
from tests.llm.corpora import collect_by_id
from tests.llm.plain_repair import REPORT_COLUMNS, reference_repair

ROLES = ["user"] * 5 + ["assistant"] * 5 + ["system", "tool", "agent", "User", "", None]
TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\xa0",
    "Yes.",
    "Yes. \n",
    "Why?",
    "and then",
    "é😀!",
    "a.b",
]
CONFLICTING_COLUMNS = (
    "segment size rows symbols plan whole offset serial content repeated cost".split()
)


def generate_conversation(rng: random.Random, n_rows: int) -> list[tuple]:
    def random_text(index: int) -> str | None:
        return (
            rng.choice(TEXTS)
            if rng.random() < 0.5
            else f"line {index}{rng.choice('..!?x')}"
        )

    turn_numbers = [
        None if rng.random() < 0.1 else rng.randrange(-2, 2 * n_rows)
        for _ in range(n_rows)
    ]
    rows = [
        (turn, rng.choice(ROLES), random_text(index))
        for index, turn in enumerate(turn_numbers)
    ]
    return rows + rows[: rng.randrange(2)]


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, *row)
        for conv_id, conv_rows in conversations.items()
        for row in conv_rows
    ]
    random.Random(0).shuffle(rows)
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.coalesce(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def assert_matches_reference(repair, conversations, costs=EditCosts()):
    expected = {
        conv_id: reference_repair(
            [(turn, role or "", text or "") for turn, role, text in rows], costs
        )
        for conv_id, rows in conversations.items()
        if conv_id is not None
    }
    assert collect_by_id(repair.report(), *REPORT_COLUMNS) == {
        conv_id: report for conv_id, (report, _) in expected.items()
    }
    actual_turns = sorted(
        tuple(row)
        for row in repair.turns()
        .select("conv_id", "position", "role", "text")
        .collect()
    )
    assert actual_turns == [
        (n, pos, *row)
        for n in sorted(expected)
        for pos, row in enumerate(expected[n][1])
    ]


@pytest.mark.parametrize(
    "costs",
    [
        EditCosts(),
        EditCosts(1, 1, 1, 0),
        EditCosts(rerole=5, delete=2, insert=1, truncated=2),
    ],
)
def test_cheapest_edits_matches_reference_cost_and_audit(costs):
    rng = random.Random(2)
    short_cases = (
        "".join(symbols)
        for length in range(5)
        for symbols in product("suaoxSUA", repeat=length)
    )
    long_cases = (
        "".join(rng.choices("uuuaaasoxUA", k=rng.randrange(5, 40))) for _ in range(200)
    )
    for symbols in (*short_cases, *long_cases):
        texts = [
            "" if symbol == "x" else f"{n}" if symbol.isupper() else f"{n}."
            for n, symbol in enumerate(symbols)
        ]
        report, _ = reference_repair(
            list(zip(range(len(symbols)), symbols.lower(), texts)), costs
        )
        edits = cheapest_edits(symbols + END, OPENING, OPENING, costs)
        assert (
            sum(edit.cost for edit in edits),
            "".join(edit.label for edit in edits),
        ) == report[5:7], symbols


def test_unreachable_state_returns_none_and_invalid_costs_raise():
    assert cheapest_edits("ua", USER, SYSTEM, EditCosts()) is None
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_repair_matches_hand_computed_results(spark):
    rows = [
        (0, "system", "Be brief"),
        (1, "user", "Hello?"),
        (2, "user", "Hello?"),
        (5, "tool", "How can I help?"),
        (6, "assistant", " "),
        (7, "user", "Thanks!"),
    ]
    # Inserting the missing answer before or after the deletion costs the same; the tie-break sorts D before I.
    tied_rows = [(0, "user", "Anyone?"), (1, "assistant", "")]
    repair = repair_conversations(create_turns_df(spark, {1: rows, 3: tied_rows}))
    actual = collect_by_id(
        repair.report(expected=spark.range(1, 4).toDF("conv_id")), *REPORT_COLUMNS
    )
    assert actual[1][:7] == (2, 1, 1, 1, 3, 11, "KKDRDKI")
    assert actual[2] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert actual[3][:7] == (0, 1, 0, 0, 0, 5, "KDI")
    assert [
        tuple(row)[2:]
        for row in repair.turns().filter("conv_id = 1").orderBy("position").collect()
    ] == [
        ("system", "Be brief", "K", 0),
        ("user", "Hello?", "K", 1),
        ("assistant", "How can I help?", "R", 5),
        ("user", "Thanks!", "K", 7),
        ("assistant", "", "I", None),
    ]


@pytest.mark.parametrize("segment_bytes", [1 << 22, 4 * ROW_BYTES, 1])
def test_edge_cases_match_reference_for_any_segment_size(spark, segment_bytes):
    rng = random.Random(3)
    conversations = {
        conv_id: generate_conversation(rng, rng.randint(1, 12))
        for conv_id in range(-5, 80)
    }
    conversations[2**62] = [
        (0, "user", "word " * 200_000 + "?"),
        (1, "assistant", "No." + " " * 100_000),
    ]
    conversations |= {100: [(0, "user", "")] * 9, None: [(0, "user", "Whose is this?")]}
    repair = repair_conversations(
        create_turns_df(spark, conversations), segment_bytes=segment_bytes
    )
    assert_matches_reference(repair, conversations)


def test_large_conversation_is_split_even_with_identical_rows(spark):
    rng = random.Random(4)
    costs = EditCosts(rerole=3, delete=2)
    conversations = {
        1: generate_conversation(rng, 600),
        2: [(None, "user", "Again.")] * 600,
        3: [(0, "user", "One.")],
    }
    repair = repair_conversations(
        create_turns_df(spark, conversations), costs, segment_bytes=40 * ROW_BYTES
    )
    assert_matches_reference(repair, conversations, costs)
    n_rows = F.length(translate("audit", "I", ""))
    assert repair.segments.agg(F.max(n_rows)).first()[0] <= 40


def test_handles_empty_input_and_gap_count_overflow(spark):
    repair = repair_conversations(create_turns_df(spark, {}))
    assert repair.report().count() == repair.turns().count() == 0
    overflow_df = create_turns_df(
        spark, {1: [(-(2**63), "user", "First?"), (2**63 - 1, "assistant", "Last.")]}
    )
    assert collect_by_id(
        repair_conversations(overflow_df).report(), "gaps", "audit"
    ) == {1: (None, "KK")}


def test_job_matches_reference_on_sample_data(spark, sample_dir, tmp_path):
    conversations = defaultdict(list)
    for conv_id, *row in spark.read.parquet(
        f"{sample_dir}/conversations.parquet"
    ).collect():
        conversations[conv_id].append(tuple(row))
    expected = {
        conv_id: reference_repair(rows) for conv_id, rows in conversations.items()
    }
    actual = collect_by_id(
        queries.conversation_repair(spark, sample_dir, str(tmp_path)), *REPORT_COLUMNS
    )
    assert actual == {conv_id: report for conv_id, (report, _) in expected.items()}
    output_df = spark.read.parquet(str(tmp_path / "conversations.parquet"))
    assert output_df.count() == sum(len(rows) for _, rows in expected.values())
