from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import array_join

from scholarflow.entities import WORKS
from scholarflow.operators.cleaning import clean
from scholarflow.operators.documents import (
    coerce_ids,
    parse_json_objects,
    prune_documents,
)
from scholarflow.operators.fields import (
    TooManyFieldsError,
    discover_fields,
    count_field_shapes,
)
from scholarflow.operators.parsing import parse_records
from tests.building import create_lines_df, collect_sorted_rows

# Synthetic, deliberately malformed lines.
MALFORMED_LINES = [
    '{"id": "W1"',
    '{"id": "W1"} trailing',
    '{"id": "W1"}{"id": "W2"}',
    '{"id": "W1"},{"id": "W2"}',
    '{"id": "W1"},',
    '{"id": "C1"}],"referenced_works":["W1"]}',
    '{"id": "W1",}',
    "{'id': 'W1'}",
    '{"id": "W1", "x": NaN}',
    '[{"id": "W1"}]',
    "null",
    "",
]


def test_all_parsers_require_exactly_one_json_object_per_line(spark):
    malformed_df = create_lines_df(spark, MALFORMED_LINES)
    assert collect_sorted_rows(parse_records(malformed_df, WORKS.schema), "record") == [
        (None,)
    ] * len(MALFORMED_LINES)
    assert parse_json_objects(malformed_df).isEmpty()
    assert discover_fields(malformed_df).isEmpty()


def test_only_strings_and_numbers_are_valid_ids(spark):
    id_literals = [
        '"W1"',
        "0",
        "2.0",
        '"true"',
        '"[1]"',
        "true",
        '["W1"]',
        '{"a": 1}',
        "null",
    ]
    parsed_df = parse_records(
        create_lines_df(spark, [f' {{"id": {value}}} ' for value in id_literals]),
        WORKS.schema,
    )
    assert [row.record.id for row in parsed_df.collect()] == [
        "W1",
        "0",
        "2.0",
        "true",
        "[1]",
        None,
        None,
        None,
        None,
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    line = """{"abstract_inverted_index": {"z": [0], "bad": "x", "id": [0], "a": [0]}, "host_venue": "V1",
        "authorships": [7, {"author": {"id": "A1"}}], "display_name": [], "type": "[]", "cited_by_count": 2.0,
        "id": "W1"}"""
    work = clean(
        parse_records(create_lines_df(spark, [line]), WORKS.schema).select("record.*"),
        WORKS,
    ).first()
    assert (work.id, work.abstract, work.host_venue, work.authorships[1].author.id) == (
        "W1",
        "z id a",
        None,
        "A1",
    )
    assert (work.display_name, work.type, work.cited_by_count) == (None, "[]", "2.0")


def test_pruning_affects_only_top_level_fields_and_is_idempotent(spark):
    retained_fields = (
        '"a":0,"b":false,"c":" ","d":[null],"e":[{}],"f":{"x":null},"g":2.50'
    )
    raw_df = create_lines_df(
        spark,
        ['{"gone":"","n":null,"s":"","l":[ ],"o":{},' + retained_fields + "}", "{}"],
    ).select("line")
    pruned_df = prune_documents(raw_df, ["gone", "absent"])
    assert collect_sorted_rows(pruned_df) == [
        (0, 0, "", "{}"),
        (1, 4, "a,b,c,d,e,f,g", "{" + retained_fields + "}"),
    ]
    pruned_twice_df = prune_documents(
        pruned_df.selectExpr("document AS line"), ["gone"]
    )
    assert collect_sorted_rows(pruned_twice_df, "n_dropped", "n_pruned") == [
        (0, 0),
        (0, 0),
    ]


def test_numeric_ids_preserve_original_formatting(spark):
    line = '{"id": 42, "one": {"id": "x/42"}, "many": [null, {"id": 1.50}, {"id": [1]}, {"id": "x/"}, {"id": 1e3}]}'
    assert collect_sorted_rows(
        coerce_ids(
            create_lines_df(spark, [line]).select("line"),
            objects=["one"],
            lists=["many"],
        )
    ) == [
        ("id", 0, "42", True),
        ("many.id", 1, "1.50", True),
        ("many.id", 3, "", False),
        ("many.id", 4, "1e3", True),
        ("one.id", 0, "42", False),
    ]


def test_fields_are_discovered_at_any_depth_and_counted_once_per_record(spark):
    nested_json = '{"d":' * 40 + "true" + "}" * 40
    raw_df = create_lines_df(
        spark,
        [
            '{"a": [[{"b": 1}], {"b": 2.0}], "a.b": 3, "words": {"x": 1}, "id": {"x": 1}, "e": []}',
            nested_json,
        ],
    )
    fields = collect_sorted_rows(
        discover_fields(raw_df, {"works": ["id"]}, opaque=["words"]).drop("entity")
    )
    assert (".".join("d" * 40), "boolean", 1, False) in fields
    assert [row for row in fields if not row[0].startswith("d")] == [
        ("a", "object", 1, False),
        ("a.b", "double", 1, True),
        ("a.b", "long", 1, True),
        ("words", "object", 1, False),
    ]


def test_field_discovery_enforces_field_limit(spark):
    raw_df = create_lines_df(spark, ['{"a": 1, "b": 1}', '{"b": "x", "c": 1}'])
    assert discover_fields(raw_df, limit=3).count() == 4
    with pytest.raises(TooManyFieldsError, match="works has more than 2 fields"):
        discover_fields(raw_df, limit=2)


def test_field_counts_by_shape_match_per_record_traversal(spark):
    rng = random.Random(4)
    names = ["a", "b", "A", "x y", "`", "7", "", "é: <,>", "STRING", "words", "a.b"]
    scalars = [None, "s", "[]", True, 1, 2, -(2**63), 2.5, 2.0] * 3 + [
        1e-9,
        10**19,
        10**40,
    ]

    def generate_value(depth):
        kind = rng.randrange(4) if depth else 0
        if kind == 2:
            return [generate_value(depth - 1) for _ in range(rng.randrange(3))]
        return generate_object(depth - 1) if kind == 3 else rng.choice(scalars)

    def generate_object(depth):
        return {
            name: generate_value(depth) for name in rng.sample(names, rng.randrange(4))
        }

    raw_df = create_lines_df(
        spark, [json.dumps(generate_object(3)) for _ in range(1500)]
    )
    expected_df = (
        count_field_shapes(raw_df, ["words"])
        .groupBy(array_join("steps", "."), "json_type")
        .sum("n_records")
    )
    assert collect_sorted_rows(
        discover_fields(raw_df, opaque=["words"]), "field", "json_type", "n_records"
    ) == collect_sorted_rows(expected_df)
