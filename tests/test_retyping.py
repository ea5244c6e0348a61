"""Tests that a field type change rewrites only the rows with a value in that field. All records are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, struct, to_json
from pyspark.sql.types import StructType

from scholarflow.entities import INSTITUTIONS
from scholarflow.ingest.loader import load_into
from scholarflow.search.stored import Search
from scholarflow.sinks.evolution import find_retyped_paths
from scholarflow.sinks.layout import Layout
from scholarflow.sinks.manifests import BUCKETS, ConcurrentWrite
from tests.building import (
    get_physical_plan,
    collect_sorted_rows,
    create_df,
    write_files,
)

SCHEMA_TEMPLATE = "id string, n {0}, tags array<{0}>, note struct<x {0}>, grants array<struct<by string, sum {0}>>"
NARROW = SCHEMA_TEMPLATE.format("bigint")
WIDE = SCHEMA_TEMPLATE.format("string")
ROWS_WITH_VALUES = [
    {"id": "a1", "n": 7},
    {"id": "a2", "tags": []},
    {"id": "a3", "note": {"x": 1}},
    {"id": "a4", "grants": [None, {"by": "F"}, {"sum": 2}]},
]
ROWS_WITHOUT_VALUES = [
    {"id": f"k{number:02d}", "note": {}, "grants": [{"by": "F"}, None]}
    for number in range(40)
]
ROWS = [*ROWS_WITH_VALUES, *ROWS_WITHOUT_VALUES, {"id": "z"}]


def as_text(rows):
    return rows.select(
        *[col(field.name).cast(field.dataType) for field in StructType.fromDDL(WIDE)]
    )


@pytest.fixture
def things(spark, store):
    dataset = store.dataset(
        "things", "id", layout=Layout(in_ranges=True, buckets=True, bucket_bytes=600)
    )
    dataset.replace(create_df(spark, NARROW, ROWS))
    return dataset


def test_find_retyped_paths_returns_only_innermost_fields(spark):
    narrow_schema, wide_schema = map(StructType.fromDDL, (NARROW, WIDE))
    assert find_retyped_paths(narrow_schema, wide_schema) == (
        ("n",),
        ("tags",),
        ("note", "x"),
        ("grants", "sum"),
    )
    other_schema = StructType.fromDDL(
        "id string, note variant, grants array<array<struct<by string>>>, new int"
    )
    assert find_retyped_paths(narrow_schema, other_schema) == (("note",), ("grants",))


def test_retype_rewrites_only_non_null_rows_and_keeps_all_commits_readable(
    spark, things
):
    bucket_paths = {bucket.path for bucket in things.state().parts(*BUCKETS)}
    things.retype(as_text)
    assert collect_sorted_rows(things.changes(1), "id") == [
        (row["id"],) for row in ROWS_WITH_VALUES
    ]
    assert {bucket.path for bucket in things.state().parts(*BUCKETS)} == bucket_paths
    expected = collect_sorted_rows(as_text(create_df(spark, NARROW, ROWS)))
    assert (
        collect_sorted_rows(things.read(1)),
        collect_sorted_rows(things.read()),
    ) == (collect_sorted_rows(create_df(spark, NARROW, ROWS)), expected)
    assert "EqualTo(id,k39)" in get_physical_plan(things.state().rows(["k39"]))

    things.maintain(keep=1, grace=timedelta(0))
    assert bucket_paths & {bucket.path for bucket in things.state().parts(*BUCKETS)}
    assert (things.read().schema, collect_sorted_rows(things.read())) == (
        StructType.fromDDL(WIDE),
        expected,
    )


def test_retype_applies_to_pending_changes_and_restore_reverts_schema(spark, things):
    things.upsert(create_df(spark, NARROW, [{"id": "k00", "n": 5}, {"id": "a1"}]))
    things.delete(create_df(spark, "id string", [("a3",)]))
    things.retype(as_text)
    assert collect_sorted_rows(things.read()) == collect_sorted_rows(
        as_text(things.read(3))
    )
    assert collect_sorted_rows(things.changes(1), "id", "n", "_deleted") == [
        ("a1", None, False),
        ("a2", None, False),
        ("a3", None, True),
        ("a4", None, False),
        ("k00", "5", False),
    ]
    with pytest.raises(ConcurrentWrite):
        things.retype(as_text, based_on=3)
    things.restore(1)
    assert things.read().schema == StructType.fromDDL(NARROW)
    assert collect_sorted_rows(things.read()) == collect_sorted_rows(
        create_df(spark, NARROW, ROWS)
    )


def test_retyping_dense_field_rewrites_whole_dataset(spark, things):
    things.replace(create_df(spark, NARROW, ROWS_WITH_VALUES))
    things.retype(as_text)
    assert things.state().parts() == things.state().parts(*BUCKETS)
    assert collect_sorted_rows(things.read()) == collect_sorted_rows(
        as_text(create_df(spark, NARROW, ROWS_WITH_VALUES))
    )


def test_incremental_load_widens_sparse_field_and_matches_full_load(
    spark, store, tmp_path
):
    sparse_field_record = {
        "id": "I1",
        "n": 9007199254740993,
        "geo": {"x": 1.5},
        "note": {"a": 1},
        "grants": [{"no": 0.5, "v": 1}],
    }
    first_batch = [
        sparse_field_record,
        *(
            {"id": f"I{number}", "geo": {"city": "X"}, "grants": [{"by": "F"}]}
            for number in range(10, 20)
        ),
    ]
    second_batch = [
        {
            "id": "I2",
            "n": "x",
            "geo": {"x": "y"},
            "note": "text",
            "grants": [{"no": "G-1", "v": {"w": 1}}],
        }
    ]
    incremental_store = replace(store, searchable=True)
    full_load_store = replace(store, version="v2")
    for name, batch in (("a", first_batch), ("b", second_batch)):
        root = write_files(tmp_path / "snapshot", {f"institutions/d/{name}.gz": batch})
        load_into(incremental_store, root, [INSTITUTIONS])
    load_into(full_load_store, root, [INSTITUTIONS])

    def collect_documents(loaded_store):
        df = loaded_store.records(INSTITUTIONS).read()
        return collect_sorted_rows(
            df.select(to_json(struct("id", "n", "geo", "note", "grants")))
        )

    assert collect_documents(incremental_store) == collect_documents(full_load_store)
    assert collect_sorted_rows(
        incremental_store.records(INSTITUTIONS).changes(1), "id"
    ) == [("I1",), ("I2",)]
    assert collect_sorted_rows(
        Search.of(incremental_store, INSTITUTIONS).term("grants.no", "0.5", "G-1").hits,
        "id",
    ) == [("I1",), ("I2",)]
