from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from scholarflow.sinks import compaction
from scholarflow.sinks.exports import ExportConflictError, export_documents, read_export
from scholarflow.sinks.ledger import LEDGER_SCHEMA, plan_load
from scholarflow.sinks.retention import find_unreferenced_paths
from tests.building import get_physical_plan, collect_sorted_rows, create_df


@pytest.fixture
def pairs(spark):
    return lambda **values: create_df(spark, "id string, value int", values.items())


@pytest.fixture
def dataset(store):
    return store.dataset("things", "id")


def test_last_write_wins_and_reads_are_snapshot_isolated(dataset, pairs):
    dataset.upsert(pairs(a=1, b=1, c=1))
    snapshot_df = dataset.read()
    dataset.upsert(pairs(b=None, d=2))
    dataset.insert(pairs(e=3).withColumn("note", lit("new column")))
    dataset.delete(pairs(a=0, d=0, unknown=0))
    dataset.insert(pairs(a=4))
    assert collect_sorted_rows(dataset.read()) == [
        ("a", 4, None),
        ("b", None, None),
        ("c", 1, None),
        ("e", 3, "new column"),
    ]
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b", 1), ("c", 1)]


def test_inserts_are_read_without_a_join(dataset, pairs):
    dataset.insert(pairs(a=1))
    dataset.insert(pairs(b=2))
    assert "Join" not in get_physical_plan(dataset.read())
    assert collect_sorted_rows(dataset.read()) == [("a", 1), ("b", 2)]


def test_upsert_keeps_stored_row_when_unless_condition_holds(dataset, pairs):
    dataset.replace(pairs(a=5, b=5))
    dataset.upsert(
        pairs(a=4, b=6, c=1),
        unless=lambda stored, incoming: stored["value"] >= incoming["value"],
    )
    assert collect_sorted_rows(dataset.read()) == [("a", 5), ("b", 6), ("c", 1)]


def test_upsert_replaces_matching_group_of_rows(dataset, pairs):
    dataset.replace(pairs(a=1, b=1, c=2))
    dataset.upsert(pairs(b=1, d=1), replacing=pairs(any=1).select("value"))
    assert collect_sorted_rows(dataset.read()) == [("b", 1), ("c", 2), ("d", 1)]


def test_write_with_mismatched_column_type_raises(dataset, pairs):
    dataset.replace(pairs(a=1))
    for write in (dataset.insert, dataset.upsert):
        with pytest.raises(TypeError, match="column value"):
            write(pairs(b=2).withColumn("value", lit("text")))


def test_interrupted_write_leaves_dataset_readable(
    spark, dataset, pairs, stop_before_commit
):
    dataset.replace(pairs(a=1))
    with stop_before_commit():
        dataset.replace(pairs(a=2))
    assert collect_sorted_rows(dataset.read()) == [("a", 1)]
    dataset.upsert(pairs(b=3))
    assert collect_sorted_rows(dataset.read()) == [("a", 1), ("b", 3)]
    assert [
        Path(folder).name[:13]
        for folder in find_unreferenced_paths(spark, dataset.folder)
    ] == ["00000002-base"]


def test_changes_are_compacted_when_threshold_is_reached(
    spark, dataset, pairs, monkeypatch
):
    monkeypatch.setattr(compaction, "MIN_BYTES_TO_COMPACT", 2 * compaction.FOLDER_BYTES)
    dataset.replace(pairs(a=1, b=1))
    dataset.upsert(pairs(a=2))
    assert len(dataset.state().parts()) == 2
    dataset.delete(pairs(b=0))
    (compacted_part,) = dataset.state().parts()
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{dataset.folder}/{compacted_part.path}")
        )
        == collect_sorted_rows(dataset.read())
        == [("a", 2)]
    )


def test_reading_missing_dataset_raises_file_not_found(dataset):
    assert not dataset.exists()
    with pytest.raises(FileNotFoundError, match="things_v1"):
        dataset.read()


def test_ledger_detects_file_changes_by_version_size_and_mtime(spark, store):
    modified_at = "2022-10-31T12:00:00"
    entries = [
        ("works", "v1", f"works/d/{name}.gz", 5, modified_at)
        for name in ("same", "grown", "gone")
    ]
    entries += [
        ("works", "v0", "works/d/other.gz", 5, modified_at),
        ("works", "v1", "works/d/old.gz", None, None),
    ]
    for _ in range(2):
        store.ledger.mark_finished(create_df(spark, LEDGER_SCHEMA, entries * 2))
    assert store.ledger.read().count() == len(entries)

    sizes = {"same": 5, "grown": 6, "other": 5, "old": 5}
    listing_df = create_df(
        spark,
        LEDGER_SCHEMA,
        [
            (None, None, f"works/d/{name}.gz", size, modified_at)
            for name, size in sizes.items()
        ],
    )
    assert collect_sorted_rows(
        plan_load(listing_df, store.ledger.read(), "v1"), "path", "status", "to_load"
    ) == [
        ("works/d/gone.gz", "deleted", False),
        ("works/d/grown.gz", "changed", True),
        ("works/d/old.gz", "changed", True),
        ("works/d/other.gz", "new", True),
        ("works/d/same.gz", "finished", False),
    ]


def test_export_is_batched_resumable_and_raises_on_conflict(spark, tmp_path, pairs):
    export_documents(pairs(a=1, b=None), str(tmp_path), "things_v1", per_file=2)
    for _ in range(2):
        folder = export_documents(
            pairs(a=1, b=None, c=3, d=4, e=5), str(tmp_path), "things_v1", per_file=2
        )

    assert (
        max(len(part.read_text().splitlines()) for part in Path(folder).glob("part-*"))
        == 2
    )
    exported = collect_sorted_rows(read_export(spark, folder), "doc_id", "document")
    assert [doc_id for doc_id, _ in exported] == list("abcde")
    assert json.loads(exported[1][1]) == {"id": "b", "_id": "b", "_index": "things_v1"}
    with pytest.raises(ExportConflictError):
        export_documents(pairs(a=2, b=None, c=3, d=4, e=5), str(tmp_path), "things_v1")
