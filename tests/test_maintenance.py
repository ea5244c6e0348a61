"""Tests for dataset states, the change feed, buckets, concurrent writes and retention."""

from __future__ import annotations

import json
import random
import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from scholarflow import filesystem
from scholarflow.sinks import compaction, retention, states
from scholarflow.sinks.exports import export_changes, read_export
from scholarflow.sinks.layout import Layout
from scholarflow.sinks.manifests import (
    BUCKETS,
    ConcurrentWrite,
    ExpiredStateError,
    CommitLog,
)
from scholarflow.sinks.retention import CleanupResult
from tests.building import (
    get_physical_plan,
    collect_sorted_rows,
    count_rows_read,
    create_df,
)

NO_GRACE_PERIOD = timedelta(0)


@pytest.fixture
def pairs(spark):
    return lambda values: create_df(spark, "id string, value int", values.items())


@pytest.fixture
def dataset(store):
    return store.dataset(
        "things", "id", layout=Layout(in_ranges=True, buckets=True, bucket_bytes=300)
    )


@pytest.fixture
def hundred(dataset, pairs):
    records = {f"k{i:02d}": i for i in range(100)}
    dataset.replace(pairs(records))
    assert len(dataset.state().parts()) >= 4
    return records


def collect_as_dict(df) -> dict:
    rows = df.collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def list_dataset_files(dataset) -> set[Path]:
    return {path for path in Path(dataset.folder).rglob("*") if path.is_file()}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_writes_and_maintenance_match_in_memory_model(
    dataset, pairs, hundred, seed, monkeypatch
):
    monkeypatch.setattr(states, "MAX_SMALL_WRITES", 2)
    rng, history = random.Random(seed), [{}, hundred]
    for write_number in range(2, 11):
        records, start = dict(history[-1]), rng.choice([0, 30, 95, 97])
        batch = {
            f"k{key:02d}{rng.choice(['', '', 'x'])}": -write_number
            for key in range(start, start + 6)
        }
        operation = rng.choice(["insert", "upsert", "delete"])
        if operation == "insert":
            batch = {key: value for key, value in batch.items() if key not in records}
        getattr(dataset, operation)(pairs(batch))
        history.append(
            {k: v for k, v in records.items() if k not in batch}
            if operation == "delete"
            else records | batch
        )
        if rng.random() < 0.5:
            dataset.compact(through=rng.choice(dataset.kept_states()))
        if rng.random() < 0.3:
            dataset.maintain(keep=rng.randint(1, 3), grace=NO_GRACE_PERIOD)

        since = rng.choice(dataset.kept_states())
        assert (
            collect_as_dict(dataset.read()),
            collect_as_dict(dataset.read(since)),
        ) == (history[-1], history[since])
        changes = dataset.changes(since).collect()
        replayed = history[since] | {row.id: row.value for row in changes}
        assert {k: v for k, v in replayed.items() if v is not None} == history[-1]
        assert all(
            row._deleted == (row.value is None) and since < row._write <= write_number
            for row in changes
        )


def test_upsert_scans_no_buckets_and_only_affected_buckets_are_compacted(
    spark, dataset, pairs, hundred
):
    first_bucket, *other_buckets = dataset.state().parts()
    assert count_rows_read(spark, lambda: dataset.upsert(pairs({"k00": -1}))) <= 2
    assert [part.touched for part in dataset.state().parts(*BUCKETS)] == [
        2,
        *[None] * len(other_buckets),
    ]
    assert "Join" not in get_physical_plan(dataset.state().with_changes(other_buckets))

    # A new key within a bucket's key range must not trigger a rewrite of that bucket.
    new_key = f"{other_buckets[-1].keys[0]}x"
    dataset.upsert(pairs({new_key: -2}))
    dataset.compact()
    assert [
        part for part in dataset.state().parts() if part.since == 1
    ] == other_buckets
    assert collect_as_dict(dataset.read()) == hundred | {"k00": -1, new_key: -2}
    assert "Join" not in get_physical_plan(dataset.read())
    assert [Path(path).name for path in dataset.expire(1, NO_GRACE_PERIOD).removed][
        0
    ] == Path(first_bucket.path).name


def test_lookup_prunes_buckets_by_key(dataset, pairs, hundred):
    dataset.upsert(pairs({"k00": -1, "new": -2}))
    dataset.delete(pairs({"k01": 0}))
    result_df = dataset.state().lookup(
        pairs(dict.fromkeys(["a", "k00", "k01", "k02", "k99", "new", None]))
    )
    assert collect_as_dict(result_df) == {"k00": -1, "k02": 2, "k99": 99, "new": -2}
    assert sum("-base-" in file for file in result_df.inputFiles()) == 2
    assert dataset.state().rows([]).isEmpty()


@pytest.mark.parametrize("with_changes", [False, True])
def test_sorting_rewrites_overlapping_buckets_into_disjoint_ranges(
    dataset, pairs, hundred, with_changes
):
    original_parts = dataset.state().parts()
    expected = dict(hundred)
    for start in range(3):
        batch = {f"m{i:02d}": i for i in range(start, 90, 3)}
        dataset.insert(pairs(batch))
        expected |= batch
    if with_changes:
        dataset.upsert(pairs({"m05": -1, "m99": -2}))
        expected |= {"m05": -1, "m99": -2}
    assert len(compaction.find_overlapping_buckets(dataset.state())) == 3

    dataset.maintain(keep=1, grace=NO_GRACE_PERIOD, sort=True)
    assert collect_as_dict(dataset.read()) == expected
    assert [
        part for part in dataset.state().parts() if part.since == 1
    ] == original_parts
    assert len(dataset.state().rows(["m40"]).inputFiles()) == 1
    files_after = list_dataset_files(dataset)
    assert (
        dataset.maintain(keep=1, grace=NO_GRACE_PERIOD, sort=True),
        list_dataset_files(dataset),
    ) == (CleanupResult(), files_after)


def test_restore_rewrites_only_changed_keys_and_is_reversible(dataset, pairs, hundred):
    dataset.upsert(pairs({"k01": -1, "upserted": -2}))
    dataset.insert(pairs({"inserted": -3}))
    dataset.delete(pairs({"k99": 0}))
    dataset.compact()
    before_restore = collect_as_dict(dataset.read())

    dataset.restore(1)
    assert collect_as_dict(dataset.read()) == hundred
    expected_changes = {"k01": 1, "k99": 99, "upserted": None, "inserted": None}
    assert collect_as_dict(dataset.changes(4).select("id", "value")) == expected_changes
    dataset.restore(4)
    assert collect_as_dict(dataset.read()) == before_restore

    dataset.replace(pairs({"other": 0}).withColumn("value", lit("text")))
    dataset.restore(5)
    assert collect_as_dict(dataset.read()) == hundred
    dataset.expire(keep=1)
    with pytest.raises(ExpiredStateError):
        dataset.restore(4)


def test_many_small_inserts_are_compacted(store, pairs, monkeypatch):
    monkeypatch.setattr(states, "MAX_SMALL_WRITES", 2)
    dataset = store.dataset("things", "id", layout=Layout(buckets=True))
    for i in range(3):
        dataset.insert(pairs({f"k{i}": i}))
    assert (
        len(dataset.state().parts()),
        dataset.read().count(),
        dataset.read(2).count(),
    ) == (1, 3, 2)
    assert collect_sorted_rows(dataset.changes(1), "id", "_write") == [
        ("k1", 2),
        ("k2", 3),
    ]


def test_change_feed_spans_overwrite_and_can_be_exported(
    spark, dataset, pairs, tmp_path
):
    dataset.replace(pairs({"a": 1, "b": 1}))
    dataset.replace(pairs({"b": 2}).withColumn("value", lit("text")))
    assert collect_sorted_rows(dataset.changes(0)) == [("b", "text", False, 2)]
    assert (dataset.changes(2).isEmpty(), collect_as_dict(dataset.read(1))) == (
        True,
        {"a": 1, "b": 1},
    )
    exported = collect_sorted_rows(
        read_export(spark, export_changes(dataset, str(tmp_path / "out"), since=1)),
        "document",
    )
    assert [json.loads(text) for (text,) in exported] == [
        {"id": "a", "_id": "a", "_index": "things_v1", "_op_type": "delete"},
        {"id": "b", "_id": "b", "_index": "things_v1", "value": "text"},
    ]


def test_maintenance_removes_expired_states_and_survives_interruptions(
    dataset, pairs, hundred, stop_before_commit
):
    dataset.upsert(pairs({"k01": -1}))
    dataset.upsert(pairs({}))
    dataset.delete(pairs({"k01": 0, "k99": 0}))
    retained_states = {
        number: collect_as_dict(dataset.read(number)) for number in (3, 4)
    }
    for commits_to_skip in (0, 1):
        with stop_before_commit(commits_to_skip):
            dataset.maintain(keep=2, grace=NO_GRACE_PERIOD)
        assert {
            number: collect_as_dict(dataset.read(number)) for number in retained_states
        } == retained_states

    files_before = list_dataset_files(dataset)
    assert not dataset.maintain(keep=2, grace=NO_GRACE_PERIOD).left
    assert {
        number: collect_as_dict(dataset.read(number))
        for number in dataset.kept_states()
    } == retained_states
    referenced_files = {
        Path(file).name
        for number in retained_states
        for file in dataset.read(number).inputFiles()
    }
    assert {
        path.name for path in list_dataset_files(dataset) if path.suffix == ".parquet"
    } == referenced_files
    assert files_before - list_dataset_files(dataset)
    for read_expired in (lambda: dataset.read(2), lambda: dataset.changes(1)):
        with pytest.raises(ExpiredStateError, match="the oldest is 3"):
            read_expired()

    files_after = list_dataset_files(dataset)
    assert (
        dataset.maintain(keep=2, grace=NO_GRACE_PERIOD),
        list_dataset_files(dataset),
    ) == (CleanupResult(), files_after)


def test_cleanup_respects_grace_period_and_only_reports_files_from_earlier_runs(
    dataset, pairs, hundred, monkeypatch
):
    original_df = dataset.read()
    dataset.replace(pairs({"a": 1}))
    assert dataset.maintain(keep=1) == CleanupResult()
    monkeypatch.setattr(retention, "_own_folders", set())
    cleanup = dataset.maintain(keep=1, grace=NO_GRACE_PERIOD)
    assert (cleanup.removed, [Path(path).name[:13] for path in cleanup.left]) == (
        (),
        ["00000001-base"],
    )
    assert collect_as_dict(original_df) == hundred


def test_one_of_two_concurrent_writes_fails_and_can_be_retried(
    dataset, pairs, monkeypatch
):
    def append_after_barrier(log, manifest):
        barrier.wait(timeout=120)
        # Cleanup must not treat the files of either in-progress write as orphans.
        assert dataset.expire(1, NO_GRACE_PERIOD) == CleanupResult()
        barrier.wait(timeout=120)
        original_append(log, manifest)

    dataset.replace(pairs({"a": 1}))
    original_append = CommitLog.append
    barrier = threading.Barrier(2)
    batches = [pairs({"b": 2}), pairs({"c": 3})]
    with monkeypatch.context() as patch, ThreadPoolExecutor(2) as pool:
        patch.setattr(CommitLog, "append", append_after_barrier)
        errors = [
            future.exception()
            for future in [pool.submit(dataset.upsert, batch) for batch in batches]
        ]
    assert {type(error) for error in errors} == {type(None), ConcurrentWrite}
    assert dataset.read().count() == 2
    dataset.upsert(batches[errors[0] is None])
    assert collect_as_dict(dataset.read()) == {"a": 1, "b": 2, "c": 3}
    with pytest.raises(ConcurrentWrite):
        dataset.insert(pairs({"c": 4}), based_on=1)


def test_exactly_one_concurrent_directory_creation_succeeds(spark, tmp_path):
    for trial in range(10):
        directory = f"{tmp_path}/{trial}"
        with ThreadPoolExecutor(8) as pool:
            created = list(
                pool.map(
                    lambda writer: filesystem.try_create_directory(
                        spark, directory, "owner", bytes([writer])
                    ),
                    range(8),
                )
            )
        assert (sum(created), filesystem.read_bytes(spark, f"{directory}/owner")) == (
            1,
            bytes([created.index(True)]),
        )


def test_last_commit_is_found_in_logarithmic_number_of_probes(spark, tmp_path):
    log_dir, probed = tmp_path / "a [log] 100%", []

    def get_entry_name(number: int) -> str:
        probed.append(number)
        return str(number)

    for n_entries in range(70):
        probed.clear()
        assert (
            filesystem.find_last_sequence_number(spark, str(log_dir), get_entry_name)
            == n_entries
        )
        assert len(probed) <= 2 * n_entries.bit_length() + 1
        (log_dir / str(n_entries + 1)).mkdir(parents=True)
