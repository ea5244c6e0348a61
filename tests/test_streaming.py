from __future__ import annotations

from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from scholarflow.entities import AUTHORS, VENUES, WORKS
from scholarflow.ingest.loader import load_snapshot
from scholarflow.ingest.reconciling import get_file_statuses
from scholarflow.search.live_index import compute_token_stats
from scholarflow.search.stored import Search
from scholarflow.sinks.datasets import Dataset
from scholarflow.sinks.manifests import ConcurrentWrite, CommitLog
from scholarflow.sources import snapshot
from scholarflow.streaming import loads, monitors
from scholarflow.streaming.runner import (
    MAX_ATTEMPTS,
    read_parquet_stream,
    run_available_batches,
)
from tests.building import collect_sorted_rows, create_df, write_files

UPDATES_SCHEMA = """update_id bigint, received_at timestamp_ntz, id string, updated_date string, type string,
    is_retracted boolean, referenced_works array<string>"""
NEWER_UPDATE = (
    2,
    "2022-11-05T00:00:00",
    "c/W1",
    "2022-11-05T10:00:00",
    "book",
    True,
    ["W7", "W8", "W1"],
)
OLDER_UPDATE = (1, "2022-11-04T00:00:00", "W1", "2022-11-01", "", True, ["c/W8", "W9"])
OTHER_UPDATES = [
    (3, "2022-11-05T00:00:00", None, "soon", "book", True, ["W7"]),
    (4, "2022-11-05T00:00:00", "W5", None, "book", None, None),
]
MERGE_NOTICES_SCHEMA = "entity string, id string"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a Parquet feed and returns the feed as a streaming DataFrame."""

    def append_to_feed(rows, schema=UPDATES_SCHEMA):
        create_df(spark, schema, rows).write.mode("append").parquet(
            str(tmp_path / "feed")
        )
        return read_parquet_stream(spark, str(tmp_path / "feed"))

    return append_to_feed


@pytest.fixture
def stopping_after_writing(monkeypatch):
    """Simulate a job failure after a dataset write but before the micro-batch is committed to the checkpoint."""

    @contextmanager
    def fail_after_write(dataset_name):
        original_write = Dataset._write

        def write_then_fail(dataset, *args):
            original_write(dataset, *args)
            if dataset.name == f"{dataset_name}_v1":
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Dataset, "_write", write_then_fail)
            yield

    return fail_after_write


@pytest.fixture
def works(spark):
    rows = [
        ("W1", None, ["W7"], "one"),
        ("W2", None, ["c/W1", "W1", "W3"], "two"),
        ("W3", True, [], "three"),
    ]
    return create_df(
        spark,
        "id string, is_retracted boolean, referenced_works array<string>, display_name string",
        rows,
    )


def test_ingests_out_of_order_files(spark, store, tmp_path, stopping_after_writing):
    merge_notices_df = create_df(spark, MERGE_NOTICES_SCHEMA, [("venues", "V3")])
    root = write_files(
        tmp_path / "in",
        {"venues/d/z.gz": [{"id": "V1"}, "broken", {"id": "V1", "type": "last"}]},
    )
    with stopping_after_writing("rejects"):
        loads.ingest_new_files(store, VENUES, root, merge_notices_df, open_schema=False)
    write_files(
        tmp_path / "in",
        {"venues/d/a.gz": [{"id": "V1", "type": "late"}, {"id": "V2"}, {"id": "V3"}]},
    )
    loads.ingest_new_files(store, VENUES, root, merge_notices_df, open_schema=False)
    assert collect_sorted_rows(store.records(VENUES).read(), "id", "type") == [
        ("V1", "last"),
        ("V2", None),
    ]
    assert collect_sorted_rows(store.rejects.read(), "path", "line_no", "record") == [
        ("venues/d/z.gz", 2, "broken")
    ]


def test_corrupt_file_does_not_block_others_and_loads_once_restored(
    spark, store, tmp_path, set_conf
):
    set_conf({"spark.sql.files.ignoreCorruptFiles": "true"})
    merge_notices_df = create_df(spark, MERGE_NOTICES_SCHEMA, [])
    files = {
        "venues/d/a.gz": [{"id": "V0"}, "broken"],
        "venues/d/b.gz": [{"id": f"V{n}"} for n in range(5000)],
    }
    root = write_files(tmp_path / "in", files)
    corrupt_path = tmp_path / "in/venues/d/b.gz"
    original_bytes = corrupt_path.read_bytes()
    # Truncate the file to simulate an interrupted download.
    corrupt_path.write_bytes(original_bytes[: len(original_bytes) // 2])
    loads.ingest_new_files(store, VENUES, root, merge_notices_df, open_schema=False)
    statuses = collect_sorted_rows(get_file_statuses(store, [VENUES]))
    assert statuses == [
        ("venues/d/a.gz", "rejects", 1),
        ("venues/d/b.gz", "unreadable", 0),
    ]

    corrupt_path.write_bytes(original_bytes)
    loads.ingest_new_files(store, VENUES, root, merge_notices_df, open_schema=False)
    statuses = collect_sorted_rows(get_file_statuses(store, [VENUES]))
    assert statuses == [
        ("venues/d/a.gz", "rejects", 0),
        ("venues/d/b.gz", "finished", 5000),
    ]


def test_modified_files_are_reconciled_once_per_run_even_after_failure(
    spark, store, tmp_path, monkeypatch
):
    original_reconcile, calls = loads.reconcile, []

    def fail_on_first_call(*args):
        calls.append(args)
        if len(calls) == 1:
            raise InterruptedError
        original_reconcile(*args)

    def write_and_ingest(**ids_by_file):
        root = write_files(
            tmp_path / "in",
            {
                f"venues/d/{name}.gz": [{"id": venue_id}]
                for name, venue_id in ids_by_file.items()
            },
        )
        loads.ingest_new_files(
            store,
            VENUES,
            root,
            create_df(spark, MERGE_NOTICES_SCHEMA, []),
            open_schema=False,
            bytes_per_batch=1,
        )
        return [
            venue_id
            for (venue_id,) in collect_sorted_rows(store.records(VENUES).read(), "id")
        ]

    monkeypatch.setattr(loads, "reconcile", fail_on_first_call)
    assert (write_and_ingest(a="V1", b="V2"), len(calls)) == (["V1", "V2"], 0)
    with pytest.raises(StreamingQueryException):
        write_and_ingest(a="V345", b="V678")
    for _ in range(2):
        assert (write_and_ingest(), len(calls)) == (["V345", "V678"], 2)


def test_batch_load_skips_files_already_ingested_by_stream(spark, store, tmp_path):
    root = write_files(tmp_path / "in", {"venues/d/a.gz": [{"id": "V1"}]})
    store.unreadable.replace(
        create_df(
            spark, "path string, reason string", [("venues/d/a.gz", "cut off earlier")]
        )
    )
    loads.ingest_new_files(
        store, VENUES, root, create_df(spark, MERGE_NOTICES_SCHEMA, [])
    )
    assert collect_sorted_rows(get_file_statuses(store, [VENUES])) == [
        ("venues/d/a.gz", "finished", 1)
    ]
    assert load_snapshot(spark, root, store.folder, store.version, [VENUES]).isEmpty()


def test_late_revision_does_not_overwrite_newer_revision(
    spark, store, deliver, stopping_after_writing
):
    merge_notices_df = create_df(
        spark, MERGE_NOTICES_SCHEMA, [("works", "W5"), ("works", "")]
    )
    with stopping_after_writing("works"):
        loads.upsert_revisions(
            store, WORKS, deliver([NEWER_UPDATE, *OTHER_UPDATES]), merge_notices_df
        )
    loads.upsert_revisions(
        store, WORKS, deliver([OLDER_UPDATE, *OTHER_UPDATES]), merge_notices_df
    )
    assert collect_sorted_rows(store.records(WORKS).read(), "id", "update_id") == [
        ("W1", 2)
    ]
    assert collect_sorted_rows(store.rejected_updates(WORKS).read(), "update_id") == [
        (3,)
    ]


def test_merge_notices_remove_stored_records(
    spark, store, deliver, stopping_after_writing
):
    store.records(AUTHORS).replace(
        create_df(spark, "id string", [("A1",), ("A2",), ("A3",)])
    )
    with stopping_after_writing("authors"):
        loads.delete_merged_records(
            store,
            AUTHORS,
            deliver(
                [("authors", "c/A1"), ("works", "A2"), ("authors", None)],
                MERGE_NOTICES_SCHEMA,
            ),
        )
    loads.delete_merged_records(
        store,
        AUTHORS,
        deliver(
            [("authors", "A1"), ("authors", "A2 "), ("authors", "A3")],
            MERGE_NOTICES_SCHEMA,
        ),
    )
    assert collect_sorted_rows(store.records(AUTHORS).read()) == [("A2",)]


def test_activity_counts_each_delivery_once(store, deliver, stopping_after_writing):
    with stopping_after_writing("update_activity"):
        monitors.track_activity(store, deliver([NEWER_UPDATE, NEWER_UPDATE]))
    activity = monitors.track_activity(
        store, deliver([OLDER_UPDATE, NEWER_UPDATE, *OTHER_UPDATES])
    )
    assert collect_sorted_rows(activity.read()) == [
        (date(2022, 11, 1), "unknown", 1, 1, 3),
        (date(2022, 11, 5), "book", 3, 0, 0),
    ]
    assert list(Path(activity.folder).glob("_streams/activity/state/**/*.changelog"))


def test_new_citation_keeps_earliest_received_timestamp(
    store, deliver, works, stopping_after_writing
):
    with stopping_after_writing("new_citations"):
        monitors.track_new_citations(
            store, deliver([NEWER_UPDATE, *OTHER_UPDATES]), works
        )
    citations = monitors.track_new_citations(store, deliver([OLDER_UPDATE]), works)
    assert collect_sorted_rows(citations.read()) == [
        ("W1", "W8", datetime(2022, 11, 4)),
        ("W1", "W9", datetime(2022, 11, 4)),
    ]


def test_only_new_retractions_raise_alerts(
    store, deliver, works, stopping_after_writing
):
    known_retraction = (5, "2022-11-05T00:00:00", "W3", None, None, True)
    with stopping_after_writing("retraction_alerts"):
        monitors.track_retractions(
            store, deliver([NEWER_UPDATE, known_retraction]), works, works
        )
    alerts = monitors.track_retractions(
        store, deliver([OLDER_UPDATE, NEWER_UPDATE]), works, works
    )
    assert collect_sorted_rows(alerts.read()) == [
        ("W1", "W2", datetime(2022, 11, 4), "two")
    ]


def test_batch_retries_against_latest_state_after_commit_conflict(
    spark, store, deliver, monkeypatch
):
    def append_after_concurrent_write(log, manifest):
        monkeypatch.setattr(CommitLog, "append", original_append)
        dataset.upsert(create_df(spark, schema, [("a", "rival"), ("b", "rival")]))
        original_append(log, manifest)

    def raise_commit_conflict(batch_df):
        attempts.append(batch_df)
        raise ConcurrentWrite

    dataset = store.dataset("things", "id")
    schema = "id string, writer string"
    original_append = CommitLog.append
    attempts = []
    stream_df = deliver([("b", "stream")], schema)
    with pytest.raises(StreamingQueryException, match="ConcurrentWrite"):
        run_available_batches(stream_df, dataset, "job", raise_commit_conflict)
    assert len(attempts) == MAX_ATTEMPTS

    monkeypatch.setattr(CommitLog, "append", append_after_concurrent_write)
    run_available_batches(stream_df, dataset, "job", dataset.upsert)
    assert (collect_sorted_rows(dataset.read()), dataset.last_write()) == (
        [("a", "rival"), ("b", "stream")],
        2,
    )


def test_hidden_files_are_ingested_once(spark, store, tmp_path):
    merge_notices_df = create_df(spark, MERGE_NOTICES_SCHEMA, [])
    for name, venue_id in (("_a", "V1"), (".b", "V2")):
        loads.ingest_new_files(
            store,
            VENUES,
            write_files(tmp_path / "in", {f"venues/d/{name}.gz": [{"id": venue_id}]}),
            merge_notices_df,
        )
    assert collect_sorted_rows(store.records(VENUES).read(), "id", "_path") == [
        ("V1", "venues/d/_a.gz"),
        ("V2", "venues/d/.b.gz"),
    ]
    assert [part.kind for part in store.sources(VENUES).state().parts()] == [
        "base",
        "inserts",
    ]


def test_reload_does_not_restore_purged_records(spark, store, tmp_path, deliver):
    root = write_files(
        tmp_path / "in", {"authors/d/a.gz": [{"id": "A1"}, {"id": "A2"}]}
    )
    load_snapshot(spark, root, store.folder, store.version, [AUTHORS])
    loads.delete_merged_records(
        store, AUTHORS, deliver([("authors", "A1")], MERGE_NOTICES_SCHEMA)
    )
    load_snapshot(spark, root, store.folder, store.version, [AUTHORS])
    assert collect_sorted_rows(store.records(AUTHORS).read(), "id") == [("A2",)]


def test_revisions_replace_indexed_tokens(
    spark, store, deliver, stopping_after_writing
):
    schema = "id string, display_name string, abstract string, updated_date string, update_id bigint"
    initial_df = create_df(
        spark, schema, [("W1", "old word", "gone", "9"), ("W2", "word")]
    )
    replace(store, searchable=True).records(WORKS).replace(initial_df)
    merge_notices_df = create_df(spark, MERGE_NOTICES_SCHEMA, [("works", "W5")])
    newer_update = ("c/W1", "Word word", None, "2", 1)
    with stopping_after_writing("works"):
        stream_df = deliver([newer_update, ("W5", "merged", None, "1", 2)], schema)
        loads.upsert_revisions(
            store, WORKS, stream_df, merge_notices_df, beat_snapshot=True
        )
    late_updates = [
        ("W1", "late", None, None, 3),
        newer_update,
        ("W3", None, "new", None, 4),
        ("", "nameless", None, "1", 5),
    ]
    loads.upsert_revisions(
        store,
        WORKS,
        deliver(late_updates, schema),
        merge_notices_df,
        beat_snapshot=True,
    )
    search = Search.of(store, WORKS)
    assert search.index.state.is_indexed
    token_stats_df = compute_token_stats(
        search.index.tokens(), search.hits.dropna(subset="update_id")
    )
    assert collect_sorted_rows(token_stats_df) == [
        ("abstract", "new", 1, 1, 1),
        ("display_name", "word", 2, 1, 3),
    ]


def test_files_modified_in_place_are_reingested_without_duplicate_reads(
    spark, store, tmp_path, monkeypatch
):
    def make_file_spec(name, *ids):
        return {
            f"venues/d/{name}.gz": [
                {"id": venue_id, "display_name": name} for venue_id in ids
            ]
        }

    def run_ingestion():
        read_paths.clear()
        loads.ingest_new_files(
            store,
            VENUES,
            str(tmp_path / "in"),
            create_df(spark, MERGE_NOTICES_SCHEMA, []),
            open_schema=False,
        )
        return sorted(Path(path).stem for path in read_paths), collect_sorted_rows(
            store.records(VENUES).read(), "id", "display_name"
        )

    def track_reads(spark, root, sizes, guarded):
        read_paths.extend(sizes)
        return original_read(spark, root, sizes, guarded)

    original_read = snapshot.read_noting_damage
    read_paths = []
    monkeypatch.setattr(snapshot, "read_noting_damage", track_reads)
    write_files(
        tmp_path / "in",
        make_file_spec("a", "V1", None) | make_file_spec("b", "V1", "V2"),
    )
    # Simulate corrupt files: an empty download and an HTML error page.
    (tmp_path / "in/venues/d/c.gz").write_bytes(b"")
    (tmp_path / "in/venues/d/d.gz").write_text("<html>Not found</html>")
    assert run_ingestion() == (list("abcd"), [("V1", "b"), ("V2", "b")])
    assert collect_sorted_rows(store.unreadable.read(), "path") == [
        ("venues/d/c.gz",),
        ("venues/d/d.gz",),
    ]

    write_files(
        tmp_path / "in",
        make_file_spec("b", "V2") | make_file_spec("c", "V3") | make_file_spec("d"),
    )
    assert run_ingestion() == (list("abcd"), [("V1", "a"), ("V2", "b"), ("V3", "c")])
    assert run_ingestion()[0] == []
