from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import lit, upper

from scholarflow.entities import AUTHORS, CONCEPTS, VENUES, WORKS
from scholarflow.ingest.loader import load_snapshot
from scholarflow.ingest.reconciling import get_file_statuses
from scholarflow.ingest.updates import apply_updates, load_table
from scholarflow.operators.cleaning import clean
from scholarflow.sinks.ledger import Ledger
from scholarflow.sinks.store import Store
from scholarflow.sources import snapshot
from tests.building import collect_sorted_rows, create_df, write_files

# Synthetic files; the second contains deliberately invalid lines.
VENUE_FILES = {
    "venues/d/a.gz": [
        {"id": "c/V1", "display_name": "lesser path"},
        {"id": "V2", "display_name": "only"},
    ],
    "venues/d/b.gz": [
        "",
        {"id": "V1", "display_name": "earlier line"},
        '{"id": "V9"',
        {"id": "c/V1", "display_name": "winner", "works_count": "3"},
        {"id": "V1", "works_count": "many"},
        {"id": "c/V3", "works_count": "many"},
        {"id": "c/"},
    ],
    "venues/d/empty.gz": [],
    "merged_ids/venues/list.gz": ["id", "V3"],
}
EXPECTED_LOADED = [("V1", "winner", 3), ("V2", "only", None)]
EXPECTED_REJECTED = [(3, "malformed"), (5, "bad_type"), (7, "no_id")]


def load(store, root, entities=(VENUES,), **options):
    files_df = load_snapshot(
        store.spark,
        root,
        store.folder,
        store.version,
        entities,
        open_schema=False,
        **options,
    )
    return collect_sorted_rows(files_df, "path")


def read_venue_rows(store):
    return collect_sorted_rows(
        store.records(VENUES).read(), "id", "display_name", "works_count"
    )


def rejects(store):
    return collect_sorted_rows(store.rejects.read(), "line_no", "reason")


def test_load_audits_every_line_is_idempotent_and_reloads_repaired_files(
    store, tmp_path
):
    root = write_files(tmp_path / "snapshot", VENUE_FILES)
    assert len(load(store, root)) == 3
    assert (read_venue_rows(store), rejects(store)) == (
        EXPECTED_LOADED,
        EXPECTED_REJECTED,
    )
    assert collect_sorted_rows(
        store.audit.read().drop("entity", "size", "modified")
    ) == [
        ("venues/d/a.gz", 2, 0, 0, 0, 0, 2, True),
        ("venues/d/b.gz", 6, 1, 1, 1, 1, 2, False),
        ("venues/d/empty.gz", 0, 0, 0, 0, 0, 0, True),
    ]

    assert load(store, root) == [("venues/d/b.gz",)]
    assert (read_venue_rows(store), rejects(store)) == (
        EXPECTED_LOADED,
        EXPECTED_REJECTED,
    )
    assert store.records(VENUES).last_write() == 1
    assert collect_sorted_rows(store.ledger.read(), "path") == [
        ("venues/d/a.gz",),
        ("venues/d/empty.gz",),
    ]

    write_files(
        tmp_path / "snapshot",
        {"venues/d/b.gz": [{"id": "V1", "display_name": "repaired"}, {"id": "V9"}]},
    )
    assert load(store, root) == [("venues/d/b.gz",)]
    assert read_venue_rows(store) == [
        ("V1", "repaired", None),
        ("V2", "only", None),
        ("V9", None, None),
    ]
    assert rejects(store) == []
    assert load(store, root) == []


def test_interruption_before_ledger_update_causes_no_data_loss_or_duplicates(
    store, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    root = write_files(tmp_path / "snapshot", VENUE_FILES)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Ledger, "mark_finished", interrupt)
        load(store, root, bytes_per_commit=1)
    assert read_venue_rows(store) == [("V1", "lesser path", None), ("V2", "only", None)]
    assert store.ledger.read().isEmpty()

    assert len(load(store, root)) == 3
    assert (read_venue_rows(store), rejects(store)) == (
        EXPECTED_LOADED,
        EXPECTED_REJECTED,
    )


def test_cache_loss_does_not_change_results(spark, store, tmp_path, monkeypatch):
    """Simulate losing all executors, which forces every step to reread and renumber the lines."""
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df, _: df)
    monkeypatch.setattr(snapshot, "MIN_BYTES_TO_SPREAD", 0)
    load(store, write_files(tmp_path / "snapshot", VENUE_FILES))
    assert (read_venue_rows(store), rejects(store)) == (
        EXPECTED_LOADED,
        EXPECTED_REJECTED,
    )


def test_deduplication_prefers_greatest_path_and_versions_are_isolated(
    spark, store, tmp_path
):
    root = write_files(
        tmp_path / "snapshot", {"venues/d/z.gz": [{"id": "V1", "display_name": "z"}]}
    )
    load(store, root)
    write_files(
        tmp_path / "snapshot", {"venues/d/a.gz": [{"id": "V1", "display_name": "a"}]}
    )
    load(store, root)

    def clean_and_uppercase(df, entity):
        return clean(df, entity).withColumn("display_name", upper("display_name"))

    v2_store = Store(spark, store.folder, "v2")
    assert (
        len(load(v2_store, root, cleaner=clean_and_uppercase, bytes_per_commit=1)) == 2
    )
    assert (read_venue_rows(store), read_venue_rows(v2_store)) == (
        [("V1", "z", None)],
        [("V1", "Z", None)],
    )


def test_each_entity_gets_its_own_typed_dataset_even_without_files(store, tmp_path):
    files = {
        "works/d/a.gz": [
            {
                "id": 0,
                "publication_year": "2020",
                "abstract_inverted_index": {"b": [0], "a": [0]},
            }
        ],
        "concepts/d/a.gz": [{"id": "C1", "ancestors": [{"id": "c/C0", "level": "0"}]}],
        "merged_ids/concepts/list.gz": ["id", "C1"],
    }
    load(store, write_files(tmp_path / "snapshot", files), [WORKS, CONCEPTS, AUTHORS])
    assert collect_sorted_rows(
        store.records(WORKS).read(), "id", "publication_year", "abstract"
    ) == [("0", 2020, "b a")]
    assert collect_sorted_rows(
        store.records(CONCEPTS).read(), "id", "ancestors.level"
    ) == [("C1", [0])]
    assert store.records(AUTHORS).read().select("last_known_institution.id").isEmpty()


def test_updates_are_cast_to_dataset_schema_and_survive_reload(spark, store, tmp_path):
    lines = [
        {"id": key, "publication_date": "2020-01-01", "ids": {"mag": 1}}
        for key in ("W1", "W2", None)
    ]
    root = write_files(tmp_path / "snapshot", {"works/d/a.gz": lines})
    load(store, root, [WORKS])
    schema = "id string, update_id bigint, updated_date string, publication_date string, ids struct<mag string>"
    updates_df = create_df(
        spark,
        schema,
        [
            ("W1", 1, "", "2021-01-01", {"mag": "2"}),
            ("W2", 2, "", "soon", {"mag": "n/a"}),
        ],
    )
    apply_updates(store, WORKS, updates_df)
    assert load(store, root, [WORKS]) == [("works/d/a.gz",)]
    assert collect_sorted_rows(
        store.records(WORKS).read(), "id", "publication_date", "ids.mag"
    ) == [
        ("W1", date(2021, 1, 1), 2),
        ("W2", date(2020, 1, 1), 1),
    ]
    assert collect_sorted_rows(
        store.rejected_updates(WORKS).read(), "update_id", "reason"
    ) == [(2, "bad_type")]


def test_load_table_rejects_records_with_invalid_types(spark, store):
    raw_df = create_df(
        spark,
        "id string, ids struct<mag string>",
        [("c/A1", {"mag": "7"}), ("c/A2", {"mag": "n/a"})],
    )
    for _ in range(2):
        load_table(store, AUTHORS, raw_df)
    assert collect_sorted_rows(store.records(AUTHORS).read(), "id", "ids.mag") == [
        ("A1", 7)
    ]
    assert collect_sorted_rows(
        store.rejected_records(AUTHORS).read(), "id", "reason"
    ) == [("A2", "bad_type")]


def test_updates_replace_whole_records_and_are_idempotent(spark, store):
    schema = "id string, updated_date string, display_name string, update_id bigint"
    works = store.records(WORKS)
    works.replace(
        create_df(
            spark, schema, [("W1", "2030", "stored"), ("W2", "2030", "kept")]
        ).drop("update_id")
    )
    update_rows = [
        ("c/W1", "2022", None, 1),
        ("W1", None, "older", 2),
        ("W3", "", "new", 3),
        ("", "", "", 4),
    ]
    updates_df = create_df(spark, schema, update_rows * 2)

    apply_updates(store, WORKS, updates_df, keep_newer=True)
    assert collect_sorted_rows(works.read(), "id", "display_name") == [
        ("W1", "stored"),
        ("W2", "kept"),
        ("W3", "new"),
    ]
    for _ in range(2):
        apply_updates(store, WORKS, updates_df)
    assert collect_sorted_rows(works.read(), "id", "display_name") == [
        ("W1", None),
        ("W2", "kept"),
        ("W3", "new"),
    ]
    assert collect_sorted_rows(
        store.rejected_updates(WORKS).read(), "update_id", "reason"
    ) == [(4, "no_id")]


def test_hidden_files_are_loaded(store, tmp_path):
    files = {
        "venues/d/_b.gz": [
            {"id": "V1", "display_name": "underscore"},
            "broken",
            {"id": "V3"},
        ],
        "venues/d/.c.gz": [{"id": "V2", "display_name": "dot"}, {"id": "V1"}],
        "venues/_d/_x=1.gz": [{"id": "V4"}],
        "venues/.d/a.gz": [{"id": "V5"}],
        "merged_ids/venues/_m.gz": ["id", "V3"],
    }
    assert len(load(store, write_files(tmp_path / "my [snapshot] 100%", files))) == 4
    assert read_venue_rows(store) == [
        ("V1", "underscore", None),
        ("V2", "dot", None),
        ("V4", None, None),
        ("V5", None, None),
    ]
    assert rejects(store) == [(2, "malformed")]
    assert collect_sorted_rows(store.ledger.read(), "path") == [
        ("venues/.d/a.gz",),
        ("venues/_d/_x=1.gz",),
        ("venues/d/.c.gz",),
    ]


def test_corrupt_and_missing_files_are_reported_without_blocking_others(
    spark, store, tmp_path, set_conf
):
    set_conf({"spark.sql.files.ignoreCorruptFiles": "true"})
    files = {
        "venues/d/a.gz": [{"id": "V1"}],
        "venues/d/b.gz": ["broken", *({"id": f"V{n}"} for n in range(9000))],
    }
    root = write_files(tmp_path / "snapshot", files)
    corrupt_file = tmp_path / "snapshot/venues/d/b.gz"
    # Truncate the file to simulate corruption.
    corrupt_file.write_bytes(
        corrupt_file.read_bytes()[: corrupt_file.stat().st_size // 2]
    )
    load(store, root)
    assert (read_venue_rows(store), rejects(store)) == ([("V1", None, None)], [])
    assert collect_sorted_rows(store.ledger.read(), "path") == [("venues/d/a.gz",)]
    assert [
        (row.path, row.reason[:8]) for row in store.unreadable.read().collect()
    ] == [("venues/d/b.gz", "EOFError")]

    write_files(tmp_path / "snapshot", {"venues/d/b.gz": files["venues/d/b.gz"]})
    listing_df = snapshot.list_data_files(spark, root)
    listing_df = listing_df.union(
        listing_df.limit(1).withColumn("path", lit("venues/d/absent.gz"))
    )
    assert load(store, root, listing=listing_df) == [
        ("venues/d/absent.gz",),
        ("venues/d/b.gz",),
    ]
    assert (len(read_venue_rows(store)), rejects(store)) == (9000, [(1, "malformed")])
    assert collect_sorted_rows(store.unreadable.read(), "path") == [
        ("venues/d/absent.gz",)
    ]
    assert collect_sorted_rows(store.ledger.read(), "path") == [("venues/d/a.gz",)]


def test_incremental_load_of_changed_snapshot_matches_full_load(spark, store, tmp_path):
    def make_venue_file(name, *ids):
        return {
            f"venues/d/{name}.gz": [{"id": key, "display_name": name} for key in ids]
        }

    root = write_files(
        tmp_path / "in",
        make_venue_file("a", "V1", "V2")
        | make_venue_file("b", "V1", "V3", "V4")
        | make_venue_file("c", "V5"),
    )
    load(store, root)
    write_files(
        tmp_path / "in",
        make_venue_file("b", "V4") | {"merged_ids/venues/m.gz": ["id", "V2"]},
    )
    assert load(store, root) == [("venues/d/a.gz",), ("venues/d/b.gz",)]
    assert read_venue_rows(store) == [
        ("V1", "a", None),
        ("V4", "b", None),
        ("V5", "c", None),
    ]

    partial_listing_df = snapshot.list_data_files(spark, root).filter(
        "path != 'venues/d/c.gz'"
    )
    assert load(store, root, listing=partial_listing_df, remove_missing=True) == []
    assert read_venue_rows(store) == [("V1", "a", None), ("V4", "b", None)]
    assert load(store, root) == [("venues/d/c.gz",)]
    assert len(read_venue_rows(store)) == 3


def test_zero_byte_files_are_reported_and_loaded_records_survive_source_corruption(
    store, tmp_path
):
    files = {f"venues/d/{name}.gz": [{"id": f"V{name}"}] for name in ("a", "b", "_c")}
    root = write_files(tmp_path / "in", files)
    # Simulate failed downloads: zero-byte files first, then a truncated one.
    (tmp_path / "in/venues/d/_c.gz").write_bytes(b"")
    load(store, root)
    assert collect_sorted_rows(
        store.audit.read().filter("NOT finished"), "path", "size", "n_records"
    ) == [("venues/d/_c.gz", 0, 0)]

    (tmp_path / "in/venues/d/a.gz").write_bytes(b"")
    load(store, root)
    (tmp_path / "in/venues/d/b.gz").write_bytes(b"\x1f\x8b")
    load(store, root)
    assert collect_sorted_rows(
        get_file_statuses(store, [VENUES]), "status", "n_stored"
    ) == [("unreadable", n) for n in (0, 1, 1)]
    assert sorted(row.reason[:7] for row in store.unreadable.read().collect()) == [
        "EOFErro",
        "NoBytes",
        "NoBytes",
    ]

    load(store, write_files(tmp_path / "in", files))
    assert (
        collect_sorted_rows(get_file_statuses(store, [VENUES]), "status", "n_stored")
        == [("finished", 1)] * 3
    )
