from __future__ import annotations

import gzip

import pytest

from scholarflow.entities import VENUES, WORKS
from scholarflow.sources import mirror, snapshot
from scholarflow.sources.gzip_files import NoBytes
from scholarflow.sources.merge_lists import count_merged_ids, scan_merge_lists
from tests.building import (
    get_physical_plan,
    collect_sorted_rows,
    create_df,
    write_files,
)


def test_only_data_files_are_listed_and_read(spark, tmp_path):
    ignored_paths = [
        "works/top.gz",
        "works/d/deep/a.gz",
        "works/d/a.txt",
        "works/d/b.gz/c.gz",
        "funders/d/a.gz",
    ]
    root = write_files(
        tmp_path / "my [snapshot]",
        {
            "works/updated_date=2020-01-01/50% é+.gz": [
                {"id": 7, "updated_date": "2022", "display_name": 1},
                " ",
                "{",
            ],
            "works/d/empty.gz": [],
            **{path: [{"id": "decoy"}] for path in ignored_paths},
        },
    )
    listing_df = snapshot.filter_data_files(snapshot.list_data_files(spark, root))
    assert collect_sorted_rows(listing_df, "path") == [
        ("works/d/empty.gz",),
        ("works/updated_date=2020-01-01/50% é+.gz",),
    ]
    assert collect_sorted_rows(
        snapshot.build_snapshot_inventory(spark, root).drop("path")
    ) == [
        ("works", False, "7", None, "2022"),
        ("works", True, None, None, None),
    ]
    assert (
        snapshot.scan_snapshot(spark, root, WORKS).schema["record"].dataType
        == WORKS.schema
    )
    assert snapshot.scan_snapshot(spark, root, VENUES).isEmpty()


def test_only_oversized_files_are_repartitioned(spark, tmp_path):
    paths = [
        f"works/d/{number}.gz"
        for number in range(spark.sparkContext.defaultParallelism + 1)
    ]
    root = write_files(tmp_path, {path: ["a", "b", "c"] for path in paths})
    uniform_sizes = dict.fromkeys(paths, 1 << 30)
    assert "Exchange" not in get_physical_plan(
        snapshot.read_listed_files(spark, root, uniform_sizes)
    )

    skewed_df = snapshot.read_listed_files(
        spark, root, {**uniform_sizes, paths[0]: 1 << 50}
    )
    assert get_physical_plan(skewed_df).count("Exchange") == (
        spark.sparkContext.defaultParallelism > 2
    )
    sorted_rows = sorted(skewed_df.collect(), key=lambda row: row.serial)
    assert [row.line for row in sorted_rows] == ["a", "b", "c"] * len(paths)


def test_merge_lists_are_parsed_with_per_file_headers(spark, tmp_path):
    root = write_files(
        tmp_path,
        {
            "merged_ids/works/a.csv.gz": [
                "date,id,merge_into_id",
                "1,W1,W9",
                "",
                "2,c/W1,W8,more",
                "3",
                '4,"W2 ",',
            ],
            "merged_ids/works/b.csv.gz": ['note,"id"', '"one, ""two""",W1', "x,c/"],
            "merged_ids/authors/c.csv.gz": ["ID", "A1"],
            "merged_ids/authors/old/d.csv.gz": ["id", "A2"],
            "merged_ids/concepts/e.csv.gz": ["id", "C1"],
        },
    )
    merges_df = scan_merge_lists(spark, root, columns=["id", "merge_into_id"])
    assert collect_sorted_rows(count_merged_ids(merges_df)) == [
        ("works", "W1", 3, 2),
        ("works", "W2 ", 1, 1),
    ]
    assert collect_sorted_rows(merges_df.dropna(), "id", "merge_into_id") == [
        ("W1", "W9"),
        ("c/W1", "W8"),
    ]


def test_missing_merge_lists_are_treated_as_empty(spark, tmp_path):
    assert scan_merge_lists(spark, str(tmp_path)).isEmpty()


def test_scans_include_hidden_files_and_clean_without_parsing_dropped_fields(
    spark, tmp_path
):
    raw_record = {
        "id": "c/W1",
        "doi": "https://doi.org/10.1/x",
        "title": "t",
        "host_venue": {"id": "c/V1", "issn": "odd"},
    }
    root = write_files(
        tmp_path, {"works/d/_a.gz": [raw_record, "{"], "works/d/.b.gz": [{"id": "W2"}]}
    )
    cleaned_df = snapshot.scan_cleaned(spark, root, WORKS)
    assert collect_sorted_rows(cleaned_df, "id", "doi", "host_venue.id") == [
        ("W1", "10.1/x", "V1"),
        ("W2", None, None),
    ]
    assert "title" not in cleaned_df.columns
    assert snapshot.build_snapshot_inventory(spark, root).count() == 3


def test_executor_file_listing_matches_hadoop_listing(spark, tmp_path, monkeypatch):
    root = write_files(
        tmp_path / "a [b] 100%",
        dict.fromkeys(["works/d/a.gz", "works/_d/.b.gz", "works/d/c.txt"], []),
    )
    (tmp_path / "a [b] 100%/works/d/zero.gz").touch()
    listed_files = collect_sorted_rows(snapshot.list_data_files(spark, root))
    assert [(path, size > 0) for path, size, _ in listed_files] == [
        ("works/_d/.b.gz", True),
        ("works/d/a.gz", True),
        ("works/d/zero.gz", False),
    ]
    monkeypatch.setattr(snapshot, "arrow_reaches", lambda _: False)
    assert collect_sorted_rows(snapshot.list_data_files(spark, root)) == listed_files


def test_fault_tolerant_read_matches_spark_line_splitting(spark, tmp_path):
    root = write_files(tmp_path, {"works/d/a.gz": []})
    gzip_members = [
        b"\xef\xbb\xbfone\r\ntwo\rthree\n\n\x0b\xe2\x80\xa8\xff",
        b" four\n\nlast",
    ]
    (tmp_path / "works/d/a.gz").write_bytes(b"".join(map(gzip.compress, gzip_members)))
    dfs = [
        snapshot.read_noting_damage(spark, root, {"works/d/a.gz": 1}, fault_tolerant)
        for fault_tolerant in (False, True)
    ]
    native_rows, fault_tolerant_rows = (
        df.orderBy("serial").selectExpr("binary(line)", "damage").collect()
        for df in dfs
    )
    assert native_rows == fault_tolerant_rows and len(native_rows) == 7


def test_zero_byte_merge_list_raises(spark, tmp_path):
    root = write_files(tmp_path, {"merged_ids/works/a.gz": []})
    (tmp_path / "merged_ids/works/a.gz").write_bytes(b"")
    with pytest.raises(NoBytes, match="merged_ids/works/a.gz"):
        scan_merge_lists(spark, root)


def test_verify_mirror_reports_all_integrity_errors_without_modifying_files(
    spark, tmp_path
):
    names = ["cut", "checksum", "zero", "_whole", "extra"]
    files = {f"works/d/{name}.gz": ["a", "  ", "", "a"] for name in names}
    root = write_files(
        tmp_path,
        files
        | {"merged_ids/venues/m.gz": ["id"], "venues/d/e.gz": [], "works/top.gz": []},
    )
    # Simulate corruption: a truncated file, a bad checksum and a zero-byte file.
    valid_bytes = (tmp_path / "works/d/cut.gz").read_bytes()
    for name, content in {
        "cut": valid_bytes[:-9],
        "checksum": valid_bytes[:-8] + bytes(4) + valid_bytes[-4:],
        "zero": b"",
    }.items():
        (tmp_path / f"works/d/{name}.gz").write_bytes(content)
    contents_before = {path: path.read_bytes() for path in tmp_path.rglob("*.gz")}

    listed_paths = [
        *(f"works/d/{name}.gz" for name in [*names[:-1], "absent", "absent"]),
        "merged_ids/concepts/m.gz",
    ]
    listing_df = create_df(
        spark,
        "path string",
        [
            (path,)
            for path in [*listed_paths, "merged_ids/venues/m.gz", "venues/d/e.gz"]
        ],
    )
    report_df = mirror.verify_mirror(root, listing_df)
    assert collect_sorted_rows(report_df.drop("damage")) == [
        ("merged_ids/venues/m.gz", "venues", "merge", "intact", 1, True),
        ("venues/d/e.gz", "venues", "data", "intact", 0, True),
        ("works/d/_whole.gz", "works", "data", "intact", 2, False),
        ("works/d/absent.gz", "works", "data", "missing", None, False),
        ("works/d/checksum.gz", "works", "data", "damaged", None, False),
        ("works/d/cut.gz", "works", "data", "damaged", None, False),
        ("works/d/extra.gz", "works", "data", "unlisted", 2, False),
        ("works/d/zero.gz", "works", "data", "zero_bytes", 0, False),
    ]
    reasons = sorted(
        file.reason for file in mirror.get_files_to_fetch(report_df).collect()
    )
    assert reasons == ["damaged", "damaged", "missing", "zero_bytes"]
    assert {
        path: path.read_bytes() for path in tmp_path.rglob("*.gz")
    } == contents_before
