from __future__ import annotations

import json
import re

import pytest

from scholarflow.cli import main
from scholarflow.entities import WORKS
from scholarflow.sinks.exports import read_export
from scholarflow.sinks.store import Store
from tests.building import collect_sorted_rows, write_files


def test_end_to_end_snapshot_load_search_and_export(spark, tmp_path, capsys):
    def run_cli(*args):
        main([*args, "--store", str(tmp_path / "store"), "--version", "v1"])
        return re.sub(" *[|] *", "|", capsys.readouterr().out)

    first_work = {
        "id": "c/W1",
        "display_name": "Wave optics",
        "doi": "r/10.1",
        "language": "en",
        "cited_by_count": 3,
    }
    snapshot_dir = write_files(tmp_path / "in", {"works/d/a.gz": [first_work]})
    source_args = [
        "--snapshot",
        snapshot_dir,
        "--entities",
        "works",
        "--doi-resolver",
        "r/",
    ]
    assert "|works|1|1|1|0|0|0|0|1|" in run_cli(
        "load", *source_args, "--commit-mb", "1"
    )

    write_files(
        tmp_path / "in",
        {"works/d/b.gz": [{"id": "c/W2", "abstract_inverted_index": {"Optics": [0]}}]},
    )
    assert "|works|new|1|" in run_cli("status", *source_args)
    run_cli("follow", *source_args, "--declared-only")
    assert "audit_v1/00000001-base" in run_cli(
        "compact", "--entities", "works", "--grace-hours", "0"
    )
    assert re.findall(r"\|(W\d)\|", run_cli("search", "optics")) == ["W2", "W1"]
    assert re.findall(
        r"\|(W\d)\|",
        run_cli(
            "find", "works", "--any-word", "optics", "--page", "2", "--page-size", "1"
        ),
    ) == ["W2"]
    filter_args = [
        "--term",
        "doi",
        "10.1",
        "10.2",
        "--at-least",
        "cited_by_count",
        "3",
        "--below",
        "cited_by_count",
        "10",
    ]
    assert re.findall(r"\|(W\d)\|", run_cli("find", "works", *filter_args)) == ["W1"]
    find_args = ["find", "works", "--sort", "id:desc", "--page-size", "1"]
    assert re.findall(
        r"\|(W\d)\|", run_cli(*find_args, "--after", run_cli(*find_args).split()[-1])
    ) == ["W1"]
    search_args = ["search", "optics", "--top", "1"]
    assert re.findall(
        r"\|(W\d)\|", run_cli(*search_args, *run_cli(*search_args).split()[-4:])
    ) == ["W1"]
    facet_output = run_cli(
        "find",
        "works",
        "--phrase",
        "wave optics",
        "--prefix",
        "opt",
        "--count-by",
        "language",
    )
    assert "|language|en|1|1.0|" in facet_output
    run_cli("related", "W1", "--out", str(tmp_path / "related"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "related")), "relation"
    ) == [("same_doi",), ("self",)]

    run_cli("report", "frequent_tokens", "--out", str(tmp_path / "report"))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "report"))) == [
        ("optics", 1, 1)
    ]

    export_dir = run_cli(
        "export", "--entities", "works", "--out", str(tmp_path / "export")
    ).strip()
    assert [
        json.loads(text)
        for _, text in collect_sorted_rows(
            read_export(spark, export_dir), "doc_id", "document"
        )
    ] == [
        {**first_work, "_index": "works_v1", "_id": "W1", "id": "W1", "doi": "10.1"},
        {"_index": "works_v1", "_id": "W2", "id": "W2", "abstract": "Optics"},
    ]

    works_table = Store(spark, str(tmp_path / "store"), "v1").records(WORKS)
    works_table.delete(works_table.read())
    assert (
        run_cli("states", "--entities", "works")
        .splitlines()[-1]
        .startswith("works_v1\t3\tdeletes\t")
    )
    run_cli("restore", "works", "--state", "2")
    assert re.findall(r"\|(W\d)\|", run_cli("search", "optics")) == ["W2", "W1"]


def test_follow_exits_with_error_on_unreadable_file(spark, tmp_path, capsys):
    snapshot_dir = write_files(tmp_path / "in", {"venues/d/a.gz": [{"id": "V1"}]})
    # Simulate a corrupt file: an HTML error page saved under a data file's name.
    (tmp_path / "in/venues/d/b.gz").write_text("<html>Not found</html>")
    store_args = ["--store", str(tmp_path / "store"), "--version", "v1"]
    with pytest.raises(SystemExit, match="1 files could not be read"):
        main(
            ["follow", "--snapshot", snapshot_dir, "--entities", "venues", *store_args]
        )
    assert "venues/d/b.gz" in capsys.readouterr().out


def test_verify_lists_files_to_refetch(spark, tmp_path):
    snapshot_dir = write_files(tmp_path / "in", {"venues/d/a.gz": [{"id": "V1"}]})
    (tmp_path / "listing.txt").write_text("venues/d/a.gz\nvenues/d/b.gz\n")
    with pytest.raises(SystemExit, match="1 files are not intact"):
        main(
            [
                "verify",
                "--snapshot",
                snapshot_dir,
                "--listing",
                f"{tmp_path}/listing.txt",
                "--out",
                f"{tmp_path}/fetch",
            ]
        )
    assert collect_sorted_rows(spark.read.csv(f"{tmp_path}/fetch", header=True)) == [
        ("venues/d/b.gz", "missing", None)
    ]


def test_run_writes_builtin_job_output(spark, sample_dir, tmp_path):
    main(
        [
            "run",
            "citing_works",
            "--tables",
            sample_dir,
            "--out",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "id",
        "doi",
        "publication_year",
        "abstract",
    ]
