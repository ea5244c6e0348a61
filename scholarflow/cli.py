"""Load, export, search and analyse snapshots of a scholarly catalogue."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from scholarflow.entities import ENTITY_BY_NAME, WORKS, Entity
from scholarflow.functions.identifiers import DOI_RESOLVER
from scholarflow.ingest.lines import LINEAGE
from scholarflow.ingest.loader import load_into, load_searchable
from scholarflow.ingest.reconciling import get_effective_ledger
from scholarflow.operators.ranking import top_per_group
from scholarflow.plans import (
    cleaning,
    indicators,
    loading,
    models,
    networks,
    quality,
    raw_records,
    search,
    stores,
)
from scholarflow.reports import REPORTS, run_report
from scholarflow.scratch import materialize
from scholarflow.search.cursors import Cursor, SortKey
from scholarflow.search.indexing import folded_column
from scholarflow.search.related import find_related_records
from scholarflow.search.stored import MOST_CITED_ORDER, Search
from scholarflow.session import build_session
from scholarflow.sinks.exports import export_changes, export_documents
from scholarflow.sinks.ledger import plan_load
from scholarflow.sinks.manifests import BASE, CHANGES, INSERTS
from scholarflow.sinks.retention import GRACE
from scholarflow.sinks.store import Store
from scholarflow.sources import mirror
from scholarflow.sources.merge_lists import scan_merge_lists
from scholarflow.sources.snapshot import list_data_files
from scholarflow.streaming.loads import ingest_new_files

_RANGE_OPERATORS = ("at_least", "above", "at_most", "below")


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(build_session(), options)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the ``plans`` package, by name."""
    return {
        name: job
        for module in (
            loading,
            raw_records,
            cleaning,
            search,
            stores,
            quality,
            indicators,
            networks,
            models,
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a snapshot, or resume a load, and show what became of its records."""
    store = _open_store(spark, options)
    (load_searchable if options.index else load_into)(
        store,
        options.snapshot,
        _get_entities(options),
        open_schema=options.open_schema,
        bytes_per_commit=_get_commit_bytes(options),
        remove_missing=options.remove_missing,
    )
    audit = store.audit.read().filter(col("size").isNotNull())
    totals = [
        F.sum(name).alias(name) for name in audit.columns if name.startswith("n_")
    ]
    files = [count("*").alias("files"), count_if("finished").alias("finished")]
    audit.groupBy("entity").agg(*files, *totals).orderBy("entity").show()
    _fail_if_unreadable(store)


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the snapshot files that have arrived or changed since the last run."""
    store = replace(_open_store(spark, options), searchable=options.index)
    for entity in _get_entities(options):
        merged_ids = scan_merge_lists(spark, options.snapshot, [entity])
        settings = {
            "open_schema": options.open_schema,
            "bytes_per_batch": _get_commit_bytes(options),
        }
        ingest_new_files(store, entity, options.snapshot, merged_ids, **settings)
    if options.index:
        _index(spark, options)
    _fail_if_unreadable(store)


def _fail_if_unreadable(store: Store) -> None:
    if store.unreadable.exists() and (n_unreadable := store.unreadable.read().count()):
        store.unreadable.read().orderBy("path").show(truncate=False)
        raise SystemExit(
            f"{n_unreadable} files could not be read; restore them and load again"
        )


def _index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Index records that were loaded with --no-index. From then on, every write keeps the index current."""
    for entity in _get_entities(options):
        _open_store(spark, options).records(entity).build_index()


def _verify(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check a downloaded snapshot against the source's listing, and write the list of files to fetch again."""
    entities = [ENTITY_BY_NAME[name] for name in dict.fromkeys(options.entities)]
    report = mirror.verify_mirror(
        options.snapshot, spark.read.text(options.listing).toDF("path"), entities
    )
    mirror.get_files_to_fetch(report).write.csv(options.out, header=True)
    summary = report.groupBy("entity", "status").agg(
        count("*").alias("files"), F.sum("n_lines").alias("lines")
    )
    summary.orderBy("entity", "status").show(100)
    if n_faulty := report.filter(col("status") != mirror.INTACT).count():
        raise SystemExit(
            f"{n_faulty} files are not intact; those to fetch again are listed in {options.out}"
        )


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show how many snapshot files are new, changed, finished or deleted."""
    entities = _get_entities(options)
    ledger = get_effective_ledger(_open_store(spark, options), entities)
    plan = plan_load(
        list_data_files(spark, options.snapshot, entities),
        ledger,
        options.version,
        entities,
    )
    summary = plan.groupBy("entity", "status").agg(
        count("*").alias("files"), F.sum("size").alias("bytes")
    )
    summary.orderBy("entity", "status").show()


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write loaded records, or only what changed since a state, as JSON documents for bulk indexing."""
    for entity in _get_entities(options):
        dataset = _open_store(spark, options).records(entity)
        hidden = [*LINEAGE, *map(folded_column, entity.folded_keywords)]
        if options.since is None:
            print(
                export_documents(
                    dataset.read().drop(*hidden), options.out, dataset.name
                )
            )
        else:
            print(export_changes(dataset, options.out, options.since, hidden))


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fold old changes in, expire all but the newest states, and list the files that can now be deleted."""
    grace = timedelta(hours=options.grace_hours)
    cleanup = _open_store(spark, options).maintain(
        options.keep, grace, _get_entities(options), options.sort
    )
    for label, paths in (("removed", cleanup.removed), ("unused", cleanup.left)):
        for path in paths:
            print(f"{label}\t{path}")


def _states(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the states of the loaded datasets that can still be read, with the kind and size of their writes."""
    for dataset in map(_open_store(spark, options).records, _get_entities(options)):
        for number in dataset.kept_states():
            parts = dataset.state(number).new_parts(BASE, INSERTS, *CHANGES)
            kinds = ",".join(sorted({part.kind for part in parts})) or "-"
            print(
                f"{dataset.name}\t{number}\t{kinds}\t{sum(part.n_bytes for part in parts)}"
            )


def _restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Undo all writes to an entity's records after a state that is still kept. Searches follow at once."""
    _open_store(spark, options).records(ENTITY_BY_NAME[options.entity]).restore(
        options.state
    )


def _search(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the loaded works that are most relevant to some words."""
    works = Search.of(_open_store(spark, options), WORKS, options.state)
    page = works.ranked_after(options.query, options.after, options.top)
    _show_page(page, options.top, f"--state {works.index.state.number} --after")


def _show_page(page: DataFrame, size: int, continuation: str = "--after") -> None:
    page = materialize(page).orderBy("position")
    page.drop("sort_values").show(size, truncate=80)
    for last in page.offset(size - 1).collect():
        print(f"next page: {continuation} {Cursor.after(last)}")


def _find(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show one page of the loaded records that meet all given conditions, by default most cited first."""
    found = Search.of(
        _open_store(spark, options), ENTITY_BY_NAME[options.entity], options.state
    )
    for path, *terms in options.term:
        found = found.term(path, *terms)
    for bound in _RANGE_OPERATORS:
        for path, value in getattr(options, bound):
            found = found.range(path, **{bound: value})
    if options.name is not None:
        found = found.name(options.name)
    for query, require_all in ((options.any_word, False), (options.all_words, True)):
        if query is not None:
            found = found.text(query, require_all=require_all)
    if options.phrase is not None:
        found = found.phrase(options.phrase)
    if options.prefix is not None:
        found = found.prefix(options.prefix)

    size = options.page_size
    order = options.sort or MOST_CITED_ORDER
    if options.count_by:
        commonest = top_per_group(
            found.facets(*options.count_by), ["facet"], [desc("n_hits"), "value"], size
        )
        commonest.orderBy("facet", "rank").show(
            size * len(options.count_by), truncate=80
        )
    elif options.page:
        found.page(options.page, size, order=order).orderBy("position").show(
            size, truncate=80
        )
    else:
        _show_page(found.page_after(options.after, size, order=order), size)


def _related(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the works that are related to some works by DOI, venue and year, author or citation."""
    works = Search.of(_open_store(spark, options), WORKS, options.state)
    find_related_records(works, works.ids(*options.ids).hits).write.parquet(options.out)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Analyse the loaded datasets and write the result as Parquet."""
    store = _open_store(spark, options)
    run_report(
        options.report, lambda entity: store.records(entity).read()
    ).write.parquet(options.out)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made job over a folder of raw Parquet tables and write its result as Parquet."""
    job = discover_jobs()[options.job]
    settings = (
        {"doi_resolver": options.doi_resolver}
        if "doi_resolver" in inspect.signature(job).parameters
        else {}
    )
    job(spark, options.tables, **settings).write.parquet(options.out)


def _get_commit_bytes(options: argparse.Namespace) -> int | None:
    return options.commit_mb and options.commit_mb << 20


def _open_store(spark: SparkSession, options: argparse.Namespace) -> Store:
    return Store(spark, options.store, options.version)


def _get_entities(options: argparse.Namespace) -> list[Entity]:
    names = dict.fromkeys(options.entities)
    return [
        ENTITY_BY_NAME[name].for_source(options.doi_resolver, options.own_id_field)
        for name in names
    ]


def _build_parser() -> argparse.ArgumentParser:
    store = argparse.ArgumentParser(add_help=False)
    store.add_argument(
        "--store", required=True, help="the folder that holds the loaded datasets"
    )
    store.add_argument(
        "--version", required=True, help="the snapshot's version, such as 2022_10_31"
    )
    entities = argparse.ArgumentParser(add_help=False, parents=[store])
    entities.add_argument(
        "--entities", nargs="+", choices=ENTITY_BY_NAME, default=list(ENTITY_BY_NAME)
    )
    entities.add_argument(
        "--doi-resolver", default=DOI_RESOLVER, help="the prefix to remove from DOIs"
    )
    entities.add_argument(
        "--own-id-field",
        default="catalog",
        help="the member of ids that repeats a record's id",
    )
    snapshot = argparse.ArgumentParser(add_help=False, parents=[entities])
    snapshot.add_argument(
        "--snapshot", required=True, help="the snapshot's root folder"
    )

    parser = argparse.ArgumentParser(prog="scholarflow", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__.lstrip("_"), parents=parents, help=command.__doc__
        )
        own.set_defaults(command=command)
        return own

    loading_options = argparse.ArgumentParser(add_help=False, parents=[snapshot])
    option = loading_options.add_argument
    option(
        "--declared-only",
        dest="open_schema",
        action="store_false",
        help="skip undeclared fields",
    )
    option(
        "--no-index",
        dest="index",
        action="store_false",
        help="do not start a search index",
    )
    option(
        "--commit-mb",
        type=int,
        help="compressed MiB between two records of progress; by default 128 per core",
    )
    add(_load, loading_options).add_argument(
        "--remove-missing",
        action="store_true",
        help="remove the records of files that the snapshot no longer has",
    )
    add(_follow, loading_options)
    add(_index, entities)
    add(_status, snapshot)
    option = add(_verify).add_argument
    option("--snapshot", required=True, help="the snapshot's root folder")
    option(
        "--listing",
        required=True,
        help="a text file with the source's paths, relative to that folder",
    )
    option(
        "--entities", nargs="+", choices=ENTITY_BY_NAME, default=list(ENTITY_BY_NAME)
    )
    option("--out", required=True, help="a folder that does not exist yet")
    option = add(_export, entities).add_argument
    option("--out", required=True, help="gets one folder per index")
    option(
        "--since",
        type=int,
        help="export only the changes after this state; 0 is the empty table",
    )
    option = add(_compact, entities).add_argument
    option(
        "--keep",
        type=int,
        default=1,
        help="how many of the newest states stay readable",
    )
    option(
        "--grace-hours",
        type=float,
        default=GRACE / timedelta(hours=1),
        help="how long a reader may be at work",
    )
    option(
        "--sort",
        action="store_true",
        help="also sort loaded files into ranges of ids, and merge the index",
    )
    add(_states, entities)
    option = add(_restore, store).add_argument
    option("entity", choices=ENTITY_BY_NAME)
    option(
        "--state", type=int, required=True, help="the number of the last write to keep"
    )
    reading = argparse.ArgumentParser(add_help=False, parents=[store])
    reading.add_argument(
        "--state", type=int, help="read the records as they were after this write"
    )
    option = add(_related, reading).add_argument
    option("ids", nargs="+")
    option("--out", required=True, help="a folder that does not exist yet")
    searching = add(_search, reading)
    searching.add_argument("query")
    searching.add_argument("--top", type=int, default=20)
    searching.add_argument(
        "--after", type=Cursor.parse, help="the cursor that the page before printed"
    )
    finding = add(_find, reading)
    option = finding.add_argument
    option("entity", choices=ENTITY_BY_NAME)
    option(
        "--term",
        nargs="+",
        action="append",
        default=[],
        metavar=("FIELD", "VALUE"),
        help="is one of these",
    )
    for bound in _RANGE_OPERATORS:
        option(
            f"--{bound.replace('_', '-')}",
            nargs=2,
            action="append",
            default=[],
            metavar=("FIELD", "VALUE"),
        )
    option("--name", help="the display name, regardless of case and accents")
    option("--any-word", help="words of which the texts hold at least one")
    option("--all-words", help="words that the texts all hold")
    option("--phrase", help="words that one text holds in a row")
    option("--prefix", help="the start of a word in the texts")
    option(
        "--count-by",
        nargs="+",
        metavar="FIELD",
        help="show the commonest values among the hits instead",
    )
    option(
        "--sort",
        nargs="+",
        type=SortKey.parse,
        metavar="FIELD[:desc]",
        help="ties go by id",
    )
    start = finding.add_mutually_exclusive_group()
    start.add_argument("--page", type=int, help="the number of a page, from 1")
    start.add_argument(
        "--after", type=Cursor.parse, help="the cursor that the page before printed"
    )
    option("--page-size", type=int, default=20)
    reporting = add(_report, store)
    reporting.add_argument(
        "report", choices=sorted(REPORTS), metavar="report", help="one of: %(choices)s"
    )
    reporting.add_argument(
        "--out", required=True, help="a folder that does not exist yet"
    )
    running = add(_run)
    running.add_argument(
        "job",
        choices=sorted(discover_jobs()),
        metavar="job",
        help="one of: %(choices)s",
    )
    running.add_argument(
        "--tables",
        required=True,
        help="a folder with works.parquet, merged_ids.parquet, ...",
    )
    running.add_argument(
        "--out", required=True, help="a folder that does not exist yet"
    )
    running.add_argument(
        "--doi-resolver", default=DOI_RESOLVER, help="the prefix to remove from DOIs"
    )
    return parser
