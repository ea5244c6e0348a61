"""Write web pages as WARC archives, and read archives of any size in parallel without an index.

A task that starts mid-file cannot distinguish a real record from one embedded in a page's payload. Each task therefore
emits every candidate record offset together with the offset of its successor. The real records are exactly those on
the successor chain that begins at the start of the file. The chain is resolved by pointer jumping, first within each
split and then across splits, in a number of steps that is logarithmic in the file size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    length,
    lit,
    map_from_entries,
    regexp_extract,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)

from scholarflow import filesystem
from scholarflow.llm import corpus, warc_format
from scholarflow.llm.batches import limit_batch_size
from scholarflow.operators.joins import join_skewed, get_shuffle_partitions
from scholarflow.scratch import IntermediateTables, job_steps
from scholarflow.tasks import Columns, rows_to_columns, map_batches, new_file, open_file

_PAGE_URN_PREFIX = "urn:x-page:"
_BYTES_PER_BATCH = 4 << 20
_RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, target_uri string, refers_to string,"
    " payload_bytes long, payload_digest string, payload binary"
)


class CorruptArchiveError(ValueError):
    """Raised when the record chain does not reach the end of a file."""


def write_archives(
    pages: DataFrame,
    directory: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per ``(page_id, url, html)`` row to a new directory, and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the highest ``page_id`` gets a response record and the
    others get revisit records. A null html is an empty payload, and neither html nor url is truncated. A null or empty
    url defaults to the page's URN, and characters that are invalid in a URI are percent-encoded. Empty input writes no
    files. Null ids, duplicate rows and extra columns are handled as in :mod:`scholarflow.llm.corpus`.
    """
    spark = pages.sparkSession
    directory = filesystem.qualify_path(spark, directory)
    if filesystem.exists(spark, f"{filesystem.escape_glob(directory)}/*"):
        raise FileExistsError(f"{directory} is not empty")
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in limit_batch_size(batches, "payload")
        )
        for file_index, first_row in zip(count(), rows):
            file_name = f"part-{TaskContext.get().partitionId():06d}-{file_index:03d}.warc{'.gz' * compress}"
            bytes_written = n_records = 0
            with new_file(f"{directory}/{file_name}") as stream:
                for page in chain([first_row], rows):
                    bytes_written += stream.write(
                        warc_format.encode_record(
                            *_build_record(page, warc_date), compress
                        )
                    )
                    n_records += 1
                    if bytes_written >= file_bytes:
                        break
            yield {"n_records": [n_records]}

    payload = (
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload")
    )
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    # SHA-1 collisions can be crafted, so deduplicate on SHA-256 rather than the digest stored in the archive.
    pages = corpus.deduplicate_by_key(pages, "page_id", "payload").withColumn(
        "content", unhex(sha2("payload", 256))
    )
    by_hash = pages.filter(length("payload") >= min_revisit_bytes).groupBy("content")
    originals = by_hash.agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    with job_steps(spark, "warc") as steps:
        with_originals = join_skewed(pages, steps.store(originals), "content", "left")
        sorted_pages = with_originals.select(
            "page_id", "url", "payload", "original"
        ).sortWithinPartitions("page_id")
        return (
            map_batches(sorted_pages, write_partition, "n_records long")
            .agg(F.sum("n_records"))
            .first()[0]
            or 0
        )


def read_archives(
    spark: SparkSession, directory: str, split_bytes: int = 4 << 20
) -> DataFrame:
    """Read all records from the ``*.warc`` and ``*.warc.gz`` (one gzip member per record) files in a directory.

    Returns ``(path, offset, record_type, record_id, target_uri, refers_to, payload_bytes, payload_digest, payload)``.
    A revisit record has no payload; its size and digest come from its headers. Records embedded in a payload are
    not returned. An empty file or directory yields no records.

    Raises:
        CorruptArchiveError: If a file is truncated or contains anything other than records.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    with job_steps(spark, "warc") as steps:
        files = steps.store(
            reader.load(filesystem.escape_glob(directory))
            .select("path", "length")
            .filter("length > 0")
        )
        n_splits = ceil(col("length") / split_bytes)
        max_splits, total_splits = (
            value or 1 for value in files.agg(F.max(n_splits), F.sum(n_splits)).first()
        )
        n_tasks = max(get_shuffle_partitions(files), total_splits * split_bytes >> 27)
        splits = files.withColumn(
            "start", explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
        )
        splits = splits.withColumn("stop", least(col("start") + split_bytes, "length"))
        schema = "path string, start long, offset long, successor long, exit long"
        candidates = steps.store(
            map_batches(
                splits.repartitionByRange(n_tasks, "path", "start"),
                _scan_splits,
                schema,
            )
        )

        reachable = _find_reachable_offsets(candidates, files, max_splits, steps)
        if corrupt_file := files.join(
            reachable.toDF("path", "length"), ["path", "length"], "left_anti"
        ).first():
            raise CorruptArchiveError(f"{corrupt_file.path} is cut off or damaged")
        with_entry_flag = candidates.join(
            reachable.withColumn("entry", lit(True)), ["path", "offset"], "left"
        )
        chains = with_entry_flag.groupBy("path", "start").agg(
            F.min(when(col("entry"), col("offset"))).alias("entry"),
            map_from_entries(collect_list(struct("offset", "successor"))).alias(
                "successors"
            ),
        )
        chains = steps.result(chains.filter(col("entry").isNotNull()))
    return map_batches(
        chains.repartitionByRange(n_tasks, "path", "start"),
        _read_chains,
        _RECORD_SCHEMA,
    )


def page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by :func:`write_archives`. Any other id returns null."""
    return regexp_extract(record_id, f"^<{_PAGE_URN_PREFIX}(-?[0-9]+)>$", 1).try_cast(
        "long"
    )


def _build_record(page: dict, warc_date: str) -> tuple[dict[str, str], bytes]:
    urn = f"{_PAGE_URN_PREFIX}{page['page_id']}"
    payload = page["payload"]
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or urn, safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if page["original"] in (None, page["page_id"]):
        return headers, http_header + payload
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Refers-To": f"<{_PAGE_URN_PREFIX}{page['original']}>",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
    }
    return headers | revisit_headers, http_header


def _scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each split's candidate records with their successor and ``exit``, where their chain ends or leaves it."""
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        path, start, compressed = (
            split["path"],
            split["start"],
            split["path"].endswith(".gz"),
        )
        magic = warc_format.GZIP_MAGIC if compressed else warc_format.RECORD_MAGIC
        with open_file(path) as stream:
            stream.seek(start)
            data = stream.read(split["stop"] - start + len(magic) - 1)
            magic_offsets = [
                start + match.start() for match in re.finditer(re.escape(magic), data)
            ]
            bounds = warc_format.find_record_bounds(
                stream, magic_offsets, split["length"], compressed
            )
        if bounds:
            offsets, successors = np.array(bounds).T
            next_idx = np.minimum(np.searchsorted(offsets, successors), len(bounds) - 1)
            tail_idx = np.where(
                offsets[next_idx] == successors, next_idx, np.arange(len(bounds))
            )
            for _ in range(len(bounds).bit_length()):
                tail_idx = tail_idx[tail_idx]
            split_columns = {
                "path": [path] * len(bounds),
                "start": [start] * len(bounds),
            }
            yield split_columns | {
                "offset": offsets,
                "successor": successors,
                "exit": successors[tail_idx],
            }


def _find_reachable_offsets(
    candidates: DataFrame, files: DataFrame, max_splits: int, steps: IntermediateTables
) -> DataFrame:
    """Return each ``(path, offset)`` at which the chain from the start of a file enters a split or ends."""
    starts = files.select("path", lit(0).cast("long").alias("offset"))
    entries = starts.union(candidates.select("path", "exit")).distinct()
    nodes = entries.join(candidates, ["path", "offset"], "left")
    nodes = steps.store(
        nodes.select(
            "path",
            "offset",
            col("exit").alias("jump"),
            (col("offset") == 0).alias("reached"),
        )
    )
    for _ in range(max_splits.bit_length()):
        targets = nodes.filter("reached").select(
            "path", col("jump").alias("offset"), lit(True).alias("hit")
        )
        next_hops = nodes.select(
            "path", col("offset").alias("jump"), col("jump").alias("double")
        )
        joined = nodes.join(targets, ["path", "offset"], "left").join(
            next_hops, ["path", "jump"], "left"
        )
        is_reached = (col("reached") | col("hit").isNotNull()).alias("reached")
        nodes = steps.store(
            joined.select("path", "offset", col("double").alias("jump"), is_reached)
        )
    return nodes.filter("reached").select("path", "offset")


def _read_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows, batch_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        for row in _read_record_chain(
            split["path"], split["entry"], dict(split["successors"])
        ):
            rows.append(row)
            if (
                batch_bytes := batch_bytes + 256 + len(row["payload"] or b"")
            ) >= _BYTES_PER_BATCH:
                yield rows_to_columns(rows)
                rows, batch_bytes = [], 0
    if rows:
        yield rows_to_columns(rows)


def _read_record_chain(
    path: str, offset: int, successors: dict[int, int]
) -> Iterator[dict]:
    with open_file(path) as stream:
        stream.seek(offset)
        while offset in successors:
            raw_bytes = stream.read(successors[offset] - offset)
            for headers, block in warc_format.decode_records(
                raw_bytes, path.endswith(".gz")
            ):
                yield {
                    "path": path,
                    "offset": offset,
                    **_parse_record_fields(headers, block),
                }
            offset = successors[offset]


def _parse_record_fields(headers: dict[str, str], block: bytes) -> dict:
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        warc_format.parse_http_message(block) if is_http else ({}, block)
    )
    if headers.get("warc-type") == "revisit":
        content_length = http_headers.get("content-length", "")
        size = (
            int(content_length) if re.fullmatch("[0-9]{1,18}", content_length) else None
        )
        payload = None
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
    else:
        size = len(payload)
        digest = warc_format.payload_digest(payload)
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
