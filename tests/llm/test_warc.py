from __future__ import annotations

import base64
import gzip
import hashlib

import pytest

from scholarflow.llm import queries, warc
from scholarflow.llm.warc_format import encode_record
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    with_edge_case_texts,
)

# A synthetic WARC record to embed in the payloads of other records.
EMBEDDED_RECORD = encode_record(
    {"WARC-Type": "response", "WARC-Record-ID": "<urn:x-page:999>"},
    b"quoted",
    compress=False,
)


def pages(spark, texts):
    renamed_df = documents(spark, texts).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )
    return renamed_df.selectExpr(
        "*",
        r"if(page_id % 2 = 0, 'http://a.example/é\r\nWARC-Type: revisit', null) AS url",
    )


def read_warc_records(spark, archive_dir, split_bytes):
    records_df = warc.read_archives(spark, str(archive_dir), split_bytes)
    return records_df.withColumns(
        {"path": warc.page_id("record_id"), "refers_to": warc.page_id("refers_to")}
    )


@pytest.mark.parametrize(
    ("compress", "split_bytes", "min_bytes"), [(False, 997, 0), (True, 20_000, 5)]
)
def test_round_trip_returns_each_page_exactly_once(
    spark, tmp_path, compress, split_bytes, min_bytes
):
    warc_like_texts = [
        EMBEDDED_RECORD.decode() * 40,
        "\r\n\r\n" + EMBEDDED_RECORD.decode()[:-4],
        "WARC/1.1\r\n" * 200,
    ]
    texts = with_edge_case_texts(
        [*warc_like_texts, *(generate_text(n % 20, 30) for n in range(50))]
    )
    archive_dir = tmp_path / "crawl [1] 100%"
    assert warc.write_archives(
        pages(spark, texts), str(archive_dir), min_bytes, compress, file_bytes=8000
    ) == len(texts)

    expected = {}
    payloads = {page_id: (html or "").encode() for page_id, html in texts.items()}
    for page_id, payload in payloads.items():
        canonical_id = (
            max(other_id for other_id in payloads if payloads[other_id] == payload)
            if len(payload) >= min_bytes
            else page_id
        )
        record_fields = (
            ("response", None, payload)
            if canonical_id == page_id
            else ("revisit", canonical_id, None)
        )
        expected[page_id] = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *record_fields,
        )
    columns = "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"
    assert (
        collect_by_id(read_warc_records(spark, archive_dir, split_bytes), *columns)
        == expected
    )


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_preserves_long_url_and_header_like_payload(
    spark, tmp_path, compress
):
    rows = [
        (1, "http://a.example/" + "x" * 3_000_000, "short"),
        (2, "http://b.example/", "a: WARC/1.1\r\n" * 50_000),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages_df, str(tmp_path), compress=compress)
    actual = collect_by_id(
        read_warc_records(spark, tmp_path, 1 << 20), "target_uri", "payload"
    )
    assert actual == {page_id: (url, html.encode()) for page_id, url, html in rows}


def test_nested_gzip_members_are_not_parsed_as_records(spark, tmp_path):
    nested_members = gzip.compress(EMBEDDED_RECORD) * 12
    records = [
        encode_record(
            {"WARC-Record-ID": f"<urn:x-page:{n}>"}, nested_members, compress=False
        )
        for n in range(3)
    ]
    (tmp_path / "nested.warc.gz").write_bytes(
        b"".join(gzip.compress(record, 0) for record in records)
    )
    (tmp_path / "empty.warc").touch()
    assert collect_by_id(
        read_warc_records(spark, tmp_path, 700), "payload"
    ) == dict.fromkeys(range(3), nested_members)


@pytest.mark.parametrize(
    "content",
    [
        (EMBEDDED_RECORD * 9)[:-7],
        b"junk" + EMBEDDED_RECORD,
        EMBEDDED_RECORD + b"junk" + EMBEDDED_RECORD,
    ],
)
def test_corrupt_archive_raises_error(spark, tmp_path, content):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(warc.CorruptArchiveError, match="broken.warc"):
        warc.read_archives(spark, str(tmp_path), 500)


def test_empty_table(spark, tmp_path):
    pages(spark, {}).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.warc_round_trip(spark, str(tmp_path)).count() == 0
