"""Test the predefined corpus jobs' parameters and output columns against reference implementations on edge cases."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from scholarflow.llm import queries
from tests.llm.corpora import (
    collect_by_id,
    documents,
    reference_token_ids,
    generate_text,
    with_edge_case_texts,
)
from tests.llm.test_jaccard_join import brute_force_clusters as plain_components
from tests.llm.test_repeated_spans import brute_force_repeated_spans as plain_removal

END_OF_TEXT_TOKEN = "<|endoftext|>"
PASSAGE = generate_text(500, 60)
TEXTS = with_edge_case_texts(
    [
        *(generate_text(n, 40 + n) for n in range(120)),
        *(
            f"{END_OF_TEXT_TOKEN}start",
            f"before {END_OF_TEXT_TOKEN} after",
            f"end.\n\n{END_OF_TEXT_TOKEN}",
            END_OF_TEXT_TOKEN * 2,
        ),
        *(
            PASSAGE,
            PASSAGE,
            f"{PASSAGE} postscript",
            f"{generate_text(501, 50)} {PASSAGE}",
        ),
        # These are fake test credentials.
        f"Api_Key': \"abc.def\" token=short AKIA{'A1' * 8} AKIASHORT {'0f' * 12} 😀 secret = {'ab' * 15}",
    ]
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, TEXTS)
    docs.write.parquet(str(data_dir / "documents.parquet"))
    docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html").write.parquet(
        str(data_dir / "pages.parquet")
    )
    return str(data_dir)


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


def test_embedded_end_of_text_marker_encodes_as_single_token():
    assert reference_token_ids(f"before {END_OF_TEXT_TOKEN} after") == [
        19052,
        220,
        50256,
        706,
    ]


def test_curve_packing(spark, tables):
    token_ids_by_doc = {
        doc_id: [*reference_token_ids(text), 0] for doc_id, text in TEXTS.items()
    }
    doc_offsets = Counter()
    sequence_offsets = Counter()
    for segment in (
        queries.curve_packing(spark, tables).orderBy("sequence_id", "offset").collect()
    ):
        token_ids = token_ids_by_doc[segment.doc_id]
        assert (segment.start, segment.offset) == (
            doc_offsets[segment.doc_id],
            sequence_offsets[segment.sequence_id],
        )
        assert (segment.doc_tokens, segment.ids_crc32) == (
            len(token_ids),
            checksum(token_ids[segment.start :][: segment.length]),
        )
        doc_offsets[segment.doc_id] += segment.length
        sequence_offsets[segment.sequence_id] += segment.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert set(list(sequence_offsets.values())[:-1]) == {1024}


def test_token_planes(spark, tables):
    expected, start = {}, 0
    for doc_id in sorted(TEXTS):
        token_ids = [*reference_token_ids(TEXTS[doc_id]), 2]
        expected[doc_id], start = (
            start,
            len(token_ids),
            checksum(token_ids),
        ), start + len(token_ids)
    assert (
        collect_by_id(
            queries.token_planes(spark, tables), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )


def test_jaccard_join(spark, tables):
    expected = plain_components(TEXTS, width=4, percent=85)
    assert (
        collect_by_id(queries.jaccard_join(spark, tables), "n_shingles", "component_id")
        == expected
    )


def test_repeated_spans(spark, tables):
    expected = {
        doc_id: (
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained_bytes) in plain_removal(
            TEXTS, width=200
        ).items()
    }
    assert (
        collect_by_id(
            queries.repeated_spans(spark, tables),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )


def test_secret_scan(spark, tables):
    rules = {
        "assign": (
            r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }

    def scan(text: str) -> tuple:
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
        )
        return (
            *(sum(span[0] == kind for span in spans) for kind in rules),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    actual = collect_by_id(
        queries.secret_scan(spark, tables),
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
    )
    assert actual == {doc_id: scan(text or "") for doc_id, text in TEXTS.items()}
    assert max(actual.values())[:3] == (2, 1, 2)


def test_warc_round_trip(spark, tables):
    payloads = {
        page_id: (html or "").encode() for page_id, html in sorted(TEXTS.items())
    }
    response_ids = {payload: page_id for page_id, payload in payloads.items()}
    expected = {
        page_id: (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *(
                ("response", None)
                if response_ids[payload] == page_id
                else ("revisit", response_ids[payload])
            ),
        )
        for page_id, payload in payloads.items()
    }
    columns = "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert collect_by_id(queries.warc_round_trip(spark, tables), *columns) == expected


def test_tree_sharding(spark, tables):
    rows = queries.tree_sharding(spark, tables).orderBy("doc_id").collect()
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text in sorted(TEXTS.items())
    ]
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded
    ]
    assert [
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    ] == expected
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert slots_by_shard.keys() <= set(range(24)) and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(shard_sizes.values()) <= shard_sizes.total() / 24 + max(
        row.size for row in rows
    )
