from __future__ import annotations

import itertools
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from scholarflow.llm.__main__ import main
from scholarflow.llm.batches import WordCache
from scholarflow.llm.packing import (
    assemble_sequences,
    hilbert_keys,
    pack_by_hilbert_curve,
)
from scholarflow.llm.token_files import read_token_files, write_token_files
from scholarflow.llm.tokenizing import Encoder, load_encoder, get_vocabulary_path
from tests.llm.corpora import (
    collect_by_id,
    documents,
    reference_token_ids,
    generate_text,
    with_edge_case_texts,
)

TEXTS = with_edge_case_texts([generate_text(n, 5 * n) for n in range(40)])
FRAGMENTS = [*" \n\t\r\x0b\x1f\x85  　aé漢😀1'.", "  ", "\n\n", "'s", "the"]
FRAGMENTS += ["<|endoftext|>", "<|endoftext", "<", "|", "endoftext", "|>", ">"]


def decode_token_ids(raw: bytes) -> list[int]:
    return np.frombuffer(raw, "<u4").tolist()


def encode(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    return [ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)]


def test_per_word_encoding_matches_full_text_encoding():
    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
            min_size=1,
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        assert encode(load_encoder(get_vocabulary_path()), texts) == [
            [*reference_token_ids(text), 7] for text in texts
        ]

    assert_matches_reference()


def test_full_word_cache_stays_correct_and_adapts_to_new_words():
    miss_counts = []
    cache = WordCache(
        lambda words: miss_counts.append(len(words)) or words, np.uint8, capacity=2
    )
    for words in ("a b c a", "a b c", "x y x", "x y", "y x", ""):
        data, offsets = cache.expand(pa.array(words.split(), pa.string()))
        assert (data.tobytes().decode(), len(offsets) - 1) == (
            words.replace(" ", ""),
            len(words.split()),
        )
    assert miss_counts == [3, 1, 2, 2, 0, 0]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    texts = ["", "Some  Words\nhere"]
    vocabulary_name = "word_bpe_49k.json"
    assert encode(Encoder(get_vocabulary_path(vocabulary_name)), texts) == [
        [*reference_token_ids(text, vocabulary_name), 7] for text in texts
    ]


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_emits_each_token_once_and_fills_sequences(spark):
    segments_df = pack_by_hilbert_curve(
        documents(spark, TEXTS), get_vocabulary_path(), length=128, end_id=0
    ).cache()
    ids_by_document = defaultdict(list)
    ids_by_sequence = defaultdict(list)
    segments = segments_df.orderBy("sequence_id", "offset").collect()
    for segment in segments:
        assert (segment.start, segment.offset) == (
            len(ids_by_document[segment.doc_id]),
            len(ids_by_sequence[segment.sequence_id]),
        )
        assert segment.length == len(decode_token_ids(segment.ids)) > 0
        ids_by_document[segment.doc_id] += decode_token_ids(segment.ids)
        ids_by_sequence[segment.sequence_id] += decode_token_ids(segment.ids)
    assert ids_by_document == {
        doc_id: [*reference_token_ids(text), 0] for doc_id, text in TEXTS.items()
    }
    assert all(
        segment.doc_tokens == len(ids_by_document[segment.doc_id])
        for segment in segments
    )
    assert [(s.curve_key, s.doc_id) for s in segments] == sorted(
        (s.curve_key, s.doc_id) for s in segments
    )
    assert {len(ids) for ids in list(ids_by_sequence.values())[:-1]} == {128}

    assembled = collect_by_id(assemble_sequences(segments_df, 128, pad_id=9), "ids")
    padded = {
        sequence_id: ids + [9] * (128 - len(ids))
        for sequence_id, ids in ids_by_sequence.items()
    }
    assert {
        sequence_id: decode_token_ids(raw) for sequence_id, raw in assembled.items()
    } == padded


def test_packing_groups_documents_by_topic(spark):
    topics = ["sea ship sail", "oak elm fir", "gold iron tin"]
    texts = {
        n: generate_text(n, 300, [f"{word} " for word in topics[n % 3].split()])
        for n in range(60)
    }
    segments_df = pack_by_hilbert_curve(
        documents(spark, texts), get_vocabulary_path()
    ).filter("start = 0")
    topic_order = [
        segment.doc_id % 3
        for segment in segments_df.orderBy("sequence_id", "offset").collect()
    ]
    assert (
        sum(
            previous != current for previous, current in itertools.pairwise(topic_order)
        )
        <= 10
    )


def test_packing_preserves_end_id_wider_than_16_bits(spark):
    (segment,) = pack_by_hilbert_curve(
        documents(spark, {1: "a b"}), get_vocabulary_path(), end_id=70_000
    ).collect()
    assert decode_token_ids(segment.ids) == [*reference_token_ids("a b"), 70_000]


def test_token_files_round_trip(spark, tmp_path):
    output_dir = str(tmp_path / "ids [1] 100%")
    end_id = 2**32 - 2
    manifest_df = write_token_files(
        documents(spark, TEXTS),
        output_dir,
        get_vocabulary_path(),
        end_id,
        block_ids=500,
        file_ids=1,
    )
    expected, start = {}, 0
    for doc_id in sorted(TEXTS):
        ids = [*reference_token_ids(TEXTS[doc_id]), end_id]
        expected[doc_id] = (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert manifest_df.count() > 1
    assert (
        collect_by_id(read_token_files(spark, output_dir), "start", "n_tokens", "ids")
        == expected
    )
    subset = collect_by_id(
        read_token_files(spark, output_dir, 12, 30), "start", "n_tokens", "ids"
    )
    assert subset == {doc_id: expected[doc_id] for doc_id in range(12, 31)}
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, TEXTS), output_dir, get_vocabulary_path(), end_id
        )


def test_token_files_are_compressed_and_corruption_is_detected(spark, tmp_path):
    text = generate_text(1, 20_000)
    write_token_files(
        documents(spark, {1: text}), str(tmp_path), get_vocabulary_path(), 2
    )
    (file,) = tmp_path.glob("*.ids")
    content = bytearray(file.read_bytes())
    assert len(content) < 1.6 * len(reference_token_ids(text))
    # Flip one bit to simulate corruption.
    content[len(content) // 3] ^= 1
    file.write_bytes(content)
    with pytest.raises(PythonException, match="ZstdError"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_tables(spark, tmp_path):
    assert (
        pack_by_hilbert_curve(documents(spark, {}), get_vocabulary_path()).count() == 0
    )
    assert (
        write_token_files(
            documents(spark, {}), str(tmp_path), get_vocabulary_path(), 2
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_cli_writes_sample_data_as_token_files(spark, sample_dir, tmp_path):
    main(
        [
            "token_planes",
            "--tables",
            sample_dir,
            "--out",
            str(tmp_path / "ids"),
            "--report",
            str(tmp_path / "report"),
        ]
    )
    texts = collect_by_id(spark.read.parquet(f"{sample_dir}/documents.parquet"), "text")
    expected = {
        doc_id: zlib.crc32(np.array([*reference_token_ids(text), 2], "<u4"))
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(spark.read.parquet(str(tmp_path / "report")), "ids_crc32")
        == expected
    )
