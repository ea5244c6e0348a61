from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    lit,
    pmod,
    struct,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
)

from scholarflow import filesystem
from scholarflow.entities import INSTITUTIONS, WORKS
from scholarflow.ingest import lines as line_loads
from scholarflow.ingest import open_schema as open_schemas
from scholarflow.ingest.lines import LINEAGE
from scholarflow.ingest.loader import load_snapshot
from scholarflow.ingest.open_schema import RESIDUAL, infer_schema, undeclared_values
from scholarflow.ingest.reconciling import find_shape_mismatches
from scholarflow.ingest.shapes import OpenSchema
from scholarflow.operators.fields import TooManyFieldsError
from scholarflow.search.filters import filter_range, filter_term
from scholarflow.sinks.store import Store
from tests.building import (
    evaluate_expression,
    create_lines_df,
    collect_sorted_rows,
    write_files,
)


def test_schema_evolution_adds_typed_searchable_columns(spark, store, tmp_path):
    def ingest_file(name, *records):
        root = write_files(
            tmp_path / "snapshot", {f"institutions/d/{name}.gz": records}
        )
        load_snapshot(spark, root, store.folder, store.version, [INSTITUTIONS])
        return store.records(INSTITUTIONS).read()

    first = {
        "id": "I1",
        "staff": 3,
        "code": 7,
        "Notes": {"a": 1},
        "grants": [{"n": 1}],
        "x_concepts": [{"z": 1}],
    }
    assert dict(ingest_file("a", first).dtypes).items() >= {
        ("staff", "bigint"),
        ("Notes", "struct<a:bigint>"),
    }

    second = {
        "id": "I2",
        "staff": 2.5,
        "code": "G-1",
        "Notes": "text",
        "notes": True,
        "_path": "own",
        "big": 10**30,
    }
    ingest_file("b", second)
    loaded_df = ingest_file(
        "c",
        {
            "id": "I3",
            "geo": {"city": "", "region": "N"},
            "grants": [{"by": "F"}],
            "code": "",
        },
    )

    assert collect_sorted_rows(
        undeclared_values(loaded_df, INSTITUTIONS, ignore=LINEAGE)
    ) == [
        ("I1", "Notes", "variant", '{"a":1}'),
        ("I1", "code", "string", "7"),
        ("I1", "grants.n", "bigint", "1"),
        ("I1", "staff", "double", "3.0"),
        ("I2", "Notes", "variant", "text"),
        ("I2", "_path_", "string", "own"),
        ("I2", "big", "string", str(10**30)),
        ("I2", "code", "string", "G-1"),
        ("I2", "notes_", "boolean", "true"),
        ("I2", "staff", "double", "2.5"),
        ("I3", "geo.region", "string", "N"),
        ("I3", "grants.by", "string", "F"),
    ]
    assert collect_sorted_rows(filter_range(loaded_df, "staff", below=3), "id") == [
        ("I2",)
    ]
    assert collect_sorted_rows(
        filter_term(loaded_df, INSTITUTIONS, "grants.by", ["F"]), "id"
    ) == [("I3",)]
    assert collect_sorted_rows(
        filter_term(loaded_df, INSTITUTIONS, "grants.n", [1]), "id"
    ) == [("I1",)]


def test_schema_inference_enforces_field_limit(spark, store):
    raw_df = create_lines_df(
        spark, ['{"id": "I1", "by_year": {"2020": 1, "2021": 1, "2022": 1}}']
    )
    with pytest.raises(TooManyFieldsError):
        infer_schema(raw_df, INSTITUTIONS, store.fields(INSTITUTIONS), limit=4)
    assert not store.fields(INSTITUTIONS).exists()


@pytest.mark.parametrize("arrivals", [["a", "b", "c"], ["cb", "a"], ["abc"]])
def test_type_widening_is_lossless_for_any_load_order_and_batch_size(
    spark, store, tmp_path, arrivals
):
    files = {
        "a": [
            {"id": "I1", "n": 9007199254740993, "geo": {"x": 7}},
            {"id": "I2", "n": 7},
            {"id": "I5"},
        ],
        "b": [{"id": "I3", "n": 2.5, "geo": {"x": 0.5}}],
        "c": [{"id": "I4", "n": "x", "geo": {"x": "y"}}],
    }
    for batch in arrivals:
        root = write_files(
            tmp_path / "snapshot",
            {f"institutions/d/{name}.gz": files[name] for name in batch},
        )
        load_snapshot(spark, root, store.folder, store.version, [INSTITUTIONS])
    assert collect_sorted_rows(
        store.records(INSTITUTIONS).read(), "id", "n", "geo.x"
    ) == [
        ("I1", "9007199254740993", "7"),
        ("I2", "7", None),
        ("I3", "2.5", "0.5"),
        ("I4", "x", "y"),
        ("I5", None, None),
    ]


@pytest.mark.parametrize("open_schema", [False, True])
def test_values_with_shape_mismatch_are_recoverable(
    spark, store, tmp_path, open_schema
):
    mismatched = {
        "id": "W1",
        "referenced_works": "c/W2",
        "authorships": {"author": None},
        "biblio": "12(3)",
        "concepts": [],
    }
    root = write_files(
        tmp_path / "snapshot",
        {"works/d/a.gz": [mismatched, {"id": "W2", "referenced_works": ["W1"]}]},
    )
    load_snapshot(
        spark, root, store.folder, store.version, [WORKS], open_schema=open_schema
    )
    assert collect_sorted_rows(
        store.records(WORKS).read(), "id", "referenced_works"
    ) == [("W1", None), ("W2", ["W1"])]
    assert collect_sorted_rows(find_shape_mismatches(store, WORKS)) == [
        ("W1", "works/d/a.gz", "authorships", '{"author":null}'),
        ("W1", "works/d/a.gz", "biblio", '"12(3)"'),
        ("W1", "works/d/a.gz", "referenced_works", '"c/W2"'),
    ]
    assert collect_sorted_rows(
        store.records(WORKS).read().dropna(subset=RESIDUAL), "id"
    ) == [("W1",)]


def test_schema_inference_finds_fields_beyond_initial_sample(spark, store, monkeypatch):
    monkeypatch.setattr(open_schemas, "SEED_LINES", 1)
    raw_df = create_lines_df(
        spark,
        [
            '{"id": "I1", "n": 1}',
            '{"id": "I2", "n": 2}',
            '{"id": "I3", "n": 0.5, "geo": {"z": [true]}}',
        ],
    )
    schema = infer_schema(raw_df, INSTITUTIONS, store.fields(INSTITUTIONS)).struct
    assert (schema["n"].simpleString(), schema["geo"].dataType["z"].simpleString()) == (
        "n:double",
        "z:array<boolean>",
    )


OBSERVED_FIELD_TYPES = [
    (["language"], ["string", "long"]),
    (["rank"], ["long"]),
    (["score"], ["double"]),
    (["geo", "region"], ["string"]),
    (["grants", None], ["object"]),
    (["grants", None, "by"], ["string"]),
]
# Synthetic cases: (input line, expected residual, whether it may widen the schema).
RESIDUAL_CASES = [
    (
        '{"id": "I1", "language": "en", "rank": 3, "geo": {"region": "N"}, "grants": [{"by": "F"}, null]}',
        None,
        False,
    ),
    (
        '{"id": "I1", "x_concepts": [{"any": [{}]}], "unknown": null, "rank": null}',
        None,
        False,
    ),
    (
        ' { "language" : 7 , "id": "I1", "score": 1.50 } ',
        '{"language" : 7,"score": 1.50}',
        False,
    ),
    (
        '{"score": 1e3, "display_name": "a \\"score\\": 1, }", "tags": []}',
        '{"score": 1e3,"tags": []}',
        False,
    ),
    ('{"id": "I1", "score": -0.0125}', None, False),
    ('{"geo": "north", "id": "I1"}', '{"geo": "north"}', False),
    ('{"grants": [{"by": null}], "id": "I1"}', '{"grants": [{"by": null}]}', False),
    ('{"id": "I1", "score": 2}', '{"score": 2}', True),
    ('{"id": "I1", "rank": 9007199254740993}', '{"rank": 9007199254740993}', True),
    (
        '{"id": "I1", "geo": {"city": "X", "zone": "$1\\\\"}}',
        '{"geo": {"city": "X", "zone": "$1\\\\"}}',
        True,
    ),
    (
        '{"id": "I1", "deep": [[[[[[[[[1]]]]]]]]], "rank": 1}',
        '{"deep": [[[[[[[[[1]]]]]]]]], "rank": 1}',
        True,
    ),
]


def test_residual_holds_only_values_not_recoverable_from_columns(spark):
    schema = OpenSchema(INSTITUTIONS, OBSERVED_FIELD_TYPES)
    lines = [line for line, *_ in RESIDUAL_CASES]
    residual = schema.residual(col("x"))
    results = evaluate_expression(
        spark, struct(residual, schema.may_widen(residual)), "string", lines
    )
    assert [(line, *row) for line, row in zip(lines, results)] == RESIDUAL_CASES
    assert not any(
        evaluate_expression(
            spark,
            schema.may_widen(residual),
            "string",
            ["", "}", '{"new": 1', "[1]", "{}"],
        )
    )


def test_skipping_abstract_tokens_does_not_change_residual(spark):
    # Synthetic abstracts with tokens that resemble the end of the enclosing JSON object.
    indexes = [
        {},
        {"é😀": [0]},
        {"a": None},
        {"}": [0]},
        {"a},": [0], ":": [1]},
        {'},"id":"W9"}': [0]},
        None,
    ]
    extra_fields = [
        {},
        {"new": {"a": [1]}},
        {"biblio": {"page": 3}},
        {"new": {"abstract_inverted_index": {"a": 1}}},
    ]
    lines = [
        json.dumps(
            {
                "id": "W1",
                **before,
                "abstract_inverted_index": index,
                **after,
                "type": "ü",
            },
            **json_options,
        )
        for index in indexes
        for extra in extra_fields
        for before, after in ((extra, {}), ({}, extra))
        for json_options in (
            {},
            {"separators": (",", ":"), "ensure_ascii": False},
            {"separators": (" , ", " : ")},
        )
    ]
    nested_index_types = [
        (["new"], ["object"]),
        (["new", "abstract_inverted_index"], ["object"]),
    ]
    for observed_types in (
        [],
        [*nested_index_types, (["new", "abstract_inverted_index", "b"], ["long"])],
    ):
        schema = OpenSchema(WORKS, observed_types)
        line_col = col("x")
        results = evaluate_expression(
            spark,
            array(schema.regular_residual(line_col), schema.residual(line_col)),
            "string",
            lines,
        )
        assert all(
            fast_residual == full_residual for fast_residual, full_residual in results
        )
        assert [full_residual is not None for _, full_residual in results] == [
            "new" in text or "page" in text for text in lines
        ]


def test_abstract_with_shape_mismatch_is_recoverable(spark, store, tmp_path):
    indexes = [
        {"a": [0]},
        {"a": "first"},
        {"a": [12345678901]},
        {"a": [0.5]},
        {"a": {"b": [1]}},
    ]
    works = [
        {"id": f"W{i}", "abstract_inverted_index": index}
        for i, index in enumerate(indexes)
    ]
    root = write_files(tmp_path / "snapshot", {"works/d/a.gz": works})
    load_snapshot(spark, root, store.folder, store.version, [WORKS])
    residuals = collect_sorted_rows(
        store.records(WORKS).read().dropna(subset=RESIDUAL), "id", RESIDUAL
    )
    assert [
        {"id": work_id, **json.loads(text)} for work_id, text in residuals
    ] == works[1:]


def test_decimal_is_omitted_from_residual_only_if_it_round_trips_through_double(spark):
    def generate_digits(salt: int, max_length: int):
        padded_hash = concat(lit("00000"), F.abs(xxhash64("id", lit(salt))))
        return substr(
            padded_hash,
            1 + pmod(F.hash("id", lit(salt)), 9),
            1 + pmod(F.hash(lit(salt), "id"), max_length),
        )

    sign = when(col("id") % 2 == 0, "-").otherwise("")
    decimal_text = concat(
        sign, generate_digits(1, 9).cast("long"), lit("."), generate_digits(2, 18)
    )
    decimals_df = spark.range(100_000).select(
        concat(lit('{"score":'), decimal_text, lit("}")).alias("line")
    )
    is_omitted = (
        OpenSchema(INSTITUTIONS, OBSERVED_FIELD_TYPES).residual(col("line")).isNull()
    )
    round_trips = to_json(from_json("line", "score double")) == col("line")
    assert dict(
        decimals_df.filter(is_omitted).groupBy(round_trips).count().collect()
    ).keys() == {True}
    assert 30_000 < decimals_df.filter(is_omitted).count() < 90_000


@pytest.mark.parametrize("arrivals", [["a", "b"], ["ab"]])
def test_widening_nested_values_to_variant_is_lossless(
    spark, store, tmp_path, arrivals
):
    values = [{"a": 1, "A": "x"}, {"a": None}, {"a": 2}, "text"]
    records = [
        {"id": f"I{i}", "_v": value, "w": value} for i, value in enumerate(values)
    ]
    files = {"a": records[:3], "b": records[3:]}
    for batch in arrivals:
        root = write_files(
            tmp_path / "snapshot",
            {f"institutions/d/{name}.gz": files[name] for name in batch},
        )
        load_snapshot(spark, root, store.folder, store.version, [INSTITUTIONS])
    loaded_df = (
        store.records(INSTITUTIONS)
        .read()
        .orderBy("id")
        .select(to_json("_v_"), to_json("w"))
    )
    assert [list(map(json.loads, row)) for row in loaded_df.collect()] == [
        [value, value] for value in values
    ]


def test_undeclared_fields_on_every_line_load_in_one_pass_with_low_storage_overhead(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(line_loads, "MIN_BYTES_TO_LOOK_AHEAD", 0)
    monkeypatch.delattr(line_loads.LoadContext, "_second_pass")
    works_df = spark.read.parquet(f"{sample_dir}/works.parquet").coalesce(1)
    authorships_with_role = transform(
        "authorships", lambda authorship: authorship.withField("role", lit("middle"))
    )
    concepts_with_weight = transform(
        "concepts", lambda concept: concept.withField("weight", lit(0.25))
    )
    extra = works_df.withColumns(
        {
            "language": lit("en"),
            "authorships": authorships_with_role,
            "concepts": concepts_with_weight,
        }
    )
    snapshots = {"plain": works_df, "extra": extra}
    for name, df in snapshots.items():
        df.write.json(f"{tmp_path}/{name}/works/d", compression="gzip")
        load_snapshot(
            spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}-store", "v1", [WORKS]
        )

    loaded_df = Store(spark, f"{tmp_path}/extra-store", "v1").records(WORKS).read()
    assert collect_sorted_rows(
        loaded_df.select("language", explode("authorships.role"), RESIDUAL)
        .distinct()
        .dropna(thresh=2)
    ) == [("en", "middle", None)]
    baseline, extra = (
        filesystem.size_in_bytes(spark, f"{tmp_path}/{name}-store")
        for name in snapshots
    )
    assert extra < 1.05 * baseline
