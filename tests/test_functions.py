from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, to_json

from scholarflow.functions import (
    abstracts,
    arrays,
    identifiers,
    json_values,
    text,
    typed,
)
from tests.building import evaluate_expression

INVERTED_INDEX_TYPE = "map<string, array<int>>"


def assert_expression_results(spark, expression, input_type, cases):
    inputs, expected = zip(*cases)
    assert evaluate_expression(spark, expression, input_type, inputs) == list(expected)


def test_shorten_returns_text_after_last_slash(spark):
    cases = [
        ("W1", "W1"),
        ("a/b/", ""),
        ("a/b?x=1", "b?x=1"),
        ("w/AC/DC", "DC"),
        ("a/b%20c ", "b%20c "),
        (None, None),
    ]
    assert_expression_results(spark, identifiers.shorten("x"), "string", cases)


def test_short_id_casts_numeric_ids_to_string(spark):
    assert_expression_results(
        spark, identifiers.short_id("x"), "bigint", [(123, "123"), (0, "0")]
    )


def test_shorten_id_list_preserves_order_duplicates_and_nulls(spark):
    cases = [(["a/2", None, "1/", "a/2"], ["2", None, "", "2"]), ([], []), (None, [])]
    assert_expression_results(
        spark, identifiers.shorten_id_list("x"), "array<string>", cases
    )
    assert_expression_results(
        spark,
        identifiers.distinct_ids("x"),
        "array<string>",
        [(["a/2", None, "1/", "1", "2"], ["2", "1"])],
    )


def test_shorten_doi_strips_only_resolver_prefix(spark):
    cases = [
        ("https://r.example/" * 2 + "10.1/a/b", "10.1/a/b"),
        ("HTTPS://R.EXAMPLE/10.1", "HTTPS://R.EXAMPLE/10.1"),
    ]
    assert_expression_results(
        spark, identifiers.shorten_doi("x", "https://r.example/"), "string", cases
    )


def test_normalize_doi_strips_prefix_and_lowercases(spark):
    assert_expression_results(
        spark,
        identifiers.normalize_doi("x"),
        "string",
        [("doi:10.1/A10.2  ", "10.1/a10.2"), ("1099", None), (None, None)],
    )


def test_rebuild_abstract_sorts_by_position_then_entry_order(spark):
    cases = [
        ({"to": [0, 4], "be": [1, 5], "or": [2], "not": [3]}, "to be or not to be"),
        ({"z": [0], "a": [0]}, "z a"),
        ({"b": [2**31 - 1], "a": [2], "first": [-3]}, "first a b"),
        ({"The": [0, 0], "gone": None, "the": [None, 1]}, "The The the"),
        ({"a": []}, ""),
        ({}, None),
        (None, None),
    ]
    assert_expression_results(
        spark, abstracts.rebuild_abstract(col("x")), INVERTED_INDEX_TYPE, cases
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("abÉ𝑥,", min_size=1, max_size=2), min_size=1, max_size=30),
        min_size=5,
        max_size=20,
    )
)
def test_inverted_index_round_trip(spark, texts):
    def build_inverted_index(words):
        index = defaultdict(list)
        for position, word in enumerate(words):
            index[word].append(position)
        return dict(sorted(index.items()))

    assert_expression_results(
        spark,
        abstracts.rebuild_abstract(col("x")),
        INVERTED_INDEX_TYPE,
        [(build_inverted_index(words), " ".join(words)) for words in texts],
    )


def test_fold_normalizes_case_and_latin_diacritics_idempotently(spark):
    cases = [
        ("Łódź Straße", "lodz strasse"),
        ("ÆŒØĐÐÞ Ǽ ẞ", "aeoeoddth ae ss"),
        ("İstanbul Việt", "istanbul viet"),
        ("Ёж Άλφα 岑", "ёж άλφα 岑"),
        (" é\t", " é\t"),
    ]
    assert_expression_results(spark, text.fold("x"), "string", cases)
    assert_expression_results(spark, text.fold(text.fold("x")), "string", cases)


def test_normalized_key_length_limit_counts_input_code_points(spark):
    cases = [("𝑥" * 128, "𝑥" * 128), ("a" * 129, None), ("ß" * 128, "ss" * 128)]
    assert_expression_results(spark, text.normalized_key(col("x")), "string", cases)


def test_tokens_split_on_non_alphanumeric_characters(spark):
    cases = [
        (
            "<i>Oskél</i> a_b-C m² éx",
            ["i", "oskél", "i", "a", "b", "c", "m²", "e", "x"],
        ),
        ("±", []),
        (None, None),
    ]
    assert_expression_results(spark, text.tokens("x"), "string", cases)


def test_value_counts(spark):
    inputs = [list("abracadabra"), ["a"], []]
    actual = evaluate_expression(
        spark, arrays.value_counts(col("x")), "array<string>", inputs
    )
    assert [list(map(tuple, counts)) for counts in actual] == [
        sorted(Counter(values).items()) for values in inputs
    ]


@pytest.mark.parametrize(
    ("type_name", "fitting", "misfitting"),
    [
        (
            "smallint",
            {"12": 12, "+7": 7, "-032768": -32768},
            ["40000", "12.7", "12.0", "1e2", " 1", "1\n", "", "٣"],
        ),
        ("bigint", {str(2**63 - 1): 2**63 - 1}, [str(2**63), "12L"]),
        ("boolean", {"true": True, "false": False}, ["TRUE", "yes", "1", "truefalse"]),
        (
            "date",
            {"2020-02-29": date(2020, 2, 29)},
            ["2021-02-29", "2020-1-1", "2020", "0000-01-01", "2020-01-01T00"],
        ),
        (
            "timestamp_ntz",
            {
                "2020-01-02": datetime(2020, 1, 2),
                "2020-01-02T03:04:05.5": datetime(2020, 1, 2, 3, 4, 5, 500000),
            },
            [
                "2020-01-02 03:04:05",
                "2020-01-02T24:00:00",
                "2020-01-02T03:04:05Z",
                "now",
            ],
        ),
    ],
)
def test_strict_casts(spark, type_name, fitting, misfitting):
    cases = [*fitting.items(), *[(value, None) for value in misfitting]]
    assert_expression_results(
        spark, typed.strict_cast(col("x"), type_name), "string", cases
    )


def test_protect_numbers_preserves_json_number_literals(spark):
    documents = [
        '{"a":[2.0,1e3,-0,1.50,' + "9" * 50 + '],"b":"1.0 \\" 2"}',
        '{"a":"' + "x\\\\" * 20_000 + '","b":2.0}',
    ]
    parsed = json_values.parse_object_members(json_values.protect_numbers(col("x")))
    assert_expression_results(
        spark,
        json_values.restore_numbers(to_json(parsed)),
        "string",
        [(document, document) for document in documents],
    )
    assert_expression_results(
        spark,
        parsed.isNull(),
        "string",
        [("{1:2}", True), ('{"a":01}', True), ('{"a":1.}', True)],
    )
