"""Prepare records for search: lookup keys, multi-valued fields and term frequencies.

Every table built here has one row per ``(entity, id, field, ...)`` and comes from a single scan without a
shuffle. Records may be raw or cleaned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, inline, lit, struct, transform

from scholarflow.entities import WORKS, Entity
from scholarflow.functions.abstracts import abstract_words
from scholarflow.functions.arrays import value_counts
from scholarflow.functions.identifiers import shorten, shorten_doi
from scholarflow.functions.text import exact_key, normalized_key, tokens
from scholarflow.operators.nested import is_multi_valued, extract_path_values
from scholarflow.sinks.datasets import overwrite_dataset

TOKEN_KEY = ("token", "entity", "id", "field")


def normalize_keywords(records: DataFrame, entity: Entity) -> DataFrame:
    """Return each name and publisher as ``value``, with a case- and accent-insensitive ``keyword``."""
    values = {path: col(path) for path in entity.folded_keywords}
    non_empty_df = _unpivot_fields(records, entity, values).filter(col("value") != "")
    return non_empty_df.withColumn("keyword", normalized_key(col("value")))


def cap_keywords(records: DataFrame, entity: Entity) -> DataFrame:
    """Return each single-valued capped identifier as ``value``, and as ``keyword`` if within the length limit."""
    paths = [
        path
        for path in entity.capped_keywords
        if not is_multi_valued(records.schema, path)
    ]
    values = {path: _to_stored_form(col(path), entity, path) for path in paths}
    non_empty_df = _unpivot_fields(records, entity, values).filter(col("value") != "")
    return non_empty_df.withColumn("keyword", exact_key(col("value")))


def flatten_paths(records: DataFrame, entity: Entity) -> DataFrame:
    """Explode each multi-valued keyword field into one row per distinct ``value``, with its count ``n``."""
    paths = [
        path
        for path in (*entity.keywords, *entity.capped_keywords)
        if is_multi_valued(records.schema, path)
    ]
    fields_df = _unpivot_fields(
        records,
        entity,
        {path: extract_lookup_keys(records, entity, path) for path in paths},
    )
    return fields_df.select("entity", "id", "field", inline(value_counts(col("value"))))


def tokenize_texts(records: DataFrame, entity: Entity) -> DataFrame:
    """Tokenize each text field into one row per distinct ``token``, with its term frequency ``tf``."""
    fields_df = _unpivot_fields(
        records, entity, {name: extract_text(records, [name]) for name in entity.texts}
    )
    return fields_df.select(
        "entity",
        "id",
        "field",
        inline(value_counts(tokens("value"))).alias("token", "tf"),
    )


def write_token_index(tokens_df: DataFrame, folder: str) -> DataFrame:
    """Write token rows range-partitioned by key, so a token spans few files but frequent ones are still distributed."""
    return overwrite_dataset(tokens_df, folder, TOKEN_KEY, in_ranges=True)


def folded_column(path: str) -> str:
    """Return the name of the column that stores a folded field's lookup key at load time."""
    return f"_{path}_key"


def with_folded_keys(records: DataFrame, entity: Entity) -> DataFrame:
    """Add a lookup key for each name and publisher to avoid normalizing stored text at query time."""
    paths = [path for path in entity.folded_keywords if path in records.columns]
    return records.withColumns(
        {folded_column(path): normalized_key(col(path)) for path in paths}
    )


def extract_lookup_keys(records: DataFrame, entity: Entity, path: str) -> Column:
    """Return an array of the non-empty lookup keys for the keyword field at ``path``."""
    values = extract_path_values(records.schema, path)
    keys = transform(values, lambda value: to_lookup_key(value, entity, path))
    return F.filter(keys, lambda key: key.cast("string") != "")


def to_lookup_key(value: Column, entity: Entity, path: str) -> Column:
    """Convert a raw or stored value to its lookup key: the stored form, folded or capped as the entity specifies."""
    value = _to_stored_form(value, entity, path)
    if path in entity.folded_keywords:
        return normalized_key(value)
    return exact_key(value) if path in entity.capped_keywords else value


def extract_text(records: DataFrame, fields: Sequence[str]) -> Column:
    """Concatenate the given text fields. A raw work's ``abstract`` is taken from its inverted index."""
    abstract = (
        col("abstract")
        if "abstract" in records.columns
        else abstract_words(col(WORKS.inverted_index))
    )
    return concat_ws(
        " ", *[abstract if name == "abstract" else col(name) for name in fields]
    )


def _to_stored_form(value: Column, entity: Entity, path: str) -> Column:
    if path in entity.dois:
        return shorten_doi(value, entity.doi_resolver)
    return shorten(value) if path in entity.shorten else value


def _unpivot_fields(
    records: DataFrame, entity: Entity, values: Mapping[str, Column]
) -> DataFrame:
    fields = [
        struct(lit(name).alias("field"), value.alias("value"))
        for name, value in values.items()
    ]
    return records.select(
        lit(entity.name).alias("entity"),
        shorten("id").alias("id"),
        inline(array(*fields)),
    )
