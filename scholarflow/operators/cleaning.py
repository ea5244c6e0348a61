"""Normalize raw records for storage using their entity's cleaning rules."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from scholarflow.entities import Entity
from scholarflow.functions.abstracts import rebuild_abstract
from scholarflow.functions.identifiers import null_if_empty, shorten, shorten_doi
from scholarflow.operators.nested import prune_empty, reshape


def clean(records: DataFrame, entity: Entity) -> DataFrame:
    """Shorten identifiers, drop redundant fields, prune empty values and rebuild the abstract.

    This is a plain projection, so it also works on streaming DataFrames. Columns without a rule pass through.
    """
    transforms = {
        **dict.fromkeys(entity.shorten, shorten),
        **dict.fromkeys(
            entity.dois, partial(shorten_doi, resolver=entity.doi_resolver)
        ),
    }
    drop_paths, derived = entity.drop, {}
    if entity.inverted_index in records.columns:
        drop_paths = (*drop_paths, entity.inverted_index)
        derived = {"abstract": _resolve_abstract(records, entity.inverted_index)}
    cleaned = reshape(
        records, rewrite=transforms, drop=drop_paths, prune=entity.prune, add=derived
    )
    return prune_empty(cleaned, entity.prune_last) if entity.prune_last else cleaned


def _resolve_abstract(records: DataFrame, index_col: str) -> Column:
    """Rebuild the abstract from the inverted index, falling back to the existing text if a record has no index."""
    rebuilt = rebuild_abstract(col(index_col))
    if "abstract" not in records.columns:
        return rebuilt
    return coalesce(rebuilt, null_if_empty(col("abstract").cast("string")))
