"""Column expressions that shorten and normalize the URL-style identifiers in catalogue records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    rtrim,
    substring_index,
    transform,
)

# The URL prefix that the source adds to every DOI.
DOI_RESOLVER = "https://doi.org/"


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def shorten(url: Column | str) -> Column:
    """Cast to string and return the text after the last slash, possibly empty. Nothing is trimmed or decoded."""
    return substring_index(
        (col(url) if isinstance(url, str) else url).cast("string"), "/", -1
    )


def short_id(url: Column | str) -> Column:
    """Return the shortened id, or null if it is empty."""
    return null_if_empty(shorten(url))


def shorten_id_list(urls: Column | str) -> Column:
    """Shorten every element, preserving order, duplicates and nulls. A null array becomes an empty array."""
    return coalesce(transform(urls, shorten), array())


def valid_short_ids(urls: Column | str) -> Column:
    """Return the non-null, non-empty short ids, preserving order and duplicates. The result is never null."""
    return F.filter(shorten_id_list(urls), lambda value: value != "")


def distinct_ids(urls: Column | str) -> Column:
    """Return the deduplicated valid short ids, in order of first occurrence. The result is never null."""
    return array_distinct(valid_short_ids(urls))


def shorten_doi(doi: Column | str, resolver: str = DOI_RESOLVER) -> Column:
    """Remove every occurrence of the resolver prefix. Slashes within the DOI and other prefixes are preserved."""
    return replace(doi, lit(resolver), lit(""))


def normalize_doi(doi: Column | str) -> Column:
    """Normalize a DOI for prefix- and case-insensitive matching: the lowercased text from the first ``10.`` on."""
    return null_if_empty(rtrim(lower(regexp_extract(doi, r"(?s)10\..*", 0))))
