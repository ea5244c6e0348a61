"""Cursor-based (keyset) pagination over sorted search hits.

Offset pagination has to count all preceding hits. Keyset pagination needs only a filter and a top-k at any depth, and
writes between page fetches do not cause other hits to be duplicated or skipped.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc_nulls_first,
    desc_nulls_last,
    lit,
    row_number,
)


@dataclass(frozen=True)
class SortKey:
    """A field to sort hits by. Nulls sort last in either direction unless ``nulls_first`` is set."""

    path: str
    descending: bool = False
    nulls_first: bool = False

    @classmethod
    def parse(cls, spec: str) -> SortKey:
        """Parse a sort key from ``field``, ``field:asc`` or ``field:desc``."""
        path, _, direction = spec.partition(":")
        if direction not in ("", "asc", "desc"):
            raise ValueError(f"{direction} is neither asc nor desc")
        return cls(path, descending=direction == "desc")

    @property
    def order(self) -> Column:
        if self.descending:
            return (
                desc_nulls_first(self.path)
                if self.nulls_first
                else desc_nulls_last(self.path)
            )
        return (
            asc_nulls_first(self.path)
            if self.nulls_first
            else asc_nulls_last(self.path)
        )

    def beyond(self, value: Column | None) -> Column:
        """Return a predicate matching hits that sort after ``value``, where None represents null."""
        column = col(self.path)
        if value is None:
            return column.isNotNull() if self.nulls_first else lit(False)
        is_after = column < value if self.descending else column > value
        return is_after if self.nulls_first else is_after | column.isNull()

    def level_with(self, value: Column | None) -> Column:
        return col(self.path).isNull() if value is None else col(self.path) == value


@dataclass(frozen=True)
class Cursor:
    """A pagination cursor holding the position of a page's last hit, plus its sort values and id as strings."""

    position: int
    values: tuple[str | None, ...]

    @classmethod
    def after(cls, hit: Row) -> Cursor:
        """Create a cursor from a row returned by :func:`page_after`."""
        return cls(hit["position"], tuple(hit["sort_values"]))

    @classmethod
    def parse(cls, token: str) -> Cursor:
        position, *values = json.loads(base64.urlsafe_b64decode(token))
        return cls(position, tuple(values))

    def __str__(self) -> str:
        """Encode the cursor as a token that is safe in URLs and on command lines."""
        return base64.urlsafe_b64encode(
            json.dumps([self.position, *self.values]).encode()
        ).decode()


def page_after(
    hits_df: DataFrame,
    order: Sequence[SortKey],
    size: int,
    cursor: Cursor | None = None,
) -> DataFrame:
    """Return the first ``size`` hits after the cursor (or from the start), adding ``position`` and ``sort_values``.

    Ties are broken by ``id``. The filter uses simple comparisons, so Parquet predicate pushdown skips earlier hits.
    """
    sort_keys = [*order, SortKey("id")]
    if size < 1:
        raise ValueError("a page holds at least one hit")
    if cursor:
        if len(cursor.values) != len(sort_keys):
            raise ValueError("the cursor comes from a search in another order")
        hits_df = hits_df.filter(_is_after_cursor(hits_df, sort_keys, cursor.values))
    sort_exprs = [key.order for key in sort_keys]
    position = row_number().over(Window.orderBy(*sort_exprs)).cast("bigint") + (
        cursor.position if cursor else 0
    )
    sort_values = array(*[col(key.path).cast("string") for key in sort_keys])
    return (
        hits_df.orderBy(*sort_exprs)
        .limit(size)
        .withColumns({"position": position, "sort_values": sort_values})
    )


def iter_pages(
    hits_df: DataFrame, order: Sequence[SortKey], size: int
) -> Iterator[list[Row]]:
    """Lazily fetch and yield successive pages of hits."""
    cursor = None
    while page := sorted(
        page_after(hits_df, order, size, cursor).collect(),
        key=lambda hit: hit["position"],
    ):
        yield page
        cursor = Cursor.after(page[-1])


def _is_after_cursor(
    hits_df: DataFrame,
    sort_keys: Sequence[SortKey],
    cursor_values: Sequence[str | None],
) -> Column:
    key_schema = hits_df.select(*[key.path for key in sort_keys]).schema
    is_after = lit(False)
    for key, cursor_value, field in reversed(
        list(zip(sort_keys, cursor_values, key_schema))
    ):
        value = None if cursor_value is None else lit(cursor_value).cast(field.dataType)
        is_after = key.beyond(value) | (key.level_with(value) & is_after)
    return is_after
