"""File pruning for sorted index tables.

Parquet statistics can skip row groups only after a task has opened the file, so a search would still need a task for
every index file. The manifest therefore stores each file's min and max key, and Spark reads only the files whose key
range overlaps the query.

A row's key is the concatenation of its sort columns, each terminated by a NUL character. Exact-value, token-prefix and
whole-field lookups then all reduce to the same key *prefix* check.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, make_valid_utf8, substring

from scholarflow.operators.joins import collect_values_if_small
from scholarflow.sinks.layout import build_file_parts
from scholarflow.sinks.manifests import Part

# Min/max keys are truncated to this length to limit manifest size. Truncation only makes pruning less selective.
KEY_LENGTH = 128

_KEY_TERMINATOR = "\0"


@dataclass(frozen=True)
class IndexFilter:
    """An index row filter (``keep``) and key prefixes (``starts``). Every matching key has one of the prefixes."""

    keep: Callable[[DataFrame], DataFrame] = lambda df: df
    starts: Sequence[str] = ("",)

    @classmethod
    def equal_to(cls, column: str, values: Sequence[str]) -> IndexFilter:
        return cls(
            lambda df: df.filter(col(column).isin(list(values))),
            [value + _KEY_TERMINATOR for value in values],
        )

    @classmethod
    def starting_with(cls, column: str, prefixes: Sequence[str]) -> IndexFilter:
        return cls(
            lambda df: df.filter(
                reduce(or_, map(col(column).startswith, prefixes), lit(False))
            ),
            prefixes,
        )

    @classmethod
    def among(cls, column: str, values_df: DataFrame) -> IndexFilter:
        """Match the strings in a single-column DataFrame. Large inputs use a semi join with no file pruning."""
        if (values := collect_values_if_small(values_df)) is not None:
            return cls.equal_to(column, values)
        return cls(
            lambda df: df.join(
                values_df.toDF("_wanted"), col(column) == col("_wanted"), "left_semi"
            )
        )

    def within(self, column: str, value: str) -> IndexFilter:
        """Return this filter restricted to rows where the preceding sort column equals ``value``."""
        prefixes = [value + _KEY_TERMINATOR + prefix for prefix in self.starts]
        return IndexFilter(
            lambda df: self.keep(df.filter(col(column) == value)), prefixes
        )

    def files(self, parts: Sequence[Part]) -> list[Part]:
        """Return the parts that may contain matching rows. Parts without a key range are never pruned."""
        prefixes = tuple(sorted(prefix[:KEY_LENGTH] for prefix in self.starts))
        return [
            part
            for part in parts
            if part.may_hold(prefixes) or part.keys[0].startswith(prefixes)
        ]


def has_single_value_file(value: str, parts: Sequence[Part]) -> bool:
    """Check whether any file of a table sorted by one column contains only ``value``, without opening any files."""
    return any(part.keys == (value + _KEY_TERMINATOR,) * 2 for part in parts)


def split_into_ranges(
    folder_part: Part, scan_df: DataFrame, sort_columns: Sequence[str]
) -> list[Part]:
    """Return one part, with its key range, for each non-empty file in a folder."""
    key = substring(
        make_valid_utf8(concat_ws(_KEY_TERMINATOR, *sort_columns, lit(""))),
        1,
        KEY_LENGTH,
    )
    return build_file_parts(folder_part, scan_df, key)
