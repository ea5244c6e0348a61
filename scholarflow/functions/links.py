"""Column expressions that extract a work's foreign keys as short ids.

Id shortening is idempotent, so these apply to both raw and cleaned works. Each references only the
nested fields it needs, which allows column pruning in Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_compact, array_remove, col, flatten

from scholarflow.functions.identifiers import distinct_ids, short_id


def venue_id() -> Column:
    return short_id("host_venue.id")


def author_ids() -> Column:
    return distinct_ids("authorships.author.id")


def institution_ids() -> Column:
    return distinct_ids(flatten(array_compact("authorships.institutions"))["id"])


def concept_ids() -> Column:
    return distinct_ids("concepts.id")


def referenced_ids() -> Column:
    """Return the distinct ids of referenced works, including self-references."""
    return distinct_ids("referenced_works")


def cited_ids() -> Column:
    """Return the distinct ids of referenced works, excluding self-references. Requires a short ``id`` column."""
    return array_remove(referenced_ids(), col("id"))
