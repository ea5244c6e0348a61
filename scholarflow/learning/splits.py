"""Deterministic train/test split for works."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, right, when

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def split_by_id(label: Column) -> Column:
    """Hold out labelled rows whose id ends in 0 or 5 (about 20%), so the split is stable across snapshots."""
    return (
        when(label.isNull(), UNLABELLED)
        .when(right("id", lit(1)).isin("0", "5"), TEST)
        .otherwise(TRAIN)
    )
