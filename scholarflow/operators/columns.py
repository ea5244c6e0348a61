"""Helpers for referencing and adding columns, and for creating small DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def column(name: str) -> Column:
    """Reference a top-level column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, such as a parsed record, so that it is evaluated only once.

    After ``withColumn``, Spark inlines the expression into every filter that references the column.
    Exploding a single-element array prevents this.
    """
    return df.withColumn(name, explode(array(value)))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in struct_type
    ]
    return spark.range(1).select(*columns).limit(0)


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame of literals in the JVM, so that reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    if not records:
        return create_empty_df(spark, struct_type)
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(records)), ArrayType(struct_type)))
    )
