"""Record history (SCD Type 2): every revision is stored with its validity interval for point-in-time queries.

A history table holds cleaned records with ``revision`` (from 1), ``update_id``, ``valid_from`` and an exclusive
``valid_to``. ``valid_from`` is null for the snapshot record, and ``valid_to`` is null for the current one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    substring,
)

from scholarflow.entities import Entity
from scholarflow.ingest.updates import revision_key
from scholarflow.operators.cleaning import clean
from scholarflow.operators.joins import join_skewed
from scholarflow.operators.ranking import first_per_key
from scholarflow.scratch import job_steps
from scholarflow.sinks.datasets import Dataset
from scholarflow.sinks.store import Store


def get_or_create_history(store: Store, entity: Entity, records: DataFrame) -> Dataset:
    """Return the entity's history, initializing it from the raw snapshot ``records`` if it does not exist."""
    history = store.dataset(f"{entity.name}_history", "id", "revision")
    if not history.exists():
        null_ts = lit(None).cast("timestamp_ntz")
        initial_cols = {
            "update_id": lit(None).cast("bigint"),
            "valid_from": null_ts,
            "valid_to": null_ts,
            "revision": lit(1),
        }
        history.replace(clean(records, entity).withColumns(initial_cols))
    return history


def add_revisions(history: Dataset, entity: Entity, updates: DataFrame) -> None:
    """Merge raw updates with ``update_id`` and ``received_at`` into a history, rewriting only the affected records.

    At any point in time, the current record is the latest update received so far, ordered by ``updated_date`` and
    then ``update_id``. Updates that are stale on arrival, duplicated or missing an id are ignored, and the
    result does not depend on the order in which batches are added.
    """
    incoming = (
        clean(updates, entity)
        .filter(col("id").isNotNull())
        .withColumnRenamed("received_at", "valid_from")
    )
    existing = (
        history.read()
        .join(incoming.select("id").distinct(), "id", "left_semi")
        .drop("revision", "valid_to")
    )
    with job_steps(history.spark, "history") as steps:
        versions = existing.unionByName(incoming, allowMissingColumns=True)
        versions = steps.store(
            first_per_key(versions, ["id", "update_id"], ["valid_from"])
        )
        intervals = _validity_intervals(
            steps.store(_effective_versions(versions))
        ).alias("period")
        full_records = versions.drop("valid_from").alias("whole")
        join_condition = [
            col(f"whole.{key}").eqNullSafe(col(f"period.{key}"))
            for key in ("id", "update_id")
        ]
        revisions = full_records.join(intervals, join_condition).select(
            "whole.*", "valid_from", "valid_to", "revision"
        )
        history.upsert(revisions, replacing=versions.select("id").distinct())


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the records that were current at ``timestamp``, a naive datetime in UTC."""
    as_of_ts = lit(timestamp.isoformat()).cast("timestamp_ntz")
    has_started = isnull("valid_from") | (col("valid_from") <= as_of_ts)
    return history.filter(
        has_started & (isnull("valid_to") | (col("valid_to") > as_of_ts))
    )


def _effective_versions(versions: DataFrame) -> DataFrame:
    """Return ``(id, hour, valid_from, update_id)`` for versions that supersede all others received up to that time.

    Windows run within each hour and then across hours, so a frequently updated record does not skew a single task.
    """
    precedence = struct(
        col("update_id").isNotNull().alias("is_update"),
        revision_key(versions).alias("revision"),
    )
    hour = coalesce(substring(col("valid_from").cast("string"), 1, 13), lit("")).alias(
        "hour"
    )
    max_per_timestamp = versions.groupBy("id", hour, "valid_from").agg(
        F.max(precedence).alias("merit")
    )
    hourly = max_per_timestamp.groupBy("id", "hour").agg(F.max("merit").alias("merit"))
    hourly = hourly.select(
        "id",
        "hour",
        F.max("merit").over(_preceding_rows_window("hour", "id")).alias("carried"),
    )
    previous_max = greatest(
        "carried",
        F.max("merit").over(_preceding_rows_window("valid_from", "id", "hour")),
    )
    with_previous_max = join_skewed(
        max_per_timestamp, hourly, ["id", "hour"]
    ).withColumn("best_before", previous_max)
    effective = with_previous_max.filter(
        isnull("best_before") | (col("merit") > col("best_before"))
    )
    return effective.select("id", "hour", "valid_from", "merit.revision.update_id")


def _validity_intervals(versions: DataFrame) -> DataFrame:
    hourly = versions.groupBy("id", "hour").agg(
        count("*").alias("n"), F.min("valid_from").alias("opens")
    )
    hourly = hourly.select(
        "id",
        "hour",
        coalesce(F.sum("n").over(_preceding_rows_window("hour", "id")), lit(0)).alias(
            "n_before"
        ),
        lead("opens")
        .over(Window.partitionBy("id").orderBy("hour"))
        .alias("next_opens"),
    )
    hour_window = Window.partitionBy("id", "hour").orderBy("valid_from")
    return join_skewed(versions, hourly, ["id", "hour"]).select(
        "id",
        "update_id",
        "valid_from",
        coalesce(lead("valid_from").over(hour_window), "next_opens").alias("valid_to"),
        (col("n_before") + row_number().over(hour_window))
        .cast("int")
        .alias("revision"),
    )


def _preceding_rows_window(order_col: str, *partition_cols: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
