"""Tables derived from the stream of work revisions: feed activity, new citations, retraction alerts.

Results are independent of arrival order, micro-batch boundaries and duplicate deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    explode,
    lit,
    substring,
)

from scholarflow.functions import links
from scholarflow.functions.identifiers import null_if_empty, short_id
from scholarflow.functions.typed import strict_cast
from scholarflow.operators.joins import join_skewed
from scholarflow.scratch import temporary_folder, materialize_parquet
from scholarflow.sinks.datasets import Dataset
from scholarflow.sinks.store import Store
from scholarflow.streaming.runner import run_available_batches


def track_activity(
    store: Store, updates_df: DataFrame, late_after_days: int = 1
) -> Dataset:
    """Aggregate revision counts and delivery delays by change date and work type.

    Updates and duplicates can arrive arbitrarily late, so there is no watermark and the RocksDB state store
    retains every ``update_id``.
    """
    received_date = col("received_at").cast("date")
    change_day = coalesce(
        strict_cast(substring("updated_date", 1, 10), "date"), received_date
    )
    counts_df = (
        updates_df.select(
            "update_id",
            change_day.alias("change_day"),
            coalesce(null_if_empty("type"), lit("unknown")).alias("work_type"),
            date_diff(received_date, change_day).alias("delay"),
        )
        .dropDuplicates(["update_id"])
        .groupBy("change_day", "work_type")
        .agg(
            count("*").alias("n_updates"),
            count_if(col("delay") > late_after_days).alias("n_late"),
            F.max("delay").alias("max_delay_days"),
        )
    )
    activity = store.dataset("update_activity", "change_day", "work_type")
    run_available_batches(counts_df, activity, "activity", activity.upsert)
    return activity


def track_new_citations(
    store: Store, updates_df: DataFrame, works_df: DataFrame
) -> Dataset:
    """Track citations present in revisions but not in the snapshot's ``works_df``, with their ``first_seen`` time."""
    citations = store.dataset("new_citations", "citing_id", "cited_id")
    citation_cols = [
        col("id").alias("citing_id"),
        explode(links.cited_ids()).alias("cited_id"),
    ]

    def upsert_batch(batch_df: DataFrame) -> None:
        with temporary_folder(store.spark, "batch") as folder:
            earliest_df = batch_df.groupBy(*citations.key).agg(
                F.min("received_at").alias("first_seen")
            )
            candidates_df = materialize_parquet(earliest_df, f"{folder}/claimed")
            revised_df = works_df.join(
                candidates_df.select(col("citing_id").alias("id")).distinct(),
                "id",
                "left_semi",
            )
            new_df = candidates_df.join(
                revised_df.select(*citation_cols), citations.key, "left_anti"
            )
            citations.upsert(
                new_df,
                unless=lambda stored, incoming: stored["first_seen"]
                <= incoming["first_seen"],
            )

    run_available_batches(
        _normalize_and_filter_ids(updates_df).select(*citation_cols, "received_at"),
        citations,
        "citations",
        upsert_batch,
    )
    return citations


def track_retractions(
    store: Store, updates_df: DataFrame, works_df: DataFrame, citing_df: DataFrame
) -> Dataset:
    """Record an alert for each work in ``citing_df`` that cites a work newly retracted by a revision.

    A retraction is new if it is not flagged in the snapshot's ``works_df``. Later revisions do not clear an alert.
    """
    alerts = store.dataset("retraction_alerts", "retracted_id", "citing_id")
    known_df = works_df.filter("is_retracted").select(col("id").alias("retracted_id"))
    citations_df = citing_df.select(
        explode(links.cited_ids()).alias("retracted_id"),
        col("id").alias("citing_id"),
        col("display_name").alias("citing_name"),
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        with temporary_folder(store.spark, "batch") as folder:
            earliest_df = batch_df.groupBy(col("id").alias("retracted_id")).agg(
                F.min("received_at").alias("flagged_at")
            )
            # Materialize first so the planner knows this side is small and can avoid shuffling all citations.
            retracted_df = materialize_parquet(
                earliest_df.join(known_df, "retracted_id", "left_anti"),
                f"{folder}/retracted",
            )
            if retracted_df.isEmpty() and alerts.exists():
                return
            new_df = join_skewed(citations_df, retracted_df, "retracted_id").select(
                *alerts.key, "flagged_at", "citing_name"
            )
            alerts.upsert(
                new_df,
                unless=lambda stored, incoming: stored["flagged_at"]
                <= incoming["flagged_at"],
            )

    retraction_updates_df = (
        _normalize_and_filter_ids(updates_df)
        .filter("is_retracted")
        .select("id", "received_at")
    )
    run_available_batches(retraction_updates_df, alerts, "retractions", upsert_batch)
    return alerts


def _normalize_and_filter_ids(updates_df: DataFrame) -> DataFrame:
    return updates_df.withColumn("id", short_id("id")).filter(col("id").isNotNull())
