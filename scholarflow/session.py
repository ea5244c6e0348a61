"""Create a Spark session with the configuration the jobs expect."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on popular works, authors and venues rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Cleaning rules build hundreds of column expressions, and capturing a call site for each is slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load batch generates more classes than the default codegen cache can retain for the next batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_settings_lock = threading.Lock()
_previous_settings: dict[tuple[SparkSession, str], list[str | None]] = defaultdict(list)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset when ``spark-submit`` provides it."""
    builder = SparkSession.builder.appName("scholarflow").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override a session's SQL settings within a ``with`` block.

    Multiple threads may set the same values concurrently; the last one to exit restores the original values.
    """
    with _settings_lock:
        for name, value in settings.items():
            _previous_settings[spark, name].append(spark.conf.get(name, None))
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for name in settings:
                if (value := _previous_settings[spark, name].pop()) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
                if not _previous_settings[spark, name]:
                    del _previous_settings[spark, name]
