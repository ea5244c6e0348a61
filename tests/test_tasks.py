from __future__ import annotations

from pyspark.sql.functions import col, repeat

from scholarflow.session import changed_settings
from scholarflow.tasks import ARROW_BATCH_BYTES, ARROW_BATCH_CONFIG_KEY, map_batches


def measure_batch_sizes(spark, n_rows: int, row_bytes: int) -> list[int]:
    def count_batch_bytes(batches):
        return (
            {"n_bytes": [sum(map(len, batch["text"].to_pylist()))]} for batch in batches
        )

    text_df = spark.range(0, n_rows, 1, 1).select(
        repeat((col("id") % 10).cast("string"), row_bytes).alias("text")
    )
    return [
        row.n_bytes
        for row in map_batches(text_df, count_batch_bytes, "n_bytes long").collect()
    ]


def test_batches_respect_byte_limit(spark):
    sizes = measure_batch_sizes(spark, 300, 100_000)
    assert sum(sizes) == 30_000_000
    assert max(sizes) <= ARROW_BATCH_BYTES + 100_000


def test_oversized_row_is_not_split(spark):
    assert (
        measure_batch_sizes(spark, 2, ARROW_BATCH_BYTES + 1)
        == [ARROW_BATCH_BYTES + 1] * 2
    )


def test_session_config_overrides_default_byte_limit(spark):
    with changed_settings(spark, {ARROW_BATCH_CONFIG_KEY: "1500"}):
        assert measure_batch_sizes(spark, 6, 1000) == [2000] * 3
