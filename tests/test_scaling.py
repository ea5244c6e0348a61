"""Tests for behavior that matters only on a cluster: data skew, large arrays and a shared scratch directory."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    greatest,
    input_file_name,
    lit,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    transform,
    when,
)

from scholarflow import scratch
from scholarflow.analytics import citations, collaboration
from scholarflow.entities import AUTHORS, WORKS
from scholarflow.ingest.loader import load_into
from scholarflow.operators import joins
from scholarflow.operators.joins import join_in_tiles, join_skewed
from scholarflow.operators.ranking import top_per_group
from scholarflow.search import indexing
from scholarflow.search.index_files import split_into_ranges
from scholarflow.search.live_index import IndexedState
from scholarflow.sinks.manifests import Part
from scholarflow.sources.tables import RawTables
from tests.building import (
    get_physical_plan,
    records,
    collect_sorted_rows,
    get_stage_metrics,
    make_work,
    write_files,
)

LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


def max_partition_fraction(df) -> float:
    row_counts = dict(
        df.select(spark_partition_id().alias("task")).groupBy("task").count().collect()
    ).values()
    return max(row_counts) / sum(row_counts)


def count_rows_per_file(df) -> list[int]:
    return [
        row["count"]
        for row in df.select(input_file_name().alias("file"))
        .groupBy("file")
        .count()
        .collect()
    ]


@pytest.fixture
def titled(spark):
    """Return 3,000 works whose titles each contain one shared token and one unique token."""
    work_id = concat(lit("W"), "id")
    return spark.range(3_000).select(
        work_id.alias("id"), concat(lit("the "), work_id).alias("display_name")
    )


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows, a third of which have key 0."""
    return spark.range(0, 60_000, 1, 16).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )


def test_skew_join_splits_hot_key_despite_aggregations_on_join_key(skewed, set_conf):
    set_conf(LARGE_DATA_CONFIG)
    key_counts_df = skewed.groupBy("key").count()
    plans = []
    for joined_df in (
        skewed.join(key_counts_df, "key"),
        join_skewed(skewed, key_counts_df, "key"),
    ):
        aggregated_df = joined_df.groupBy("key").agg(F.max(col("id") + col("count")))
        assert (0, 59_997 + 20_000) in map(tuple, aggregated_df.collect())
        plans.append(get_physical_plan(aggregated_df))
    assert ["skew=true" in plan for plan in plans] == [False, True]


def test_tiled_join_distributes_hot_key_across_partitions(spark, set_conf):
    set_conf(LARGE_DATA_CONFIG)
    left_df = spark.range(310).select(
        greatest(col("id") - 299, lit(0)).alias("key"), col("id").alias("a")
    )
    joined_df = join_in_tiles(
        left_df, left_df.withColumnRenamed("a", "b"), "key", tile_rows=20
    )
    assert joined_df.distinct().count() == joined_df.count() == 300 * 300 + 10
    assert max_partition_fraction(joined_df) < 0.1


def test_merge_list_above_broadcast_threshold_does_not_shuffle_wide_records(
    spark, set_conf, tmp_path
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    work_id = concat(lit("c/W"), "id").alias("id")
    spark.range(10).select(work_id, lit("words").alias("abstract")).write.parquet(
        f"{tmp_path}/works.parquet"
    )
    merged_ids_df = spark.range(3, 50_000).select(lit("works").alias("entity"), work_id)
    merged_ids_df.write.parquet(f"{tmp_path}/merged_ids.parquet")
    tables = RawTables(spark, str(tmp_path))
    baseline_df = tables.unmerged(WORKS)
    in_place_df = tables.unmerged_in_place(WORKS)
    assert [
        "Exchange hashpartitioning" in get_physical_plan(df)
        for df in (baseline_df, in_place_df)
    ] == [True, False]
    assert (
        collect_sorted_rows(in_place_df)
        == collect_sorted_rows(baseline_df)
        == [("W0", "words"), ("W1", "words"), ("W2", "words")]
    )


def test_top_per_group_limits_rows_before_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(
        top_per_group(skewed, ["key"], ["id"], 3)
    ).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_large_team_avoids_pairwise_expansion(spark):
    """Expanding these 50,000 authors would produce 2.5 billion pairs. Each also has a two-author paper."""

    def build_authorships(first_id, last_id):
        author_ids = sequence(first_id, last_id).cast("array<string>")
        return transform(
            author_ids,
            lambda author_id: struct(struct(author_id.alias("id")).alias("author")),
        )

    two_author_works_df = spark.range(100_000, 150_000, 2).select(
        build_authorships(col("id"), col("id") + 1).alias("authorships")
    )
    works_df = two_author_works_df.union(
        spark.range(1).select(build_authorships(lit(100_000), col("id") + 149_999))
    )
    works_df = works_df.withColumn("publication_year", lit(2020))

    top_coauthors_df = (
        collaboration.top_coauthors(works_df, top=2)
        .filter(col("author_id") == "149999")
        .orderBy("rank")
    )
    assert [(row.coauthor_id, row.n_joint) for row in top_coauthors_df.collect()] == [
        ("149998", 2),
        ("100000", 1),
    ]
    communities_df = collaboration.coauthor_communities(works_df, iterations=1)
    assert (
        communities_df.filter(col("author_id") == "149999").first().community_id
        == "149998"
    )


def test_nearly_identical_large_teams_avoid_pairwise_expansion(spark):
    """Team ``n`` of four has authors 100000 to 120000 except ``100000 + n``: 400 million ordered pairs per team."""
    author_ids = array_remove(
        sequence(lit(100_000), lit(120_000)), (col("id") + 100_000).cast("int")
    )
    authorships = transform(
        author_ids.cast("array<string>"),
        lambda author_id: struct(struct(author_id.alias("id")).alias("author")),
    )
    works_df = spark.range(4).select(
        authorships.alias("authorships"), (2020 - col("id")).alias("publication_year")
    )

    coauthor_counts_df = (
        collaboration.top_coauthors(works_df, top=2)
        .groupBy("rank", "coauthor_id", "n_joint", "last_year")
        .count()
    )
    assert sorted(coauthor_counts_df.collect()) == [
        (1, "100004", 3, 2019, 1),
        (1, "100004", 3, 2020, 3),
        (1, "100004", 4, 2020, 19_996),
        (1, "100005", 4, 2020, 1),
        (2, "100005", 3, 2019, 1),
        (2, "100005", 3, 2020, 3),
        (2, "100005", 4, 2020, 19_995),
        (2, "100006", 4, 2020, 2),
    ]
    communities_df = collaboration.coauthor_communities(works_df, iterations=1)
    assert sorted(
        communities_df.select("community_id", "community_size").distinct().collect()
    ) == [("100004", 20_000), ("100005", 1)]


def test_job_deletes_intermediate_tables_and_keeps_result(spark):
    def first_file_exists(files):
        return Path(files[0].removeprefix("file://")).exists()

    with scratch.job_steps(spark, "test") as steps:
        first_df = steps.store(spark.range(3))
        second_df = steps.store(first_df)
        steps.release(first_df, spark.range(3))
        assert (
            first_file_exists(first_df.inputFiles()),
            first_file_exists(second_df.inputFiles()),
        ) == (False, True)
        result_df = steps.result(second_df)
    assert not first_file_exists(second_df.inputFiles()) and result_df.count() == 3


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )
    with scratch.temporary_folder(spark, "test") as folder:
        assert Path(folder).parent == Path(checkpoint_dir) and Path(folder).is_dir()
    assert not Path(folder).exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_disruption_shuffle_size_is_bounded_by_citation_count(spark):
    work_ids = [f"W{number:02}" for number in range(80)]
    works_df = records(
        spark,
        WORKS,
        [
            make_work(work_id, cites=work_ids[:index])
            for index, work_id in enumerate(work_ids)
        ],
    )
    actual = []
    stages = get_stage_metrics(
        spark,
        lambda: actual.extend(collect_sorted_rows(citations.disruption(works_df))),
    )
    assert actual == [(work_ids[index], 79 - index, 0, -1.0) for index in range(1, 79)]
    assert max(stage.shuffleWriteRecords() for stage in stages) <= 80 * 79 // 2


def test_load_coalesces_small_files_into_few_tasks_and_buckets(spark, store, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    files = {
        f"authors/day/{number}.gz": [{"id": f"A{number}"}]
        for number in range(100 * cores)
    }
    root = write_files(tmp_path / "snapshot", files)
    stages = get_stage_metrics(spark, lambda: load_into(store, root, [AUTHORS]))
    stored_df = store.records(AUTHORS).read()
    assert dict(collect_sorted_rows(stored_df, "_path", "id")) == {
        path: lines[0]["id"] for path, lines in files.items()
    }
    assert len(stored_df.inputFiles()) <= 2 * cores
    assert max(stage.numTasks() for stage in stages) <= len(files) / 4


def test_label_propagation_iteration_does_not_shuffle_string_ids(spark):
    """2,000 teams of four produce 32,000 edges, including self-loops. Each author ID has 128 characters."""
    author_ids = transform(
        sequence(col("id") * 4, col("id") * 4 + 3),
        lambda n: sha2(n.cast("string"), 512),
    )
    authorships = transform(
        author_ids,
        lambda author_id: struct(struct(author_id.alias("id")).alias("author")),
    )
    works_df = spark.range(2_000).select(
        authorships.alias("authorships"), lit(2020).alias("publication_year")
    )

    def measure_shuffle_bytes(iterations):
        stages = get_stage_metrics(
            spark, lambda: collaboration.coauthor_communities(works_df, iterations)
        )
        return sum(stage.shuffleWriteBytes() for stage in stages)

    assert measure_shuffle_bytes(2) - measure_shuffle_bytes(1) < 32_000 * 50


def test_cocitation_task_count_scales_with_pair_count(spark, monkeypatch):
    """Each of 200 works in a ring graph cites the next 20, producing 38,000 pairs."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 2_000)
    works = [
        make_work(f"W{n}", cites=[f"W{(n + offset) % 200}" for offset in range(1, 21)])
        for n in range(200)
    ]
    actual = []

    def count_by_weight():
        actual.extend(
            collect_sorted_rows(
                citations.cocitations(records(spark, WORKS, works))
                .groupBy("n_together")
                .count()
            )
        )

    pairing_stage = max(
        get_stage_metrics(spark, count_by_weight),
        key=lambda stage: stage.shuffleWriteRecords(),
    )
    assert sorted(actual) == [(n_together, 200) for n_together in range(2, 20)]
    assert (
        pairing_stage.numTasks(),
        spark.conf.get("spark.sql.shuffle.partitions"),
    ) == (19, "8")


def test_store_writes_index_in_bounded_sorted_runs(store, titled, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 500)
    dataset = replace(store, searchable=True).records(WORKS)
    dataset.replace(titled)
    row_counts = count_rows_per_file(IndexedState(dataset.state(), WORKS).tokens())
    assert sum(row_counts) == 6_000 and max(row_counts) < 1_000


def test_index_file_key_ranges_are_computed_without_buffering_rows(spark, tmp_path):
    folder, parts = f"{tmp_path}/run", []
    spark.range(100_000, 400_000, 1, 2).select(
        col("id").cast("string").alias("token")
    ).write.parquet(folder)
    run = Part("tokens", "run", 0, since=1)
    tokens_df = spark.read.parquet(folder)
    stages = get_stage_metrics(
        spark, lambda: parts.extend(split_into_ranges(run, tokens_df, ["token"]))
    )
    assert [part.keys for part in parts] == [
        ("100000\0", "249999\0"),
        ("250000\0", "399999\0"),
    ]
    assert [part.n_bytes for part in parts] == [
        (tmp_path / part.path).stat().st_size for part in parts
    ]
    assert sum(stage.peakExecutionMemory() for stage in stages) < 300_000 * 8


def test_token_index_with_few_bytes_and_many_rows_has_bounded_range_partitions(
    titled, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 500)
    tokens_df = indexing.tokenize_texts(titled.withColumn("abstract", lit("")), WORKS)
    row_counts = count_rows_per_file(
        indexing.write_token_index(tokens_df, str(tmp_path / "tokens"))
    )
    assert sum(row_counts) == 6_000 and max(row_counts) < 1_000
