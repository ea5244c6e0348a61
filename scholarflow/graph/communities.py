"""Community detection by synchronous label propagation (Raghavan, Albert and Kumara, 2007)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from scholarflow.operators.joins import join_in_tiles, join_skewed
from scholarflow.operators.overlaps import (
    LARGE_SET,
    Cohorts,
    build_cohorts,
    explode_memberships,
    generate_member_pairs,
)
from scholarflow.operators.ranking import top_per_group, with_global_row_number
from scholarflow.scratch import IntermediateTables, job_steps


def propagate_labels(
    teams: DataFrame, iterations: int, size_threshold: int = LARGE_SET
) -> DataFrame:
    """Return ``(member, label)`` for all members of ``teams``, a set table in which each set has a ``weight``.

    The edge between two members has the total weight of their shared teams, and each member has a self-loop of
    weight 1. Members start with their own id as label, and in each iteration adopt the label with the highest total
    edge weight. Ties go to the smallest label.

    Teams larger than ``size_threshold`` are never expanded into edges. Their label weights are aggregated once per
    iteration, and all members of the same large teams (a cohort) share those totals. A label that appears in none of
    a member's small teams can win only by ranking highest in the totals, so each member scores just the cohort's top
    labels and the labels of its small teams.

    Every iteration shuffles all edges, so ids are replaced by their much smaller row numbers in id order.
    """
    with job_steps(teams.sparkSession, "communities") as steps:
        id_index = with_global_row_number(
            explode_memberships(teams).select("member").distinct(), ["member"], "place"
        )
        teams = steps.store(_index_teams(teams, id_index))
        cohorts = build_cohorts(teams.filter(col("size") > size_threshold), steps.store)
        members = id_index.select(col("place").alias("member"))
        edges = steps.store(
            _build_neighbour_links(
                members, teams.filter(col("size") <= size_threshold), cohorts
            )
        )
        has_large_teams = not cohorts.members.isEmpty()

        labels = members.withColumn("label", col("member"))
        for _ in range(iterations):
            scores = _sum_weights(
                _join_neighbour_labels(edges.filter(isnull("cohort")), labels),
                "member",
                "label",
            )
            best_label = F.min(struct(-col("weight"), "label"))["label"]
            with job_steps(teams.sparkSession, "tallies") as iteration_steps:
                if has_large_teams:
                    cohort_scores = _add_large_team_votes(
                        _join_neighbour_labels(
                            edges.filter(isnotnull("cohort")), labels
                        ),
                        cohorts,
                        labels,
                        iteration_steps,
                    )
                    scores = scores.union(cohort_scores.select(*scores.columns))
                previous_labels, labels = labels, steps.store(
                    scores.groupBy("member").agg(best_label.alias("label"))
                )
            steps.release(previous_labels)
        for col_name in ("member", "label"):
            labels = join_skewed(
                labels.withColumnRenamed(col_name, "place"),
                id_index.toDF(col_name, "place"),
                "place",
            )
            labels = labels.select("member", "label")
        return steps.result(labels)


def _index_teams(teams: DataFrame, id_index: DataFrame) -> DataFrame:
    """Assign each team a numeric ``id`` and replace its member ids with their row numbers (``place``)."""
    memberships = join_skewed(
        explode_memberships(teams, "size", "weight"), id_index, "member"
    )
    indexed_teams = memberships.groupBy("id", "size", "weight").agg(
        collect_list("place").alias("members")
    )
    return indexed_teams.withColumn("id", monotonically_increasing_id())


def _join_neighbour_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return join_skewed(
        edges, labels.withColumnRenamed("member", "neighbour"), "neighbour"
    ).drop("neighbour")


def _build_neighbour_links(
    members: DataFrame, small_teams: DataFrame, cohorts: Cohorts
) -> DataFrame:
    """Return ``(member, cohort, neighbour, weight)`` for all edges not covered by the large-team totals."""
    edges = _sum_weights(
        generate_member_pairs(small_teams, "weight").toDF(
            "member", "neighbour", "weight"
        ),
        "member",
        "neighbour",
    )
    # The totals already count the member itself at its large teams' weight. Offset that so its own label counts as 1.
    cohort_weights = join_skewed(
        cohorts.members, _sum_weights(cohorts.sets, "cohort"), "cohort"
    )
    self_loops = members.join(cohort_weights, "member", "left").select(
        "member", "member", 1 - coalesce("weight", lit(0))
    )
    return join_skewed(edges.union(self_loops), cohorts.members, "member", "left")


def _add_large_team_votes(
    votes: DataFrame, cohorts: Cohorts, labels: DataFrame, steps: IntermediateTables
) -> DataFrame:
    label_counts = steps.store(
        cohorts.members.join(labels, "member").groupBy("cohort", "label").count()
    )
    team_votes = join_skewed(label_counts, cohorts.sets, "cohort").withColumn(
        "weight", col("weight") * col("count")
    )
    team_totals = steps.store(_sum_weights(team_votes, "id", "label"))

    def sum_cohort_votes(df: DataFrame) -> DataFrame:
        lookup_keys = join_skewed(
            df.select("cohort", "label").distinct(),
            cohorts.sets.select("cohort", "id"),
            "cohort",
        )
        return _sum_weights(
            join_skewed(lookup_keys, team_totals, ["id", "label"]), "cohort", "label"
        )

    top_labels = _top_two_per_group(
        sum_cohort_votes(_candidate_labels(label_counts, team_totals, cohorts)),
        "cohort",
        "weight",
    )
    candidates = join_skewed(cohorts.members, top_labels, "cohort").withColumn(
        "weight", lit(0)
    )
    scores = steps.store(
        _sum_weights(votes.unionByName(candidates), "member", "cohort", "label")
    )
    with_totals = join_skewed(
        scores,
        sum_cohort_votes(scores).withColumnRenamed("weight", "tally"),
        ["cohort", "label"],
        "left",
    )
    return with_totals.withColumn("weight", col("weight") + coalesce("tally", lit(0)))


def _candidate_labels(
    label_counts: DataFrame, team_totals: DataFrame, cohorts: Cohorts
) -> DataFrame:
    """Return ``(cohort, label)`` candidates that include each cohort's top two labels by total weight.

    A label that appears in none of a cohort's teams but the largest must be in that team's top two. A label held by a
    single cohort must be in that cohort's top two by count, since every team weights a cohort's members equally.
    """
    shared_labels = (
        label_counts.groupBy("label").count().filter(col("count") > 1).select("label")
    )
    eligible_labels = shared_labels.union(
        _top_two_per_group(label_counts, "cohort", "count").select("label")
    )
    team_candidates = join_skewed(
        team_totals.select("id", "label"), eligible_labels, "label", "left_semi"
    )
    from_largest_team = join_skewed(
        cohorts.sets.filter("largest"),
        _top_two_per_group(team_totals, "id", "weight"),
        "id",
    )
    from_other_teams = join_in_tiles(
        cohorts.sets.filter(~col("largest")).select("id", "cohort"),
        team_candidates,
        "id",
    )
    return from_largest_team.select("cohort", "label").union(
        from_other_teams.select("cohort", "label")
    )


def _top_two_per_group(df: DataFrame, group_col: str, score_col: str) -> DataFrame:
    """Return the top two labels per group, since the first may rank highest only because of a member's own vote."""
    return top_per_group(df, [group_col], [desc(score_col), "label"], 2).select(
        group_col, "label"
    )


def _sum_weights(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.sum("weight").alias("weight"))
