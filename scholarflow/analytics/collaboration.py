"""Collaboration analysis for coauthors, research groups and countries. ``works`` are unmerged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
)

from scholarflow.functions import links
from scholarflow.functions.arrays import evaluate_once
from scholarflow.graph.communities import propagate_labels
from scholarflow.graph.components import connected_components
from scholarflow.operators import overlaps
from scholarflow.operators.joins import join_skewed
from scholarflow.operators.ranking import top_per_group
from scholarflow.scratch import materialize


def build_author_teams(works: DataFrame) -> DataFrame:
    """Build a set table of distinct author lists, with the work count as ``weight`` and last year as ``latest``."""
    author_lists = works.select(links.author_ids().alias("members"), "publication_year")
    return materialize(
        overlaps.deduplicate_sets(
            author_lists, F.max("publication_year").alias("latest")
        )
    )


def top_coauthors(
    works: DataFrame, top: int = 5, large: int = overlaps.LARGE_SET
) -> DataFrame:
    """Return each author's top coauthors, ranked by number of joint works with ties broken by id.

    Only small teams are expanded into pairs. Authors who belong to the same large teams form a cohort and differ only
    by id. An author's top coauthors from large teams are therefore those of the cohort's first member, and each is
    among the ``top + 1`` lowest ids of its own cohort. The result is exact for teams of any size.
    """
    teams = build_author_teams(works)
    cohorts = overlaps.build_cohorts(teams.filter(col("size") > large))
    large_team_pairs = join_skewed(
        cohorts.members.toDF("a", "cohort"),
        _top_coauthors_by_cohort(cohorts, top, large),
        "cohort",
    )
    small_team_pairs = overlaps.generate_member_pairs(
        teams.filter(col("size") <= large), "weight", "latest"
    )
    candidates = (
        small_team_pairs.unionByName(
            large_team_pairs.filter(col("a") != col("b")).drop("cohort"),
            allowMissingColumns=True,
        )
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("n_small"), F.max("latest").alias("last_small"))
    )
    for side in ("a", "b"):
        candidates = join_skewed(
            candidates, cohorts.members.toDF(side, f"cohort_{side}"), side, "left"
        )
    candidates = materialize(candidates)
    cohort_keys = ["cohort_a", "cohort_b"]

    cohort_teams = cohorts.sets.select(
        col("cohort").alias("id"), struct("id", "weight", "latest").alias("member")
    )
    shared_teams = overlaps.find_shared_members(
        candidates.select(*cohort_keys).dropna().distinct(), cohort_teams, *cohort_keys
    )
    large_team_totals = shared_teams.groupBy(*cohort_keys).agg(
        F.sum("member.weight").alias("n_large"),
        F.max("member.latest").alias("last_large"),
    )
    joint_counts = join_skewed(
        candidates, large_team_totals, cohort_keys, "left"
    ).select(
        col("a").alias("author_id"),
        col("b").alias("coauthor_id"),
        (coalesce("n_small", lit(0)) + coalesce("n_large", lit(0))).alias("n_joint"),
        greatest("last_small", "last_large").alias("last_year"),
    )
    ranked = top_per_group(
        joint_counts, ["author_id"], [desc("n_joint"), "coauthor_id"], top
    )
    return ranked.select("author_id", "rank", "coauthor_id", "n_joint", "last_year")


def _top_coauthors_by_cohort(
    cohorts: overlaps.Cohorts, top: int, large: int
) -> DataFrame:
    """Return ``(cohort, b)`` rows for each cohort's first member and its best ``top + 1`` large-team coauthors.

    A coauthor who shares only one team has no more joint works than any other member of that team, so can qualify
    only as one of the team's lowest ids. Only those ids and coauthors who share several teams are ranked.
    """
    lowest_members = materialize(
        top_per_group(cohorts.members, ["cohort"], ["member"], top + 1)
    )
    pruned_teams = join_skewed(lowest_members, cohorts.sets, "cohort").groupBy(
        "id", "weight"
    )
    pruned_teams = pruned_teams.agg(sort_array(collect_list("member")).alias("members"))
    pruned_teams = overlaps.build_set_table(pruned_teams, col("members"), "weight")

    both_directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    recurring_pairs = overlaps.find_recurring_pairs(pruned_teams, large).select(
        inline(both_directions), "weight"
    )
    lowest_id_pairs = (
        pruned_teams.select(
            "members", F.slice("members", 1, top + 2).alias("least"), "weight"
        )
        .select(explode("members").alias("a"), "least", "weight")
        .select("a", explode("least").alias("b"), "weight")
        .filter(col("a") != col("b"))
    )
    first_members = lowest_members.filter(col("rank") == 1).select(
        "cohort", col("member").alias("a")
    )
    candidates = join_skewed(lowest_id_pairs.union(recurring_pairs), first_members, "a")
    weights = candidates.groupBy("cohort", "b").agg(F.max("weight").alias("n"))
    return (
        top_per_group(weights, ["cohort"], [desc("n"), "b"], top + 1)
        .select("cohort", "b")
        .union(first_members)
    )


def coauthor_components(works: DataFrame) -> DataFrame:
    """Find the connected components of the co-authorship network.

    Linking each team's authors to a single member preserves connectivity without generating all pairs.
    """

    def build_star_edges(team: Column) -> Column:
        return transform(
            team, lambda member: struct(member.alias("a"), team[0].alias("b"))
        )

    edges = works.select(inline(evaluate_once(links.author_ids(), build_star_edges)))
    return connected_components(edges).withColumnRenamed("id", "author_id")


def coauthor_communities(
    works: DataFrame, iterations: int = 10, large: int = overlaps.LARGE_SET
) -> DataFrame:
    """Detect research groups by label propagation, using joint work counts as edge weights."""
    labels = propagate_labels(build_author_teams(works), iterations, large)
    return join_skewed(labels, labels.groupBy("label").count(), "label").select(
        col("member").alias("author_id"),
        col("label").alias("community_id"),
        col("count").alias("community_size"),
    )


def work_countries(
    works: DataFrame, institutions: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return ``(id, *extra_columns, countries)`` with the sorted, distinct countries of each work that has any."""
    institution_countries = institutions.select(
        col("id").alias("institution_id"), "country_code"
    ).filter("country_code != ''")
    affiliations = works.select(
        "id", *extra_columns, explode(links.institution_ids()).alias("institution_id")
    )
    return (
        join_skewed(affiliations, institution_countries, "institution_id")
        .groupBy("id", *extra_columns)
        .agg(sort_array(collect_set("country_code")).alias("countries"))
    )


def country_collaboration(works: DataFrame, institutions: DataFrame) -> DataFrame:
    """Count joint works per year and country pair, with Salton's cosine as ``strength``.

    Works are pre-aggregated by country combination, so pairs are generated once per combination,
    and every generated pair appears in the result.
    """
    year_col = "publication_year"
    combinations = materialize(
        work_countries(works, institutions, year_col)
        .groupBy(year_col, "countries")
        .count()
    )
    exploded = combinations.select(
        "*", posexplode("countries").alias("index", "country_a")
    )
    country_totals = exploded.groupBy(year_col, "country_a").agg(F.sum("count"))
    pairs = (
        exploded.withColumn(
            "country_b",
            explode(F.slice("countries", col("index") + 2, size("countries"))),
        )
        .groupBy(year_col, "country_a", "country_b")
        .agg(F.sum("count").alias("n_works"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            country_totals.toDF(year_col, f"country_{side}", f"n_{side}"),
            [year_col, f"country_{side}"],
        )
    strength = col("n_works") / sqrt(col("n_a").cast("double") * col("n_b"))
    return pairs.select(
        year_col, "country_a", "country_b", "n_works", strength.alias("strength")
    )
