"""Compute overlaps between sets, such as the authors or the cited works of each work.

A *set table* has the columns ``(id, members, size)``, with distinct, non-null members. The data is skewed: most
sets are small, a few are very large, and some members occur in a large share of all sets. All results are exact,
and the operators avoid enumerating all member pairs of a very large set or all set pairs of a frequent member.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_remove,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    encode,
    explode,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    md5,
    posexplode,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from scholarflow.operators.joins import (
    join_in_tiles,
    join_skewed,
    join_lookup,
    scale_shuffle_partitions,
)
from scholarflow.scratch import materialize

# Sets larger than this use membership lookups instead of pair generation wherever possible.
LARGE_SET = 64
# Maximum size at which two sets are intersected as arrays within a single row.
WHOLE_SET = 256


def build_set_table(df: DataFrame, members: Column, *others: Column | str) -> DataFrame:
    """Materialize a set table with one set per input row, plus any additional columns."""
    return materialize(
        df.select("id", members.alias("members"), *others).withColumn(
            "size", size("members")
        )
    )


def fingerprint_set(members: Column | str) -> Column:
    """Return an order-independent hash of a set of short ids or numbers."""
    return unhex(md5(array_join(sort_array(members).cast("array<string>"), "/")))


def deduplicate_sets(sets_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per distinct set, with sorted members, its fingerprint as ``id`` and its count as ``weight``."""
    grouped_df = sets_df.groupBy(sort_array("members").alias("members")).agg(
        count("*").alias("weight"), *aggregates
    )
    return grouped_df.withColumns(
        {"id": fingerprint_set("members"), "size": size("members")}
    )


def cap_duplicate_sets(sets_df: DataFrame) -> DataFrame:
    """Reduce duplicate sets to two copies, so their pairs still recur. ``weight`` sums to the original count."""
    weights = array_remove(array(lit(1).cast("bigint"), col("weight") - 1), 0)
    copies_df = deduplicate_sets(sets_df).select(
        "id", "members", "size", posexplode(weights).alias("copy", "weight")
    )
    return copies_df.withColumn(
        "id", concat("id", encode(col("copy").cast("string"), "utf-8"))
    ).drop("copy")


def explode_memberships(sets_df: DataFrame, *others: str) -> DataFrame:
    """Return one ``(id, member, *others)`` row per member of each set."""
    return sets_df.select("id", explode("members").alias("member"), *others)


def generate_member_pairs(small_sets_df: DataFrame, *others: str) -> DataFrame:
    """Return ``(a, b, *others)`` for each ordered pair of distinct members in a set. Set sizes must be bounded."""
    exploded_df = small_sets_df.select(
        explode("members").alias("a"), "members", *others
    )
    return exploded_df.select("a", explode("members").alias("b"), *others).filter(
        col("a") != col("b")
    )


class Cohorts(NamedTuple):
    """Groups of members that belong to exactly the same sets and are therefore interchangeable.

    ``members`` has ``(member, cohort)`` rows. ``sets`` has one row per ``cohort`` and set, without the member array,
    and flags each cohort's ``largest`` set.
    """

    members: DataFrame
    sets: DataFrame


def build_cohorts(
    sets_df: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
) -> Cohorts:
    """Group the members of a set table into cohorts. Large, nearly identical sets produce few cohorts."""
    memberships_df = explode_memberships(sets_df, "size")
    cohort = concat_ws(
        "/", *[bit_xor(xxhash64(lit(seed), "id")) for seed in (0, 1)]
    ).alias("cohort")
    member_cohorts_df = store(
        memberships_df.groupBy("member").agg(
            cohort, max_by("id", struct("size", "id")).alias("main")
        )
    )
    representatives_df = member_cohorts_df.groupBy("cohort", "main").agg(
        F.min("member").alias("member")
    )
    cohort_sets_df = join_skewed(memberships_df, representatives_df, "member").select(
        "cohort", "id", (col("id") == col("main")).alias("largest")
    )
    return Cohorts(
        member_cohorts_df.drop("main"),
        store(join_skewed(cohort_sets_df, sets_df.drop("members"), "id")),
    )


def largest_set(large: int) -> Column:
    """Aggregate a member's rows to the ``(size, id)`` of its largest set, or null if no size exceeds ``large``."""
    return F.max(when(col("size") > large, struct("size", "id")))


def find_shared_members(
    pairs_df: DataFrame,
    memberships_df: DataFrame,
    left_col: str,
    right_col: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return ``(left_col, right_col, member)`` for every member in the intersection of each pair of sets.

    The sets are given as ``(id, member)`` rows, so they may be of any size. If available, pass their ``(id, size)``
    rows or the full set table as ``sizes``. The smaller set of a pair is shuffled to the larger as a single array. If
    the larger exceeds ``WHOLE_SET``, members are looked up individually instead. Either way, the data shuffled per
    pair is bounded by the smaller set.
    """
    sets_df = (
        sizes
        if sizes is not None and "members" in sizes.columns
        else _collect_sets(memberships_df, sizes)
    )
    sized_pairs_df = pairs_df.select(left_col, right_col)
    for side in (left_col, right_col):
        sized_pairs_df = join_lookup(
            sized_pairs_df,
            sets_df.select("id", "size").toDF(side, f"{side}_size"),
            side,
        )
    left_size = col(f"{left_col}_size")
    right_size = col(f"{right_col}_size")
    routing_flags = {
        "from_left": left_size <= right_size,
        "whole": greatest(left_size, right_size) <= WHOLE_SET,
    }
    smaller_id = when(col("from_left"), col(left_col)).otherwise(col(right_col))
    larger_id = when(col("from_left"), col(right_col)).otherwise(col(left_col))
    routed_df = materialize(
        sized_pairs_df.withColumns(routing_flags).select(
            left_col, right_col, *routing_flags
        )
    ).withColumn("id", smaller_id)

    arrays_df = sets_df.filter(col("size") <= WHOLE_SET).select(
        "id", col("members").alias("sent")
    )
    targets_df = arrays_df.groupBy("id").agg(
        flatten(collect_list("sent")).alias("members")
    )
    joined_df = join_lookup(
        join_lookup(routed_df.filter("whole"), arrays_df, "id").withColumn(
            "id", larger_id
        ),
        targets_df,
        "id",
    )
    shared_df = joined_df.select(
        left_col, right_col, explode(array_intersect("members", "sent")).alias("member")
    )
    if (oversized_pairs_df := routed_df.filter(~col("whole"))).isEmpty():
        return shared_df
    set_ids_df = materialize(
        oversized_pairs_df.select(
            explode(array(left_col, right_col)).alias("id")
        ).distinct()
    )
    memberships_df = materialize(
        join_skewed(memberships_df, set_ids_df, "id", "left_semi")
    )
    probes_df = join_skewed(oversized_pairs_df, memberships_df, "id").withColumn(
        "id", larger_id
    )
    return shared_df.union(
        join_skewed(probes_df, memberships_df, ["id", "member"], "left_semi").select(
            left_col, right_col, "member"
        )
    )


def _collect_sets(memberships_df: DataFrame, sizes: DataFrame | None) -> DataFrame:
    """Materialize a set table from ``(id, member)`` rows. Sets larger than ``WHOLE_SET`` have null ``members``."""
    sizes = (
        memberships_df.groupBy("id").agg(count("*").alias("size"))
        if sizes is None
        else sizes.select("id", "size")
    )
    oversized_df = materialize(sizes.filter(col("size") > WHOLE_SET))
    small_sets_df = (
        join_skewed(memberships_df, oversized_df, "id", "left_anti")
        .groupBy("id")
        .agg(collect_list("member").alias("members"))
    )
    return materialize(
        small_sets_df.withColumn("size", size("members")).unionByName(
            oversized_df, allowMissingColumns=True
        )
    )


def find_recurring_pairs(sets_df: DataFrame, large: int = LARGE_SET) -> DataFrame:
    """Find the member pairs ``a < b`` that co-occur in at least two sets.

    ``sets_df`` must have a ``weight`` column and may have a ``latest`` column. Returns ``(a, b, weight, latest)``
    with the total weight and the maximum ``latest`` over the sets that contain both members.

    If two sets contain a pair, the smaller cannot be the largest set of either member. Candidate generation
    therefore skips each member's largest set, if its size exceeds ``large``, and members that occur in only
    one set. This can miss at most one shared set, which a lookup recovers. A very large set thus generates
    pairs only for members that also belong to an even larger one.
    """
    if "latest" not in sets_df.columns:
        sets_df = sets_df.withColumn("latest", lit(None).cast("int"))
    memberships_df = explode_memberships(sets_df, "size", "weight", "latest")
    member_stats_df = memberships_df.groupBy("member").agg(
        count("*").alias("n_sets"), largest_set(large).alias("largest")
    )
    filtered_df = materialize(
        join_lookup(memberships_df, member_stats_df.filter(col("n_sets") > 1), "member")
        .filter(~col("largest.id").eqNullSafe(col("id")))
        .select("id", "member", "largest", "weight", "latest")
    )
    n_pairs = (
        filtered_df.groupBy("id")
        .count()
        .agg(F.sum(col("count") * (col("count") - 1) / 2))
        .first()[0]
    )
    with scale_shuffle_partitions(filtered_df, int(n_pairs or 0)):
        return materialize(
            _count_pairs(filtered_df, memberships_df.filter(col("size") > large))
        )


def _count_pairs(kept: DataFrame, large_memberships_df: DataFrame) -> DataFrame:
    """Aggregate the pairs that co-occur repeatedly in the ``kept`` memberships, or once there and in a skipped set."""
    left_df = kept.withColumnsRenamed({"member": "a", "largest": "largest_a"})
    right_df = kept.select(
        "id", col("member").alias("b"), col("largest").alias("largest_b")
    )

    # Null unless both members have a skipped set. Only the smaller of those two sets can contain both.
    skipped_by_a = col("largest_a") <= col("largest_b")
    skipped_set_id = when(skipped_by_a, col("largest_a.id")).when(
        ~skipped_by_a, col("largest_b.id")
    )
    candidates_df = (
        join_in_tiles(left_df, right_df, "id")
        .filter(col("a") < col("b"))
        .groupBy(
            "a", "b", skipped_set_id.alias("id"), skipped_by_a.alias("hidden_by_a")
        )
        .agg(
            count("*").alias("n_sets"),
            F.sum("weight").alias("weight"),
            F.max("latest").alias("latest"),
        )
        .filter((col("n_sets") > 1) | col("id").isNotNull())
        .withColumn("member", when(col("hidden_by_a"), col("b")).otherwise(col("a")))
    )
    skipped_set_stats = struct("weight", "latest").alias("more")
    return (
        join_lookup(
            candidates_df,
            large_memberships_df.select("id", "member", skipped_set_stats),
            ["id", "member"],
            "left",
        )
        .filter((col("n_sets") > 1) | col("more").isNotNull())
        .select(
            "a",
            "b",
            (col("weight") + coalesce("more.weight", lit(0))).alias("weight"),
            greatest("latest", "more.latest").alias("latest"),
        )
    )


def find_similar_sets(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Find all set pairs ``a < b`` with a Jaccard ``similarity`` of at least ``threshold``, along with ``n_shared``.

    Uses prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008): with members sorted by ascending
    frequency, similar sets must share a member in their prefixes, so frequent members rarely generate
    candidates. Identical sets are deduplicated before comparison and expanded at the end.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    sets_df = sets_df.filter(col("size") > 0)
    memberships_df = explode_memberships(materialize(deduplicate_sets(sets_df)))
    ordered_df = materialize(
        join_skewed(memberships_df, memberships_df.groupBy("member").count(), "member")
        .groupBy("id")
        .agg(sort_array(collect_list(struct("count", "member"))).alias("by_rarity"))
        .select(
            "id",
            col("by_rarity.member").alias("members"),
            size("by_rarity").alias("size"),
        )
    )

    def ceil_with_tolerance(value: Column) -> Column:
        return ceil(value - 1e-9).cast("int")

    def explode_prefixes(side: str, overlap_ratio: float) -> DataFrame:
        prefix = F.slice(
            "members",
            1,
            col("size") - ceil_with_tolerance(col("size") * overlap_ratio) + 1,
        )
        return ordered_df.select(
            col("id").alias(side),
            col("size").alias(f"{side}_size"),
            posexplode(prefix).alias(f"{side}_at", "member"),
        )

    small_size = col("small_size")
    big_size = col("big_size")
    min_overlap = ceil_with_tolerance(
        (small_size + big_size) * threshold / (1 + threshold)
    )
    candidates_df = (
        join_in_tiles(
            explode_prefixes("small", 2 * threshold / (1 + threshold)),
            explode_prefixes("big", threshold),
            "member",
        )
        .filter(
            (small_size < big_size)
            | ((small_size == big_size) & (col("small") < col("big")))
        )
        .filter(
            least(small_size - col("small_at"), big_size - col("big_at")) >= min_overlap
        )
        .select("small", "big")
        .distinct()
    )
    for side in ("small", "big"):
        members_df = ordered_df.select(
            col("id").alias(side), col("members").alias(f"{side}_members")
        )
        candidates_df = join_skewed(candidates_df, members_df, side)
    n_shared = size(array_intersect("small_members", "big_members"))
    similarity = n_shared / (size("small_members") + size("big_members") - n_shared)
    matches_df = candidates_df.select(
        "small", "big", n_shared.alias("n_shared"), similarity.alias("similarity")
    )
    return _expand_duplicate_sets(
        matches_df.filter(col("similarity") >= threshold), sets_df
    )


def _expand_duplicate_sets(matches_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Expand fingerprint matches into id pairs, and add the pairs of identical sets."""
    fingerprints_df = sets_df.select(
        fingerprint_set("members").alias("small"), col("id").alias("one"), "size"
    )
    duplicates_df = (
        fingerprints_df.groupBy("small", "size").count().filter(col("count") > 1)
    )
    matches_df = matches_df.union(
        duplicates_df.select("small", "small", "size", lit(1.0))
    )
    left_expanded_df = materialize(
        join_in_tiles(materialize(matches_df), fingerprints_df.drop("size"), "small")
    )
    pairs_df = join_in_tiles(
        left_expanded_df,
        fingerprints_df.select(col("small").alias("big"), col("one").alias("other")),
        "big",
    )
    return pairs_df.filter(
        (col("small") != col("big")) | (col("one") < col("other"))
    ).select(
        least("one", "other").alias("a"),
        greatest("one", "other").alias("b"),
        "n_shared",
        "similarity",
    )
