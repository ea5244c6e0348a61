"""Train an entity resolution model on past author merges and propose new merges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from scholarflow.analytics.redirects import resolve_merge_chains
from scholarflow.entities import AUTHORS
from scholarflow.functions import links
from scholarflow.functions.arrays import evaluate_once, comma_join, names_where
from scholarflow.functions.identifiers import short_id, valid_short_ids
from scholarflow.functions.text import fold, tokens
from scholarflow.operators import overlaps
from scholarflow.operators.joins import (
    join_in_tiles,
    join_skewed,
    join_lookup,
    union_all,
)
from scholarflow.operators.merges import get_entity_merged_ids
from scholarflow.operators.ranking import (
    first_per_key,
    top_per_group,
    with_global_row_number,
)
from scholarflow.scratch import materialize

COAUTHOR = "coauthor"
LEAD = "lead"
INSTITUTION = "institution"
WORK = "work"

# Minimum number of shared coauthors for the several_shared_coauthors feature.
MULTIPLE_CONTACTS_THRESHOLD = 3

# The field or contact kind that two records must share for a feature to be true. The most selective kinds come first.
_FIELD_BY_FEATURE = {
    "same_orcid": "orcid",
    "same_given_name": "given_name",
    "same_last_institution": "last_institution",
}
_CONTACT_KIND_BY_FEATURE = {
    "on_one_byline": WORK,
    "shared_coauthor": COAUTHOR,
    "shared_institution": INSTITUTION,
}


def propose_merges(
    authors: DataFrame,
    works: DataFrame,
    merged_ids: DataFrame,
    threshold: float = 0.5,
    neighbours: int = 3,
) -> DataFrame:
    """Return ``(author_id, merge_into_id, probability, evidence)`` for unmerged records that are likely duplicates.

    ``authors`` and ``works`` must have short ids. ``authors`` must include records that were already merged, since
    they provide the positive examples. Each record gets at most one proposal, targeting a record with more works
    (ties go to the lower id), so the proposals are acyclic.

    Training pairs come from sorted-neighbourhood blocking: within each block, a record is paired with the next
    ``neighbours`` records. The result is equivalent to scoring every pair of unmerged records with the same ORCID or
    the same initial and surname, because a pair is pruned only if it cannot reach ``threshold``. Coauthors are
    weighted equally regardless of team size.

    Merge lists are incomplete, so an unlisted pair is unlabelled rather than a true negative. Scores are therefore
    divided by the mean score of the known duplicates (positive-unlabelled learning; Elkan and Noto, 2008).
    """
    profiles = materialize(_build_profiles(authors, merged_ids))
    all_contacts = materialize(_build_contacts(profiles, works))
    contacts = materialize(_filter_informative_contacts(all_contacts, profiles))

    def featurize(pairs: DataFrame) -> DataFrame:
        return materialize(
            _add_match_features(materialize(pairs), profiles, contacts, works)
        )

    training_pairs = featurize(
        _generate_candidate_pairs(profiles, contacts, neighbours)
    )
    score = _fit_match_model(training_pairs)
    is_match = col("probability") >= threshold
    keys = _blocking_keys(score(_feature_combinations(training_pairs)).filter(is_match))
    blocking_contacts = contacts
    if any(COAUTHOR in key for key in keys):
        blocking_contacts = contacts.union(
            materialize(_coauthor_cohorts(all_contacts, works))
        )
    pairs = (
        featurize(_join_on_blocking_keys(keys, profiles, blocking_contacts))
        if keys
        else training_pairs.limit(0)
    )
    matches = score(pairs).filter(is_match)
    return first_per_key(matches, ["one"], [desc("probability"), "other"]).select(
        col("one").alias("author_id"),
        col("other").alias("merge_into_id"),
        "probability",
        comma_join(
            names_where({name: col(name) for name in _feature_columns(pairs)})
        ).alias("evidence"),
    )


def _build_profiles(authors: DataFrame, merged_ids: DataFrame) -> DataFrame:
    """Return each record's normalised matching fields and its canonical ``person`` id after past merges."""
    name = regexp_replace(fold("display_name"), r"\p{M}", "")
    name_parts = tokens(regexp_replace(name, r"(?s)^([^,]*),(.*)", "$2 $1"))
    given_name = get("parts", 0)
    surname = try_element_at("parts", lit(-1))
    redirects = resolve_merge_chains(merged_ids.filter(col("entity") == AUTHORS.name))
    retired_ids = get_entity_merged_ids(merged_ids, AUTHORS).withColumn(
        "retired", lit(True)
    )
    return (
        authors.withColumn("parts", name_parts)
        .join(redirects.select("id", "final_id"), "id", "left")
        .join(retired_ids, "id", "left")
        .select(
            "id",
            concat(substring(given_name, 1, 1), lit(" "), surname).alias("short_name"),
            when(length(given_name) > 1, given_name).alias("given_name"),
            short_id("orcid").alias("orcid"),
            short_id("last_known_institution.id").alias("last_institution"),
            struct(
                (-coalesce("works_count", lit(0)).cast("bigint")).alias("works"), "id"
            ).alias("precedence"),
            coalesce("final_id", "id").alias("person"),
            col("retired").isNull().alias("current"),
        )
    )


def _build_contacts(profiles: DataFrame, works: DataFrame) -> DataFrame:
    """Return distinct ``(id, kind, contact)`` rows for each author's works, institutions and small-team coauthors.

    Large-team coauthors are too numerous to list for every author; :func:`_shared_large_team_coauthors` looks them up
    on demand. For teams of any size, the ``lead`` contact is the first author (or, for the first author, the last).
    """

    def tag_contacts(kind: str, ids: Column) -> Column:
        return transform(
            ids,
            lambda contact_id: struct(
                lit(kind).alias("kind"), contact_id.alias("contact")
            ),
        )

    def contacts_per_author(author_ids: Column) -> Column:
        def build_entry(institutions: Column, index: Column) -> Column:
            coauthor_ids = when(
                size(author_ids) <= overlaps.LARGE_SET, author_ids
            ).otherwise(array())
            institution_ids = valid_short_ids(institutions["id"])
            lead = try_element_at(author_ids, when(index == 0, -1).otherwise(1))
            ids_by_kind = {
                COAUTHOR: coauthor_ids,
                LEAD: array(lead),
                INSTITUTION: institution_ids,
                WORK: array("id"),
            }
            contacts = concat(
                *(tag_contacts(kind, ids) for kind, ids in ids_by_kind.items())
            )
            return struct(get(author_ids, index).alias("id"), contacts.alias("met"))

        return transform("authorships.institutions", build_entry)

    from_works = works.select(
        inline(
            evaluate_once(
                transform("authorships.author.id", short_id), contacts_per_author
            )
        )
    )
    from_profiles = profiles.select("id", lit(INSTITUTION), "last_institution")
    return (
        from_works.select("id", inline("met"))
        .union(from_profiles)
        .filter(col("id") != col("contact"))
        .distinct()
    )


def _filter_informative_contacts(contacts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Keep contacts shared by records with the same short name, and all contacts of records with a duplicate ORCID.

    This drops most contacts. A collision in the ``circle`` hash only retains a contact that could have been dropped.
    """
    duplicate_orcids = profiles.groupBy("orcid").count().filter(col("count") > 1)
    authors = join_lookup(profiles, duplicate_orcids, "orcid", "left")
    authors = authors.select("id", "short_name", isnotnull("count").alias("by_orcid"))
    keyed = join_lookup(contacts, authors, "id").withColumn(
        "circle", xxhash64("short_name", "contact")
    )
    id_hash = xxhash64("id")
    shared_keys = (
        keyed.groupBy("circle")
        .agg((F.min(id_hash) != F.max(id_hash)).alias("by_name"))
        .filter("by_name")
    )
    return (
        join_lookup(keyed, shared_keys, "circle", "left")
        .filter("by_orcid OR by_name")
        .select(*contacts.columns)
    )


def _generate_candidate_pairs(
    profiles: DataFrame, contacts: DataFrame, neighbours: int
) -> DataFrame:
    """Return ``(one, other)`` training pairs, where ``other`` is the record that would survive a merge.

    Records are blocked by ORCID, by name, or by name plus a work, institution or lead. Name blocks can be huge, so
    each block is sorted to make similar records adjacent, and a record is paired only with the block's leader (first
    by precedence) and the next ``neighbours`` records. This covers every pair in a small block, while duplicates in a
    large block are paired through the finer blocks.
    """
    block_contacts = (
        contacts.filter(col("kind") != COAUTHOR)
        .select("id", "contact")
        .union(profiles.select("id", lit("")))
    )
    name_keys = [
        concat_ws("/", "short_name", "contact"),
        concat_ws("/", "short_name", "contact", "given_name"),
    ]
    sort_key = struct(
        "short_name", "current", "orcid", "given_name", "last_institution"
    ).alias("likeness")
    named_profiles = join_skewed(
        block_contacts, profiles.filter(col("short_name").isNotNull()), "id"
    )
    blocks = named_profiles.select(
        "precedence", sort_key, explode(array(*name_keys)).alias("block")
    )
    blocks = blocks.union(
        profiles.filter(col("orcid").isNotNull()).select(
            "precedence", sort_key, "orcid"
        )
    ).distinct()
    block_stats = blocks.groupBy("block").agg(
        F.min("precedence").alias("leader"), count("*").alias("size")
    )
    shared_blocks = materialize(
        join_skewed(blocks, block_stats.filter(col("size") > 1), "block")
    )

    numbered = with_global_row_number(
        shared_blocks, ["block", "likeness", "precedence"]
    )
    next_positions = explode(
        sequence(col("position") + 1, col("position") + neighbours)
    ).alias("position")
    adjacent = numbered.join(
        numbered.select("block", next_positions, col("precedence").alias("near")),
        ["block", "position"],
    )
    pairs = adjacent.select("precedence", "near").union(
        shared_blocks.select("precedence", "leader")
    )
    id_cols = greatest("precedence", "near")["id"].alias("one"), least(
        "precedence", "near"
    )["id"].alias("other")
    return pairs.select(*id_cols).filter(col("one") != col("other")).distinct()


def _feature_combinations(pairs: DataFrame) -> DataFrame:
    """Enumerate the feature combinations possible for two records with the same ORCID or short name."""
    feature_cols = _feature_columns(pairs)
    combinations = pairs.sparkSession.range(
        2 ** len(feature_cols), numPartitions=1
    ).select(
        *[
            (col("id").bitwiseAND(1 << bit) != 0).alias(name)
            for bit, name in enumerate(feature_cols)
        ]
    )
    return combinations.filter(
        ~(col("same_orcid") & col("different_orcid"))
        & ~(col("same_given_name") & col("different_given_name"))
        & (col("same_orcid") | ~col("different_surname_or_initial"))
        & (col("shared_coauthor") | ~col("several_shared_coauthors"))
    )


def _blocking_keys(combinations: DataFrame) -> list[list[str]]:
    """Return blocking keys (fields plus at most one contact kind) that cover every given feature combination."""
    keys = set()
    for row in combinations.select(
        *_FIELD_BY_FEATURE, *_CONTACT_KIND_BY_FEATURE
    ).collect():
        fields = [field for feature, field in _FIELD_BY_FEATURE.items() if row[feature]]
        kinds = [
            kind for feature, kind in _CONTACT_KIND_BY_FEATURE.items() if row[feature]
        ]
        keys.add(
            frozenset(
                fields + kinds[:1] + ([] if row["same_orcid"] else ["short_name"])
            )
        )
    return sorted(
        sorted(key) for key in keys if not any(other_key < key for other_key in keys)
    )


def _join_on_blocking_keys(
    keys: list[list[str]], profiles: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return ``(one, other)`` for all unmerged pairs that match on a blocking key. Large blocks use a tiled join."""
    unmerged = profiles.filter("current")

    def assign_blocks(key: list[str]) -> DataFrame:
        df = unmerged
        for kind in set(key) & set(_CONTACT_KIND_BY_FEATURE.values()):
            kind_contacts = contacts.filter(col("kind") == kind).select(
                "id", col("contact").alias(kind)
            )
            df = join_skewed(kind_contacts, df, "id")
        # Hash collisions between blocks only add candidate pairs, which are still scored on their own features.
        return df.dropna(subset=key).select(
            xxhash64(lit("/".join(key)), *key).alias("block"), "precedence"
        )

    blocks = materialize(union_all(map(assign_blocks, keys)))
    pairs = join_in_tiles(
        blocks.toDF("block", "one"), blocks.toDF("block", "other"), "block"
    )
    id_cols = [col(side)["id"].alias(side) for side in ("one", "other")]
    return pairs.filter(col("one") > col("other")).select(*id_cols).distinct()


def _coauthor_cohorts(contacts: DataFrame, works: DataFrame) -> DataFrame:
    """Return ``(id, kind, contact)`` rows with the large-team cohort of everyone listed on an author's works.

    Two authors share a cohort contact if they have a common coauthor who belongs to any large team, so in a blocking
    key a cohort is a proxy for the coauthors that ``contacts`` omits.
    """
    teams = overlaps.build_set_table(
        works.filter(size("authorships.author.id") > overlaps.LARGE_SET),
        links.author_ids(),
    )
    cohorts = overlaps.build_cohorts(teams)
    team_cohorts = cohorts.sets.select("id", "cohort")
    cohort_pairs = (
        join_in_tiles(team_cohorts, team_cohorts.toDF("id", "met"), "id")
        .select("cohort", "met")
        .distinct()
    )
    via_large_teams = join_in_tiles(
        cohorts.members, materialize(cohort_pairs), "cohort"
    ).select("member", "met")
    coauthors = contacts.filter(col("kind") == COAUTHOR).select(
        "id", col("contact").alias("member")
    )
    via_small_teams = join_skewed(coauthors, cohorts.members, "member").select(
        "id", "cohort"
    )
    return (
        via_small_teams.union(via_large_teams)
        .distinct()
        .select("id", lit(COAUTHOR), "cohort")
        .toDF(*contacts.columns)
    )


def _shared_large_team_coauthors(pairs: DataFrame, works: DataFrame) -> DataFrame:
    """Return ``(one, other, contact)`` for shared coauthors linked to at least one of the pair through a large team.

    Each large team of one record is intersected with the other record's coauthor sets (``circle``): one per large
    team, plus the union of its small teams, so the cost does not grow with a prolific author's number of works. Each
    distinct intersection is computed once, however many pairs need it. The result contains either all of a pair's
    shared coauthors or enough of them to reach ``MULTIPLE_CONTACTS_THRESHOLD``.
    """
    teams = overlaps.build_set_table(
        works,
        links.author_ids(),
        (size("authorships.author.id") > overlaps.LARGE_SET).alias("large"),
    )
    large_members, small_members = (
        overlaps.explode_memberships(teams.filter(col("large") == large))
        for large in (True, False)
    )
    pair_members = pairs.select(
        "one", "other", explode(array("one", "other")).alias("member")
    )
    partner = (
        when(col("member") == col("one"), col("other"))
        .otherwise(col("one"))
        .alias("member")
    )
    pair_teams = join_skewed(pair_members, large_members, "member").select(
        "one", "other", col("id").alias("team"), partner
    )
    pair_teams = materialize(pair_teams)
    max_members = MULTIPLE_CONTACTS_THRESHOLD + 2

    def prefixed_id(prefix: str, column: str) -> Column:
        return concat_ws("/", lit(prefix), column)

    partner_teams = join_skewed(
        small_members, pair_teams.select("member").distinct(), "member"
    )
    members_in_both = join_skewed(
        small_members, large_members.select("member").distinct(), "member"
    )
    small_team_sets = partner_teams.select(
        "id", prefixed_id("close", "member").alias("circle")
    ).join(members_in_both, "id")
    # Large teams overlap in whole cohorts, so a few representative members per cohort are sufficient.
    cohorts = overlaps.build_cohorts(
        teams.filter("large").distinct(), store=lambda df: df
    )
    sampled = join_skewed(
        large_members,
        top_per_group(cohorts.members, ["cohort"], ["member"], max_members),
        "member",
    )
    memberships = large_members.union(small_team_sets.select("circle", "member")).union(
        sampled.select(prefixed_id("few", "id"), "member")
    )

    set_keys = ["team", "circle"]
    small_lookups = pair_teams.select(
        "one", "other", "team", prefixed_id("close", "member").alias("circle")
    )
    large_lookups = join_skewed(
        pair_teams.filter(col("member") == col("other")), large_members, "member"
    )
    lookups = materialize(
        small_lookups.union(
            large_lookups.select(
                "one", "other", prefixed_id("few", "team"), prefixed_id("few", "id")
            )
        )
    )
    shared = overlaps.find_shared_members(
        lookups.select(*set_keys).distinct(),
        materialize(memberships.distinct()),
        *set_keys,
    )
    intersections = (
        top_per_group(shared, set_keys, ["member"], max_members)
        .groupBy(*set_keys)
        .agg(collect_list("member").alias("common"))
    )
    shared_coauthor = explode(array_except("common", array("one", "other"))).alias(
        "contact"
    )
    return join_lookup(lookups, intersections, set_keys).select(
        "one", "other", shared_coauthor
    )


def _add_match_features(
    pairs: DataFrame, profiles: DataFrame, contacts: DataFrame, works: DataFrame
) -> DataFrame:
    """Add the ``known`` duplicate label and one boolean column per match feature."""
    memberships = contacts.select(
        "id", concat_ws("/", "kind", "contact").alias("member")
    )
    kind = substring_index("member", "/", 1)
    large_team_coauthors = _shared_large_team_coauthors(pairs, works).withColumn(
        "contact", concat_ws("/", lit(COAUTHOR), "contact")
    )
    shared_counts = (
        overlaps.find_shared_members(pairs, memberships, "one", "other")
        .union(large_team_coauthors)
        .distinct()
        .groupBy("one", "other")
        .agg(
            *[
                count_if(kind == name).alias(name)
                for name in (COAUTHOR, INSTITUTION, WORK)
            ]
        )
    )
    enriched = join_lookup(pairs, shared_counts, ["one", "other"], "left")
    profile_fields = struct(
        "orcid", "short_name", "given_name", "last_institution", "person"
    )
    for side in ("one", "other"):
        side_profiles = profiles.select(
            col("id").alias(side), profile_fields.alias(f"{side}_is")
        )
        enriched = join_lookup(enriched, side_profiles, side)

    def field_matches(field: str) -> Column:
        return col("one_is")[field] == col("other_is")[field]

    features = {
        "same_orcid": field_matches("orcid"),
        "different_orcid": ~field_matches("orcid"),
        "different_surname_or_initial": ~field_matches("short_name"),
        "same_given_name": field_matches("given_name"),
        "different_given_name": ~field_matches("given_name"),
        "same_last_institution": field_matches("last_institution"),
        "shared_institution": col(INSTITUTION) > 0,
        "shared_coauthor": col(COAUTHOR) > 0,
        "several_shared_coauthors": col(COAUTHOR) >= MULTIPLE_CONTACTS_THRESHOLD,
        "on_one_byline": col(WORK) > 0,
    }
    return enriched.select(
        "one",
        "other",
        field_matches("person").alias("known"),
        *[
            coalesce(condition, lit(False)).alias(name)
            for name, condition in features.items()
        ],
    )


def _feature_columns(pairs: DataFrame) -> list[str]:
    return pairs.drop("one", "other", "known").columns


def _fit_match_model(pairs: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit a logistic regression and return a function that adds a ``probability`` column.

    Pairs are aggregated into weighted feature patterns, so training iterates over few rows.
    """
    feature_cols = _feature_columns(pairs)
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    patterns = materialize(
        pairs.groupBy(col("known").cast("int").alias("label"), *feature_cols).count()
    )
    if any(patterns.filter(col("label") == label).isEmpty() for label in (0, 1)):
        return lambda df: df.withColumn("probability", lit(0.0))
    patterns = assembler.transform(patterns)
    model = LogisticRegression(
        weightCol="count", regParam=0.001, maxIter=25, tol=1e-4
    ).fit(patterns)
    score = vector_to_array(col("probability"))[1]
    positives = model.transform(patterns.filter(col("label") == 1))
    mean_positive_score = positives.agg(
        F.sum(score * col("count")) / F.sum("count")
    ).first()[0]
    probability = least(score / mean_positive_score, lit(1.0))
    return lambda df: model.transform(assembler.transform(df)).withColumn(
        "probability", probability
    )
