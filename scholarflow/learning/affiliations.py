"""Link free-text affiliations to institutions, using name matching and labelled authorships."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    arrays_overlap,
    ceil,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    explode,
    get,
    lit,
    log2,
    min_by,
    posexplode,
    posexplode_outer,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
)

from scholarflow.functions.identifiers import valid_short_ids
from scholarflow.functions.text import fold, tokens
from scholarflow.learning.splits import TRAIN, split_by_id
from scholarflow.operators.joins import join_skewed
from scholarflow.operators.ranking import first_per_key
from scholarflow.scratch import materialize

# A full name match outweighs one labelled authorship, which may be mislabelled, but not two.
NAME_MATCH_WEIGHT = 1.5


def link_affiliations(
    works: DataFrame, institutions: DataFrame, min_name_share: float = 0.75
) -> DataFrame:
    """Return ``(work_id, author_pos, split, stated_id, predicted_id)`` for every authorship with an affiliation text.

    Texts are compared as token sets, ignoring case and accents. Each training authorship with the same tokens votes
    for its institution. An institution's name also votes if the text covers at least ``min_name_share`` of it, with
    rare tokens weighted higher; this finds institutions that are absent from the training data. Ties are broken by
    the longer name, a matching city, the larger institution and then the smaller id. A text with no votes gets null.
    """
    authorships = materialize(_extract_authorships(works, institutions))
    texts = materialize(
        authorships.select("text").distinct().withColumn("words", _words("text"))
    )
    train_groups = authorships.filter(col("split") == TRAIN).groupBy(
        "text", col("stated_id").alias("predicted_id")
    )
    label_votes = join_skewed(
        train_groups.agg(count("*").alias("votes")), texts, "text"
    ).drop("text")
    name_votes = _match_institution_names(
        texts.select("words").distinct(), institutions, min_name_share
    )

    grouped_votes = label_votes.unionByName(
        name_votes, allowMissingColumns=True
    ).groupBy("words", "predicted_id")
    vote_totals = grouped_votes.agg(
        F.sum("votes").alias("votes"), F.max("standing").alias("standing")
    )
    best_matches = first_per_key(
        vote_totals,
        ["words"],
        [desc("votes"), desc_nulls_last("standing"), "predicted_id"],
    )
    predictions = join_skewed(texts, best_matches, "words").select(
        "text", "predicted_id"
    )
    linked = join_skewed(authorships, predictions, "text", "left")
    return linked.select(
        col("id").alias("work_id"), "author_pos", "split", "stated_id", "predicted_id"
    )


def _words(text: str) -> Column:
    return sort_array(array_distinct(tokens(regexp_replace(fold(text), r"\p{M}", ""))))


def _extract_authorships(works: DataFrame, institutions: DataFrame) -> DataFrame:
    """Return ``(id, author_pos, text, stated_id, split)``; ``stated_id`` is the first listed institution that exists."""
    exploded = works.select(
        "id", posexplode("authorships").alias("place", "authorship")
    ).select(
        "id",
        (col("place") + 1).alias("author_pos"),
        col("authorship.raw_affiliation_string").alias("text"),
        valid_short_ids("authorship.institutions.id").alias("stated"),
    )
    affiliations = exploded.filter(col("text") != "").select(
        "*", posexplode_outer("stated").alias("order", "stated_id")
    )
    existing_ids = institutions.select(
        col("id").alias("stated_id"), lit(True).alias("exists")
    )
    first_existing_id = min_by("stated_id", when(col("exists"), col("order"))).alias(
        "stated_id"
    )
    joined = join_skewed(affiliations.drop("stated"), existing_ids, "stated_id", "left")
    authorships = joined.groupBy("id", "author_pos", "text").agg(first_existing_id)
    return authorships.withColumn("split", split_by_id(col("stated_id")))


def _match_institution_names(
    texts: DataFrame, institutions: DataFrame, min_share: float
) -> DataFrame:
    """Return ``(words, predicted_id, votes, standing)`` for each name whose weighted overlap with a text reaches ``min_share``.

    Uses prefix filtering: a name is joined on its rarest tokens, until the remaining weight cannot reach that share.
    """
    tokenized = institutions.select(
        "id",
        _words("display_name").alias("name"),
        _words("geo.city").alias("city"),
        "works_count",
    )
    deduplicated = first_per_key(
        tokenized, ["name", "city"], [desc_nulls_last("works_count"), "id"]
    )
    name_words = tokenized.select("name").distinct().withColumn("word", explode("name"))
    # Integer weights keep the sums independent of summation order.
    weights = name_words.groupBy("word").agg(
        ceil(1000 / log2(1 + count("*"))).alias("weight")
    )
    weighted_words = sort_array(
        collect_list(struct("weight", "word")), asc=False
    ).alias("weighted")
    names = join_skewed(name_words, weights, "word").groupBy("name").agg(weighted_words)

    def sum_weights(words: Column) -> Column:
        return aggregate(
            words["weight"], lit(0).cast("bigint"), lambda acc, weight: acc + weight
        )

    def can_reach_share(_: Column, index: Column) -> Column:
        return (
            sum_weights(F.slice("weighted", index + 1, size("weighted")))
            / sum_weights(col("weighted"))
            >= min_share
        )

    prefix_words = names.withColumn(
        "word", explode(F.filter("weighted", can_reach_share)["word"])
    )
    candidates = join_skewed(
        texts.withColumn("word", explode("words")), prefix_words, "word"
    )
    common_words = F.filter(
        "weighted", lambda entry: array_contains("words", entry["word"])
    )
    # A text can join to a name on several tokens. Deduplicate the pairs so that each name votes once.
    candidates = candidates.filter(col("word") == get(common_words, 0)["word"])
    overlap = sum_weights(common_words)
    scored = candidates.select(
        "words",
        "name",
        overlap.alias("held"),
        (overlap / sum_weights(col("weighted"))).alias("share"),
    )
    tiebreaker = struct(
        "held", arrays_overlap("city", "words").alias("in_city"), "works_count"
    )
    return join_skewed(
        scored.filter(col("share") >= min_share), deduplicated, "name"
    ).select(
        "words",
        col("id").alias("predicted_id"),
        (NAME_MATCH_WEIGHT * col("share")).alias("votes"),
        tiebreaker.alias("standing"),
    )
