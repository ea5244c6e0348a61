"""Group documents by the Jaccard similarity of their word shingles, with a vertically partitioned join.

The global order of the shingles is cut into fragments (Rong and others, 2017). A pair's overlap is counted in each
fragment separately, and the partial counts are summed. Which pairs are counted is decided by filters that never lose
a link:

* A document needs enough shingles that anyone else has (:mod:`scholarflow.llm.shingles`).
* Two documents must meet on a shingle among the rarest of both, with enough shingles left after it.
* Their parity bitmaps must not differ in more bits than their sets may differ in members.

Only the components are wanted, so a pair that is already connected is never formed. Each meeting place first compares
its members with one pivot, which settles a large group of near copies in linear work. Whatever pairs then still lie
between different components are compared too, in tiles.
"""

from __future__ import annotations

import operator
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_xor,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    sha2,
    shiftright,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from scholarflow.llm import corpus
from scholarflow.llm.components import find_components
from scholarflow.llm.shingles import HASH_BITS, find_shared_shingles
from scholarflow.operators.joins import join_in_tiles, join_skewed
from scholarflow.scratch import IntermediateTables, job_steps

FRAGMENT_BITS = 2
BITMAP_WORDS = 16
# Further pivots are tried while more comparisons than this are open per member, and each try closes a tenth.
OPEN_PAIRS_PER_MEMBER = 64

# Plain columns keep the generated code of a comparison small enough for the JVM to compile.
_BITMAP = [f"bits_{word}" for word in range(BITMAP_WORDS)]
_MEMBER = ["doc_id", "component_id", "n_shingles", "n_shared", "remaining", *_BITMAP]


def jaccard_components(
    docs: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document; a component is named after its least id.

    Words are the runs between ASCII white space, with A to Z lower-cased. A document's set is its distinct runs of
    ``width`` words, or all its words as one shingle if it has fewer. Two documents are linked if their intersection
    is at least ``min_percent`` of their union, so a tie at the threshold links.

    A null, empty or blank text has no shingles and is linked with nothing. Long texts count whole. An empty table
    gives no rows. Null ids, repeated rows and other columns follow :mod:`scholarflow.llm.corpus`.
    """
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError("width must be positive, and min_percent from 1 to 100")
    with job_steps(docs.sparkSession, "jaccard") as steps:
        sets = steps.store(find_shared_shingles(corpus.texts(docs), width, min_percent))
        linkable = sets.filter(col("shared").isNotNull())
        copies = steps.store(_find_duplicate_sets(linkable))
        segments = steps.store(
            _split_into_segments(linkable.join(copies, "doc_id", "left_anti"))
        )
        members = steps.store(_build_prefix_index(segments, min_percent, steps))
        labels = _link_similar_documents(members, segments, min_percent, steps)

        stands_for = coalesce("original", "doc_id").alias("original")
        everyone = (
            sets.drop("shared")
            .join(copies, "doc_id", "left")
            .select("doc_id", "n_shingles", stands_for)
        )
        labelled = join_skewed(
            everyone, labels.withColumnRenamed("doc_id", "original"), "original", "left"
        )
        component_id = coalesce("component_id", "original").alias("component_id")
        return steps.result(labelled.select("doc_id", "n_shingles", component_id))


def _find_duplicate_sets(sets: DataFrame) -> DataFrame:
    """``(doc_id, original)`` for the documents whose whole set equals that of one with a smaller id."""
    digest = unhex(sha2(col("shared").cast("string"), 256)).alias("digest")
    digests = sets.filter(size("shared") == col("n_shingles")).select("doc_id", digest)
    originals = digests.groupBy("digest").agg(F.min("doc_id").alias("original"))
    return (
        join_skewed(digests, originals, "digest")
        .filter(col("doc_id") != col("original"))
        .drop("digest")
    )


def _split_into_segments(sets: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, fragment, segment)``: the part of each set that lies in each fragment of the order."""

    def part(fragment: int) -> Column:
        return F.filter(
            "shared",
            lambda shingle: shiftright(shingle, HASH_BITS - FRAGMENT_BITS) == fragment,
        )

    parts = posexplode(array(*map(part, range(1 << FRAGMENT_BITS)))).alias(
        "fragment", "segment"
    )
    return sets.select("doc_id", "n_shingles", parts).filter(size("segment") > 0)


def _build_prefix_index(
    segments: DataFrame, min_percent: int, steps: IntermediateTables
) -> DataFrame:
    """``(place, doc_id, n_shingles, n_shared, remaining, *bitmap)`` for the rare end of every set.

    Shingles that the same documents hold form one place. Places are ordered by their number of documents, and
    ``remaining`` counts a document's shingles from a place on, which bounds its overlap with anyone first met there.
    """
    postings = segments.select("doc_id", explode("segment").alias("shingle"))
    holders = F.count("*").alias("n_holders"), bit_xor(xxhash64("doc_id")).alias(
        "place"
    )
    places = postings.groupBy("shingle").agg(*holders).filter(col("n_holders") > 1)

    bit = call_function(
        "shiftleft", lit(1).cast("long"), (col("shingle") % 64).cast("int")
    )
    word = shiftright("shingle", 6) % BITMAP_WORDS
    parities = [
        bit_xor(when(word == n, bit).otherwise(0)).alias(name)
        for n, name in enumerate(_BITMAP)
    ]
    held = join_skewed(postings, steps.store(places), "shingle").repartition("doc_id")
    weights = held.groupBy("doc_id", "n_holders", "place").agg(
        F.count("*").alias("weight"), *parities
    )

    document = Window.partitionBy("doc_id")
    onward = document.orderBy(desc("n_holders"), desc("place")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    summed = weights.select(
        "place",
        "doc_id",
        F.sum("weight").over(onward).alias("remaining"),
        F.sum("weight").over(document).alias("n_shared"),
        *(bit_xor(name).over(document).alias(name) for name in _BITMAP),
    )
    sized = summed.join(segments.select("doc_id", "n_shingles").distinct(), "doc_id")
    return sized.filter(100 * col("remaining") >= min_percent * col("n_shingles"))


def _link_similar_documents(
    members: DataFrame, segments: DataFrame, min_percent: int, steps: IntermediateTables
) -> DataFrame:
    """``(doc_id, component_id)`` for every document that has a link."""
    links, open_before = None, float("inf")
    labelled = members.withColumn("component_id", col("doc_id"))
    first_pivots = _select_pivots(
        labelled.filter(_passes_smaller_set_bound(min_percent)),
        ["place"],
        _centrality(),
    )
    pairs = join_skewed(
        _as_join_side("right", labelled, "place"), first_pivots, "place"
    )
    last = False
    for attempt in count():
        found = steps.store(
            _verified(
                _filter_candidate_pairs(pairs, min_percent), segments, min_percent
            )
        )
        links = found if links is None else links.union(found)
        labels = find_components(links, steps)
        if last:
            return labels

        labelled = members.join(labels, "doc_id", "left")
        labelled = labelled.withColumn(
            "component_id", coalesce("component_id", "doc_id")
        )
        left, right, n_open, n_members = _unresolved_pair_inputs(
            steps.store(_unresolved_members(labelled, min_percent)), min_percent
        )
        if not n_open:
            return labels
        last = n_open <= OPEN_PAIRS_PER_MEMBER * n_members or n_open > 0.9 * open_before
        open_before = n_open
        meeting = ["place", "in_main"]
        if last:
            pairs = join_in_tiles(
                _as_join_side("left", left, *meeting),
                _as_join_side("right", right, *meeting),
                meeting,
            )
        else:
            pivots = _select_pivots(left, meeting, xxhash64("doc_id", lit(attempt)))
            pairs = join_skewed(
                _as_join_side("right", right, *meeting), pivots, meeting
            )


def _passes_smaller_set_bound(min_percent: int) -> Column:
    """Whether enough of a set remains for it to be linked with one that is at least as large."""
    return _meets_jaccard_threshold(
        col("remaining"), 2 * col("n_shingles"), min_percent
    )


def _centrality() -> Column:
    """Greatest for the member with the least of its own, which the others of a place are most likely to resemble."""
    return struct(col("remaining") / col("n_shingles"), bitwise_not("doc_id"))


def _as_join_side(side: str, members: DataFrame, *meeting: str) -> DataFrame:
    """Members as one side of a comparison. No value is null, and saying so spares every comparison the tests."""
    return members.select(
        *meeting, *(coalesce(name, lit(0)).alias(f"{side}_{name}") for name in _MEMBER)
    )


def _select_pivots(members: DataFrame, meeting: list[str], merit: Column) -> DataFrame:
    best = members.groupBy(*meeting).agg(max_by(struct(*_MEMBER), merit).alias("pivot"))
    return _as_join_side("left", best.select(*meeting, "pivot.*"), *meeting)


def _unresolved_members(members: DataFrame, min_percent: int) -> DataFrame:
    """The members of places that span several components, with ``in_main`` for those in the central member's.

    A member is left out if too little of it remains even for the smallest partner that the place offers.
    """
    places = members.groupBy("place").agg(
        max_by("component_id", _centrality()).alias("main"),
        F.min(when(_passes_smaller_set_bound(min_percent), col("n_shingles"))).alias(
            "smallest"
        ),
        (F.min("component_id") != F.max("component_id")).alias("divided"),
    )
    joined = join_skewed(members, places.filter("divided"), "place")
    hopeful = joined.filter(
        _meets_jaccard_threshold(
            col("remaining"), col("n_shingles") + col("smallest"), min_percent
        )
    )
    return hopeful.select(
        *members.columns, (col("component_id") == col("main")).alias("in_main")
    )


def _unresolved_pair_inputs(
    members: DataFrame, min_percent: int
) -> tuple[DataFrame, DataFrame, int, int]:
    """The two sides whose join on ``(place, in_main)`` holds every open pair, its size, and the number of members.

    A member outside the main component meets everyone, and one inside meets only those outside.
    """
    smaller = _passes_smaller_set_bound(min_percent)
    inside = col("in_main")
    right = members.withColumn("in_main", lit(False)).union(
        members.filter(~inside).withColumn("in_main", lit(True))
    )
    n_pairs = count_if(smaller & ~inside) * F.count("*") + count_if(
        smaller & inside
    ) * count_if(~inside)
    per_place = members.groupBy("place").agg(
        n_pairs.cast("double").alias("n_pairs"), F.count("*").alias("n_members")
    )
    return (
        members.filter(smaller),
        right,
        *per_place.agg(F.sum("n_pairs"), F.sum("n_members")).first(),
    )


def _filter_candidate_pairs(pairs: DataFrame, min_percent: int) -> DataFrame:
    """The distinct ``(a, b)`` among the pairs of members that are unconnected and pass every bound."""

    def both(name: str) -> tuple[Column, Column]:
        return col(f"left_{name}"), col(f"right_{name}")

    sizes = operator.add(*both("n_shingles"))
    differing = reduce(
        operator.add,
        (bit_count(left.bitwiseXOR(right)) for left, right in map(both, _BITMAP)),
    )
    by_position = _meets_jaccard_threshold(
        least(*both("remaining")), sizes, min_percent
    )
    by_bitmap = _meets_jaccard_threshold(
        shiftright(operator.add(*both("n_shared")) - differing, 1), sizes, min_percent
    )
    possible = pairs.filter(
        operator.ne(*both("component_id")) & by_position & by_bitmap
    )
    return possible.select(
        least(*both("doc_id")).alias("a"), greatest(*both("doc_id")).alias("b")
    ).distinct()


def _verified(
    candidates: DataFrame, segments: DataFrame, min_percent: int
) -> DataFrame:
    """The candidates that are links: their overlaps are counted fragment by fragment and summed per pair."""
    with_a = join_skewed(
        candidates, segments.toDF("a", "size_a", "fragment", "segment_a"), "a"
    )
    with_both = join_skewed(
        with_a, segments.toDF("b", "size_b", "fragment", "segment_b"), ["b", "fragment"]
    )
    partial_overlap = size(array_intersect("segment_a", "segment_b"))
    summed = with_both.groupBy("a", "b", "size_a", "size_b").agg(
        F.sum(partial_overlap).alias("overlap")
    )
    return summed.filter(
        _meets_jaccard_threshold(
            col("overlap"), col("size_a") + col("size_b"), min_percent
        )
    ).select("a", "b")


def _meets_jaccard_threshold(
    overlap: Column, both_sizes: Column, min_percent: int
) -> Column:
    """Whether an intersection is large enough; the union is ``both_sizes`` less the intersection."""
    return (100 + min_percent) * overlap >= min_percent * both_sizes
