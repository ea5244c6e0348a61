"""Jobs over the citation network, the co-authorship network, merge chains and the concept hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scholarflow.analytics import citations, collaboration, redirects, subjects
from scholarflow.entities import CONCEPTS, WORKS
from scholarflow.plans import sql
from scholarflow.scratch import new_scratch_path
from scholarflow.sinks.datasets import overwrite_dataset
from scholarflow.sources.tables import RawTables

_RECURSIVE_WORKS_SQL = sql.WORKS_CTE.replace("WITH", "WITH RECURSIVE", 1)

_ENDINGS_SQL = f"""
move AS (
    SELECT entity, {sql.valid_id("id")} AS id, {sql.valid_id("merge_into_id")} AS successor, merge_date
    FROM merged_ids WHERE entity IN ('works', 'authors', 'institutions', 'venues')),
step AS (
    SELECT entity, id, first(successor ORDER BY merge_date DESC NULLS LAST, successor) AS successor
    FROM move WHERE id <> successor GROUP BY ALL),
ending AS (
    SELECT entity, id, successor AS final_id, 1 AS hops FROM step
    WHERE NOT EXISTS (FROM step onward WHERE onward.entity = step.entity AND onward.id = step.successor)
    UNION ALL
    SELECT step.entity, step.id, final_id, hops + 1
    FROM step JOIN ending ON ending.entity = step.entity AND ending.id = step.successor)
"""


def citation_edges(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the citation edge table, flagging edges whose target is not in the loaded catalogue."""
    tables = RawTables(spark, data_dir)
    edges = citations.citation_edges(tables.unmerged(WORKS), tables["merged_ids"])
    return overwrite_dataset(
        edges,
        f"{out or new_scratch_path(spark, 'tables')}/citation_edges",
        ["citing_id", "position"],
    )


CITATION_EDGES_SQL = f"""{sql.WORKS_CTE},
entry AS (
    SELECT id AS citing_id, generate_subscripts(referenced_works, 1)::int AS position,
        {sql.short("unnest(referenced_works)")} AS cited_id
    FROM work)
SELECT *, CASE WHEN coalesce(cited_id, '') = '' THEN 'blank'
    WHEN {sql.is_merged("cited_id", "'works'")} THEN 'merged'
    WHEN cited_id IN (SELECT {sql.short("id")} FROM works) THEN 'found' ELSE 'missing' END AS target
FROM entry
"""


def retracted_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return works that cite retracted works, with their total and retracted reference counts."""
    return citations.retracted_citations(RawTables(spark, data_dir).unmerged(WORKS))


RETRACTED_CITATIONS_SQL = f"""{sql.WORKS_CTE}
SELECT work.id, count(*) AS n_references, count(source.id) AS n_retracted,
    string_agg(source.id, ',' ORDER BY source.id) AS retracted_ids
FROM work JOIN listed USING (id) LEFT JOIN work source ON source.id = target AND source.is_retracted
WHERE target <> work.id AND work.is_retracted IS NOT TRUE GROUP BY work.id HAVING n_retracted > 0
"""


def cocited_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of works that are repeatedly co-cited, as used in science mapping."""
    return citations.cocitations(RawTables(spark, data_dir).unmerged(WORKS))


COCITED_WORKS_SQL = f"""{sql.WORKS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY cited) AS received FROM citation)
SELECT a.cited AS work_a, b.cited AS work_b, count(*) AS n_together,
    count(*) / sqrt(max(a.received) * max(b.received)) AS strength
FROM sized a JOIN sized b ON a.citing = b.citing AND a.cited < b.cited GROUP BY 1, 2 HAVING count(*) >= 2
"""


def citation_disruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each work's disruption index, based on whether works citing it also cite its references."""
    return citations.disruption(RawTables(spark, data_dir).unmerged(WORKS))


CITATION_DISRUPTION_SQL = f"""{sql.WORKS_CTE},
sources AS (SELECT citing AS id, list(cited) AS ids FROM citation GROUP BY citing)
SELECT cited AS id, count(*) FILTER (list_has_any(own.ids, theirs.ids)) AS n_building,
    count(*) - n_building AS n_displacing, (n_displacing - n_building) / count(*) AS disruption
FROM citation JOIN sources own ON own.id = cited JOIN sources theirs ON theirs.id = citing GROUP BY cited
"""


def approx_related_works(
    spark: SparkSession, data_dir: str, min_references: int = 5, threshold: float = 0.5
) -> DataFrame:
    """Find pairs of works with similar reference sets, to replace the links dropped during cleaning."""
    return citations.related_works(
        RawTables(spark, data_dir).unmerged(WORKS), min_references, threshold
    )


APPROX_RELATED_WORKS_SQL = f"""{sql.WORKS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM listed QUALIFY n >= 5)
SELECT a.id AS work_a, b.id AS work_b, count(*)::int AS n_shared,
    count(*) / (max(a.n) + max(b.n) - count(*)) AS similarity
FROM sized a JOIN sized b ON a.target = b.target AND a.id < b.id GROUP BY 1, 2 HAVING similarity >= 0.5
"""


def citation_pagerank(
    spark: SparkSession, data_dir: str, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute the PageRank of every work in the citation network."""
    return citations.influence(
        RawTables(spark, data_dir).unmerged(WORKS), damping, iterations
    )


_PAGERANK_STEPS_SQL = ",".join(
    f"""
score_{step + 1} AS MATERIALIZED (
    SELECT id, made, n, 0.15 / n + 0.85 * (coalesce(inflow, 0)
        + (SELECT coalesce(sum(score), 0) FROM score_{step} WHERE made = 0) / n) AS score
    FROM score_{step} LEFT JOIN (
        SELECT cited AS id, sum(score / made) AS inflow
        FROM citation JOIN score_{step} ON id = citing GROUP BY cited) USING (id))"""
    for step in range(20)
)
CITATION_PAGERANK_SQL = f"""{sql.WORKS_CTE},
score_0 AS MATERIALIZED (
    SELECT id, count(cited) AS made, count(*) OVER () AS n, 1 / n AS score
    FROM work LEFT JOIN citation ON citing = id GROUP BY id),
{_PAGERANK_STEPS_SQL}
SELECT id, score, count(citing) AS n_citations FROM score_20 LEFT JOIN citation ON cited = id GROUP BY ALL
"""


def citation_generations(
    spark: SparkSession, data_dir: str, work_id: str = "W2"
) -> DataFrame:
    """Return works that cite ``work_id`` directly or transitively, with their generation (hop count)."""
    return citations.generations(RawTables(spark, data_dir).unmerged(WORKS), work_id)


CITATION_GENERATIONS_SQL = f"""{_RECURSIVE_WORKS_SQL},
reached (id, generation, via_id) USING KEY (id) AS (
    SELECT id, 0, NULL::varchar FROM work WHERE id = 'W2'
    UNION ALL
    SELECT citing, min(generation) + 1, min(cited) FROM citation JOIN reached ON id = cited
    WHERE citing NOT IN (SELECT id FROM recurring.reached) GROUP BY citing)
SELECT * FROM reached
"""


def resolve_merge_chains(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the redirect table that maps each merged id to the final id in its merge chain."""
    resolved = redirects.resolve_merge_chains(RawTables(spark, data_dir)["merged_ids"])
    return overwrite_dataset(
        resolved,
        f"{out or new_scratch_path(spark, 'tables')}/redirects",
        ["entity", "id"],
    )


RESOLVE_MERGE_CHAINS_SQL = f"""WITH RECURSIVE {_ENDINGS_SQL}
SELECT entity, id, final_id, hops, final_id IS NULL AS cyclic FROM step LEFT JOIN ending USING (entity, id)
"""


def redirect_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the citations each work recovers when references to merged works are redirected."""
    tables = RawTables(spark, data_dir)
    work_redirects = redirects.resolve_merge_chains(
        tables["merged_ids"].filter(col("entity") == WORKS.name)
    )
    return redirects.redirect_citations(tables.unmerged(WORKS), work_redirects)


REDIRECT_CITATIONS_SQL = f"""{_RECURSIVE_WORKS_SQL}, {_ENDINGS_SQL},
resolved AS (
    SELECT listed.id AS citing, target, coalesce(final_id, target) AS cited
    FROM listed LEFT JOIN ending ON entity = 'works' AND ending.id = target)
SELECT id, count(*) FILTER (target = id) AS n_direct, count(DISTINCT citing) AS n_resolved,
    n_resolved - n_direct AS n_recovered
FROM work LEFT JOIN resolved ON cited = id AND citing <> id GROUP BY id
"""


def concept_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of the concept hierarchy: all ancestors of each concept."""
    return subjects.concept_closure(RawTables(spark, data_dir).all(CONCEPTS))


CONCEPT_CLOSURE_SQL = f"""{_RECURSIVE_WORKS_SQL},
link AS (
    SELECT * FROM (SELECT DISTINCT id AS child, unnest({sql.id_list("ancestors", ".id")}) AS parent FROM concept)
    WHERE parent IN (SELECT id FROM concept)),
reached (concept_id, ancestor_id, hops) USING KEY (concept_id, ancestor_id) AS (
    SELECT id, id, 0 FROM concept
    UNION ALL
    SELECT DISTINCT concept_id, parent, hops + 1 FROM reached JOIN link ON child = ancestor_id
    WHERE NOT EXISTS (
        FROM recurring.reached known WHERE known.concept_id = reached.concept_id AND known.ancestor_id = parent))
SELECT reached.*, level AS ancestor_level FROM reached JOIN concept ON id = ancestor_id WHERE hops > 0
"""


def top_coauthors(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return each author's top co-authors by number of joint works."""
    return collaboration.top_coauthors(RawTables(spark, data_dir).unmerged(WORKS), top)


TOP_COAUTHORS_SQL = f"""{sql.WORKS_CTE}
SELECT a.author AS author_id,
    row_number() OVER (PARTITION BY a.author ORDER BY count(*) DESC, b.author)::int AS rank,
    b.author AS coauthor_id, count(*) AS n_joint, max(a.publication_year) AS last_year
FROM wrote a JOIN wrote b ON a.id = b.id AND a.author <> b.author
GROUP BY a.author, b.author QUALIFY rank <= 5
"""


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-authorship network."""
    return collaboration.coauthor_components(RawTables(spark, data_dir).unmerged(WORKS))


COAUTHOR_COMPONENTS_SQL = f"""{_RECURSIVE_WORKS_SQL},
link AS (SELECT DISTINCT a.author AS one, b.author AS other FROM wrote a JOIN wrote b USING (id)),
labelled (author_id, component_id) USING KEY (author_id) AS (
    SELECT DISTINCT author, author FROM wrote
    UNION ALL
    SELECT other, min(labelled.component_id)
    FROM labelled JOIN link ON one = labelled.author_id JOIN recurring.labelled known ON known.author_id = other
    WHERE labelled.component_id < known.component_id GROUP BY other)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labelled
"""


def coauthor_communities(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Detect communities in the co-authorship network using label propagation."""
    return collaboration.coauthor_communities(
        RawTables(spark, data_dir).unmerged(WORKS), iterations
    )


_LABEL_STEPS_SQL = ",".join(
    f"""
label_{step + 1} AS MATERIALIZED (
    SELECT one AS author, label FROM link JOIN label_{step} ON author = other GROUP BY one, label
    QUALIFY row_number() OVER (PARTITION BY one ORDER BY sum(weight) DESC, label) = 1)"""
    for step in range(10)
)
COAUTHOR_COMMUNITIES_SQL = f"""{sql.WORKS_CTE},
link AS MATERIALIZED (
    SELECT a.author AS one, b.author AS other, if(one = other, 1, count(*)) AS weight
    FROM wrote a JOIN wrote b USING (id) GROUP BY one, other),
label_0 AS (SELECT DISTINCT author, author AS label FROM wrote),
{_LABEL_STEPS_SQL}
SELECT author AS author_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM label_10
"""
