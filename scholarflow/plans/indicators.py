"""Jobs that compute publication, impact and collaboration metrics over unmerged works."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scholarflow.analytics import (
    affiliations,
    collaboration,
    estimates,
    impact,
    publishing,
    subjects,
)
from scholarflow.entities import CONCEPTS, INSTITUTIONS, VENUES, WORKS
from scholarflow.plans import sql
from scholarflow.sources.tables import RawTables

_SEATS_SQL = f"""
byline AS (
    SELECT id, publication_year, generate_subscripts(authorships, 1) AS place, unnest(authorships) AS a
    FROM work WHERE publication_year IS NOT NULL),
seat AS (
    SELECT DISTINCT id, publication_year, place, {sql.valid_id("a.author.id")} AS author_id,
        unnest({sql.id_list("a.institutions", ".id")}) AS institution_id
    FROM byline)
"""


def author_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's publication count, citations, self-citations and h-index."""
    return impact.author_impact(RawTables(spark, data_dir).unmerged(WORKS))


AUTHOR_IMPACT_SQL = f"""{sql.WORKS_CTE},
received AS (
    SELECT own.author, count(citing) AS citations, count(again.author) AS self_citations,
        row_number() OVER (PARTITION BY own.author ORDER BY count(citing) DESC) AS place
    FROM wrote own LEFT JOIN citation ON cited = own.id
    LEFT JOIN wrote again ON again.id = citing AND again.author = own.author
    GROUP BY own.author, own.id)
SELECT author AS author_id, count(*) AS n_works, sum(citations)::bigint AS n_citations,
    sum(self_citations)::bigint AS n_self_citations, count(*) FILTER (citations >= place)::int AS h_index
FROM received GROUP BY author
"""


def venue_impact(
    spark: SparkSession, data_dir: str, last_year: int = 2022
) -> DataFrame:
    """Compute the two-year impact factor and self-citation count per venue and year."""
    return impact.venue_impact(RawTables(spark, data_dir).unmerged(WORKS), last_year)


VENUE_IMPACT_SQL = f"""{sql.WORKS_CTE},
placed AS (SELECT id, {sql.valid_id("host_venue.id")} AS venue_id, publication_year::int AS published FROM work),
item AS (SELECT id, venue_id, unnest([published + 1, published + 2]) AS year FROM placed),
received AS (SELECT cited, published, venue_id AS citing_venue FROM citation JOIN placed ON id = citing)
SELECT venue_id, year, count(DISTINCT id) AS n_items, count(cited) AS n_citations,
    count(*) FILTER (citing_venue = venue_id) AS n_self_citations, n_citations / n_items AS impact
FROM item LEFT JOIN received ON cited = id AND published = year
WHERE venue_id IS NOT NULL AND year <= 2022 GROUP BY venue_id, year
"""


def institution_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count publications per institution and year, using both full and fractional counting."""
    return affiliations.institution_output(RawTables(spark, data_dir).unmerged(WORKS))


INSTITUTION_OUTPUT_SQL = f"""{sql.WORKS_CTE}, {_SEATS_SQL},
shared AS (
    SELECT *, 1 / count(DISTINCT place) OVER (PARTITION BY id) / count(*) OVER (PARTITION BY id, place) AS part
    FROM seat)
SELECT institution_id, publication_year, count(DISTINCT id) AS n_works, sum(part) AS credit,
    count(*) FILTER (place = 1) AS n_first_author
FROM shared GROUP BY ALL
"""


def affiliation_history(
    spark: SparkSession, data_dir: str, max_gap_years: int = 3
) -> DataFrame:
    """Return each author's affiliation periods as year ranges per institution."""
    return affiliations.affiliation_history(
        RawTables(spark, data_dir).unmerged(WORKS), max_gap_years
    )


AFFILIATION_HISTORY_SQL = f"""{sql.WORKS_CTE}, {_SEATS_SQL},
seen AS (SELECT DISTINCT author_id, institution_id, publication_year AS year FROM seat),
opening AS (
    SELECT * FROM seen WHERE NOT EXISTS (
        FROM seen earlier
        WHERE earlier.author_id = seen.author_id AND earlier.institution_id = seen.institution_id
            AND seen.year::int - earlier.year BETWEEN 1 AND 3))
SELECT seat.author_id, seat.institution_id, year AS first_year, max(publication_year) AS last_year,
    count(DISTINCT id) AS n_works, last_year = max(last_year) OVER (PARTITION BY seat.author_id) AS is_latest
FROM seat ASOF JOIN opening ON seat.author_id = opening.author_id
    AND seat.institution_id = opening.institution_id AND publication_year >= year
GROUP BY seat.author_id, seat.institution_id, year
"""


def country_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-authored works per country pair and year, and normalize by both countries' publication counts."""
    tables = RawTables(spark, data_dir)
    return collaboration.country_collaboration(
        tables.unmerged(WORKS), tables.all(INSTITUTIONS)
    )


COUNTRY_COLLABORATION_SQL = f"""{sql.WORKS_CTE},
located AS (
    SELECT DISTINCT work.id, publication_year, country_code AS country
    FROM work JOIN hosted USING (id) JOIN institutions i ON {sql.short("i.id")} = institution
    WHERE country_code <> '' AND publication_year IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY publication_year, country) AS output FROM located)
SELECT a.publication_year, a.country AS country_a, b.country AS country_b, count(*) AS n_works,
    count(*) / sqrt(max(a.output) * max(b.output)) AS strength
FROM sized a JOIN sized b ON a.id = b.id AND a.country < b.country GROUP BY 1, 2, 3
"""


def concept_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly work counts, share and growth per concept, rolled up the concept hierarchy."""
    tables = RawTables(spark, data_dir)
    return subjects.concept_trends(tables.unmerged(WORKS), tables.all(CONCEPTS))


CONCEPT_TRENDS_SQL = f"""{sql.WORKS_CTE},
belongs AS (
    SELECT id, concept AS concept_id, true AS direct FROM tag
    UNION SELECT tag.id, unnest({sql.id_list("ancestors", ".id")}), false
    FROM tag JOIN concept ON concept.id = tag.concept),
counted AS (
    SELECT concept_id, publication_year, count(DISTINCT id) AS n_works, count(*) FILTER (direct) AS n_direct
    FROM belongs JOIN work USING (id) WHERE concept_id IN (SELECT id FROM concept) GROUP BY ALL),
yearly AS (SELECT publication_year, count(*) AS total FROM work GROUP BY ALL)
SELECT now.*, now.n_works / total AS share, now.n_works / was.n_works AS growth
FROM counted now JOIN yearly USING (publication_year)
LEFT JOIN counted was
    ON was.concept_id = now.concept_id AND was.publication_year = now.publication_year::int - 1
"""


def publisher_open_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open-access share per normalized publisher name and year."""
    tables = RawTables(spark, data_dir)
    return publishing.publisher_open_access(tables.unmerged(WORKS), tables.all(VENUES))


PUBLISHER_OPEN_ACCESS_SQL = f"""{sql.WORKS_CTE}
SELECT {sql.folded_key("publisher")} AS publisher_key, publication_year, count(*) AS n_works,
    count(open_access.is_oa) AS n_known, count(*) FILTER (open_access.is_oa) AS n_open,
    n_open / nullif(n_known, 0) AS open_share
FROM work LEFT JOIN venues ON {sql.short("venues.id")} = {sql.short("host_venue.id")} GROUP BY 1, 2
"""


def top_works_per_concept(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the most cited works for each concept."""
    tables = RawTables(spark, data_dir)
    return subjects.top_works_per_concept(
        tables.unmerged(WORKS), tables.all(CONCEPTS), top
    )


TOP_WORKS_PER_CONCEPT_SQL = f"""{sql.WORKS_CTE}
SELECT concept.id AS concept_id,
    row_number() OVER (PARTITION BY concept.id ORDER BY work.cited_by_count DESC, work.id)::int AS rank,
    concept.display_name AS concept_name, work.id AS work_id, work.cited_by_count
FROM work JOIN (SELECT DISTINCT id, concept AS tagged FROM tag) USING (id) JOIN concept ON concept.id = tagged
WHERE is_retracted IS NOT TRUE AND work.cited_by_count IS NOT NULL QUALIFY rank <= 10
"""


def field_normalized_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each work's citation count against works from the same field and year."""
    tables = RawTables(spark, data_dir)
    return impact.field_normalized_citations(
        tables.unmerged(WORKS), tables.all(CONCEPTS)
    )


FIELD_NORMALIZED_CITATIONS_SQL = f"""{sql.WORKS_CTE}
SELECT id, field_id, publication_year, count(*) OVER cohort AS cohort_size,
    cited_by_count / nullif(avg(cited_by_count) OVER cohort, 0) AS relative_citations,
    (rank() OVER (cohort ORDER BY cited_by_count) - 1
        + count(*) OVER (PARTITION BY field_id, publication_year, cited_by_count) / 2) / cohort_size AS percentile
FROM work JOIN field USING (id) WHERE publication_year IS NOT NULL AND cited_by_count IS NOT NULL
WINDOW cohort AS (PARTITION BY field_id, publication_year)
"""


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors per concept, by year and across all years."""
    return estimates.distinct_authors_per_concept(
        RawTables(spark, data_dir).unmerged(WORKS)
    )


def approx_citation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of citation counts per year and work type."""
    return estimates.citation_quantiles(RawTables(spark, data_dir).unmerged(WORKS))


def approx_frequent_tokens(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the most frequent tokens across all abstracts, as stop word candidates for search."""
    tokens_df = estimates.frequent_tokens(
        RawTables(spark, data_dir).unmerged_in_place(WORKS), min_share
    )
    return tokens_df.withColumnRenamed("occurrences", "approx_count")


APPROX_FREQUENT_TOKENS_SQL = f"""{sql.WORKS_CTE}
SELECT token, count(*) AS approx_count, (sum(count(*)) OVER ())::bigint AS total_tokens
FROM (SELECT unnest({sql.tokens(sql.abstract())}) AS token FROM work)
GROUP BY token QUALIFY approx_count * 1000 >= total_tokens
"""
