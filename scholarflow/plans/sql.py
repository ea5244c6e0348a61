"""DuckDB SQL fragments shared by the ``*_SQL`` queries that compute expected results."""

from __future__ import annotations

from collections.abc import Iterable

ENTITY_NAMES = ("works", "authors", "institutions", "venues", "concepts")


def short(url: str) -> str:
    return f"split_part({url}, '/', -1)"


def valid_id(url: str) -> str:
    return f"nullif({short(url)}, '')"


def id_list(list_expr: str, field: str = "") -> str:
    """Return SQL for the non-empty short ids at ``field`` of a list's elements, preserving order and duplicates."""
    short_ids = f"list_transform({list_expr}, lambda item: {short('item' + field)})"
    return f"coalesce(list_filter({short_ids}, lambda one: one <> ''), [])"


def tokens(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def abstract(index: str = "abstract_inverted_index") -> str:
    return f"""CASE WHEN cardinality({index}) > 0 THEN array_to_string(list_transform(
        list_sort(flatten(list_transform(map_entries({index}), lambda entry, place: list_transform(
            list_filter(entry.value, lambda spot: spot IS NOT NULL),
            lambda spot: {{'spot': spot, 'place': place, 'word': entry.key}})))),
        lambda slot: slot.word), ' ') END"""


def folded_key(text: str) -> str:
    return f"""CASE WHEN length({text}) BETWEEN 1 AND 128 THEN array_to_string(list_transform(
        regexp_extract_all(lower({text}), '(?s).'), lambda letter: CASE
            WHEN letter = 'ß' THEN 'ss' WHEN letter = 'æ' THEN 'ae' WHEN letter = 'œ' THEN 'oe'
            WHEN letter = 'ø' THEN 'o' WHEN letter = 'ł' THEN 'l' WHEN letter IN ('đ', 'ð') THEN 'd'
            WHEN letter = 'þ' THEN 'th'
            WHEN regexp_full_match(strip_accents(letter), '[a-z]') THEN strip_accents(letter)
            ELSE letter END), '') END"""


def strict_cast(text: str, type_name: str) -> str:
    """Return SQL that casts ``text`` to ``type_name``, yielding null unless it strictly matches the type's format."""
    pattern = {
        "boolean": "true|false",
        "date": r"\d{4}-\d\d-\d\d",
        "timestamp": r"\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?",
    }.get(type_name, r"[+-]?\d+")
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS {type_name}) END)"


def is_merged(url: str, entity: str) -> str:
    """Return a predicate for whether an id was merged into another record. ``entity`` is an SQL expression."""
    return f"""({entity} <> 'concepts' AND {entity} || '/' || {short(url)} IN (
        SELECT gone.entity || '/' || {short("gone.id")} FROM merged_ids gone WHERE gone.id IS NOT NULL))"""


def unmerged(entity: str) -> str:
    """Return a subquery that selects an entity's unmerged records with short ids."""
    return f"(SELECT * REPLACE ({short('id')} AS id) FROM {entity} WHERE NOT {is_merged('id', repr(entity))})"


def union(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(queries)


INSTITUTION_LINKS = (
    "flatten(list_transform(authorships, lambda authorship: authorship.institutions))"
)

# Common table expressions: the unmerged works, their distinct links and their fields of study.
WORKS_CTE = f"""
WITH work AS {unmerged("works")},
listed AS (SELECT DISTINCT id, unnest({id_list("referenced_works")}) AS target FROM work),
citation AS (
    SELECT id AS citing, target AS cited FROM listed WHERE target <> id AND target IN (SELECT id FROM work)),
wrote AS (SELECT DISTINCT id, publication_year, unnest({id_list("authorships", ".author.id")}) AS author FROM work),
hosted AS (SELECT DISTINCT id, unnest({id_list(INSTITUTION_LINKS, ".id")}) AS institution FROM work),
tag AS (
    SELECT id, {short("t.id")} AS concept, t.score FROM (SELECT id, unnest(concepts) AS t FROM work)
    WHERE concept <> ''),
concept AS (SELECT * REPLACE ({short("id")} AS id) FROM concepts),
field AS (
    SELECT tag.id, first(tag.concept ORDER BY score DESC NULLS LAST, tag.concept) AS field_id
    FROM tag JOIN concept ON concept.id = tag.concept WHERE level = 0 GROUP BY tag.id)
"""

IS_DATA_FILE = rf"regexp_full_match(path, '({'|'.join(ENTITY_NAMES)})/[^/]+/[^/]+\.gz')"


def _type_mismatch(path: str, type_name: str, condition: str = "true") -> str:
    empty_literals = "'null'" if "." in path else """'null', '""', '[]', '{}'"""
    cast_value = strict_cast(f"(doc ->> '$.{path}')", type_name)
    has_value = f"(doc -> '$.{path}')::varchar NOT IN ({empty_literals})"
    return f"CASE WHEN {condition} AND {has_value} AND {cast_value} IS NULL THEN '{path}' END"


# Common table expressions: the non-blank lines of data files, with their parsed JSON, id and type mismatches.
LINES_CTE = f"""
WITH parsed AS (
    SELECT *, split_part(path, '/', 1) AS entity,
        CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line::json END END AS doc
    FROM snapshot_lines WHERE {IS_DATA_FILE} AND trim(line, ' ') <> ''),
screened AS (
    SELECT *,
        CASE WHEN json_type(doc, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
            THEN {valid_id("doc ->> '$.id'")} END AS id,
        nullif(concat_ws(',',
            CASE WHEN entity = 'concepts' AND len(list_filter(doc ->> '$.ancestors[*].level',
                lambda raw: raw IS NOT NULL AND {strict_cast("raw", "smallint")} IS NULL)) > 0
                THEN 'ancestors.level' END,
            {_type_mismatch("cited_by_count", "int")},
            {_type_mismatch("ids.mag", "bigint")},
            {_type_mismatch("is_retracted", "boolean", "entity = 'works'")},
            {_type_mismatch("level", "smallint", "entity = 'concepts'")},
            {_type_mismatch("publication_date", "date", "entity = 'works'")},
            {_type_mismatch("publication_year", "smallint", "entity = 'works'")},
            {_type_mismatch("updated_date", "timestamp", "entity = 'concepts'")},
            {_type_mismatch("works_count", "int", "entity <> 'works'")}), '') AS misfits
    FROM parsed),
judged AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed' WHEN id IS NULL THEN 'no_id'
        WHEN {is_merged("id", "entity")} THEN 'merged'
        WHEN misfits IS NOT NULL THEN 'bad_type' ELSE 'loaded' END AS outcome
    FROM screened)
"""

IS_MAG_VALID = f"(ids.mag IS NULL OR {strict_cast('ids.mag', 'bigint')} IS NOT NULL)"
