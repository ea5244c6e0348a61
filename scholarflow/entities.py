"""Definitions of the five catalogue entities: schemas, cleaning rules, type casts and search fields.

Paths are dotted field names that traverse arrays implicitly, so ``authorships.institutions.id`` refers to that field
in every institution of every authorship.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from functools import cached_property

from pyspark.sql.types import StructType

from scholarflow.functions.identifiers import DOI_RESOLVER

TOP_LEVEL = ""


@dataclass(frozen=True)
class Entity:
    """The schema and processing rules for one record type.

    Attributes:
        name: The entity's directory in a snapshot and the prefix of its dataset names.
        ddl: The read schema. Fields listed in ``types`` are read as strings and cast afterwards,
            because sources quote numbers and cast failures must be reported.
        shorten: Identifier fields reduced to the text after their last slash.
        drop: Fields dropped because they are redundant or derivable.
        prune: Objects whose empty fields are removed, innermost first.
        prune_last: Objects pruned after the top level, so they are retained even if they end up empty.
        dois: Fields from which the ``doi_resolver`` prefix is stripped.
        inverted_index: The field from which ``abstract`` is reconstructed.
        types: Target data types. A record with a value that cannot be cast is rejected.
        keywords: Exact-match fields.
        capped_keywords: Exact-match fields whose values are not indexed if they exceed the length limit.
        folded_keywords: Capped keywords with case- and accent-insensitive matching.
        texts: Full-text search fields.
        ranges: Numeric fields that stored records are sorted by, to enable data skipping in range queries.
        has_merge_list: Whether the source publishes a list of merged ids for this entity.
    """

    name: str
    ddl: str
    shorten: tuple[str, ...] = ("id",)
    drop: tuple[str, ...] = ()
    prune: tuple[str, ...] = (TOP_LEVEL,)
    prune_last: tuple[str, ...] = ()
    dois: tuple[str, ...] = ()
    doi_resolver: str = DOI_RESOLVER
    inverted_index: str | None = None
    types: Mapping[str, str] = field(default_factory=dict)
    keywords: tuple[str, ...] = ()
    capped_keywords: tuple[str, ...] = ()
    folded_keywords: tuple[str, ...] = ()
    texts: tuple[str, ...] = ()
    ranges: tuple[str, ...] = ("cited_by_count", "works_count")
    has_merge_list: bool = True

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def declared_members(self) -> list[str]:
        """The top-level fields that are, or contain, a typed or searchable field."""
        paths = (
            *self.types,
            *self.keywords,
            *self.capped_keywords,
            *self.folded_keywords,
            *self.texts,
        )
        return sorted({path.partition(".")[0] for path in paths})

    def for_source(
        self, doi_resolver: str = DOI_RESOLVER, own_id_field: str = "catalog"
    ) -> Entity:
        """Return a copy configured for a source with a different DOI prefix or name for ``ids.catalog``."""

        def rename_id_field(text: str) -> str:
            return re.sub(r"\bcatalog\b", own_id_field, text)

        values = {attr.name: getattr(self, attr.name) for attr in fields(self)}
        paths = {
            name: tuple(map(rename_id_field, value))
            for name, value in values.items()
            if type(value) is tuple
        }
        return replace(
            self, ddl=rename_id_field(self.ddl), doi_resolver=doi_resolver, **paths
        )


# The field names below come from the source. They define the stored schema of each entity.

_COMMON_FIELD_TYPES = {
    "works_count": "int",
    "cited_by_count": "int",
    "ids.mag": "bigint",
}

WORKS = Entity(
    name="works",
    ddl="""
        id string, doi string, orcid string, title string, display_name string, type string,
        publication_year string, publication_date string, cited_by_count string, is_retracted string,
        ids struct<catalog string, doi string, pmid string, mag string>,
        host_venue struct<
            id string, pmid string, issn_l string, issn array<string>,
            url string, license string, version string>,
        alternate_host_venues array<struct<id string, url string, license string, version string>>,
        authorships array<struct<
            author struct<id string, orcid string>,
            institutions array<struct<id string, ror string>>,
            raw_affiliation_string string>>,
        concepts array<struct<id string, wikidata string, score double>>,
        referenced_works array<string>, related_works array<string>,
        biblio struct<volume string, issue string>,
        open_access struct<is_oa boolean, oa_url string>,
        abstract_inverted_index map<string, array<int>>,
        ngrams_url string, cited_by_api_url string, created_date string, updated_date string
    """,
    shorten=(
        "id",
        "orcid",
        "ids.pmid",
        "host_venue.id",
        "host_venue.pmid",
        "alternate_host_venues.id",
        "authorships.author.id",
        "authorships.author.orcid",
        "authorships.institutions.id",
        "authorships.institutions.ror",
        "concepts.id",
        "referenced_works",
    ),
    drop=(
        "title",
        "ngrams_url",
        "cited_by_api_url",
        "created_date",
        "related_works",
        "ids.catalog",
        "ids.doi",
        "host_venue.issn_l",
        "host_venue.issn",
        "host_venue.url",
        "host_venue.license",
        "host_venue.version",
        "authorships.raw_affiliation_string",
        "concepts.wikidata",
    ),
    prune=(
        "host_venue",
        "alternate_host_venues",
        "authorships.author",
        "authorships.institutions",
        "authorships",
        "concepts",
        "biblio",
        "open_access",
        TOP_LEVEL,
    ),
    dois=("doi",),
    inverted_index="abstract_inverted_index",
    types={
        "publication_year": "smallint",
        "publication_date": "date",
        "cited_by_count": "int",
        "is_retracted": "boolean",
        "ids.mag": "bigint",
    },
    keywords=(
        "id",
        "doi",
        "type",
        "host_venue.id",
        "authorships.author.id",
        "authorships.institutions.id",
        "concepts.id",
        "referenced_works",
    ),
    texts=("display_name", "abstract"),
    ranges=("cited_by_count", "publication_year"),
)

AUTHORS = Entity(
    name="authors",
    ddl="""
        id string, orcid string, display_name string, works_count string, cited_by_count string,
        ids struct<catalog string, orcid string, mag string>,
        last_known_institution struct<id string, ror string, country_code string, catalog string>,
        x_concepts array<struct<id string>>,
        works_api_url string, created_date string, updated_date string
    """,
    shorten=(
        "id",
        "orcid",
        "ids.catalog",
        "ids.orcid",
        "last_known_institution.id",
        "last_known_institution.ror",
    ),
    drop=("x_concepts", "works_api_url", "created_date"),
    types=_COMMON_FIELD_TYPES,
    keywords=("id", "last_known_institution.id", "last_known_institution.country_code"),
    capped_keywords=("ids.catalog", "last_known_institution.catalog"),
    folded_keywords=("display_name",),
)

INSTITUTIONS = Entity(
    name="institutions",
    ddl="""
        id string, ror string, wikidata string, display_name string, country_code string, type string,
        works_count string, cited_by_count string,
        ids struct<catalog string, ror string, wikidata string, wikipedia string, mag string>,
        geo struct<city string, latitude double>,
        associated_institutions array<struct<id string>>, x_concepts array<struct<id string>>,
        image_url string, image_thumbnail_url string,
        works_api_url string, created_date string, updated_date string
    """,
    shorten=(
        "id",
        "ror",
        "wikidata",
        "ids.catalog",
        "ids.ror",
        "ids.wikidata",
        "ids.wikipedia",
    ),
    drop=(
        "image_url",
        "image_thumbnail_url",
        "works_api_url",
        "associated_institutions",
        "x_concepts",
        "created_date",
    ),
    prune_last=("geo",),
    types=_COMMON_FIELD_TYPES,
    keywords=("id", "country_code", "type"),
    capped_keywords=("ids.catalog", "ids.wikidata", "ids.wikipedia"),
    folded_keywords=("display_name",),
)

VENUES = Entity(
    name="venues",
    ddl="""
        id string, display_name string, publisher string, country_code string, type string,
        works_count string, cited_by_count string,
        ids struct<catalog string, wikidata string, wikipedia string, mag string>,
        x_concepts array<struct<id string>>,
        works_api_url string, created_date string, updated_date string
    """,
    shorten=("id", "ids.catalog"),
    drop=("x_concepts", "works_api_url"),
    types=_COMMON_FIELD_TYPES,
    keywords=("id", "country_code", "type"),
    capped_keywords=("ids.catalog", "ids.wikidata", "ids.wikipedia"),
    folded_keywords=("display_name", "publisher"),
)

CONCEPTS = Entity(
    name="concepts",
    ddl="""
        id string, wikidata string, display_name string, description string, level string,
        works_count string, cited_by_count string,
        ids struct<catalog string, wikidata string, wikipedia string, mag string>,
        ancestors array<struct<id string, wikidata string, level string>>,
        counts_by_year array<struct<year int, works_count int>>,
        international map<string, map<string, string>>,
        related_concepts array<struct<id string>>,
        image_url string, image_thumbnail_url string,
        works_api_url string, created_date string, updated_date string
    """,
    shorten=(
        "id",
        "wikidata",
        "ids.catalog",
        "ids.wikidata",
        "ids.wikipedia",
        "ancestors.id",
        "ancestors.wikidata",
    ),
    drop=(
        "image_url",
        "image_thumbnail_url",
        "works_api_url",
        "related_concepts",
        "created_date",
    ),
    types={
        **_COMMON_FIELD_TYPES,
        "level": "smallint",
        "ancestors.level": "smallint",
        "updated_date": "timestamp_ntz",
    },
    capped_keywords=("id", "wikidata", "ids.wikipedia", "ancestors.id"),
    folded_keywords=("display_name",),
    texts=("description",),
    has_merge_list=False,
)

ENTITIES = (WORKS, AUTHORS, INSTITUTIONS, VENUES, CONCEPTS)
ENTITY_BY_NAME = {entity.name: entity for entity in ENTITIES}
MERGEABLE_ENTITIES = tuple(entity.name for entity in ENTITIES if entity.has_merge_list)
