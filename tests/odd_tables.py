"""Generate a small synthetic catalogue in which nearly every value is null, empty, duplicated, malformed or extreme."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

ID_PREFIXES = {
    "works": "W",
    "authors": "A",
    "institutions": "I",
    "venues": "V",
    "concepts": "C",
}
ENTITY_COUNTS = {"W": 70, "A": 25, "I": 8, "V": 6, "C": 12}

# Maps each foreign key field to the ID prefix of the entity it references.
FOREIGN_KEY_PREFIXES = {
    "referenced_works": "W",
    "author": "A",
    "institutions": "I",
    "last_known_institution": "I",
    "host_venue": "V",
    "alternate_host_venues": "V",
    "concepts": "C",
    "ancestors": "C",
}
WORDS = [
    "velora",
    "Velora,",
    "TANMIR",
    "oskél",
    "oskél",
    "𝑥velora",
    "a_b-c",
    "±",
    "",
    " ",
    "the",
    "Ёж",
    "m²",
]
NAMES = [
    "Ysoë Tarnøvek",
    "ysoe tarnovek",
    "ELDRAVØ Press",
    "Łódź Straße",
    "ß" * 128,
    "𝑥" * 129,
    "",
    " ",
    "[]",
    "7",
]
FIELD_VALUE_CHOICES = {
    "doi": [
        "https://doi.example/10.1/A",
        "HTTPS://DOI.EXAMPLE/10.1/a ",
        "https://doi.example/",
        "10.2/b",
        "x",
        "",
    ],
    "mag": ["12", "+7", "-0", "007", "9223372036854775807"] * 4
    + ["", " 1", "12.7", "9223372036854775808", "1\n"],
    "type": [
        "journal-article",
        "proceedings-article",
        "Journal-Article",
        "unknown",
        "",
    ],
    "country_code": ["AA", "BB", "bb", "CC", " ", ""],
    "publisher": NAMES,
    "publication_date": ["2020-02-29", "1500-01-01", ""] * 4
    + ["2021-02-29", "2020-1-1", "2020", "2020-01-01 "],
    "updated_date": ["2022-11-02", "2022-11-03T04:05:06", "2022-11-03T04:05:06.789", ""]
    * 2
    + ["2022-02-30", "soon"],
    "publication_year": [
        2009,
        2010,
        2014,
        2018,
        2019,
        2019,
        2020,
        2020,
        2021,
        2022,
        32767,
        -32768,
    ],
    "cited_by_count": [0, 0, 1, 10, 11, 11, -3, 2**31 - 1, -(2**31)],
    "works_count": [0, 19, 20, 2**31 - 1, -(2**31)],
    "level": [0, 0, 1, 2, 3, 4],
    "score": [0.0, 0.5, 0.5, 1.0],
    "latitude": [0.0, -12.5],
    "abstract_inverted_index": [0, 1, 1, 2, 5, -4, 2**31 - 1],
}
EDGE_CASE_JSON_VALUES = ["", "[]", "12", "x", 12.5, 2.0, 0, 40000, True, "true", None]
EDGE_CASE_JSON_VALUES += [[], {}, [None], {"a": None}, [[1, "b"], {"c": 1}]]
MALFORMED_LINES = [
    "",
    "  ",
    "\t",
    "null",
    "[1, 2]",
    '"text"',
    '{"id": "W1"',
    '{"id": "W1"} x',
    '{"id": 1}{"id": 2}',
    "{}",
]


class _RecordGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def link(self, prefix: str) -> str:
        number = min(
            self.random.randint(1, ENTITY_COUNTS[prefix] + 3),
            self.random.randint(1, 2 * ENTITY_COUNTS[prefix]),
        )
        well_formed_ids = [f"https://cat.example/{prefix}{number}"] * 12 + [
            f"{prefix}{number}"
        ] * 4
        return self.random.choice(
            [
                *well_formed_ids,
                f"{prefix.lower()}{number}",
                f"x/{prefix}{number}/",
                str(number),
                "",
            ]
        )

    def value(self, data_type: pa.DataType, name: str, parent: str = ""):
        choice = self.random.choice
        if self.random.random() < 0.1:
            return None
        if pa.types.is_struct(data_type):
            all_null = self.random.random() < 0.1
            return {
                field.name: (
                    None if all_null else self.value(field.type, field.name, name)
                )
                for field in data_type
            }
        if pa.types.is_map(data_type):
            keys = (
                WORDS
                if name == "abstract_inverted_index"
                else ["display_name", "fr", "de"]
            )
            entries = {
                key: self.value(data_type.item_type, name)
                for key in self.random.sample(keys, choice([0, 1, 3]))
            }
            return (
                entries
                if keys is WORDS
                else {key: value for key, value in entries.items() if value is not None}
            )
        if pa.types.is_list(data_type):
            length = choice(
                [0, 2, 9, 14] if name == "referenced_works" else [0, 1, 2, 3, 4]
            )
            return [
                self.value(data_type.value_type, name, parent) for _ in range(length)
            ]
        if prefix := FOREIGN_KEY_PREFIXES.get(parent if name == "id" else name):
            return self.link(prefix)
        if name in ("display_name", "description"):
            return choice([choice(NAMES), " ".join(self.random.choices(WORDS, k=3))])
        if pa.types.is_boolean(data_type):
            return self.random.random() < 0.3
        default_values = (
            ["a/b", "a/b/", "é?q=1", "", "y" * 129]
            if data_type == pa.string()
            else [0, 1]
        )
        return choice(FIELD_VALUE_CHOICES.get(name, default_values))

    def record(self, schema: pa.Schema, record_id: str | None) -> dict:
        return {field.name: self.value(field.type, field.name) for field in schema} | {
            "id": record_id
        }

    def line(self, schema: pa.Schema, prefix: str) -> str:
        if self.random.random() < 0.1:
            return self.random.choice(MALFORMED_LINES)
        record = self.record(schema, self.link(prefix))
        corruptible_fields = [
            "id",
            "cited_by_count",
            "works_count",
            "publication_year",
            "is_retracted",
            "level",
            "ids",
        ]
        for name in self.random.sample(
            [
                *corruptible_fields,
                "authorships",
                "geo",
                "notes",
                "Notes",
                "a.b",
                "extra",
            ],
            2,
        ):
            record[name] = self.random.choice(EDGE_CASE_JSON_VALUES)
        return json.dumps(record, ensure_ascii=self.random.random() < 0.5)


def write_edge_case_tables(
    schema_dir: str, output_dir: str, seed: int, empty: bool = False
) -> str:
    """Write all catalogue tables to ``output_dir``, using the schemas of the Parquet files in ``schema_dir``."""
    generator = _RecordGenerator(seed)
    choice = generator.random.choice

    def load_schema(name: str) -> pa.Schema:
        return pq.read_schema(f"{schema_dir}/{name}.parquet")

    tables = {}
    for name, prefix in {**ID_PREFIXES, "authors_previous": "A"}.items():
        table_schema = load_schema(name)
        tables[name] = [
            generator.record(table_schema, f"https://cat.example/{prefix}{n + 1}")
            for n in range(ENTITY_COUNTS[prefix])
        ]
    tables["authors_previous"][:6] = tables["authors"][2:6]
    del tables["authors"][-6:]
    for work in tables["works"][:12]:
        work["referenced_works"] = (
            choice(tables["works"][12:16])["referenced_works"] or []
        ) + choice([[], ["W2"]])

    timestamps = [
        datetime(2022, 11, 1, 23, 59) + timedelta(hours=13 * step) for step in range(9)
    ]
    table_schema = load_schema("works")
    updates = [
        generator.record(table_schema, choice([generator.link("W")] * 9 + [None]))
        | {"update_id": n, "received_at": choice(timestamps)}
        for n in range(60)
    ]
    tables["work_updates"] = updates + updates[:10]
    tables["merged_ids"] = [
        {
            "entity": entity,
            "id": choice(
                [
                    generator.link(prefix),
                    f"{prefix}{generator.random.randint(3, ENTITY_COUNTS[prefix] + 3)}",
                    None,
                ]
            ),
            "merge_into_id": choice([generator.link(prefix)] * 9 + [None]),
            "merge_date": choice([date(2022, 1, 1), date(2022, 2, 1), None]),
        }
        for entity, prefix in {**ID_PREFIXES, "funders": "V"}.items()
        for _ in range(ENTITY_COUNTS[prefix] // 3 + 2)
    ]

    lines_by_path = {
        f"{entity}/{relative_path}": [
            generator.line(load_schema(entity), prefix)
            for _ in range(choice([0, 15, 30]))
        ]
        for entity, prefix in ID_PREFIXES.items()
        for relative_path in (
            "updated_date=2022-10-01/a.gz",
            "b c/100% [é]+.gz",
            "top.gz",
            "x/y/deep.gz",
            "x/a.txt",
            "x/a.GZ",
        )
    }
    lines_by_path["works/x/folder.gz/inner.gz"] = ['{"id": "W999"}']
    lines_by_path["merged_ids/works/a.gz"] = [
        "date,id",
        "1,W1",
        "",
        '2,"x/W3"',
        "3",
        '"a,b",W4 ,more',
        "4,id",
        "5,",
    ]
    lines_by_path["merged_ids/works/b.gz"] = ['"id",note', "W3", '"W""5",x']
    lines_by_path["merged_ids/authors/c.gz"] = ["ID,other", "A1,A2"]
    lines_by_path["merged_ids/concepts/d.gz"] = ["id", "C1"]
    tables["snapshot_lines"] = [
        {"path": path, "line_no": n + 1, "line": line}
        for path in lines_by_path
        for n, line in enumerate(lines_by_path[path])
    ]
    tables["snapshot_files"] = [
        {"path": path, "size": 5, "modified": timestamps[0]} for path in lines_by_path
    ]
    tables["load_ledger"] = [
        {
            "entity": choice([path.split("/")[0]] * 5 + ["venues"]),
            "version": choice(["2022_10_31"] * 5 + ["2022_10_12"]),
            "path": path,
            "size": choice([5, 5, 5, 5, 6, None]),
            "modified": choice([timestamps[0]] * 4 + [timestamps[1], None]),
        }
        for path in generator.random.choices(
            [*lines_by_path, "works/gone/a.gz", "authors/gone/b.gz"], k=45
        )
    ]

    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist([] if empty else rows, load_schema(name)),
            f"{output_dir}/{name}.parquet",
        )
    return output_dir
