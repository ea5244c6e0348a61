"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from scholarflow.llm.tokenizing import get_vocabulary_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    count row key digest keep_id kept size shard slot score spans start ids component_id _range _key_hash docs chosen
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "ÄÖ 😀 漢字 \x00    end",
    "1234 !!!",
    "same",
    "same",
    "SAME",
]


def generate_text(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = "ka lo mi ne su ta ré po vi du ba ge".split(),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def with_edge_case_texts(texts: Sequence[str | None]) -> dict[int, str | None]:
    """Assign ids 0, 1, ... to the texts, then add edge cases with negative ids and a very long text with a huge id."""
    edge_cases = {-1 - index: text for index, text in enumerate(EDGE_CASE_TEXTS)}
    return {**dict(enumerate(texts)), **edge_cases, 2**62: generate_text(-1, 40_000)}


def documents(
    spark: SparkSession,
    texts: Mapping[int, str | None],
    langs: Mapping[int, str] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with duplicate rows, a null id and extra columns with conflicting names."""
    rows = [
        (doc_id, text, (langs or {}).get(doc_id), None, None)
        for doc_id, text in texts.items()
    ]
    if rows:
        rows += [*rows[:2], (None, "a row without an id", None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
        .cache()
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by the first column of ``df``, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {
        row[0]: (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[name] for name in columns)
        )
        for row in rows
    }


def reference_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    """Return the expected token ids for a text by calling the tokenizer directly."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_vocabulary_path(name))
