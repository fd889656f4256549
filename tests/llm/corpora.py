"""Helpers for building small corpora. All text, pages, addresses and insults in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.tables import create_df

# Names that collide with the operators' output or intermediate columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = """
    row key home hits lines removed scan cut spans kept score passages contaminated language confidence accepted host
    vote class_id keep n_lines n_tokens sums shard vector id size a.b a`b
""".split()
SYLLABLES = ("ka", "lo", "mi", "né", "ru", "sa", "tó")


def generate_text(
    rng: random.Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Sequence[tuple]
) -> DataFrame:
    """Create a documents DataFrame with an extra column for each conflicting column name."""
    rows = list(texts.items()) if isinstance(texts, Mapping) else texts
    return add_conflicting_columns(create_df(spark, "doc_id long, text string", rows))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def add_duplicate_and_null_ids(texts: Mapping[int, str | None]) -> list[tuple]:
    """Add rows that deduplication must drop: exact duplicates, duplicate ids with lower-sorting text, and null ids."""
    first, second, *_ = ((doc_id, text) for doc_id, text in texts.items() if text)
    return [
        (None, first[1]),
        (first[0], None),
        (second[0], second[1][:-1]),
        *texts.items(),
        first,
        (None, None),
    ]


def read_sample_rows(data_dir: str | Path, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def edit_distance(left: Sequence, right: Sequence) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]
