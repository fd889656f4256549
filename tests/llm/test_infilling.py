import hashlib
import re

import pytest
from pyspark.sql.functions import coalesce, col, lit

from branchtally.definitions import render_definition
from branchtally.llm.infilling import (
    CHARACTER_PATTERN,
    Sentinels,
    fill_in_middle,
    restore_text,
)
from branchtally.llm.queries import infilling_examples
from tests.comparison import assert_matches_sql
from tests.llm.corpora import documents, generate_text, add_duplicate_and_null_ids
from tests.tables import sort_rows, collect_sorted_rows

RESULT_COLUMNS = (
    "doc_id",
    "n_units",
    "form",
    "example",
    "prefix_chars",
    "middle_chars",
)


def reference_infilling_row(
    doc_id,
    text,
    unit_pattern=r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+",
    sentinels=("<P>", "<S>", "<M>"),
    seed=42,
    rate=50,
):
    text, units = text or "", re.findall(unit_pattern, text or "")
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    draws = [int.from_bytes(digest[offset : offset + 4]) for offset in range(0, 16, 4)]
    if (
        doc_id is None
        or not text
        or any(sentinel in text for sentinel in sentinels)
        or draws[2] % 100 >= rate
    ):
        return doc_id, len(units), "plain", text, None, None
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix = "".join(units[:start])
    middle = "".join(units[start:end])
    suffix = "".join(units[end:])
    p, s, m = (
        sentinel + part for sentinel, part in zip(sentinels, (prefix, suffix, middle))
    )
    form, example = ("spm", s + p + m) if draws[3] % 100 < 80 else ("psm", p + s + m)
    return doc_id, len(units), form, example, len(prefix), len(middle)


@pytest.fixture
def rows(draw):
    parts = [
        " ",
        "  ",
        "\n",
        "\r\n",
        "\x0b",
        "\x85",
        " ",
        " ",
        "a",
        "é",
        "😀",
        "$1",
        "\\",
        "<",
        "P>",
        "<M",
    ]
    texts = {
        doc_id: "".join(draw.choices(parts, k=draw.randrange(12)))
        for doc_id in range(-20, 400)
    }
    return add_duplicate_and_null_ids(
        texts | {400: None, 401: "", 402: "a <S> b", 2**62: " \t "}
    )


def test_examples_match_reference_and_round_trip(spark, rows):
    examples_df = fill_in_middle(
        documents(spark, rows).withColumns(
            dict.fromkeys(["form", "units", "first"], lit(0))
        )
    )
    assert collect_sorted_rows(
        examples_df.where("first = 0 AND row = 'extra'"), *RESULT_COLUMNS
    ) == sort_rows(reference_infilling_row(*row) for row in rows)
    assert examples_df.where(
        restore_text(col("example"), col("form")) != coalesce("text", lit(""))
    ).isEmpty()
    assert not examples_df.where("middle_chars = 0").isEmpty()


def test_supports_character_units_and_custom_sentinels(spark, rows):
    sentinels = ("[$1]", r"[\s]", "[mid]")
    examples_df = fill_in_middle(
        documents(spark, rows),
        7,
        100,
        unit=CHARACTER_PATTERN,
        sentinels=Sentinels(*sentinels),
    )
    assert collect_sorted_rows(examples_df, *RESULT_COLUMNS) == sort_rows(
        reference_infilling_row(*row, "(?s).", sentinels, 7, 100) for row in rows
    )


def test_very_long_texts_do_not_cause_stack_overflow(spark, draw):
    texts = {1: generate_text(draw, 300_000), 2: "x" * 1_000_000 + " " * 1_000_000}
    examples_df = fill_in_middle(documents(spark, texts), rate=100)
    assert collect_sorted_rows(examples_df, *RESULT_COLUMNS) == [
        reference_infilling_row(*row, rate=100) for row in texts.items()
    ]


@pytest.mark.parametrize(
    "marks",
    [
        ("<P>", "<P>", "<M>"),
        ("", "<S>", "<M>"),
        ("ab", "bc", "x"),
        ("|p|", "<S>", "<M>"),
    ],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError):
        Sentinels(*marks)


def test_empty_table(spark):
    assert fill_in_middle(documents(spark, [])).isEmpty()


def test_sample_matches_sql_definition_without_shuffle_or_python_udfs(
    spark, sample_dir
):
    examples_df = infilling_examples(spark, sample_dir)
    assert_matches_sql(examples_df, render_definition("infilling_examples"), sample_dir)
    plan = examples_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python", plan) and plan.count("regexp_replace(") == 1
