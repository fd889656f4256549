import re
from itertools import groupby

import pytest

from branchtally.llm import decontamination
from branchtally.llm.decontamination import flag_contamination
from branchtally.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    documents,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
    add_duplicate_and_null_ids,
)
from tests.tables import create_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("no_python_tasks")

# Synthetic benchmark items.
QUESTION_TEMPLATE = (
    "{} bought {} {} of flour at the market and then gave {} {} of it to {}. "
    "How many {} of flour does {} have left after that?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Ann", 12, "kg", 5, "kg", "Bob", "kg", "Ann")
SHORT_BENCHMARK_ITEM = "Wie groß ist der kleinste Hafen?"


def benchmark(spark, items):
    return add_conflicting_columns(create_df(spark, "item_id long, text string", items))


@pytest.mark.parametrize("broadcast_limit", [0, 10_000])
def test_flags_verbatim_and_template_matches(spark, draw, monkeypatch, broadcast_limit):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_limit)
    variant = QUESTION_TEMPLATE.format(
        "Zoë", "3,5", "pounds", "two", "pounds", "Ivo", "pounds", "Zoë"
    )
    cases = [
        (f"{generate_text(draw, 30_000)} {BENCHMARK_ITEM}", True),
        (BENCHMARK_ITEM.upper().replace(" ", ",\n "), True),
        (BENCHMARK_ITEM.title(), True),
        (f"{generate_text(draw, 9)} {variant} {generate_text(draw, 9)}", True),
        (variant.replace("and then", "and only then"), True),
        (variant[variant.index("then") :], True),
        (f"ka {SHORT_BENCHMARK_ITEM.upper()} lo", True),
        (
            QUESTION_TEMPLATE.format(
                "Zoë", 3, "pounds", 2, "miles", "Ivo", "days", "Eve"
            ),
            False,
        ),
        (" ".join(BENCHMARK_ITEM.split()[:10]), False),
        ("yes or no", False),
        ("Ann Bob 1 2 kg " * 50, False),
        ("", False),
        (None, False),
    ]
    texts = {doc_id: text for doc_id, (text, _) in enumerate(cases)}
    items_df = benchmark(
        spark,
        [
            (7, BENCHMARK_ITEM),
            (8, BENCHMARK_ITEM),
            (None, SHORT_BENCHMARK_ITEM),
            (9, "yes or no"),
            (10, None),
            (11, ""),
        ],
    )
    flagged_rows = (
        flag_contamination(
            documents(spark, add_duplicate_and_null_ids(texts)), items_df
        )
        .sort("doc_id")
        .collect()
    )
    assert [row.contaminated for row in flagged_rows] == [
        expected for _, expected in cases
    ]
    assert [tuple(passage) for passage in flagged_rows[3].passages] == [
        (9, 38, False, [7, 8])
    ]
    assert [passage.verbatim for passage in flagged_rows[0].passages] == [False, True]
    assert flagged_rows[-1].passages == [] and flagged_rows[0].hits == "extra"


def test_reports_all_template_matches_with_consistent_slots(spark):
    # Synthetic items. The last one repeats a name where the document does not.
    template = "{} walked home with {} after the show"
    items = [
        (1, template.format("Ann", "Bob")),
        (2, template.format("Eve", "Ivo")),
        (3, template.format("Ann", "Ann")),
    ]
    flagged_df = flag_contamination(
        documents(spark, {1: template.format("Eve", "Ivo")}), benchmark(spark, items)
    )
    assert [tuple(passage) for passage in flagged_df.first().passages] == [
        (0, 8, False, [1, 2]),
        (0, 8, True, [2]),
    ]


def test_multiword_names_and_numbers_fill_one_slot(spark):
    # Synthetic items and variants.
    template = "{0} has {1} apples and gives {2} of them to {3}. How many apples does {4} have now?"
    texts = {
        1: "Question: "
        + template.format(
            "Mary Smith", "thirty-one", "twenty-five", "John Doe", "Mary Smith"
        ),
        2: "so "
        + template.format("Mary Ann Smith", "two hundred", 7, "Jo", "Mary")
        + " well",
        3: template.format(
            "Mary Smith", "thirty-one", "twenty-five", "John Doe", "John Doe"
        ),
    }
    items_df = benchmark(spark, [(1, template.format("Ann", 12, 5, "Bob", "Ann"))])
    flagged_df = flag_contamination(documents(spark, texts), items_df)
    actual = [
        [tuple(passage) for passage in row.passages]
        for row in flagged_df.sort("doc_id").collect()
    ]
    assert actual == [[(0, 24, False, [1])], [(1, 22, False, [1])], []]


def test_matches_unsegmented_scripts_and_reports_weak_matches_as_mentions(spark):
    # Synthetic items: a Chinese math problem, a common phrase and a list of measurements.
    math_problem = "小明有五个苹果，他给了小红两个，请问他还剩几个？"
    template = "{} 3 kg {} 4 cm {} 5 ml"
    items_df = benchmark(
        spark,
        [
            (1, math_problem),
            (2, "Yes or no?"),
            (3, template.format("Ann", "Bob", "Eve")),
        ],
    )
    texts = {
        1: f"今天的作业是{math_problem}答案是三个",
        2: "say yes or no now",
        3: template.format("Cy", "Di", "Ed"),
        4: "小明有五个梨",
    }
    flagged_rows = (
        flag_contamination(documents(spark, texts), items_df).sort("doc_id").collect()
    )
    assert [
        (row.contaminated, [tuple(mention) for mention in row.mentions])
        for row in flagged_rows
    ] == [
        (True, []),
        (False, [(1, 4, True, [2])]),
        (False, [(0, 9, False, [3])]),
        (False, []),
    ]


def test_template_matching_agrees_with_brute_force(spark, draw):
    slot_values = {
        "N": ["Ann", "Bob Ray", "Eve"],
        "D": ["3", "4.5", "twenty one"],
        "U": ["kg", "miles"],
    }
    templates = [
        "N ka lo mi N ru",
        "D U ka lo mi D U",
        "ka U lo mi ru U N",
        "N D ka lo mi N D",
    ]

    def fill_random_template() -> tuple[str, list[str]]:
        template = draw.choice(templates)
        return template, [
            draw.choice(slot_values.get(part, [part])) for part in template.split()
        ]

    def is_template_match(item: tuple, doc: tuple) -> bool:
        groups = groupby(sorted(zip(item[1], doc[1])), key=lambda pair: pair[0])
        return item[0] == doc[0] and all(len(set(pairs)) == 1 for _, pairs in groups)

    items = [fill_random_template() for _ in range(12)]
    docs = [fill_random_template() for _ in range(150)]
    item_rows, doc_rows = (
        [(n, " ".join(parts)) for n, (_, parts) in enumerate(rows)]
        for rows in (items, docs)
    )
    flagged_rows = (
        flag_contamination(documents(spark, doc_rows), benchmark(spark, item_rows))
        .sort("doc_id")
        .collect()
    )
    actual = [
        sorted({item_id for passage in row.passages for item_id in passage.item_ids})
        for row in flagged_rows
    ]
    assert actual == [
        [n for n, item in enumerate(items) if is_template_match(item, doc)]
        for doc in docs
    ]


def test_empty_tables(spark):
    assert flag_contamination(
        documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
    assert collect_sorted_rows(
        flag_contamination(documents(spark, {1: BENCHMARK_ITEM}), benchmark(spark, [])),
        "contaminated",
    ) == [(False,)]


def test_sample_matches_reference_ngram_overlap(spark, sample_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.casefold())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_sample_rows(sample_dir, "benchmark", "text")
        )
    )
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert collect_sorted_rows(
        benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
    ) == sorted(expected)
