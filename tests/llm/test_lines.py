import pytest

from branchtally.llm.lines import remove_repeated_lines, repeated_lines
from tests.llm.corpora import (
    documents,
    edit_distance,
    generate_text,
    add_duplicate_and_null_ids,
)
from tests.tables import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("no_python_tasks")


def brute_force_similar_lines(
    texts: dict[int, str], max_edits: int, min_chars: int
) -> list[tuple]:
    lines = [
        (doc_id, line_no, line)
        for doc_id in sorted(texts)
        for line_no, line in enumerate(texts[doc_id].split("\n"))
        if line.strip()
    ]
    duplicates = []
    for i, (doc_id, line_no, line) in enumerate(lines):
        matches = [
            (edits > 0, *location, edits)
            for *location, earlier_line in lines[:i]
            if abs(len(line) - len(earlier_line)) <= max_edits
            and (edits := edit_distance(line, earlier_line))
            <= max_edits * (min(len(line), len(earlier_line)) >= min_chars)
        ]
        duplicates += [(doc_id, line_no, *min(matches)[1:])] if matches else []
    return duplicates


@pytest.mark.parametrize("max_edits, min_chars", [(0, 0), (1, 0), (1, 3), (2, 0)])
def test_finds_all_lines_within_max_edit_distance(spark, draw, max_edits, min_chars):
    def add_typos(line: str) -> str:
        for _ in range(draw.randrange(4)):
            offset = draw.randint(0, len(line))
            line = (
                line[:offset]
                + draw.choice(["", "a", "é", "😀"])
                + line[offset + draw.randrange(2) :]
            )
        return line

    lines = [
        "".join(draw.choices("abé😀 ", k=length)) for length in (*range(12), 17, 33, 66)
    ] + ["a" * 20]
    texts = {
        doc_id: "\n".join(add_typos(draw.choice(lines)) for _ in range(8))
        for doc_id in range(-5, 25)
    }
    duplicates_df = repeated_lines(documents(spark, texts), max_edits, min_chars)
    assert collect_sorted_rows(
        duplicates_df, "doc_id", "line_no", "earlier.*", "edits"
    ) == brute_force_similar_lines(texts, max_edits, min_chars)


def test_removes_duplicate_lines_and_handles_edge_case_rows(spark, draw):
    boilerplate = "This notice is on every page."
    long_line = generate_text(draw, 40_000)
    texts = {
        1: f"first\n\n{boilerplate}\n{long_line}",
        2: f"{boilerplate}\n\nsecond\nfirst\nfirsts\n",
        3: boilerplate.replace(".", "!"),
        4: f"{long_line[:99_999]}{long_line[100_000:]}\nfourth",
        5: None,
        6: "",
    }
    cleaned_df = remove_repeated_lines(
        documents(spark, add_duplicate_and_null_ids(texts))
    )
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "n_lines", "n_exact", "n_near", "removed"
    ) == [
        (1, texts[1], 4, 0, 0, "extra"),
        (2, "\nsecond\n", 6, 2, 1, "extra"),
        (3, "", 1, 0, 1, "extra"),
        (4, "fourth", 2, 0, 1, "extra"),
        (5, None, 1, 0, 0, "extra"),
        (6, "", 1, 0, 0, "extra"),
    ]


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
