import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from branchtally.llm import token_counts, token_machines, transducers
from branchtally.llm.queries import (
    COUNTING_TOKENIZER_FILE,
    TOKENIZER_FILE,
    document_token_counts,
)
from branchtally.llm.token_counts import count_segments, count_tokens
from tests.llm.corpora import (
    documents,
    generate_text,
    read_sample_rows,
    add_duplicate_and_null_ids,
)
from tests.tables import sort_rows, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"''strevlmdS  \n\t\x00\x1c\x85 　́a1²!é中😀\U00010d4a",
    "ll",
    "-" * 20,
]


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], COUNTING_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def by_library(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def merges(tokenizer_file) -> str:
    return token_counts._read_tokenizer(tokenizer_file)[0]


class ModuloAutomaton:
    """Automaton that sums symbols modulo 7, so a chunk's output always depends on its initial state."""

    def step(self, states, symbols):
        return (states + symbols) % 7, (states + symbols) % 7

    def keep_only(self, state):
        return state


def test_chunked_scan_matches_sequential_scan(monkeypatch):
    monkeypatch.setattr(transducers, "WINDOW_SYMBOLS", 20 * transducers.CHUNK_SYMBOLS)
    symbols = np.random.default_rng(1).integers(0, 7, 5000, dtype=np.uint8)
    assert transducers.transduce(ModuloAutomaton(), symbols).tolist() == [
        n % 7 for n in accumulate(symbols.tolist())
    ]


def test_counts_match_library_for_contractions_whitespace_and_unicode(
    merges, by_library, draw
):
    texts = [
        "".join(draw.choices(EDGE_CASE_FRAGMENTS, k=draw.randrange(25)))
        for _ in range(10_000)
    ]
    assert count_segments(
        pa.array(texts), *token_counts._compiled(merges)
    ).tolist() == list(map(by_library, texts))


@settings(database=None, deadline=None)
@given(st.lists(st.text(), min_size=1))
def test_counts_match_library_for_arbitrary_text(merges, by_library, texts):
    assert count_segments(
        pa.array(texts), *token_counts._compiled(merges)
    ).tolist() == list(map(by_library, texts))


@pytest.mark.parametrize("period", ["a", "-", " ", "0", "ab", "abc", "ÃÂ", "=-="])
def test_long_periodic_pretoken_keeps_state_maps_small(
    merges, by_library, monkeypatch, period
):
    map_sizes = []
    original_compose = transducers.compose_prefixes
    monkeypatch.setattr(
        transducers,
        "compose_prefixes",
        lambda maps: map_sizes.append(len(maps)) or original_compose(maps),
    )
    text = "so " + period * (600_000 // len(period.encode()))
    assert count_segments(
        pa.array([text]), *token_counts._compiled(merges)
    ).tolist() == [by_library(text)]
    assert max(map_sizes) < 20


def test_state_tables_reset_when_full(merges, by_library, draw, monkeypatch):
    monkeypatch.setattr(token_machines, "SLOT_BITS", 8)
    monkeypatch.setattr(token_machines, "MAX_STATES", 50)
    monkeypatch.setattr(transducers, "WINDOW_SYMBOLS", 8 * transducers.CHUNK_SYMBOLS)
    splitter, counter = token_counts._compiled.__wrapped__(merges)
    text = "".join(draw.choices("etaoinshr", k=9000))
    assert count_segments(pa.array([text]), splitter, counter).tolist() == [
        by_library(text)
    ]
    assert len(counter._states) < 1000


def test_handles_edge_case_rows_and_special_tokens(
    spark, tokenizer_file, by_library, draw
):
    special_token = "<|endoftext|>"
    texts = {
        1: "It's  here.\n",
        2: f"a  {special_token}'s{special_token * 2} ",
        3: special_token[:-1],
        4: special_token,
        5: None,
        6: "",
    }
    rows = add_duplicate_and_null_ids(texts | {7: generate_text(draw, 200_000)})
    counts_df = count_tokens(documents(spark, rows), tokenizer_file).where(
        "size = 'extra'"
    )
    expected = sort_rows(
        (doc_id, len((text or "").encode()), by_library(text)) for doc_id, text in rows
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_bytes", "n_tokens") == expected


def test_empty_table(spark, tokenizer_file):
    assert count_tokens(documents(spark, []), tokenizer_file).isEmpty()


def test_rejects_unsupported_tokenizer(spark, tokenizer_file):
    with pytest.raises(ValueError, match="normalises"):
        count_tokens(documents(spark, []), tokenizer_file.with_name(TOKENIZER_FILE))


def test_counts_match_library_for_sample_data(spark, sample_dir, by_library):
    expected = [
        (doc_id, len((text or "").encode()), by_library(text), by_library(text) > 1024)
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert collect_sorted_rows(document_token_counts(spark, sample_dir)) == sorted(
        expected
    )
