import hashlib
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from branchtally.llm import bwt, repeats
from branchtally.llm.queries import repeated_strings
from branchtally.llm.repeats import remove_repeated_strings
from tests.llm.corpora import (
    documents,
    generate_text,
    read_sample_rows,
    add_duplicate_and_null_ids,
)
from tests.plans import track_write_shuffles, get_shuffle_row_counts
from tests.tables import collect_sorted_rows
from tests.tables import settings as session_settings


def brute_force_repeats(texts: dict[int, str | None], width: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [
            data[offset : offset + width] for offset in range(len(data) - width + 1)
        ]
        removal_mask = bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                removal_mask[offset : offset + width] = b"\1" * width
        seen.update(windows)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        results.append(
            (
                doc_id,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
                spans,
            )
        )
    return results


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("ab\x00", min_size=1, max_size=40), min_size=1, max_size=4),
    st.integers(1, 20),
    st.booleans(),
)
def test_bwt_merge_sorts_rotations_and_returns_common_prefix_lengths(
    texts, depth, use_wide_symbols
):
    step = bwt.max_symbol_bytes(depth, sum(map(len, texts))) if use_wide_symbols else 1
    shards = [
        bwt.transform(np.frombuffer(text.encode(), np.uint8), depth, step)
        for text in texts
    ]
    suffixes, lcp = bwt.merge(shards, depth, step)
    rotations = [
        (text * (depth + 1))[offset : offset + depth]
        for text in texts
        for offset in range(len(text))
    ]
    merged = [rotations[offset] for offset in suffixes]
    assert merged == sorted(rotations) and sorted(suffixes) == list(
        range(len(rotations))
    )
    assert lcp.tolist() == [
        len(commonprefix(pair)) // step * step for pair in zip(["", *merged], merged)
    ]


@pytest.mark.parametrize(
    "width, max_home_bytes", [(50, 1 << 20), (50, 300), (9, 1 << 20)]
)
def test_removal_matches_brute_force(spark, draw, width, max_home_bytes):
    source = generate_text(draw, 60_000)
    boilerplate = generate_text(draw, 12)

    def sample_excerpt() -> str:
        start = draw.randrange(3000)
        return source[start : start + draw.randrange(35, 120)] + generate_text(
            draw, draw.randrange(3)
        )

    texts = {
        doc_id: sample_excerpt() + boilerplate + sample_excerpt() + sample_excerpt()
        for doc_id in range(-50, 150)
    }
    texts |= {
        20: source,
        200: source[::-1][:70] * 3,
        201: "a" * 49,
        202: "a" * 50,
        203: "a" * 9000,
        204: "a" * 49,
    }
    texts |= {
        205: source[:-3] + "end",
        206: texts[0],
        207: None,
        208: "",
        2**62: "\x00" * 60,
        2**62 + 1: "\x00" * 51,
    }
    cleaned_df = remove_repeated_strings(
        documents(spark, add_duplicate_and_null_ids(texts)), width, max_home_bytes
    )
    assert collect_sorted_rows(
        cleaned_df.where("cut = 'extra'"), "doc_id", "kept", "spans"
    ) == brute_force_repeats(texts, width)


def test_intermediate_row_counts_are_bounded_per_duplicate_and_per_edit(
    spark, draw, stored
):
    text = generate_text(draw, 300)
    texts = dict.fromkeys(range(400), text) | {
        400 + n: f"{text[: 9 * n]}#{text[9 * n :]}" for n in range(200)
    }
    cleaned_df = remove_repeated_strings(documents(spark, texts))
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "kept", "spans"
    ) == brute_force_repeats(texts, 50)
    assert stored["fragments"].where("doc_id < 400").count() == 400
    assert stored["pieces"].count() < 20 * 200


def test_shared_phrase_much_shorter_than_window_produces_no_fragments(
    spark, draw, stored
):
    phrases = [draw.randbytes(17).hex() for _ in range(20)]
    texts = {
        doc_id: "".join(draw.randbytes(30).hex() + phrase for phrase in phrases)
        + f"{doc_id:x<30}"
        for doc_id in range(9)
    }
    texts |= {9: texts[3][100:150]}
    cleaned_df = remove_repeated_strings(documents(spark, texts))
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "kept", "spans"
    ) == brute_force_repeats(texts, 50)
    assert collect_sorted_rows(stored["fragments"].where("start < 1800"), "doc_id") == [
        (3,),
        (9,),
    ]


@pytest.mark.parametrize("width", [8, 21, 50])
def test_detects_single_window_regardless_of_anchor_position_or_frequency(
    spark, draw, width
):
    source = "".join(
        draw.randbytes(20).hex() + draw.randbytes(2).hex() * draw.randint(4, 11)
        for _ in range(600)
    )
    starts = range(0, len(source) - width, 2 * width + 1)
    texts = {-(2**63): source} | {
        doc_id: source[start : start + width] for doc_id, start in enumerate(starts)
    }
    cleaned_df = remove_repeated_strings(documents(spark, texts), width)
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "kept", "spans"
    ) == brute_force_repeats(texts, width)


def test_max_shuffle_row_count_is_independent_of_partition_count(
    spark, draw, monkeypatch
):
    texts = [generate_text(draw, 600).encode() for _ in range(40)] * 2
    docs_df = spark.createDataFrame(
        enumerate(texts), "doc_id long, text binary"
    ).coalesce(1)
    write_shuffle_counts = track_write_shuffles(monkeypatch)

    def get_max_shuffle_rows(num_partitions: int) -> float:
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return max(
                get_shuffle_row_counts(repeats._candidate_fragments(docs_df, 50, 26))
                + write_shuffle_counts
            )

    assert get_max_shuffle_rows(2) == get_max_shuffle_rows(
        4 * spark.sparkContext.defaultParallelism
    )


def test_run_shuffle_completes_before_text_shuffle(spark, draw):
    docs_df = spark.createDataFrame(
        enumerate([generate_text(draw, 100).encode()] * 3), "doc_id long, text binary"
    )
    assert (
        len(get_shuffle_row_counts(repeats._candidate_fragments(docs_df, 50, 26))) == 2
    )


def test_empty_table(spark):
    assert remove_repeated_strings(documents(spark, [])).isEmpty()


def test_sample_data_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            len(cleaned_text) + removed_bytes,
            removed_bytes,
            len(spans),
            hashlib.sha256(cleaned_text).hexdigest(),
        )
        for doc_id, cleaned_text, spans in brute_force_repeats(
            dict(read_sample_rows(sample_dir, "documents", "doc_id", "text")), 50
        )
        for removed_bytes in [sum(span["end"] - span["start"] for span in spans)]
    ]
    assert collect_sorted_rows(repeated_strings(spark, sample_dir)) == expected
