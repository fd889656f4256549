from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from branchtally.llm import shared_entries
from branchtally.llm.alignment import order_minhash, is_within_edit_distance
from branchtally.llm.arrays import mix64
from branchtally.llm.corpus import configure_python_workers
from branchtally.llm.linking import find_connected_components
from branchtally.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from branchtally.llm.private_grams import forced_edits
from tests.llm.corpora import (
    documents,
    edit_distance,
    generate_text,
    add_duplicate_and_null_ids,
)
from tests.tables import create_df, collect_sorted_rows

SEQUENCES = st.lists(st.integers(0, 2), max_size=14)


@settings(database=None, deadline=None, max_examples=400)
@given(SEQUENCES, SEQUENCES)
def test_banded_alignment_is_exact_at_distance_threshold(left, right):
    distance = edit_distance(left, right)
    arrays = [np.array(seq, np.uint64) for seq in (left, right)]
    assert is_within_edit_distance(*arrays, distance) and is_within_edit_distance(
        *arrays, distance + 20
    )
    assert not is_within_edit_distance(*arrays, distance - 1)


def test_order_minhash_is_sensitive_to_order_and_repetition():
    def match_rate(left: np.ndarray, right: np.ndarray) -> float:
        return np.mean(
            order_minhash(left, 1, 2, 2000) == order_minhash(right, 1, 2, 2000)
        )

    words = mix64(np.arange(1000, dtype=np.uint64))
    assert match_rate(words, words[:800]) == pytest.approx(0.8**2, abs=0.05)
    assert match_rate(words, words[::-1]) == 0
    assert match_rate(words, np.tile(words, 2)) == pytest.approx(0.5**2, abs=0.05)


def test_connected_components_label_chains_and_stars_with_min_id(spark, draw):
    edges = [
        *pairwise(draw.sample(range(30), 30)),
        *pairwise(range(100, 140)),
        *((299, n) for n in range(200, 299)),
    ]
    expected = [
        (node, node // 100 * 100) for node in sorted(set().union(*edges)) if node % 100
    ]
    assert (
        collect_sorted_rows(
            find_connected_components(create_df(spark, "a long, b long", edges))
        )
        == expected
    )


@pytest.mark.parametrize("block_words", [2000, 1 << 19])
def test_duplicate_classes_match_brute_force(spark, draw, block_words):
    """Single-word shingles make every similar pair a candidate, and most buckets contain multiple classes."""
    texts = [generate_text(draw, 15).split() for _ in range(4)]
    while len(texts) < 110:
        words = list(draw.choice(texts))
        for _ in range(draw.randrange(6)):
            pos = draw.randrange(len(words))
            words[pos : pos + draw.randrange(2)] = generate_text(
                draw, draw.randrange(3)
            ).split()
        texts.append(words)
    draw.shuffle(texts)
    class_ids = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(texts), 2):
        if class_ids[a] != class_ids[b] and 5 * edit_distance(left, right) <= max(
            len(left), len(right)
        ):
            min_id, max_id = sorted((class_ids[a], class_ids[b]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    assert 10 < len(set(class_ids)) < 80
    docs_df = documents(
        spark, {doc_id: " ".join(words) for doc_id, words in enumerate(texts)}
    )
    result_df = group_near_duplicates(
        docs_df, SimilarityConfig(shingle_words=1, picks=1), block_words
    )
    assert collect_sorted_rows(result_df, "doc_id", "class_id") == list(
        enumerate(class_ids)
    )


def test_detects_duplicates_with_scattered_edits_down_to_similarity_threshold(
    spark, draw
):
    texts = []
    for num_edits in [10, 15, 20] * 40:
        # Generate synthetic text and a near duplicate with words replaced at random positions.
        words, edit_positions = generate_text(draw, 100).split(), draw.sample(
            range(100), num_edits
        )
        texts += [
            words,
            [
                f"x{pos}" if pos in edit_positions else word
                for pos, word in enumerate(words)
            ],
        ]
    word_ids = np.unique(texts, return_inverse=True)[1].reshape(len(texts), -1)
    counts = np.array(
        [np.bincount(ids, minlength=word_ids.max() + 1) for ids in word_ids]
    )
    candidates = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if np.minimum(counts[a], counts[b]).sum() >= 80
    ]
    expected_pairs = [
        (a, b) for a, b in candidates if edit_distance(texts[a], texts[b]) <= 20
    ]
    docs_df = documents(
        spark, {doc_id: " ".join(words) for doc_id, words in enumerate(texts)}
    )
    class_ids = dict(
        collect_sorted_rows(group_near_duplicates(docs_df), "doc_id", "class_id")
    )
    num_detected = sum(class_ids[a] == class_ids[b] for a, b in expected_pairs)
    assert len(expected_pairs) == 120 and num_detected >= 0.98 * len(expected_pairs)
    assert len(set(class_ids.values())) == len(texts) - num_detected


def test_forced_edits_are_a_lower_bound_on_edit_distance(spark, draw):
    texts = (
        [draw.choices("abcdefghijkl", k=draw.randrange(14)) for _ in range(60)]
        + [list("xyz")] * 2
        + [list("uvw")]
    )
    configure_python_workers(spark)
    rows = [(doc_id, len(words), " ".join(words)) for doc_id, words in enumerate(texts)]
    bounds = dict(
        collect_sorted_rows(
            forced_edits(
                create_df(spark, "doc_id long, n_words long, text string", rows)
            )
        )
    )
    for doc_id, edits in bounds.items():
        assert edits <= min(
            edit_distance(texts[doc_id], other)
            for n, other in enumerate(texts)
            if n != doc_id
        )
    assert bounds[62] == 3 and 60 not in bounds and len(bounds) > 40


def test_documents_sharing_only_boilerplate_skip_pairwise_comparison(
    spark, draw, stored
):
    boilerplate = generate_text(draw, 100)
    texts = {
        doc_id: boilerplate + "".join(f" w{draw.randrange(10**6)}" for _ in range(100))
        for doc_id in range(2000)
    }
    texts[2000] = f"{texts[7]} and more"
    duplicates_df = group_near_duplicates(documents(spark, texts)).where("NOT keep")
    assert collect_sorted_rows(duplicates_df, "doc_id", "class_id") == [(2000, 7)]
    assert stored["unsettled-members"].count() < 20


def test_singleton_bucket_entries_are_not_materialized(spark, draw, stored):
    texts = {
        doc_id: " ".join(f"d{doc_id}w{word}" for word in range(60))
        for doc_id in range(50)
    }
    texts[50] = f"{texts[7]} more"
    assert collect_sorted_rows(
        group_near_duplicates(documents(spark, texts)).where("NOT keep"),
        "doc_id",
        "class_id",
    ) == [(50, 7)]
    assert set(collect_sorted_rows(stored["shared-entries"], "doc_id")) == {(7,), (50,)}
    assert "roots" not in stored


def test_finds_shared_entries_across_chunks_and_partitions(spark, draw):
    rows = [
        (doc_id, doc_id + 9, [draw.randrange(-9000, 9000) for _ in range(doc_id % 4)])
        for doc_id in range(-5, 5000)
    ]
    entries = [
        (doc_id, n_words, entry, bucket)
        for doc_id, n_words, sketch in rows
        for entry, bucket in enumerate(sketch)
    ]
    bucket_sizes = Counter(bucket for *_, bucket in entries)
    sketches_df = spark.createDataFrame(
        rows, "doc_id long, n_words long, sketch array<long>"
    ).coalesce(2)
    result_df = shared_entries.shared_entries(sketches_df, len(entries))
    assert collect_sorted_rows(result_df) == [
        row for row in entries if bucket_sizes[row[-1]] > 1
    ]


def test_skewed_bucket_is_distributed_across_partitions():
    sketches = pa.record_batch(
        {"doc_id": list(range(4000)), "n_words": [9] * 4000, "sketch": [[5]] * 4000}
    )
    partition_sizes = Counter()
    for row in pa.Table.from_batches(
        shared_entries._partition_entries([sketches], 10)
    ).to_pylist():
        partition_sizes[row["part"]] += len(row["entries"])
    assert max(partition_sizes.values()) < 0.15 * partition_sizes.total()


def test_groups_duplicates_and_handles_edge_case_rows(spark, draw):
    prefix = generate_text(draw, 100)
    suffix = generate_text(draw, 100)
    long_text = generate_text(draw, 100_000)
    cases = [
        (f"{prefix} {suffix}", 0),
        (f"{prefix.upper()},\n{suffix}!", 0),
        (f"{prefix} {generate_text(draw, 15)} {suffix}", 0),
        (f"{suffix} {prefix}", 3),
        (f"{prefix} {generate_text(draw, 100)}", 4),
        (long_text, 5),
        (long_text.replace(" kalo ", " "), 5),
        (None, 7),
        ("", 7),
        ("?!", 9),
        ("Ka lo", 10),
        ("ka, lo.", 10),
        ("lo ka", 12),
    ]
    result_df = group_near_duplicates(
        documents(
            spark,
            add_duplicate_and_null_ids({n: text for n, (text, _) in enumerate(cases)}),
        )
    )
    expected = [
        (n, class_id, n == class_id, "extra") for n, (_, class_id) in enumerate(cases)
    ]
    assert (
        collect_sorted_rows(result_df, "doc_id", "class_id", "keep", "home") == expected
    )


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
