from collections import Counter
from itertools import combinations, product

import pytest

from branchtally.definitions import render_definition
from branchtally.llm import spelling
from branchtally.llm.queries import spelling_variants
from branchtally.llm.spelling import group_spelling_variants, word_occurrences
from tests.comparison import assert_matches_sql
from tests.llm.corpora import documents, edit_distance, add_conflicting_columns
from tests.tables import create_df, collect_sorted_rows, settings


def create_occurrences_df(spark, counts):
    return add_conflicting_columns(
        create_df(
            spark,
            "word string, n int",
            [(word, 0) for word in Counter(counts).elements()],
        )
    )


def brute_force_corrections(counts, min_length, min_count, min_frequency_ratio):
    vocab = {
        word: n
        for word, n in counts.items()
        if word and len(word) >= min_length and n >= min_count
    }
    neighbours = {word: [] for word in vocab}
    for a, b in combinations(vocab, 2):
        if abs(len(a) - len(b)) <= 1 and edit_distance(a, b) == 1:
            neighbours[a].append(b)
            neighbours[b].append(a)
    best_matches = {
        word: min(candidates, key=lambda w: (-vocab[w], w))
        for word, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: match
        for word, match in best_matches.items()
        if vocab[match] >= min_frequency_ratio * vocab[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            vocab.get(corrections.get(w)),
        )
        for w, n in sorted(vocab.items())
    ]


@pytest.mark.parametrize("block_words", [2, 40, 10_000])
def test_groups_match_brute_force_for_any_block_size(spark, draw, block_words):
    random_words = (
        "".join(draw.choices("abﬁ😀", [6, 6, 1, 1], k=draw.randrange(9)))
        for _ in range(900)
    )
    counts = {
        word: draw.choice([1, 2, 2, 4, 4, 9, 20, 50]) for word in random_words
    } | {None: 5, "": 5}
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        actual = collect_sorted_rows(
            group_spelling_variants(
                create_occurrences_df(spark, counts), 1, 2, 2, block_words
            )
        )
    assert actual == brute_force_corrections(counts, 1, 2, 2)


def test_handles_chained_corrections_ties_and_thresholds(spark):
    counts = {
        "necessary": 2000,
        "necesary": 200,
        "necesery": 20,
        "nesesery": 2,
        "necesery1": 1,
        "necess": 9,
    }
    counts |= {
        "seperate": 3,
        "separate": 30,
        "seperatë": 30,
        "sepearte": 3,
        "definate": 3,
        "definite": 29,
    }
    assert collect_sorted_rows(
        group_spelling_variants(create_occurrences_df(spark, counts)).where("n < 30")
    ) == [
        ("definate", None, "definate", 3, 1, None),
        ("definite", None, "definite", 29, 1, None),
        ("necesery", "necesary", "necessary", 20, 2, 200),
        ("nesesery", "necesery", "necessary", 2, 1, 20),
        ("sepearte", None, "sepearte", 3, 0, None),
        ("seperate", "separate", "separate", 3, 2, 30),
    ]


def test_very_long_words_are_compared_without_truncation(spark):
    long_word = "ab" * 100_000
    counts = {
        long_word: 20,
        long_word[:-1]: 2,
        long_word[:777] + "c" + long_word[778:]: 2,
        "ba" + long_word[2:]: 2,
    }
    grouped_df = group_spelling_variants(create_occurrences_df(spark, counts))
    assert collect_sorted_rows(grouped_df, "n", "n_near", "form_n") == [
        (2, 0, None),
        (2, 1, 20),
        (2, 1, 20),
        (20, 2, None),
    ]


def test_shared_affix_does_not_create_oversized_blocks(spark):
    words_df = create_df(
        spark,
        "word string, n long",
        [("counter" + "".join(suffix), 2) for suffix in product("abcdefg", repeat=4)],
    )
    block_sizes_df = (
        spelling._build_candidate_blocks(words_df, 50).groupBy("block").count()
    )
    assert max(collect_sorted_rows(block_sizes_df, "count")) <= (50,)


def test_tokenizes_latin_letters_and_lowercases_only_ascii(spark):
    docs_df = documents(
        spark,
        [
            (1, "Über-ALL 3x×y\nłódź"),
            (None, "Ab a"),
            (None, "Ab a"),
            (2, None),
            (3, ""),
        ],
    )
    expected = [
        (None, "ab"),
        (None, "ab"),
        (1, "all"),
        (1, "x×y"),
        (1, "Über"),
        (1, "ód"),
    ]
    assert collect_sorted_rows(word_occurrences(docs_df, min_length=2)) == expected


def test_empty_table(spark):
    assert group_spelling_variants(word_occurrences(documents(spark, []))).isEmpty()


def test_sample_data_matches_sql_definition(spark, sample_dir):
    assert_matches_sql(
        spelling_variants(spark, sample_dir),
        render_definition("spelling_variants"),
        sample_dir,
    )
