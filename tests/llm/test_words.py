import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from branchtally.llm.arrays import iter_chunk_slices
from branchtally.llm.corpus import SHUFFLE_CLEANUP_CONF, sum_over_partitions
from branchtally.llm.words import split_words


@settings(database=None, deadline=None)
@given(st.lists(st.text("aAb1 .-\néÉж語“—😀\x00", max_size=30), min_size=1, max_size=4))
def test_split_words_extracts_alphanumeric_tokens(texts):
    words = split_words(pa.array(["unused", *texts])[1:])
    word_hash_pairs = set()
    for i, (text, word_hashes) in enumerate(zip(texts, words.by_text(), strict=True)):
        matches = list(regex.finditer(r"[\p{L}\p{M}\p{N}]+", text))
        assert list(zip(*words.character_spans(i))) == [
            match.span() for match in matches
        ]
        word_hash_pairs |= {
            (match[0].lower(), word_hash)
            for match, word_hash in zip(matches, word_hashes)
        }
    assert (
        len(word_hash_pairs)
        == len(dict(word_hash_pairs))
        == len({word_hash for _, word_hash in word_hash_pairs})
    )


def test_long_word_hash_depends_on_every_byte():
    texts = [
        "a" * pos + "b" + "a" * (length - pos - 1)
        for length in range(1, 45)
        for pos in range(length)
    ]
    assert len(set(split_words(pa.array(texts)).hashes)) == len(texts)


def test_chunks_cover_all_rows():
    assert list(iter_chunk_slices(pa.array([], pa.string()))) == []
    assert list(iter_chunk_slices(pa.array(["", "abc", "a" * 9, "", "a"]), 4)) == [
        slice(0, 3),
        slice(3, 5),
    ]


def test_sums_arrays_over_partitions_and_restores_session_config(spark):
    def count_ids(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % 3000, minlength=3000)
            for batch in batches
        )

    assert (
        sum_over_partitions(spark.range(0, 6000, 1, 5), count_ids, (1000, 3), np.int64)
        == 2
    ).all()
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None
