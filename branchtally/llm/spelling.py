"""Detect spelling variants: rare words at edit distance 1 from a much more frequent word.

A single edit changes a word's letter-count vector by a squared distance of at most 2. A block's Gram matrix gives all
pairwise distances in one matrix product, and the few candidate pairs that pass are verified letter by letter.

Each initial block contains the words of two adjacent lengths and covers edits at any position. An oversized block is
split by halving its position range, and words in each sub-block match on all letters outside that half. This bounds the
block size per task regardless of how many words share a length or an affix, and each matching pair is found in exactly
one block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from branchtally.llm.arrays import (
    to_code_points,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
)
from branchtally.llm.corpus import (
    Batches,
    configure_python_workers,
    materialize,
    as_text,
)
from branchtally.llm.linking import map_to_roots
from branchtally.operators.frames import union_by_name
from branchtally.operators.joins import lookup_join
from branchtally.session import get_target_parallelism

# ASCII letters plus the upper quarter of Latin-1 (U+00C0 to U+00FF).
LATIN_LETTERS = r"A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

TILE_WORDS = 96
# In larger alphabets, letters share columns. This never increases the distance between words that are one edit apart.
MAX_LETTER_COLUMNS = 128
MAX_COMPARED_LETTERS = 1 << 21

_NEAR_PAIRS_SCHEMA = "word string, n long, near string, near_n long"


def word_occurrences(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, lowercasing only A-Z.

    Null or empty text yields no words, and texts are never truncated. Duplicate rows and rows without an ID are
    included.
    """
    matches = regexp_extract_all(as_text(), lit(f"[{letters}]{{{min_length},}}+"), 0)
    # F.lower is faster but also lowercases non-ASCII letters, so use it only for ASCII words.
    is_ascii = octet_length("run") == F.length("run")
    lowercased = when(is_ascii, lower("run")).otherwise(
        translate("run", CAPITALS, CAPITALS.lower())
    )
    return docs.select("doc_id", explode(matches).alias("run")).select(
        "doc_id", lowercased.alias("word")
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    dominance: float = 10,
    block_words: int = 2048,
) -> DataFrame:
    """Return each ``word`` with at least ``min_length`` code points and ``min_count`` rows, with its count ``n``.

    Two such words are neighbors if they differ by one inserted, deleted or substituted code point, and ``n_near`` is a
    word's neighbor count. ``form`` is its most frequent neighbor, provided that neighbor's count ``form_n`` is at least
    ``dominance`` times ``n``; ties are broken by code-point order. ``root`` is the end of the ``form`` chain, or the
    word itself if it has no form. ``block_words`` limits the Gram matrix size and does not affect the result.

    Null and empty words are dropped, words are never truncated, and duplicate rows count as separate occurrences.
    Other columns are ignored. Empty input returns an empty result.
    """
    if dominance <= 1 or min_length < 1 or block_words < 2:
        raise ValueError(
            "dominance must be above 1, min_length at least 1 and block_words at least 2"
        )
    configure_python_workers(occurrences.sparkSession)
    eligible_words = occurrences.select(as_text("word").alias("word")).where(
        F.length("word") >= min_length
    )
    word_counts = materialize(
        eligible_words.groupBy("word")
        .agg(count("*").alias("n"))
        .where(col("n") >= min_count),
        "words",
    )

    both_directions = expr(
        "stack(2, word, n, near, near_n, near, near_n, word, n) AS (word, n, near, near_n)"
    )
    edges = materialize(near_words(word_counts, block_words), "near-words").select(
        both_directions
    )
    top_neighbor = F.min(struct((-col("near_n")).alias("rank"), "near")).alias("best")
    dominant_neighbors = (
        edges.where(col("near_n") >= dominance * col("n"))
        .groupBy("word")
        .agg(top_neighbor)
    )
    forms = materialize(
        dominant_neighbors.selectExpr(
            "word", "best.near AS form", "-best.rank AS form_n"
        ),
        "forms",
    )
    degrees = edges.groupBy("word").agg(count("*").alias("n_near"))
    return (
        word_counts.join(degrees.hint("shuffle_hash"), "word", "left")
        .join(_with_roots(forms, dominance).hint("shuffle_hash"), "word", "left")
        .selectExpr(
            "word",
            "form",
            "coalesce(root, word) AS root",
            "n",
            "zeroifnull(n_near) AS n_near",
            "form_n",
        )
    )


def near_words(word_counts: DataFrame, block_words: int) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as ``(word, n, near, near_n)``.

    ``word_counts`` must be a materialized DataFrame of distinct ``(word, n)`` rows.
    """
    return (
        _build_candidate_blocks(word_counts, block_words)
        .repartition(get_target_parallelism(word_counts.sparkSession), "block")
        .sortWithinPartitions("length", "first", "end", "block")
        .mapInArrow(_search_blocks, _NEAR_PAIRS_SCHEMA)
    )


def _build_candidate_blocks(word_counts: DataFrame, block_words: int) -> DataFrame:
    """Return the members of every block that could contain a matching pair.

    A block contains words of ``length`` or ``length + 1`` letters and covers the pairs whose first mismatch is in
    ``[first, end)``. A single-position block cannot be split, but its size is bounded by the alphabet.
    """
    members = word_counts.select(
        "*", explode(array(F.length("word") - 1, F.length("word"))).alias("length")
    )
    members = members.withColumns({"first": lit(0), "end": col("length") + 1})
    block_key = expr(
        "xxhash64(length, first, end, left(word, first), right(word, length - end))"
    )
    midpoint_expr = "int((first + end) div 2)"
    split_expr = (
        f"stack(2, first, {midpoint_expr}, {midpoint_expr}, end) AS (first, end)"
    )
    needs_split = (col("size") > block_words) & (col("end") - col("first") > 1)
    final_blocks = []
    while True:
        members = members.withColumn("block", block_key)
        block_sizes = members.groupBy("block").agg(
            count("*").alias("size"), expr("any(length(word) = length) AS short")
        )
        candidate_blocks = block_sizes.where("size > 1 AND short").drop("short")
        candidate_members = materialize(
            lookup_join(members, candidate_blocks.hint("shuffle_hash"), "block"),
            "word-blocks",
        )
        final_blocks.append(candidate_members.where(~needs_split).drop("size"))
        if candidate_members.where(needs_split).isEmpty():
            return union_by_name(final_blocks)
        members = candidate_members.where(needs_split).selectExpr(
            "word", "n", "length", split_expr
        )


def _with_roots(forms: DataFrame, dominance: float) -> DataFrame:
    """Add the ``root`` column using pointer jumping, which halves the chain length on each pass.

    Chains are short because counts grow by a factor of at least ``dominance`` at each step.
    """
    max_chain_length = (
        math.log(forms.agg(F.max("form_n")).first()[0] or 1, dominance) + 1e-9
    )
    resolved = forms.withColumn("root", col("form"))
    for _ in range(max(int(max_chain_length) - 1, 0).bit_length()):
        root_lookup = resolved.selectExpr("word AS node", "root").hint("shuffle_hash")
        resolved = materialize(map_to_roots(resolved, "root", root_lookup), "roots")
    return resolved


def _search_blocks(batches: Batches) -> Batches:
    for members in _align_batches_to_blocks(batches):
        for start, stop in pairwise(run_offsets(members["length"].to_numpy())):
            yield _find_near_pairs(members.slice(start, stop - start))


def _align_batches_to_blocks(batches: Batches) -> Batches:
    """Rebatch the rows so that no block is split across batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_block_start = run_offsets(batch["block"].to_numpy())[-2]
        pending = [batch.slice(last_block_start)]
        yield batch.slice(0, last_block_start)
    yield from pending


def _find_near_pairs(members: pa.RecordBatch) -> pa.RecordBatch:
    """Return the word pairs at edit distance 1 in a batch of blocks with the same ``length``."""
    length = members["length"][0].as_py()
    first = members["first"].to_numpy()
    end = members["end"].to_numpy()
    code_points = to_code_points(members["word"])
    word_lengths = pc.utf8_length(members["word"]).to_numpy()
    is_long = word_lengths > length
    # Store each word's code points in forward and reverse order, padding shorter words with the sentinel -1.
    forward_chars, reversed_chars = np.full(
        (2, len(word_lengths), length + 1), -1, np.int32
    )
    char_mask = np.arange(length + 1) < word_lengths[:, None]
    forward_chars[char_mask] = code_points
    reversed_chars[:, ::-1][char_mask[:, ::-1]] = code_points

    matches = [np.empty((2, 0), np.int64)]
    for candidates in _find_candidate_pairs(
        _letter_counts(code_points, word_lengths),
        run_offsets(first, end, members["block"].to_numpy()),
    ):
        candidates = candidates[:, ~is_long[candidates].all(axis=0)]
        for pairs in np.array_split(
            candidates, 1 + candidates.shape[1] * length // MAX_COMPARED_LETTERS, axis=1
        ):
            a, b = pairs
            prefix_length, suffix_length = (
                (chars[a] != chars[b]).argmax(axis=1)
                for chars in (forward_chars, reversed_chars)
            )
            is_single_edit = (
                prefix_length + suffix_length
                >= np.maximum(word_lengths[a], word_lengths[b]) - 1
            )
            matches.append(
                pairs[
                    :,
                    is_single_edit
                    & (first[a] <= prefix_length)
                    & (prefix_length < end[a]),
                ]
            )
    pair_indices = np.concatenate(matches, axis=1)
    columns = [
        members[name].take(indices)
        for indices in pair_indices
        for name in ("word", "n")
    ]
    return pa.record_batch(columns, ["word", "n", "near", "near_n"])


def _letter_counts(code_points: np.ndarray, word_lengths: np.ndarray) -> np.ndarray:
    letter_ids = np.cumsum(np.bincount(code_points) > 0)
    num_columns = min(letter_ids[-1], MAX_LETTER_COLUMNS)
    flat_indices = (
        offsets_to_segment_ids(lengths_to_offsets(word_lengths)) * num_columns
        + letter_ids[code_points] % num_columns
    )
    return (
        np.bincount(flat_indices, minlength=len(word_lengths) * num_columns)
        .reshape(-1, num_columns)
        .astype(np.float64)
    )


def _find_candidate_pairs(
    counts: np.ndarray, block_offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the row pairs within each block whose squared distance is at most 2, one tile of rows at a time."""
    squared_norms = np.square(counts).sum(axis=1)
    ones = np.ones(len(counts))
    # Appending the squared norms and ones as columns makes the matrix product equal |a|² - 2ab + |b|².
    left = np.column_stack([-2 * counts, squared_norms, ones])
    right = np.column_stack([counts, ones, squared_norms])
    block_ends = block_offsets[1:][offsets_to_segment_ids(block_offsets)]
    for start in range(0, len(counts), TILE_WORDS):
        tile = slice(start, start + TILE_WORDS)
        distances = left[tile] @ right[start : block_ends[tile][-1]].T
        pairs = start + np.stack(
            np.divmod(np.flatnonzero(distances <= 2), distances.shape[1])
        )
        yield pairs[:, (pairs[0] < pairs[1]) & (pairs[1] < block_ends[pairs[0]])]
