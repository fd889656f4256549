"""MinHash sketches and edit-distance alignment for word sequences."""

from __future__ import annotations

import numpy as np

from branchtally.llm.arrays import GOLDEN_RATIO_64, mix64, run_offsets

MAX_CELLS_PER_STEP = 1 << 20


def hash_with_occurrence(items: np.ndarray) -> np.ndarray:
    """Hash each item together with its occurrence number, turning a multiset into a set."""
    if np.diff(np.sort(items)).all():
        return mix64(items + GOLDEN_RATIO_64)
    order = np.argsort(items, kind="stable")
    offsets = run_offsets(items[order])
    occurrences = np.empty(len(items), np.int64)
    occurrences[order] = np.arange(1, len(items) + 1) - offsets[:-1].repeat(
        np.diff(offsets)
    )
    return mix64(items + occurrences.view(np.uint64) * GOLDEN_RATIO_64)


def order_minhash(
    words: np.ndarray, shingle_size: int, shingles_per_hash: int, num_hashes: int
) -> np.ndarray:
    """Compute the Order MinHash sketch of a non-empty word sequence (Marçais et al., 2019).

    Each sketch entry randomly ranks the occurrence-labelled shingles, selects the lowest ``shingles_per_hash``, and
    hashes them in text order. Two texts match on an entry if they select the same shingles in the same order. A text
    shorter than ``shingle_size`` is treated as a single shingle.
    """
    num_shingles = max(len(words) - shingle_size + 1, 1)
    shingles = np.zeros(num_shingles, np.uint64)
    for offset in range(min(shingle_size, len(words))):
        shingles = shingles * GOLDEN_RATIO_64 + words[offset : offset + num_shingles]
    shingles = hash_with_occurrence(shingles)
    sketch = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64))
    batch_size = max(1, MAX_CELLS_PER_STEP // num_shingles)
    for start in range(0, num_hashes, batch_size):
        batch = sketch[start : start + batch_size]
        ranks = (batch | np.uint64(1))[:, None] * shingles
        selected = np.empty((min(shingles_per_hash, num_shingles), len(batch)), np.intp)
        for positions in selected:
            positions[:] = ranks.argmin(axis=1)
            ranks[np.arange(len(batch)), positions] = ~np.uint64(0)
        for positions in np.sort(selected, axis=0):
            batch[:] = batch * GOLDEN_RATIO_64 + shingles[positions]
    return sketch.view(np.int64)


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``.

    The alignment band grows by one diagonal on each side per edit and stores only the furthest row reached on each
    diagonal (Ukkonen, 1985). Runtime therefore scales with the actual distance, and memory with the sequence length.
    """
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > max_edits:
        return False
    lengths = len(left), len(right)
    left = np.append(left, left.dtype.type(0))
    right = np.append(right, right.dtype.type(0))
    centre = max_edits + 1
    furthest_rows = np.full(2 * centre + 1, -2 * centre)
    furthest_rows[centre] = -1
    for edits in range(max_edits + 1):
        # Prune diagonals that cannot reach the target diagonal within the remaining edits.
        low = max(-edits, target_diagonal - max_edits + edits)
        high = min(edits, target_diagonal + max_edits - edits)
        diagonals = np.arange(low, high + 1)
        band = furthest_rows[centre + low - 1 : centre + high + 2]
        row_limits = np.minimum(lengths[0], lengths[1] - diagonals)
        rows = np.minimum(
            np.maximum(np.maximum(band[1:-1], band[2:]) + 1, band[:-2]), row_limits
        )
        for match_idx in np.flatnonzero(left[rows] == right[rows + diagonals]).tolist():
            row = rows[match_idx]
            rows[match_idx] += _common_prefix_length(
                left[row : row_limits[match_idx]], right[row + low + match_idx :]
            )
        band[1:-1] = rows
        if furthest_rows[centre + target_diagonal] >= lengths[0]:
            return True
    return False


def _common_prefix_length(shorter: np.ndarray, longer: np.ndarray) -> int:
    prefix_length, chunk_size = 0, 64
    while prefix_length < len(shorter):
        chunk = shorter[prefix_length : prefix_length + chunk_size]
        mismatches = chunk != longer[prefix_length : prefix_length + len(chunk)]
        if mismatches[first_mismatch := mismatches.argmax()]:
            return prefix_length + first_mismatch
        prefix_length = prefix_length + len(chunk)
        chunk_size = 4 * chunk_size
    return prefix_length
