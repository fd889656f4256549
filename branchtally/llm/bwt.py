"""Per-shard Burrows-Wheeler transforms (BWT), merged by iterative interleave refinement (Holt and McMillan, 2014).

Each shard is treated as a cyclic byte string, and each BWT symbol consists of the bytes preceding a rotation. After
``h`` iterations, the interleave sorts the rotations of all shards by their first ``h`` symbols. The iteration at which
two adjacent rotations first differ gives their longest common prefix (LCP) length (Egidi and Manzini, 2017). Wider
symbols need fewer iterations but give coarser LCP values. The merge reads only the transforms, never the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from branchtally.llm.arrays import eight_byte_windows, lengths_to_offsets


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol and start offset of each rotation of a cyclic byte string, in sorted order."""

    symbols: np.ndarray
    starts: np.ndarray


def max_symbol_bytes(depth: int, num_rows: int) -> int:
    """Return the largest symbol width in bytes that divides ``depth`` and fits in 64 bits alongside a row index."""
    return max(
        width
        for width in range(1, (64 - num_rows.bit_length()) // 8 + 1)
        if depth % width == 0
    )


def transform(
    data: np.ndarray, depth: int, symbol_bytes: int = 1
) -> BurrowsWheelerTransform:
    """Compute the BWT, using prefix doubling to sort the rotations by at least their first ``depth`` bytes."""
    size, sorted_bytes = len(data), 8
    keys = prefixes = eight_byte_windows(np.resize(data, size + 8))[:size].byteswap()
    starts = np.argsort(keys)
    while sorted_bytes < depth:
        sorted_keys = keys[starts]
        ranks = np.empty(size, np.int64)
        ranks[starts] = lengths_to_offsets(sorted_keys[1:] != sorted_keys[:-1])
        keys = ranks * size + np.roll(ranks, -sorted_bytes)
        starts = np.argsort(keys)
        sorted_bytes *= 2
    return BurrowsWheelerTransform(
        np.roll(prefixes, symbol_bytes)[starts] >> np.uint64(64 - 8 * symbol_bytes),
        starts,
    )


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int, symbol_bytes: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the combined suffix array and LCP array of all shards, both computed up to ``depth`` bytes.

    Positions are offsets into the concatenated shards. Each LCP value compares an entry with the previous one and is
    given in bytes, rounded down to whole symbols.
    """
    shard_offsets = lengths_to_offsets([len(shard.symbols) for shard in shards])
    symbols = np.concatenate([shard.symbols for shard in shards])
    # LF mapping: for each row, the row in the same shard whose rotation starts one symbol earlier.
    lf_mapping = np.empty(len(symbols), np.int32)
    for offset, shard in zip(shard_offsets, shards):
        lf_mapping[offset + _stable_argsort(shard.symbols.copy())] = offset + np.arange(
            len(shard.symbols)
        )
    symbol_changes = np.diff(np.sort(symbols)) != 0

    # Rows keep their relative order within a shard, so these row indices only encode which shard comes next.
    interleave = np.arange(len(symbols), dtype=np.int32)
    is_block_start = np.arange(len(symbols)) == 0
    lcp = np.zeros(len(symbols), np.min_scalar_type(depth))
    for _ in range(depth // symbol_bytes):
        sort_order = _stable_argsort(symbols.take(interleave))
        interleave = lf_mapping.take(interleave).take(sort_order)
        block_ids = np.cumsum(is_block_start, dtype=np.int32).take(sort_order)
        is_block_start[1:] = symbol_changes | (block_ids[1:] != block_ids[:-1])
        lcp += ~is_block_start
    starts = np.concatenate(
        [offset + shard.starts for offset, shard in zip(shard_offsets, shards)]
    )
    return starts[interleave], lcp * symbol_bytes


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``symbols``. Overwrites the input, packing row indices into the low bits."""
    index_bits = len(symbols).bit_length()
    symbols <<= np.uint64(index_bits)
    symbols |= np.arange(len(symbols), dtype=np.uint64)
    symbols.sort()
    symbols &= np.uint64((1 << index_bits) - 1)
    return symbols.view(np.int64)
