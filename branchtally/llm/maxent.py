"""A feature-hashed maximum-entropy model for next-token prediction, computed on sparse NumPy batches.

The model uses a class-based hierarchical softmax (Goodman, 2001; Mikolov et al., 2011). Each vocabulary token has its
own leaf, numbered by descending count. The top-level classes hold 1, 8, 64, ... leaves, which keeps paths short for
frequent tokens, and the last class is as deep as the remaining vocabulary requires. The base-8 digits of a leaf's
offset within its top-level class select the branch at each level below it. The logits at a node are the log unigram
probabilities of its branches plus one weight row per context feature, indexed by hashing the feature with the node.
With zero weights, the model therefore reduces to the unigram model.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from branchtally.llm.arrays import (
    GOLDEN_RATIO_64,
    find_sorted_indices,
    mix64,
    lengths_to_offsets,
    run_offsets,
)

BRANCH_BITS = 3
BRANCHES = 1 << BRANCH_BITS
# Sentinel leaf id for out-of-vocabulary tokens.
UNKNOWN = -1
# Lookback offsets for each feature: a bigram, a trigram and two skip bigrams.
CONTEXT_OFFSETS = ((1,), (1, 2), (2,), (3,))
# Pseudo-count of zero-gradient tokens added to each weight row, so rows rarely used in a batch take smaller steps.
DAMPING = 24.0
_WEIGHT_ROW_DTYPE = np.dtype((np.void, 4 * BRANCHES))
_FIRST_LEAF_OFFSETS = lengths_to_offsets(BRANCHES ** np.arange(BRANCHES - 1))


class ClassTree(NamedTuple):
    """The class hierarchy of a vocabulary, using memory that grows only with the number of distinct token counts.

    Each leaf in ``[edges[i], edges[i + 1])`` occurred ``counts[i]`` times. ``priors`` holds the log branch
    probabilities of each node in ``listed``, followed by a uniform row shared by all other nodes. ``unknown_shares``
    is the fraction of each top-level class's probability mass reserved for unknown tokens.
    """

    edges: np.ndarray
    counts: np.ndarray
    depths: np.ndarray
    first_nodes: np.ndarray
    listed: np.ndarray
    priors: np.ndarray
    unknown_shares: np.ndarray

    def counts_of(self, leaves: np.ndarray) -> np.ndarray:
        return np.append(0, self.counts)[np.searchsorted(self.edges, leaves, "right")]


class PathBatch(NamedTuple):
    """Tree paths for a batch of tokens, with one entry per node visited and the root entries first.

    ``unknown`` is the exception: it holds one flag per token.
    """

    tokens: np.ndarray
    prior_rows: np.ndarray
    branches: np.ndarray
    weight_rows: np.ndarray
    unknown: np.ndarray


def build_class_tree(counts: np.ndarray, bucket_sizes: np.ndarray) -> ClassTree:
    """Build the tree from a histogram in descending count order: ``bucket_sizes[i]`` tokens occur ``counts[i]`` times."""
    edges = lengths_to_offsets(bucket_sizes)
    cumulative_counts = lengths_to_offsets(counts * bucket_sizes)
    depths = np.append(np.arange(BRANCHES - 1), 1)
    while _FIRST_LEAF_OFFSETS[-1] + BRANCHES ** depths[-1] < edges[-1]:
        depths[-1] += 1
    class_bounds = np.minimum(lengths_to_offsets(BRANCHES**depths), edges[-1])
    # Good-Turing estimate: a class's unseen tokens have about the same total probability as its singletons.
    unseen_mass = np.diff(np.maximum(class_bounds, bucket_sizes[counts > 1].sum()))
    unseen_mass[np.searchsorted(class_bounds[1:], edges[-1])] += 1
    class_mass = (
        np.diff(np.interp(class_bounds, edges, cumulative_counts)) + unseen_mass
    )
    stored_nodes, masses = [[0]], [[class_mass]]
    first_nodes = np.zeros((depths.max(), BRANCHES), np.int64)
    next_node = 1
    for class_id, (first_leaf, depth) in enumerate(zip(_FIRST_LEAF_OFFSETS, depths)):
        for level in range(depth):
            span = BRANCHES ** (depth - level)
            # In the last class, only nodes that span a change in token count can have non-uniform priors.
            nonuniform_nodes = np.unique(
                (edges[edges > first_leaf] - 1 - first_leaf) // span
            )
            nodes = (
                nonuniform_nodes
                if class_id == BRANCHES - 1
                else np.arange(BRANCHES**level)
            )
            branch_edges = (
                first_leaf
                + span * nodes[:, None]
                + span // BRANCHES * np.arange(BRANCHES + 1)
            )
            stored_nodes.append(next_node + nodes)
            masses.append(np.diff(np.interp(branch_edges, edges, cumulative_counts)))
            first_nodes[level, class_id], next_node = (
                next_node,
                next_node + BRANCHES**level,
            )
    masses = np.concatenate([*masses, np.ones((1, BRANCHES))])
    with np.errstate(divide="ignore"):
        priors = np.log(
            masses / np.maximum(masses.sum(axis=1, keepdims=True), 1)
        ).astype(np.float32)
    return ClassTree(
        edges,
        counts,
        depths,
        first_nodes,
        np.concatenate(stored_nodes),
        priors,
        unseen_mass / np.maximum(class_mass, 1),
    )


def hash_context_features(leaves: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash the leaf ids preceding each token, returning one row of hashes per feature in ``CONTEXT_OFFSETS``."""
    token_hashes = mix64((leaves - UNKNOWN + 1).view(np.uint64))
    positions = np.arange(len(leaves)) - offsets[:-1].repeat(np.diff(offsets))
    lagged_hashes = {
        lag: np.roll(token_hashes, lag) * (positions >= lag)
        for lag in set().union(*CONTEXT_OFFSETS)
    }
    features = np.empty((len(CONTEXT_OFFSETS), len(leaves)), np.uint64)
    for feature_idx, lags in enumerate(CONTEXT_OFFSETS):
        features[feature_idx] = feature_idx + 1
        for lag in lags:
            features[feature_idx] = (
                features[feature_idx] + lagged_hashes[lag]
            ) * GOLDEN_RATIO_64
    return (features >> np.uint64(32)).view(np.int64)


def choices(
    tree: ClassTree, features: np.ndarray, leaves: np.ndarray, num_weight_rows: int
) -> PathBatch:
    classes = np.searchsorted(_FIRST_LEAF_OFFSETS[1:], leaves, "right")
    leaf_offsets = leaves - _FIRST_LEAF_OFFSETS.take(classes)
    depths = tree.depths.take(classes)
    path_steps = [(np.arange(len(leaves)), np.zeros_like(classes), classes)]
    for level in range(depths.max()):
        active_indices = np.flatnonzero(depths > level)
        paths = leaf_offsets.take(active_indices) >> BRANCH_BITS * (
            depths.take(active_indices) - 1 - level
        )
        nodes = tree.first_nodes[level].take(classes.take(active_indices)) + (
            paths >> BRANCH_BITS
        )
        path_steps.append((active_indices, nodes, paths & BRANCHES - 1))
    token_indices, nodes, branches = map(np.concatenate, zip(*path_steps))
    weight_rows = features.take(token_indices, axis=1)
    weight_rows += nodes
    weight_rows &= num_weight_rows - 1
    # All nodes before the last class are stored densely, so their ids already index into the priors.
    sparse_indices = np.flatnonzero(nodes >= tree.first_nodes[0, -1])
    nodes[sparse_indices] = find_sorted_indices(tree.listed, nodes.take(sparse_indices))
    return PathBatch(token_indices, nodes, branches, weight_rows, leaves == UNKNOWN)


def log10_probabilities(
    weights: np.ndarray, tree: ClassTree, batch: PathBatch
) -> np.ndarray:
    """Return the log10 probability of each token."""
    probs = _softmax(weights, tree.priors, batch)
    target_probs = probs[np.arange(len(probs)), batch.branches]
    root_slice = slice(len(batch.unknown))
    unknown_indices = np.flatnonzero(batch.unknown)
    target_probs[root_slice] *= 1 - tree.unknown_shares[batch.branches[root_slice]]
    target_probs[unknown_indices] = (probs[unknown_indices] * tree.unknown_shares).sum(
        axis=1
    )
    return np.bincount(batch.tokens, np.log10(target_probs))


def gradient_ascent_step(
    weights: np.ndarray, priors: np.ndarray, batch: PathBatch, learning_rate: float
) -> tuple[np.ndarray, ...]:
    """Take one in-place gradient ascent step on the batch log-likelihood. Return the updated rows and usage counts."""
    errors = _softmax(weights, priors, batch)
    errors.reshape(-1)[np.arange(0, errors.size, BRANCHES) + batch.branches] -= 1
    # Sort by weight row so each row's gradient is a difference of cumulative sums and the table is scanned only once.
    sort_keys = (batch.weight_rows << 32 | np.arange(len(errors))).ravel()
    sort_keys.sort()
    sorted_rows = (sort_keys >> 32).astype(np.int32)
    run_bounds = run_offsets(sorted_rows)
    updated_rows = sorted_rows.take(run_bounds[:-1]).astype(np.intp)
    usage_counts = np.diff(run_bounds)
    sort_keys &= 0xFFFFFFFF
    cumulative_errors = errors.take(sort_keys, axis=0)
    # View the floats as complex numbers to sum two columns at once.
    np.cumsum(
        cumulative_errors.view(np.complex64),
        axis=0,
        out=cumulative_errors.view(np.complex64),
    )
    updates = cumulative_errors.take(run_bounds[1:] - 1, axis=0)
    updates[1:] -= updates[:-1]
    updates.reshape(-1)[:] *= (
        np.float32(-learning_rate) / (usage_counts.astype(np.float32) + DAMPING)
    ).repeat(BRANCHES)
    updates += weights.take(updated_rows, axis=0)
    weights.view(_WEIGHT_ROW_DTYPE).put(updated_rows, updates.view(_WEIGHT_ROW_DTYPE))
    return updated_rows, usage_counts


def _softmax(weights: np.ndarray, priors: np.ndarray, batch: PathBatch) -> np.ndarray:
    logits = weights.take(batch.weight_rows[0], axis=0)
    for row_indices in batch.weight_rows[1:]:
        logits += weights.take(row_indices, axis=0)
    # Clip the learned logits to prevent float32 overflow without having to find and subtract the maximum.
    np.clip(logits, -20, 20, out=logits)
    logits += priors.take(batch.prior_rows, axis=0)
    probs = np.exp(logits, out=logits)
    probs /= np.einsum("ij->i", probs)[:, None]
    return probs
