"""Run a deterministic transducer over a long input, vectorized across chunks (Ladner and Fischer, 1980).

A chunk's entry state is not known in advance, so the chunk is run speculatively from every possible exit state of the
previous chunk, which gives its *state map*. A parallel prefix scan composes the maps in a logarithmic number of steps
to select the correct run for each chunk.
"""

from __future__ import annotations

from typing import Protocol

import numpy as np

from branchtally.llm.arrays import mix64

START = 0
CHUNK_SYMBOLS = 64
WINDOW_SYMBOLS = 1 << 19

_NO_RUN = -1


class Transducer(Protocol):
    """A finite-state transducer with zero-based integer states and symbols, and transition outputs below 65,536."""

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the output for each (state, symbol) pair."""

    def keep_only(self, state: int) -> int:
        """Allow all states except ``state`` to be evicted, and return its id, which may have changed."""


def transduce(transducer: Transducer, symbols: np.ndarray) -> np.ndarray:
    """Return the output for each symbol, equivalent to processing the symbols sequentially from ``START``."""
    outputs = np.empty(len(symbols), np.uint16)
    state = START
    for offset in range(0, len(symbols), WINDOW_SYMBOLS):
        window = symbols[offset : offset + WINDOW_SYMBOLS]
        chunks = np.pad(window, (0, -len(window) % CHUNK_SYMBOLS)).reshape(
            -1, CHUNK_SYMBOLS
        )
        maps, exit_states, runs = _build_state_maps(
            transducer, chunks, transducer.keep_only(state)
        )
        selected_runs = np.concatenate([[0], compose_prefixes(maps[:, :-1])[0]])
        chunk_outputs = np.empty(chunks.shape, np.uint16)
        for run_index, (chunk_indices, run_outputs) in enumerate(runs):
            is_selected = selected_runs[chunk_indices] == run_index
            chunk_outputs[chunk_indices[is_selected]] = run_outputs[is_selected]
        outputs[offset : offset + len(window)] = chunk_outputs.ravel()[: len(window)]
        state = int(exit_states[selected_runs[-1], -1])
    return outputs


def compose_prefixes(maps: np.ndarray) -> np.ndarray:
    """Return the inclusive prefix composition of the columns, each of which maps row indices to row indices."""
    maps, stride = maps.copy(), 1
    while stride < maps.shape[1]:
        maps[:, stride:] = np.take_along_axis(
            maps[:, stride:], maps[:, :-stride], axis=0
        )
        stride *= 2
    return maps


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray, initial_state: int
) -> tuple[np.ndarray, np.ndarray, list]:
    """Run the chunks until every exit state of each chunk has been used as an entry state of the next.

    Returns two arrays indexed by (run, chunk), holding the successor run in the next chunk and the exit state, and a
    list with the chunk indices and outputs of each run.
    """
    entry_states = np.full(len(chunks), START)
    entry_states[0] = initial_state
    entry_states_by_run = []
    maps = []
    exit_states_by_run = []
    runs = []
    while len(chunk_indices := np.flatnonzero(entry_states != _NO_RUN)):
        states = entry_states[chunk_indices]
        outputs = np.empty((CHUNK_SYMBOLS, len(chunk_indices)), np.uint16)
        for position, symbols in enumerate(
            np.ascontiguousarray(chunks[chunk_indices].T)
        ):
            states, outputs[position] = transducer.step(states, symbols)
        exit_states = np.full(len(chunks), _NO_RUN)
        exit_states[chunk_indices] = states
        entry_states_by_run.append(entry_states)
        incoming_states = np.concatenate([[_NO_RUN], exit_states[:-1]])
        matches = np.stack(entry_states_by_run) == incoming_states
        is_visited = matches.any(axis=0) | (incoming_states == _NO_RUN)
        maps.append(
            np.roll(
                np.where(is_visited, matches.argmax(axis=0), len(entry_states_by_run)),
                -1,
            )
        )
        exit_states_by_run.append(exit_states)
        runs.append((chunk_indices, outputs.T))
        entry_states = np.where(is_visited, _NO_RUN, incoming_states)
        if len(runs) > 2:
            entry_states = _propagate_to_identical_chunks(entry_states, chunks)
    return np.stack(maps), np.stack(exit_states_by_run), runs


def _propagate_to_identical_chunks(
    entry_states: np.ndarray, chunks: np.ndarray
) -> np.ndarray:
    """Copy new entry states to idle identical chunks. Otherwise periodic input would advance only one chunk per run."""
    chunk_hashes = chunks @ mix64(np.arange(1, CHUNK_SYMBOLS + 1, dtype=np.uint64))
    group_ids = np.unique(chunk_hashes, return_inverse=True)[1]
    group_states = np.full(len(chunks), _NO_RUN)
    np.maximum.at(group_states, group_ids, entry_states)
    return np.where(entry_states == _NO_RUN, group_states[group_ids], entry_states)
