"""A byte-level BPE tokenizer compiled into two deterministic transducers: a pre-tokenizer and a token counter."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import and_

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from branchtally.llm.arrays import GOLDEN_RATIO_64
from branchtally.llm.transducers import START

# Output flags of ``PreTokenizer``: a pre-token starts at the current character, or at the previous one.
HERE, BEFORE = 1, 2

SLOT_BITS = 22
MAX_STATES = 600_000

# English contractions that the byte-level regex splits into separate pre-tokens.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# A sample character for each character class that forms runs.
_RUN_CLASS_SAMPLES = {"letter": "a", "digit": "1", "sign": "!"}
_CLASSES = (*_RUN_CLASS_SAMPLES, "blank", " ", *sorted(set("".join(_CONTRACTIONS))))
_STATES = ("start", *_RUN_CLASS_SAMPLES, "blank", " ", "'", "'r", "'v", "'l")
_UNCLASSIFIED = 255

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest, in order, to code points from 256 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == 32
]
_BYTE_TO_UNICODE = [
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
]


class PreTokenizer:
    """The byte-level regex as a transition table. The delayed output ``BEFORE`` replaces its one-character lookahead."""

    def __init__(self) -> None:
        # The upper half of the symbol range marks the first character of a text, which resets the state.
        transitions = [
            _split_transition(source, char_class)
            for state in _STATES
            for source in (state, "start")
            for char_class in _CLASSES
        ]
        self._targets = np.array([_STATES.index(target) for target, _ in transitions])
        self._outputs = np.array([output for _, output in transitions], np.uint16)
        self._classes = np.full(0x110000, _UNCLASSIFIED, np.uint8)

    def symbols(self, code_points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        classes = self._classes[code_points]
        if len(unclassified := np.unique(code_points[classes == _UNCLASSIFIED])):
            self._classes[unclassified] = [
                _CLASSES.index(_classify_character(chr(code)))
                for code in unclassified.tolist()
            ]
            classes = self._classes[code_points]
        classes[is_text_start] += len(_CLASSES)
        return classes

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        transition_indices = states * (2 * len(_CLASSES)) + symbols
        return self._targets.take(transition_indices), self._outputs.take(
            transition_indices
        )

    def keep_only(self, state: int) -> int:
        return state


def _classify_character(character: str) -> str:
    """Classify a character with the tokenizer's own regex, since its Unicode version may differ from Python's."""
    if character in _CLASSES:
        return character
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            char_class
            for char_class, sample in _RUN_CLASS_SAMPLES.items()
            if len(pre_tokenize(sample + character)) == 1
        ),
        "blank",
    )


def _split_transition(state: str, kind: str) -> tuple[str, int]:
    run_class = (
        "sign" if kind == "'" else "letter" if len(kind) == 1 and kind != " " else kind
    )
    if state.startswith("'"):
        if state + kind in _CONTRACTIONS:
            return "start", 0
        if state + kind in _STATES:
            return state + kind, 0
        target, output = _split_transition("sign" if state == "'" else "letter", kind)
        return target, output if state == "'" else output | BEFORE
    if state in ("blank", " "):
        if run_class in ("blank", " "):
            return run_class, 0
        return (
            (run_class, BEFORE)
            if state == " "
            else (_split_transition("start", kind)[0], HERE | BEFORE)
        )
    if state == run_class:
        return run_class, 0
    return "'" if kind == "'" else run_class, HERE


class TokenCounter:
    """A transducer that applies BPE merge rules and outputs token counts.

    A symbol is ``2 * byte``, plus one if the byte ends its pre-token. A state holds the bytes since the last final
    token boundary, meaning one that no later byte can remove. Each transition emits the number of tokens that its byte
    finalizes. The state space is finite but far too large to enumerate, so transitions are compiled lazily and cached
    in a fixed-size hash table that is cleared when half full.
    """

    def __init__(self, merges: Sequence[tuple[str, str]]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._unfinished = {
            (a + b)[:length] for a, b in merges for length in range(1, len(a + b))
        }
        self._keys = np.full(1 << SLOT_BITS, -1, np.int32)
        self._targets = np.full((len(self._keys), 2), START, np.int32)
        self._outputs = np.zeros((len(self._keys), 2), np.uint16)
        self._forget_states()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        transition_indices = 2 * self._slots(
            (states << 8 | symbols >> 1).astype(np.int32, copy=False)
        ) + (symbols & 1)
        return self._targets.take(transition_indices), self._outputs.take(
            transition_indices
        )

    def keep_only(self, state: int) -> int:
        if len(self._states) <= MAX_STATES:
            return state
        active_state = self._states[state]
        self._forget_states()
        return self._number(*active_state)

    def _forget_states(self) -> None:
        self._states: list[tuple[str, tuple[int, ...]]] = []
        self._numbers: dict[str, int] = {}
        self._keys[:], self._compiled = -1, 0
        self._number("", (1,))

    def _number(self, pending: str, segmentations: tuple[int, ...]) -> int:
        state_id = self._numbers.setdefault(pending, len(self._states))
        if state_id == len(self._states):
            self._states.append((pending, segmentations))
        return state_id

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each transition's slot by linear probing, compiling the transition on a cache miss."""
        if 2 * self._compiled > len(self._keys):
            self._keys[:], self._compiled = -1, 0
        slots = (
            keys.astype(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - SLOT_BITS)
        ).view(np.int64)
        unresolved = np.flatnonzero(self._keys.take(slots) != keys)
        while len(unresolved):
            cache_misses = unresolved[self._keys[slots[unresolved]] < 0]
            for slot, key in dict(
                zip(slots[cache_misses].tolist(), keys[cache_misses].tolist())
            ).items():
                self._compile(slot, key)
            unresolved = unresolved[self._keys[slots[unresolved]] != keys[unresolved]]
            slots[unresolved] = (slots[unresolved] + 1) % len(self._keys)
        return slots

    def _compile(self, slot: int, key: int) -> None:
        """Compute and cache the transitions for a (state, byte) key.

        The token covering the next byte must start at an offset where the remaining pending bytes are a token prefix.
        The bytes before a token are encoded as they would be in isolation, so each such offset has one candidate
        segmentation, stored as a bitmask of token boundaries. Boundaries shared by all candidates are final.
        """
        pending, segmentations = self._states[key >> 8]
        pending += _BYTE_TO_UNICODE[key & 255]
        full_mask = self._boundaries(pending)
        segmentations = [
            *(
                mask
                for mask in segmentations
                if pending[mask.bit_length() - 1 :] in self._unfinished
            ),
            full_mask,
        ]
        shared_mask = reduce(and_, segmentations)
        finalized_length = shared_mask.bit_length() - 1
        self._keys[slot] = key
        self._targets[slot, 0] = self._number(
            pending[finalized_length:],
            tuple([mask >> finalized_length for mask in segmentations]),
        )
        self._outputs[slot] = shared_mask.bit_count() - 1, full_mask.bit_count() - 1
        self._compiled += 1

    def _boundaries(self, byte_chars: str) -> int:
        """Repeatedly merge the leftmost lowest-ranked pair, then return the token boundaries as a bitmask."""
        get_rank = self._ranks.get
        no_merge_rank = len(self._ranks) << 1
        tokens = list(byte_chars)
        ranks = [get_rank(pair, no_merge_rank) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            index = ranks.index(min_rank)
            tokens[index] += tokens.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank(
                    (tokens[index - 1], tokens[index]), no_merge_rank
                )
            if index < len(ranks):
                ranks[index] = get_rank(
                    (tokens[index], tokens[index + 1]), no_merge_rank
                )
        mask = 1
        for token in reversed(tokens):
            mask = mask << len(token) | 1
        return mask
