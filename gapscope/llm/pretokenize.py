r"""Pre-tokenizes texts into the pieces that byte-level BPE encodes separately, without a regex.

The pieces are the matches of the standard split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

With lookahead encoded in the character classes, an eight-state automaton finds the match starts.
Each character defines a state transition function. Function composition is associative, so a prefix
scan computes the state at every character in a logarithmic number of array operations.
"""

from itertools import product

import numpy as np
import pyarrow as pa

from gapscope.llm.arrays import flatten_bytes
from gapscope.llm.characters import (
    LETTER,
    NUMBER,
    WHITE,
    utf8_char_offsets,
    build_char_class_table,
    to_code_points,
)

# Character classes that need lookahead: a space or other whitespace before a non-whitespace
# character, and an apostrophe before a one- or two-letter contraction suffix.
LAST_SPACE, LAST_WHITE, SHORT_APOSTROPHE, LONG_APOSTROPHE = range(4, 8)
CLASSES = range(8)

CLOSED, IN_OTHER, IN_LETTERS, IN_NUMBER, IN_WHITE, AFTER_SPACE, ONE_LEFT, TWO_LEFT = (
    range(8)
)
STATES = range(8)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for ``char_class`` and whether the character starts a new piece."""
    if char_class == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (CLOSED if state == ONE_LEFT else ONE_LEFT), False
    if char_class == WHITE:
        return IN_WHITE, state != IN_WHITE
    if char_class in (LAST_SPACE, LAST_WHITE):
        return (AFTER_SPACE if char_class == LAST_SPACE else CLOSED), True
    run_state = {LETTER: IN_LETTERS, NUMBER: IN_NUMBER}.get(char_class, IN_OTHER)
    if state in (run_state, AFTER_SPACE):
        return run_state, False
    return {SHORT_APOSTROPHE: ONE_LEFT, LONG_APOSTROPHE: TWO_LEFT}.get(
        char_class, run_state
    ), True


def _compose_transitions(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)


class Pretokenizer:
    """Table-driven pre-tokenizer. Transitions have integer ids, so composition is one lookup."""

    def __init__(self):
        within_text = [
            tuple(_transition(state, char_class)[0] for state in STATES)
            for char_class in CLASSES
        ]
        at_text_start = [(fn[CLOSED],) * len(STATES) for fn in within_text]
        transitions = {*within_text, *at_text_start}
        while (
            new := {
                _compose_transitions(*pair) for pair in product(transitions, repeat=2)
            }
            - transitions
        ):
            transitions |= new
        ids = {fn: i for i, fn in enumerate(sorted(transitions))}

        self._classes = build_char_class_table()
        self._within = np.array([ids[fn] for fn in within_text], np.uint8)
        self._at_start = np.array([ids[fn] for fn in at_text_start], np.uint8)
        self._composed = np.array(
            [[ids[_compose_transitions(f, g)] for g in ids] for f in ids], np.uint8
        )
        self._end_state = np.array([fn[CLOSED] for fn in ids], np.uint8)
        self._opens = np.array(
            [
                [_transition(state, char_class)[1] for char_class in CLASSES]
                for state in STATES
            ]
        )

    def piece_starts(self, texts: pa.Array) -> np.ndarray:
        """Return the starting byte offset of each piece in the concatenated texts."""
        code_points, offsets = to_code_points(texts)
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        char_classes = self._classify(code_points, offsets)
        transitions = self._within.take(char_classes)
        transitions[text_starts] = self._at_start.take(char_classes[text_starts])
        prev_states = np.roll(self._end_state.take(self._scan(transitions)), 1)
        prev_states[text_starts] = CLOSED
        data, _ = flatten_bytes(texts)
        return utf8_char_offsets(data)[
            _table_lookup(self._opens, prev_states, char_classes)
        ]

    def _classify(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the class of each character. Lookahead never crosses a text boundary."""
        char_classes = self._classes.take(code_points)
        has_next = np.ones(len(code_points), bool)
        has_next[offsets[offsets > 0] - 1] = False

        is_whitespace = char_classes == WHITE
        run_ends = np.flatnonzero(
            is_whitespace & ~np.roll(is_whitespace, -1) & has_next
        )
        char_classes[run_ends] = np.where(
            code_points[run_ends] == ord(" "), LAST_SPACE, LAST_WHITE
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for letter in suffix:
                positions = positions[has_next[positions]] + 1
                positions = positions[code_points[positions] == ord(letter)]
            char_classes[positions - len(suffix)] = (
                SHORT_APOSTROPHE if len(suffix) == 1 else LONG_APOSTROPHE
            )
        return char_classes

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compose every prefix: recursively scan adjacent pairs, then fill in the even indices."""
        if len(transitions) < 2:
            return transitions
        prefixes = transitions.copy()
        prefixes[1::2] = self._scan(
            _table_lookup(self._composed, transitions[:-1:2], transitions[1::2])
        )
        prefixes[2::2] = _table_lookup(
            self._composed, prefixes[1:-1:2], transitions[2::2]
        )
        return prefixes


def _table_lookup(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return ``table[rows, columns]`` using flat uint16 indices, which is several times faster."""
    return table.take(rows.astype(np.uint16) * table.shape[1] + columns)
