r"""Split texts into pre-tokens for byte-level BPE without using a regular expression.

The pre-tokens (pieces) are the matches of the GPT-2 pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is assigned a class, and each class defines a transition function of a small finite
automaton. Function composition is associative, so a vectorised prefix scan computes the state at
every character of a block in a few array operations.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Character classes. The LAST_* and *_QUOTE classes require lookahead: whitespace before a non-whitespace
# character, and an apostrophe before a one- or two-letter contraction suffix.
_CHAR_CLASSES = range(9)
(
    OTHER,
    LETTER,
    NUMBER,
    WHITE,
    LAST_SPACE,
    LAST_WHITE,
    SHORT_QUOTE,
    LONG_QUOTE,
    PADDING,
) = _CHAR_CLASSES
_STATES = range(8)
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_WHITE, AFTER_SPACE, ONE_DUE, TWO_DUE = (
    _STATES
)

# Character class -> next state, for a character that starts a pre-token.
_START_TRANSITIONS = {
    OTHER: IN_OTHERS,
    LETTER: IN_LETTERS,
    NUMBER: IN_NUMBERS,
    WHITE: IN_WHITE,
    LAST_SPACE: AFTER_SPACE,
    LAST_WHITE: FRESH,
    SHORT_QUOTE: ONE_DUE,
    LONG_QUOTE: TWO_DUE,
    PADDING: FRESH,
}
# (state, character class) -> next state, for a character that continues the current pre-token.
_CONTINUE_TRANSITIONS = {
    **{(state, LETTER): IN_LETTERS for state in (IN_LETTERS, AFTER_SPACE)},
    **{(state, NUMBER): IN_NUMBERS for state in (IN_NUMBERS, AFTER_SPACE)},
    **{
        (state, char_class): IN_OTHERS
        for state in (IN_OTHERS, AFTER_SPACE)
        for char_class in (OTHER, SHORT_QUOTE, LONG_QUOTE)
    },
    (IN_WHITE, WHITE): IN_WHITE,
    (TWO_DUE, LETTER): ONE_DUE,
    (ONE_DUE, LETTER): FRESH,
}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Code points with the Unicode White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


class PreTokenizer:
    """A table-driven pre-tokenizer. Letters and numbers are classified according to Arrow's Unicode version."""

    def __init__(self) -> None:
        self.classes = _build_code_point_classes()
        steps = [
            tuple(
                _CONTINUE_TRANSITIONS.get(
                    (state, char_class), _START_TRANSITIONS[char_class]
                )
                for state in _STATES
            )
            for char_class in _CHAR_CLASSES
        ]
        # Close the transition functions under composition. Constant functions come first, so their id equals their state.
        transitions = list(
            dict.fromkeys([*((state,) * len(_STATES) for state in _STATES), *steps])
        )
        for transition in transitions:
            transitions += sorted(
                {_compose_transitions(transition, step) for step in steps}
                - set(transitions)
            )
        transition_ids = {
            transition: index for index, transition in enumerate(transitions)
        }
        self.steps = np.array([transition_ids[step] for step in steps], np.uint8)
        self.composed = np.array(
            [
                [
                    transition_ids[_compose_transitions(first, second)]
                    for second in transitions
                ]
                for first in transitions
            ],
            np.uint8,
        )
        self.opens = np.array(
            [
                [
                    (state, char_class) not in _CONTINUE_TRANSITIONS
                    for char_class in _CHAR_CLASSES
                ]
                for state in _STATES
            ]
        )

    def piece_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of pre-token boundaries in valid UTF-8 texts. No pre-token spans two texts."""
        char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        # Pad before each text and after the last one to reset the state and stop lookahead at text boundaries.
        padding_positions = np.searchsorted(char_offsets, text_offsets)
        char_classes = np.insert(
            self.classes.take(code_points), padding_positions, PADDING
        )
        char_classes = _apply_lookahead(
            char_classes, np.insert(code_points, padding_positions, 0)
        )
        states = self._scan(self.steps.take(char_classes))
        is_piece_start = _lookup_table_entries(
            self.opens, states[:-1], char_classes[1:]
        )[char_classes[1:] != PADDING]
        return np.append(char_offsets[is_piece_start], len(data))

    def _scan(self, transition_ids: np.ndarray) -> np.ndarray:
        """Compose transitions with an in-place prefix scan, doubling the stride until all are constant functions."""
        stride = 1
        while transition_ids.max() >= len(_STATES):
            transition_ids[stride:] = _lookup_table_entries(
                self.composed, transition_ids[:-stride], transition_ids[stride:]
            )
            stride *= 2
        return transition_ids


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _lookup_table_entries(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return table.ravel().take(rows * np.uint16(table.shape[1]) + columns)


def _build_code_point_classes() -> np.ndarray:
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    encoded = np.frombuffer(
        code_points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    offsets = np.append(np.flatnonzero((encoded & 0xC0) != 0x80), len(encoded)).astype(
        np.int32
    )
    characters = pa.StringArray.from_buffers(
        len(code_points), pa.py_buffer(offsets), pa.py_buffer(encoded)
    )
    char_classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    char_classes[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = LETTER
    char_classes[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = NUMBER
    char_classes[_WHITE_SPACE] = WHITE
    return char_classes


def _apply_lookahead(char_classes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == WHITE)
        & (char_classes[1:] != WHITE)
        & (char_classes[1:] != PADDING)
    )
    char_classes[last_whitespace] = np.where(
        code_points[last_whitespace] == ord(" "), LAST_SPACE, LAST_WHITE
    )
    quote_positions = np.flatnonzero(code_points == ord("'"))
    for suffix in _CONTRACTIONS:
        matches = quote_positions
        for offset, letter in enumerate(suffix, 1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        char_classes[matches] = SHORT_QUOTE if len(suffix) == 1 else LONG_QUOTE
    return char_classes
