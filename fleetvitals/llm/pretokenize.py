r"""Regex-free pre-tokenization for byte-level BPE.

Texts are split into the same pieces as the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, which also encodes the limited lookahead the pattern needs.
Each class defines a transition function of a small finite-state machine. Function composition is associative,
so a prefix scan computes the state before every code point in a logarithmic number of array operations.
"""

from enum import IntEnum

import numpy as np
import pyarrow as pa

from fleetvitals.llm.arrays import flatten_binary
from fleetvitals.llm.words import TABLE_SIZE, code_points, major_categories

SCAN_CHUNK_SIZE = 1 << 18
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Code points with the Unicode White_Space property.
WHITE_SPACE = "9-D 20 85 A0 1680 2000-200A 2028-2029 202F 205F 3000"
# Letters and numbers added in Unicode 16.0. Python 3.13 only ships Unicode 15.1 tables.
NEWER_LETTERS = """1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E
    11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0"""
NEWER_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"


class CharClass(IntEnum):
    LETTER = 0
    NUMBER = 1
    SYMBOL = 2
    SPACE = 3  # Whitespace followed by more whitespace or the end of the text.
    LEADING_BLANK = 4  # U+0020 followed by non-whitespace.
    LONE_SPACE = 5  # Any other whitespace followed by non-whitespace.
    SHORT_CONTRACTION = 6  # The apostrophe in 's, 't, 'm or 'd.
    LONG_CONTRACTION = 7


class State(IntEnum):
    LETTERS = 0
    NUMBERS = 1
    SYMBOLS = 2
    SPACES = 3
    AFTER_BLANK = 4
    CLOSED = 5
    ONE_MORE = 6
    TWO_MORE = 7


def _transition(state: State, char_class: CharClass) -> tuple[State, bool]:
    """Return the next state and whether the code point starts a piece.

    A new piece begins in the state with the same numeric value as its character class.
    """
    if state in (State.TWO_MORE, State.ONE_MORE):
        return State(state - 1), False
    base_class = (
        CharClass.SYMBOL
        if char_class in (CharClass.SHORT_CONTRACTION, CharClass.LONG_CONTRACTION)
        else char_class
    )
    if base_class <= CharClass.SPACE and state in (
        State(base_class),
        State.AFTER_BLANK,
    ):
        return State(base_class), False
    return State(char_class), True


def _parse_code_point_ranges(ranges: str) -> list[int]:
    endpoints = [
        [int(endpoint, 16) for endpoint in item.split("-")] for item in ranges.split()
    ]
    return [point for item in endpoints for point in range(item[0], item[-1] + 1)]


class PreTokenizer:
    """Table-driven state machine. Transition function ids start with the character classes, followed by `_CLOSE`."""

    _CLOSE = len(CharClass)

    def __init__(self) -> None:
        self._kinds = np.full(TABLE_SIZE, CharClass.SYMBOL, np.uint8)
        for char_class, category, extra_ranges in (
            (CharClass.LETTER, "L", NEWER_LETTERS),
            (CharClass.NUMBER, "N", NEWER_NUMBERS),
        ):
            self._kinds[major_categories() == category] = self._kinds[
                _parse_code_point_ranges(extra_ranges)
            ] = char_class
        self._kinds[_parse_code_point_ranges(WHITE_SPACE)] = CharClass.SPACE

        steps = [
            tuple(_transition(state, char_class)[0] for state in State)
            for char_class in CharClass
        ] + [(State.CLOSED,) * len(State)]
        transitions = list(steps)
        for transition in transitions:
            transitions += sorted(
                {tuple(step[state] for state in transition) for step in steps}
                - set(transitions)
            )
        transition_ids = {transition: idx for idx, transition in enumerate(transitions)}
        composed = [
            [
                transition_ids[tuple(second[state] for state in first)]
                for second in transitions
            ]
            for first in transitions
        ]
        self._composed = np.array(composed, np.intp)
        self._opens = np.array(
            [
                [
                    _transition(prefix[State.CLOSED], char_class)[1]
                    for char_class in CharClass
                ]
                for prefix in transitions
            ]
        )

    def _classify(self, points: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
        char_classes = self._kinds.take(points, mode="clip")
        next_is_non_space = np.roll(char_classes != CharClass.SPACE, -1)
        next_is_non_space[text_ends - 1] = False
        last_spaces = np.flatnonzero(
            (char_classes == CharClass.SPACE) & next_is_non_space
        )
        char_classes[last_spaces] = np.where(
            points[last_spaces] == ord(" "),
            CharClass.LEADING_BLANK,
            CharClass.LONE_SPACE,
        )
        apostrophes = np.flatnonzero(points == ord("'"))
        remaining_chars = (
            text_ends[np.searchsorted(text_ends, apostrophes, "right")] - apostrophes
        )
        for suffix in CONTRACTIONS:
            matches = apostrophes[remaining_chars > len(suffix)]
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[points[matches + offset] == ord(letter)]
            char_classes[matches] = (
                CharClass.SHORT_CONTRACTION
                if len(suffix) == 1
                else CharClass.LONG_CONTRACTION
            )
        return char_classes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * len(self._composed) + second)

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compose transitions with an in-place inclusive prefix scan: scan adjacent pairs, then fill even positions."""
        if len(transitions) > 1:
            transitions[1::2] = self._scan(
                self._compose(transitions[:-1:2], transitions[1::2])
            )
            transitions[2::2] = self._compose(transitions[1:-1:2], transitions[2::2])
        return transitions

    def piece_bounds(self, texts: pa.Array) -> np.ndarray:
        """Return the byte offsets of all piece boundaries in the concatenated texts."""
        data, _ = flatten_binary(texts)
        points, text_offsets = code_points(texts)
        text_ends = text_offsets[text_offsets > 0]
        char_classes = self._classify(points, text_ends)
        # Shift by one so each position holds the previous code point's transition, or `_CLOSE` at the start of a text.
        transitions = np.append(np.uint8(self._CLOSE), char_classes)
        transitions[text_ends] = self._CLOSE
        is_piece_start = np.empty(len(char_classes), bool)
        carry = self._CLOSE
        for start in range(0, len(char_classes), SCAN_CHUNK_SIZE):
            chunk = slice(start, min(start + SCAN_CHUNK_SIZE, len(char_classes)))
            prefixes = self._scan(np.append(np.intp(carry), transitions[chunk]))[1:]
            is_piece_start[chunk], carry = (
                self._opens.take(prefixes * len(CharClass) + char_classes[chunk]),
                prefixes[-1],
            )
        return np.append(np.flatnonzero(data & 0xC0 != 0x80)[is_piece_start], len(data))
