r"""Vectorized, regex-free pre-tokenization for byte-pair encoding.

Texts are split into pieces equivalent to the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that encodes the pattern's limited lookahead. Each
class defines a transition function of a small finite automaton. Function composition is
associative, so the state before every code point is computed with a vectorized prefix scan instead
of a loop over the text (Ladner and Fischer, "Parallel prefix computation", 1980).
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from turnout.llm.batches import unflatten_bytes

# The code points with Unicode's White_Space property.
WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]
# Suffixes that form a separate piece together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Character classes. After a code point that starts a piece, the state equals its class.
LETTER, NUMBER, OTHER, WHITE = range(4)
LEADING_SPACE = 4  # a space followed by non-whitespace
CLOSED = (
    5  # other whitespace followed by non-whitespace; as a state, the piece is complete
)
ONE_TO_GO, TWO_TO_GO = 6, 7  # the apostrophe of a one- or two-letter contraction
CHAR_CLASSES = range(8)
# Replaces the class of a text's last code point in the scan, resetting the state for the next text.
END_OF_TEXT = 8


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether a code point of `char_class` starts a new piece."""
    if state in (ONE_TO_GO, TWO_TO_GO) and char_class == LETTER:
        return (CLOSED if state == ONE_TO_GO else ONE_TO_GO), False
    base_class = OTHER if char_class in (ONE_TO_GO, TWO_TO_GO) else char_class
    continues_run = base_class == state and base_class in (LETTER, NUMBER, OTHER, WHITE)
    return (
        (base_class, False)
        if continues_run or state == LEADING_SPACE
        else (char_class, True)
    )


class PreTokenizer:
    """Table-driven pre-tokenizer. Reuse instances to avoid rebuilding the lookup tables."""

    def __init__(self) -> None:
        self._classes = _build_char_class_table()
        transitions = [
            [_transition(state, char_class) for state in CHAR_CLASSES]
            for char_class in CHAR_CLASSES
        ]
        self._begins = np.array(
            [[starts_piece for _, starts_piece in row] for row in transitions]
        )
        steps = [tuple(state for state, _ in row) for row in transitions] + [
            (CLOSED,) * len(CHAR_CLASSES)
        ]
        functions = _composition_closure(steps)
        function_ids = {function: index for index, function in enumerate(functions)}
        self._function_of = np.array([function_ids[step] for step in steps], np.uint8)
        self._state_after = np.array(
            [function[CLOSED] for function in functions], np.uint8
        )
        self._composed = np.array(
            [
                [function_ids[_compose(first, second)] for second in functions]
                for first in functions
            ],
            np.uint8,
        )

    def piece_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the piece boundaries in concatenated UTF-8 texts."""
        if not len(data):
            return np.zeros(1, np.int64)
        starts = _code_point_starts(data)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_text_end = np.zeros(len(starts), bool)
        is_text_end[np.searchsorted(starts, text_offsets) - 1] = True

        classes = self._classify(code_points, is_text_end)
        steps = self._function_of.take(np.where(is_text_end, END_OF_TEXT, classes))
        state_before = np.roll(self._state_after.take(self._scan(steps)), 1)
        return np.append(
            starts[_lookup_2d(self._begins, classes, state_before)], len(data)
        )

    def _classify(self, code_points: np.ndarray, is_text_end: np.ndarray) -> np.ndarray:
        classes = self._classes.take(code_points)
        is_whitespace = classes == WHITE
        whitespace_ends = np.flatnonzero(
            is_whitespace & ~np.roll(is_whitespace, -1) & ~is_text_end
        )
        classes[whitespace_ends] = np.where(
            code_points[whitespace_ends] == ord(" "), LEADING_SPACE, CLOSED
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            positions = apostrophes
            for letter in suffix:
                positions = positions[~is_text_end[positions]] + 1
                positions = positions[code_points[positions] == ord(letter)]
            classes[positions - len(suffix)] = (
                ONE_TO_GO if len(suffix) == 1 else TWO_TO_GO
            )
        return classes

    def _scan(self, steps: np.ndarray) -> np.ndarray:
        """Compute the composition of each prefix of `steps`, in O(n) work and O(log n) depth."""
        prefixes = steps.copy()
        if len(steps) > 1:
            prefixes[1::2] = self._scan(
                _lookup_2d(self._composed, steps[:-1:2], steps[1::2])
            )
            prefixes[2::2] = _lookup_2d(self._composed, prefixes[1:-1:2], steps[2::2])
        return prefixes


def _lookup_2d(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return `table[rows, columns]`, several times faster than fancy indexing (max 256 x 256)."""
    return table.take(rows.astype(np.uint16) * table.shape[1] + columns)


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _composition_closure(steps: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Return every transition function obtainable by composing a sequence of `steps`."""
    seen, frontier = set(), set(steps)
    while frontier:
        seen |= frontier
        frontier = {
            _compose(function, step) for function in frontier for step in steps
        } - seen
    return sorted(seen)


def _code_point_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero((data & 0xC0) != 0x80)


def _build_char_class_table() -> np.ndarray:
    # Arrow's Unicode tables are newer than Python's. Surrogates decode to replacement characters.
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    data = np.frombuffer(all_chars.encode(), np.uint8)
    char_array = unflatten_bytes(
        data, np.append(_code_point_starts(data), len(data))
    ).cast(pa.large_string())
    classes = np.full(len(char_array), OTHER, np.uint8)
    classes[np.array(pc.utf8_is_alpha(char_array))] = LETTER
    classes[np.array(pc.utf8_is_numeric(char_array))] = NUMBER
    classes[WHITESPACE_CODE_POINTS] = WHITE
    return classes
