"""Vectorised word segmentation for batches of texts, with script detection and prefix hashing."""

import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetvitals.llm.arrays import sizes_to_offsets, flatten_binary

# Size of the code point lookup tables. The last entry is unassigned, and no letter, digit or space lies above it.
TABLE_SIZE = 0x34000

# The main Unicode blocks of each script. Letters outside these ranges are assigned to `OTHER_SCRIPT`.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1D00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x33FFE)],
}
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1

_HASH_BASE = 0x9E3779B97F4A7C15


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points of `texts` and the per-text offsets."""
    data, _ = flatten_binary(texts)
    points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


class Words(NamedTuple):
    """The words in a batch of texts. A word is a maximal run of letters and marks in a single script."""

    points: np.ndarray  # All code points, with a space appended to each text.
    folded: np.ndarray  # Lowercased code points; 0 outside words.
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray  # Letter count per word, excluding marks.
    text_starts: np.ndarray
    bounds: np.ndarray  # Per-text offsets into the word arrays.

    def prefix_hashes(
        self, lengths: Iterable[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, yield the indices of words at least that long and 64-bit hashes of their prefixes."""
        powers = np.full(len(self.folded), _HASH_BASE, np.uint64).cumprod()
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.folded * powers)]
        )
        inverse_powers = np.full(
            len(self.folded), pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()
        for length in lengths:
            word_indices = np.flatnonzero(self.ends - self.starts >= length)
            starts = self.starts[word_indices]
            hashes = (
                prefix_sums[starts + length] - prefix_sums[starts]
            ) * inverse_powers[starts]
            yield word_indices, (hashes ^ hashes >> 32) * np.uint64(_HASH_BASE)


class Alphabet(NamedTuple):
    """Lookup tables indexed by code point. All three are zero for characters that are neither letters nor marks."""

    folded: np.ndarray
    script: np.ndarray
    is_letter: np.ndarray

    def words(self, texts: pa.Array) -> Words:
        points, text_offsets = code_points(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        points = np.minimum(points, TABLE_SIZE - 1).astype(np.intp)
        script = self.script[points]
        run_starts = np.flatnonzero(script != np.roll(script, 1))
        word_runs = np.flatnonzero(script[run_starts])
        starts = run_starts[word_runs]
        ends = run_starts[word_runs + 1]
        letter_offsets = sizes_to_offsets(self.is_letter[points])
        letter_counts = letter_offsets[ends] - letter_offsets[starts]
        offsets = np.searchsorted(starts, text_offsets)
        return Words(
            points,
            self.folded[points],
            starts,
            ends,
            script[starts],
            letter_counts,
            text_offsets[:-1],
            offsets,
        )


def major_categories() -> np.ndarray:
    """Return the first letter of each code point's Unicode general category."""
    return np.array(
        [unicodedata.category(chr(point))[0] for point in range(TABLE_SIZE)]
    )


@cache
def unicode_alphabet() -> Alphabet:
    is_word_char = np.isin(major_categories(), ["L", "M"])
    folded = np.array(
        [ord(chr(point).lower()[0]) for point in range(TABLE_SIZE)], np.uint32
    )
    script = np.full(TABLE_SIZE, OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            script[first : last + 1] = script_id
    return Alphabet(
        folded * is_word_char, script * is_word_char, major_categories() == "L"
    )
