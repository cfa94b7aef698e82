"""Fuzzy hashing with the perfect binary Golay code of length 23.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Decoding a word and
its 23 one-bit neighbors yields either one or six codewords. Two words within Hamming distance 2 have a
neighbor in common, and therefore share at least one of those codewords.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
CHECK_BITS = 11
# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (GENERATOR << (bit - CHECK_BITS))
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks from a word's 12 message bits to its nearby codewords, padded with -1."""
    errors = np.array(
        [
            sum(1 << bit for bit in bits)
            for n in range(4)
            for bits in combinations(range(WORD_BITS), n)
        ]
    )
    error_by_syndrome = errors[np.argsort(compute_syndromes(errors))]
    bit_flips = np.append(0, 1 << np.arange(WORD_BITS))
    corrections = (
        bit_flips
        ^ error_by_syndrome[
            np.arange(len(error_by_syndrome))[:, None] ^ compute_syndromes(bit_flips)
        ]
    ) >> CHECK_BITS
    return np.array(
        [
            np.pad(row, (0, 6 - len(row)), constant_values=-1)
            for row in map(np.unique, corrections)
        ]
    )


_CORRECTIONS = _build_correction_table()


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of indices into `words` and the 12-bit indices of the codewords near those words."""
    corrections = _CORRECTIONS[compute_syndromes(words)]
    word_indices, columns = np.nonzero(corrections >= 0)
    return (
        word_indices,
        words[word_indices] >> CHECK_BITS ^ corrections[word_indices, columns],
    )
