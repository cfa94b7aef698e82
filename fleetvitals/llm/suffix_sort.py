"""Blockwise suffix sorting with a difference cover, sized for the few megabytes that a task processes at a time.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Ranks are stored only
for a sample of the suffixes. The rest are sorted one bucket at a time by their first `PERIOD` bytes at most.
Remaining ties are broken by shifting both suffixes to sampled positions and comparing those ranks.
"""

from collections.abc import Callable, Iterator

import numpy as np

PERIOD = 64
# Every residue modulo PERIOD is the difference of two of these values.
DIFFERENCE_COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])
BUCKET_SUFFIXES = 1 << 16

_is_covered_after_shift = np.isin(
    (np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# SHIFT[i, j] is the smallest shift that moves both residues i and j into the difference cover.
SHIFT = (_is_covered_after_shift[:, None] & _is_covered_after_shift[None]).argmax(
    axis=2
)
COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


class _PartiallySortedRuns:
    """Items partitioned into sorted runs, where the items within each run are still tied."""

    def __init__(self, items: np.ndarray) -> None:
        self.items = items.copy()
        self.opens_run = np.zeros(len(items) + 1, bool)
        self.opens_run[[0, -1]] = True
        self._find_ties()

    def _find_ties(self) -> None:
        self.tied = np.flatnonzero(~(self.opens_run[:-1] & self.opens_run[1:]))
        self._run = np.cumsum(self.opens_run[self.tied]) - 1

    def ranks(self) -> np.ndarray:
        return np.cumsum(self.opens_run[:-1])

    def pivots(self) -> np.ndarray:
        """Return the pivot for each tied item: the middle item of its run."""
        midpoints = (
            self.tied[self.opens_run[self.tied]]
            + self.tied[self.opens_run[self.tied + 1]]
        ) // 2
        return self.items[midpoints][self._run]

    def refine(self, key_func: Callable[[np.ndarray], np.ndarray]) -> None:
        """Sort each run by an additional key and split it where the keys differ."""
        keys = key_func(self.items[self.tied])
        key_changes = (keys[1:] != keys[:-1]) & (self._run[1:] == self._run[:-1])
        if not key_changes.any():
            return
        needs_split = np.zeros(self._run[-1] + 1, bool)
        needs_split[self._run[1:][key_changes]] = True
        indices_to_sort = np.flatnonzero(needs_split[self._run])
        by_key = indices_to_sort[np.argsort(keys[indices_to_sort])]
        by_run_and_key = by_key[
            np.sort(self._run[by_key] << 32 | np.arange(len(indices_to_sort)))
            & 0xFFFFFFFF
        ]
        positions = self.tied[indices_to_sort]
        keys = keys[by_run_and_key]
        self.items[positions] = self.items[self.tied[by_run_and_key]]
        self.opens_run[positions[1:]] |= keys[1:] != keys[:-1]
        self._find_ties()


class SuffixSorter:
    """Sorts selected suffixes of `data`."""

    def __init__(self, data: np.ndarray) -> None:
        num_periods = len(data) // PERIOD + 2
        self._data = np.concatenate(
            [data, np.zeros((num_periods + 1) * PERIOD - len(data), np.uint8)]
        )
        self._words = self._at_every_byte(">u8")
        self._sample_ranks = self._rank_sample(
            (np.arange(num_periods)[:, None] * PERIOD + DIFFERENCE_COVER).ravel(),
            len(data),
        )

    def _at_every_byte(self, dtype: str) -> np.ndarray:
        return np.ndarray(
            len(self._data) - np.dtype(dtype).itemsize + 1, dtype, self._data, strides=1
        )

    def _eight_bytes(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions].astype(np.uint64)

    def _by_first_period(self, positions: np.ndarray) -> _PartiallySortedRuns:
        runs = _PartiallySortedRuns(positions)
        for depth in range(0, PERIOD, 8):
            runs.refine(lambda tied: self._eight_bytes(tied + depth))
        return runs

    @staticmethod
    def _sample_number(positions: np.ndarray) -> np.ndarray:
        return (
            positions // PERIOD * len(DIFFERENCE_COVER)
            + COVER_INDEX[positions % PERIOD]
        )

    def _rank_sample(self, sample: np.ndarray, data_size: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. Positions past the end sort first, in descending order."""
        ranks = -np.arange(len(sample))
        runs = self._by_first_period(sample[sample < data_size])
        runs.items = self._sample_number(runs.items)
        lookahead = len(DIFFERENCE_COVER)
        while True:
            ranks[runs.items] = runs.ranks()
            if not len(runs.tied):
                return ranks
            runs.refine(lambda tied: ranks[tied + lookahead])
            lookahead *= 2

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shift = SHIFT[left % PERIOD, right % PERIOD]
        ranks = self._sample_ranks
        return np.sign(
            ranks[self._sample_number(left + shift)]
            - ranks[self._sample_number(right + shift)]
        )

    def sorted_buckets(
        self, starts: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of `starts` bucket by bucket. Suffixes with the same 8-byte prefix share a bucket."""
        splitters = np.unique(
            np.sort(self._eight_bytes(starts))[bucket_size::bucket_size]
        )
        bucket_ids = np.searchsorted(splitters, self._eight_bytes(starts))
        for bucket_id in range(len(splitters) + 1):
            runs = self._by_first_period(starts[bucket_ids == bucket_id])
            while len(runs.tied):
                runs.refine(lambda tied: self._compare_tied(tied, runs.pivots()))
            yield runs.items

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the suffix pairs with equal `length`-byte prefixes, which must be in bounds and 8+ bytes."""
        is_match = self._words[left + length - 8] == self._words[right + length - 8]
        candidates = np.flatnonzero(is_match)
        prefixes = self._at_every_byte(f"S{length}")
        for chunk in np.array_split(
            candidates, 1 + len(candidates) * length // (1 << 20)
        ):
            is_match[chunk] = prefixes[left[chunk]] == prefixes[right[chunk]]
        return is_match
