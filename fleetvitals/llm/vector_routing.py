"""Partition vectors into shards by their nearest routing object, so that a search can prune whole shards.

Routing objects come from a bounded sample. The vectors nearest to one form its *cell*, whose covering radius gives
an upper bound on their scores. Cells are ordered by similarity and range-partitioned into equal-sized shards, so a
large cell spans many shards. Vectors whose dimension is not the most common one share a final, unbounded cell.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetvitals.llm.arrays import (
    sizes_to_offsets,
    flatten_lists,
    list_array,
    struct_array,
)

_MAX_MATRIX_ELEMENTS = 1 << 20
# Score bounds are widened by a margin well above floating-point rounding error.
_DISTANCE_TOLERANCE = 1e-9


def distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - centre, axis=1)


def split_into_clusters(
    points: np.ndarray, indices: np.ndarray, max_size: int
) -> list[np.ndarray]:
    """Bisect `indices` by two distant pivots until clusters fit `max_size`, giving each side at least a quarter."""
    if len(indices) <= max_size:
        return [indices]
    subset = points[indices]
    pivot_distances = distances(subset, subset[distances(subset, subset[0]).argmax()])
    margins = pivot_distances - distances(subset, subset[pivot_distances.argmax()])
    quarter = -(-len(indices) // 4)
    sides = np.split(
        indices[np.argsort(margins)],
        [np.clip((margins < 0).sum(), quarter, len(indices) - quarter)],
    )
    return [
        cluster
        for side in sides
        for cluster in split_into_clusters(points, side, max_size)
    ]


def select_routing_objects(sample: pa.Array) -> np.ndarray:
    """Return the distinct sampled vectors of the most common dimension, ordered so that similar ones are adjacent."""
    if not len(sample):
        return np.zeros((1, 0))
    dims = pc.mode(pc.list_value_length(sample))[0]["mode"].as_py()
    points = np.vstack(
        [batch for _, batch in _iter_vector_batches(sample, dims, len(sample))]
    )
    points = np.unique(points, axis=0) if dims else points[:1]
    return points[
        np.concatenate(split_into_clusters(points, np.arange(len(points)), 2))
    ]


def assign_nearest_cells(routers: np.ndarray, vectors: pa.Array) -> pa.Array:
    """Return each vector's `cell` and its `distance` from that cell's routing object."""
    cells = np.full(len(vectors), len(routers))
    router_distances = np.full(len(vectors), np.inf)
    half_squared_norms = np.vecdot(routers, routers) / 2
    for rows, points in _iter_vector_batches(
        vectors, routers.shape[1], 1 + _MAX_MATRIX_ELEMENTS // len(routers)
    ):
        cells[rows] = (points @ routers.T - half_squared_norms).argmax(axis=1)
        router_distances[rows] = distances(points, routers[cells[rows]])
    return struct_array(cell=cells, distance=router_distances)


class RoutingIndex(NamedTuple):
    """The routing objects, each cell's covering radius, and the cell offsets (`bounds`) in the global vector order."""

    routers: np.ndarray
    radii: np.ndarray
    bounds: np.ndarray
    shard_rows: int

    @property
    def shards(self) -> int:
        return int(self.bounds[-1]) // self.shard_rows + 1

    def shard_of(self, cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Assign each vector, by hash, to one of the shards that its cell spans."""
        return (
            self.bounds[cells] + hashes % np.maximum(np.diff(self.bounds)[cells], 1)
        ) // self.shard_rows

    def promising_shards(self, queries: pa.Array, min_scores: np.ndarray) -> pa.Array:
        """For each query, list the candidate shards that may contain a vector reaching its minimum score."""
        batch_size = 1 + _MAX_MATRIX_ELEMENTS // max(len(self.routers), self.shards)
        batches = [
            slice(start, start + batch_size)
            for start in range(0, len(queries), batch_size)
        ]
        return pa.concat_arrays(
            [
                self._shards_of(
                    self._promising_cells(queries[batch], min_scores[batch])
                )
                for batch in batches
            ]
        )

    def _promising_cells(self, queries: pa.Array, min_scores: np.ndarray) -> np.ndarray:
        is_candidate = np.zeros((len(queries), len(self.radii)), bool)
        is_candidate[:, -1] = True
        padded_radii = self.radii[:-1] + _DISTANCE_TOLERANCE * (
            self.radii[:-1] + np.linalg.norm(self.routers, axis=1)
        )
        for rows, points in _iter_vector_batches(
            queries, self.routers.shape[1], len(queries)
        ):
            upper_bounds = (
                points @ self.routers.T
                + np.linalg.norm(points, axis=1, keepdims=True) * padded_radii
            )
            is_candidate[rows] = np.pad(
                upper_bounds >= min_scores[rows, None], [(0, 0), (0, 1)]
            )
        return is_candidate & (np.diff(self.bounds) > 0)

    def _shards_of(self, cell_mask: np.ndarray) -> pa.Array:
        shard_offsets = np.minimum(
            np.arange(self.shards + 1) * self.shard_rows, self.bounds[-1]
        )
        start_cells = np.searchsorted(self.bounds, shard_offsets[:-1], "right") - 1
        stop_cells = np.searchsorted(self.bounds, shard_offsets[1:])
        prefix_sums = np.pad(cell_mask.cumsum(axis=1), [(0, 0), (1, 0)])
        shard_mask = prefix_sums[:, stop_cells] > prefix_sums[:, start_cells]
        return list_array(
            np.nonzero(shard_mask)[1], sizes_to_offsets(shard_mask.sum(axis=1))
        )


def _iter_vector_batches(
    vectors: pa.Array, dims: int, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, float64 matrix) batches of the vectors that have `dims` components."""
    matching_rows = np.flatnonzero(pc.list_value_length(vectors).to_numpy() == dims)
    for start in range(0, len(matching_rows), batch_size):
        rows = matching_rows[start : start + batch_size]
        yield rows, flatten_lists(vectors.take(rows))[0].reshape(
            len(rows), dims
        ).astype(np.float64)
