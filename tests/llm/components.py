"""Naive reference implementation of connected components."""

import numpy as np


def min_reachable_labels(adjacency: np.ndarray, node_ids: list[int]) -> list[int]:
    """Label each node of a symmetric adjacency matrix with the smallest node ID in its connected component."""
    labels = np.array(node_ids)
    while (
        (
            min_neighbor_labels := np.where(adjacency, labels, labels[:, None]).min(
                axis=1
            )
        )
        < labels
    ).any():
        labels = np.minimum(labels, min_neighbor_labels)
    return labels.tolist()
