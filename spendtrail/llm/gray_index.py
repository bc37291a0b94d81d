"""A tree index over Gray-ordered fingerprints for Hamming distance search within a single task.

Fingerprints that are adjacent in Gray order share many bits. Each node stores the bits common to all its fingerprints
that no ancestor already stores. A search accumulates the distance as it descends and prunes subtrees that exceed the
limit (Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries over MapReduce", 2015).
"""

import numpy as np

_FAN_OUT = 4
_QUERY_BATCH_SIZE = 512


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each 64-bit value in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        fingerprints = fingerprints ^ (fingerprints >> np.uint64(shift))
    return fingerprints


class GrayIndex:
    """A search tree over unsigned `fingerprints`. Results are correct for any input order, but Gray order is faster."""

    def __init__(self, fingerprints: np.ndarray):
        and_bits = or_bits = fingerprints
        self._patterns = [fingerprints]
        self._masks = [~np.zeros_like(fingerprints)]
        while len(and_bits) > 1:
            group_starts = np.arange(0, len(and_bits), _FAN_OUT)
            and_bits = np.bitwise_and.reduceat(and_bits, group_starts)
            or_bits = np.bitwise_or.reduceat(or_bits, group_starts)
            shared_mask = ~(and_bits ^ or_bits)
            self._masks[-1] &= ~np.repeat(shared_mask, _FAN_OUT)[: len(self._masks[-1])]
            self._patterns.append(and_bits)
            self._masks.append(shared_mask)

    def search(
        self,
        queries: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        max_distance: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and positions of matches within `max_distance`, in each query's [start, end) range."""
        query_idx = np.flatnonzero(starts < ends)
        node_idx = np.zeros_like(query_idx)
        distances = np.zeros(len(query_idx), np.uint8)
        for level in reversed(range(len(self._masks))):
            distances += np.bitwise_count(
                (queries[query_idx] ^ self._patterns[level][node_idx])
                & self._masks[level][node_idx]
            )
            within_distance = distances <= max_distance
            query_idx = query_idx[within_distance]
            node_idx = node_idx[within_distance]
            distances = distances[within_distance]
            if level:
                children = node_idx[:, None] * _FAN_OUT + np.arange(_FAN_OUT)
                child_span = _FAN_OUT ** (level - 1)
                in_range = ((children + 1) * child_span > starts[query_idx, None]) & (
                    children * child_span < ends[query_idx, None]
                )
                parent_idx = np.nonzero(in_range)[0]
                query_idx = query_idx[parent_idx]
                node_idx = children[in_range]
                distances = distances[parent_idx]
        return query_idx, node_idx


def link_groups(
    fingerprints: np.ndarray, group_sizes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find near duplicates within each contiguous group of `fingerprints` and return edges as pairs of positions.

    The edges form a spanning forest: they give the same connected components as all pairs within `max_distance`,
    with fewer edges than fingerprints.
    """
    order = np.lexsort(
        (gray_rank(fingerprints), np.repeat(np.arange(len(group_sizes)), group_sizes))
    )
    fingerprints = fingerprints[order]
    ends = np.repeat(np.cumsum(group_sizes), group_sizes)
    index = GrayIndex(fingerprints)
    parents = np.arange(len(order))
    for batch_start in range(0, len(order), _QUERY_BATCH_SIZE):
        batch = np.arange(batch_start, min(batch_start + _QUERY_BATCH_SIZE, len(order)))
        query_idx, match_idx = index.search(
            fingerprints[batch], batch + 1, ends[batch], max_distance
        )
        _union(parents, batch[query_idx], match_idx)
    non_roots = np.flatnonzero(parents != np.arange(len(order)))
    return order[non_roots], order[parents[non_roots]]


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find(parents, left)
        right = _find(parents, right)
        roots_differ = left != right
        left, right = (
            np.maximum(left, right)[roots_differ],
            np.minimum(left, right)[roots_differ],
        )
        np.minimum.at(parents, left, right)


def _find(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        parents[nodes] = roots = ancestors
    return roots
