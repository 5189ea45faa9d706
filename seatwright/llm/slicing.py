"""Exact nearest-neighbour search over a small set of points, using search by slicing (Nene and Nayar, 1997).

An entry within a given distance of a query point is also within that distance along every dimension. With entries
sorted by one dimension, the candidates form a contiguous range, which is converted to a bitset by XORing two prefix
masks. The search radius is the distance to an initial guess, so the intersection across all dimensions always
contains the nearest entry and any ties.
"""

from __future__ import annotations

import numpy as np

_WORD_BITS = 64


class SliceIndex:
    """Nearest-neighbour index over the integer rows of ``entries``. Bitsets use one uint64 word per 64 entries."""

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        self._order = np.argsort(entries.T, axis=1, kind="stable")
        self._sorted = np.take_along_axis(entries.T, self._order, axis=1)
        word, bit = np.divmod(np.arange(len(entries), dtype=np.uint64), _WORD_BITS)
        entry_masks = np.zeros((len(entries), word[-1] + 1), np.uint64)
        entry_masks[np.arange(len(entries)), word] = 1 << bit
        self._prefixes = np.pad(
            np.bitwise_or.accumulate(entry_masks[self._order], axis=1),
            [(0, 0), (1, 0), (0, 0)],
        )

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each point's nearest entry. Ties go to the lowest index."""
        best_idx = self._guess(points)
        min_distance = self._distances(points, best_idx)
        for word, masks in enumerate(self.candidates(points, min_distance).T):
            rows = np.flatnonzero(masks)
            masks = masks[rows]
            while len(rows):
                entry_idx = word * _WORD_BITS + np.bitwise_count(
                    ~masks & (masks - 1)
                ).astype(np.intp)
                distance = self._distances(points.take(rows, axis=0), entry_idx)
                is_better = distance < min_distance[rows] + (entry_idx < best_idx[rows])
                best_idx[rows[is_better]], min_distance[rows[is_better]] = (
                    entry_idx[is_better],
                    distance[is_better],
                )
                masks &= masks - 1
                rows, masks = rows[masks > 0], masks[masks > 0]
        return best_idx, min_distance

    def candidates(self, points: np.ndarray, squared_radii: np.ndarray) -> np.ndarray:
        """Return, for each point, a bitset of the entries within its radius along every dimension."""
        radii = np.ceil(np.sqrt(squared_radii)).astype(np.int64)
        masks = np.tile(self._prefixes[0, -1], (len(points), 1))
        for values, coordinates, prefixes in zip(
            points.T, self._sorted, self._prefixes
        ):
            start = np.searchsorted(coordinates, values - radii, "left")
            end = np.searchsorted(coordinates, values + radii, "right")
            masks &= prefixes[end] ^ prefixes[start]
        return masks

    def _guess(self, points: np.ndarray) -> np.ndarray:
        """Return each point's nearest entry along the dimension where it deviates most from the entries' median."""
        max_deviation_dim = np.abs(
            points - self._sorted[:, len(self._entries) // 2]
        ).argmax(axis=1)
        guess = np.empty(len(points), np.intp)
        for dimension, (coordinates, order) in enumerate(
            zip(self._sorted, self._order)
        ):
            rows = np.flatnonzero(max_deviation_dim == dimension)
            guess[rows] = order[
                np.searchsorted(
                    coordinates[:-1] + coordinates[1:], 2 * points[rows, dimension]
                )
            ]
        return guess

    def _distances(self, points: np.ndarray, entry_idx: np.ndarray) -> np.ndarray:
        diff = points - self._entries.take(entry_idx, axis=0)
        return np.einsum("ij,ij->i", diff, diff)
