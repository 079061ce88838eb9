"""A priority queue for small integer ranks: one bucket per rank, with a hierarchical bitmap index."""

from collections import defaultdict

import numpy as np

from hangarworks.llm.batches import run_offsets


class RankQueue:
    """A bucket queue of positions, keyed by ranks from 0 to `n_ranks` - 1.

    A set bit marks a non-empty bucket in the lowest bitmap, and a non-zero 64-bit word of the level
    below in higher bitmaps. Three find-first-set operations find the lowest of 262,144 ranks.
    """

    def __init__(self, n_ranks: int):
        self.n_ranks = n_ranks
        self.buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        self.bitmaps = [[0] * (n_ranks // 64 + 1)]
        while len(self.bitmaps[-1]) > 1:
            self.bitmaps.append([0] * ((len(self.bitmaps[-1]) + 63) // 64))

    def __bool__(self) -> bool:
        return self.bitmaps[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position at its rank, skipping those with the sentinel rank `n_ranks`."""
        order = np.flatnonzero(ranks < self.n_ranks)
        order = order[np.argsort(ranks[order])]
        ranks, positions = ranks[order], positions[order]
        offsets = run_offsets(ranks).tolist()
        for rank, start, stop in zip(
            ranks[offsets[:-1]].tolist(), offsets, offsets[1:]
        ):
            if rank not in self.buckets:
                self._mark(rank)
            self.buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank with all its positions."""
        rank = 0
        for bitmap in reversed(self.bitmaps):
            word = bitmap[rank]
            rank = 64 * rank + (word & -word).bit_length() - 1
        self._unmark(rank)
        return rank, np.concatenate(self.buckets.pop(rank))

    def _mark(self, index: int) -> None:
        for bitmap in self.bitmaps:
            index, bit = divmod(index, 64)
            bitmap[index] |= 1 << bit

    def _unmark(self, index: int) -> None:
        for bitmap in self.bitmaps:
            index, bit = divmod(index, 64)
            bitmap[index] ^= 1 << bit
            if bitmap[index]:
                break
