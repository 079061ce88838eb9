"""Relative Lempel-Ziv parsing of passages against earlier passages in the same reference block."""

import numpy as np

from hangarworks.llm.batches import concat_ranges
from hangarworks.llm.words import TokenizedTexts


class ReferenceBlock:
    """A word-level suffix array over passages. A passage only matches those with smaller ids."""

    def __init__(self, words: TokenizedTexts, ids: np.ndarray):
        # End each passage with a unique sentinel, so that no match crosses a passage boundary.
        n_passages = len(ids)
        self.starts = words.first[:-1] + np.arange(n_passages)
        self.ends = self.starts + words.counts
        symbols = np.empty(self.ends[-1] + 1, np.int64)
        symbols[concat_ranges(self.starts, words.counts)] = words.codes() + n_passages
        symbols[self.ends] = np.arange(n_passages)
        self.ages = np.repeat(np.unique(ids, return_inverse=True)[1], words.counts + 1)

        # Prefix doubling: ranks[k] orders positions by their next 2**k symbols.
        # The last level has no ties.
        self.ranks = [symbols]
        while (span := 1 << len(self.ranks) - 1) <= words.counts.max():
            rank_pairs = self.ranks[-1] << 32
            rank_pairs[:-span] += self.ranks[-1][span:]
            self.ranks.append(np.unique(rank_pairs, return_inverse=True)[1])
        self.suffixes = np.argsort(self.ranks[-1])

        # Sparse table: oldest[k][i] is the minimum id rank (`ages`) over suffixes[i : i + 2**k].
        self.oldest = [self.ages[self.suffixes].astype(np.int32)]
        while (span := 1 << len(self.oldest) - 1) < len(self.oldest[-1]):
            self.oldest.append(
                np.minimum(self.oldest[-1][:-span], self.oldest[-1][span:])
            )

    def long_factors(self, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage index, word offset and length of matches covering all repeated windows.

        All passages are factored greedily in lockstep. A repeated window either lies within one
        factor or crosses the end of the factor in which it starts. So besides the long factors,
        only windows that cross a factor boundary need checking.
        """
        cursors, ends = self.starts, self.ends
        match_starts, match_lengths = [], []
        while len(cursors):
            lengths = self.longest_match(cursors)
            boundaries = cursors + np.maximum(lengths, 1)
            range_starts = np.maximum(cursors + 1, boundaries - min_words + 1)
            range_stops = np.minimum(boundaries, ends - min_words + 1)
            crossing_starts = concat_ranges(
                range_starts, np.maximum(range_stops - range_starts, 0)
            )
            match_starts += [cursors, crossing_starts]
            match_lengths += [lengths, self.longest_match(crossing_starts)]
            has_more = ends - boundaries >= min_words
            cursors = boundaries[has_more]
            ends = ends[has_more]
        lengths = np.concatenate(match_lengths)
        positions = np.concatenate(match_starts)[lengths >= min_words]
        passages = np.searchsorted(self.starts, positions, "right") - 1
        return (
            passages,
            positions - self.starts[passages],
            lengths[lengths >= min_words],
        )

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of each position's longest match in an earlier passage.

        The best match is the nearest earlier-passage suffix on either side in the suffix array.
        """
        id_ranks = self.ages[positions]
        low = self.ranks[-1][positions]
        high = low + 1
        for level, range_min in reversed(list(enumerate(self.oldest))):
            span = 1 << level
            low = low - span * (
                (low >= span) & (range_min.take(low - span, mode="clip") >= id_ranks)
            )
            high = high + span * (
                (high < len(range_min))
                & (range_min.take(high, mode="clip") >= id_ranks)
            )
        max_lengths = np.zeros(len(positions), np.int64)
        for neighbours in (low - 1, high):
            in_bounds = np.flatnonzero(
                (neighbours >= 0) & (neighbours < len(self.suffixes))
            )
            prefix_lengths = self._common_prefix(
                positions[in_bounds], self.suffixes[neighbours[in_bounds]]
            )
            max_lengths[in_bounds] = np.maximum(max_lengths[in_bounds], prefix_lengths)
        return max_lengths

    def _common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self.ranks[:-1]))):
            lengths += (ranks[left + lengths] == ranks[right + lengths]) * (1 << level)
        return lengths
