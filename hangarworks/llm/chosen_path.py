"""Task-local steps of the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018):
MinHash sketching of shingle sets, node splitting, and Jaccard similarity verification.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate, count

import numpy as np
import pyarrow as pa

from hangarworks.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
    iter_slices,
)
from hangarworks.llm.components import find_clusters
from hangarworks.llm.words import TokenizedTexts

# Number of one-byte MinHash tokens in a signature.
N_TOKENS = 128

# Nodes up to this size are compared exhaustively. Also the target sample size for `is_dense`.
LEAF_SIZE = 64


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the count per text.

    ASCII letters are lowercased. A non-empty text shorter than `n_words` words is one shingle.
    """
    words = TokenizedTexts(texts, lower_case=True)
    sizes = np.minimum(words.counts, np.maximum(words.counts - n_words + 1, 1))
    shingles = words.gram_hashes(n_words)[concat_ranges(words.first[:-1], sizes)]
    offsets = lengths_to_offsets(sizes)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct = run_offsets(shingles, np.repeat(np.arange(len(sizes)), sizes))[:-1]
    return shingles[distinct], np.diff(np.searchsorted(distinct, offsets))


class ChosenPathForest:
    """A forest with enough independent trees to find a pair at `threshold` with the given `recall`.

    Each node picks `fan_out` MinHash functions and routes a document to one child per function,
    keyed by its token. Two documents' tokens match with probability equal to their similarity, so a
    pair at the threshold shares more than one child in expectation, and its probability of sharing
    a leaf does not vanish with depth.
    """

    def __init__(self, threshold: float, recall: float, shingle_words: int, seed: int):
        if not (0 < threshold <= 1 and 0 < recall < 1 and shingle_words >= 1):
            raise ValueError(
                "Need 0 < threshold <= 1, 0 < recall < 1 and shingle_words >= 1."
            )
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.shingle_words = shingle_words
        self.fan_out = math.ceil(1.5 / threshold)

        # Split the false negative budget evenly between the signature filter and the trees.
        miss_budget = (1 - recall) / 2
        agreement_pmf = [
            math.comb(N_TOKENS, n) * threshold**n * (1 - threshold) ** (N_TOKENS - n)
            for n in range(N_TOKENS + 1)
        ]
        self.min_agreement = sum(
            cdf <= miss_budget for cdf in accumulate(agreement_pmf)
        )
        while self.fan_out * max(self.min_agreement, 1) <= N_TOKENS:
            self.fan_out += 1
        agreements = np.arange(max(self.min_agreement, 1), N_TOKENS + 1)
        survival_prob = np.ones(len(agreements))
        for _ in range(100):
            survival_prob = (
                1 - (1 - agreements / N_TOKENS * survival_prob) ** self.fan_out
            )
        tree_miss_prob = (1 - threshold * survival_prob) ** self.fan_out
        weights = np.array(agreement_pmf)[agreements]
        self.n_trees = next(
            n for n in count(1) if weights @ tree_miss_prob**n <= miss_budget
        )

        n_functions = N_TOKENS + self.n_trees * self.fan_out
        rng = np.random.default_rng(seed)
        multipliers = rng.integers(0, 1 << 64, n_functions, np.uint64) | np.uint64(1)
        self.token_functions = multipliers[:N_TOKENS].astype(np.uint32)
        self.root_functions = multipliers[N_TOKENS:]

    def sketch(
        self, shingles: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the MinHash signature and first-level node ids of each non-empty set.

        First-level nodes partition the whole corpus, so they use full 64-bit MinHash tokens.
        """
        starts = lengths_to_offsets(sizes)[:-1]

        def compute_minhashes(
            values: np.ndarray, multipliers: np.ndarray
        ) -> np.ndarray:
            minima = [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
            return mix64(np.column_stack(minima))

        signatures = compute_minhashes(
            shingles.astype(np.uint32), self.token_functions
        ).astype(np.uint8)
        return signatures, compute_minhashes(shingles, self.root_functions).view(
            np.int64
        )

    def children(self, nodes: np.ndarray, signatures: np.ndarray) -> np.ndarray:
        """Return the ids of the `fan_out` child nodes that each row is routed to."""
        choices = mix64(
            mix64(nodes)[:, None] + np.arange(self.fan_out, dtype=np.uint64)
        )
        tokens = np.take_along_axis(
            signatures, (choices % N_TOKENS).astype(int), axis=1
        )
        return mix64(choices + tokens).view(np.int64)

    def is_dense(self, signatures: np.ndarray) -> bool:
        """Return whether rows are so similar that splitting would barely reduce the pair count."""
        sample = signatures[:: max(1, len(signatures) // LEAF_SIZE)]
        n_agreements = np.count_nonzero(sample[:, None] == sample) - sample.size
        return bool(n_agreements * self.fan_out > 0.9 * sample.size * (len(sample) - 1))

    def candidate_groups(
        self, node: int, signatures: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Split a node down to its leaves and yield row indices clustered by similar signatures."""
        stack = [(node, np.arange(len(signatures)))]
        while stack:
            node, rows = stack.pop()
            node_signatures = signatures[rows]
            if len(rows) <= LEAF_SIZE or self.is_dense(node_signatures):
                yield from (rows[group] for group in self._agreeing(node_signatures))
                continue
            children = self.children(np.full(len(rows), node), node_signatures).ravel()
            order = np.argsort(children, kind="stable")
            for indices in np.split(order, run_offsets(children[order])[1:-1]):
                if len(indices) > 1:
                    stack.append((children[indices[0]], rows[indices // self.fan_out]))

    def similar_groups(self, texts: pa.Array) -> Iterator[list[int]]:
        """Cluster texts by connecting pairs whose exact Jaccard similarity meets the threshold."""
        shingles, sizes = self.sets_of(texts)
        _, codes, doc_freq = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        shared = np.flatnonzero(doc_freq[codes] > 1)
        codes, offsets = codes[shared], np.searchsorted(
            shared, lengths_to_offsets(sizes)
        )
        n_shared = np.diff(offsets)
        last_seen_in = np.full(len(doc_freq), -1)

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            union = size_sum - overlap
            return (
                overlap * self.threshold.denominator >= union * self.threshold.numerator
            )

        def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
            max_overlap = np.minimum(n_shared[row], n_shared[candidates])
            is_match = meets_threshold(max_overlap, sizes[row] + sizes[candidates])
            candidates = candidates[is_match]
            last_seen_in[codes[offsets[row] : offsets[row + 1]]] = row
            is_common = (
                last_seen_in[
                    codes[concat_ranges(offsets[candidates], n_shared[candidates])]
                ]
                == row
            )
            overlap = np.add.reduceat(
                is_common, lengths_to_offsets(n_shared[candidates])[:-1], dtype=np.int64
            )
            is_match[is_match] = meets_threshold(
                overlap, sizes[row] + sizes[candidates]
            )
            return is_match

        return find_clusters(len(sizes), is_similar)

    def n_spare(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many of a set's shingles a match of equal or greater size can lack at most."""
        missing_ratio = (1 - self.threshold) / (1 + self.threshold)
        return sizes * missing_ratio.numerator // missing_ratio.denominator

    def sets_of(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Compute `shingle_sets` for the texts in chunks of a few megabytes."""
        sets = [
            shingle_sets(texts[chunk], self.shingle_words)
            for chunk in iter_slices(texts)
        ]
        return tuple(map(np.concatenate, zip(*sets)))

    def _agreeing(self, signatures: np.ndarray) -> Iterator[list[int]]:
        def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
            return (signatures[candidates] == signatures[row]).sum(
                axis=1
            ) >= self.min_agreement

        return find_clusters(len(signatures), is_similar)
