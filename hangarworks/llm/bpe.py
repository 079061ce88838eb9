"""Column expressions for byte-level BPE encoding and decoding from a rank file, with no shuffle."""

import base64
import os
import sys
from collections.abc import Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from hangarworks.llm.batches import (
    MEBIBYTE,
    binary_array,
    list_array,
    lengths_to_offsets,
    run_offsets,
    iter_slices,
    text_bytes,
)
from hangarworks.llm.rank_queue import RankQueue

# Pre-tokenization pattern for the byte-level rank files. Each match is encoded independently.
PRE_TOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each distinct word is encoded once per slice, so larger slices are faster but use more memory.
_SLICE_BYTES = 6 * MEBIBYTE


def read_ranks(file_name: str, directory: str | None = None) -> dict[bytes, int]:
    """Read a `.tiktoken` rank file from `directory`, which defaults to `$TOKENIZER_DIR`."""
    with open(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name), "rb"
    ) as rank_file:
        pairs = (line.split() for line in rank_file if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


@cache
def _build_split_pattern() -> regex.Pattern:
    """Restrict the letters and digits of `PRE_TOKEN_PATTERN` to those in Arrow's Unicode tables.

    `regex` adopts new Unicode characters earlier than tokenizers, which treat them as punctuation.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    code_points = np.array(
        [
            *map(
                ord,
                alnum_chars.filter(
                    pc.invert(pc.utf8_is_printable(alnum_chars))
                ).to_pylist(),
            )
        ]
    )
    if not len(code_points):
        return PRE_TOKEN_PATTERN
    runs = run_offsets(code_points - np.arange(len(code_points)))
    char_ranges = (
        f"{chr(code_points[start])}-{chr(code_points[stop - 1])}"
        for start, stop in zip(runs, runs[1:])
    )
    excluded_class = rf"[\P{{ASCII}}&&[{''.join(char_ranges)}]]"
    pattern = regex.sub(
        r"\\p\{[LN]\}",
        lambda match: f"[{match[0]}--{excluded_class}]",
        PRE_TOKEN_PATTERN.pattern,
    )
    return regex.compile(pattern, regex.VERSION1)


class BytePairCodec:
    """Build BPE column expressions for one vocabulary (a few megabytes, broadcast by Spark).

    A token's id is its rank, and there are no special tokens. The lowest-ranked pair is merged
    first, with ties going to the leftmost. Null texts and null id lists are treated as empty, and
    invalid UTF-8 is replaced with U+FFFD. Texts and pre-tokens are never truncated. Rows are
    processed independently, so duplicates, extra columns and empty tables need no special handling.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._vocabulary = Vocabulary(ranks)

    def encode(self, text: Column | str) -> Column:
        """Encode a text column to token ids."""
        vocabulary = self._vocabulary

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return vocabulary.encode_batches(batches)

        return encode(F.make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, skipping null and unknown ids."""
        vocabulary = self._vocabulary

        @F.arrow_udf("binary")
        def decode(batch: pa.Array) -> pa.Array:
            return vocabulary.decode(batch)

        return decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one UDF, returning a struct of `ids` and `decoded` bytes."""
        vocabulary = self._vocabulary

        @F.arrow_udf("ids array<int>, decoded binary")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in vocabulary.encode_batches(batches):
                decoded = vocabulary.decode(ids)
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return round_trip(F.make_valid_utf8(text))


class Vocabulary:
    """Array-backed BPE ranks. `none` is the sentinel id for a missing token or an unranked pair."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.pattern = _build_split_pattern()
        self.none = max(ranks.values()) + 1
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank, b"") for rank in range(self.none + 1)],
            pa.binary(),
        )
        pairs = [
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        sentinel = (self.none << 32 | self.none, self.none)
        self.pair_keys, self.pair_ranks = np.array([*sorted(pairs), sentinel]).T.copy()

    def encode_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        for texts in batches:
            for row_slice in iter_slices(texts, _SLICE_BYTES):
                yield self.encode(texts[row_slice])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split the texts into segments, then pre-tokenize and encode each distinct segment once.

        No pre-token spans a visible ASCII character followed by a space or line feed, so splitting
        at those boundaries does not change the matches.
        """
        data, offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) | (data[1:] == 0x0A)
        is_boundary[1:] &= (data > 0x20) & (data < 0x7F)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        matches = map(
            self.pattern.findall, segments.dictionary.to_numpy(zero_copy_only=False)
        )
        pre_token_lists = pa.array(
            matches, pa.list_(pa.string()), size=len(segments.dictionary)
        )
        pre_tokens = pre_token_lists.flatten().dictionary_encode()
        ids = self._merge(*text_bytes(pre_tokens.dictionary))
        ids = _concat_lists(
            ids.take(pre_tokens.indices), pre_token_lists.offsets.to_numpy()
        )
        return _concat_lists(
            ids.take(segments.indices), np.searchsorted(boundaries, offsets)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self.none), flat_ids, self.none
        )
        data, offsets = text_bytes(self.tokens.take(lookup_ids))
        return binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        keys = np.asarray(left, np.int64) << 32 | right
        indices = self.pair_keys.searchsorted(keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], self.none
        )

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Apply BPE merges to many pre-tokens, sharing one priority queue to vectorize each rank.

        Each pre-token is a doubly linked list of byte positions, with the sentinel `end` on both
        sides. The queue holds each pair's left position; an entry is stale once its rank no longer
        matches `rank_at`.
        """
        end = len(data)
        positions = np.arange(end + 1, dtype=np.int32)
        token_ids = np.append(self.byte_ids[data], np.int32(self.none))
        next_pos, prev_pos = positions + 1, positions - 1
        next_pos[offsets - 1] = prev_pos[offsets] = end
        rank_at = self._rank_of(token_ids, token_ids[next_pos]).astype(np.int32)
        queue = RankQueue(self.none)
        queue.push(rank_at, positions)
        while queue:
            rank, candidates = queue.pop()
            candidates = np.sort(candidates[rank_at[candidates] == rank])
            if not len(candidates):
                continue
            left = _drop_overlapping_pairs(candidates, next_pos)
            before = prev_pos[left]
            after = next_pos[next_pos[left]]
            ids_before = token_ids[before]
            adjacent = np.flatnonzero(after[:-1] == left[1:])
            before[adjacent + 1], ids_before[adjacent + 1] = left[adjacent], rank
            rank_before = self._rank_of(ids_before, rank)
            rank_after = self._rank_of(rank, token_ids[after])

            # A newly formed pair with a lower rank must be merged before the rest of this bucket.
            creates_lower_rank = np.minimum(rank_before, rank_after) < rank
            if creates_lower_rank.any():
                n = creates_lower_rank.argmax() + 1
                left = left[:n]
                before = before[:n]
                after = after[:n]
                rank_before = rank_before[:n]
                rank_after = rank_after[:n]
                queue.push(rank_at[candidates], candidates)

            right = next_pos[left]
            token_ids[left], token_ids[right], rank_at[right] = (
                rank,
                self.none,
                self.none,
            )
            next_pos[left], prev_pos[after] = after, left
            rank_at[left] = rank_after
            rank_at[before] = rank_before
            queue.push(
                np.concatenate([rank_before, rank_after]),
                np.concatenate([before, left]),
            )
        token_positions = np.flatnonzero(token_ids != self.none)
        return list_array(
            token_ids[token_positions], np.searchsorted(token_positions, offsets)
        )


def _drop_overlapping_pairs(
    left_positions: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (e.g. "aaaa"), from the leftmost."""
    overlaps = next_pos[left_positions[:-1]] == left_positions[1:]
    if not overlaps.any():
        return left_positions
    indices = np.arange(len(left_positions))
    run_start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return left_positions[(indices - run_start) % 2 == 0]


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into a single list."""
    return list_array(lists.values, lists.offsets.to_numpy()[offsets])
