"""Whitespace tokenization. Words are delimited by space, tab, LF, VT, FF and CR."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hangarworks.llm.batches import binary_array, concat_ranges, mix64, text_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def split_words(text: Column) -> Column:
    """Split text into an array of words. Null input returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Word `w` is `data[starts[w]:ends[w]]`. Text `t` has `counts[t]` words starting at word index
    `first[t]`, and its bytes start at `offsets[t]`.
    """

    def __init__(self, texts: pa.Array, *, lower_case: bool = False):
        data, self.offsets = text_bytes(texts)
        if lower_case:
            data = data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        self.data = data
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words, giving each distinct word a unique integer code."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_separators = binary_array(self.data, boundaries)
        return words_and_separators.dictionary_encode().indices.to_numpy()[::2]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
            return mix64(chunks + n_remaining.astype(np.uint64) * _HASH_MULTIPLIER)

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes

    def gram_hashes(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncating n-grams at the end of their text."""
        positions = np.arange(len(self.starts)) + n * self.owners()
        length = len(self.starts) + n * len(self.counts)
        padded_hashes = np.zeros(length + n, np.uint64)
        padded_hashes[positions] = self.hashes
        ngram_hashes = padded_hashes[:length].copy()
        for offset in range(1, n):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes += padded_hashes[offset : offset + length]
        return mix64(ngram_hashes[positions])
