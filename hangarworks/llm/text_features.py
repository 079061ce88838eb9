"""Fixed-length feature vectors that describe a text's characters, words and repetition."""

import string

import numpy as np
import pyarrow as pa

from hangarworks.llm.words import TokenizedTexts

# Byte classes whose relative frequencies are features. Any non-ASCII byte counts as a letter.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"\n",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes([*range(9), *range(14, 32), 127]),
)
_BYTE_CLASS_MASKS = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)]
)
_IS_LETTER_OR_DIGIT = _BYTE_CLASS_MASKS[:, :3].any(axis=1)
_IS_SYMBOL = _BYTE_CLASS_MASKS[:, 5:].any(axis=1)

N_STATISTICS = len(_BYTE_CLASSES) + 7
N_WORD_BUCKETS = 128
N_FEATURES = N_STATISTICS + N_WORD_BUCKETS


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: `N_STATISTICS` byte and word ratios, then hashed word frequencies.

    All features are square-root transformed so that rare and common ones have similar variance.
    An empty or null text gives all zeros.
    """
    words = TokenizedTexts(texts)
    n_texts, doc_indices = len(texts), words.owners()
    word_lengths = words.ends - words.starts
    word_hashes = words.hashes
    trigram_hashes = words.gram_hashes(3)
    byte_counts = np.empty((n_texts, 256))
    for i in range(n_texts):
        content = words.data[words.offsets[i] : words.offsets[i + 1]]
        byte_counts[i] = np.bincount(content, minlength=256)
        trigram_hashes[words.first[i] : words.first[i + 1]].sort()

    def equals_previous(values: np.ndarray) -> np.ndarray:
        return np.append(
            False, (values[1:] == values[:-1]) & (doc_indices[1:] == doc_indices[:-1])
        )

    word_masks = (
        word_lengths <= 3,
        word_lengths >= 16,
        ~_IS_LETTER_OR_DIGIT[words.data[words.starts]],
        _IS_SYMBOL[words.data[words.ends - 1]],
        words.data[words.ends - 1] == ord("."),
        equals_previous(word_hashes),
        equals_previous(trigram_hashes),
    )
    buckets = doc_indices * N_WORD_BUCKETS + (word_hashes % N_WORD_BUCKETS).astype(int)
    word_counts = np.column_stack(
        [
            *(
                np.diff(np.searchsorted(np.flatnonzero(mask), words.first))
                for mask in word_masks
            ),
            np.bincount(buckets, minlength=n_texts * N_WORD_BUCKETS).reshape(
                -1, N_WORD_BUCKETS
            ),
        ]
    )
    byte_ratios = (
        byte_counts @ _BYTE_CLASS_MASKS / np.maximum(np.diff(words.offsets), 1)[:, None]
    )
    word_ratios = word_counts / np.maximum(words.counts, 1)[:, None]
    return np.sqrt(np.hstack([byte_ratios, word_ratios]), dtype=np.float32)
