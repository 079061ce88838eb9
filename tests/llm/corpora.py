"""Synthetic text generators and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter
from itertools import combinations

DOCUMENT_SCHEMA = "doc_id long, text string"


def make_random_text(seed, n_words, vocabulary=5000):
    """Generate a deterministic sequence of synthetic words from `seed`."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text, seed, n_edits):
    """Replace `n_edits` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_sentences(seed, n_sentences=12):
    """Generate prose-like text with capitalization, stop words and full stops."""
    rng = random.Random(seed)

    def make_word():
        if rng.random() < 0.4:
            return rng.choice(["the", "of", "and", "to", "in", "a", "is"])
        return "".join(
            rng.choices(["ka", "lo", "mi", "ren", "tu", "ves"], k=rng.randint(2, 4))
        )

    sentences = (
        " ".join(make_word() for _ in range(rng.randint(5, 14)))
        for _ in range(n_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_low_quality_text(seed):
    """Generate all-caps, symbol-heavy or repetitive text, depending on `seed`."""
    words = make_sentences(seed).split()
    variants = (
        [f"{word.upper()}!!" for word in words],
        [f"{word} ### |" for word in words],
        [word for word in words[:5] for _ in range(25)],
    )
    return " ".join(variants[seed % 3])


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_multiset(rows):
    """Convert rows to a multiset of tuples."""
    return Counter(map(tuple, rows))


def compute_shingles(text, n=5):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(1, len(words) - n + 1)) if words else ()
    return {tuple(words[start : start + n]) for start in starts}


def brute_force_duplicate_clusters(rows, threshold_percent=75):
    """Return (id, shingle count, minimum id in cluster, is kept) for each (id, text) row."""
    shingle_sets = [(doc_id, compute_shingles(text)) for doc_id, text in rows]
    parent = {doc_id: doc_id for doc_id, _ in rows}

    def find_root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        candidates, 2
    ):
        overlap = len(left_shingles & right_shingles)
        if 100 * overlap >= threshold_percent * (
            len(left_shingles) + len(right_shingles) - overlap
        ):
            min_root, max_root = sorted([find_root(left_id), find_root(right_id)])
            parent[max_root] = min_root
    return [
        (doc_id, len(shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def brute_force_span_dedup(rows, n=13):
    """Return (id, word count, words left after span deduplication) for each (id, text) row."""
    tokenized = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    min_id_by_ngram = {}
    for doc_id, words in tokenized:
        for start in range(len(words) - n + 1) if doc_id is not None else ():
            ngram = words[start : start + n]
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    result = []
    for doc_id, words in tokenized:
        starts = range(len(words) - n + 1) if doc_id is not None else ()
        duplicate_positions = {
            s + k
            for s in starts
            if min_id_by_ngram[words[s : s + n]] < doc_id
            for k in range(n)
        }
        retained_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        )
        result.append((doc_id, len(words), retained_words))
    return result
