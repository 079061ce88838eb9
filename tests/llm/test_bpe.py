import random
import sys
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hangarworks.llm.bpe import PRE_TOKEN_PATTERN, BytePairCodec, Vocabulary, read_ranks
from hangarworks.llm.queries import RANK_FILE
from hangarworks.llm.rank_queue import RankQueue

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  we'll\n\n they've \t\r\n x \n",
    "<|endoftext|> naïve 東京 🙂🙂 ١٢٣ \x1c\x1f\x85  ᠎﻿\x00 end",
    "a" * 30_001,
    " " * 5000 + "x",
    "".join(random.Random(0).choices("abcdefgh", k=50_000)),
    "twice",
    "twice",
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(RANK_FILE)


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return make_tiktoken_encoding(ranks)


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test",
        pat_str=PRE_TOKEN_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def test_unicode_pre_tokenization_matches_tiktoken(vocabulary, library):
    """Probe character classes: the apostrophe joins the "s" only after a letter or digit."""
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    text = " ".join(f"{chr(code_point)}'s" for code_point in code_points)
    ids = vocabulary.encode(pa.array([text])).values.to_numpy()
    assert np.array_equal(ids, library.encode_ordinary(text))


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks, library):
    codec = BytePairCodec(ranks)
    df = spark.createDataFrame(
        [(text, "clash") for text in EDGE_CASE_TEXTS], "text string, ids string"
    )
    result_df = df.select(
        codec.encode("text"),
        codec.decode(codec.encode("text")),
        codec.round_trip("text"),
    )
    for text, (ids, decoded, round_trip) in zip(
        EDGE_CASE_TEXTS, result_df.collect(), strict=True
    ):
        assert ids == round_trip.ids == library.encode_ordinary(text or "")
        assert decoded == round_trip.decoded == (text or "").encode()
    assert df.limit(0).select(codec.encode("text")).collect() == []


def test_skips_unknown_ids_and_replaces_invalid_utf8(spark, ranks):
    codec = BytePairCodec(ranks)
    df = spark.createDataFrame(
        [([64, None, -1, 10**6, 65],), (None,), ([],)], "ids array<int>"
    )
    assert [row[0] for row in df.select(codec.decode("ids")).collect()] == [
        b"ab",
        b"",
        b"",
    ]
    invalid_df = spark.sql("SELECT string(X'61FF') AS text")
    assert (
        invalid_df.select(codec.round_trip("text")).first()[0].decoded == "a�".encode()
    )


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.text(" \n\t\r'stlvemdr0.!é東 \x1c", max_size=30), max_size=5))
def test_chunking_preserves_pre_token_boundaries(vocabulary, library, texts):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [library.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("seed", range(20))
def test_random_vocabulary_merges_lowest_rank_leftmost_first(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters) for n in (2, 3, 4) for letters in product(b"ab", repeat=n)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 18)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = [
        "".join(rng.choices("ab", [3, 1], k=rng.randint(5, 60))) for _ in range(30)
    ]
    assert Vocabulary(ranks).encode(
        pa.array(texts)
    ).to_pylist() == make_tiktoken_encoding(ranks).encode_ordinary_batch(texts)


def test_rank_queue_pops_in_order_across_bitmaps():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, 300_000, 4096, 64, 0]), np.arange(6))
    popped = []
    while queue:
        rank, positions = queue.pop()
        popped.append((rank, sorted(positions)))
    assert popped == [(0, [5]), (64, [1, 4]), (4096, [3]), (299_999, [0])]
